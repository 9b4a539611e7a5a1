"""Feed profiles on a few reports made up for the test, against values worked out by hand."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from berthline.operators import profiling
from berthline.sources.feed import FEED_SCHEMA
from tests.conftest import rows_of

DAY = dt.date(2025, 1, 2)


def at(minute, day=2):
    return dt.datetime(2025, 1, day, 10, minute)


@pytest.fixture
def feed(spark):
    rows = [
        # mmsi, time, sog, imo, vessel_type
        (1, at(0), 60.04, "IMO1", 70),
        (1, at(0), 51.0, "", 70),
        (1, at(1), 50.0, " ", 70),
        (1, at(5), None, None, 70),
        (2, at(0), 102.3, "", 80),
        (3, at(0, day=1), 7.0, "", None),
    ]
    named = spark.createDataFrame(rows, "mmsi long, base_date_time timestamp_ntz, sog double, imo string, vessel_type int")
    rest = [F.lit(None).cast(f.dataType).alias(f.name) for f in FEED_SCHEMA if f.name not in named.columns + ["feed_date"]]
    return named.select("*", *rest, F.lit(DAY).alias("feed_date"))


def test_duplicates(feed):
    assert rows_of(profiling.duplicate_summary(feed)) == [(1, 1)]
    assert rows_of(profiling.duplicate_summary(feed.where("mmsi = 2"))) == [(0, None)]


def test_speeds(feed):
    assert rows_of(profiling.speed_profile(feed)) == [(1, 3, 102.3)]


def test_blanks(feed):
    assert rows_of(profiling.blank_profile(feed)) == [(1, 3)]


def test_overspeed_by_type(feed):
    assert [tuple(r) for r in profiling.overspeed_by_type(feed).collect()] == [(70, 2, 1, 60.0), (80, 1, 1, 102.3)]


def test_gaps(feed):
    assert rows_of(profiling.gap_statistics(feed)) == [(1, 60.0, 222.0, 240), (2, None, None, None), (3, None, None, None)]


def test_late_reports(feed):
    assert rows_of(profiling.late_report_counts(feed)) == [(DAY, dt.date(2025, 1, 1), 1, 1)]


def test_hourly_counts_of_one_day(spark):
    pings = [("A", at(0)), ("A", at(9)), ("B", dt.datetime(2025, 1, 2, 12)), ("B", at(0, day=3))]
    table = spark.createDataFrame(pings, "port_code string, observed_at timestamp_ntz")
    got = profiling.hourly_port_counts(table, DAY, ["A", "B", "C"])
    assert [tuple(r) for r in got.collect()] == [(10, 2, 0, 0), (12, 0, 1, 0)]
