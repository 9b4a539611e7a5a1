"""Voyages, port occupancy, call changes and one ship's stretches, worked out by hand on made-up rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from berthline.operators.calls import CALL_COLUMNS
from berthline.operators.profiling import follow_ship
from berthline.operators.traffic import call_changes, port_occupancy, voyages
from berthline.sources.landing import land_files


def at(hour, minute=0):
    return dt.datetime(2025, 1, 1) + dt.timedelta(hours=hour, minutes=minute)


@pytest.fixture(scope="module")
def calls(spark):
    rows = [
        ("a1", 1, "AAAAA", at(0, 30), at(2)),
        ("a2", 1, "BBBBB", at(5), at(6)),
        ("a3", 1, "BBBBB", at(14), at(15)),
        ("a4", 1, "AAAAA", at(14, 30), at(16)),
        ("b1", 2, "AAAAA", at(2, 59), at(2, 59)),
    ]
    table = spark.createDataFrame(rows, "port_call_id string, mmsi long, port_code string, entered_at timestamp_ntz, exited_at timestamp_ntz")
    return table.select(*(c if c in table.columns else F.lit(None).cast("string").alias(c) for c in CALL_COLUMNS))


def test_voyages(calls):
    got = [(r.from_call_id, r.to_call_id, r.from_port, r.to_port, r.sailing_hours) for r in voyages(calls).collect()]
    assert got == [("a1", "a2", "AAAAA", "BBBBB", 3.0)]


def test_port_occupancy(calls):
    got = {(r.port_code, r.hour_start): (r.ships, r.arrivals, r.departures) for r in port_occupancy(calls).collect()}
    assert [got["AAAAA", at(h)] for h in (0, 1, 2, 14, 15, 16)] == [(1, 1, 0), (1, 0, 0), (2, 1, 2), (1, 1, 0), (1, 0, 0), (1, 0, 1)]
    assert len(got) == 10 and sum(n for _, n, _ in got.values()) == sum(n for _, _, n in got.values()) == 5


def test_call_changes(calls):
    after = calls.where("port_call_id != 'a1'").withColumn("imo", F.when(F.col("port_call_id") == "a2", "IMO1"))
    after = after.withColumn("port_call_id", F.when(F.col("port_call_id") == "b1", "b2").otherwise(F.col("port_call_id")))
    got = {r.port_call_id: (r.change, r.imo) for r in call_changes(calls, after).collect()}
    assert got == {"a1": ("removed", None), "a2": ("changed", "IMO1"), "b1": ("removed", None), "b2": ("added", None)}
    assert call_changes(calls, calls).count() == 0


def test_follow_ship(spark):
    rows = [(7, at(0), 0.1, 5), (7, at(0, 10), 0.2, 5), (7, at(0, 10), 0.2, 5), (7, at(3), 9.0, 5), (7, at(3, 1), None, None), (8, at(1), 0.0, 1)]
    pings = spark.createDataFrame(rows, "mmsi long, base_date_time timestamp_ntz, sog double, status int")
    pings = pings.withColumns({"lat": F.lit(1.00005), "lon": F.lit(2.0), "feed_date": F.lit(dt.date(2025, 1, 1))})
    got = [(r.seq, r.t_from, r.t_to, r.state, r.status, r.pings, r.longest_gap) for r in follow_ship(pings, 7).orderBy("seq").collect()]
    assert got == [
        (1, at(0), at(0, 10), "at rest", 5, 3, 600.0),
        (2, at(3), at(3), "moving", 5, 1, 10200.0),
        (3, at(3, 1), at(3, 1), "moving", None, 1, 60.0),
    ]
    assert follow_ship(pings, None).count() == 0


def test_no_files_in_range(spark, small_dir, tmp_path):
    ports = spark.read.parquet(f"{small_dir}/ports.parquet")
    spark.read.parquet(f"{small_dir}/ais_feed.parquet").drop("feed_date").limit(5).write.parquet(f"{tmp_path}/ais2025/ais-2025-11-03.parquet")
    template = f"{tmp_path}/ais{{year}}/ais-{{date}}.parquet"
    assert land_files(spark, template, ports, f"{tmp_path}/raw", dt.date(2025, 11, 4), dt.date(2025, 11, 3)).count() == 0
