"""Traffic and overlap reports on rows made up for the test, against values worked out by hand."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from berthline.operators import overlaps, profiling
from berthline.plans import jobs
from berthline.plans.build import build_tables
from berthline.plans.model import TABLE_NAMES, landed_rows
from berthline.session import fresh_dir
from berthline.sources.feed import read_ports


def at(minute, hour=10):
    return dt.datetime(2025, 1, 2, hour, minute)


@pytest.fixture(scope="module")
def reports(spark):
    inside, outside = (53.4, 8.2), (53.4, 9.0)
    rows = [
        (1, at(0), "B", 0.1, 5, 70, *inside),
        (1, at(1), "A", 5.04, 0, 79, *inside),
        (1, at(1), "A", 5.05, 0, 79, *inside),
        (2, at(0), None, 7.0, None, 75, *inside),
        (2, at(9), None, 0.5, 5, 75, *inside),
        (3, at(0), "C", 9.0, 5, 80, *inside),
        (4, at(0), "D", None, 5, 70, 53.335, 8.36),
        (5, at(0), "E", 9.0, 5, 70, *outside),
        (5, at(0), "E", 9.0, 5, 70, *outside),
        (5, at(1), "E", 9.0, 5, None, 91.0, 8.2),
        (None, at(2), "F", 9.0, 5, None, 0.0, -180.5),
        (None, at(2), "F", 9.0, 5, None, None, None),
    ]
    return spark.createDataFrame(
        rows, "mmsi long, base_date_time timestamp_ntz, vessel_name string, sog double, status int, vessel_type int, lat double, lon double"
    )


def test_area_reports(reports):
    assert profiling.invalid_coordinates(reports).first().n == 2
    area = profiling.area_traffic(reports)
    assert sorted(r.mmsi for r in area.collect()) == [1, 1, 1, 2, 2, 4]
    busiest = [tuple(r) for r in profiling.busiest_vessels(area, 2).collect()]
    assert busiest == [(1, "A", 3, at(0), at(1), 0.1, 5.1), (2, None, 2, at(0), at(9), 0.5, 7.0)]
    assert [tuple(r) for r in profiling.status_distribution(area).collect()] == [(5, 3, 3), (0, 2, 1), (None, 1, 1)]
    assert [tuple(r) for r in profiling.moving_vessels(area).collect()] == [(1, "A", 3, at(0), at(1), 5.1)]


def test_versions_of_repeated_reports(reports):
    assert [tuple(r) for r in profiling.duplicate_versions(reports).collect()] == [(1, 1), (2, 2)]


@pytest.fixture(scope="module")
def visits(spark):
    rows = [
        ("a", 1, "AAAAA", at(0), at(30), 3, False),
        ("b", 1, "BBBBB", at(20), at(50), 4, True),
        ("c", 1, "AAAAA", at(50), at(55), 1, False),
        ("d", 2, "AAAAA", at(0), at(50), 9, False),
    ]
    return spark.createDataFrame(
        rows, "visit_id string, mmsi long, port_code string, entered_at timestamp_ntz, exited_at timestamp_ntz, position_count long, has_identity_conflict boolean"
    )


def test_overlap_reports(spark, visits):
    pairs = overlaps.overlapping_visit_pairs(visits)
    names = spark.createDataFrame([(1, "Y"), (1, "X"), (1, "Y"), (1, None), (2, "Z")], "mmsi long, vessel_name string")
    assert [tuple(r) for r in overlaps.overlap_report(pairs, names).collect()] == [
        (1, "AAAAA", at(0), at(30), 3, "BBBBB", at(20), at(50), 4, "X / Y")
    ]
    windows = overlaps.overlap_windows(pairs)
    assert [tuple(r)[:7] for r in windows.collect()] == [(1, at(0), at(50), "AAAAA", 3, "BBBBB", 4)]

    times = [at(59, 8), at(0, 9), at(10), at(20), at(25), at(50, 11), at(51, 11)]
    tracks = spark.createDataFrame([(1, t, 1.23456, 2.0, 3.0, 4.4, 5.5, t == at(25)) for t in times] + [(2, at(10), 0.0, 0.0, 0.0, 0.0, 0.0, False)],
        "mmsi long, observed_at timestamp_ntz, lat double, lon double, sog_knots double, knots_from_prev double, knots_to_next double, is_position_spike boolean")
    matched = [(1, at(10), "AAAAA"), (1, at(20), "AAAAA"), (1, at(20), "BBBBB"), (1, at(50, 11), "CCCCC")]
    ports = spark.createDataFrame(matched, "mmsi long, observed_at timestamp_ntz, port_code string")
    trace = [(r.observed_at, r.port_code, r.lat, r.kn_from_prev, r.kn_to_next, r.is_position_spike) for r in overlaps.overlap_trace(windows, tracks, ports).collect()]
    assert sorted(trace, key=repr) == sorted(
        [
            (at(0, 9), None, 1.235, 4.0, 6.0, False),
            (at(10), "AAAAA", 1.235, 4.0, 6.0, False),
            (at(20), "AAAAA", 1.235, 4.0, 6.0, False),
            (at(20), "BBBBB", 1.235, 4.0, 6.0, False),
            (at(25), None, 1.235, 4.0, 6.0, True),
        ],
        key=repr,
    )
    assert overlaps.overlap_trace(windows, tracks, ports, k=2).count() == 2


def test_ports_from_csv(spark, tmp_path):
    (tmp_path / "ports.csv").write_text("port_code,port_name,lat,lon,radius_km\nAAAAA,Ålesund ,62.5,6.1,5\n", encoding="utf-8")
    assert [tuple(r) for r in read_ports(spark, f"{tmp_path}/ports.csv").collect()] == [("AAAAA", "Ålesund ", 62.5, 6.1, 5.0)]


def test_saved_tables_equal_the_model(spark, odd_dir):
    ports, m = jobs.ports(spark, odd_dir), jobs.model(spark, odd_dir)
    landed, out = landed_rows(jobs.feed(spark, odd_dir), ports), fresh_dir(spark, "tables-test")
    build_tables(spark, landed.where(F.col("feed_date") == "2025-11-05"), ports, out)
    saved = build_tables(spark, landed, ports, out)  # replaces the earlier tables
    counts = {r[0]: r[1] for r in saved.row_counts().collect()}
    assert counts == {name: m.table(name).count() for name in TABLE_NAMES}
    assert saved.calls.exceptAll(m.calls).isEmpty() and m.calls.exceptAll(saved.calls).isEmpty()
