"""Waits at anchor, names over time and the likely kind of ships, against plain searches."""

import datetime as dt
import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from berthline.operators.fleet import likely_in_scope, name_history
from berthline.operators.waits import anchorage_waits
from berthline.plans import jobs
from tests.test_crowding import km

START = dt.datetime(2025, 1, 1)


def waits_by_search(calls, tracks, ports):
    """``calls``, ``tracks`` and ``ports`` as lists of rows; waiting_since and hours by call id."""
    ports, ships, want = {p.port_code: p for p in ports}, {}, {}
    for t in sorted((t for t in tracks if not t.is_position_spike), key=lambda t: t.observed_at):
        ships.setdefault(t.mmsi, []).append(t)
    for c in calls:
        port, since, hours = ports[c.port_code], None, 0.0
        left = [o.exited_at for o in calls if o.mmsi == c.mmsi and o.entered_at < c.entered_at]
        for row, after in zip(ships[c.mmsi], [*ships[c.mmsi][1:], None]):
            away = km(row.lat, row.lon, port.lat, port.lon)
            free = row.observed_at < c.entered_at and all(row.observed_at > t for t in left)
            if free and row.sog_knots is not None and row.sog_knots < 0.5 and port.radius_km < away <= port.radius_km + 10:
                since = since or row.observed_at
                silence = (after.observed_at - row.observed_at).total_seconds() / 3600
                hours += silence if silence <= 6 else 0
        want[c.port_call_id] = (since, pytest.approx(hours))
    return want


def test_waits_of_the_feed(spark, small_dir):
    m = jobs.model(spark, small_dir)
    want = waits_by_search(m.calls.collect(), m.tracks.collect(), m.ports.collect())
    got = jobs.anchorage_waits(spark, small_dir).collect()
    assert {r.port_call_id: (r.waiting_since, r.waiting_hours) for r in got} == want and len(got) == len(want)
    assert any(r.waiting_since for r in got)


def test_waits_between_calls(spark):
    """A made-up ship waits, calls, lies outside with a long silence, and calls at two overlapping ports at once."""
    at = lambda hours: START + dt.timedelta(hours=hours)
    ports = spark.createDataFrame([("A", 50.0, 5.0, 5.0), ("B", 50.01, 5.0, 5.0)], "port_code string, lat double, lon double, radius_km double")
    out, inn = 50.1, 50.0
    track = [(0, out, 0.1), (2, out, 0.1), (3, inn, 0.0), (5, inn, 0.0), (6, out, 0.4), (13, out, None), (14, out, 0.2), (14.5, 52.0, 0.0), (15, inn, 0.0), (17, inn, 0.0)]
    tracks = spark.createDataFrame([(1, at(h), lat, 5.0, s, lat == 52.0) for h, lat, s in track], "mmsi long, observed_at timestamp_ntz, lat double, lon double, sog_knots double, is_position_spike boolean")
    calls = [("a1", 1, "A", at(3), at(5)), ("a2", 1, "A", at(15), at(17)), ("b2", 1, "B", at(15), at(17))]
    calls = spark.createDataFrame(calls, "port_call_id string, mmsi long, port_code string, entered_at timestamp_ntz, exited_at timestamp_ntz")
    got = {r.port_call_id: (r.waiting_since, r.waiting_hours) for r in anchorage_waits(calls, tracks, ports).collect()}
    assert got == {"a1": (at(0), 3.0), "a2": (at(6), 1.0), "b2": (at(6), 1.0)}
    assert got == waits_by_search(calls.collect(), tracks.collect(), ports.collect())


def test_names_over_time(spark, odd_dir):
    made_up = [(1, 0, "B"), (1, 1, "A"), (1, 30, None), (1, 50, "A"), (1, 75, "C"), (1, 100, "A"), (2, 0, None), (3, 5, "é"), (3, 6, "z"), (3, 7, "é")]
    rows = spark.createDataFrame([(m, START + dt.timedelta(hours=h), n) for m, h, n in made_up], "mmsi long, observed_at timestamp_ntz, vessel_name string")
    day = lambda n: START.date() + dt.timedelta(days=n)
    got = {tuple(r) for r in name_history(rows).collect()}
    assert got == {(1, "A", day(0), day(2)), (1, "C", day(3), day(3)), (1, "A", day(4), None), (3, "é", day(0), None)}

    names = {}
    for r in jobs.clean_positions(spark, odd_dir).where("vessel_name IS NOT NULL").collect():
        names.setdefault((r.mmsi, r.observed_at.date()), Counter())[r.vessel_name] += 1
    history = jobs.vessel_name_history(spark, odd_dir).collect()
    for (mmsi, on), counted in names.items():
        valid = [r.vessel_name for r in history if r.mmsi == mmsi and r.valid_from <= on and (r.valid_to is None or on <= r.valid_to)]
        assert valid == [min(counted, key=lambda n: (-counted[n], n))]
    assert {r.mmsi for r in history} == {mmsi for mmsi, _ in names}


def test_cargo_ships_score_higher(spark, mid_dir):
    got = jobs.likely_cargo_ships(spark, mid_dir).collect()
    inside, outside = ([r.score for r in got if r.known_in_scope is x] for x in (True, False))
    assert sum((a > b) + (a == b) / 2 for a in inside for b in outside) >= 0.9 * len(inside) * len(outside)
    assert all(0 <= r.score <= 1 for r in got)


def test_own_type_never_counts(spark, odd_dir):
    m = jobs.model(spark, odd_dir)
    vessels, positions = m.vessels.checkpoint(), m.positions
    score = lambda table: {r.mmsi: r.score for r in likely_in_scope(positions, table).collect()}
    before = score(vessels)
    for mmsi in sorted(before)[:3]:
        for kind in (None, 30, 75):
            told = vessels.withColumn("vessel_type_code", F.when(F.col("mmsi") == mmsi, F.lit(kind).cast("int")).otherwise(F.col("vessel_type_code")))
            assert math.isclose(score(told)[mmsi], before[mmsi])
    one = sorted(before)[0]
    alone = vessels.withColumn("vessel_type_code", F.when(F.col("mmsi") == one, 75).otherwise(30))
    found = score(alone)
    assert found[one] is None and all(s is not None for mmsi, s in found.items() if mmsi != one)
