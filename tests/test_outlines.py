"""Port outlines, range estimates and JSON landing against plain searches."""

import datetime as dt
import json
import random
import re
from fractions import Fraction

from pyspark.sql import functions as F

from berthline.operators.outlines import _sides, convex_hull, port_outlines
from berthline.plans import jobs
from berthline.operators import summaries
from berthline.session import fresh_dir


def inside(ring, x, y):
    """Whether a point is in or on a polygon, by the sides it lies on, whichever way the ring turns."""
    turns = [(bx - ax) * (y - ay) - (by - ay) * (x - ax) for (ax, ay), (bx, by) in zip(ring, [*ring[1:], ring[0]])]
    return all(t >= 0 for t in turns) or all(t <= 0 for t in turns)


def test_hulls_hold_all_points_and_no_more():
    chance = random.Random(6)
    for _ in range(200):
        points = [(chance.randrange(9), chance.randrange(9)) for _ in range(chance.randint(1, 20))]
        hull = convex_hull(points)
        if len(hull) > 2:
            assert set(hull) <= set(points) and all(inside(hull, *p) for p in points)
            assert not any(inside([c for c in hull if c != corner], *corner) for corner in hull if len(hull) > 3)
        else:
            assert len({Fraction(y - points[0][1], x - points[0][0]) if x != points[0][0] else None for x, y in points if (x, y) != points[0]}) <= 1


def test_sides_of_a_ring_are_worked_out_before_any_position(spark):
    square = "array(struct(0L AS x, 0L AS y), struct(2L AS x, 0L AS y), struct(2L AS x, 2L AS y), struct(0L AS x, 2L AS y)) AS ring"
    sides = spark.range(1).selectExpr(square).select(_sides("ring").alias("sides")).first().sides
    assert [tuple(side) for side in sides] == [(2, 0, 0), (0, 2, -4), (-2, 0, -4), (0, -2, 0)]


def test_outline_across_the_meridian(spark):
    ports = spark.createDataFrame([("AAAAA", 0.0, 179.99, 5.0), ("BBBBB", 10.0, 0.0, 5.0), ("CCCCC", 50.0, 0.0, 5.0)], "port_code string, lat double, lon double, radius_km double")
    rests = [(0.0, 179.95), (0.02, 179.95), (0.0, -179.99), (0.02, -179.99), (0.01, 179.95), (10.0, 0.0), (10.0, 0.01), (10.0, 0.02)]
    # In the middle, on an edge, on a corner, just outside, and beyond the meridian.
    others = [(1, 0.01, 180.0), (1, 0.02, 179.97), (2, 0.0, -179.99), (3, 0.02001, 179.97), (4, 0.01, -179.98)]
    got = port_outlines(spark.createDataFrame(rests, "lat double, lon double"), spark.createDataFrame(others, "mmsi long, lat double, lon double"), ports).collect()
    assert [(r.port_code, r.corners, r.positions_inside, r.ships_inside) for r in got] == [("AAAAA", 4, 3, 2)]
    assert "180.01000 0.00000" in got[0].outline


def test_outlines_of_a_feed(spark, odd_dir):
    m = jobs.model(spark, odd_dir)
    ports = {p.port_code: p for p in m.ports.collect()}
    everyone = [(r.mmsi, round(r.lon * 1e5), round(r.lat * 1e5)) for r in m.positions.select("mmsi", "lat", "lon").collect()]
    got = jobs.port_outlines(spark, odd_dir).collect()
    assert got
    for r in got:
        ring = [(round(float(x) * 1e5), round(float(y) * 1e5)) for x, y in re.findall(r"(-?[\d.]+) (-?[\d.]+)", r.outline)][:-1]
        assert len(ring) == r.corners
        centre = ports[r.port_code].lon * 1e5
        held = [mmsi for mmsi, x, y in everyone if inside(ring, x - 36_000_000 * round((x - centre) / 36e6), y)]
        assert (r.positions_inside, r.ships_inside) == (len(held), len(set(held)))


def test_any_range_from_daily_summaries(spark, odd_dir):
    rows = jobs.port_positions(spark, odd_dir).select("port_code", "mmsi", "sog_knots", "observed_at").checkpoint()
    root, middle = fresh_dir(spark, "summaries-test"), F.lit(dt.date(2025, 11, 9))
    early = F.to_date("observed_at") < middle
    summaries.store_summaries(rows.where(early), root)
    stored = {(r.port_code, r.day): r.ships for r in summaries.read_summaries(spark, root).collect()}
    summaries.store_summaries(rows.where(~early), root)
    assert stored.items() <= {(r.port_code, r.day): r.ships for r in summaries.read_summaries(spark, root).collect()}.items()

    seen = {}
    for r in rows.collect():
        seen.setdefault(r.port_code, {}).setdefault(r.observed_at.date(), []).append(r)
    got = {(r.port_code, r.first_day, r.last_day): r for r in summaries.range_estimates(summaries.read_summaries(spark, root)).collect()}
    assert set(got) == {(port, a, b) for port, days in seen.items() for a in days for b in days if a <= b}
    for (port, a, b), r in got.items():
        held = [x for day, some in seen[port].items() if a <= day <= b for x in some]
        ships, speeds = len({x.mmsi for x in held}), [x.sog_knots for x in held if x.sog_knots is not None]
        assert abs(r.ships - ships) <= max(1, 0.05 * ships)
        assert (r.median_speed is None) == (not speeds)
        if speeds:
            assert sum(v <= r.median_speed for v in speeds) >= 0.48 * len(speeds) and sum(v < r.median_speed for v in speeds) <= 0.52 * len(speeds)
