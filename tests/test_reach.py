"""Cargo reach against a search call by call, and SQL functions against the library's own joins."""

import heapq
import math

import pytest
from pyspark.sql import functions as F

from berthline.functions.sql import register_functions
from berthline.operators.spatial import match_ports
from berthline.operators.traffic import cargo_reach
from berthline.plans import jobs


def reach(calls, voyages, hours):
    """(call, port): earliest arrival, by Dijkstra's search over every voyage."""
    out = {}
    for call, port, start in calls:
        best, heap = {port: start}, [(start, port)]
        while heap:
            at, here = heapq.heappop(heap)
            if at > best[here]:
                continue
            for origin, to, leaves, arrives in voyages:
                if origin == here and leaves >= at and (arrives - start).total_seconds() <= hours * 3600 and (to not in best or arrives < best[to]):
                    best[to] = arrives
                    heapq.heappush(heap, (arrives, to))
        out |= {(call, to): at for to, at in best.items() if to != port}
    return out


@pytest.mark.parametrize("hours", [60.0, 240.0])
def test_cargo_reaches_ports_in_time(spark, odd_dir, mid_dir, hours):
    for folder in (odd_dir, mid_dir):
        calls = jobs.port_calls(spark, folder).checkpoint()
        sailed = jobs.traffic.voyages(calls)
        want = reach(
            [(r.port_call_id, r.port_code, r.entered_at) for r in calls.collect()],
            [(r.from_port, r.to_port, r.departed_at, r.arrived_at) for r in sailed.collect()],
            hours,
        )
        got = cargo_reach(calls, sailed, hours).collect()
        assert {(r.port_call_id, r.to_port): r.reached_at for r in got} == want and len(got) == len(want)
    assert want


def test_sql_functions_match_the_library(spark, odd_dir):
    feed, ports = jobs.feed(spark, odd_dir), jobs.ports(spark, odd_dir)
    register_functions(spark, ports)
    feed.createOrReplaceTempView("reports_of_a_test")
    points = spark.sql("SELECT point_lon(geometry) AS lon, point_lat(geometry) AS lat FROM reports_of_a_test")
    own = jobs.decode_feed_points(spark, odd_dir).select("lon", "lat")
    assert points.exceptAll(own).isEmpty() and own.exceptAll(points).isEmpty()

    jobs.clean_positions(spark, odd_dir).createOrReplaceTempView("positions_of_a_test")
    asked = spark.sql(
        "SELECT mmsi, observed_at, port_code, distance_km(lat, lon, port_lat, port_lon) AS distance_km "
        "FROM (SELECT *, grid_cell(lat, lon) AS cell FROM positions_of_a_test), LATERAL ports_around(cell) WHERE distance_km(lat, lon, port_lat, port_lon) <= radius_km"
    )
    assert "NestedLoop" not in asked._jdf.queryExecution().executedPlan().toString()
    key = lambda rows, km: sorted((r.mmsi, r.observed_at, r.port_code, round(r[km], 9)) for r in rows.collect())
    assert key(asked, "distance_km") == key(jobs.geofence_matches(spark, odd_dir), "distance_to_port_km")


def test_distance_profile_counts_every_report(spark, odd_dir):
    ports = jobs.ports(spark, odd_dir)
    reports = jobs.decode_feed_points(spark, odd_dir).where("lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180")
    near = match_ports(reports.select("mmsi", "sog", "lat", "lon"), ports.withColumn("radius_km", F.col("radius_km") + 10.0))
    want = {}
    for r in near.collect():
        want.setdefault((r.port_code, math.floor(r.distance_to_port_km)), []).append(r)
    want = {k: (len(v), sum(r.sog is not None and r.sog < 0.5 for r in v), len({r.mmsi for r in v} - {None})) for k, v in want.items()}
    got = jobs.port_distance_profile(spark, odd_dir)
    assert {(r.port_code, r.km): (r.reports, r.at_rest, r.ships) for r in got.collect()} == want
