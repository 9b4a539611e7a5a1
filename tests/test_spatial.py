"""Geofence joins against a brute-force test of every ping and port."""

import math
import random

from berthline.functions.geo import haversine_km
from berthline.operators.spatial import match_ports, near_ports, port_boxes

PORTS = [
    # Made-up ports for the test: a busy one, an overlapping pair, one next
    # to the 180th meridian and one above 64 N.
    ("BUSY1", "Busy", 53.41, 8.27, 8.0),
    ("PAIRA", "Pair A", 40.0, 10.0, 5.0),
    ("PAIRB", "Pair B", 40.0 + 7.0 / 111.19, 10.0, 4.0),
    ("DATEL", "Dateline", -17.0, 179.95, 9.5),
    ("NORTH", "North", 69.65, 18.96, 6.0),
]


def python_km(a, b, c, d):
    p1, p2 = math.radians(a), math.radians(c)
    h = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(d - b) / 2) ** 2
    return 2 * 6371.0 * math.asin(math.sqrt(h))


def pings(n=3000, seed=3):
    rnd = random.Random(seed)
    out = []
    for i in range(n):
        _, _, lat, lon, r = rnd.choice(PORTS)
        dlat = rnd.uniform(-1, 1) * (r + 15) / 111.0
        dlon = rnd.uniform(-1, 1) * (r + 15) / (111.0 * math.cos(math.radians(lat)))
        x = lon + dlon
        if x > 180:
            x -= 360
        out.append((i, lat + dlat, x))
    return out


def test_match_ports_equals_brute_force(spark):
    ports = spark.createDataFrame(PORTS, "port_code string, port_name string, lat double, lon double, radius_km double")
    rows = pings()
    df = spark.createDataFrame(rows, "id long, lat double, lon double")
    got = {(r.id, r.port_code) for r in match_ports(df, ports).collect()}
    want = set()
    for i, la, lo in rows:
        for code, _, pla, plo, r in PORTS:
            if python_km(la, lo, pla, plo) <= r:
                want.add((i, code))
    assert got == want
    assert any(code == "DATEL" for _, code in got)
    assert len({i for i, c in got if c in ("PAIRA", "PAIRB")}) < sum(1 for _, c in got if c in ("PAIRA", "PAIRB"))


def test_near_ports_equals_brute_force(spark):
    ports = spark.createDataFrame(PORTS, "port_code string, port_name string, lat double, lon double, radius_km double")
    boxes = port_boxes(ports).collect()
    rows = pings() + [(99999, None, 8.27), (99998, 53.41, None)]
    df = spark.createDataFrame(rows, "id long, lat double, lon double")
    got = sorted(r.id for r in near_ports(df, port_boxes(ports)).collect())
    want = sorted(
        i
        for i, la, lo in rows
        if la is not None
        and lo is not None
        and any(b.min_lat <= la <= b.max_lat and b.min_lon <= lo <= b.max_lon for b in boxes)
    )
    assert got == want
