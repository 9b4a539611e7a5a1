"""As-of joins, running totals, crowding and nearest ports against plain searches."""

import bisect
import datetime as dt
import math
import random

import pytest

from berthline.operators.nearest import nearest_ports
from berthline.operators.windows import last_before, running_totals
from berthline.plans import jobs

START = dt.datetime(2025, 1, 1)


def km(lat1, lon1, lat2, lon2):
    a, b, c, d = map(math.radians, (lat1, lon1, lat2, lon2))
    return 2 * 6371 * math.asin(math.sqrt(math.sin((c - a) / 2) ** 2 + math.cos(a) * math.cos(c) * math.sin((d - b) / 2) ** 2))


@pytest.fixture(scope="module")
def events(spark):
    """Made-up events, most of them of one key, with idle days between."""
    chance = random.Random(8)
    rows = sorted({(chance.choice([1, 1, 1, 1, 2, 3]), chance.randrange(9) * 90_000 + chance.randrange(9000)) for _ in range(400)})
    return [(k, START + dt.timedelta(seconds=s), chance.randrange(50)) for k, s in rows]


def test_last_row_before_each_row(spark, events):
    chance = random.Random(9)
    asked = [(i, chance.choice([1, 1, 2, 4]), START + dt.timedelta(seconds=chance.randrange(-9, 9 * 90_000))) for i in range(200)]
    asked += [(i, k, t) for i, (k, t, _) in enumerate(events[:50], 1000)]
    left = spark.createDataFrame(asked, "id long, k long, t timestamp_ntz")
    right = spark.createDataFrame(events, "k long, seen timestamp_ntz, v long")
    got = {r.id: r.v for r in last_before(left, right, ["k"], "t", "seen", ["v"], 3600).collect()}
    want = {i: max(((s, v) for key, s, v in events if key == k and s <= t), default=(None, None))[1] for i, k, t in asked}
    assert got == want and None in got.values()


def test_running_totals(spark, events):
    got = running_totals(spark.createDataFrame(events, "k long, t timestamp_ntz, v long"), ["k"], "t", ["v"], 3600).collect()
    assert len(got) == len(events)
    for r in got:
        assert r.v == sum(v for k, t, v in events if k == r.k and t <= r.t)


def test_arriving_ships_find_others_where_last_heard(spark, odd_dir):
    m = jobs.model(spark, odd_dir)
    ships, ports = {}, {p.port_code: p for p in m.ports.collect()}
    for p in m.positions.select("mmsi", "observed_at", "lat", "lon", "sog_knots").orderBy("observed_at").collect():
        ships.setdefault(p.mmsi, []).append(p)
    times = {mmsi: [p.observed_at for p in track] for mmsi, track in ships.items()}
    got = jobs.arrival_queue(spark, odd_dir).collect()
    calls = {c.port_call_id: c for c in m.calls.collect()}
    assert {r.port_call_id for r in got} == set(calls) and len(got) == len(calls) > 0
    for r in got:
        call, port, counts = calls[r.port_call_id], ports[r.port_code], [0, 0, 0]
        for mmsi, track in ships.items():
            at = bisect.bisect_right(times[mmsi], call.entered_at) - 1
            if mmsi == call.mmsi or at < 0 or call.entered_at - track[at].observed_at > dt.timedelta(hours=6):
                continue
            away = km(track[at].lat, track[at].lon, port.lat, port.lon)
            if away <= port.radius_km + 10:
                rests = track[at].sog_knots is not None and track[at].sog_knots < 0.5
                counts[(0 if away <= port.radius_km else 1) if rests else 2] += 1
        assert [r.ships_in_port, r.ships_waiting, r.ships_moving] == counts


def test_ships_of_the_last_day(spark, odd_dir):
    seen = {}
    for p in jobs.port_positions(spark, odd_dir).select("port_code", "observed_at", "mmsi").collect():
        seen.setdefault(p.port_code, []).append((p.observed_at, p.mmsi))
    want = {}
    for port, rows in seen.items():
        for at in {at for at, _ in rows}:
            last = [mmsi for then, mmsi in rows if dt.timedelta(0) <= at - then < dt.timedelta(hours=24)]
            want[port, at] = (len(set(last)), len(last))
    got = jobs.rolling_port_ships(spark, odd_dir).collect()
    assert {(r.port_code, r.observed_at): (r.ships_24h, r.positions_24h) for r in got} == want and len(got) == len(want)


@pytest.mark.parametrize("n", [2, 3, 40])
def test_nearest_ports_at_any_distance(spark, n):
    chance = random.Random(n)
    ports = [(f"P{i:02}", round(chance.uniform(-80, 80), 2), chance.choice([179.9, -179.9, 12.0, round(chance.uniform(-180, 180), 2)]), 5.0) for i in range(n)]
    ports[1:2] = [("P01", ports[0][1], ports[0][2], 5.0)]  # two ports at one place
    places = [(i, chance.uniform(-90, 90), chance.uniform(-180, 180)) for i in range(300)]
    places += [(-1, 90.0, 180.0), (-2, -90.0, -180.0), (-3, ports[0][1], ports[0][2]), (-4, 0.0, 180.0), (-5, 0.0, -180.0)]
    table = spark.createDataFrame(ports, "port_code string, lat double, lon double, radius_km double")
    got = {}
    for r in nearest_ports(spark.createDataFrame(places, "id long, lat double, lon double"), table).orderBy("id", "rank").collect():
        got.setdefault(r.id, []).append((r.port_code, r.distance_km))
    for i, lat, lon in places:
        want = sorted((km(lat, lon, p[1], p[2]), p[0]) for p in ports)[:3]
        assert [d for _, d in got[i]] == pytest.approx([d for d, _ in want], abs=1e-6)
        assert [code for code, _ in got[i]] == [code for _, code in want]
