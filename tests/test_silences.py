"""Silent ships from a stream, against a plain search of the whole feed's positions."""

import random

import pytest
from pyspark.sql import functions as F

from berthline.plans import jobs
from berthline.session import fresh_dir
from berthline.streaming.silences import Spell, joined, silences, stream_silences

HOURS = 6


def silent(positions):
    """(mmsi, silent_from, heard_again) of positions (mmsi, observed_at, knots), one ship after another."""
    ships = {}
    for mmsi, at, knots in positions:
        ships.setdefault(mmsi, {})[at] = knots
    end = max(at for _, at, _ in positions)
    out = set()
    for mmsi, reports in ships.items():
        times = sorted(reports)
        for at, after in zip(times, [*times[1:], None]):
            long = ((after or end) - at).total_seconds() > HOURS * 3600
            if long and reports[at] is not None and reports[at] < 0.5:
                out.add((mmsi, at, after))
    return out


def test_stream_equals_batch_after_every_wave(spark, odd_dir):
    feed, ports = jobs.feed(spark, odd_dir), jobs.ports(spark, odd_dir)
    days = sorted(r[0] for r in feed.select("feed_date").distinct().collect())
    incoming, root, checkpoint = (fresh_dir(spark, name) for name in ("incoming", "silences", "checkpoint"))
    for until in (4, 9, len(days)):
        for day in days[:until]:
            file = f"{incoming}/day={day}"
            feed.where(F.col("feed_date") == F.lit(day)).coalesce(1).write.mode("ignore").parquet(file)
        found = stream_silences(spark, incoming, ports, root, checkpoint, files_per_trigger=3).current()
        arrived = jobs.PortCallModel.from_feed(feed.where(F.col("feed_date").isin(days[:until])), ports).positions
        positions = {(r.mmsi, r.observed_at): r for r in arrived.select("mmsi", "observed_at", "sog_knots", "lat", "lon").collect()}
        rows = found.collect()
        assert {(r.mmsi, r.silent_from, r.heard_again) for r in rows} == silent([(r.mmsi, r.observed_at, r.sog_knots) for r in positions.values()])
        assert len({(r.mmsi, r.silent_from) for r in rows}) == len(rows)
        for r in rows:
            last = positions[r.mmsi, r.silent_from]
            assert (r.lat, r.lon) == (last.lat, last.lon)
            assert r.silent_hours == (r.heard_again and pytest.approx((r.heard_again - r.silent_from).total_seconds() / 3600))
    assert any(r.heard_again for r in rows) and not all(r.heard_again for r in rows)


def test_spells_join_in_any_order():
    chance = random.Random(2)
    for _ in range(300):
        times = [chance.randrange(60) for _ in range(chance.randint(1, 12))]
        reports = [Spell(t, t, chance.choice([None, 0.1, 0.4, 7.0]), None, float(t), 0.0) for t in times]
        whole = joined(reports, 6)
        parts = []
        for report in reports:
            parts = joined([*parts, report], 6)
        assert parts == whole
        best = {t: min((r for r in reports if r.until == t), key=Spell.preference) for t in times}
        ordered = sorted(best)
        want = {t: after for t, after in zip(ordered, ordered[1:]) if after - t > 6 and best[t].knots in (0.1, 0.4)}
        assert {t: heard for t, (_, _, heard) in silences(whole, False, 0.5).items()} == want
