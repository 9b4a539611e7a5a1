"""Cleaning and the one-row-per-key choice against plain Python."""

import datetime as dt
import random

from berthline.operators.cleaning import DEDUP_PREFERENCE, POSITION_COLUMNS, clean_positions
from berthline.sources.feed import FEED_SCHEMA
from tests.test_functions import wkb_point

T0 = dt.datetime(2025, 11, 5, 10, 0, 0)
DAY = dt.date(2025, 11, 5)


def feed_row(mmsi, t, lat=53.4, lon=8.3, sog=0.1, status=5, name=" NAME ", imo="", feed_date=DAY, geometry=True):
    geom = wkb_point(lon, lat) if geometry else None
    return (mmsi, t, geom, sog, 10.0, 511, name, imo, "  ", 70, status, 100.0, 20.0, None, "A", feed_date)


def test_cleaning_drops_and_renames(spark):
    rows = [
        feed_row(None, T0),
        feed_row(1, None),
        feed_row(1, T0, geometry=False),
        feed_row(1, T0 + dt.timedelta(seconds=1), lat=91.0, lon=181.0),
        feed_row(1, T0 + dt.timedelta(seconds=2), sog=102.3, name=" ACE ", imo="IMO1234567 "),
        feed_row(1, T0 + dt.timedelta(seconds=3), sog=None, name="   "),
    ]
    out = clean_positions(spark.createDataFrame(rows, FEED_SCHEMA)).orderBy("observed_at").collect()
    assert [r.observed_at for r in out] == [T0 + dt.timedelta(seconds=2), T0 + dt.timedelta(seconds=3)]
    first, second = out
    assert (first.vessel_name, first.imo, first.call_sign, first.is_implausible_speed) == ("ACE", "IMO1234567", None, True)
    assert (second.vessel_name, second.imo, second.is_implausible_speed) == (None, None, None)
    assert second.source_date == DAY
    assert list(out[0].asDict()) == POSITION_COLUMNS


def test_one_row_per_key_follows_the_preference(spark):
    rnd = random.Random(11)
    copies = {}
    rows = []
    for _ in range(400):
        key = rnd.randint(0, 40)
        mmsi, t = 1000 + key % 5, T0 + dt.timedelta(seconds=key)
        lat, lon = 53.4 + rnd.choice([0.0, 0.001]), 8.3 + rnd.choice([0.0, 0.002])
        sog, status = rnd.choice([None, 0.0, 0.1, 12.5]), rnd.choice([None, 0, 5])
        day = DAY + dt.timedelta(days=rnd.choice([0, 1]))
        rows.append(feed_row(mmsi, t, lat=lat, lon=lon, sog=sog, status=status, feed_date=day))
        copies.setdefault((mmsi, t), []).append((sog, status, lat, lon, day))
    out = clean_positions(spark.createDataFrame(rows, FEED_SCHEMA)).collect()
    got = {(r.mmsi, r.observed_at): (r.sog_knots, r.nav_status_code, r.lat, r.lon, r.source_date) for r in out}
    assert len(got) == len(out) and set(got) == set(copies)
    for key, versions in copies.items():
        # Ascending on each field in turn, NULLs last.
        best = min(versions, key=lambda v: tuple((x is None, x) for x in v))
        assert got[key] == best
    assert DEDUP_PREFERENCE[:5] == ["sog_knots", "nav_status_code", "lat", "lon", "source_date"]


def test_copies_are_dropped_before_the_shuffle(spark):
    rows = [feed_row(1, T0, sog=float(i)) for i in range(50)]
    plan = clean_positions(spark.createDataFrame(rows, FEED_SCHEMA))._jdf.queryExecution().executedPlan().toString()
    after, before = plan.split("Exchange hashpartitioning", 1)
    assert "WindowGroupLimit" in after and "WindowGroupLimit" in before
