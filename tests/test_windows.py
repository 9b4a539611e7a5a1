"""The skew-safe per-key windows against a sort in plain Python."""

import datetime as dt
import random

from berthline.operators.windows import sessionize, with_buckets, with_neighbours


def random_track(seed=7):
    rnd = random.Random(seed)
    base = dt.datetime(2025, 11, 3)
    rows = []
    # One hot key spread over many hour buckets, and a few sparse keys with long gaps.
    t = 0
    for _ in range(600):
        t += rnd.choice([5, 60, 70, 184, 1800, 3599, 3600, 3601, 21600, 21601, 40000])
        rows.append((1, base + dt.timedelta(seconds=t), float(rnd.randint(0, 20))))
    for key in (2, 3, 4):
        t = rnd.randint(0, 5000)
        for _ in range(rnd.randint(1, 30)):
            t += rnd.choice([10, 7200, 30000])
            rows.append((key, base + dt.timedelta(seconds=t), float(rnd.randint(0, 20))))
    return rows


def test_neighbours_and_sessions_match_python(spark):
    rows = random_track()
    df = spark.createDataFrame(rows, "k long, t timestamp_ntz, v double")
    got = {
        (r.k, r.t): (r.prev_v, r.next_v)
        for r in with_neighbours(df, ["k"], ["t"], ["v"], bucket_seconds=3600).collect()
    }
    sess = {
        (r.k, r.t): (r.seconds_since_prev, r.seconds_to_next, r.visit_seq)
        for r in sessionize(df, ["k"], "t", gap_seconds=21600.0, bucket_seconds=3600).collect()
    }
    by_key = {}
    for k, t, v in rows:
        by_key.setdefault(k, []).append((t, v))
    for k, items in by_key.items():
        items.sort()
        seq = 1
        for i, (t, v) in enumerate(items):
            prev = items[i - 1] if i else None
            nxt = items[i + 1] if i + 1 < len(items) else None
            assert got[(k, t)] == (prev[1] if prev else None, nxt[1] if nxt else None)
            since = (t - prev[0]).total_seconds() if prev else None
            if since is not None and since > 21600.0:
                seq += 1
            to_next = (nxt[0] - t).total_seconds() if nxt else None
            assert sess[(k, t)] == (since, to_next, seq)


def test_neighbours_in_cut_buckets(spark):
    """Made-up rows of a busy key, several a minute in some hours, among the sparse ones of others."""
    rnd = random.Random(3)
    dense = [(5, dt.datetime(2025, 11, 3, h) + dt.timedelta(seconds=s), float(s)) for h in (0, 1, 23) for s in rnd.sample(range(3600), 300)]
    dense += [(5, dt.datetime(1969, 12, 31, 23, 30) + dt.timedelta(seconds=7 * i), float(i)) for i in range(400)]
    rows = sorted(random_track() + dense)
    df = spark.createDataFrame(rows, "k long, t timestamp_ntz, v double")
    cut = with_buckets(df, ["k"], "t", 3600, most_rows=50)
    sizes = [r["count"] for r in cut.groupBy("k", "_bucket").count().collect()]
    assert max(sizes) < 50
    got = with_neighbours(df, ["k"], ["t"], ["v"], bucket_seconds=3600, most_rows=50).orderBy("k", "t").collect()
    assert [(r.k, r.t, r.v) for r in got] == rows
    for before, row in zip([None, *got], got):
        same = before is not None and before.k == row.k
        assert row.prev_v == (before.v if same else None)
        if before is not None:
            assert before.next_v == (row.v if same else None)
