"""Landing: one partition per day, reruns replace one day, empty days stay empty."""

import datetime as dt
import shutil

from pyspark.sql import functions as F

from berthline.plans import jobs
from berthline.session import fresh_dir
from berthline.sources.feed import read_daily_files, read_raw
from berthline.sources.landing import feed_day_span, land_days, land_range, landed_counts


def test_land_rerun_and_empty_day(spark, small_dir):
    feed, ports = jobs.feed(spark, small_dir), jobs.ports(spark, small_dir)
    root = fresh_dir(spark, "raw-test")
    days = feed_day_span(feed)
    first = {r.feed_date: r.landed_rows for r in land_days(spark, feed, ports, root, days).collect()}
    want = {r.feed_date: r["count"] for r in jobs.near_port_pings(spark, small_dir).groupBy("feed_date").count().collect()}
    assert first == {d: want.get(d, 0) for d in days}

    # Rerunning one day from a feed without its rows empties that day only.
    day = days[2]
    land_days(spark, feed.where(F.col("feed_date") != F.lit(day)), ports, root, [day])
    again = {r.feed_date: r.landed_rows for r in landed_counts(spark, root, days).collect()}
    assert again[day] == 0
    assert {d: n for d, n in again.items() if d != day} == {d: n for d, n in first.items() if d != day}

    # And landing it again restores it; the layer holds exactly the landed rows.
    land_days(spark, feed, ports, root, [day])
    stored = read_raw(spark, root)
    assert spark.read.parquet(root).count() == stored.count()
    landed = jobs.near_port_pings(spark, small_dir)
    assert stored.exceptAll(landed).count() == 0 and landed.exceptAll(stored).count() == 0


def test_days_outside_the_feed_land_empty(spark, small_dir):
    feed, ports = jobs.feed(spark, small_dir), jobs.ports(spark, small_dir)
    root = fresh_dir(spark, "raw-test")
    far = dt.date(2030, 1, 1)
    out = land_days(spark, feed, ports, root, [far]).collect()
    assert [(r.feed_date, r.landed_rows) for r in out] == [(far, 0)]


def test_reversed_range_lands_nothing(spark, small_dir):
    feed, ports = jobs.feed(spark, small_dir), jobs.ports(spark, small_dir)
    assert land_range(spark, feed, ports, fresh_dir(spark, "raw-test"), dt.date(2025, 1, 2), dt.date(2025, 1, 1)).count() == 0


def test_day_comes_from_the_file_name(spark, small_dir):
    root = fresh_dir(spark, "daily-test")
    one = jobs.feed(spark, small_dir).limit(5).drop("feed_date").coalesce(1)
    one.write.parquet(f"{root}/part")
    source = spark.read.parquet(f"{root}/part").inputFiles()[0].removeprefix("file:").removeprefix("//")
    shutil.copy(source, f"{root.removeprefix('file:')}/ais-2025-11-05.parquet")
    days = read_daily_files(spark, f"{root}/ais-2025-11-05.parquet").select("feed_date").distinct().collect()
    assert [r.feed_date for r in days] == [dt.date(2025, 11, 5)]
