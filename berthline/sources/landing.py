"""Landing the feed into a raw layer partitioned by day.

Each landed day holds that feed day's near-port rows, every feed column
unchanged, as ZSTD Parquet under ``feed_date=YYYY-MM-DD``. Days are written
with dynamic partition overwrite: tasks write into a hidden staging folder
and each day is swapped in only when the job commits, so a failed run
leaves every day as it was, a rerun replaces exactly the days it lands, and
partition discovery never sees a half-written day. Restarting an
interrupted range needs no cleanup: landing is idempotent per day.
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from berthline.params import DEFAULT_RULES, Rules
from berthline.plans.model import landed_rows
from berthline.sources.feed import FEED_COLUMNS, FEED_SCHEMA, feed_paths, read_daily_files, read_raw


def day_range(start: dt.date, end: dt.date | None = None) -> list[dt.date]:
    """Every date from ``start`` to ``end`` inclusive; ``end`` defaults to ``start``."""
    end = start if end is None else end
    return [start + dt.timedelta(days=i) for i in range((end - start).days + 1)]


def feed_day_span(feed: DataFrame) -> list[dt.date]:
    """Every calendar day from the feed's first to its last ``feed_date``."""
    first, last = feed.agg(F.min("feed_date"), F.max("feed_date")).first()
    return [] if first is None else day_range(first, last)


def _write_days(rows: DataFrame, root: str, days: list[dt.date]) -> None:
    """Replace each of ``days`` by its ``rows``; a day without any is left with an empty file."""
    written = Observation()
    (
        rows.select(*FEED_COLUMNS)
        .observe(written, F.collect_set("feed_date").alias("days"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("compression", "zstd")
        .partitionBy("feed_date")
        .parquet(root)
    )
    none = rows.sparkSession.createDataFrame([], StructType([f for f in FEED_SCHEMA if f.name != "feed_date"]))
    for day in sorted(set(days) - set(written.get["days"] or [])):
        none.write.mode("overwrite").parquet(f"{root}/feed_date={day}")


def landed_counts(spark: SparkSession, root: str, days: list[dt.date]) -> DataFrame:
    """Rows stored per day of ``days`` in the layer (0 for an empty day)."""
    wanted = spark.createDataFrame([(d,) for d in days], "feed_date date")
    stored = read_raw(spark, root).groupBy("feed_date").agg(F.count(F.lit(1)).alias("landed_rows"))
    return (
        wanted.join(stored, "feed_date", "left")
        .select("feed_date", F.coalesce(F.col("landed_rows"), F.lit(0).cast("long")).alias("landed_rows"))
        .orderBy("feed_date")
    )


def land_days(
    spark: SparkSession,
    feed: DataFrame,
    ports: DataFrame,
    root: str,
    days: list[dt.date],
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Land the given feed days in one job and report the rows stored per day.

    All days with near-port rows are swapped in by one commit, then the others
    are emptied; days outside ``days`` are not touched.
    """
    if not days:
        return spark.createDataFrame([], "feed_date date, landed_rows bigint")
    landed = landed_rows(feed.where(F.col("feed_date").isin(days)), ports, rules)
    _write_days(landed, root, days)
    return landed_counts(spark, root, days)


def land_range(
    spark: SparkSession,
    feed: DataFrame,
    ports: DataFrame,
    root: str,
    start: dt.date,
    end: dt.date | None = None,
    days_per_job: int | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Land an inclusive range of days; ``end < start`` lands nothing.

    ``days_per_job`` splits the range into several commits, so a stop loses
    at most the batch in flight; rerunning the whole range afterwards gives
    the same layer as one uninterrupted run.
    """
    days = day_range(start, end) if end is None or end >= start else []
    step = days_per_job or max(len(days), 1)
    for i in range(0, len(days), step):
        land_days(spark, feed, ports, root, days[i : i + step], rules)
    return landed_counts(spark, root, days) if days else land_days(spark, feed, ports, root, [], rules)


def land_feed(spark: SparkSession, feed: DataFrame, ports: DataFrame, root: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Land every day from the feed's first to its last ``feed_date``."""
    return land_days(spark, feed, ports, root, feed_day_span(feed), rules)


def land_files(
    spark: SparkSession,
    template: str,
    ports: DataFrame,
    root: str,
    start: dt.date | None = None,
    end: dt.date | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Land every day from ``start`` to ``end`` that has a file, and report the rows stored per day.

    ``template`` names a day's file, with ``{year}`` and ``{date}``; the date
    in a file's name is the day of all its reports. Open ends take all files.
    """
    names = read_daily_files(spark, template.format(year="*", date="*")).inputFiles()
    found = {dt.date.fromisoformat(d) for name in names for d in re.findall(r"\d{4}-\d{2}-\d{2}", name.rsplit("/", 1)[-1])[:1]}
    days = sorted(d for d in found if (start is None or d >= start) and (end is None or d <= end))
    if not days:
        return spark.createDataFrame([], "feed_date date, landed_rows bigint")
    return land_days(spark, read_daily_files(spark, *feed_paths(template, days)), ports, root, days, rules)


def reland(
    spark: SparkSession,
    resend: DataFrame,
    ports: DataFrame,
    root: str,
    rules: Rules = DEFAULT_RULES,
) -> list[dt.date]:
    """Land each day found in a re-delivered file again, from that file alone.

    Returns the re-landed days. Other days of the layer stay as they are.
    """
    days = sorted(r[0] for r in resend.select("feed_date").distinct().collect() if r[0] is not None)
    land_days(spark, resend, ports, root, days, rules)
    return days
