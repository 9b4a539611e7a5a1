"""Streaming landing: near-port reports appended to the day-partitioned raw layer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from berthline.params import DEFAULT_RULES, Rules
from berthline.plans.model import landed_rows
from berthline.sources.feed import FEED_COLUMNS
from berthline.streaming.source import drain, feed_stream


def stream_land(
    spark: SparkSession,
    source: str,
    ports: DataFrame,
    root: str,
    checkpoint: str,
    files_per_trigger: int = 1,
    rules: Rules = DEFAULT_RULES,
) -> None:
    """Append the near-port rows of newly arrived feed files under their ``feed_date``.

    The Parquet file sink commits each micro-batch in its own log, so a
    restart from ``checkpoint`` neither loses nor repeats a row, and a
    reader of ``root`` sees only committed files. Repeated rows are kept as
    delivered; the near-port filter is a stateless broadcast join against
    the port boxes.
    """
    rows = landed_rows(feed_stream(spark, source, files_per_trigger), ports, rules).select(*FEED_COLUMNS)
    writer = (
        rows.writeStream.format("parquet")
        .option("path", root)
        .option("compression", "zstd")
        .partitionBy("feed_date")
        .outputMode("append")
    )
    drain(writer, checkpoint, None)


def streamed_day_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows stored per ``feed_date`` in a layer written by ``stream_land``."""
    return (
        spark.read.parquet(root)
        .groupBy("feed_date")
        .agg(F.count(F.lit(1)).alias("landed_rows"))
        .orderBy("feed_date")
    )
