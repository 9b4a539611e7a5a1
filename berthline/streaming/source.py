"""The feed as a file stream, and a helper that drains it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from berthline.sources.feed import FEED_SCHEMA


def feed_stream(spark: SparkSession, source: str, files_per_trigger: int = 1) -> DataFrame:
    """Feed files under ``source`` as a stream, oldest file first.

    The declared feed schema is used, so no file is sampled for inference.
    ``files_per_trigger`` bounds each micro-batch; files are taken in
    modification-time order, the order in which daily files arrive.
    """
    return (
        spark.readStream.schema(FEED_SCHEMA)
        .option("maxFilesPerTrigger", files_per_trigger)
        .option("latestFirst", "false")
        .option("recursiveFileLookup", "true")
        .parquet(source)
    )


def drain(writer: DataStreamWriter, checkpoint: str, name: str | None = None) -> None:
    """Run ``writer`` until every file present has been processed, then stop.

    Progress is kept under ``checkpoint``; calling again later with the
    same checkpoint processes only files that arrived since.
    """
    if name:
        writer = writer.queryName(name)
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"stream {name or query.id} failed: {query.exception()}")
