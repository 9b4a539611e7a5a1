"""Vessel presence in port circles from a feed stream: hourly pings and sessions.

A presence key is one (port_code, mmsi, base_date_time) of a feed row with
an id, a time and a valid position inside the port's circle, for every
vessel type. Layout under one state folder:

``keys/key_day=D/batch=N``
    The keys first seen in batch N. A batch looks up only the report days
    it touches, so repeated and late copies are recognised without
    scanning the whole store.
``hourly``
    Keys per port and hour, replaced for the hours that a batch touches.
``sessions``
    The sessions of every (mmsi, port), replaced for the pairs that a batch
    brought new keys for.

The last two are change tables (``streaming.changes``).

New keys are first sessionised among themselves with the skew-safe
bucketed windows, then merged as intervals with the pair's stored
sessions, so a late report can join two sessions into one. Every write is
keyed by the batch id and reads only earlier batches, so a replayed batch
rewrites the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from berthline.functions.numeric import hour_start, seconds_between
from berthline.operators.cleaning import valid_coordinates
from berthline.operators.spatial import match_ports
from berthline.operators.windows import sessionize
from berthline.params import DEFAULT_RULES, Rules
from berthline.session import shared_dir
from berthline.sources.feed import decode_points
from berthline.streaming.changes import ChangeTable, read_table
from berthline.streaming.source import drain, feed_stream

KEY = ["port_code", "mmsi", "base_date_time"]
PAIR = ["mmsi", "port_code"]
HOUR = ["port_code", "window_start"]


def presence_keys(feed_rows: DataFrame, ports: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Distinct (port_code, mmsi, base_date_time) of feed rows inside a port circle."""
    rows = feed_rows.where(F.col("mmsi").isNotNull() & F.col("base_date_time").isNotNull())
    rows = valid_coordinates(decode_points(rows).select("mmsi", "base_date_time", "lat", "lon"))
    return match_ports(rows, ports, rules).select(*KEY).distinct()


def merge_sessions(intervals: DataFrame, gap_seconds: float) -> DataFrame:
    """Merge (mmsi, port_code, session_start, session_end, pings) intervals.

    Intervals closer than or equal to ``gap_seconds`` to everything before
    them join one session; pings add up, so the inputs must not share keys.
    """
    w = Window.partitionBy(*PAIR).orderBy("session_start", "session_end")
    reach = F.max("session_end").over(w.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.when(
        reach.isNull() | (seconds_between(reach, F.col("session_start")) > F.lit(gap_seconds)), 1
    ).otherwise(0)
    numbered = intervals.withColumn("_opens", opens).withColumn(
        "_seq", F.sum("_opens").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    return numbered.groupBy(*PAIR, "_seq").agg(
        F.min("session_start").alias("session_start"),
        F.max("session_end").alias("session_end"),
        F.sum("pings").cast("long").alias("pings"),
    ).drop("_seq")


def point_sessions(keys: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Sessions of distinct key times per (mmsi, port_code), split at long gaps."""
    seq = sessionize(
        keys.select(*PAIR, "base_date_time"),
        keys=PAIR,
        time_col="base_date_time",
        gap_seconds=rules.visit_gap_seconds,
        bucket_seconds=rules.track_bucket_seconds,
    )
    return seq.groupBy(*PAIR, "visit_seq").agg(
        F.min("base_date_time").alias("session_start"),
        F.max("base_date_time").alias("session_end"),
        F.count(F.lit(1)).alias("pings"),
    ).drop("visit_seq")


class PresenceStore:
    """The state folder of the hourly-pings and port-sessions stream."""

    def __init__(self, spark: SparkSession, root: str, ports: DataFrame, rules: Rules = DEFAULT_RULES):
        shared_dir(spark)
        self.spark = spark
        self.root = root
        self.ports = ports
        self.rules = rules
        self.hourly = ChangeTable(spark, f"{root}/hourly", "port_code string, window_start timestamp_ntz, pings bigint", HOUR)
        sessions = "mmsi bigint, port_code string, session_start timestamp_ntz, session_end timestamp_ntz, pings bigint"
        self._sessions = ChangeTable(spark, f"{root}/sessions", sessions, PAIR)

    def hourly_pings(self) -> DataFrame:
        """Distinct keys per port and UTC hour of report time."""
        return self.hourly.current()

    def sessions(self) -> DataFrame:
        """Current sessions of every (mmsi, port_code)."""
        return self._sessions.current()

    def compact(self, before: int | None = None) -> None:
        """Fold the changes of past batches into current tables, of those earlier than ``before`` if given."""
        self.hourly.fold(before)
        self._sessions.fold(before)

    def apply(self, feed_rows: DataFrame, batch_id: int, want_sessions: bool = True) -> None:
        """Fold one micro-batch of raw feed rows into the store."""
        keys = presence_keys(feed_rows, self.ports, self.rules).withColumn("key_day", F.to_date("base_date_time"))
        keys = keys.checkpoint()
        days = [r[0] for r in keys.select("key_day").distinct().collect()]
        if not days:
            return
        stored = read_table(self.spark, f"{self.root}/keys")
        if stored is not None:
            seen = stored.where(F.col("key_day").isin(days) & (F.col("batch") < batch_id)).select(*KEY)
            keys = keys.join(seen, KEY, "left_anti")
        keys = keys.checkpoint()
        (
            keys.withColumn("batch", F.lit(batch_id).cast("long"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .option("compression", "zstd")
            .partitionBy("key_day", "batch")
            .parquet(f"{self.root}/keys")
        )
        hourly = keys.groupBy("port_code", hour_start(F.col("base_date_time")).alias("window_start")).agg(
            F.count(F.lit(1)).alias("pings")
        )
        earlier = self.hourly.current(before=batch_id).join(hourly, HOUR, "left_semi")
        hourly = hourly.unionByName(earlier).groupBy(*HOUR).agg(F.sum("pings").alias("pings"))
        self.hourly.write(hourly, hourly, batch_id)
        if not want_sessions:
            return
        pairs = keys.select(*PAIR).distinct()
        earlier = self._sessions.current(before=batch_id).join(pairs, PAIR, "left_semi")
        merged = merge_sessions(point_sessions(keys, self.rules).unionByName(earlier), self.rules.visit_gap_seconds)
        self._sessions.write(merged, pairs, batch_id)


def stream_presence(
    spark: SparkSession,
    source: str,
    ports: DataFrame,
    root: str,
    checkpoint: str,
    want_sessions: bool = True,
    files_per_trigger: int = 1,
    rules: Rules = DEFAULT_RULES,
    compact_every: int = 50,
) -> PresenceStore:
    """Fold newly arrived feed files into the presence store under ``root``.

    Before every ``compact_every``-th batch, the changes of the earlier ones
    are folded together.
    """
    store = PresenceStore(spark, root, ports, rules)

    def apply(batch: DataFrame, batch_id: int) -> None:
        if batch_id and batch_id % compact_every == 0:
            store.compact(before=batch_id)
        store.apply(batch, batch_id, want_sessions)

    drain(feed_stream(spark, source, files_per_trigger).writeStream.foreachBatch(apply), checkpoint)
    return store
