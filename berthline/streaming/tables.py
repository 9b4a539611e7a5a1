"""Derived tables kept current from a feed stream: positions, conflicts, calls.

Layout under one state folder:

``positions/<name>/observed_day=D``
    Cleaned positions, one row per (mmsi, observed_at). A micro-batch writes
    the report days it touches anew, each with the best row of every key among
    the stored and the new copies. Nothing written is changed later.
``days``
    For each report day, the folder that holds it and its first and last
    report time. A batch that stops before listing its days loses nothing.
``derived``
    Identity conflicts and port calls in one table, replaced vessel by vessel:
    a batch recomputes those of its vessels from all their stored positions,
    so a call that stops qualifying vanishes. The completeness flag of every
    call is re-derived from the current data window when the table is read.

``days`` and ``derived`` are change tables (``streaming.changes``): ``compact``
folds the changes of past batches into one current version of each.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from berthline.functions.numeric import add_seconds
from berthline.operators.calls import CALL_COLUMNS
from berthline.operators.cleaning import POSITION_COLUMNS, clean_positions, dedup_pings
from berthline.params import DEFAULT_RULES, Rules
from berthline.plans.model import PortCallModel, near_port_rows
from berthline.session import shared_dir
from berthline.sources.feed import FEED_SCHEMA
from berthline.streaming.changes import ChangeTable
from berthline.streaming.source import drain, feed_stream

CONFLICT_COLUMNS = ["mmsi", "conflict_date", "impossible_jumps"]
ALL_TABLES = ("positions", "conflicts", "calls")
CALLS_SCHEMA = (
    "port_call_id string, mmsi bigint, imo string, vessel_name string, vessel_group string, "
    "length_m double, port_code string, port_name string, entered_at timestamp_ntz, "
    "first_at_rest_at timestamp_ntz, last_at_rest_at timestamp_ntz, exited_at timestamp_ntz, "
    "time_in_port_hours double, at_rest_hours double, approach_minutes double, "
    "is_complete boolean, position_count bigint"
)


class StreamedTables:
    """The state folder of a positions/conflicts/calls stream."""

    def __init__(self, spark: SparkSession, root: str, ports: DataFrame, rules: Rules = DEFAULT_RULES):
        shared_dir(spark)
        self.spark = spark
        self.root = root
        self.ports = ports
        self.rules = rules
        days = "observed_day date, folder string, data_start timestamp_ntz, data_end timestamp_ntz"
        self.days = ChangeTable(spark, f"{root}/days", days, ["observed_day"])
        derived = f"kind string, {CALLS_SCHEMA}, conflict_date date, impossible_jumps bigint"
        self._derived = ChangeTable(spark, f"{root}/derived", derived, ["mmsi"])

    # Reading the current state.

    def positions(self, days: list[dt.date] | None = None) -> DataFrame:
        """The cleaned positions, of the given report days only if any are given."""
        listed = self.days.current()
        if days is not None:
            listed = listed.where(F.col("observed_day").isin(days))
        paths = [f"{self.root}/positions/{r.folder}/observed_day={r.observed_day}" for r in listed.collect()]
        schema = clean_positions(self.spark.createDataFrame([], FEED_SCHEMA)).schema
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def window(self) -> DataFrame:
        """The first and last report time of all positions."""
        return self.days.current().agg(F.min("data_start").alias("data_start"), F.max("data_end").alias("data_end"))

    def derived(self) -> DataFrame:
        """Port calls (kind ``call``) and identity conflicts (kind ``conflict``) in one table."""
        window, gap = self.window(), self.rules.visit_gap_seconds
        at_start = F.col("entered_at") <= add_seconds(window.select("data_start").scalar(), gap)
        at_end = F.col("exited_at") >= add_seconds(window.select("data_end").scalar(), -gap)
        return self._derived.current().withColumn("is_complete", F.when(F.col("kind") == "call", ~(at_start | at_end)))

    def conflicts(self) -> DataFrame:
        return self._derived.current().where("kind = 'conflict'").select(*CONFLICT_COLUMNS)

    def calls(self) -> DataFrame:
        return self.derived().where("kind = 'call'").select(*CALL_COLUMNS)

    # Applying one micro-batch.

    def apply(self, feed_rows: DataFrame, batch_id: int, tables: tuple[str, ...] = ALL_TABLES) -> None:
        """Fold one micro-batch of raw feed rows into the stored tables."""
        new = clean_positions(near_port_rows(feed_rows, self.ports, self.rules), self.rules)
        new = new.withColumn("observed_day", F.to_date("observed_at")).checkpoint()
        days = [r[0] for r in new.select("observed_day").distinct().collect()]
        if not days:
            return
        self._upsert_positions(new, days, batch_id)
        if not {"conflicts", "calls"} & set(tables):
            return

        touched = new.select("mmsi").distinct()
        affected = self.positions().join(touched, "mmsi", "left_semi")
        model = PortCallModel.from_positions(affected, self.ports, self.window(), self.rules)
        rows = model.conflicts.select(F.lit("conflict").alias("kind"), *CONFLICT_COLUMNS)
        if "calls" in tables:
            calls = model.calls.select(F.lit("call").alias("kind"), *CALL_COLUMNS)
            rows = calls.unionByName(rows, allowMissingColumns=True)
        else:
            rows = self._derived.none.unionByName(rows, allowMissingColumns=True)
        self._derived.write(rows, touched, batch_id)

    def _upsert_positions(self, new: DataFrame, days: list[dt.date], batch_id: int) -> None:
        """Write the touched report days anew with the best copy of every key, then list their folder."""
        rows = self.positions(days).unionByName(new.select(*POSITION_COLUMNS))
        merged = dedup_pings(rows).withColumn("observed_day", F.to_date("observed_at"))
        name = uuid.uuid4().hex
        merged.write.option("compression", "zstd").partitionBy("observed_day").parquet(f"{self.root}/positions/{name}")
        written = self.spark.read.parquet(f"{self.root}/positions/{name}").groupBy("observed_day")
        span = F.min("observed_at").alias("data_start"), F.max("observed_at").alias("data_end")
        listed = written.agg(F.lit(name).alias("folder"), *span)
        self.days.write(listed, listed, batch_id)

    def compact(self, before: int | None = None) -> None:
        """Fold the changes of past batches into current tables, of those earlier than ``before`` if given.

        Call it between runs of the stream, or with the number of the batch at
        hand. Compacting again, or after a stop in the middle, changes no row.
        """
        self.days.fold(before)
        self._derived.fold(before)


def stream_tables(
    spark: SparkSession,
    source: str,
    ports: DataFrame,
    root: str,
    checkpoint: str,
    tables: tuple[str, ...] = ALL_TABLES,
    files_per_trigger: int = 1,
    rules: Rules = DEFAULT_RULES,
    compact_every: int = 50,
) -> StreamedTables:
    """Fold newly arrived feed files into the tables under ``root``; return them.

    Before every ``compact_every``-th batch, the changes of the earlier ones
    are folded together.
    """
    state = StreamedTables(spark, root, ports, rules)

    def apply(batch: DataFrame, batch_id: int) -> None:
        if batch_id and batch_id % compact_every == 0:
            state.compact(before=batch_id)
        state.apply(batch, batch_id, tables)

    drain(feed_stream(spark, source, files_per_trigger).writeStream.foreachBatch(apply), checkpoint)
    return state
