"""Ships that fall silent while lying still, kept in Spark's state store.

A ship's reports form spells with no silence inside. The state of a ship is its
spells of the last weeks, each with its first time and its last report, so a
batch costs what its own reports cost, whatever came before. Every task first
turns its reports into spells, which leaves few rows to shuffle for an id with
millions of reports.

A late report can join two spells or start one between them; the silences that
this changes are written again or withdrawn. A ship's last spell has a timer: it
fires once the newest report of any ship is far enough ahead.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from berthline.operators.cleaning import drop_incomplete, valid_coordinates
from berthline.operators.spatial import near_ports, port_boxes
from berthline.params import DEFAULT_RULES, Rules
from berthline.session import shared_dir
from berthline.sources.feed import decode_points
from berthline.streaming.changes import ChangeTable
from berthline.streaming.source import drain, feed_stream

SECOND = 1_000_000
SPELL_SCHEMA = "mmsi long, since long, until long, knots double, status double, lat double, lon double"
STATE_SCHEMA = "spells array<struct<since: long, until: long, knots: double, status: double, lat: double, lon: double>>, raised boolean"
CHANGE_SCHEMA = "mmsi long, silent_from long, lat double, lon double, heard_again long, withdrawn boolean"
SILENCE_SCHEMA = "mmsi bigint, silent_from timestamp_ntz, lat double, lon double, heard_again timestamp_ntz, silent_hours double"


class Spell(NamedTuple):
    """Reports without a silence: the first time, and the last report. Times are in microseconds."""

    since: int
    until: int
    knots: float | None
    status: float | None
    lat: float
    lon: float

    def preference(self) -> tuple:
        """Order of copies of one report, as in the cleaned positions."""
        return self.knots is None, self.knots or 0.0, self.status is None, self.status or 0.0, self.lat, self.lon


def spells_of(gap: int):
    """A function from batches of reports to the spells inside each batch."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            rows = rows.sort_values(["mmsi", "until", "knots", "status", "lat", "lon"], na_position="last", ignore_index=True)
            rows = rows.drop_duplicates(["mmsi", "until"], ignore_index=True)
            begins = (rows["mmsi"].diff() != 0) | (rows["until"].diff() > gap)
            last = begins.shift(-1, fill_value=True)
            out = rows[last].copy()
            out["since"] = rows["until"][begins].to_numpy()
            yield out[["mmsi", "since", "until", "knots", "status", "lat", "lon"]]

    return run


def joined(spells: list[Spell], gap: int) -> list[Spell]:
    """Spells in order of time, with those joined that have no silence between them."""
    out: list[Spell] = []
    for spell in sorted(spells, key=lambda s: (s.since, s.until)):
        if not out or spell.since - out[-1].until > gap:
            out.append(spell)
        else:
            last = min((out[-1], spell), key=lambda s: (-s.until, s.preference()))
            out[-1] = last._replace(since=out[-1].since)
    return out


def silences(spells: list[Spell], raised: bool, at_rest: float) -> dict[int, tuple]:
    """Place and end of each silence that began at rest, by its start; the last one only once it is ``raised``."""
    ends = [spell.since for spell in spells[1:]] + [None]
    return {
        spell.until: (spell.lat, spell.lon, heard)
        for spell, heard in zip(spells, ends)
        if spell.knots is not None and spell.knots < at_rest and (heard is not None or raised)
    }


def track_silences(gap: int, horizon: int, at_rest: float):
    """The state function of one ship: merge new spells, then report which silences changed."""

    def run(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        old, raised = [], False
        if state.exists:
            stored, raised = state.get
            old = [Spell(*spell) for spell in stored]
        before = silences(old, raised, at_rest)
        found = (rows[list(Spell._fields)].astype(object) for rows in batches)
        new = [Spell(*row) for rows in found for row in rows.where(rows.notna(), None).itertuples(index=False)]
        spells = joined(old + new, gap)

        # The watermark trails the newest report of any ship by the horizon.
        watermark = state.getCurrentWatermarkMs() * 1000
        due = spells[-1].until + gap - horizon
        raised = due < watermark
        after = silences(spells, raised, at_rest)

        settled = sum(spell.until < watermark for spell in spells)
        state.update(([tuple(spell) for spell in spells[max(0, settled - 1) :]], raised))
        if not raised and spells[-1].knots is not None and spells[-1].knots < at_rest:
            state.setTimeoutTimestamp(max(due // 1000, watermark // 1000 + 1))
        changed = [(*key, at, *after[at], False) for at in after if before.get(at) != after[at]]
        changed += [(*key, at, None, None, None, True) for at in before if at not in after]
        if changed:
            yield pd.DataFrame(changed, columns=["mmsi", "silent_from", "lat", "lon", "heard_again", "withdrawn"]).astype({"heard_again": "Int64"})

    return run


def _time(micros: str):
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_add("MICROSECOND", F.col(micros), epoch)


def stream_silences(
    spark: SparkSession,
    source: str,
    ports: DataFrame,
    root: str,
    checkpoint: str,
    files_per_trigger: int = 1,
    rules: Rules = DEFAULT_RULES,
    latest_days: int = 30,
    compact_every: int = 50,
) -> ChangeTable:
    """Keep the silences of ships near ports current as feed files arrive; return their table.

    A silence follows a ship's report at rest when the next one is more than the
    visit gap away, or when there is none and other ships have been heard that
    much later. Reports may be up to ``latest_days`` late; Spark counts older
    ones as dropped by the watermark.
    """
    shared_dir(spark)
    gap, horizon = int(rules.visit_gap_seconds * SECOND), latest_days * 86_400 * SECOND
    table = ChangeTable(spark, root, SILENCE_SCHEMA, ["mmsi", "silent_from"])

    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    feed = decode_points(drop_incomplete(feed_stream(spark, source, files_per_trigger)))
    reports = valid_coordinates(near_ports(feed, port_boxes(ports, rules.ingest_buffer_km), rules=rules)).select(
        "mmsi",
        F.timestamp_diff("MICROSECOND", epoch, "base_date_time").alias("until"),
        F.col("sog").alias("knots"),
        F.col("status").cast("double").alias("status"),
        "lat",
        "lon",
    )
    spells = reports.mapInPandas(spells_of(gap), SPELL_SCHEMA).withColumn("heard", F.timestamp_micros("until"))
    changes = (
        spells.withWatermark("heard", f"{latest_days} days")
        .groupBy("mmsi")
        .applyInPandasWithState(
            track_silences(gap, horizon, rules.at_rest_knots), CHANGE_SCHEMA, STATE_SCHEMA, "update", GroupStateTimeout.EventTimeTimeout
        )
    )

    def apply(batch: DataFrame, batch_id: int) -> None:
        if batch_id and batch_id % compact_every == 0:
            table.fold(before=batch_id)
        hours = (F.col("heard_again") - F.col("silent_from")) / F.lit(3600.0 * SECOND)
        columns = [_time("silent_from").alias("silent_from"), "lat", "lon", _time("heard_again").alias("heard_again"), hours.alias("silent_hours")]
        changed = batch.select("mmsi", *columns, "withdrawn").checkpoint()
        if not changed.isEmpty():
            table.write(changed.where("NOT withdrawn"), changed, batch_id)

    drain(changes.writeStream.outputMode("update").foreachBatch(apply), checkpoint)
    return table
