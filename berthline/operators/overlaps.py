"""Time-overlap self-joins of one vessel's visits, and the trace around them.

A plain self-join on ``mmsi`` would pair every visit of a busy id with
every other. Instead each visit is exploded over the fixed-width time
buckets it spans and the join is an equi-join on (mmsi, bucket). A pair is
kept only in the bucket holding the later of the two entry times, which
lies inside both visits, so each pair comes out exactly once without a
``distinct``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from berthline.functions.numeric import add_seconds, epoch_bucket, round_half_away
from berthline.params import DEFAULT_RULES, Rules

PAIR_SIDE_COLUMNS = ["visit_id", "port_code", "entered_at", "exited_at", "position_count", "has_identity_conflict"]


def overlapping_visit_pairs(visits: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Pairs a, b of one vessel's visits with a.visit_id < b.visit_id that overlap.

    Overlap is strict (a.entered_at < b.exited_at and b.entered_at <
    a.exited_at), so visits that only touch are not paired. Output columns:
    ``mmsi`` and ``a_``/``b_`` prefixed copies of the side columns.
    """
    width = rules.overlap_bucket_seconds
    v = visits.select("mmsi", *PAIR_SIDE_COLUMNS)
    spans = v.withColumn(
        "_b",
        F.explode(F.sequence(epoch_bucket(F.col("entered_at"), width), epoch_bucket(F.col("exited_at"), width))),
    )
    a = spans.select(F.col("mmsi"), F.col("_b"), *[F.col(c).alias("a_" + c) for c in PAIR_SIDE_COLUMNS])
    b = spans.select(F.col("mmsi"), F.col("_b"), *[F.col(c).alias("b_" + c) for c in PAIR_SIDE_COLUMNS])
    pairs = a.join(b, ["mmsi", "_b"], "inner").where(
        (F.col("a_visit_id") < F.col("b_visit_id"))
        & (F.col("a_entered_at") < F.col("b_exited_at"))
        & (F.col("b_entered_at") < F.col("a_exited_at"))
        & (F.col("_b") == epoch_bucket(F.greatest(F.col("a_entered_at"), F.col("b_entered_at")), width))
    )
    return pairs.drop("_b")


def trusted_overlaps(pairs: DataFrame) -> DataFrame:
    """Overlapping pairs where neither visit is quarantined."""
    return pairs.where(~F.col("a_has_identity_conflict") & ~F.col("b_has_identity_conflict")).select(
        F.col("a_visit_id").alias("visit_id"), F.col("b_visit_id").alias("overlapping_visit_id")
    )


def reported_names(positions: DataFrame, vessels_of_interest: DataFrame) -> DataFrame:
    """Per vessel, its distinct non-NULL names sorted by code point, joined by ' / '."""
    names = (
        positions.where(F.col("vessel_name").isNotNull())
        .join(vessels_of_interest.select("mmsi").distinct(), "mmsi", "left_semi")
        .select("mmsi", "vessel_name")
        .distinct()
    )
    return names.groupBy("mmsi").agg(
        F.array_join(F.array_sort(F.collect_list("vessel_name")), " / ").alias("names_reported")
    )


def overlap_report(pairs: DataFrame, positions: DataFrame) -> DataFrame:
    """Every overlapping pair, quarantined ones included, with the vessel's names."""
    names = reported_names(positions, pairs)
    return (
        pairs.join(names, "mmsi", "left")
        .select(
            "mmsi",
            F.col("a_port_code").alias("a_port"),
            F.col("a_entered_at").alias("a_in"),
            F.col("a_exited_at").alias("a_out"),
            F.col("a_position_count").alias("a_pings"),
            F.col("b_port_code").alias("b_port"),
            F.col("b_entered_at").alias("b_in"),
            F.col("b_exited_at").alias("b_out"),
            F.col("b_position_count").alias("b_pings"),
            "names_reported",
        )
        .orderBy("mmsi", "a_in", "a_port", "b_port", "b_in")
    )


def overlap_windows(pairs: DataFrame) -> DataFrame:
    """For each overlapping pair, the span covering both visits.

    Keeps the pair's visit ids so a trace can tell windows apart.
    """
    return pairs.select(
        "mmsi",
        F.least("a_entered_at", "b_entered_at").alias("t_from"),
        F.greatest("a_exited_at", "b_exited_at").alias("t_to"),
        F.col("a_port_code").alias("a_port"),
        F.col("a_position_count").alias("a_pings"),
        F.col("b_port_code").alias("b_port"),
        F.col("b_position_count").alias("b_pings"),
        F.col("a_visit_id"),
        F.col("b_visit_id"),
    )


def overlap_trace(
    windows: DataFrame,
    tracks: DataFrame,
    port_positions: DataFrame,
    pad_hours: float = 1.0,
    k: int = 80,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """The first ``k`` track rows of each window, padded by ``pad_hours``.

    Spikes are included. Each row carries the port it matched (one row per
    match, NULL if none) and is kept when that is NULL or one of the pair's
    two ports. The range join runs on hour buckets of the padded span.
    """
    width = 3600
    pad = pad_hours * 3600.0
    w = windows.withColumns(
        {"_lo": add_seconds(F.col("t_from"), -pad), "_hi": add_seconds(F.col("t_to"), pad)}
    ).withColumn("_b", F.explode(F.sequence(epoch_bucket(F.col("_lo"), width), epoch_bucket(F.col("_hi"), width))))
    t = tracks.select(
        "mmsi", "observed_at", "lat", "lon", "sog_knots", "knots_from_prev", "knots_to_next", "is_position_spike"
    ).withColumn("_b", epoch_bucket(F.col("observed_at"), width))
    rows = w.join(t, ["mmsi", "_b"], "inner").where(F.col("observed_at").between(F.col("_lo"), F.col("_hi")))

    keys = rows.select("mmsi", "observed_at").distinct()
    matches = port_positions.select("mmsi", "observed_at", "port_code").join(keys, ["mmsi", "observed_at"], "left_semi")
    traced = rows.join(matches, ["mmsi", "observed_at"], "left").where(
        F.col("port_code").isNull() | (F.col("port_code") == F.col("a_port")) | (F.col("port_code") == F.col("b_port"))
    )
    rank = Window.partitionBy("a_visit_id", "b_visit_id").orderBy(
        F.col("observed_at"), F.col("port_code").asc_nulls_last()
    )
    return (
        traced.withColumn("_rank", F.row_number().over(rank))
        .where(F.col("_rank") <= k)
        .select(
            "mmsi",
            "t_from",
            "t_to",
            "observed_at",
            round_half_away(F.col("lat"), 3).alias("lat"),
            round_half_away(F.col("lon"), 3).alias("lon"),
            "sog_knots",
            "port_code",
            round_half_away(F.col("knots_from_prev"), 0).alias("kn_from_prev"),
            round_half_away(F.col("knots_to_next"), 0).alias("kn_to_next"),
            "is_position_spike",
        )
    )
