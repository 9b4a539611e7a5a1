"""Feed outages and port calls that take them into account.

A receiver or regional feed outage leaves a port silent for hours. A
vessel in port through the outage then shows a gap longer than the visit
gap limit, which splits one stay into two visits, and a visit that begins
or ends next to the outage looks complete when its true edge is unknown.

Outages are found from the data alone. A port's silent spans are the gaps
between consecutive distinct report times of any vessel in its circle; a
span of at least ``outage_min_hours`` is an outage when at least
``outage_min_vessels`` vessels reported in the port both within
``outage_presence_minutes`` before it and within as long after it. Moored
vessels report every few minutes, so several of them falling silent at
once is the mark of a lost feed, not of quiet traffic. The gaps come from
the skew-safe bucketed windows, so a port holding a third of all pings is
still spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from berthline.functions.numeric import add_seconds, seconds_between
from berthline.operators.calls import CALL_COLUMNS, build_port_calls
from berthline.operators.spatial import broadcast_if_small
from berthline.operators.windows import sessionize
from berthline.params import DEFAULT_RULES, Rules
from berthline.session import saved

OUTAGE_COLUMNS = ["port_code", "outage_start", "outage_end", "silent_hours", "vessels_across"]


def feed_outages(port_pings: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Silent spans of each port with vessels present on both sides.

    ``port_pings`` holds ``mmsi``, ``port_code`` and ``observed_at``, one
    row per ping and port. ``outage_start`` and ``outage_end`` are the
    last report before and the first report after the silence. The pings are
    saved first, as the silences and the ships around them are all found in them.
    """
    port_pings = saved(port_pings.select("mmsi", "port_code", "observed_at"), "port-pings")
    times = port_pings.select("port_code", "observed_at").distinct()
    gaps = sessionize(
        times,
        keys=["port_code"],
        time_col="observed_at",
        gap_seconds=rules.outage_min_hours * 3600.0,
        bucket_seconds=rules.track_bucket_seconds,
    )
    min_gap = F.lit(rules.outage_min_hours * 3600.0)
    spans = gaps.where(F.col("seconds_since_prev") >= min_gap).select(
        "port_code",
        F.col("observed_at").alias("outage_end"),
        F.col("seconds_since_prev"),
    )
    spans = spans.select(
        "port_code",
        (F.col("outage_end") - F.make_dt_interval(secs=F.col("seconds_since_prev"))).alias("outage_start"),
        "outage_end",
        (F.col("seconds_since_prev") / F.lit(3600.0)).alias("silent_hours"),
    )
    reach = rules.outage_presence_minutes * 60.0
    s = broadcast_if_small(spans, rules.max_broadcast_rows).alias("s")
    p = port_pings.select("mmsi", "port_code", "observed_at").alias("p")
    before = (F.col("p.observed_at") >= add_seconds(F.col("s.outage_start"), -reach)) & (
        F.col("p.observed_at") <= F.col("s.outage_start")
    )
    after = (F.col("p.observed_at") >= F.col("s.outage_end")) & (
        F.col("p.observed_at") <= add_seconds(F.col("s.outage_end"), reach)
    )
    sides = (
        p.join(s, (F.col("p.port_code") == F.col("s.port_code")) & (before | after), "inner")
        .groupBy("s.port_code", "s.outage_start", "s.outage_end", "s.silent_hours", "p.mmsi")
        .agg(F.bool_or(before).alias("_before"), F.bool_or(after).alias("_after"))
    )
    return (
        sides.groupBy("port_code", "outage_start", "outage_end", "silent_hours")
        .agg(F.count_if(F.col("_before") & F.col("_after")).alias("vessels_across"))
        .where(F.col("vessels_across") >= F.lit(rules.outage_min_vessels))
        .select(*OUTAGE_COLUMNS)
    )


def join_split_visits(visits: DataFrame, outages: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Rejoin consecutive visits of a vessel in a port split only by an outage.

    The gap between one visit's exit and the next visit's entry, less the
    time it overlaps outages of that port, is compared with the visit gap
    limit. Joined visits keep the first part's id and entry and the last
    part's exit; counts and rest time add up (the outage itself earns no
    rest); ``merged_visits`` counts the parts.
    """
    gap = rules.visit_gap_seconds
    w = Window.partitionBy("mmsi", "port_code").orderBy("visit_seq")
    v = visits.withColumn("_prev_exit", F.lag("exited_at").over(w))
    o = broadcast_if_small(outages.select("port_code", "outage_start", "outage_end"), rules.max_broadcast_rows).alias(
        "o"
    )
    cond = (
        (F.col("v.port_code") == F.col("o.port_code"))
        & (F.col("o.outage_start") < F.col("v.entered_at"))
        & (F.col("o.outage_end") > F.col("v._prev_exit"))
    )
    overlap = seconds_between(
        F.greatest(F.col("v._prev_exit"), F.col("o.outage_start")),
        F.least(F.col("v.entered_at"), F.col("o.outage_end")),
    )
    hidden = (
        v.alias("v")
        .join(o, cond, "inner")
        .groupBy("v.visit_id")
        .agg(F.sum(overlap).alias("_hidden"))
    )
    joined = v.join(hidden, "visit_id", "left").withColumn(
        "_joins",
        F.col("_prev_exit").isNotNull()
        & (
            seconds_between(F.col("_prev_exit"), F.col("entered_at")) - F.coalesce(F.col("_hidden"), F.lit(0.0))
            <= F.lit(gap)
        ),
    )
    grouped = joined.withColumn(
        "_group", F.sum(F.when(F.col("_joins"), 0).otherwise(1)).over(w.rowsBetween(Window.unboundedPreceding, 0))
    )
    return grouped.groupBy("mmsi", "port_code", "_group").agg(
        F.min_by("visit_id", "visit_seq").alias("visit_id"),
        F.min("visit_seq").alias("visit_seq"),
        F.min("entered_at").alias("entered_at"),
        F.max("exited_at").alias("exited_at"),
        F.sum("position_count").alias("position_count"),
        F.sum("at_rest_hours").alias("at_rest_hours"),
        F.min("first_at_rest_at").alias("first_at_rest_at"),
        F.max("last_at_rest_at").alias("last_at_rest_at"),
        F.max("vessel_type_code").alias("vessel_type_code"),
        F.min_by("starts_at_window_edge", "visit_seq").alias("starts_at_window_edge"),
        F.max_by("ends_at_window_edge", "visit_seq").alias("ends_at_window_edge"),
        F.bool_or("has_identity_conflict").alias("has_identity_conflict"),
        F.count(F.lit(1)).alias("merged_visits"),
    ).drop("_group")


def flag_outage_edges(visits: DataFrame, outages: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """``next_to_outage``: the visit starts within the gap limit after, or ends
    within it before, an outage of its port (or overlaps one)."""
    gap = rules.visit_gap_seconds
    o = outages.alias("o")
    v = visits.alias("v")
    near = (
        o.where(
            (F.col("o.port_code") == F.col("v.port_code").outer())
            & (
                F.col("o.outage_end").between(
                    add_seconds(F.col("v.entered_at").outer(), -gap), F.col("v.exited_at").outer()
                )
                | F.col("o.outage_start").between(
                    F.col("v.entered_at").outer(), add_seconds(F.col("v.exited_at").outer(), gap)
                )
            )
        )
        .select(F.lit(1))
        .exists()
    )
    return v.select("v.*", near.alias("next_to_outage"))


def outage_aware_port_calls(
    visits: DataFrame,
    outages: DataFrame,
    vessels: DataFrame,
    ports: DataFrame,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Port calls from visits rejoined across outages, incomplete next to one.

    Columns: the port-call columns, then ``merged_visits`` and
    ``next_to_outage``.
    """
    merged = flag_outage_edges(join_split_visits(visits, outages, rules), outages, rules)
    calls = build_port_calls(merged, vessels, ports, rules)
    extra = merged.select(
        F.col("visit_id").alias("port_call_id"), "merged_visits", "next_to_outage"
    )
    return (
        calls.join(extra, "port_call_id", "inner")
        .withColumn("is_complete", F.col("is_complete") & ~F.col("next_to_outage"))
        .select(*CALL_COLUMNS, "merged_visits", "next_to_outage")
    )
