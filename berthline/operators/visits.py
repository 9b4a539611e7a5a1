"""Port visits: sessions of a vessel's pings in one port, split at long gaps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from berthline.functions.numeric import add_seconds
from berthline.operators.windows import sessionize
from berthline.params import DEFAULT_RULES, Rules

VISIT_COLUMNS = [
    "visit_id",
    "mmsi",
    "port_code",
    "visit_seq",
    "entered_at",
    "exited_at",
    "position_count",
    "at_rest_hours",
    "first_at_rest_at",
    "last_at_rest_at",
    "vessel_type_code",
    "starts_at_window_edge",
    "ends_at_window_edge",
    "has_identity_conflict",
]


def data_window(positions: DataFrame) -> DataFrame:
    """First and last report time over all cleaned positions (one row)."""
    return positions.agg(F.min("observed_at").alias("data_start"), F.max("observed_at").alias("data_end"))


def visit_sessions(port_positions: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Number each vessel's visits to each port.

    Gaps to the neighbouring pings of the same vessel in the same port give
    ``seconds_since_prev`` and ``seconds_to_next``; a gap above the limit
    starts a new visit, an exact limit does not. Leaving the circle does
    not split a visit by itself.
    """
    keep = ["mmsi", "port_code", "observed_at", "sog_knots", "vessel_type"]
    cols = [c for c in keep if c in port_positions.columns]
    return sessionize(
        port_positions.select(*cols),
        keys=["mmsi", "port_code"],
        time_col="observed_at",
        gap_seconds=rules.visit_gap_seconds,
        bucket_seconds=rules.track_bucket_seconds,
    )


def summarize_visits(sessions: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Entry, exit, ping count, rest time and vessel type per visit.

    Each at-rest ping (speed strictly below the limit) earns the time to
    the next ping of its visit; the visit's last ping earns nothing.
    """
    at_rest = F.col("sog_knots") < F.lit(float(rules.at_rest_knots))
    earns = at_rest & (F.col("seconds_to_next") <= F.lit(rules.visit_gap_seconds))
    micros = F.when(earns, F.round(F.col("seconds_to_next") * F.lit(1e6)).cast("long")).otherwise(F.lit(0))
    return sessions.groupBy("mmsi", "port_code", "visit_seq").agg(
        F.min("observed_at").alias("entered_at"),
        F.max("observed_at").alias("exited_at"),
        F.count(F.lit(1)).alias("position_count"),
        (F.sum(micros).cast("double") / F.lit(3.6e9)).alias("at_rest_hours"),
        F.min(F.when(at_rest, F.col("observed_at"))).alias("first_at_rest_at"),
        F.max(F.when(at_rest, F.col("observed_at"))).alias("last_at_rest_at"),
        F.max("vessel_type").alias("vessel_type_code"),
    )


def visit_id(mmsi, port_code, entered_at):
    """Lower-case hex MD5 of ``mmsi|port_code|entered_at``."""
    return F.md5(F.concat_ws("|", mmsi.cast("string"), port_code, entered_at.cast("string")))


def flag_window_edges(visits: DataFrame, window: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Mark visits within the gap limit of the data's first or last report.

    The window bounds enter as scalar subqueries, computed once.
    """
    start = window.select("data_start").scalar()
    end = window.select("data_end").scalar()
    gap = rules.visit_gap_seconds
    return visits.withColumn("starts_at_window_edge", F.col("entered_at") <= add_seconds(start, gap)).withColumn(
        "ends_at_window_edge", F.col("exited_at") >= add_seconds(end, -gap)
    )


def flag_conflicts(visits: DataFrame, conflicts: DataFrame) -> DataFrame:
    """``has_identity_conflict``: the vessel has a conflict day within the visit's dates.

    An existence test, so a visit spanning several conflict days stays one row.
    """
    v = visits.alias("v")
    c = conflicts.alias("c")
    hit = (
        c.where(
            (F.col("c.mmsi") == F.col("v.mmsi").outer())
            & F.col("c.conflict_date").between(
                F.to_date(F.col("v.entered_at").outer()), F.to_date(F.col("v.exited_at").outer())
            )
        )
        .select(F.lit(1))
        .exists()
    )
    return v.select("v.*", hit.alias("has_identity_conflict"))


def port_visits(
    sessions: DataFrame,
    window: DataFrame,
    conflicts: DataFrame,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """One row per visit with id, rest time, window-edge and conflict flags."""
    visits = summarize_visits(sessions, rules)
    visits = visits.withColumn("visit_id", visit_id(F.col("mmsi"), F.col("port_code"), F.col("entered_at")))
    visits = flag_window_edges(visits, window, rules)
    visits = flag_conflicts(visits, conflicts)
    return visits.select(*VISIT_COLUMNS)
