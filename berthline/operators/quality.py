"""Data-quality checks. Each returns its violations; an empty result passes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from berthline.functions.geo import haversine_km
from berthline.functions.numeric import seconds_between
from berthline.operators.spatial import broadcast_if_small, port_circle_cells
from berthline.params import DEFAULT_RULES, Rules


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows where ``column`` is NULL."""
    return df.where(F.col(column).isNull())


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Non-NULL values of ``column`` that occur more than once, with their counts."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") > 1)
    )


def check_references(child: DataFrame, column: str, parent: DataFrame, key: str) -> DataFrame:
    """Non-NULL child values missing from the parent key, with their row counts."""
    known = parent.select(F.col(key).alias("_key")).distinct()
    return (
        child.where(F.col(column).isNotNull())
        .join(known, F.col(column) == F.col("_key"), "left_anti")
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def check_accepted(df: DataFrame, column: str, values: Sequence[str]) -> DataFrame:
    """Non-NULL values outside ``values``, compared exactly, with their row counts."""
    return (
        df.where(F.col(column).isNotNull() & ~F.col(column).isin(list(values)))
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def check_one_ping(positions: DataFrame) -> DataFrame:
    """(mmsi, observed_at) pairs that occur more than once."""
    return (
        positions.groupBy("mmsi", "observed_at")
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > 1)
    )


def check_visit_times(visits: DataFrame) -> DataFrame:
    """Visits ending before they start, or resting longer than they last (+0.01 h)."""
    hours = seconds_between(F.col("entered_at"), F.col("exited_at")) / F.lit(3600.0)
    return visits.where(
        (F.col("exited_at") < F.col("entered_at")) | (F.col("at_rest_hours") > hours + F.lit(0.01))
    )


def check_milestones(calls: DataFrame) -> DataFrame:
    """Calls breaking entry <= first rest <= last rest <= exit (NULL comparisons pass)."""
    ordered = (
        (F.col("entered_at") <= F.col("first_at_rest_at"))
        & (F.col("first_at_rest_at") <= F.col("last_at_rest_at"))
        & (F.col("last_at_rest_at") <= F.col("exited_at"))
    )
    return calls.where(~ordered)


def check_port_overlap(ports: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Pairs of ports whose centres are closer than the sum of their radii.

    Two overlapping disks share a point, and that point's grid cell is
    touched by both, so candidates come from an equi-join on cells rather
    than from all pairs of ports.
    """
    k = rules.cells_per_degree
    cells = port_circle_cells(ports, k)
    a = cells.select(
        "_cx", "_cy", F.col("port_code").alias("port_code"),
        F.col("_port_lat").alias("a_lat"), F.col("_port_lon").alias("a_lon"), F.col("_port_radius_km").alias("a_r"),
    )
    b = broadcast_if_small(
        cells.select(
            "_cx", "_cy", F.col("port_code").alias("overlapping_port_code"),
            F.col("_port_lat").alias("b_lat"), F.col("_port_lon").alias("b_lon"), F.col("_port_radius_km").alias("b_r"),
        ),
        rules.max_broadcast_rows,
    )
    candidates = (
        a.join(b, ["_cx", "_cy"], "inner")
        .where(F.col("port_code") < F.col("overlapping_port_code"))
        .drop("_cx", "_cy")
        .distinct()
    )
    distance = haversine_km(F.col("a_lat"), F.col("a_lon"), F.col("b_lat"), F.col("b_lon"))
    return candidates.where(distance < F.col("a_r") + F.col("b_r")).select("port_code", "overlapping_port_code")
