"""The data-test suite over the derived tables.

``tables`` is anything with ``positions``, ``vessels``, ``port_positions``,
``visits``, ``calls`` and ``ports`` attributes: a lazy ``PortCallModel`` or
the ``SavedTables`` of a build. Every test's count is one small aggregate;
the union of all of them runs as one Spark job, and a failing test never
stops the others.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from berthline.operators import quality
from berthline.operators.overlaps import overlapping_visit_pairs, trusted_overlaps
from berthline.params import DEFAULT_RULES, Rules

# The columns that must be filled, as (table, column).
REQUIRED_COLUMNS = [
    ("positions", "mmsi"),
    ("positions", "observed_at"),
    ("positions", "lat"),
    ("positions", "lon"),
    ("vessels", "mmsi"),
    ("port_positions", "port_code"),
    ("calls", "port_call_id"),
    ("calls", "port_code"),
    ("calls", "vessel_group"),
    ("calls", "is_complete"),
]

# The columns that must not repeat, as (table, column).
UNIQUE_COLUMNS = [("vessels", "mmsi"), ("calls", "port_call_id")]

# Vessel groups a port call may carry.
ACCEPTED_GROUPS = ["cargo", "tanker"]


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), parts)


def _count(df: DataFrame, name: str) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("failures")).select(F.lit(name).alias("test_name"), "failures")


def not_null_violations(tables) -> DataFrame:
    """NULL rows in each required column (0 when none)."""
    return _union(
        [
            getattr(tables, t)
            .agg(F.count_if(F.col(c).isNull()).alias("null_rows"))
            .select(F.lit(t).alias("table_name"), F.lit(c).alias("column_name"), "null_rows")
            for t, c in REQUIRED_COLUMNS
        ]
    )


def unique_violations(tables) -> DataFrame:
    """Values repeating in a column that must be unique, as text."""
    return _union(
        [
            quality.check_unique(getattr(tables, t), c).select(
                F.lit(t).alias("table_name"),
                F.lit(c).alias("column_name"),
                F.col(c).cast("string").alias("value"),
                "occurrences",
            )
            for t, c in UNIQUE_COLUMNS
        ]
    )


def reference_violations(tables) -> DataFrame:
    """Port codes in port positions and calls that the ports table lacks."""
    return _union(
        [
            quality.check_references(getattr(tables, t), "port_code", tables.ports, "port_code").select(
                F.lit(label).alias("table_name"), "port_code", "rows"
            )
            for t, label in [("port_positions", "port_positions"), ("calls", "calls")]
        ]
    )


def accepted_value_violations(tables) -> DataFrame:
    """Vessel groups of calls other than the accepted ones."""
    return quality.check_accepted(tables.calls, "vessel_group", ACCEPTED_GROUPS)


def run_data_tests(tables, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Failing-row counts of the twenty data tests; 0 is a pass."""
    t = tables

    def known(df: DataFrame) -> DataFrame:
        missing = quality.check_references(df, "port_code", t.ports, "port_code")
        return missing.agg(F.coalesce(F.sum("rows"), F.lit(0).cast("long")).alias("failures"))

    parts = [
        _count(quality.check_not_null(t.positions, "mmsi"), "positions_mmsi_not_null"),
        _count(quality.check_not_null(t.positions, "observed_at"), "positions_observed_at_not_null"),
        _count(quality.check_not_null(t.positions, "lat"), "positions_lat_not_null"),
        _count(quality.check_not_null(t.positions, "lon"), "positions_lon_not_null"),
        _count(quality.check_one_ping(t.positions), "positions_one_ping"),
        _count(quality.check_unique(t.vessels, "mmsi"), "vessels_mmsi_unique"),
        _count(quality.check_not_null(t.vessels, "mmsi"), "vessels_mmsi_not_null"),
        _count(quality.check_not_null(t.port_positions, "port_code"), "port_positions_port_code_not_null"),
        known(t.port_positions).select(F.lit("port_positions_port_code_known").alias("test_name"), "failures"),
        _count(trusted_overlaps(overlapping_visit_pairs(t.visits, rules)), "visits_no_overlap"),
        _count(quality.check_visit_times(t.visits), "visits_times_ordered"),
        _count(quality.check_unique(t.calls, "port_call_id"), "calls_id_unique"),
        _count(quality.check_not_null(t.calls, "port_call_id"), "calls_id_not_null"),
        _count(quality.check_not_null(t.calls, "port_code"), "calls_port_code_not_null"),
        known(t.calls).select(F.lit("calls_port_code_known").alias("test_name"), "failures"),
        _count(quality.check_not_null(t.calls, "vessel_group"), "calls_vessel_group_not_null"),
        _count(quality.check_accepted(t.calls, "vessel_group", ACCEPTED_GROUPS), "calls_vessel_group_accepted"),
        _count(quality.check_not_null(t.calls, "is_complete"), "calls_is_complete_not_null"),
        _count(quality.check_milestones(t.calls), "calls_milestones_ordered"),
        _count(quality.check_port_overlap(t.ports, rules), "ports_no_overlap"),
    ]
    return _union(parts)
