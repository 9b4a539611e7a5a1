"""Building and saving the seven derived tables.

Each table is written as Parquet and read back before the next one is
computed, so every stage starts from stored data: lineage stays short, a
lost executor only repeats the current stage, and the frames that later
tables reuse (positions, vessels, tracks) are computed once. A rebuild
overwrites every table; a build that stopped part-way is simply run again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from berthline.operators.calls import build_port_calls
from berthline.operators.cleaning import clean_positions
from berthline.operators.spatial import match_ports
from berthline.operators.tracks import identity_conflicts, position_tracks, trusted_pings, vessel_profiles
from berthline.operators.visits import data_window, port_visits, visit_sessions
from berthline.params import DEFAULT_RULES, Rules
from berthline.plans.model import TABLE_NAMES


class SavedTables:
    """The derived tables stored under one folder, one sub-folder per table."""

    def __init__(self, spark: SparkSession, root: str, ports: DataFrame):
        self.spark = spark
        self.root = root
        self.ports = ports

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def table(self, name: str) -> DataFrame:
        if name not in TABLE_NAMES:
            raise KeyError(name)
        return self.spark.read.parquet(self.path(name))

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLE_NAMES:
            return self.table(name)
        raise AttributeError(name)

    def row_counts(self) -> DataFrame:
        """One row per table: ``table_name`` and ``rows``."""
        parts = [
            self.table(name).agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "rows")
            for name in TABLE_NAMES
        ]
        out = parts[0]
        for part in parts[1:]:
            out = out.unionByName(part)
        return out


def build_tables(
    spark: SparkSession,
    landed: DataFrame,
    ports: DataFrame,
    root: str,
    rules: Rules = DEFAULT_RULES,
) -> SavedTables:
    """Compute and save the seven derived tables from landed rows, replacing old ones."""
    saved = SavedTables(spark, root, ports)

    def save(name: str, df: DataFrame) -> DataFrame:
        df.write.mode("overwrite").option("compression", "zstd").parquet(saved.path(name))
        return saved.table(name)

    positions = save("positions", clean_positions(landed, rules))
    vessels = save("vessels", vessel_profiles(positions))
    tracks = save("tracks", position_tracks(positions, vessels, rules))
    conflicts = save("conflicts", identity_conflicts(tracks, rules))
    port_positions = save("port_positions", match_ports(trusted_pings(tracks, vessels), ports, rules))
    visits = save(
        "visits",
        port_visits(visit_sessions(port_positions, rules), data_window(positions), conflicts, rules),
    )
    save("calls", build_port_calls(visits, vessels, ports, rules))
    return saved
