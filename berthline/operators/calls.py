"""Port calls: visits in which the vessel really stopped, with attributes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from berthline.functions.numeric import round_half_away, seconds_between
from berthline.params import DEFAULT_RULES, Rules

CALL_COLUMNS = [
    "port_call_id",
    "mmsi",
    "imo",
    "vessel_name",
    "vessel_group",
    "length_m",
    "port_code",
    "port_name",
    "entered_at",
    "first_at_rest_at",
    "last_at_rest_at",
    "exited_at",
    "time_in_port_hours",
    "at_rest_hours",
    "approach_minutes",
    "is_complete",
    "position_count",
]


def qualify_visits(visits: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Visits with enough (unrounded) rest and no identity conflict."""
    return visits.where(
        (F.col("at_rest_hours") >= F.lit(float(rules.min_rest_hours))) & ~F.col("has_identity_conflict")
    )


def vessel_group(type_code):
    """'cargo' for types 70-79, 'tanker' for 80-89, otherwise NULL."""
    return F.when(type_code.between(70, 79), F.lit("cargo")).when(type_code.between(80, 89), F.lit("tanker"))


def enrich_visits(visits: DataFrame, vessels: DataFrame, ports: DataFrame) -> DataFrame:
    """Add the vessel's IMO, name and length, its group and the port name."""
    v = vessels.select("mmsi", "imo", "vessel_name", "length_m")
    p = ports.select("port_code", "port_name")
    return (
        visits.join(v, "mmsi", "inner")
        .join(p, "port_code", "inner")
        .withColumn("vessel_group", vessel_group(F.col("vessel_type_code")))
    )


def port_calls(enriched: DataFrame) -> DataFrame:
    """Final call facts with rounded durations and the completeness flag."""
    hours = seconds_between(F.col("entered_at"), F.col("exited_at")) / F.lit(3600.0)
    approach = seconds_between(F.col("entered_at"), F.col("first_at_rest_at")) / F.lit(60.0)
    return enriched.select(
        F.col("visit_id").alias("port_call_id"),
        "mmsi",
        "imo",
        "vessel_name",
        "vessel_group",
        "length_m",
        "port_code",
        "port_name",
        "entered_at",
        "first_at_rest_at",
        "last_at_rest_at",
        "exited_at",
        round_half_away(hours, 2).alias("time_in_port_hours"),
        round_half_away(F.col("at_rest_hours"), 2).alias("at_rest_hours"),
        round_half_away(approach, 1).alias("approach_minutes"),
        (~(F.col("starts_at_window_edge") | F.col("ends_at_window_edge"))).alias("is_complete"),
        "position_count",
    )


def build_port_calls(
    visits: DataFrame, vessels: DataFrame, ports: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Qualify, enrich and finish visits into port calls."""
    return port_calls(enrich_visits(qualify_visits(visits, rules), vessels, ports))


def port_call_summary(calls: DataFrame) -> DataFrame:
    """Calls, complete calls, vessels, rest and mean complete stay per port and group."""
    complete = F.col("is_complete")
    return calls.groupBy("port_code", "vessel_group").agg(
        F.min("port_name").alias("port_name"),
        F.count(F.lit(1)).alias("calls"),
        F.count_if(complete).alias("complete_calls"),
        F.count_distinct("mmsi").alias("vessels"),
        F.sum("at_rest_hours").alias("at_rest_hours_total"),
        F.avg(F.when(complete, F.col("time_in_port_hours"))).alias("mean_time_in_port_hours"),
    )
