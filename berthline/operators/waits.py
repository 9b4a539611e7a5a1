"""Time that ships spend at anchor outside a port before they call there."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from berthline.functions.numeric import seconds_between
from berthline.operators.spatial import broadcast_if_small, match_ports
from berthline.operators.windows import last_before, with_neighbours
from berthline.params import DEFAULT_RULES, Rules

#: Stands before all reports, so that those before a ship's first call find that call too.
BEGINNING = "1900-01-01 00:00:00"


def next_arrivals(calls: DataFrame) -> DataFrame:
    """From each arrival of a ship on: when it will have left all calls so far (``left_at``) and when it ``arrives`` next.

    One more row per ship covers the time before its first call.
    """
    start = F.lit(BEGINNING).cast("timestamp_ntz")
    by_entry = Window.partitionBy("mmsi").orderBy("at")
    entries = calls.groupBy("mmsi", F.col("entered_at").alias("at")).agg(F.max("exited_at").alias("exit"))
    first = calls.select("mmsi", start.alias("at"), start.alias("exit")).distinct()
    left = F.max("exit").over(by_entry.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return entries.unionByName(first).select("mmsi", "at", left.alias("left_at"), F.lead("at").over(by_entry).alias("arrives"))


def anchorage_waits(calls: DataFrame, tracks: DataFrame, ports: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """For every port call, since when and for how many hours the ship waited at rest outside the port.

    A report counts if it lies after the ship left its earlier calls, outside
    the port's circle and within the ingest buffer around it. It stands for the
    time to the ship's next report, unless that is longer than the visit gap.
    Spikes are ignored. A call without such reports has no ``waiting_since``
    and 0 hours.
    """
    rows = tracks.where(~F.col("is_position_spike")).select("mmsi", "observed_at", "lat", "lon", "sog_knots")
    rows = with_neighbours(rows, ["mmsi"], ["observed_at"], ["observed_at"], rules.track_bucket_seconds)
    near = ports.withColumn("radius_km", F.col("radius_km") + F.lit(float(rules.ingest_buffer_km)))
    circles = broadcast_if_small(ports.select("port_code", "radius_km"), rules.max_broadcast_rows)
    resting = match_ports(rows.where(F.col("sog_knots") < F.lit(rules.at_rest_knots)), near, rules)
    outside = resting.join(circles, "port_code").where(F.col("distance_to_port_km") > F.col("radius_km"))

    bound = last_before(outside, next_arrivals(calls), ["mmsi"], "observed_at", "at", ["left_at", "arrives"], rules.track_bucket_seconds)
    silence = seconds_between(F.col("observed_at"), F.col("next_observed_at"))
    waits = (
        bound.where(F.col("observed_at") > F.col("left_at"))
        .groupBy("mmsi", "port_code", F.col("arrives").alias("entered_at"))
        .agg(
            F.min("observed_at").alias("waiting_since"),
            F.sum(F.when(silence <= F.lit(rules.visit_gap_seconds), silence / 3600).otherwise(0.0)).alias("waiting_hours"),
        )
    )
    return calls.join(waits, ["mmsi", "port_code", "entered_at"], "left").select(
        "port_call_id", "mmsi", "port_code", "entered_at", "waiting_since", F.coalesce("waiting_hours", F.lit(0.0)).alias("waiting_hours")
    )
