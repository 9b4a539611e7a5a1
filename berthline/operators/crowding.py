"""How many ships are at a port at a given moment.

A ship counts from a report until its next one or until the report is too old.
Counts change only at these moments, so the number at any time is a running
total of the changes: ships are never compared with each other, however many
are in port.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from berthline.functions.numeric import add_seconds
from berthline.operators.spatial import broadcast_if_small, match_ports
from berthline.operators.windows import last_before, running_totals, with_neighbours
from berthline.params import DEFAULT_RULES, Rules

MOMENT = 1e-6


def counts_over_time(changes: Sequence[tuple[Column, dict[str, Column]]], rows: DataFrame, key: str, bucket_seconds: int) -> DataFrame:
    """Running totals per ``key`` of what each row changes, as ``key``, ``at`` and a column for each count.

    ``changes`` lists a time and what is added then; counts not named stay.
    """
    names = list(dict.fromkeys(name for _, added in changes for name in added))
    none = F.lit(0)
    steps = [F.struct(at.alias("at"), *(added.get(n, none).cast("long").alias(n) for n in names)) for at, added in changes]
    step = rows.select(key, F.explode(F.array(*steps)).alias("step")).select(key, "step.*")
    return running_totals(step.groupBy(key, "at").agg(*(F.sum(n).alias(n) for n in names)), [key], "at", names, bucket_seconds)


def arrival_queue(calls: DataFrame, positions: DataFrame, ports: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """What each arriving ship found: others at rest in port, at rest outside it, and moving.

    A ship is where its last report at or before the arrival puts it, if that is
    at most the visit gap old and within the port's radius and ingest buffer.
    """
    near = ports.withColumn("radius_km", F.col("radius_km") + F.lit(float(rules.ingest_buffer_km)))
    reports = positions.select("mmsi", "observed_at", "lat", "lon", "sog_knots")
    reports = with_neighbours(reports, ["mmsi"], ["observed_at"], ["observed_at"], rules.track_bucket_seconds)
    circles = broadcast_if_small(ports.select("port_code", "radius_km"), rules.max_broadcast_rows)
    known = match_ports(reports, near, rules).join(circles, "port_code")

    at_rest = F.coalesce(F.col("sog_knots") < F.lit(rules.at_rest_knots), F.lit(False))
    inside = F.col("distance_to_port_km") <= F.col("radius_km")
    kinds = {"ships_in_port": at_rest & inside, "ships_waiting": at_rest & ~inside, "ships_moving": ~at_rest}
    until = F.least("next_observed_at", add_seconds(F.col("observed_at"), rules.visit_gap_seconds + MOMENT))
    changes = [
        (F.col("observed_at"), {n: kind.cast("long") for n, kind in kinds.items()}),
        (until, {n: -kind.cast("long") for n, kind in kinds.items()}),
    ]
    counts = counts_over_time(changes, known, "port_code", rules.track_bucket_seconds)
    arrivals = calls.select("port_call_id", "port_code", "entered_at", "mmsi")
    found = last_before(arrivals, counts, ["port_code"], "entered_at", "at", list(kinds), rules.track_bucket_seconds)

    # The arriving ship's own report at its entry is among them.
    own = positions.select("mmsi", F.col("observed_at").alias("entered_at"), at_rest.alias("_rests"))
    found = found.join(own, ["mmsi", "entered_at"])
    return found.select(
        "port_call_id",
        "port_code",
        "entered_at",
        (F.col("ships_in_port") - F.col("_rests").cast("long")).alias("ships_in_port"),
        "ships_waiting",
        (F.col("ships_moving") - (~F.col("_rests")).cast("long")).alias("ships_moving"),
    )


def rolling_ships(port_positions: DataFrame, hours: float = 24.0, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Ships and reports of the last ``hours`` at each time with a report in a port; older by exactly that is out."""
    reports = port_positions.select("port_code", "mmsi", "observed_at")
    reports = with_neighbours(reports, ["port_code", "mmsi"], ["observed_at"], ["observed_at"], rules.track_bucket_seconds)
    one, gone = F.lit(1), add_seconds(F.col("observed_at"), hours * 3600)
    changes = [
        (F.col("observed_at"), {"ships": one, "positions": one, "reports": one}),
        (F.least("next_observed_at", gone), {"ships": -one}),
        (gone, {"positions": -one}),
    ]
    counts = counts_over_time(changes, reports, "port_code", rules.track_bucket_seconds)
    moments = reports.select("port_code", F.col("observed_at").alias("at")).distinct()
    return counts.join(moments, ["port_code", "at"]).select("port_code", F.col("at").alias("observed_at"), "ships", "positions")
