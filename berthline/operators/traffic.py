"""What port calls tell about traffic: voyages, ships in port by hour, and changes between two builds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from berthline.functions.numeric import hour_start, seconds_between
from berthline.operators.calls import CALL_COLUMNS
from berthline.operators.spatial import broadcast_if_small
from berthline.operators.windows import last_before, running_totals
from berthline.params import DEFAULT_RULES, Rules
from berthline.session import shared_dir


def voyages(calls: DataFrame) -> DataFrame:
    """One row per pair of a ship's consecutive calls at different ports.

    Calls that overlap in time make no voyage, and neither do two calls in a
    row at one port: the ship then departs from the second.
    """
    order = Window.partitionBy("mmsi").orderBy("entered_at", "port_code")
    then = lambda column: F.lead(column).over(order)
    legs = calls.select(
        F.col("port_call_id").alias("from_call_id"),
        then("port_call_id").alias("to_call_id"),
        "mmsi",
        F.col("port_code").alias("from_port"),
        then("port_code").alias("to_port"),
        F.col("exited_at").alias("departed_at"),
        then("entered_at").alias("arrived_at"),
    )
    sailed = legs.where("from_port != to_port AND arrived_at >= departed_at")
    return sailed.withColumn("sailing_hours", seconds_between(F.col("departed_at"), F.col("arrived_at")) / 3600)


def port_occupancy(calls: DataFrame) -> DataFrame:
    """Ships, arrivals and departures per port and clock hour that a call touches, hours without reports included."""
    first, last = hour_start(F.col("entered_at")), hour_start(F.col("exited_at"))
    hours = calls.select(
        "port_code", "mmsi", first.alias("first"), last.alias("last"), F.explode(F.sequence(first, last, F.expr("INTERVAL 1 HOUR"))).alias("hour_start")
    )
    return hours.groupBy("port_code", "hour_start").agg(
        F.count_distinct("mmsi").alias("ships"),
        F.count_if(F.col("hour_start") == F.col("first")).alias("arrivals"),
        F.count_if(F.col("hour_start") == F.col("last")).alias("departures"),
    )


def call_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """The calls that differ between two builds, as ``added``, ``removed`` or ``changed``.

    Rows hold the values after, or for removed calls those before. To bring a
    copy up to date, delete the removed ids and insert or replace the rest.
    """
    old, new = (calls.select("port_call_id", F.struct(*CALL_COLUMNS).alias(side)) for calls, side in ((before, "old"), (after, "new")))
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("changed")
    differing = old.join(new, "port_call_id", "full").where(~F.col("old").eqNullSafe(F.col("new")))
    rows = differing.select(change.alias("change"), F.coalesce("new", "old").alias("call"))
    return rows.select("call.port_call_id", "change", *(f"call.{c}" for c in CALL_COLUMNS[1:]))


def _mirrored(time: str) -> Column:
    """A time turned around a fixed day, so that the next one comes last before it."""
    day = F.lit("2000-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_add("MICROSECOND", F.timestamp_diff("MICROSECOND", F.col(time), day), day)


def cargo_reach(calls: DataFrame, voyages: DataFrame, hours: float = 240.0, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Ports that cargo landed by a call reaches within ``hours``, changing ships, and its earliest arrival there.

    Each round sends cargo on from the ports where its arrival has just become
    earlier. It looks up, for each next port, the earliest arrival among all
    departures from then on, so a busy port's voyages are never paired with its
    calls. The search ends when no arrival improves; going in circles never does.
    """
    shared_dir(calls.sparkSession)
    route, day = ["from_port", "to_port"], 86_400
    departures = voyages.groupBy(*route, "departed_at").agg(F.min("arrived_at").alias("arrived_at")).withColumn("leaves", _mirrored("departed_at"))
    onward = running_totals(departures.select(*route, "leaves", "arrived_at"), route, "leaves", ["arrived_at"], day, least=True).checkpoint()
    routes = broadcast_if_small(onward.select(*route).distinct(), rules.max_broadcast_rows)

    start = F.col("entered_at")
    best = calls.select("port_call_id", F.col("port_code").alias("port"), start.alias("reached_at"), start.alias("landed_at")).checkpoint()
    moved, landed = best, best.select("port_call_id", F.col("port").alias("from_port"), "landed_at")
    while not moved.isEmpty():
        asked = moved.withColumnRenamed("port", "from_port").join(routes, "from_port").withColumn("ready", _mirrored("reached_at"))
        found = last_before(asked.drop("reached_at"), onward, route, "ready", "leaves", ["arrived_at"], day)
        found = found.where(seconds_between(F.col("landed_at"), F.col("arrived_at")) <= hours * 3600)
        found = found.groupBy("port_call_id", F.col("to_port").alias("port"), "landed_at").agg(F.min("arrived_at").alias("reached_at"))
        known = best.select("port_call_id", "port", F.col("reached_at").alias("known_at"))
        better = found.join(known, ["port_call_id", "port"], "left").where("known_at IS NULL OR reached_at < known_at")
        moved = better.select(best.columns).checkpoint()
        best = best.join(moved, ["port_call_id", "port"], "left_anti").select(best.columns).unionByName(moved).checkpoint()
    reached = best.join(landed.drop("landed_at"), "port_call_id").where("port != from_port")
    lasted = seconds_between(F.col("landed_at"), F.col("reached_at")) / 3600
    return reached.select("port_call_id", "from_port", F.col("port").alias("to_port"), "reached_at", lasted.alias("hours"))
