"""What is known of the ships themselves: their names over time, and the likely kind of those that don't tell it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from berthline.params import DEFAULT_RULES, Rules


def name_history(positions: DataFrame) -> DataFrame:
    """Each ship's names as ``mmsi``, ``vessel_name``, ``valid_from`` and ``valid_to`` (NULL for its last one).

    A day's name is the most frequent one of its reports, the smallest of
    equally frequent ones. Days without a name keep the name before them.
    """
    counted = positions.where(F.col("vessel_name").isNotNull()).groupBy("mmsi", F.to_date("observed_at").alias("day"), "vessel_name").count()
    daily = counted.groupBy("mmsi", "day").agg(F.min(F.struct(-F.col("count"), "vessel_name"))["vessel_name"].alias("vessel_name"))
    by_day = Window.partitionBy("mmsi").orderBy("day")
    renamed = daily.withColumn("before", F.lag("vessel_name").over(by_day)).where(~F.col("vessel_name").eqNullSafe(F.col("before")))
    return renamed.select("mmsi", "vessel_name", F.col("day").alias("valid_from"), F.date_sub(F.lead("day").over(by_day), 1).alias("valid_to"))


def _steps(value: Column, width: float, most: int) -> Column:
    """Which step of ``width`` a positive value lies in, ``most`` at most; -1 if it is missing."""
    return F.when(value > 0, F.least(F.floor(value / width), F.lit(most))).otherwise(-1).cast("int")


def ship_traits(positions: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """``mmsi`` and ``traits``: size, equipment and way of moving, each as the number of a coarse step."""
    share = lambda condition: F.avg(F.coalesce(condition, F.lit(False)).cast("double"))
    speed, under_way = F.col("sog_knots"), F.col("sog_knots").between(2.0, rules.implausible_sog_knots)
    traits = [
        _steps(F.max("length_m"), 20, 15),
        _steps(F.max("width_m"), 4, 12),
        _steps(F.max("draft_m"), 1, 15),
        F.round(share(F.col("transceiver_class") == "A")).cast("int"),
        F.max(F.col("imo").isNotNull()).cast("int"),
        _steps(F.avg(F.when(under_way, speed)), 2, 12),
        _steps(share(speed < rules.at_rest_knots), 0.2, 4),
        _steps(share(F.col("nav_status_code") == 1), 0.1, 5),
    ]
    return positions.groupBy("mmsi").agg(F.array(*traits).alias("traits"))


def likely_in_scope(positions: DataFrame, vessels: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """For every ship, whether its known type is in scope and the probability (``score``) that it belongs there.

    A naive Bayes model compares the ship's traits with those of ships of
    known type. The ship itself is taken off the counts, so what it says of
    its type never matters. Without another ship on either side there is no
    score.
    """
    kind = F.col("vessel_type_code")
    scope = F.when(kind != 0, kind.between(rules.scope_type_min, rules.scope_type_max)).alias("known_in_scope")
    ships = ship_traits(positions, rules).join(vessels.select("mmsi", scope), "mmsi")
    inside, outside = (F.coalesce(F.col("known_in_scope") == x, F.lit(False)).cast("long") for x in (True, False))
    rows = ships.select("mmsi", "known_in_scope", inside.alias("inside"), outside.alias("outside"), F.posexplode("traits").alias("trait", "step"))

    # A few steps for each trait, whatever the number of ships.
    counts = rows.groupBy("trait", "step").agg(F.sum("inside").alias("n_inside"), F.sum("outside").alias("n_outside"))
    whole = Window.partitionBy("trait")
    totals = [F.sum(f"n_{side}").over(whole).alias(f"all_{side}") for side in ("inside", "outside")]
    counts = counts.select("*", *totals, F.count("*").over(whole).alias("steps"))

    others = {side: F.col(f"all_{side}") - F.col(side) for side in ("inside", "outside")}
    alike = {side: (F.col(f"n_{side}") - F.col(side) + 1) / (others[side] + F.col("steps")) for side in others}
    found = rows.join(F.broadcast(counts), ["trait", "step"]).groupBy("mmsi", "known_in_scope").agg(
        F.sum(F.log(alike["inside"] / alike["outside"])).alias("evidence"),
        F.max(F.when((others["inside"] > 0) & (others["outside"] > 0), F.log(others["inside"] / others["outside"]))).alias("usual"),
    )
    return found.select("mmsi", "known_in_scope", (1 / (1 + F.exp(-F.col("usual") - F.col("evidence")))).alias("score"))
