"""Small daily summaries of ports that answer questions about any range of days.

A summary holds a sketch of the ships seen and one of their speeds. Sketches of
several days merge into the sketch of all, in which a ship counts once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Registers of a ship sketch, as a power of two: a standard error of 0.8 percent.
SHIP_BITS = 14
#: Size of a speed sketch: ranks are off by less than half a percent.
SPEED_SIZE = 800


def daily_summaries(port_positions: DataFrame) -> DataFrame:
    """One row per port and day with its two sketches; days without a speed have an empty one."""
    return port_positions.groupBy("port_code", F.to_date("observed_at").alias("day")).agg(
        F.hll_sketch_agg("mmsi", SHIP_BITS).alias("ships"),
        F.kll_sketch_agg_double("sog_knots", SPEED_SIZE).alias("speeds"),
    )


def store_summaries(port_positions: DataFrame, root: str) -> None:
    """Store the summaries of the days at hand under ``root``; those of other days stay untouched."""
    (
        daily_summaries(port_positions)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("day")
        .parquet(root)
    )


def read_summaries(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema("port_code string, ships binary, speeds binary, day date").parquet(root)


def range_estimates(summaries: DataFrame) -> DataFrame:
    """Ships and median speed per port for every range between two days with reports, from summaries alone.

    Ranges that begin on one day grow by a day at a time, so each sketch is
    merged once for each first day.
    """
    firsts = summaries.select("port_code", F.col("day").alias("first_day"))
    grown = firsts.join(summaries, "port_code").where("first_day <= day")
    upto = Window.partitionBy("port_code", "first_day").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    merged = grown.select(
        "port_code",
        "first_day",
        F.col("day").alias("last_day"),
        F.hll_union_agg("ships").over(upto).alias("ships"),
        F.kll_merge_agg_double("speeds", SPEED_SIZE).over(upto).alias("speeds"),
    )
    median = F.when(F.kll_sketch_get_n_double("speeds") > 0, F.kll_sketch_get_quantile_double("speeds", F.lit(0.5)))
    return merged.select("port_code", "first_day", "last_day", F.hll_sketch_estimate("ships").alias("ships"), median.alias("median_speed"))
