"""Readers for the AIS feed, the landed raw layer and the port table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from berthline.functions.geo import with_point_xy

# Declared schema of a daily AIS feed file (GeoParquet, WKB geometry).
FEED_SCHEMA = T.StructType(
    [
        T.StructField("mmsi", T.LongType()),
        T.StructField("base_date_time", T.TimestampNTZType()),
        T.StructField("geometry", T.BinaryType()),
        T.StructField("sog", T.DoubleType()),
        T.StructField("cog", T.DoubleType()),
        T.StructField("heading", T.IntegerType()),
        T.StructField("vessel_name", T.StringType()),
        T.StructField("imo", T.StringType()),
        T.StructField("call_sign", T.StringType()),
        T.StructField("vessel_type", T.IntegerType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("length", T.DoubleType()),
        T.StructField("width", T.DoubleType()),
        T.StructField("draft", T.DoubleType()),
        T.StructField("transceiver", T.StringType()),
        T.StructField("feed_date", T.DateType()),
    ]
)
FEED_COLUMNS = [f.name for f in FEED_SCHEMA.fields]

PORTS_SCHEMA = T.StructType(
    [
        T.StructField("port_code", T.StringType()),
        T.StructField("port_name", T.StringType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("lon", T.DoubleType()),
        T.StructField("radius_km", T.DoubleType()),
    ]
)


def feed_paths(template: str, days) -> list[str]:
    """Paths of daily feed files from a template with ``{year}`` and ``{date}``.

    ``{date}`` becomes the ISO date (``2025-11-05``) and ``{year}`` its
    year, so one template names every day's file on any file system.
    """
    return [template.format(year=d.year, date=d.isoformat()) for d in days]


def read_feed(spark: SparkSession, *paths: str) -> DataFrame:
    """Scan feed files (Parquet) with the declared feed schema."""
    return spark.read.schema(FEED_SCHEMA).parquet(*paths)


def read_daily_files(spark: SparkSession, *paths: str) -> DataFrame:
    """Scan daily files that carry no day column; ``feed_date`` is the ISO date in each file's name, NULL without one."""
    files = spark.read.schema(T.StructType(FEED_SCHEMA.fields[:-1])).parquet(*paths)
    day = F.regexp_extract("_metadata.file_name", r"(\d{4}-\d{2}-\d{2})", 1)
    return files.withColumn("feed_date", F.try_to_date(day))


def read_raw(spark: SparkSession, root: str) -> DataFrame:
    """Scan every landed day of the raw layer as one table.

    The layer is partitioned by ``feed_date``; partition discovery supplies
    that column, and hidden staging folders are ignored.
    """
    return spark.read.schema(FEED_SCHEMA).option("basePath", root).parquet(root).select(*FEED_COLUMNS)


def read_ports(spark: SparkSession, path: str) -> DataFrame:
    """Load the port geofences from Parquet, or from CSV with a header."""
    if path.lower().endswith(".csv"):
        return spark.read.schema(PORTS_SCHEMA).option("header", True).csv(path)
    return spark.read.schema(PORTS_SCHEMA).parquet(path)


def decode_points(pings: DataFrame, geometry: str = "geometry") -> DataFrame:
    """Add ``lon`` (the point's X) and ``lat`` (its Y) from WKB geometry."""
    return with_point_xy(pings, geometry, "lon", "lat")


def decoded_feed(pings: DataFrame) -> DataFrame:
    """Every feed column except geometry, then ``lon`` and ``lat``."""
    return decode_points(pings).select(*[c for c in FEED_COLUMNS if c != "geometry"], "lon", "lat")
