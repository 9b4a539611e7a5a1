"""Cleaning of landed reports into positions: one row per vessel and time.

Order: drop incomplete rows, rename and clean text, keep valid
coordinates, flag implausible speed, then deduplicate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from berthline.functions.text import blank_to_null
from berthline.params import DEFAULT_RULES, Rules
from berthline.sources.feed import decode_points

POSITION_COLUMNS = [
    "mmsi",
    "observed_at",
    "lat",
    "lon",
    "sog_knots",
    "cog_deg",
    "heading_deg",
    "vessel_name",
    "imo",
    "call_sign",
    "vessel_type_code",
    "nav_status_code",
    "length_m",
    "width_m",
    "draft_m",
    "transceiver_class",
    "is_implausible_speed",
    "source_date",
]

# Preference among rows of one (mmsi, observed_at): lowest speed, then
# status, latitude, longitude and landed day, then the remaining columns in
# output order; ascending with NULLs last throughout.
DEDUP_PREFERENCE = [
    "sog_knots",
    "nav_status_code",
    "lat",
    "lon",
    "source_date",
    "cog_deg",
    "heading_deg",
    "vessel_name",
    "imo",
    "call_sign",
    "vessel_type_code",
    "length_m",
    "width_m",
    "draft_m",
    "transceiver_class",
    "is_implausible_speed",
]


def drop_incomplete(raw: DataFrame) -> DataFrame:
    """Drop reports without an id, a time or a geometry."""
    return raw.where(F.col("mmsi").isNotNull() & F.col("base_date_time").isNotNull() & F.col("geometry").isNotNull())


def standardize(raw: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Project feed columns onto the positions schema.

    Decodes the point if ``lat``/``lon`` are missing, trims the three text
    identifiers to NULL when blank (``transceiver`` is kept as is) and flags
    implausible reported speed.
    """
    if "lat" not in raw.columns or "lon" not in raw.columns:
        raw = decode_points(raw)
    return raw.select(
        F.col("mmsi"),
        F.col("base_date_time").alias("observed_at"),
        F.col("lat"),
        F.col("lon"),
        F.col("sog").alias("sog_knots"),
        F.col("cog").alias("cog_deg"),
        F.col("heading").alias("heading_deg"),
        blank_to_null(F.col("vessel_name")).alias("vessel_name"),
        blank_to_null(F.col("imo")).alias("imo"),
        blank_to_null(F.col("call_sign")).alias("call_sign"),
        F.col("vessel_type").alias("vessel_type_code"),
        F.col("status").alias("nav_status_code"),
        F.col("length").alias("length_m"),
        F.col("width").alias("width_m"),
        F.col("draft").alias("draft_m"),
        F.col("transceiver").alias("transceiver_class"),
        flag_speed(F.col("sog"), rules.implausible_sog_knots).alias("is_implausible_speed"),
        F.col("feed_date").alias("source_date"),
    )


def flag_speed(sog, knots: float):
    """True when reported speed exceeds ``knots``; NULL speed gives NULL."""
    return sog > F.lit(float(knots))


def valid_coordinates(pings: DataFrame) -> DataFrame:
    """Keep latitude in [-90, 90] and longitude in [-180, 180]; NULL fails."""
    return pings.where(F.col("lat").between(-90.0, 90.0) & F.col("lon").between(-180.0, 180.0))


def dedup_pings(pings: DataFrame) -> DataFrame:
    """Keep one row per (mmsi, observed_at), the first by ``DEDUP_PREFERENCE``.

    Asked as the first row of a window, for which Spark drops copies before the
    shuffle too, however many one key has. A grouped ``min`` over a struct would
    do so as well, but takes longer as it builds the struct for every row.
    """
    order = Window.partitionBy("mmsi", "observed_at").orderBy(*[F.asc_nulls_last(c) for c in DEDUP_PREFERENCE])
    return pings.withColumn("_place", F.row_number().over(order)).where(F.col("_place") == 1).select(*POSITION_COLUMNS)


def clean_positions(landed: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Landed reports to positions: complete, valid, flagged, deduplicated."""
    return dedup_pings(valid_coordinates(standardize(drop_incomplete(landed), rules)))
