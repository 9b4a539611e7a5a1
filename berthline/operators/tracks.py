"""Vessel profiles, in-scope tracks, position spikes and identity conflicts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from berthline.functions.geo import haversine_km
from berthline.functions.numeric import seconds_between
from berthline.operators.windows import with_neighbours
from berthline.params import DEFAULT_RULES, KM_PER_NAUTICAL_MILE, Rules


def vessel_profiles(positions: DataFrame) -> DataFrame:
    """One row per vessel with its most common attributes.

    Type, name and IMO number are each the most frequent non-NULL value of
    the vessel's positions, ties going to the smallest value; length is the
    largest; ``ping_count`` counts all positions.
    """
    return positions.groupBy("mmsi").agg(
        F.mode("vessel_type_code", deterministic=True).alias("vessel_type_code"),
        F.mode("vessel_name", deterministic=True).alias("vessel_name"),
        F.mode("imo", deterministic=True).alias("imo"),
        F.max("length_m").alias("length_m"),
        F.count(F.lit(1)).alias("ping_count"),
    )


def in_scope(positions: DataFrame, vessels: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Every position of vessels whose profile type is in scope.

    Scope is per vessel: a ping with a missing or odd type of its own stays
    when the vessel's most common type is in range.
    """
    scoped = vessels.where(F.col("vessel_type_code").between(rules.scope_type_min, rules.scope_type_max))
    return positions.join(scoped.select("mmsi"), "mmsi", "left_semi")


def _implied_knots(lat1, lon1, t1, lat2, lon2, t2):
    """Great-circle speed in knots between two fixes; NULL if no time passed."""
    km = haversine_km(lat1, lon1, lat2, lon2)
    hours = seconds_between(t1, t2) / F.lit(3600.0)
    return F.try_divide(km / F.lit(KM_PER_NAUTICAL_MILE), hours)


def leg_speeds(positions: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Add implied speeds from the previous and to the next position.

    Neighbours are taken along the vessel's whole track, across days and
    ports; the ends of a track get NULL.
    """
    n = with_neighbours(
        positions,
        keys=["mmsi"],
        order=["observed_at"],
        values=["lat", "lon", "observed_at"],
        bucket_seconds=rules.track_bucket_seconds,
    )
    lat, lon, t = F.col("lat"), F.col("lon"), F.col("observed_at")
    return n.select(
        *positions.columns,
        _implied_knots(F.col("prev_lat"), F.col("prev_lon"), F.col("prev_observed_at"), lat, lon, t).alias(
            "knots_from_prev"
        ),
        _implied_knots(lat, lon, t, F.col("next_lat"), F.col("next_lon"), F.col("next_observed_at")).alias(
            "knots_to_next"
        ),
    )


def flag_spikes(legs: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """A position is a spike when both legs exceed the plausible speed.

    Never NULL: a missing leg (first or last ping) means no spike.
    """
    limit = F.lit(float(rules.max_plausible_knots))
    spike = F.coalesce((F.col("knots_from_prev") > limit) & (F.col("knots_to_next") > limit), F.lit(False))
    return legs.withColumn("is_position_spike", spike)


def position_tracks(positions: DataFrame, vessels: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """In-scope positions with leg speeds and the spike flag."""
    return flag_spikes(leg_speeds(in_scope(positions, vessels, rules), rules), rules)


def vessel_day_jumps(tracks: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Impossible incoming jumps and spikes per vessel and calendar day.

    Only days with at least one jump appear.
    """
    jump = F.col("knots_from_prev") > F.lit(float(rules.max_plausible_knots))
    return (
        tracks.groupBy("mmsi", F.to_date("observed_at").alias("day"))
        .agg(F.count_if(jump).alias("jumps"), F.count_if(F.col("is_position_spike")).alias("spikes"))
        .where(F.col("jumps") > 0)
    )


def identity_conflicts(tracks: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Vessel-days with more than the allowed number of impossible jumps.

    Spikes are included: each isolated spike makes two jumps. A jump is
    dated by its arriving position.
    """
    jump = F.col("knots_from_prev") > F.lit(float(rules.max_plausible_knots))
    return (
        tracks.where(jump)
        .groupBy("mmsi", F.to_date("observed_at").alias("conflict_date"))
        .agg(F.count(F.lit(1)).alias("impossible_jumps"))
        .where(F.col("impossible_jumps") > rules.max_jumps_per_day)
    )


def trusted_pings(tracks: DataFrame, vessels: DataFrame) -> DataFrame:
    """Tracks without spikes, with the vessel's profile type as ``vessel_type``."""
    types = vessels.select("mmsi", F.col("vessel_type_code").alias("vessel_type"))
    return tracks.where(~F.col("is_position_spike")).join(types, "mmsi", "inner")
