"""Geofence operators: ingest boxes, the near-port filter and the port match.

Both joins against the ports are grid-cell equi-joins: each port is
exploded over the cells of a coarse lat/lon grid that its box or circle
touches, every ping computes its own cell, and the exact test runs only on
the few candidate ports that share the cell. The exploded port table is
broadcast only after its row count has been checked.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from berthline.functions.geo import haversine_km
from berthline.params import DEFAULT_RULES, EARTH_RADIUS_KM, KM_PER_DEGREE_LAT, Rules


def broadcast_if_small(small: DataFrame, max_rows: int) -> DataFrame:
    """Mark ``small`` for broadcast when it has at most ``max_rows`` rows.

    Larger tables are left to the planner, which then shuffles both sides.
    """
    return F.broadcast(small) if small.count() <= max_rows else small


def port_boxes(ports: DataFrame, buffer_km: float = DEFAULT_RULES.ingest_buffer_km) -> DataFrame:
    """One latitude/longitude box per port: radius plus buffer, 6 decimals.

    Half-height is reach/111 degrees and half-width that over cos(lat).
    Longitudes are not wrapped at the 180th meridian.
    """
    reach = F.col("radius_km") + F.lit(float(buffer_km))
    dlat = reach / F.lit(KM_PER_DEGREE_LAT)
    dlon = reach / (F.lit(KM_PER_DEGREE_LAT) * F.cos(F.radians("lat")))
    return ports.select(
        "port_code",
        F.bround(F.col("lat") - dlat, 6).alias("min_lat"),
        F.bround(F.col("lat") + dlat, 6).alias("max_lat"),
        F.bround(F.col("lon") - dlon, 6).alias("min_lon"),
        F.bround(F.col("lon") + dlon, 6).alias("max_lon"),
    )


def _box_cells(boxes: DataFrame, k: int) -> DataFrame:
    """Explode each box over the grid cells it touches (no wrapping)."""
    return (
        boxes.withColumn(
            "_cy",
            F.explode(F.sequence(F.floor(F.col("min_lat") * k), F.floor(F.col("max_lat") * k))),
        )
        .withColumn(
            "_cx",
            F.explode(F.sequence(F.floor(F.col("min_lon") * k), F.floor(F.col("max_lon") * k))),
        )
        .select("_cx", "_cy", "min_lat", "max_lat", "min_lon", "max_lon")
    )


def near_ports(
    pings: DataFrame,
    boxes: DataFrame,
    lat: str = "lat",
    lon: str = "lon",
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Keep each ping once if it lies in at least one box, edges included.

    Pings with a NULL coordinate are dropped.
    """
    k = rules.cells_per_degree
    cells = broadcast_if_small(_box_cells(boxes, k), rules.max_broadcast_rows)
    keyed = pings.withColumn("_px", F.floor(F.col(lon) * k)).withColumn("_py", F.floor(F.col(lat) * k))
    cond = (
        (keyed["_px"] == cells["_cx"])
        & (keyed["_py"] == cells["_cy"])
        & keyed[lat].between(cells["min_lat"], cells["max_lat"])
        & keyed[lon].between(cells["min_lon"], cells["max_lon"])
    )
    return keyed.join(cells, cond, "left_semi").drop("_px", "_py")


def _wrap_lon_cell(cell, k: int):
    """Longitude cell index folded into [-180k, 180k)."""
    return F.pmod(cell + F.lit(180 * k), F.lit(360 * k)) - F.lit(180 * k)


def port_circle_cells(ports: DataFrame, k: int) -> DataFrame:
    """Explode each port circle over every grid cell it can reach.

    The latitude band uses the exact angular radius plus a margin; the
    longitude span uses asin(sin d / cos lat), widened the same way. Bands
    that reach a pole, or spans over half the globe, take all longitudes.
    Longitude cells wrap at the 180th meridian.
    """
    d = F.col("radius_km") / F.lit(EARTH_RADIUS_KM)
    margin = 1.0 / k
    dlat = F.degrees(d) * 1.001 + F.lit(margin)
    lat_lo = F.greatest(F.col("lat") - dlat, F.lit(-90.0))
    lat_hi = F.least(F.col("lat") + dlat, F.lit(90.0))
    ratio = F.sin(d) / F.cos(F.radians("lat"))
    polar = (F.abs(F.col("lat")) + dlat >= F.lit(90.0)) | (ratio >= F.lit(1.0))
    dlon = F.degrees(F.asin(F.least(ratio, F.lit(1.0)))) * 1.001 + F.lit(margin)
    x_lo = F.floor((F.col("lon") - dlon) * k)
    x_hi = F.floor((F.col("lon") + dlon) * k)
    every = polar | (x_hi - x_lo + 1 >= F.lit(360 * k))
    staged = ports.withColumns(
        {
            "_x_lo": F.when(every, F.lit(-180 * k).cast("long")).otherwise(x_lo),
            "_x_hi": F.when(every, F.lit(180 * k - 1).cast("long")).otherwise(x_hi),
        }
    )
    span = F.transform(F.sequence(F.col("_x_lo"), F.col("_x_hi")), lambda c: _wrap_lon_cell(c, k))
    return (
        staged.withColumn("_cy", F.explode(F.sequence(F.floor(lat_lo * k), F.floor(lat_hi * k))))
        .withColumn("_cx", F.explode(F.array_distinct(span)))
        .select(
            "_cx",
            "_cy",
            "port_code",
            F.col("lat").alias("_port_lat"),
            F.col("lon").alias("_port_lon"),
            F.col("radius_km").alias("_port_radius_km"),
        )
    )


def match_ports(pings: DataFrame, ports: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Geofence join: one row per ping and port with distance <= radius.

    Adds ``port_code`` and ``distance_to_port_km``; pings inside no circle
    are dropped and a ping inside two circles appears twice.
    """
    k = rules.cells_per_degree
    cells = broadcast_if_small(port_circle_cells(ports, k), rules.max_broadcast_rows)
    keyed = pings.withColumn("_px", _wrap_lon_cell(F.floor(F.col("lon") * k), k)).withColumn(
        "_py", F.floor(F.col("lat") * k)
    )
    joined = keyed.join(cells, (keyed["_px"] == cells["_cx"]) & (keyed["_py"] == cells["_cy"]), "inner")
    distance = haversine_km(F.col("lat"), F.col("lon"), F.col("_port_lat"), F.col("_port_lon"))
    return (
        joined.withColumn("distance_to_port_km", distance)
        .where(F.col("distance_to_port_km") <= F.col("_port_radius_km"))
        .select(*pings.columns, "port_code", "distance_to_port_km")
    )
