"""Port outlines drawn around ships at rest, and the traffic inside them.

Coordinates are whole hundred-thousandths of a degree, so that corners, edges
and what lies on them are exact. Every task reduces its positions to the corners
of their hull, and the corners of all tasks make the port's hull.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from berthline.operators.spatial import broadcast_if_small, match_ports
from berthline.params import DEFAULT_RULES, Rules

UNITS = 100_000
#: How far a straight edge may leave the circle that its corners lie in, as a share of the radius.
BULGE = 1.1


def convex_hull(points: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The corners around ``points``, counter-clockwise; points along a straight edge are none."""
    points = sorted(set(points))
    if len(points) < 3:
        return points

    def chain(ordered: list[tuple[int, int]]) -> list[tuple[int, int]]:
        side: list[tuple[int, int]] = []
        for x, y in ordered:
            while len(side) > 1:
                (ax, ay), (bx, by) = side[-2:]
                if (bx - ax) * (y - ay) > (by - ay) * (x - ax):
                    break
                side.pop()
            side.append((x, y))
        return side[:-1]

    return chain(points) + chain(points[::-1])


def _hull_rows(rows: pd.DataFrame) -> pd.DataFrame:
    hulls = {port: convex_hull(list(zip(own["x"].tolist(), own["y"].tolist()))) for port, own in rows.groupby("port_code")}
    return pd.DataFrame([(port, x, y) for port, corners in hulls.items() for x, y in corners], columns=["port_code", "x", "y"])


def _task_hulls(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    kept = None
    for rows in batches:
        kept = _hull_rows(rows if kept is None else pd.concat([kept, rows]))
    if kept is not None:
        yield kept


def _outline(rows: pd.DataFrame) -> pd.DataFrame:
    corners = convex_hull(list(zip(rows["x"].tolist(), rows["y"].tolist())))
    ring = [{"x": x, "y": y} for x, y in corners]
    text = ", ".join(f"{x / UNITS:.5f} {y / UNITS:.5f}" for x, y in [*corners, corners[0]])
    return pd.DataFrame({"port_code": [rows["port_code"].iloc[0]], "outline": [f"POLYGON (({text}))"], "ring": [ring]})


def _units(degrees: Column) -> Column:
    return F.round(degrees * UNITS, 0).cast("long")


def _placed(near: DataFrame, centres: DataFrame) -> DataFrame:
    """``x`` and ``y`` of positions near a port, with ``x`` on the port's side of the 180th meridian."""
    x, turn = _units(F.col("lon")), F.lit(360 * UNITS)
    away = x - F.col("_centre") * UNITS
    beside = x - F.when(away > turn / 2, turn).when(away < -turn / 2, -turn).otherwise(0)
    return near.join(centres, "port_code").withColumns({"x": beside.cast("long"), "y": _units(F.col("lat"))})


def _sides(ring: str) -> Column:
    """The edges of a ring; points on or left of an edge have ``dx * y - dy * x >= least``."""

    def side(a: Column, i: Column) -> Column:
        b = F.get(ring, (i + 1) % F.size(ring))
        dx, dy = b["x"] - a["x"], b["y"] - a["y"]
        return F.struct(dx.alias("dx"), dy.alias("dy"), (dx * a["y"] - dy * a["x"]).alias("least"))

    return F.transform(ring, side)


def port_outlines(at_rest: DataFrame, positions: DataFrame, ports: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """The convex outline of ``at_rest (lat, lon)`` around each port, and the ``positions`` and ships inside it.

    Positions count up to the ingest buffer outside a port's circle. A port
    whose positions lie on one line or are missing has no outline.
    """
    centres = broadcast_if_small(ports.select("port_code", F.col("lon").alias("_centre")), rules.max_broadcast_rows)
    reach = F.col("radius_km") + F.lit(float(rules.ingest_buffer_km))
    around = match_ports(at_rest.select("lat", "lon"), ports.withColumn("radius_km", reach), rules)
    points = _placed(around, centres).select("port_code", "x", "y").distinct()
    hulls = points.mapInPandas(_task_hulls, "port_code string, x long, y long").groupBy("port_code")
    outlines = hulls.applyInPandas(_outline, "port_code string, outline string, ring array<struct<x: long, y: long>>").where(F.size("ring") > 2).checkpoint()

    near = match_ports(positions.select("mmsi", "lat", "lon"), ports.withColumn("radius_km", reach * BULGE), rules)
    box = [how(f"ring.{c}").alias(f"{name}_{c}") for c in "xy" for name, how in (("least", F.array_min), ("most", F.array_max))]
    sides = outlines.select("port_code", _sides("ring").alias("sides"), *box)
    placed = _placed(near, centres).join(broadcast_if_small(sides, rules.max_broadcast_rows), "port_code")
    boxed = placed.where("x BETWEEN least_x AND most_x AND y BETWEEN least_y AND most_y")
    inside = boxed.where(F.forall("sides", lambda side: side["dx"] * F.col("y") - side["dy"] * F.col("x") >= side["least"]))
    counts = inside.groupBy("port_code").agg(F.count(F.lit(1)).alias("positions_inside"), F.count_distinct("mmsi").alias("ships_inside"))
    some = lambda name: F.coalesce(name, F.lit(0)).cast("long").alias(name)
    return outlines.join(counts, "port_code", "left").select(
        "port_code", "outline", F.size("ring").cast("long").alias("corners"), some("positions_inside"), some("ships_inside")
    )
