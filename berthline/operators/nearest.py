"""The ports nearest to each position, at any distance.

Positions fall into cells of one degree, of which the Earth has a fixed number.
Ports are looked up for each cell in circles that double until they must hold
the nearest ports of every point in the cell. A position is then compared with
the few ports of its cell only.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from berthline.functions.geo import haversine_km
from berthline.operators.spatial import broadcast_if_small, port_circle_cells
from berthline.params import DEFAULT_RULES, EARTH_RADIUS_KM, Rules
from berthline.session import shared_dir

#: No point of a one-degree cell is farther from its middle.
CELL_KM = math.radians(0.75) * EARTH_RADIUS_KM
FIRST_KM = 500.0
#: From here on, circles would cover most of the Earth anyway.
LAST_KM = 5000.0


def _cells(positions: DataFrame) -> DataFrame:
    """The cell of each position; the upper edges belong to the last cells."""
    x, y = F.least(F.floor("lon"), F.lit(179)), F.least(F.floor("lat"), F.lit(89))
    return positions.withColumns({"_cx": x, "_cy": y})


def cell_candidates(cells: DataFrame, ports: DataFrame, count: int, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """For each cell ``(_cx, _cy)`` all ports that can be among the ``count`` nearest of a point in it."""
    shared_dir(ports.sparkSession)
    from_middle = haversine_km(F.col("_cy") + 0.5, F.col("_cx") + 0.5, F.col("_port_lat"), F.col("_port_lon"))
    port = F.struct(from_middle.alias("km"), "port_code", F.col("_port_lat").alias("lat"), F.col("_port_lon").alias("lon"))
    found, left, reach = None, cells, FIRST_KM
    while True:
        if reach <= LAST_KM:
            near = port_circle_cells(ports.withColumn("radius_km", F.lit(reach)), 1)
            near = left.join(near, ["_cx", "_cy"]).where(from_middle <= reach)
        else:  # the cells left lie far from all ports, or there are fewer than ``count`` ports
            all_ports = ports.select("port_code", F.col("lat").alias("_port_lat"), F.col("lon").alias("_port_lon"))
            near = left.join(broadcast_if_small(all_ports, rules.max_broadcast_rows), F.lit(True))
        ranked = near.groupBy("_cx", "_cy").agg(F.array_sort(F.collect_list(port)).alias("_ports"))
        bound = F.coalesce(F.try_element_at("_ports", F.lit(count))["km"], F.lit(math.inf)) + 2 * CELL_KM
        ranked = ranked.withColumn("_bound", bound)
        done = ranked if reach > LAST_KM else ranked.where(F.col("_bound") <= reach)
        done = done.select("_cx", "_cy", F.filter("_ports", lambda p: p["km"] <= F.col("_bound")).alias("_ports")).checkpoint()
        found = done if found is None else found.unionByName(done)
        left = left.join(done, ["_cx", "_cy"], "left_anti").checkpoint()
        if reach > LAST_KM or left.isEmpty():
            return found
        reach *= 2


def nearest_ports(positions: DataFrame, ports: DataFrame, count: int = 3, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """One row for each position and rank up to ``count``, with the port and its distance; ties go by port code.

    ``lat`` and ``lon`` must be valid. With fewer ports there are fewer rows.
    """
    placed = _cells(positions)
    candidates = cell_candidates(placed.select("_cx", "_cy").distinct(), ports, count, rules)
    near = placed.join(broadcast_if_small(candidates, rules.max_broadcast_rows), ["_cx", "_cy"])
    exact = F.transform(
        "_ports", lambda p: F.struct(haversine_km(F.col("lat"), F.col("lon"), p["lat"], p["lon"]).alias("distance_km"), p["port_code"].alias("port_code"))
    )
    ranked = near.select(*positions.columns, F.posexplode(F.slice(F.array_sort(exact), 1, count)).alias("_at", "_port"))
    return ranked.select(*positions.columns, (F.col("_at") + 1).alias("rank"), "_port.port_code", "_port.distance_km")
