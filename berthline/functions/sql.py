"""Point decoding, distance and port matching as SQL functions, for questions asked in plain SQL.

After ``register_functions``, a session's SQL knows:

``point_lon(geometry)``, ``point_lat(geometry)``
    Coordinates of a WKB point, NULL if it is none.
``distance_km(lat1, lon1, lat2, lon2)``
    Great-circle distance.
``grid_cell(lat, lon)``
    The number of the grid cell that holds a point.
``ports_around(cell)``
    A table of the ports that can be near a point in the cell: ``port_code``,
    ``port_lat``, ``port_lon`` and ``radius_km``.

All have SQL bodies that Spark plans with the query around them, so that
``LATERAL ports_around(cell)`` becomes a join on cells, with ``cell`` a column
made by ``grid_cell`` in a subquery. The exact test is ``distance_km(lat, lon, port_lat, port_lon) <= radius_km``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from berthline.operators.spatial import port_circle_cells
from berthline.params import DEFAULT_RULES, EARTH_RADIUS_KM, Rules

CELLS_VIEW = "port_cells"

#: Bytes to a number: read as big-endian, swapped if little-endian.
WKB_DOUBLE = """
CREATE OR REPLACE TEMPORARY FUNCTION wkb_double(bytes BINARY, little BOOLEAN) RETURNS DOUBLE
RETURN CAST(reflect('java.lang.Double', 'longBitsToDouble', CASE
    WHEN little THEN CAST(reflect('java.lang.Long', 'reverseBytes', coalesce(CAST(conv(hex(bytes), 16, -10) AS BIGINT), 0L)) AS BIGINT)
    ELSE coalesce(CAST(conv(hex(bytes), 16, -10) AS BIGINT), 0L) END) AS DOUBLE)
"""

#: One coordinate of a point of at least 21 bytes; an empty point has no numbers.
POINT_COORDINATE = """
CREATE OR REPLACE TEMPORARY FUNCTION {name}(geometry BINARY) RETURNS DOUBLE
RETURN CASE
    WHEN length(geometry) >= 21 AND substring(geometry, 1, 5) IN (X'0101000000', X'0000000001')
    THEN nullif(wkb_double(substring(geometry, {start}, 8), substring(geometry, 1, 1) = X'01'), DOUBLE('NaN')) END
"""

DISTANCE_KM = f"""
CREATE OR REPLACE TEMPORARY FUNCTION distance_km(lat1 DOUBLE, lon1 DOUBLE, lat2 DOUBLE, lon2 DOUBLE) RETURNS DOUBLE
RETURN {2 * EARTH_RADIUS_KM} * asin(sqrt(pow(sin(radians(lat2 - lat1) / 2), 2)
    + cos(radians(lat1)) * cos(radians(lat2)) * pow(sin(radians(lon2 - lon1) / 2), 2)))
"""

#: Longitudes wrap at the 180th meridian.
GRID_CELL = """
CREATE OR REPLACE TEMPORARY FUNCTION grid_cell(lat DOUBLE, lon DOUBLE) RETURNS BIGINT
RETURN floor(lat * {cells}) * 360 * {cells} + pmod(floor(lon * {cells}) + 180 * {cells}, 360 * {cells})
"""

#: The one condition is an equality, which Spark turns into a join key.
PORTS_AROUND = f"""
CREATE OR REPLACE TEMPORARY FUNCTION ports_around(cell BIGINT)
RETURNS TABLE(port_code STRING, port_lat DOUBLE, port_lon DOUBLE, radius_km DOUBLE)
RETURN SELECT port_code, port_lat, port_lon, radius_km FROM {CELLS_VIEW} WHERE grid_cell = ports_around.cell
"""

#: Reports, reports at rest and ships for each whole kilometre from a port's centre.
PORT_DISTANCE_PROFILE = """
WITH reports AS (SELECT mmsi, sog, point_lat(geometry) AS lat, point_lon(geometry) AS lon FROM {feed}),
placed AS (SELECT *, grid_cell(lat, lon) AS cell FROM reports WHERE lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180),
near AS (
    SELECT port_code, mmsi, sog, distance_km(lat, lon, port_lat, port_lon) AS km, radius_km
    FROM placed, LATERAL ports_around(cell)
)
SELECT port_code, CAST(floor(km) AS INT) AS km, count(*) AS reports, count_if(sog < 0.5) AS at_rest, count(DISTINCT mmsi) AS ships
FROM near WHERE km <= radius_km + {buffer}
GROUP BY port_code, floor(km)
"""


def register_functions(spark: SparkSession, ports: DataFrame, rules: Rules = DEFAULT_RULES) -> None:
    """Make the functions known to the session's SQL, for ``ports`` widened by the ingest buffer.

    Distances may be compared with ``radius_km`` plus any width up to the buffer.
    """
    k = rules.cells_per_degree
    wide = ports.withColumn("radius_km", F.col("radius_km") + F.lit(float(rules.ingest_buffer_km)))
    cells = port_circle_cells(wide, k).select(
        (F.col("_cy") * 360 * k + F.pmod(F.col("_cx") + 180 * k, F.lit(360 * k))).alias("grid_cell"),
        "port_code",
        F.col("_port_lat").alias("port_lat"),
        F.col("_port_lon").alias("port_lon"),
    )
    cells.join(ports.select("port_code", "radius_km"), "port_code").createOrReplaceTempView(CELLS_VIEW)
    spark.sql(WKB_DOUBLE)
    spark.sql(POINT_COORDINATE.format(name="point_lon", start=6))
    spark.sql(POINT_COORDINATE.format(name="point_lat", start=14))
    spark.sql(DISTANCE_KM)
    spark.sql(GRID_CELL.format(cells=k))
    spark.sql(PORTS_AROUND)
