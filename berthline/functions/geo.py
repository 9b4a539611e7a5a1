"""Spatial expressions: WKB point decoding and great-circle distance.

Points are decoded a batch at a time, since Spark SQL has no function that
reads a double from its bytes. Distances are Spark SQL expressions.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from berthline.params import EARTH_RADIUS_KM

# WKB header of a 2-D point: byte-order flag then geometry type 1, in
# little-endian (01 01000000) and big-endian (00 00000001) form.
POINT_HEADER_LE = bytes.fromhex("0101000000")
POINT_HEADER_BE = bytes.fromhex("0000000001")
#: A header and two coordinates.
POINT_BYTES = 21


def _decode(geometry: pa.Array) -> pa.Array:
    """X and Y of a batch of WKB points, exactly as stored."""
    whole = pc.fill_null(pc.greater_equal(pc.binary_length(geometry), POINT_BYTES), False)
    points = pc.if_else(whole, pc.binary_slice(geometry, 0, POINT_BYTES), bytes(POINT_BYTES))
    data = np.frombuffer(points.cast(pa.binary(POINT_BYTES)).buffers()[1], dtype=np.uint8, count=len(points) * POINT_BYTES).reshape(-1, POINT_BYTES)
    header, numbers = data[:, :5], np.ascontiguousarray(data[:, 5:])
    little, big = ((header == np.frombuffer(order, dtype=np.uint8)).all(axis=1) for order in (POINT_HEADER_LE, POINT_HEADER_BE))
    xy = np.where(little[:, None], numbers.view("<f8"), numbers.view(">f8"))
    none = ~(little | big) | np.isnan(xy).any(axis=1)
    return pa.StructArray.from_arrays([pa.array(xy[:, i], mask=none) for i in range(2)], ["x", "y"])


POINT = StructType([StructField("x", DoubleType()), StructField("y", DoubleType())])
_points = F.arrow_udf(_decode, POINT)
# Spark repeats a function inside every filter and join on its results, unless it may change from call to call.
_points_once = F.arrow_udf(_decode, POINT).asNondeterministic()


def point_xy(geometry: Column) -> tuple[Column, Column]:
    """X and Y of a WKB 2-D point column: longitude and latitude.

    The first byte gives the byte order (1 little-endian, 0 big-endian) of
    the 4-byte geometry type and the two 8-byte coordinates. Both results
    are NULL when the geometry is NULL, shorter than 21 bytes, not a point
    (type 1), or an empty point (a NaN coordinate).
    """
    point = _points(geometry)
    return point["x"], point["y"]


def with_point_xy(df: DataFrame, geometry: str = "geometry", x: str = "lon", y: str = "lat") -> DataFrame:
    """Add the X and Y of a WKB 2-D point column, by default as lon and lat.

    Every point is decoded once, whatever is asked of its coordinates later.
    Filters on other columns reach the scan only if they come before this step.
    """
    decoded = df.withColumn("_point", _points_once(F.col(geometry)))
    return decoded.withColumns({x: F.col("_point")["x"], y: F.col("_point")["y"]}).drop("_point")


def haversine_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance in km on a sphere of radius 6371 km.

    NULL when any input is NULL. The asin argument is not clamped, as in the
    plain haversine formula.
    """
    half_dlat = F.radians(lat2 - lat1) / 2
    half_dlon = F.radians(lon2 - lon1) / 2
    a = F.pow(F.sin(half_dlat), 2) + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * F.pow(F.sin(half_dlon), 2)
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.sqrt(a))
