"""Column expressions built from Spark SQL functions (no Python UDFs)."""

from berthline.functions.geo import haversine_km, point_xy, with_point_xy
from berthline.functions.numeric import add_seconds, epoch_bucket, round_half_away, seconds_between
from berthline.functions.text import blank_to_null, strip_spaces

__all__ = [
    "add_seconds",
    "blank_to_null",
    "epoch_bucket",
    "haversine_km",
    "point_xy",
    "round_half_away",
    "seconds_between",
    "strip_spaces",
    "with_point_xy",
]
