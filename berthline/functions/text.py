"""Text column helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from berthline.params import UNICODE_SPACES


def strip_spaces(value: Column) -> Column:
    """Remove leading and trailing Unicode spaces (not tabs)."""
    return F.btrim(value, F.lit(UNICODE_SPACES))


def blank_to_null(value: Column) -> Column:
    """Strip spaces and turn an empty result into NULL; case is kept."""
    return F.nullif(strip_spaces(value), F.lit(""))
