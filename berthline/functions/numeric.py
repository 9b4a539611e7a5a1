"""Numeric and time column helpers shared by the reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_away(value: Column, decimals: int) -> Column:
    """Round to ``decimals`` places: scale by 10^n, round half away from zero, unscale.

    Done in double arithmetic, so 1.005 rounds to 1.0 (its scaled value is
    100.49999...), unlike rounding the decimal text.
    """
    scale = float(10**decimals)
    return F.round(value * F.lit(scale), 0) / F.lit(scale)


def seconds_between(start: Column, end: Column) -> Column:
    """``end - start`` in (fractional) seconds, as a double."""
    return F.timestamp_diff("MICROSECOND", start, end).cast("double") / F.lit(1e6)


def epoch_bucket(ts: Column, width_seconds: int) -> Column:
    """Index of the ``width_seconds`` wide time bucket that holds ``ts``."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.floor(F.timestamp_diff("SECOND", epoch, ts) / F.lit(width_seconds)).cast("long")


def add_seconds(ts: Column, seconds: float) -> Column:
    """``ts`` shifted by a constant number of seconds."""
    return ts + F.make_dt_interval(secs=F.lit(float(seconds)))


def hour_start(ts: Column) -> Column:
    """A wall-clock timestamp truncated to its hour, as ``timestamp_ntz``.

    Built from the value's own fields, so the session time zone plays no
    part (``date_trunc`` would go through it and return a zoned type).
    """
    return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.lit(0), F.lit(0))
