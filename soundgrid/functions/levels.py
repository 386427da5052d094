"""Expressions on level columns (dB values) and logger flags."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_level(c: Column) -> Column:
    """A level with NaN turned into NULL, so aggregates skip it and comparisons treat it as missing.

    Infinity stays a value; range checks catch it.
    """
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)


def flag_says_missing(flag: Column) -> Column:
    """True when the flag upper-cased is exactly ``MISSING`` (no trimming); never NULL."""
    return F.coalesce(F.upper(flag) == F.lit("MISSING"), F.lit(False))


def outside(level: Column, low: float, high: float) -> Column:
    """True when a level lies outside the inclusive range ``[low, high]``; never NULL, and false for NULL and NaN."""
    level = as_level(level)
    return F.coalesce((level < F.lit(low)) | (level > F.lit(high)), F.lit(False))


def clamp(level: Column, low: float, high: float) -> Column:
    """Clamp into ``[low, high]``, keeping missing levels NULL (``least``/``greatest`` would turn NULL into a bound)."""
    level = as_level(level)
    return F.when(level < F.lit(low), F.lit(low)).when(level > F.lit(high), F.lit(high)).otherwise(level)
