"""Exact percentages and rounding shared by the report operators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def pct(part: Column, whole: Column, digits: int = 2) -> Column:
    """``100 * part / whole`` rounded half away from zero, computed on integers.

    Counts are non-negative, so ``floor((2 * 10^(d+2) * part + whole) / (2 * whole))``
    is the exact half-up rounding of the rational percentage; no binary or
    decimal intermediate can shift a value sitting on a half.  NULL when
    ``whole`` is 0 or NULL.
    """
    scale = 10 ** digits
    num = part.cast("long") * F.lit(2 * 100 * scale) + whole.cast("long")
    den = whole.cast("long") * F.lit(2)
    scaled = F.when(whole > 0, F.call_function("div", num, den))
    return (scaled / F.lit(float(scale))).cast("double")


def round_half_up(c: Column, digits: int = 2) -> Column:
    """Round a double half away from zero (Spark's ``round``), kept as double."""
    return F.round(c, digits).cast("double")
