"""Numeric column helpers shared by reports and metrics."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_even(x: Column, decimals: int) -> Column:
    """Round to ``decimals`` places, ties to even, on the scaled double.

    ``rint(x * 10^d) / 10^d`` is what NumPy's ``round`` computes; Spark's
    ``round`` and ``bround`` work on the decimal string instead and round 1.015
    up to 1.02.
    """
    scale = float(10**decimals)
    return F.rint(x * F.lit(scale)) / F.lit(scale)


def safe_ratio(num: Column, den: Column) -> Column:
    """num / den as a double, 0 when the denominator is 0."""
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def percent(num: Column, den: Column, decimals: int) -> Column:
    """100 * num / den rounded half-even; null when den is 0. Multiplied first, so that ties stay exact."""
    return round_half_even(F.try_divide(F.lit(100.0) * num.cast("double"), den.cast("double")), decimals)
