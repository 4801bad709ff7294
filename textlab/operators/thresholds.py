"""Exact order statistics of a column that is too long to sort or to collect."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def value_at_rank(df: DataFrame, col: str, rank: int, bins: int = 10_000) -> float | None:
    """The value with ``rank`` (from 1) when ``col`` is sorted from highest to lowest; None beyond the last.

    Each round counts the values in equal bins, keeps the bin that holds the rank
    and looks into it with finer bins, until all values in it are equal. A round
    sends at most ``bins`` counts, and every repeated value counts.
    """
    values = df.select(F.col(col).cast("double").alias("v")).where("v is not null and not isnan(v)")
    low, high, rows = values.agg(F.min("v"), F.max("v"), F.count("v")).first()
    if not 1 <= rank <= rows:
        return None
    while low < high:
        width = (high - low) / bins
        # The subtraction and the division keep the order of values, so bins never overlap.
        place = F.least(F.floor((F.col("v") - F.lit(low)) / F.lit(width)), F.lit(bins - 1)) if width > 0 else (F.col("v") > F.lit(low)).cast("long")
        counts = values.where(F.col("v").between(low, high)).groupBy(place.alias("bin")).agg(
            F.count(F.lit(1)).alias("n"), F.min("v").alias("low"), F.max("v").alias("high"))
        for r in sorted(counts.collect(), key=lambda r: -r.bin):
            if rank <= r.n:
                break
            rank -= r.n
        low, high = r.low, r.high
    return low


def lowest_threshold(df: DataFrame, col: str, limit_percent: int) -> float | None:
    """The lowest value that at most ``limit_percent`` percent of the rows exceed; None without rows.

    It is always the value of one of the rows; equal values exceed a threshold together.
    """
    return value_at_rank(df, col, df.where(F.col(col).isNotNull()).count() * limit_percent // 100 + 1)
