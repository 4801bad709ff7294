"""Exact, reproducible samples and stratified splits.

Membership comes from a shuffle key, ``md5(seed:salt:id)``, which does not
depend on partitioning. Within each class rows are ranked by that key; the
lowest ranks go to the first part (train), the next to the second, and so on.

Ranking a whole class with one window would send the class through one task.
Instead the key's leading hex digits cut each class into buckets: one small
aggregate counts rows per ``(class, bucket)``, the driver turns those counts
into offsets, and only the few buckets that straddle a cut point are ranked
with a window. Every other row learns its part from a broadcast lookup.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from textlab.sources.tables import collect_small

TRAIN, VALIDATION, TEST = "train", "validation", "test"


class SplitError(ValueError):
    """Raised when a class is too small to be split."""


def shuffle_key(id_col: str, seed: int, salt: str):
    """Hex md5 of ``seed:salt:id``; equal inputs give equal keys on any engine."""
    return F.md5(F.concat(F.lit(f"{seed}:{salt}:"), F.col(id_col).cast("string")))


def ceil_fraction(size: float, n: int) -> int:
    """ceil(size * n) in exact decimal arithmetic (0.2 * 15 is 3, not 4)."""
    return math.ceil(Fraction(str(size)) * n)


def largest_remainder(take: int, counts: dict[int, int]) -> dict[int, int]:
    """Share ``take`` rows among classes in proportion to ``counts``.

    Each class gets ``floor(take * n_c / n)``; the rows left over go to the
    largest remainders, a tie going to the higher class.
    """
    n = sum(counts.values())
    if n == 0:
        return {c: 0 for c in counts}
    base = {c: take * k // n for c, k in counts.items()}
    rem = {c: take * k % n for c, k in counts.items()}
    left = take - sum(base.values())
    for c in sorted(counts, key=lambda c: (-rem[c], -c))[:left]:
        base[c] += 1
    return base


def train_test_quotas(counts: dict[int, int], test_size: float = 0.2, least: int = 2) -> dict[int, list[int]]:
    """Per class ``[train]`` quota; the rest of each class is test. A class below ``least`` rows is an error."""
    for c, k in counts.items():
        if k < least:
            raise SplitError(f"class {c} has {k} rows; each class needs at least {least}")
    n = sum(counts.values())
    train = largest_remainder(n - ceil_fraction(test_size, n), counts)
    return {c: [train[c]] for c in counts}


def three_way_quotas(
    counts: dict[int, int], holdout: float = 0.2, test_share: float = 0.5, least: int = 2
) -> dict[int, list[int]]:
    """Per class ``[train, train + validation]`` cut points; the rest is test."""
    first = train_test_quotas(counts, holdout, least)
    held = {c: counts[c] - first[c][0] for c in counts}
    h = sum(held.values())
    val = largest_remainder(h - ceil_fraction(test_share, h), held)
    return {c: [first[c][0], first[c][0] + val[c]] for c in counts}


def subset_quotas(counts: dict[int, int], n: int) -> dict[int, list[int]]:
    """Class-proportional subset of exactly ``n`` rows, or all rows if there are no more."""
    total = sum(counts.values())
    if total <= n:
        return {c: [k] for c, k in counts.items()}
    share = largest_remainder(n, counts)
    return {c: [share[c]] for c in counts}


def class_counts(df: DataFrame, class_col: str) -> dict[int, int]:
    rows = collect_small(df.groupBy(class_col).count(), limit=1000)
    return {r[class_col]: r["count"] for r in rows}


def assign_parts(
    df: DataFrame,
    id_col: str,
    class_col: str,
    quotas: Callable[[dict[int, int]], dict[int, list[int]]],
    names: list[str],
    seed: int,
    salt: str,
    out: str = "split",
    hex_digits: int = 3,
) -> DataFrame:
    """Give each row a part name from its rank within its class.

    ``quotas`` turns the rows per class into increasing rank cut points per class; a row with rank
    ``r`` gets ``names[i]`` for the number ``i`` of cut points ``<= r``. Returns
    ``id_col, class_col, out``. ``hex_digits`` sets the buckets per class (16^k).
    """
    slim = (
        df.select(id_col, class_col)
        .withColumn("_key", shuffle_key(id_col, seed, salt))
        .withColumn("_bucket", F.conv(F.substring("_key", 1, hex_digits), 16, 10).cast("int"))
        .checkpoint()
    )
    counts = collect_small(slim.groupBy(class_col, "_bucket").count(), limit=16**hex_digits * 64)
    per_class: dict[int, list[tuple[int, int]]] = {}
    for r in counts:
        per_class.setdefault(r[class_col], []).append((r["_bucket"], r["count"]))

    cuts = quotas({c: sum(k for _, k in buckets) for c, buckets in per_class.items()})

    def part_of(c: int, rank: int) -> int:
        return sum(1 for cut in cuts[c] if cut <= rank)

    lookup = []
    for c, buckets in per_class.items():
        start = 0
        for b, k in sorted(buckets):
            first, last = part_of(c, start), part_of(c, start + k - 1)
            lookup.append((c, b, start, names[first] if first == last else None))
            start += k
    spark = df.sparkSession
    table = spark.createDataFrame(
        lookup, f"{class_col} int, _bucket int, _start long, _part string"
    )
    joined = slim.join(F.broadcast(table), [class_col, "_bucket"])
    whole = joined.where(F.col("_part").isNotNull()).select(id_col, class_col, F.col("_part").alias(out))
    edge = joined.where(F.col("_part").isNull())
    rank = F.col("_start") + F.row_number().over(
        Window.partitionBy(class_col, "_bucket").orderBy("_key", id_col)
    ) - 1
    edge = edge.withColumn("_rank", rank)
    part = F.lit(None).cast("string")
    for c, points in cuts.items():
        by_rank = F.lit(names[0])
        for i, cut in enumerate(points):
            by_rank = F.when(F.col("_rank") >= cut, F.lit(names[i + 1])).otherwise(by_rank)
        cond = F.col(class_col) == c
        part = F.when(cond, by_rank).otherwise(part)
    edge = edge.select(id_col, class_col, part.alias(out))
    return whole.unionByName(edge)


def stratified_split(
    df: DataFrame, id_col: str = "essay_id", label_col: str = "label", test_size: float = 0.2, seed: int = 42
) -> DataFrame:
    """80/20 train/test split with exact per-class quotas: ``id, label, split``."""
    return assign_parts(df, id_col, label_col, lambda n: train_test_quotas(n, test_size), [TRAIN, TEST], seed, "split")


def three_way_split(
    df: DataFrame,
    id_col: str = "essay_id",
    label_col: str = "label",
    holdout: float = 0.2,
    test_share: float = 0.5,
    seed: int = 42,
) -> DataFrame:
    """80/10/10 train/validation/test split with exact per-class quotas."""
    return assign_parts(df, id_col, label_col, lambda n: three_way_quotas(n, holdout, test_share), [TRAIN, VALIDATION, TEST], seed, "split")


def extend_split(keys: DataFrame, manifest: DataFrame, seed: int = 42) -> DataFrame:
    """Add new rows to a saved split: ``essay_id, label, split, is_new``.

    ``keys`` holds ``essay_id, label, _key`` of all usable rows, ``_key`` being equal for
    equal texts; ``manifest`` holds ``essay_id, split``. Rows in the manifest keep their split.
    A new row is left out if an old one or a new one with a lower id has its text. The rest are
    split 80/10/10 by class, counted over them alone, so a class may have a single row.
    """
    placed = keys.join(manifest.select("essay_id", "split"), "essay_id", "left").checkpoint()
    old = placed.where(F.col("split").isNotNull())
    texts = placed.groupBy("_key").agg(
        F.count("split").alias("_old"), F.min("essay_id").alias("essay_id"), F.min_by("label", "essay_id").alias("label"))
    new = texts.where(F.col("_old") == 0).select("essay_id", "label")
    parts = assign_parts(new, "essay_id", "label", lambda n: three_way_quotas(n, least=1), [TRAIN, VALIDATION, TEST], seed, "split")
    columns = ["essay_id", "label", "split"]
    return old.select(*columns, F.lit(False).alias("is_new")).unionByName(parts.select(*columns, F.lit(True).alias("is_new")))


def stratified_subset(
    df: DataFrame, n: int, id_col: str = "essay_id", label_col: str = "label", seed: int = 42
) -> DataFrame:
    """Class-proportional subset of exactly ``n`` rows (all rows when there are fewer)."""
    parts = assign_parts(df, id_col, label_col, lambda counts: subset_quotas(counts, n), ["in", "out"], seed, "subset", out="_subset")
    return parts.where(F.col("_subset") == "in").select(id_col, label_col)


def sample_exact(df: DataFrame, n: int, id_col: str = "essay_id", seed: int = 42) -> DataFrame:
    """Exactly ``min(n, rows)`` rows without replacement, the same for the same seed."""
    keyed = df.select(id_col).withColumn("_one", F.lit(0))
    parts = assign_parts(keyed, id_col, "_one", lambda counts: {c: [min(n, k)] for c, k in counts.items()}, ["in", "out"], seed, "sample", out="_sample")
    chosen = parts.where(F.col("_sample") == "in").select(id_col)
    return df.join(chosen, id_col, "left_semi")
