"""Uniformly shuffle a table into shards of exactly equal size.

Rows are permuted within their input partition, then a matrix says how many of each partition's rows
go to each shard. Its rows are drawn from the hypergeometric distribution, which is how a uniform
shuffle of the whole table would spread a partition, so that one exchange gives exact shard sizes.
The shards' rows are permuted again there. Every step is a DataFrame operation.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from textlab.llm.common import stored
from textlab.sources.tables import read_table

# The last permutation sorts this many rows of a shard at a time.
CELL_ROWS = 20_000
# Side tables of at most this many numbers are broadcast; larger ones are joined by a shuffle.
BROADCAST_NUMBERS = 2_000_000


def draw_beyond(rng: np.random.Generator, good: int, bad: int, count: int) -> int:
    """A hypergeometric draw for numbers of any size, from the probabilities around the most likely value.

    Each follows from its neighbour's, so no factorial is needed. Values over twelve standard deviations away are
    less likely than a double can add to 1.
    """
    total = good + bad
    lowest, highest = max(0, count - bad), min(good, count)
    likely = min(highest, max(lowest, (good + 1) * (count + 1) // (total + 2)))
    reach = 50 + math.ceil(12 * math.sqrt(count * (good / total) * (bad / total) * ((total - count) / max(1, total - 1))))
    low, high = max(lowest, likely - reach), min(highest, likely + reach)
    k = np.arange(low, high, dtype=np.float64)
    steps = np.log((good - k) / (k + 1)) + np.log((count - k) / (bad - count + k + 1))
    logs = np.concatenate([[0.0], np.cumsum(steps)])
    sums = np.cumsum(np.exp(logs - logs.max()))
    return low + int(np.searchsorted(sums, rng.random() * sums[-1], side="right"))


def _draw(rng: np.random.Generator, good: int, bad: int, count: int) -> int:
    """A hypergeometric draw. NumPy's own takes numbers below 10^9."""
    return int(rng.hypergeometric(good, bad, count)) if max(good, bad) < 10**9 else draw_beyond(rng, good, bad, count)


def communication_matrix(counts: list[int], shards: int, seed: int) -> list[list[int]]:
    """How many rows of each partition go to each shard; the shards' totals differ by one at most."""
    rng, total = np.random.default_rng(seed), sum(counts)
    room = [total // shards + (shard < total % shards) for shard in range(shards)]
    matrix = []
    for count in counts:
        row, rest = [], sum(room)
        for shard, free in enumerate(room):
            rest -= free
            taken = _draw(rng, free, rest, count) if count else 0
            row.append(taken)
            room[shard] -= taken
            count -= taken
        matrix.append(row)
    return matrix


def shuffle_into_shards(spark: SparkSession, df: DataFrame, shards: int, seed: int = 17) -> DataFrame:
    """All rows and columns of ``df`` with ``shard`` (0 to ``shards`` - 1) and ``slot``, a row's place in it.

    Slots have no gaps and start at 0. Nulls and repeated rows are rows like others; columns named
    ``shard`` or ``slot`` are replaced; an empty table stays empty. The driver sees one count for
    each input partition.
    """
    rows = df.select(F.struct(*(F.col(f"`{c}`") for c in df.columns)).alias("row"), F.rand(seed).alias("order"))
    permuted = rows.sortWithinPartitions("order").select("row", F.monotonically_increasing_id().alias("at"))
    permuted = stored(spark, permuted, "permuted_rows")

    part, place = F.shiftrightunsigned("at", 33), F.col("at").bitwiseAND((1 << 33) - 1)
    counts = permuted.groupBy(part.alias("part")).count().orderBy("part").collect()
    matrix = communication_matrix([r["count"] for r in counts], shards, seed)
    ends = [(r["part"], np.cumsum(row).tolist()) for r, row in zip(counts, matrix)]
    ends = spark.createDataFrame(ends, "part long, ends array<long>")

    cells = max(1, math.ceil(sum(r["count"] for r in counts) / shards / CELL_ROWS))
    small = max(len(counts), cells) * shards <= BROADCAST_NUMBERS
    side = F.broadcast if small else lambda table: table
    placed = permuted.withColumn("part", part).join(side(ends), "part").withColumn("place", place)
    placed = placed.withColumn("shard", F.size(F.filter("ends", lambda end: end <= F.col("place"))))
    placed = placed.withColumn("order", F.xxhash64(F.lit(seed), "at"))
    placed = placed.withColumn("cell", F.pmod("order", F.lit(cells)).cast("int")).drop("part", "place", "ends")

    before = Window.partitionBy("shard").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    sizes = placed.groupBy("shard", "cell").count()
    offsets = sizes.select("shard", "cell", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("offset"))
    inside = F.row_number().over(Window.partitionBy("shard", "cell").orderBy("order", "at")) - 1
    slots = placed.withColumn("inside", inside).join(side(offsets), ["shard", "cell"])
    kept = [F.col("row").getField(c).alias(c) for c in df.columns if c.lower() not in {"shard", "slot"}]
    return slots.select(*kept, "shard", (F.col("offset") + F.col("inside")).alias("slot"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shuffle all documents into 24 shards and return each one's place, size and text checksum."""
    text = F.coalesce("text", F.lit(""))
    placed = shuffle_into_shards(spark, read_table(spark, folder, "documents").select("doc_id", "text"), 24)
    return placed.select(
        "doc_id",
        (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"),
        F.col("shard").cast("int").alias("shard"),
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
