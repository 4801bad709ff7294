"""Hard negatives: for an anchor and one of its positives, the best rows of other labels within a window of scores.

Rows are searched in blocks with Fagin's threshold algorithm. A block keeps one sorted list of its rows per
dimension. For an anchor, each list is read from the end that its component favours; rows seen get
their whole score at once. No unseen row can beat the sum over the places reached, so the search
of a block stops once that sum is strictly below the last score wanted. Blocks give their best rows, and the best of those win.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from textlab.llm.common import stored

# Anchors searched in one pass over the rows; this bounds what is sent to every task.
ANCHORS_AT_ONCE = 10_000
# Lists are read to this depth first, then four times as deep each time.
FIRST_DEPTH = 8


def quantized(df: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """``vec_id, label, vector`` with each component as floor(256 * x).

    Rows with a null id, label, vector or component, or one that is not finite, are left out.
    """
    x = F.col(vector_col)
    usable = F.col(label_col).isNotNull() & F.col(id_col).isNotNull() & x.isNotNull()
    fine = F.forall(x, lambda v: F.coalesce((F.abs(v.cast("double")) < float("inf")) & ~F.isnan(v), F.lit(False)))
    vector = F.transform(x, lambda v: F.floor(v.cast("double") * 256).cast("long"))
    return df.where(usable & fine).select(F.col(id_col).alias("vec_id"), F.col(label_col).cast("long").alias("label"), vector.alias("vector"))


def _matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Vectors as rows of a matrix, zeros after the end of short ones."""
    sizes = vectors.value_lengths().to_numpy(zero_copy_only=False)
    flat = vectors.flatten().to_numpy(zero_copy_only=False)
    out = np.zeros((len(vectors), width), np.int64)
    row = np.repeat(np.arange(len(sizes)), sizes)
    column = np.arange(len(flat)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    inside = column < width
    out[row[inside], column[inside]] = flat[inside]
    return out


class SortedLists:
    """A block of rows, with its row numbers sorted by each dimension."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, matrix: np.ndarray):
        self.ids, self.labels, self.matrix = ids, labels, matrix
        self.order = np.argsort(matrix, axis=0, kind="stable")

    def top(self, anchor: np.ndarray, wanted: np.ndarray, lows: np.ndarray, highs: np.ndarray, k: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each window of scores, the ``k`` best ``wanted`` rows in it (row numbers, scores), ties by id.

        All windows share one search; it ends when every window is settled.
        """
        rows, dims = len(self.ids), np.flatnonzero(anchor)
        rise = anchor[dims] > 0
        seen = np.zeros(rows, bool)
        scores = np.full(rows, np.iinfo(np.int64).min)
        depth, before = min(FIRST_DEPTH, rows), 0
        while True:
            if len(dims) == 0 or depth * 4 > rows:
                depth, fresh = rows, np.flatnonzero(~seen)  # the lists have little left to spare
            else:
                lists = np.where(rise, self.order[rows - depth : rows - before, dims][::-1], self.order[before:depth, dims])
                fresh = np.unique(lists)
                fresh = fresh[~seen[fresh]]
            seen[fresh] = True
            fresh = fresh[wanted[fresh]]
            scores[fresh] = self.matrix[fresh] @ anchor
            found = []
            if depth < rows:
                edge = np.where(rise, self.order[rows - depth, dims], self.order[depth - 1, dims])
                threshold = int(self.matrix[edge, dims] @ anchor[dims])
            known = np.flatnonzero(seen & wanted)
            settled = True
            for low, high in zip(lows, highs):
                inside = known[(scores[known] >= low) & (scores[known] <= high)]
                if len(inside) > k:
                    least = np.partition(scores[inside], len(inside) - k)[len(inside) - k]
                    inside = inside[scores[inside] >= least]
                inside = inside[np.lexsort((self.ids[inside], -scores[inside]))][:k]
                found.append((inside, scores[inside]))
                last = scores[inside[-1]] if len(inside) == k else low
                settled = settled and depth < rows and threshold < last
            if settled or depth == rows:
                return found
            before, depth = depth, min(depth * 4, rows)


def _search(rows: DataFrame, anchors: list[dict], same_label: bool, k: int) -> DataFrame:
    """``anchor_id, window, vec_id, score``: the best rows for each anchor and window over all blocks."""
    width = max(len(a["vector"]) for a in anchors)
    sent = rows.sparkSession.sparkContext.broadcast(anchors)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, labels = (batch[c].to_numpy(zero_copy_only=False) for c in ("vec_id", "label"))
            size = max([width, *batch["vector"].value_lengths().to_pylist()])
            block = SortedLists(ids, labels, _matrix(batch["vector"], size))
            out: list[tuple] = []
            for a in sent.value:
                anchor = np.zeros(size, np.int64)
                anchor[: len(a["vector"])] = a["vector"]
                wanted = (labels == a["label"]) & (ids != a["vec_id"]) if same_label else labels != a["label"]
                if not wanted.any():
                    continue
                for window, (found, scores) in enumerate(block.top(anchor, wanted, a["lows"], a["highs"], k)):
                    out.append((np.full(len(found), a["vec_id"]), np.full(len(found), window), ids[found], scores))
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*out)], ["anchor_id", "window", "vec_id", "score"])

    found = rows.mapInArrow(search, "anchor_id long, window long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("anchor_id", "window").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank.cast("int")).where(F.col("rank") <= k)


def mine_hard_negatives(
    spark: SparkSession, rows: DataFrame, is_anchor: str = "vec_id % 100 = 0", positives: int = 5, negatives: int = 10,
    low_percent: int = 30, high_percent: int = 90,
) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score`` over ``quantized`` rows.

    A score is the inner product with the anchor; higher comes first, ties by smaller id. An anchor's positives are its
    best other rows of the same label. Its negatives for one positive are the best rows of other labels that score
    from ``low_percent`` to ``high_percent`` of the positive. All fewer rows are returned where there are not enough. Anchors
    with the same id should be equal. No anchor or no row gives an empty result.
    """
    rows = stored(spark, rows, "vectors")
    part = F.pmod(F.xxhash64("vec_id"), F.lit(max(1, -(-rows.where(is_anchor).count() // ANCHORS_AT_ONCE))))
    chosen = stored(spark, rows.where(is_anchor).withColumn("part", part), "anchors")
    results = []
    everything = np.array([np.iinfo(np.int64).min + 1]), np.array([np.iinfo(np.int64).max])
    for (number,) in sorted(chosen.select("part").distinct().collect()):
        own = {r.vec_id: {"vec_id": r.vec_id, "label": r.label, "vector": np.array(r.vector, np.int64), "lows": everything[0], "highs": everything[1]}
               for r in chosen.where(F.col("part") == number).collect()}
        best = stored(spark, _search(rows, list(own.values()), True, positives), "positives")
        scores: dict[int, list[int]] = {}
        for r in sorted(best.collect(), key=lambda r: r["rank"]):
            scores.setdefault(r.anchor_id, []).append(r.score)
        for anchor, found in scores.items():
            score = np.array(found, np.int64)
            own[anchor] |= {"lows": -(-low_percent * score // 100), "highs": high_percent * score // 100}
        with_positives = [own[a] for a in scores]
        if not with_positives:
            continue
        pairs = _search(rows, with_positives, False, negatives)
        named = best.select("anchor_id", (F.col("rank") - 1).cast("long").alias("window"), F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"))
        results.append(stored(spark, pairs.join(named, ["anchor_id", "window"]).select(
            "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")), "hard_negatives"))
    if not results:
        return spark.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")
    out = results[0]
    for more in results[1:]:
        out = out.unionByName(more)
    return out
