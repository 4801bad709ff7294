"""Language identification by rank-order profiles.

A profile lists the most frequent letter sequences of a language, one to three characters with word
borders, in order of frequency. A text's own list is compared with each profile: the distance is
the sum of how far each sequence is out of place, and the nearest profile names the language.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from textlab.sources.tables import collect_small, read_table

PROFILE_SIZE = 300
# A profile changes little beyond this many texts of its language.
TRAINING_ROWS = 20_000
UNKNOWN = "und"
# Letter sequences that a task holds before it counts them.
GRAMS_AT_ONCE = 2_000_000


class GramCounter:
    """Counts a text's letter sequences; each is a number that holds its code points."""

    def __init__(self):
        self.kinds = np.zeros(0x110000, np.int8)  # 0 not looked up yet, 1 letter, 2 other

    def grams(self, text: str) -> np.ndarray:
        """All sequences of a text: letters, pairs and triples, with 0 as word border. Case is ignored."""
        points = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), "<u4")
        kinds = self.kinds[points]
        if not kinds.all():
            for point in np.unique(points[kinds == 0]).tolist():
                self.kinds[point] = 1 if chr(point).isalpha() else 2
            kinds = self.kinds[points]
        letters = np.zeros(len(points) + 3, np.uint64)
        letters[1:-2][kinds == 1] = points[kinds == 1]
        runs = letters[(letters > 0) | np.concatenate([[True], letters[:-1] > 0])]
        a, b, c = runs[:-2], runs[1:-1], runs[2:]
        mark = np.uint64(1 << 63)
        single = runs[runs > 0] << np.uint64(42) | mark
        pairs = runs[:-1] << np.uint64(21) | runs[1:] | mark
        triples = (a << np.uint64(42) | b << np.uint64(21) | c)[b > 0]
        return np.concatenate([single, pairs, triples]) if len(single) else single


def _ranked(grams: np.ndarray, size: int) -> np.ndarray:
    """The most frequent sequences, most frequent first, ties by number."""
    found, counts = np.unique(grams, return_counts=True)
    return found[np.argsort(-counts, kind="stable")[:size]]


def fit_profiles(df: DataFrame, training_rows: int = TRAINING_ROWS, size: int = PROFILE_SIZE) -> dict[str, list[int]]:
    """Learn a profile per value of ``lang`` from rows with ``text`` and ``lang``.

    About ``training_rows`` texts of each language are used, chosen by their hash, or all if it has fewer. Copies
    of a text count once; nulls are left out. No usable row gives no profile.
    """
    labelled = df.where(F.col("lang").isNotNull() & F.col("text").isNotNull()).select("lang", "text", F.xxhash64("text").alias("h"))
    shares = labelled.groupBy("lang").agg((F.lit(training_rows) / F.approx_count_distinct("h")).alias("share"))
    # One row per language, and about training_rows hashes for each: copies are counted by hash, so no text is shuffled.
    shares = {r.lang: r.share for r in collect_small(shares, 10_000)}
    if not shares:
        return {}
    share = F.element_at(F.create_map(*[F.lit(x) for pair in shares.items() for x in pair]), F.col("lang"))
    chosen = labelled.where(F.pmod(F.col("h"), F.lit(1_000_000_000)) / 1_000_000_000 < share)
    copies = chosen.groupBy("lang", "h").agg(F.count(F.lit(1)).alias("copies")).where("copies > 1")
    weighed = chosen.join(F.broadcast(copies), ["lang", "h"], "left").select("lang", "text", F.coalesce("copies", F.lit(1)).alias("copies"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = GramCounter()
        held: dict[tuple[str, int], list[np.ndarray]] = {}
        size = 0

        def counted() -> Iterator[pa.RecordBatch]:
            for (lang, copies), grams in held.items():
                found, n = np.unique(np.concatenate(grams), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(found)), pa.array(found.view(np.int64)), pa.array(n / copies)], ["lang", "gram", "n"])
            held.clear()

        for batch in batches:
            for lang, copies, text in zip(batch["lang"].to_pylist(), batch["copies"].to_pylist(), batch["text"]):
                grams = counter.grams(text.as_py())
                held.setdefault((lang, copies), []).append(grams)
                size += len(grams)
                if size > GRAMS_AT_ONCE:
                    yield from counted()
                    size = 0
        yield from counted()

    # The shares of a text's copies add up to one text; rounding takes out what floating point adds.
    counts = weighed.mapInArrow(count, "lang string, gram long, n double").groupBy("lang", "gram").agg(F.round(F.sum("n")).alias("n"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram"))
    top = counts.withColumn("place", place).where(F.col("place") <= size)
    profiles: dict[str, list[int]] = {}
    for row in sorted(collect_small(top, 1_000_000), key=lambda r: (r.lang, r.place)):
        profiles.setdefault(row.lang, []).append(row.gram)
    return profiles


def predict_language(
    df: DataFrame, profiles: dict[str, list[int]], size: int = PROFILE_SIZE, carry: tuple[str, ...] = ("doc_id",)
) -> DataFrame:
    """The columns ``carry``, ``lang_pred`` and ``score`` for each row of ``df``, repeated rows included.

    ``score`` is 1 for a text ranked like the profile and 0 for one that shares nothing with it. A
    text that is null or has no letter is ``und`` with score 0, and so is any without profiles.
    Equal distances go to the first language by name. Only the text counts.
    """
    names = sorted(profiles)
    known = np.unique(np.array([g for name in names for g in profiles[name]], np.int64).view(np.uint64))
    ranks = np.full((len(known), len(names)), -1, np.int32)
    for column, name in enumerate(names):
        ranks[np.searchsorted(known, np.array(profiles[name], np.int64).view(np.uint64)), column] = np.arange(len(profiles[name]))

    def nearest(counter: GramCounter, text: str | None) -> tuple[str, float]:
        top = _ranked(counter.grams(text or ""), size)
        if not len(top) or not names:
            return UNKNOWN, 0.0
        at = np.minimum(np.searchsorted(known, top), len(known) - 1)
        theirs = np.where((known[at] == top)[:, None], ranks[at], -1)
        away = np.where(theirs < 0, size, np.abs(theirs - np.arange(len(top))[:, None])).sum(axis=0)
        best = int(np.argmin(away))
        return names[best], float(1 - away[best] / (size * len(top)))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = GramCounter()
        for batch in batches:
            found = [nearest(counter, text.as_py()) for text in batch["text"]]
            yield pa.RecordBatch.from_arrays(
                [*(batch[c] for c in carry), pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())],
                schema.names,
            )

    schema = df.select(*carry).schema.add("lang_pred", "string").add("score", "double")
    return df.select(*dict.fromkeys([*carry, "text"])).mapInArrow(predict, schema)


def held_out(doc_id: str = "doc_id") -> Column:
    """A fixed quarter of the documents, never learned from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Learn languages from labelled documents outside the held-out quarter and predict all documents'."""
    docs = read_table(spark, folder, "documents")
    predicted = predict_language(docs, fit_profiles(docs.where(~held_out())))
    return predicted.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
