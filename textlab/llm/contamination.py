"""Find training documents that hold test items of a benchmark, edited or paraphrased copies too.

The score is the share of an item that its best local alignment with the document covers (Smith-Waterman).
Each item is looked for by its seeds, those of its words that the fewest documents hold. A copy that scores enough
has a certain number of the item's words, so it can't lack all seeds if there is one more of them than words that may
be missing. Seeds are single words because an edit may stand between any two. What a seed finds is aligned unless
the document holds too few of the item's words, or nowhere densely enough. No step
loses a copy that scores enough, however its edits are spread.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textlab.sources.tables import read_table

LEAST_SCORE = 0.5
# A copy has to be worth more than two words, for ordinary text holds any two. 0 finds items of one or two words too.
LEAST_WORDS = 2.5
# So many items are looked for in one pass over the documents; their words go to every task.
ITEMS_PER_PASS = 20_000


_SPACES = bytes.maketrans(string.punctuation.encode(), b" " * len(string.punctuation))


def _words(text: str) -> list[bytes]:
    """Words without case; white space and punctuation of ASCII stand between them."""
    return text.lower().encode().translate(_SPACES).split()


def alignment_score(item: np.ndarray, words: np.ndarray) -> tuple[float, int]:
    """Best local alignment of two word lists, 1 for a whole exact copy, and where it ends in ``words``.

    A matching word counts 1; a different, missing or additional one costs a half.
    """
    places = np.arange(len(words) + 1) / 2
    above, best, end = np.zeros(len(words) + 1), 0.0, 0
    for word in item.tolist():
        row = np.maximum(above - 0.5, 0)
        row[1:] = np.maximum(row[1:], above[:-1] + np.where(words == word, 1.0, -0.5))
        # Words that only the document has: the best score to the left, less a half for each step.
        above = np.maximum.accumulate(row + places) - places
        if above.max() > best:
            best, end = float(above.max()), int(above.argmax())
    return best / len(item), end


def _ranges(first: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers from each ``first`` on, as many as its size says, one range after another."""
    return np.repeat(first - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


class _Items:
    """Word numbers of the items of one pass, and bounds on how much of an item a document can hold."""

    def __init__(self, items: list[tuple[int, str]], least_score: float, least_words: float):
        self.vocabulary: dict[bytes, int] = {}
        self.words = {i: np.array([self.vocabulary.setdefault(w, len(self.vocabulary) + 1) for w in _words(text)], np.int64) for i, text in items}
        self.ids = list(self.words)
        # Scores are multiples of half a word; the small number makes up for rounding.
        self.least = np.array([max(least_words, least_score * len(words)) - 1e-6 for words in self.words.values()])
        self.gains = np.full(len(self.vocabulary) + 1, -1, np.int32)
        self.present = np.zeros(len(self.vocabulary) + 1, bool)
        self.sizes = np.array([len(words) for words in self.words.values()])
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.all_words = np.concatenate(list(self.words.values()))

    def choose_seeds(self, frequency: np.ndarray) -> None:
        """Take each item's rarest words by the number of documents that hold a word, as many as no copy can lack."""
        needed = np.ceil(self.least).astype(np.int64)
        seeds = [np.unique(words[np.lexsort((words, frequency[words]))][: max(0, len(words) - m + 1)]) for words, m in zip(self.words.values(), needed)]
        word = np.concatenate(seeds)
        order = np.argsort(word, kind="stable")
        # The items of seed w stand in holders from first[w] to first[w + 1].
        self.holders = np.repeat(np.arange(len(seeds)), [len(s) for s in seeds])[order]
        self.first = np.searchsorted(word[order], np.arange(len(self.vocabulary) + 2))

    def read(self, text: str) -> np.ndarray:
        """The numbers of a text's words, 0 for those that no item has."""
        words = _words(text)
        return np.fromiter(map(self.vocabulary.get, words, repeat(0)), np.int64, len(words))

    def possible(self, words: np.ndarray) -> list[int]:
        """Places in ``ids`` of the items that share a seed with a document and of which it has enough words."""
        known = np.unique(words)
        joined = np.unique(self.holders[_ranges(self.first[known], self.first[known + 1] - self.first[known])])
        if not len(joined):
            return []
        self.present[known[known > 0]] = True
        sizes = self.sizes[joined]
        held = np.add.reduceat(self.present[self.all_words[_ranges(self.starts[joined], sizes)]], np.cumsum(sizes) - sizes, dtype=np.int64)
        self.present[known] = False
        return joined[held >= self.least[joined]].tolist()

    def stretches(self, index: int, words: np.ndarray) -> list[tuple[int, int]]:
        """Parts of a document that hold every copy of an item with a sufficient score.

        A word of the item adds 1 and any other takes a half, as in an alignment without regard to order. A
        part ends where its sum falls to 0, for no best alignment goes on from there.
        """
        item = self.words[self.ids[index]]
        self.gains[item] = 2
        sums = np.cumsum(self.gains[words], dtype=np.int32)
        self.gains[item] = -1
        sums -= np.minimum(np.minimum.accumulate(sums), 0)
        enough = 2 * self.least[index]
        if sums.max() < enough:
            return []
        ends = np.concatenate([[-1], np.flatnonzero(sums == 0), [len(words)]])
        parts = np.unique(np.searchsorted(ends, np.flatnonzero(sums >= enough)))
        return list(zip((ends[parts - 1] + 1).tolist(), ends[parts].tolist()))


def find_leaks(spark: SparkSession, docs: DataFrame, benchmark: DataFrame, least_score: float = LEAST_SCORE,
               least_words: float = LEAST_WORDS) -> DataFrame:
    """Pairs of documents and items that they hold: ``doc_id, item_id, score, last_word``.

    ``docs`` has ``doc_id, text`` and ``benchmark`` has ``item_id, text``. ``score`` is the share of the item found;
    ``last_word`` is the place in the document's words where its best copy ends. Null and empty
    texts hold nothing. Copies worth less than ``least_words`` words are left out, and with them, unless it is set to
    2 or less, all items of one or two words, for ordinary text holds them too.
    Repeated documents give repeated rows, repeated items one.
    """
    docs = docs.select("doc_id", F.col("text").alias("text")).where(F.col("text").isNotNull())
    schema = docs.select("doc_id").schema.add("item_id", "long").add("score", "double").add("last_word", "long")
    found, batch = spark.createDataFrame([], schema), []
    for row in benchmark.where("item_id is not null and text is not null").select("item_id", "text").distinct().toLocalIterator():
        batch.append((row.item_id, row.text))
        if len(batch) == ITEMS_PER_PASS:
            found = found.unionByName(_search(docs, batch, least_score, least_words, schema))
            batch = []
    return found.unionByName(_search(docs, batch, least_score, least_words, schema)) if batch else found


def _document_frequencies(docs: DataFrame, items: _Items) -> np.ndarray:
    """How many documents hold each of the items' words, by word number."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros(len(items.vocabulary) + 1, np.int64)
        for rows in batches:
            for text in rows["text"]:
                held[np.unique(items.read(text.as_py()))] += 1
        found = np.flatnonzero(held)
        yield pa.RecordBatch.from_pydict({"word": found, "n": held[found]})

    frequency = np.zeros(len(items.vocabulary) + 1, np.int64)
    # One row for each different word of the items of one pass.
    for row in docs.select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")).toLocalIterator():
        frequency[row.word] = row.n
    return frequency


def _search(docs: DataFrame, batch: list[tuple[int, str]], least_score: float, least_words: float, schema) -> DataFrame:
    items = _Items(batch, least_score, least_words)
    items.choose_seeds(_document_frequencies(docs, items))

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            out: list[tuple] = []
            for index, text in enumerate(rows["text"]):
                words = items.read(text.as_py())
                for at in items.possible(words):
                    item, best = items.ids[at], (0.0, 0)
                    for low, high in items.stretches(at, words):
                        score, end = alignment_score(items.words[item], words[low:high])
                        best = max(best, (score, low + end))
                    if best[0] * len(items.words[item]) >= items.least[at]:
                        out.append((index, item, *best))
            taken, found, scores, ends = zip(*out) if out else ((), (), (), ())
            yield pa.RecordBatch.from_arrays(
                [rows["doc_id"].take(pa.array(taken, pa.int64())), pa.array(found, pa.int64()), pa.array(scores, pa.float64()), pa.array(ends, pa.int64())],
                ["doc_id", "item_id", "score", "last_word"],
            )

    return docs.mapInArrow(align, schema)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """All documents that hold an item of the benchmark table, with the items and how much of each."""
    return find_leaks(spark, read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
