"""Term counts, vocabulary, IDF and sublinear TF-IDF weights.

Each document becomes one packed row that holds its distinct terms with their
counts. The row is made from the text alone, with built-in expressions, so
counting shuffles neither texts nor (document, term) pairs. Statistics over the
corpus come from exploding these rows into a grouped count, which combines
equal terms before it shuffles anything.

A fitted vocabulary is bounded (50,000 terms by default), so every task holds it
as a lookup table and turns packed rows into sparse vectors where they stand.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, field
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.window import Window

from textlab.functions import text as T
from textlab.operators.prepare import dense_positions
from textlab.session import ship_by_value, small_batches
from textlab.sources.tables import collect_small

# The largest vocabulary that a task and the driver hold in memory.
MOST_TERMS = 2_000_000


def spread(df: DataFrame, id_col: str = "essay_id") -> DataFrame:
    """Hash-partition by id only when the input has fewer splits than cores.

    A small corpus stored as one row group reads as a single task, which would
    run all text work on one core; a large corpus is left as it is read.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df if df.rdd.getNumPartitions() >= cores else df.repartition(cores, id_col)


def packed_terms(
    docs: DataFrame,
    stop_words: Sequence[str] = (),
    id_col: str = "essay_id",
    clean_col: str = "clean_text",
    keep: Sequence[str] = (),
    ngram_max: int = 2,
) -> DataFrame:
    """``id, *keep, terms``: per document its distinct unigrams and bigrams in code point order.

    ``terms`` is an array of (term, tf), tf being the term's occurrences; it is
    empty for a document without a token. The terms are sorted once, and each
    count is the distance between the places where a new term starts.
    """

    def counted(ordered):
        starts = F.filter(F.transform(ordered, lambda _, i: i), lambda i: ~F.get(ordered, i).eqNullSafe(F.get(ordered, i - 1)))
        return F.transform(
            F.array(starts),
            lambda s: F.transform(s, lambda at, i: F.struct(
                F.get(ordered, at).alias("term"), (F.coalesce(F.get(s, i + 1), F.size(ordered)) - at).alias("tf"))),
        )[0]

    # Each array of one element names a value that the lambda uses several times, so it is computed once.
    ordered = F.array(F.sort_array(T.terms(clean_col, stop_words, ngram_max)))
    return docs.select(id_col, *keep, F.transform(ordered, counted)[0].alias("terms"))


def exploded(packed: DataFrame) -> DataFrame:
    """One row per document and distinct term: the other columns, ``term`` and ``tf``.

    A plain ``inline`` would make Spark filter the documents by the size of ``terms`` first, and
    so clean and split each text many times over. The outer form has no such filter.
    """
    rows = packed.select(*[c for c in packed.columns if c != "terms"], F.inline_outer("terms")).where("term is not null")
    return rows.withColumn("tf", F.col("tf").cast("long"))


def term_counts(
    docs: DataFrame,
    stop_words: Sequence[str] = (),
    id_col: str = "essay_id",
    clean_col: str = "clean_text",
    keep: Sequence[str] = (),
    ngram_max: int = 2,
) -> DataFrame:
    """``id, *keep, term, tf``: occurrences of each term in each document; none for documents without a token."""
    return exploded(packed_terms(docs, stop_words, id_col, clean_col, keep, ngram_max))


def fit_vocabulary(counts: DataFrame, min_df: int = 5, max_features: int | None = 50_000) -> DataFrame:
    """``term, term_id, doc_freq, term_freq`` from training term counts.

    Keeps terms in at least ``min_df`` documents, then the ``max_features`` with
    the most occurrences (ties by term). Ids number the kept terms in code point
    order. The top-k runs as a per-partition limit plus a merge, so at most
    ``max_features`` rows per partition move.
    """
    stats = (
        counts.groupBy("term")
        .agg(F.count(F.lit(1)).alias("doc_freq"), F.sum("tf").alias("term_freq"))
        .where(F.col("doc_freq") >= min_df)
    )
    if max_features is None:
        # No cap: number the terms with a distributed sort instead of one window.
        numbered = dense_positions(stats, "term", out="term_id")
        return numbered.select("term", F.col("term_id").cast("int"), "doc_freq", "term_freq")
    top = stats.orderBy(F.desc("term_freq"), "term").limit(max_features)
    term_id = F.row_number().over(Window.orderBy("term")) - 1
    return top.select("term", term_id.cast("int").alias("term_id"), "doc_freq", "term_freq")


def idf_column(n_docs: int):
    """Smoothed inverse document frequency: ln((1 + n) / (1 + df)) + 1."""
    return F.log(F.lit(float(1 + n_docs)) / (F.lit(1.0) + F.col("doc_freq"))) + F.lit(1.0)


def with_idf(vocab: DataFrame, n_docs: int) -> DataFrame:
    return vocab.withColumn("idf", idf_column(n_docs))


def sparse_rows(batch: pa.RecordBatch, terms: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row number, term number and 1 + ln(tf) of every known term of a batch, in the order of the rows."""
    packed = batch["terms"]
    pairs = packed.flatten()
    found = pc.index_in(pairs.field("term"), value_set=terms)
    known = found.is_valid().to_numpy(zero_copy_only=False)
    row = np.repeat(np.arange(len(packed)), pc.list_value_length(packed).to_numpy(zero_copy_only=False))
    tf = pairs.field("tf").to_numpy(zero_copy_only=False)
    return row[known], found.drop_null().to_numpy(), 1.0 + np.log(tf[known])


def unit_length(row: np.ndarray, weight: np.ndarray, rows: int) -> np.ndarray:
    """Weights divided by the length of their row's vector."""
    return weight / np.sqrt(np.bincount(row, weight * weight, rows))[row]


def as_lists(row: np.ndarray, values: np.ndarray | pa.Array, rows: int) -> pa.ListArray:
    """One list of values for each row."""
    ends = np.concatenate([[0], np.cumsum(np.bincount(row, minlength=rows))]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), values if isinstance(values, pa.Array) else pa.array(values))


def map_rows(packed: DataFrame, added: str, compute: Callable[[pa.RecordBatch], Sequence[pa.Array]]) -> DataFrame:
    """Replace ``terms`` by the columns ``added`` (a schema string) that ``compute`` makes from each batch."""
    small_batches(packed.sparkSession)
    kept = [c for c in packed.columns if c != "terms"]
    schema = StructType(packed.select(*kept).schema.fields + StructType.fromDDL(added).fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in kept), *compute(batch)], schema.names)

    return packed.mapInArrow(run, schema)


@dataclass
class TfidfModel:
    """A fitted TF-IDF vocabulary: terms with ids and idf, plus its settings."""

    vocabulary: DataFrame  # term, term_id, doc_freq, term_freq, idf
    n_docs: int
    stop_words: list[str] = field(default_factory=list)
    ngram_max: int = 2
    min_df: int = 5
    max_features: int | None = 50_000

    @cached_property
    def table(self) -> tuple[list[str], np.ndarray]:
        """The terms and their idf by term id, on the driver; fails beyond ``MOST_TERMS`` terms."""
        rows = sorted(collect_small(self.vocabulary.select("term_id", "term", "idf"), MOST_TERMS))
        return [r.term for r in rows], np.array([r.idf for r in rows], float)

    @property
    def size(self) -> int:
        return len(self.table[0])

    def pack(self, docs: DataFrame, id_col: str = "essay_id", clean_col: str = "clean_text", keep: Sequence[str] = ()) -> DataFrame:
        """The packed terms of documents, made with this model's settings."""
        return packed_terms(docs, self.stop_words, id_col, clean_col, keep, self.ngram_max)

    def vectors(self, packed: DataFrame) -> DataFrame:
        """Turn ``terms`` into ``indices, values``: L2-normalized (1 + ln tf) * idf over kept terms.

        Indices ascend; a document with no kept term has empty arrays.
        """
        terms, idf = self.table

        def weigh(batch: pa.RecordBatch):
            row, term, weight = sparse_rows(batch, pa.array(terms, pa.string()))
            weight = unit_length(row, weight * idf[term], batch.num_rows)
            return as_lists(row, term, batch.num_rows), as_lists(row, weight, batch.num_rows)

        return map_rows(packed, "indices array<int>, values array<double>", weigh)

    def transform(
        self, docs: DataFrame, id_col: str = "essay_id", clean_col: str = "clean_text", keep: Sequence[str] = ()
    ) -> DataFrame:
        """``id, *keep, term_id, weight`` for each kept term of each document."""
        return vector_weights(self.vectors(self.pack(docs, id_col, clean_col, keep)))


def vector_weights(vectors: DataFrame) -> DataFrame:
    """One row per nonzero of ``indices, values``: the other columns, ``term_id`` and ``weight``."""
    others = [c for c in vectors.columns if c not in {"indices", "values"}]
    pairs = F.arrays_zip(F.col("indices").alias("term_id"), F.col("values").alias("weight"))
    return vectors.select(*others, F.inline(pairs))


def fit_tfidf(
    docs: DataFrame,
    stop_words: Sequence[str] = (),
    id_col: str = "essay_id",
    clean_col: str = "clean_text",
    min_df: int = 5,
    max_features: int | None = 50_000,
    ngram_max: int = 2,
) -> TfidfModel:
    """Learn vocabulary and idf from training documents only.

    Their packed rows are cached while they are counted, then released.
    """
    packed = packed_terms(docs, stop_words, id_col, clean_col, (), ngram_max).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return fit_tfidf_packed(packed, stop_words, min_df, max_features, ngram_max)
    finally:
        packed.unpersist()


def fit_tfidf_packed(
    packed: DataFrame,
    stop_words: Sequence[str] = (),
    min_df: int = 5,
    max_features: int | None = 50_000,
    ngram_max: int = 2,
) -> TfidfModel:
    """Vocabulary and idf from packed rows; documents without a term count too."""
    n_docs = packed.count()
    vocab = with_idf(fit_vocabulary(exploded(packed), min_df, max_features), n_docs).checkpoint()
    return TfidfModel(vocab, n_docs, sorted(set(stop_words)), ngram_max, min_df, max_features)


ship_by_value(__name__)
