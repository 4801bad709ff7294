"""Linear text classifiers over TF-IDF weights: Naive Bayes, logistic regression, linear SVMs.

All of them end as one coefficient per vocabulary term plus an intercept, and
predict class 1 when the margin ``w·x + b`` is positive, so scoring, top
features and saving are shared. Scoring needs a document's own row only, so it
works on a stream as it does on a table.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from textlab.functions import text as T
from textlab.operators import features as feat
from textlab.operators.optim import FitResult, Problem, fit_hinge, fit_problems, pack_rows, sum_blocks
from textlab.session import ship_by_value


@dataclass
class LinearTextModel:
    """TF-IDF features plus one coefficient per term id and an intercept."""

    tfidf: feat.TfidfModel
    weights: np.ndarray
    intercept: float
    kind: str

    @cached_property
    def coefficients(self) -> DataFrame:
        """``term_id, term, coefficient`` for each vocabulary term."""
        terms = self.tfidf.table[0]
        rows = pd.DataFrame({"term_id": np.arange(len(terms), dtype=np.int32), "term": terms, "coefficient": self.weights})
        return self.tfidf.vocabulary.sparkSession.createDataFrame(rows, "term_id int, term string, coefficient double")

    def coefficient_table(self) -> DataFrame:
        """``term, coefficient`` per vocabulary term plus a null-term row with the intercept."""
        b = self.coefficients.sparkSession.createDataFrame([(None, float(self.intercept))], "term string, coefficient double")
        return self.coefficients.select("term", "coefficient").unionByName(b)

    def margins(self, docs: DataFrame, id_col: str = "essay_id", clean_col: str = "clean_text",
                keep: tuple[str, ...] = ()) -> DataFrame:
        """``id, *keep, margin, prediction`` for every document, also those with no known term."""
        return score_models({self.kind: self}, docs, id_col, clean_col, keep).drop("model")

    def save(self, path: str) -> None:
        """Write vocabulary, coefficients and settings under ``path``."""
        spark = self.coefficients.sparkSession
        self.tfidf.vocabulary.write.parquet(f"{path}/vocabulary")
        self.coefficients.write.parquet(f"{path}/coefficients")
        settings = {
            "kind": self.kind,
            "intercept": self.intercept,
            "n_docs": self.tfidf.n_docs,
            "stop_words": self.tfidf.stop_words,
            "ngram_max": self.tfidf.ngram_max,
            "min_df": self.tfidf.min_df,
            "max_features": self.tfidf.max_features,
            "cleaning": "lower-case, URL runs to a space, whitespace collapsed and trimmed",
        }
        spark.createDataFrame([(json.dumps(settings),)], "settings string").coalesce(1).write.text(f"{path}/settings")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LinearTextModel":
        settings = json.loads(spark.read.text(f"{path}/settings").first()[0])
        vocab = spark.read.parquet(f"{path}/vocabulary")
        tfidf = feat.TfidfModel(
            vocab, settings["n_docs"], settings["stop_words"], settings["ngram_max"],
            settings["min_df"], settings["max_features"],
        )
        rows = feat.collect_small(spark.read.parquet(f"{path}/coefficients").select("term_id", "coefficient"), feat.MOST_TERMS)
        return cls(tfidf, np.array([r.coefficient for r in sorted(rows)], float), settings["intercept"], settings["kind"])


def top_features(model: LinearTextModel, n: int = 20) -> DataFrame:
    """``direction, rank, term, coefficient``: the n largest ('ai') and n smallest ('human'), ties by term.

    Coefficients that differ by rounding only count as equal.
    """
    order = F.round("coefficient", 10)

    def ranked(direction, by):
        top = model.coefficients.orderBy(by, "term").limit(n)
        rank = F.row_number().over(Window.orderBy(by, "term")).cast("int")
        return top.select(F.lit(direction).alias("direction"), rank.alias("rank"), "term", "coefficient")

    return ranked("ai", order.desc()).unionByName(ranked("human", order.asc()))


def strongest_terms(model: LinearTextModel, packed: DataFrame, n: int = 20, id_col: str = "essay_id") -> DataFrame:
    """``id, rank, term, contribution, occurrences``: what counts most for class 1 in each document that gets class 1.

    A contribution is coefficient times weight; the ``n`` highest positive ones are listed, ties by
    term. A document without any has one row, with nulls after its rank.
    """
    (terms, idf), weights, intercept = model.tfidf.table, model.weights, model.intercept

    def contributions(batch: pa.RecordBatch):
        rows, names = batch.num_rows, pa.array(terms, pa.string())
        row, term, value = feat.sparse_rows(batch, names)
        parts = feat.unit_length(row, value * idf[term], rows) * weights[term]
        margin = np.bincount(row, parts, rows) + intercept
        up = (parts > 0) & (margin[row] > 0)
        tf = np.rint(np.exp(value[up] - 1)).astype(np.int64)
        columns = (names.take(pa.array(term[up])), parts[up], tf)
        return pa.array(margin), *(feat.as_lists(row[up], c, rows) for c in columns)

    found = feat.map_rows(packed, "margin double, t array<string>, c array<double>, o array<bigint>", contributions)
    ordered = F.array_sort(F.transform(F.arrays_zip("t", "c", "o"), lambda x: F.struct((-x["c"]).alias("down"), x["t"].alias("t"), x["o"].alias("o"))))
    top = found.where("margin > 0").select(id_col, F.posexplode_outer(F.slice(ordered, 1, n)).alias("at", "x"))
    return top.select(id_col, (F.coalesce("at", F.lit(0)) + 1).cast("int").alias("rank"), F.col("x.t").alias("term"),
                      (-F.col("x.down")).alias("contribution"), F.col("x.o").alias("occurrences"))


@dataclass
class TrainingSet:
    """Training documents turned into TF-IDF vectors, ready for any of the learners."""

    tfidf: feat.TfidfModel
    vectors: DataFrame  # essay_id, label, indices, values

    @property
    def n_terms(self) -> int:
        return self.tfidf.size

    @property
    def weights(self) -> DataFrame:
        """``essay_id, label, term_id, weight`` for each nonzero."""
        return feat.vector_weights(self.vectors)


def training_set(
    docs: DataFrame,
    stop_words,
    id_col: str = "essay_id",
    clean_col: str = "clean_text",
    label_col: str = "label",
    min_df: int = 5,
    max_features: int | None = 50_000,
    ngram_max: int = 2,
) -> TrainingSet:
    """Fit vocabulary and idf on ``docs`` and weight them.

    The packed terms are cached while the vocabulary is counted and the vectors
    are made; the vectors are checkpointed for the learners.
    """
    packed = feat.packed_terms(docs, stop_words, id_col, clean_col, (label_col,), ngram_max).persist(StorageLevel.MEMORY_AND_DISK)
    tfidf = feat.fit_tfidf_packed(packed, stop_words, min_df, max_features, ngram_max)
    vectors = tfidf.vectors(packed).checkpoint()
    packed.unpersist()
    return TrainingSet(tfidf, vectors)


def _class_sums(blocks: RDD, n_terms: int) -> tuple[np.ndarray, np.ndarray]:
    """Summed weights per class and term, and rows per class; class 0 first."""

    def sums(b):
        of = b.per_nonzero((b.y > 0).astype(np.int64))
        s = np.bincount(of * n_terms + b.feature, b.value, 2 * n_terms).reshape(2, n_terms)
        return {0: (s, np.bincount((b.y > 0).astype(np.int64), minlength=2))}

    if blocks.isEmpty():
        return np.zeros((2, n_terms)), np.zeros(2, np.int64)
    return sum_blocks(blocks, sums, 2 * n_terms + 2)[0]


def _bayes(tfidf: feat.TfidfModel, sums: np.ndarray, rows: np.ndarray, alpha: float) -> LinearTextModel:
    theta = np.log(sums + alpha) - np.log(sums.sum(axis=1, keepdims=True) + alpha * tfidf.size)
    n0, n1 = rows
    b = float(np.log(n1 / n0)) if n1 and n0 else (float("inf") if n1 else float("-inf"))
    return LinearTextModel(tfidf, theta[1] - theta[0], b, "naive_bayes")


def _linear(ts: TrainingSet, result: FitResult, kind: str) -> LinearTextModel:
    return LinearTextModel(ts.tfidf, result.weights, result.intercept, kind)


def logistic_problem(C: float = 1.0) -> Problem:
    """L2 logistic regression: minimize 0.5|w|^2 + C sum ln(1 + exp(-y m)); b not penalized."""
    return Problem("logistic", C, False)


def svm_problem(C: float = 1.0) -> Problem:
    """Linear SVM: minimize 0.5(|w|^2 + b^2) + C sum max(0, 1 - y m)^2."""
    return Problem("squared_hinge", C, True)


def _fit(ts: TrainingSet, label_col: str, fit) -> LinearTextModel:
    blocks = pack_rows(ts.vectors, label_col)
    try:
        return fit(blocks)
    finally:
        blocks.unpersist()


def fit_bayes_family(ts: TrainingSet, alphas: Sequence[float], label_col: str = "label") -> dict[float, LinearTextModel]:
    """One Naive Bayes model for each smoothing value, from one pass over the training rows."""
    sums = _fit(ts, label_col, lambda blocks: _class_sums(blocks, ts.n_terms))
    return {a: _bayes(ts.tfidf, *sums, a) for a in alphas}


def fit_naive_bayes(ts: TrainingSet, alpha: float = 1.0, label_col: str = "label") -> LinearTextModel:
    """Multinomial Naive Bayes over TF-IDF weights as a linear model.

    theta(c,t) = ln((S(c,t) + alpha) / (sum_t S(c,t) + alpha V)) with S the summed
    weights of class c; w = theta(1) - theta(0); b = ln(n1 / n0), counting
    documents with no kept term.
    """
    return fit_bayes_family(ts, (alpha,), label_col)[alpha]


def fit_logistic(ts: TrainingSet, C: float = 1.0, label_col: str = "label", max_iter: int = 1000) -> LinearTextModel:
    return _fit(ts, label_col, lambda b: _linear(ts, fit_problems(b, ts.n_terms, [logistic_problem(C)], max_iter)[0], "logistic"))


def fit_squared_hinge_svm(ts: TrainingSet, C: float = 1.0, label_col: str = "label", max_iter: int = 1000) -> LinearTextModel:
    return _fit(ts, label_col, lambda b: _linear(ts, fit_problems(b, ts.n_terms, [svm_problem(C)], max_iter)[0], "linear_svm"))


def fit_hinge_svm(ts: TrainingSet, C: float = 1.0, label_col: str = "label") -> LinearTextModel:
    """Linear SVM with plain hinge loss: minimize 0.5(|w|^2 + b^2) + C sum max(0, 1 - y m)."""
    return _fit(ts, label_col, lambda b: _linear(ts, fit_hinge(b, ts.n_terms, C), "hinge_svm"))


def fit_all(ts: TrainingSet, label_col: str = "label") -> dict[str, LinearTextModel]:
    """Naive Bayes, logistic regression and the squared-hinge SVM on one training set.

    The rows are packed once, and each pass over them serves both iterative learners.
    """

    def fit(blocks):
        logistic, svm = fit_problems(blocks, ts.n_terms, [logistic_problem(), svm_problem()])
        return {
            "naive_bayes": _bayes(ts.tfidf, *_class_sums(blocks, ts.n_terms), 1.0),
            "logistic": _linear(ts, logistic, "logistic"),
            "linear_svm": _linear(ts, svm, "linear_svm"),
        }

    return _fit(ts, label_col, fit)


def all_margins(
    models: dict[str, LinearTextModel],
    docs: DataFrame,
    id_col: str = "essay_id",
    clean_col: str = "clean_text",
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """``id, *keep, margins``: for every document an array with each model's margin, in the order of ``models``.

    The models share one TF-IDF fit, so each document is tokenized and weighted
    once. A row's products are added in the order of its terms, so equal texts
    get equal margins. Documents with no known term get the intercepts alone.
    """
    names = list(models)
    tfidf = models[names[0]].tfidf
    if any(models[n].tfidf is not tfidf for n in names):
        raise ValueError("models scored together must share one TF-IDF fit")
    terms, idf = tfidf.table
    weights, intercepts = [models[n].weights for n in names], [float(models[n].intercept) for n in names]

    def score(batch: pa.RecordBatch):
        rows = batch.num_rows
        row, term, value = feat.sparse_rows(batch, pa.array(terms, pa.string()))
        value = feat.unit_length(row, value * idf[term], rows)
        margins = np.stack([np.bincount(row, value * w[term], rows) + b for w, b in zip(weights, intercepts)], axis=1)
        ends = pa.array(np.arange(rows + 1, dtype=np.int32) * len(names))
        return [pa.ListArray.from_arrays(ends, pa.array(margins.ravel()))]

    return feat.map_rows(tfidf.pack(docs, id_col, clean_col, keep), "margins array<double>", score)


def by_model(margins: DataFrame, names: Sequence[str]) -> DataFrame:
    """One row per document and model: ``model``, the other columns, ``margin, prediction``."""
    others = [c for c in margins.columns if c != "margins"]
    per_model = F.inline(F.array(*[F.struct(F.lit(n).alias("model"), F.col("margins")[i].alias("margin")) for i, n in enumerate(names)]))
    return margins.select(*others, per_model).select("model", *others, "margin", (F.col("margin") > 0).cast("int").alias("prediction"))


def score_models(
    models: dict[str, LinearTextModel],
    docs: DataFrame,
    id_col: str = "essay_id",
    clean_col: str = "clean_text",
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """``model, id, *keep, margin, prediction`` of every model for every document."""
    return by_model(all_margins(models, docs, id_col, clean_col, keep), list(models))


LEARNERS = {
    "naive_bayes": fit_naive_bayes,
    "logistic": fit_logistic,
    "linear_svm": fit_squared_hinge_svm,
    "hinge_svm": fit_hinge_svm,
}


@dataclass
class TextPipeline:
    """Cleaning, TF-IDF and a linear learner as one unit, fitted on training rows only.

    ``fit`` takes raw ``id, text, label`` rows; the fitted model's ``predict``
    takes raw rows too, so cleaning is applied the same way on both sides.
    """

    learner: str = "linear_svm"
    stop_words: tuple[str, ...] = ()
    min_df: int = 5
    max_features: int | None = 50_000
    ngram_max: int = 2
    dedup: bool = True
    params: dict | None = None

    def fit(self, docs: DataFrame, id_col: str = "essay_id", text_col: str = "text") -> "FittedTextPipeline":
        from textlab.operators.prepare import first_per_clean_text

        clean = docs.withColumn("clean_text", T.clean_text(text_col))
        if self.dedup:
            clean = first_per_clean_text(clean, id_col)
        ts = training_set(clean, self.stop_words, id_col, min_df=self.min_df,
                          max_features=self.max_features, ngram_max=self.ngram_max)
        return FittedTextPipeline(LEARNERS[self.learner](ts, **(self.params or {})))


@dataclass
class FittedTextPipeline:
    model: LinearTextModel

    def predict(self, docs: DataFrame, id_col: str = "essay_id", text_col: str = "text",
                keep: tuple[str, ...] = ()) -> DataFrame:
        clean = docs.withColumn("clean_text", T.clean_text(text_col))
        return self.model.margins(clean, id_col, "clean_text", keep)


ship_by_value(__name__)
