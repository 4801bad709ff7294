"""Decoding predictions and measuring them: confusion counts, metrics, reports, comparison.

Every measure is a grouped aggregate of four conditional counts, so a
predictions table of any size reduces to one small row per model on the map
side before anything is shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from textlab.functions import logits as L
from textlab.functions.numeric import round_half_even, safe_ratio

CLASS_NAMES = {0: "human", 1: "ai"}
METRICS = ("accuracy", "precision", "recall", "f1")


def decode_logits(scores: DataFrame, logits_col: str = "logits") -> DataFrame:
    """``model, essay_id, true_label, prediction, probability`` per distinct scored row."""
    distinct = scores.select("model", "essay_id", "true_label", logits_col).distinct()
    return distinct.select(
        "model",
        "essay_id",
        "true_label",
        L.predicted_class(logits_col).alias("prediction"),
        L.positive_probability(logits_col).alias("probability"),
    )


def confusion_counts(
    pred: DataFrame, by: Sequence[str] = ("model",), label: str = "true_label", prediction: str = "prediction"
) -> DataFrame:
    y, p = F.col(label), F.col(prediction)
    return pred.groupBy(*by).agg(
        F.count_if((y == 1) & (p == 1)).alias("tp"),
        F.count_if((y == 0) & (p == 1)).alias("fp"),
        F.count_if((y == 1) & (p == 0)).alias("fn"),
        F.count_if((y == 0) & (p == 0)).alias("tn"),
        F.count(F.lit(1)).alias("rows"),
    )


def metric_columns(tp="tp", fp="fp", fn="fn", tn="tn"):
    tp, fp, fn, tn = (F.col(c) for c in (tp, fp, fn, tn))
    return [
        safe_ratio(tp + tn, tp + tn + fp + fn).alias("accuracy"),
        safe_ratio(tp, tp + fp).alias("precision"),
        safe_ratio(tp, tp + fn).alias("recall"),
        safe_ratio(F.lit(2) * tp, F.lit(2) * tp + fp + fn).alias("f1"),
    ]


def binary_metrics(
    pred: DataFrame, by: Sequence[str] = ("model",), label: str = "true_label", prediction: str = "prediction"
) -> DataFrame:
    """Accuracy, and precision, recall and F1 of class 1; a zero denominator gives 0."""
    return confusion_counts(pred, by, label, prediction).select(*by, *metric_columns())


def confusion_matrix(
    pred: DataFrame, by: Sequence[str] = ("model",), label: str = "true_label", prediction: str = "prediction"
) -> DataFrame:
    """``*by, true_label, prediction, count`` with all four cells, empty ones 0."""
    counts = confusion_counts(pred, by, label, prediction)
    cells = F.inline(
        F.array(
            *[
                F.struct(F.lit(t).alias("true_label"), F.lit(q).alias("prediction"), F.col(c).alias("count"))
                for t, q, c in ((0, 0, "tn"), (0, 1, "fp"), (1, 0, "fn"), (1, 1, "tp"))
            ]
        )
    )
    return counts.select(*by, cells)


def classification_report(
    pred: DataFrame, by: Sequence[str] = ("model",), label: str = "true_label", prediction: str = "prediction",
    decimals: int = 4,
) -> DataFrame:
    """Per class precision, recall, F1 and support; then accuracy, macro and weighted averages."""
    c = confusion_counts(pred, by, label, prediction)
    tp, fp, fn, tn = (F.col(x) for x in ("tp", "fp", "fn", "tn"))
    n = tp + fp + fn + tn
    p1, r1, f1 = safe_ratio(tp, tp + fp), safe_ratio(tp, tp + fn), safe_ratio(2 * tp, 2 * tp + fp + fn)
    p0, r0, f0 = safe_ratio(tn, tn + fn), safe_ratio(tn, tn + fp), safe_ratio(2 * tn, 2 * tn + fp + fn)
    s1, s0 = tp + fn, tn + fp
    acc = safe_ratio(tp + tn, n)

    def weighted(a, b):
        return safe_ratio(a * s0 + b * s1, n)

    def row(name, p, r, f, s):
        return F.struct(
            F.lit(name).alias("row"),
            round_half_even(p, decimals).alias("precision") if p is not None else F.lit(None).cast("double").alias("precision"),
            round_half_even(r, decimals).alias("recall") if r is not None else F.lit(None).cast("double").alias("recall"),
            round_half_even(f, decimals).alias("f1"),
            s.cast("long").alias("support"),
        )

    rows = F.array(
        row(CLASS_NAMES[0], p0, r0, f0, s0),
        row(CLASS_NAMES[1], p1, r1, f1, s1),
        row("accuracy", None, None, acc, n),
        row("macro avg", (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, n),
        row("weighted avg", weighted(p0, p1), weighted(r0, r1), weighted(f0, f1), n),
    )
    return c.select(*by, F.inline(rows))


def log_loss(scores: DataFrame, logits_col: str = "logits", by: Sequence[str] = ("model",)) -> DataFrame:
    """``*by, rows, loss``: mean cross-entropy over distinct scored rows."""
    distinct = scores.select(*by, "essay_id", "true_label", logits_col).distinct()
    return distinct.groupBy(*by).agg(
        F.count(F.lit(1)).alias("rows"), F.avg(L.cross_entropy(logits_col, "true_label")).alias("loss")
    )


def rank_by_f1(df: DataFrame, out: str = "rank", tie_cols: Sequence = ("model",)) -> DataFrame:
    """Number rows 1.. by unrounded F1 descending, then the tie columns.

    A comparison holds one row per model, so the single-partition window is small.
    """
    w = Window.orderBy(F.desc("f1"), *tie_cols)
    return df.withColumn(out, F.row_number().over(w).cast("int"))


def metric_deltas(comparison: DataFrame, challenger: str, order_col: str = "position") -> DataFrame:
    """Challenger minus the best other row (lowest ``order_col``) for each metric."""
    chal = comparison.where((F.col("model") == challenger) & (F.col("source") == "new")).limit(1)
    other = comparison.where(~((F.col("model") == challenger) & (F.col("source") == "new")))
    best = other.orderBy(order_col).limit(1)

    def long(df, value_name):
        return df.select(
            "model",
            F.inline(F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).alias(value_name)) for m in METRICS])),
        )

    a = long(chal, "challenger_value").drop("model")
    b = long(best, "best_other_value").withColumnRenamed("model", "best_other_model")
    diff = F.col("challenger_value") - F.col("best_other_value")
    return a.join(b, "metric").select(
        "metric",
        "challenger_value",
        "best_other_model",
        "best_other_value",
        diff.alias("difference"),
        F.when(diff > 0, "higher").when(diff < 0, "lower").otherwise("equal").alias("direction"),
    )
