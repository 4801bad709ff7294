"""Expressions over two-class logits: argmax, softmax probability and cross-entropy.

Each is computed from the difference of the two logits, so saturated scores
(hundreds or thousands in size) neither overflow nor produce NaN.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _pair(logits: str | Column) -> tuple[Column, Column]:
    c = F.col(logits) if isinstance(logits, str) else logits
    return c.getItem(0).cast("double"), c.getItem(1).cast("double")


def predicted_class(logits: str | Column) -> Column:
    """Index of the larger logit; class 0 on a tie."""
    l0, l1 = _pair(logits)
    return F.when(l1 > l0, F.lit(1)).otherwise(F.lit(0))


def positive_probability(logits: str | Column) -> Column:
    """Softmax probability of class 1: 1 / (1 + exp(l0 - l1))."""
    l0, l1 = _pair(logits)
    return F.lit(1.0) / (F.lit(1.0) + F.exp(l0 - l1))


def cross_entropy(logits: str | Column, label: str | Column) -> Column:
    """ln(exp(l0) + exp(l1)) - l_label, via the log-sum-exp of the shifted pair."""
    l0, l1 = _pair(logits)
    y = F.col(label) if isinstance(label, str) else label
    top = F.greatest(l0, l1)
    lse = top + F.log(F.exp(l0 - top) + F.exp(l1 - top))
    return lse - F.when(y == 1, l1).otherwise(l0)
