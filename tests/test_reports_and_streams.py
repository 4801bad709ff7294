"""Hand-worked reports, the vector head on one and many partitions, and streams over files and folders."""

import pytest
from pyspark.sql import functions as F

from textlab.functions.numeric import percent
from textlab.operators import sequence
from textlab.plans import classic

ESSAY = "essay_id bigint, prompt_id bigint, text string, generated double, submitted_at timestamp"


def test_percent_ties_round_half_even(spark):
    assert spark.range(1).select(percent(F.lit(23), F.lit(160), 2)).first()[0] == 14.38


def test_head_does_not_depend_on_partitions(spark):
    rows = [(i, [float(i % 2) * 2 - 1, (i % 7) / 7], i % 2) for i in range(400)]
    table = spark.createDataFrame(rows, "essay_id long, features array<float>, label int")
    heads = [sequence.fit_head(table.repartition(n), 0.1, 16, 3, shard_rows=150, validation=table) for n in (1, 7)]
    assert heads[0][0].weights == pytest.approx(heads[1][0].weights, abs=1e-9)
    assert heads[0][1][-1]["f1"] == 1.0


def test_svm_reports_agree(spark, sf0001):
    cells = classic.classic_confusion_matrix(spark, sf0001).where("model = 'linear_svm'").collect()
    lengths = {r.outcome: r["count"] for r in classic.svm_outcome_lengths(spark, sf0001).collect()}
    assert len(cells) == 4 and sum(c["count"] for c in cells) == sum(lengths.values())
    wrong = {"False Positive": (0, 1), "False Negative": (1, 0)}
    for name, cell in wrong.items():
        assert lengths.get(name, 0) == next(c["count"] for c in cells if (c.true_label, c.prediction) == cell)
    examples = classic.classic_error_examples(spark, sf0001).collect()
    assert len(examples) == sum(min(3, lengths.get(name, 0)) for name in wrong)
