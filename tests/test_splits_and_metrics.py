"""Split quotas, exact samples, metrics, logits, reports and length groups."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from textlab.functions.numeric import round_half_even
from textlab.operators import metrics as M
from textlab.operators import profile as PR
from textlab.operators import sampling as S


def test_published_split_quotas():
    counts = {0: 284_465, 1: 179_762}
    cuts = S.three_way_quotas(counts)
    train = {c: cuts[c][0] for c in counts}
    val = {c: cuts[c][1] - cuts[c][0] for c in counts}
    test = {c: counts[c] - cuts[c][1] for c in counts}
    assert train == {0: 227_572, 1: 143_809}
    assert val == {0: 28_446, 1: 17_977}
    assert test == {0: 28_447, 1: 17_976}
    assert S.subset_quotas({0: 28_446, 1: 17_977}, 2_000) == {0: [1_226], 1: [774]}


def test_ceil_is_exact():
    assert S.ceil_fraction(0.2, 15) == 3
    assert S.ceil_fraction(0.2, 16) == 4


def test_three_way_split_counts_and_disjointness(spark):
    rows = [(i, 1 if i % 3 == 0 else 0) for i in range(2_003)]
    df = spark.createDataFrame(rows, "essay_id long, label int").repartition(6)
    parts = S.three_way_split(df).collect()
    assert len(parts) == len(rows) and len({r.essay_id for r in parts}) == len(rows)
    got = {}
    for r in parts:
        got[(r.split, r.label)] = got.get((r.split, r.label), 0) + 1
    cuts = S.three_way_quotas({0: sum(1 for _, y in rows if y == 0), 1: sum(1 for _, y in rows if y == 1)})
    for c in (0, 1):
        assert got[("train", c)] == cuts[c][0]
        assert got[("validation", c)] == cuts[c][1] - cuts[c][0]
    again = {r.essay_id: r.split for r in S.three_way_split(df.coalesce(1)).collect()}
    assert again == {r.essay_id: r.split for r in parts}


def test_split_needs_two_rows_per_class(spark):
    import pytest

    df = spark.createDataFrame([(1, 0), (2, 0), (3, 1)], "essay_id long, label int")
    with pytest.raises(S.SplitError):
        S.stratified_split(df)


def test_sample_exact_size_and_stability(spark):
    df = spark.range(1_000).withColumnRenamed("id", "essay_id")
    a = {r.essay_id for r in S.sample_exact(df.repartition(5), 137).collect()}
    b = {r.essay_id for r in S.sample_exact(df.coalesce(1), 137).collect()}
    assert len(a) == 137 and a == b
    assert S.sample_exact(df, 5_000).count() == 1_000


def test_rounding_is_half_even_on_the_scaled_value(spark):
    df = spark.createDataFrame([(1.015,), (2.5,), (0.125,)], "x double")
    got = [r[0] for r in df.select(round_half_even(F.col("x"), 2)).collect()]
    assert got == [1.01, 2.5, 0.12]


def test_logits_decode_and_loss(spark):
    scores = spark.createDataFrame(
        [("m", 1, 1, [0.0, 0.0]), ("m", 2, 1, [-1000.0, 1000.0]), ("m", 2, 1, [-1000.0, 1000.0])],
        "model string, essay_id long, true_label int, logits array<float>",
    )
    pred = {r.essay_id: (r.prediction, r.probability) for r in M.decode_logits(scores).collect()}
    assert pred[1] == (0, 0.5) and pred[2] == (1, 1.0)
    loss = M.log_loss(scores).first()
    assert loss.rows == 2 and abs(loss.loss - math.log(2) / 2) < 1e-12


def test_metrics_with_no_positive_predictions(spark):
    pred = spark.createDataFrame([("m", 1, 0), ("m", 0, 0)], "model string, true_label int, prediction int")
    m = M.binary_metrics(pred).first()
    assert (m.accuracy, m.precision, m.recall, m.f1) == (0.5, 0.0, 0.0, 0.0)
    cells = {(r.true_label, r.prediction): r["count"] for r in M.confusion_matrix(pred).collect()}
    assert cells == {(0, 0): 1, (0, 1): 0, (1, 0): 1, (1, 1): 0}


def test_metrics_from_published_counts(spark):
    # Confusion counts solved from published precision and recall.
    cases = {"logistic": (28_400, 47, 210, 17_766, 0.992819), "svm": (28_443, 4, 19, 17_957, 0.999360)}
    rows = []
    for name, (tn, fp, fn, tp, _) in cases.items():
        rows += [(name, 0, 0)] * tn + [(name, 0, 1)] * fp + [(name, 1, 0)] * fn + [(name, 1, 1)] * tp
    pred = spark.createDataFrame(rows, "model string, true_label int, prediction int")
    got = {r.model: r.f1 for r in M.binary_metrics(pred).collect()}
    for name, c in cases.items():
        assert abs(got[name] - c[4]) < 5e-7


def test_classification_report_rows(spark):
    pred = spark.createDataFrame([("m", 1, 1), ("m", 0, 1), ("m", 0, 0), ("m", 1, 1)],
                                 "model string, true_label int, prediction int")
    rows = {r.row: r for r in M.classification_report(pred).collect()}
    assert rows["ai"].precision == round(2 / 3, 4) and rows["ai"].support == 2
    assert rows["accuracy"].precision is None and rows["accuracy"].f1 == 0.75
    assert rows["macro avg"].support == 4


def test_length_statistics(spark):
    df = spark.createDataFrame([(0, 1), (0, 2), (0, 4), (0, 10)], "label int, word_count long")
    s = PR.length_summary_by_class(df).first()
    assert (s.mean, s.std, s.q25, s.q50, s.q75) == (4.2, 4.0, 1.8, 3.0, 5.5)


def test_histogram_has_all_bins(spark):
    df = spark.createDataFrame([(0, 5), (0, 5), (1, 0), (1, 2000), (1, 10)], "label int, word_count long")
    rows = PR.length_histogram(df).collect()
    assert len(rows) == 100
    assert sum(r.essays for r in rows if r.label == 0) == 2
    last = [r for r in rows if r.label == 1 and r.bin == 50][0]
    assert last.essays == 1 and last.bin_end == 1000.0
    single = [r for r in rows if r.label == 0 and r.bin == 1][0]
    assert single.bin_start == 4.5
