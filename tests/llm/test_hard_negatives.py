"""Hard negatives against a search through all rows."""

import numpy as np
import pytest

from textlab.llm import hard_negatives as H

SCHEMA = "vec_id long, embedding array<float>, label int, score string, vector int"


def exact(rows):
    """All anchors against all rows, sorted by score."""
    usable = [(i, label, [int(np.floor(256 * float(np.float32(x)))) for x in v]) for i, v, label in rows
              if label is not None and v is not None and all(x is not None and np.isfinite(x) for x in v)]
    ids, labels, matrix = np.array([r[0] for r in usable]), np.array([r[1] for r in usable]), np.array([r[2] for r in usable])
    out = []
    for a in np.flatnonzero(ids % 100 == 0):
        score = matrix @ matrix[a]
        order = np.lexsort((ids, -score))
        for p in [i for i in order if labels[i] == labels[a] and i != a][:5]:
            window = [i for i in order if labels[i] != labels[a] and 30 * score[p] <= 100 * score[i] <= 90 * score[p]][:10]
            out += [(ids[a], ids[p], n, ids[i], score[p], score[i]) for n, i in enumerate(window, 1)]
    return sorted(tuple(map(int, r)) for r in out)


@pytest.mark.parametrize("dims, spread", [(2, 0.2), (12, 1.0)])
def test_negatives_match_a_full_search(spark, dims, spread):
    """Few dimensions make the search stop early and give many ties."""
    rng = np.random.default_rng(dims)
    centres = rng.normal(size=(4, dims))
    rows = [(i, (centres[i % 4] + spread * rng.normal(size=dims)).round(1).tolist(), int(i % 4)) for i in range(1500)]
    rows += [(2000, None, 1), (2001, [1.0] * dims, None), (2002, [None] + [1.0] * (dims - 1), 1), (2100, [float("nan")] * dims, 1),
             (2200, [float("inf")] * dims, 2), (2300, [0.0] * dims, 3), (2400, [-5.0] * dims, 9)]
    df = spark.createDataFrame([(*r, "s", 1) for r in rows], SCHEMA).repartition(3)
    got = sorted(tuple(r) for r in H.mine_hard_negatives(spark, H.quantized(df)).collect())
    assert got == exact(rows) and len(got) > 200


def test_batches_of_anchors_give_the_same_rows(spark, monkeypatch):
    rng = np.random.default_rng(5)
    rows = [(i * 20, rng.normal(size=3).round(1).tolist(), int(i % 3)) for i in range(200)]
    monkeypatch.setattr(H, "ANCHORS_AT_ONCE", 15)
    df = spark.createDataFrame([(*r, "s", 1) for r in rows], SCHEMA)
    assert sorted(tuple(r) for r in H.mine_hard_negatives(spark, H.quantized(df)).collect()) == exact(rows)


def test_no_rows_and_no_anchors(spark):
    for rows in ([], [(1, [1.0, 2.0], 1, "s", 1)]):
        df = spark.createDataFrame(rows, SCHEMA)
        assert H.mine_hard_negatives(spark, H.quantized(df)).collect() == []
