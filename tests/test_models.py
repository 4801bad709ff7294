"""Linear learners against independent NumPy solutions, and model save/reload."""

from __future__ import annotations

import numpy as np
import pytest

from textlab.operators import linear as LM
from textlab.operators import optim
from textlab.operators.optim import fit_linear, pack_rows


def _problem(seed=3, n=120, d=15):
    rng = np.random.default_rng(seed)
    x = np.where(rng.random((n, d)) < 0.3, rng.random((n, d)), 0.0)
    x[5] = 0.0  # a row with no feature still counts
    y = (x[:, 0] + 0.3 * rng.standard_normal(n) > 0.15).astype(int)
    return x, y


def _vectors(spark, x, y):
    rows = []
    for i in range(len(y)):
        idx = np.nonzero(x[i])[0]
        rows.append((i, int(y[i]), [int(j) for j in idx], [float(v) for v in x[i, idx]]))
    return spark.createDataFrame(rows, "essay_id long, label int, indices array<int>, values array<double>").repartition(3)


def _newton(x, y, loss, penalize_b, iters=100):
    """Dense Newton iterations on the full objective (generalized Hessian for squared hinge)."""
    n, d = x.shape
    xa = np.hstack([x, np.ones((n, 1))])
    s = np.where(y == 1, 1.0, -1.0)
    reg = np.ones(d + 1)
    if not penalize_b:
        reg[-1] = 0.0
    th = np.zeros(d + 1)
    for _ in range(iters):
        m = xa @ th
        if loss == "logistic":
            p = 1.0 / (1.0 + np.exp(s * m))
            g = reg * th + xa.T @ (-s * p)
            h = np.diag(reg) + xa.T @ (xa * (p * (1 - p))[:, None])
        else:
            r = np.maximum(0.0, 1.0 - s * m)
            act = r > 0
            g = reg * th + xa.T @ (-2.0 * s * r)
            h = np.diag(reg) + 2.0 * xa[act].T @ xa[act]
        th = th - np.linalg.solve(h, g)
        if np.max(np.abs(g)) < 1e-12:
            break
    return th


@pytest.mark.parametrize("loss,penalize", [("logistic", False), ("squared_hinge", True)])
def test_optimizer_reaches_the_optimum(spark, loss, penalize):
    x, y = _problem()
    res = fit_linear(_vectors(spark, x, y), x.shape[1], loss, 1.0, penalize, gtol=1e-10)
    want = _newton(x, y, loss, penalize)
    assert np.max(np.abs(res.weights - want[:-1])) < 1e-7
    assert abs(res.intercept - want[-1]) < 1e-7


def _exact_hinge(x, y, rounds=3_000):
    """The plain hinge optimum by coordinate ascent on the dual, one row at a time until nothing moves."""
    xa = np.hstack([x, np.ones((len(y), 1))])
    s, size, alpha, w = np.where(y == 1, 1.0, -1.0), (xa * xa).sum(axis=1), np.zeros(len(y)), np.zeros(xa.shape[1])
    for _ in range(rounds):
        moved = 0.0
        for i in range(len(y)):
            new = min(max(alpha[i] + (1 - s[i] * xa[i].dot(w)) / size[i], 0.0), 1.0)
            w += (new - alpha[i]) * s[i] * xa[i]
            moved, alpha[i] = max(moved, abs(new - alpha[i])), new
        if moved < 1e-12:
            break
    return w


def test_hinge_margins_are_close_to_the_exact_solution(spark):
    x, y = _problem()
    x /= np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1.0)
    res = fit_linear(_vectors(spark, x, y), x.shape[1], "hinge")
    want = _exact_hinge(x, y)
    assert np.max(np.abs(x @ (res.weights - want[:-1]) + res.intercept - want[-1])) < 0.01


def test_hinge_svm_needs_few_passes(spark, monkeypatch):
    """Steps from gradients alone add up over the rows more than 200 times."""
    x, y = _problem(n=300, d=40)
    x /= np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1.0)
    blocks, passes, add_up = pack_rows(_vectors(spark, x, y).coalesce(1)), [], optim.sum_blocks
    monkeypatch.setattr(optim, "sum_blocks", lambda *args: (passes.append(1), add_up(*args))[1])
    found, want = optim.fit_hinge(blocks, 40), _exact_hinge(x, y)
    blocks.unpersist()
    assert np.max(np.abs(x @ (found.weights - want[:-1]) + found.intercept - want[-1])) < 0.01
    assert len(passes) <= 150


def test_hinge_steps_spread_over_the_cores_end_at_the_same_place(spark, monkeypatch):
    monkeypatch.setattr(optim, "NONZEROS_PER_STEP", -1)
    x, y = _problem(n=40, d=5)
    x /= np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1.0)
    found, want = fit_linear(_vectors(spark, x, y).coalesce(1), 5, "hinge"), _exact_hinge(x, y)
    assert np.max(np.abs(x @ (found.weights - want[:-1]) + found.intercept - want[-1])) < 0.01


def test_one_partition_gives_several_blocks(spark):
    """12 nonzeros at most in a block, and one row with more stands alone."""
    rows = [(i, i % 2, list(range(n)), [float(i)] * n) for i, n in enumerate([5, 5, 5, 0, 20, 3, 3])]
    df = spark.createDataFrame(rows, "essay_id long, label int, indices array<int>, values array<double>").coalesce(1)
    blocks = pack_rows(df, most=12)
    got = [(len(y), len(value), value.sum()) for y, _, _, value, *_ in blocks.collect()]
    assert blocks.getNumPartitions() == 1
    assert got == [(2, 10, 5.0), (2, 5, 10.0), (1, 20, 80.0), (2, 6, 33.0)]
    blocks.unpersist()


def test_a_hard_problem_needs_few_passes():
    """Curvatures from 1 to 10,000, as many training rows give: a search that remembers 30 steps takes about 700 passes."""
    curvature, target = np.logspace(0, 4, 60), np.linspace(-1.0, 1.0, 60)
    search, passes = optim.lbfgs(np.zeros(60), gtol=1e-6), 1
    x = next(search)
    with pytest.raises(StopIteration) as end:
        while True:
            x = search.send((0.5 * (curvature * (x - target)).dot(x - target), curvature * (x - target)))
            passes += 1
    assert np.max(np.abs(end.value.value[0] - target)) < 1e-5
    assert passes < 500


def test_svm_reads_all_rows_few_times(spark, monkeypatch):
    """A heavy loss, as many rows give: steps from gradients alone read all rows over 50 times."""
    x, y = _problem(n=400, d=60)
    blocks, passes, add_up = pack_rows(_vectors(spark, x, y)), [], optim.sum_blocks
    monkeypatch.setattr(optim, "sum_blocks", lambda rows, *args: (passes.append(rows is blocks), add_up(rows, *args))[1])
    found = optim.fit_problems(blocks, 60, [LM.svm_problem(C=100.0)])[0]
    blocks.unpersist()
    assert found.gradient_norm <= 1e-6
    assert sum(passes) <= 25


def test_many_searches_share_the_drivers_memory():
    for features, searches in ((50_000, 1), (60_000, 16), (2_000_000, 1)):
        steps = optim.steps_kept(features, searches)
        assert steps == 10 or 16 * steps * (features + 1) * searches <= optim.HISTORY_BYTES


@pytest.mark.parametrize("direct", [0, 10**9])
def test_sums_are_the_same_by_either_way(spark, monkeypatch, direct):
    """Ten partitions, some empty; large sums are added up by executors, small ones on the driver."""
    monkeypatch.setattr(optim, "DIRECT_BYTES", direct)
    rows = [(i, i % 2, [i % 7], [float(i)]) for i in range(6)] + [(6, 1, [], [])]
    df = spark.createDataFrame(rows, "essay_id long, label int, indices array<int>, values array<double>").repartition(10)
    blocks = pack_rows(df)
    got = optim.sum_blocks(blocks, lambda b: {"a": (b.value.sum(), np.bincount(b.feature, b.value, 7)), "b": (np.ones((2, 3)) * len(b.y),)}, 14)
    assert got["a"][0] == 15.0 and got["a"][1].tolist() == [0.0, 1.0, 2.0, 3.0, 4.0, 5.0, 0.0]
    assert got["b"][0].tolist() == [[7.0] * 3] * 2
    blocks.unpersist()


def _training(spark):
    docs = spark.createDataFrame(
        [
            (1, "alpha beta gamma", 1), (2, "alpha beta", 1), (3, "beta gamma delta", 0), (4, "delta epsilon", 0),
            (5, "alpha gamma", 1), (6, "epsilon delta beta", 0), (7, "zeta", 0), (8, "alpha alpha beta", 1),
        ],
        "essay_id long, clean_text string, label int",
    )
    return LM.training_set(docs, [], min_df=1, ngram_max=1)


def test_naive_bayes_matches_the_formula(spark):
    ts = _training(spark)
    model = LM.fit_naive_bayes(ts)
    w = ts.weights.toPandas()
    v = ts.n_terms
    s1 = w[w.label == 1].groupby("term_id").weight.sum().reindex(range(v), fill_value=0.0)
    s0 = w[w.label == 0].groupby("term_id").weight.sum().reindex(range(v), fill_value=0.0)
    want = np.log((s1 + 1) / (s1.sum() + v)) - np.log((s0 + 1) / (s0.sum() + v))
    got = model.coefficients.toPandas().set_index("term_id").coefficient.sort_index()
    assert np.allclose(got.to_numpy(), want.to_numpy(), atol=1e-12)
    assert abs(model.intercept - np.log(4 / 4)) < 1e-12


def test_saved_model_scores_the_same(spark, tmp_path):
    ts = _training(spark)
    model = LM.fit_naive_bayes(ts)
    test = spark.createDataFrame([(11, "alpha delta"), (12, "unknown words only")], "essay_id long, clean_text string")
    path = str(tmp_path / "model")
    model.save(path)
    again = LM.LinearTextModel.load(spark, path)
    a = sorted(tuple(r) for r in model.margins(test).collect())
    b = sorted(tuple(r) for r in again.margins(test).collect())
    assert a == b
    assert a[1][1] == model.intercept


def test_pipeline_ignores_test_texts(spark):
    train = spark.createDataFrame(
        [(i, t, y) for i, (t, y) in enumerate(
            [("Good words here", 1), ("good words", 1), ("bad words there", 0), ("bad things", 0),
             ("good things", 1), ("bad bad", 0)] * 2)],
        "essay_id long, text string, label int",
    )
    fitted = LM.TextPipeline("naive_bayes", min_df=1, ngram_max=1, dedup=True).fit(train)
    coef = sorted(tuple(r) for r in fitted.model.coefficients.collect())
    test1 = spark.createDataFrame([(100, "good")], "essay_id long, text string")
    test2 = spark.createDataFrame([(100, "bad bad bad")], "essay_id long, text string")
    assert fitted.predict(test1).first().prediction == 1
    assert fitted.predict(test2).first().prediction == 0
    assert coef == sorted(tuple(r) for r in fitted.model.coefficients.collect())


def test_models_scored_together_match_one_at_a_time(spark):
    ts = _training(spark)
    fitted = LM.fit_all(ts)
    test = spark.createDataFrame(
        [(11, "alpha delta", 1), (12, "unknown words only", 0), (13, "", 0), (14, "alpha alpha beta", 1)],
        "essay_id long, clean_text string, label int",
    )
    together = {(r.model, r.essay_id): (r.label, r.margin, r.prediction)
                for r in LM.score_models(fitted, test, keep=("label",)).collect()}
    assert len(together) == 3 * 4
    for name, model in fitted.items():
        for r in model.margins(test, keep=("label",)).collect():
            label, margin, prediction = together[(name, r.essay_id)]
            assert label == r.label and prediction == r.prediction
            assert abs(margin - r.margin) < 1e-9
