"""Paired model comparison, added essays in a saved split, and several heads trained at once."""

import pytest
from pyspark.sql import functions as F

from textlab.operators import sampling as S
from textlab.operators import sequence as Q
from textlab.plans import corpus, external


def test_every_pair_of_saved_and_classic_models_is_compared(spark, sf0001):
    got = external.compare_model_pairs(spark, sf0001).collect()
    names = {r.model_a for r in got} | {r.model_b for r in got}
    assert len(got) == len(names) * (len(names) - 1) / 2 and {"naive_bayes", "logistic", "linear_svm"} < names
    assert all(r.model_a < r.model_b and r.only_a_right + r.only_b_right <= r.rows for r in got)


def test_new_rows_join_a_saved_split(spark):
    keys = [(1, 0, "x"), (2, 1, "x"), (3, 0, "x"), (4, 1, "y"), (5, 0, "y"), *((i, 0, f"t{i}") for i in range(10, 30))]
    keys = spark.createDataFrame(keys, "essay_id long, label int, _key string")
    saved = spark.createDataFrame([(1, "test"), (2, "train"), (99, "train")], "essay_id long, split string")
    first = S.extend_split(keys, saved)
    got = {r.essay_id: r for r in first.collect()}
    assert set(got) == {1, 2, 4, *range(10, 30)}
    assert (got[1].split, got[2].split, got[1].is_new, got[4].is_new) == ("test", "train", False, True)
    new = [r.split for r in got.values() if r.is_new]
    assert (new.count("train"), new.count("validation"), new.count("test")) == (16, 2, 3)
    again = S.extend_split(keys, first).collect()
    assert {r.essay_id: r.split for r in again} == {i: r.split for i, r in got.items()} and not any(r.is_new for r in again)


def test_manifest_without_new_essays_stays(spark, sf0001, tmp_path):
    essays = corpus.extend_split_manifest(spark, sf0001, str(tmp_path))
    assert spark.read.parquet(f"{tmp_path}/manifest").count() == essays.count()
    assert essays.groupBy("essay_id").count().where("count > 1").isEmpty()


def test_heads_trained_together_equal_heads_trained_alone(spark):
    rows = [(i, [float(i % 2) * 2 - 1, (i % 7) / 7], i % 2) for i in range(400)]
    table = spark.createDataFrame(rows, "essay_id long, features array<float>, label int")
    runs = {"slow": Q.HeadSettings(0.01, 16, 1), "fast": Q.HeadSettings(0.2, 8, 3)}
    together = Q.fit_heads(table, runs, validation=table, shard_rows=100)
    for name, s in runs.items():
        alone, history = Q.fit_head(table, s.learning_rate, s.batch_size, s.epochs, validation=table, shard_rows=100)
        assert together[name][0].weights == pytest.approx(alone.weights, abs=1e-9)
        assert len(together[name][1]) == len(history) == s.epochs
    assert together["fast"][1][-1]["f1"] == 1.0
    assert together["fast"][0].predict(table).where(F.col("prediction") != F.col("label")).isEmpty()
