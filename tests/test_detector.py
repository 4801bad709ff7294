"""Models that leave out part of the data, exact thresholds, and scoring a stream. All essays are made up here."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F
from textlab.operators.prepare import first_per_clean_text
from textlab.operators.thresholds import lowest_threshold, value_at_rank
from textlab.plans import corpus


def essays(seed: int, count: int) -> list[tuple]:
    """``essay_id, prompt_id, label, clean_text``; a word that tells the label, one of the prompt, and some copies."""
    rng = random.Random(seed)
    rows: list[tuple] = []
    for i in range(count):
        label, prompt = rng.randint(0, 1), rng.choice([1, 2, 3, None])
        words = rng.choices(["river", "stone", "cloud", "paper", "light"], k=8) + [rng.choice(["indeed", "well"][label : label + 1] + ["so"]), f"topic{prompt}"]
        text = rng.choice(rows)[3] if rows and rng.random() < 0.3 else " ".join(words)
        rows.append((i, prompt, label, text))
    return rows


@pytest.mark.parametrize("bins", [2, 3, 10_000])
def test_value_at_rank_matches_a_sort(spark, bins):
    rng = random.Random(bins)
    values = [rng.choice([rng.random(), 0.5, -1e9, 0.1 + 0.2, 0.3]) for _ in range(60)] + [None]
    df = spark.createDataFrame([(v,) for v in values], "margin double").repartition(4).cache()
    ordered = sorted((v for v in values if v is not None), reverse=True)
    for rank in (1, 2, 17, 40, 60):
        assert value_at_rank(df, "margin", rank, bins) == ordered[rank - 1]
    assert value_at_rank(df, "margin", 61) is None


def test_threshold_flags_no_more_than_the_limit(spark):
    df = spark.createDataFrame([(float(v),) for v in [5, 4, 4, 3, 2, 1, 1, 0, 0, 0]], "margin double")
    # 10 percent: only 5 may stand above. 20 percent: the two 4s would make three, so they stay below.
    assert [lowest_threshold(df, "margin", p) for p in (5, 10, 20, 30)] == [5.0, 4.0, 4.0, 3.0]
    assert lowest_threshold(df.limit(0), "margin", 5) is None


def write_corpus(spark, folder: str, rows: list[tuple]) -> None:
    table = spark.createDataFrame(rows, "essay_id long, prompt_id long, label double, text string")
    for part in range(3):
        some = table.where(F.col("essay_id") % 3 == part).withColumn("submitted_at", F.timestamp_seconds(F.col("essay_id")))
        some.select("essay_id", "prompt_id", "text", F.col("label").alias("generated"), "submitted_at").coalesce(1).write.parquet(f"{folder}/essays.parquet/part={part}")
    table.select("essay_id", F.lit("train").alias("split"), F.col("label").cast("int").alias("label")).write.parquet(f"{folder}/split_assignments.parquet")
    spark.createDataFrame([("so",)], "word string").write.parquet(f"{folder}/stop_words.parquet")


def test_partial_output_is_replaced(spark, tmp_path):
    folder, out = str(tmp_path / "corpus"), str(tmp_path / "out")
    write_corpus(spark, folder, [(i, 1, 1.0, f"text {i}") for i in range(6)])
    # What a stopped run leaves: rows, but no mark that they are whole.
    spark.createDataFrame([(99, "partial", 1, "train")], "essay_id long, text string, label int, split string").write.parquet(f"{out}/version-99999999999999999999-stopped/prepared")
    for _ in range(2):
        assert {r.essay_id for r in corpus.resume_from_manifest(spark, folder, out).collect()} == set(range(6))
