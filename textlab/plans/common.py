"""Inputs shared by the jobs: essays, the saved split manifest and the training rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textlab.functions import text as T
from textlab.operators import prepare as P
from textlab.sources.tables import read_stop_words, read_table


def essays(spark: SparkSession, folder: str) -> DataFrame:
    """The raw essays, spread over the cores when the files give too few splits."""
    from textlab.operators.features import spread

    return spread(read_table(spark, folder, "essays"))


def usable(spark: SparkSession, folder: str) -> DataFrame:
    """Usable essays: ``essay_id, text, label``."""
    return P.usable_corpus(essays(spark, folder))


def clean_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Usable essays with their cleaned text."""
    return P.with_clean_text(usable(spark, folder))


def deduplicated(spark: SparkSession, folder: str) -> DataFrame:
    """The de-duplicated corpus: lowest essay_id per cleaned text among usable rows."""
    return P.first_per_clean_text(clean_corpus(spark, folder))


def manifest(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "split_assignments")


def in_saved_split(spark: SparkSession, folder: str, split: str) -> DataFrame:
    """Usable essays (label from essays) whose saved split is ``split``, with clean text."""
    ids = manifest(spark, folder).where(F.col("split") == split).select("essay_id")
    return P.with_clean_text(usable(spark, folder).join(ids, "essay_id", "left_semi"))


def train_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Saved train rows, de-duplicated among themselves by lowest id per clean text."""
    return P.first_per_clean_text(in_saved_split(spark, folder, "train"))


def test_rows(spark: SparkSession, folder: str, split: str = "test") -> DataFrame:
    """Saved test (or validation) rows, not de-duplicated."""
    return in_saved_split(spark, folder, split)


def stop_words(spark: SparkSession, folder: str) -> list[str]:
    return read_stop_words(spark, folder)


def word_counted(spark: SparkSession, folder: str) -> DataFrame:
    """Essays with text and label set (blank texts kept): ``essay_id, label, text, word_count``."""
    e = essays(spark, folder).where(F.col("text").isNotNull() & F.col("generated").isNotNull())
    return e.select("essay_id", F.col("generated").cast("int").alias("label"), "text", T.word_count("text").alias("word_count"))
