"""Profiling jobs: what the raw corpus holds before anything is trained on it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textlab.functions import text as T
from textlab.functions.numeric import percent
from textlab.operators import features as feat
from textlab.operators import prepare as P
from textlab.operators import profile as PR
from textlab.operators import sampling as S
from textlab.plans import common as C
from textlab.session import run_folder
from textlab.sources import files
from textlab.sources.tables import read_table

SAMPLE_SIZE = 40_000
MIN_DF = 5


def inspection_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, the two corpus columns, nulls, duplicate rows and texts, and blank texts."""
    return PR.inspection_summary(C.essays(spark, folder), columns=2)


def class_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Essays per class with their share of the corpus (rows with text and label)."""
    return PR.class_distribution(C.word_counted(spark, folder))


def _lengths(spark: SparkSession, folder: str) -> DataFrame:
    return C.word_counted(spark, folder).withColumn("char_len", T.char_length("text"))


def length_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Count, mean, std, quartiles and extremes of character and word lengths."""
    return PR.length_summary(_lengths(spark, folder))


def word_count_by_class(spark: SparkSession, folder: str) -> DataFrame:
    """The same word-count statistics separately for each class."""
    return PR.length_summary_by_class(C.word_counted(spark, folder))


def word_count_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """50 equal bins of word counts capped at 1,000 over each class's own range."""
    return PR.length_histogram(C.word_counted(spark, folder))


def word_count_box_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per class quartiles, whisker ends and outlier counts of word counts."""
    return PR.box_stats(C.word_counted(spark, folder))


def approx_word_count_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Sketch-based word-count quantiles per class, for corpora too large to sort."""
    return PR.approx_quantiles(C.word_counted(spark, folder))


def approx_distinct_clean_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct cleaned texts per class, without an exact de-duplication."""
    return PR.approx_distinct(C.clean_corpus(spark, folder), "clean_text")


def class_examples(spark: SparkSession, folder: str) -> DataFrame:
    """The first essay of each class, cut to 700 characters."""
    return PR.first_examples(C.word_counted(spark, folder))


def class_mix_by_prompt(spark: SparkSession, folder: str) -> DataFrame:
    """Essays and machine-written share per prompt, with the prompt title."""
    e = P.drop_unusable(C.essays(spark, folder)).select("prompt_id", F.col("generated").cast("int").alias("label"))
    counts = e.groupBy("prompt_id").agg(
        F.count(F.lit(1)).alias("essays"), F.count_if(F.col("label") == 1).alias("ai_essays")
    )
    prompts = read_table(spark, folder, "prompts").select("prompt_id", "title")
    return counts.join(prompts, "prompt_id", "left").select(
        "prompt_id", "title", "essays", "ai_essays", percent(F.col("ai_essays"), F.col("essays"), 2).alias("ai_percent")
    )


def _profiling_sample(spark: SparkSession, folder: str, sample_size: int | None = SAMPLE_SIZE) -> DataFrame:
    rows = C.usable(spark, folder)
    if sample_size is not None:
        rows = S.sample_exact(rows, sample_size)
    return P.with_clean_text(rows)


def _sample_stats(spark: SparkSession, folder: str, sample_size: int | None):
    """The profiling sample and its unigram statistics (one row per vocabulary word)."""
    sample = _profiling_sample(spark, folder, sample_size)
    counts = feat.term_counts(sample, C.stop_words(spark, folder), keep=("label",), ngram_max=1)
    return sample, PR.vocabulary_stats(counts, MIN_DF)


def vocabulary_summary(spark: SparkSession, folder: str, sample_size: int | None = SAMPLE_SIZE) -> DataFrame:
    """Rows sampled and unigrams found in at least five sampled documents."""
    sample, stats = _sample_stats(spark, folder, sample_size)
    return PR.vocabulary_report(sample, stats)


def top_words_by_class(spark: SparkSession, folder: str, sample_size: int | None = SAMPLE_SIZE, n: int = 20) -> DataFrame:
    """The most frequent vocabulary words of each class within the profiling sample."""
    _, stats = _sample_stats(spark, folder, sample_size)
    return PR.top_words_by_class(stats, n)


def profile_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Inspection summary of the raw essays; the other profiling reports are written alongside.

    Vocabulary and top words come from all usable essays. The per-essay lengths (no text) and the word statistics are each
    computed once and checkpointed, and every report is derived from them, so
    the texts are scanned and tokenized once per input rather than per report.
    """
    out = run_folder(spark, "profile_corpus")
    essays = C.essays(spark, folder)
    lengths = _lengths(spark, folder).drop("text").checkpoint()
    files.write_report(PR.class_distribution(lengths), f"{out}/class_distribution")
    files.write_report(PR.length_summary(lengths), f"{out}/length_summary")
    files.write_report(PR.length_summary_by_class(lengths), f"{out}/word_count_by_class")
    sample, stats = _sample_stats(spark, folder, None)
    stats = stats.checkpoint()
    files.write_report(PR.vocabulary_report(sample.select("essay_id"), stats), f"{out}/vocabulary_summary")
    files.write_report(PR.top_words_by_class(stats), f"{out}/top_words_by_class")
    files.write_report(class_examples(spark, folder), f"{out}/class_examples")
    return PR.inspection_summary(essays, columns=len(essays.columns))
