"""From raw documents to training tokens, in stages that each work on what the one before kept."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from textlab.llm import byte_bpe, contamination, language, near_duplicates, repeats
from textlab.llm.common import stored, tokenizer_file
from textlab.session import small_batches
from textlab.sources.tables import read_table


def _without(spark: SparkSession, docs: DataFrame, rejected: DataFrame, name: str) -> DataFrame:
    """Documents whose id is not listed. The list is stored, so its size is known before texts are moved."""
    return docs.join(stored(spark, rejected.select("doc_id"), name), "doc_id", "left_anti").select(*docs.columns)


# Documents that share this much of their five-word shingles count as copies.
COPY_PERCENT = 80


def _with_rest(docs: DataFrame) -> DataFrame:
    """``doc_id, text`` and all columns in one, so that no name of a column can clash with what a stage adds."""
    return docs.select("doc_id", "text", F.struct(*[c for c in docs.columns if c != "text"]).alias("rest"))


def _restored(docs: DataFrame, columns: list[str], **changed: Column) -> DataFrame:
    """The columns of a table that went through ``_with_rest``, some of them changed."""
    return docs.select(*[(changed.get(c, F.col("text") if c == "text" else F.col(f"rest.`{c}`"))).alias(c) for c in columns])


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str, languages: tuple[str, ...] | None = None) -> DataFrame:
    """Keep documents of the given languages, or of any; null texts and those without a letter go.

    A document without a label in ``lang`` gets the language found. Where no document has a label, all count as
    one language that stays unnamed.
    """
    small_batches(spark)
    profiles = language.fit_profiles(docs)
    predicted = language.predict_language(_with_rest(docs), profiles or {"": [0]}, carry=("text", "rest"))
    kept = predicted.where(F.col("lang_pred").isin(*languages) if languages else F.col("lang_pred") != language.UNKNOWN)
    named = F.coalesce(F.col("rest.lang"), F.nullif(F.col("lang_pred"), F.lit(""))) if "lang" in docs.columns else F.lit(None)
    return _restored(kept, docs.columns, lang=named)


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of near-duplicates."""
    small_batches(spark)
    groups = near_duplicates.near_duplicate_groups(spark, docs, COPY_PERCENT)
    return _without(spark, docs, groups.where(~F.col("kept")), "near_duplicates")


def without_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of 200 bytes or more that an earlier place holds too; the first copy stays.

    A character cut in two goes as a whole.
    """
    small_batches(spark)
    cut = repeats.cut_repeats(spark, _with_rest(docs), ("rest",), whole_characters=True, keep_first=True)
    text = F.col("kept").cast("string")
    return _restored(cut, docs.columns, text=text, n_chars=F.length(text).cast("long"))


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold an item of the benchmark."""
    small_batches(spark)
    leaks = contamination.find_leaks(spark, docs, read_table(spark, sf_dir, "benchmark"))
    return _without(spark, docs, leaks.distinct(), "leaks")


def tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of each document, as little-endian unsigned 32-bit integers, and their number."""
    small_batches(spark)
    encoded = byte_bpe.encode_texts(docs, tokenizer_file("byte_bpe_50k.tiktoken"))
    return encoded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), "ids")


STAGES = [
    ("language", known_language),
    ("near_duplicates", one_of_each),
    ("repeated_passages", without_repeats),
    ("benchmark", without_benchmark),
    ("tokens", tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each result is written before the next stage reads it."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(spark, stage(spark, docs, sf_dir), f"stage_{name}")
    return docs
