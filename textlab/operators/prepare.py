"""Corpus preparation: validation, usable-row filter, cleaning, de-duplication, row ids.

Every operator takes and returns a DataFrame and is expressed with built-in
expressions, so Catalyst pushes filters and prunes columns through it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from textlab.functions import text as T


class CorpusValidationError(ValueError):
    """Raised when a corpus lacks its columns or carries a non-binary label."""


def validate_corpus(
    df: DataFrame,
    text_col: str = "text",
    label_col: str = "generated",
    id_col: str = "essay_id",
) -> DataFrame:
    """Check the corpus columns and labels, then project ``id, text, label``.

    Fails naming the missing columns (sorted) when the text or label column is
    absent, and fails when any non-null label is not exactly 0 or 1 (non-numeric
    values, 2 and 0.7 all fail; 1.0 passes). Null labels pass through as null.
    """
    missing = sorted({text_col, label_col} - set(df.columns))
    if missing:
        raise CorpusValidationError(f"corpus is missing columns: {', '.join(missing)}")
    as_double = F.col(label_col).try_cast("double")
    bad = df.select(
        F.count_if(F.col(label_col).isNotNull() & (as_double.isNull() | ~as_double.isin(0.0, 1.0))).alias("bad")
    ).first()["bad"]
    if bad:
        raise CorpusValidationError(f"{bad} rows have a {label_col} value other than 0 or 1")
    return df.select(F.col(id_col), F.col(text_col).alias("text"), as_double.cast("int").alias("label"))


def is_usable(text_col: str = "text", label_col: str = "generated"):
    """A row is usable when text and label are set and the text is not blank."""
    return F.col(text_col).isNotNull() & F.col(label_col).isNotNull() & T.has_content(text_col)


def drop_unusable(df: DataFrame, text_col: str = "text", label_col: str = "generated") -> DataFrame:
    """Drop rows with a null text, a null label, or a blank text. URL-only texts stay."""
    return df.where(is_usable(text_col, label_col))


def usable_corpus(essays: DataFrame) -> DataFrame:
    """Usable essays as ``essay_id, text, label`` with the label cast to int."""
    return drop_unusable(essays).select("essay_id", "text", F.col("generated").cast("int").alias("label"))


def with_clean_text(df: DataFrame, text_col: str = "text", out: str = "clean_text") -> DataFrame:
    return df.withColumn(out, T.clean_text(text_col))


def with_text_length(df: DataFrame, text_col: str = "text") -> DataFrame:
    """Add ``char_len`` (code points) and ``word_count`` (non-whitespace runs) of the raw text."""
    return df.withColumn("char_len", T.char_length(text_col)).withColumn("word_count", T.word_count(text_col))


def clean_keys(df: DataFrame, id_col: str = "essay_id", clean_col: str = "clean_text",
               keep: tuple[str, ...] = ("label",)) -> DataFrame:
    """``id, *keep, _key``: each row's id with a 32-byte digest of its cleaned text.

    Jobs that need the digests more than once checkpoint this narrow table, so
    the texts are cleaned and hashed once.
    """
    return df.select(F.col(id_col), *keep, T.clean_key(clean_col).alias("_key"))


# Ids up to this number are sent to every task, about 100 MB in memory; more are joined by a shuffle.
BROADCAST_IDS = 1_000_000
# A text with more copies than this gets a broadcast join of its own.
MANY_COPIES = 100_000


def without_ids(df: DataFrame, ids: DataFrame, id_col: str = "essay_id") -> DataFrame:
    """Rows whose id is not in ``ids``. A short list is broadcast, so the rows stay where they are."""
    ids = ids.select(id_col).checkpoint()
    return df.join(F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids, id_col, "left_anti")


def first_per_clean_text(df: DataFrame, id_col: str = "essay_id", clean_col: str = "clean_text",
                         keys: DataFrame | None = None) -> DataFrame:
    """Keep the row with the lowest id for each cleaned text, whatever its label.

    Only digests of the cleaned texts and ids cross a shuffle; the partial
    aggregate collapses a hot key (say, every URL-only text sharing the empty
    key) on the map side. The ids that are not the first of their text are few, and the
    rows are kept by their absence from that list. ``keys`` may give the digests already made by ``clean_keys``.
    """
    if keys is None:
        keys = df.select(F.col(id_col), T.clean_key(clean_col).alias("_key")).checkpoint()
    kept = keys.groupBy("_key").agg(F.min(id_col).alias(id_col)).select(id_col)
    return without_ids(df, keys.join(kept, id_col, "left_anti"), id_col)


def duplicates_dropped(df: DataFrame, id_col: str = "essay_id", clean_col: str = "clean_text",
                       keys: DataFrame | None = None) -> DataFrame:
    """Rows that de-duplication drops, each with the id of the row kept in its place.

    Texts with very many copies are few, so their rows meet them in a broadcast
    join; the rest are joined by digest, where no key is hot any more.
    """
    keyed = keys if keys is not None else clean_keys(df, id_col, clean_col)
    first = keyed.groupBy("_key").agg(F.min(id_col).alias("kept_essay_id"), F.count(F.lit(1)).alias("_n")).where("_n > 1").checkpoint()
    hot = F.broadcast(first.where(F.col("_n") > MANY_COPIES).drop("_n"))
    rest = keyed.join(hot.select("_key"), "_key", "left_anti").join(first.where(F.col("_n") <= MANY_COPIES).drop("_n"), "_key")
    return keyed.join(hot, "_key").unionByName(rest).where(F.col(id_col) != F.col("kept_essay_id")).select(id_col, "label", "kept_essay_id")


def dense_positions(df: DataFrame, order_col: str, out: str = "row_id") -> DataFrame:
    """Add a dense 0-based position in ``order_col`` order (values must be unique).

    A range-partitioned sort numbers rows within each partition with
    ``monotonically_increasing_id``; the per-partition counts (one row per
    partition) give the offsets through a small broadcast join. The sorted ids are
    checkpointed first, so the positions do not depend on a re-run of the sort
    and survive the loss of an executor.
    """
    numbered = (
        df.orderBy(order_col)
        .withColumn("_mid", F.monotonically_increasing_id())
        .withColumn("_part", F.shiftright("_mid", 33))
        .checkpoint()
    )
    sizes = numbered.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_off"),
    ).fillna({"_off": 0})
    return (
        numbered.join(F.broadcast(offsets), "_part")
        .withColumn(out, F.col("_off") + F.col("_mid") - F.shiftleft(F.col("_part"), 33))
        .drop("_mid", "_part", "_off")
    )
