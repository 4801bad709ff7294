"""Uncased WordPiece token ids for a corpus, and per-batch padding.

Matching a word needs Unicode decomposition and a search for the longest known
prefix, which Spark SQL has no expression for. It runs in ``mapInPandas`` with
a small cache per task, so a word that occurs often is matched once. Padding
and lengths are plain array expressions.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Callable
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textlab.operators.prepare import dense_positions
from textlab.session import ship_by_value
from textlab.sources.tables import collect_small

SPECIAL = ("[PAD]", "[UNK]", "[CLS]", "[SEP]", "[MASK]")
TOKEN_SCHEMA = "input_ids array<int>, attention_mask array<int>, full_length int"


def load_vocabulary(vocab: DataFrame, limit: int = 1_000_000) -> dict[str, int]:
    """``token -> token_id`` from a vocabulary table, whose size is checked first."""
    return {r.token: int(r.token_id) for r in collect_small(vocab.select("token", "token_id"), limit)}


# A punctuation character stands alone: Unicode punctuation and the ASCII symbols.
PUNCTUATION = r"\p{P}$+<=>^`|~"
# White space, as in ``functions.text``.
SPACE = r"\x09-\x0D\x1C-\x20\x85\xA0\u1680\u2000-\u200A\u2028\u2029\u202F\u205F\u3000"


def word_splitter() -> Callable[[str], list[str]]:
    """Lower-case a text, drop its accents and cut it into words and punctuation characters."""
    import regex

    find = regex.compile(f"[{PUNCTUATION}]|[^{PUNCTUATION}{SPACE}]+").findall

    def split(text: str) -> list[str]:
        text = text.lower()
        if not text.isascii():
            text = "".join(c for c in unicodedata.normalize("NFD", text) if unicodedata.category(c) != "Mn")
        return find(text)

    return split


def match_word(word: str, vocab: dict[str, int], longest: int, max_chars: int = 100) -> tuple[int, ...]:
    """The longest known prefix, then the longest known ``##`` continuations; [UNK] alone if some part is not known."""
    pieces: list[int] = []
    start = 0
    while start < len(word) <= max_chars:
        mark = "##" if start else ""
        end = next((e for e in range(min(len(word), start + longest), start, -1) if mark + word[start:e] in vocab), None)
        if end is None:
            break
        pieces.append(vocab[mark + word[start:end]])
        start = end
    return tuple(pieces) if start == len(word) else (vocab["[UNK]"],)


def wordpiece_tokenize(
    docs: DataFrame,
    vocab: dict[str, int],
    id_col: str = "essay_id",
    text_col: str = "text",
    max_length: int = 256,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """``id, *keep, input_ids, attention_mask, full_length`` for each document.

    ``full_length`` counts the pieces before truncation plus the two markers.
    """
    cls_id, sep_id = vocab["[CLS]"], vocab["[SEP]"]
    spark = docs.sparkSession
    cores = spark.sparkContext.defaultParallelism
    rows = docs.select(id_col, *keep, text_col)
    if rows.rdd.getNumPartitions() < cores:
        rows = rows.repartition(cores)
    bc = spark.sparkContext.broadcast(vocab)
    out_schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.schema.fields if f.name != text_col)
    out_schema = f"{out_schema}, {TOKEN_SCHEMA}"

    def run(batches):
        known, split = bc.value, word_splitter()
        longest = max(map(len, known))
        match = lru_cache(maxsize=200_000)(lambda word: match_word(word, known, longest))
        for pdf in batches:
            pieces = [[piece for word in split(text or "") for piece in match(word)] for text in pdf[text_col]]
            ids = [[cls_id, *p[: max_length - 2], sep_id] for p in pieces]
            out = pdf.drop(columns=[text_col])
            out["input_ids"] = pd.Series(ids, dtype=object)
            out["attention_mask"] = pd.Series([[1] * len(i) for i in ids], dtype=object)
            out["full_length"] = pd.Series([len(p) + 2 for p in pieces], dtype="int32")
            yield out

    return rows.mapInPandas(run, out_schema)


def pad_batches(tokens: DataFrame, batch_size: int = 8, pad_id: int = 0, id_col: str = "essay_id") -> DataFrame:
    """Batches of ``batch_size`` rows in id order, each padded to its own longest row.

    ``batch_id`` is the dense position div ``batch_size``; the mask is 1 on real
    tokens and 0 on padding.
    """
    numbered = dense_positions(tokens.select(id_col, "input_ids", "attention_mask"), id_col, out="_pos")
    numbered = numbered.withColumn("batch_id", F.floor(F.col("_pos") / batch_size).cast("long"))
    longest = numbered.groupBy("batch_id").agg(F.max(F.size("input_ids")).alias("_len"))
    joined = numbered.join(longest, "batch_id")
    gap = F.col("_len") - F.size("input_ids")
    return joined.select(
        id_col,
        "batch_id",
        F.concat("input_ids", F.array_repeat(F.lit(pad_id), gap)).alias("input_ids"),
        F.concat("attention_mask", F.array_repeat(F.lit(0), gap)).alias("attention_mask"),
    )


def truncation_report(tokens: DataFrame, by=("split", "label"), max_length: int = 256) -> DataFrame:
    """Per group: documents, those over the limit, their share, and tokens lost."""
    from textlab.functions.numeric import percent

    over = F.col("full_length") > max_length
    agg = tokens.groupBy(*by).agg(
        F.count(F.lit(1)).alias("documents"),
        F.count_if(over).alias("over_limit"),
        F.sum(F.greatest(F.col("full_length") - max_length, F.lit(0))).cast("long").alias("tokens_lost"),
    )
    return agg.select(
        *by, "documents", "over_limit", percent(F.col("over_limit"), F.col("documents"), 2).alias("over_limit_percent"),
        "tokens_lost",
    )


ship_by_value(__name__)
