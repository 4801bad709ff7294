"""Column expressions for essay text: whitespace, cleaning, lengths and word tokens.

All of them are built-in Spark SQL expressions, so they run inside whole-stage
codegen and never leave the JVM.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# The whitespace code points of Python's str.split(), written as a Java regex
# character class body: U+0009-000D, U+001C-0020, U+0085, U+00A0, U+1680,
# U+2000-200A, U+2028, U+2029, U+202F, U+205F, U+3000.
WS_CLASS = (
    r"\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"
)
WS_RUN = f"[{WS_CLASS}]+"
NON_WS = f"[^{WS_CLASS}]"
NON_WS_RUN = f"[^{WS_CLASS}]+"

# A URL is "http" or "www." followed by at least one more non-whitespace
# character, up to the next whitespace; it is matched after lower-casing, with no
# word boundary, so a bare "http" stays.
URL_RUN = f"(?:http|www\\.)[^{WS_CLASS}]+"

# A word token is a maximal run of two or more letters, digits or underscores.
TOKEN = r"[\p{L}\p{N}_]{2,}"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def has_content(text: str | Column) -> Column:
    """True when the text holds at least one non-whitespace character."""
    return _col(text).rlike(NON_WS)


def normalize_whitespace(text: str | Column) -> Column:
    """Collapse every whitespace run to one space and strip both ends.

    Spark's ``trim`` only strips U+0020, so runs are collapsed first.
    """
    return F.trim(F.regexp_replace(_col(text), WS_RUN, " "))


def lower_full(text: str | Column) -> Column:
    """Unicode lower-casing of each character without context rules.

    Java applies the final-sigma rule to capital sigma; mapping it to the
    medial form first gives the per-character result.
    """
    return F.lower(F.translate(_col(text), "Σ", "σ"))


def clean_text(text: str | Column) -> Column:
    """Lower-case, replace URL runs by a space, collapse whitespace, trim.

    The result is the de-duplication key and the TF-IDF input.
    """
    return normalize_whitespace(F.regexp_replace(lower_full(text), URL_RUN, " "))


def clean_key(clean: str | Column) -> Column:
    """A 32-byte SHA-256 digest of a cleaned text, used as a compact shuffle key."""
    return F.unhex(F.sha2(_col(clean), 256))


def char_length(text: str | Column) -> Column:
    """Number of Unicode code points."""
    return F.length(_col(text)).cast("long")


def _is_ws_char(one_char: Column) -> Column:
    return one_char.rlike(f"^[{WS_CLASS}]$")


def word_count(text: str | Column) -> Column:
    """Number of maximal non-whitespace runs; 0 for a blank or null text.

    Counted as the whitespace runs plus one, less a leading and a trailing run.
    Java's regex engine matches a positive character class several times faster
    than the negated class a direct count of words would need.
    """
    t = _col(text)
    gaps = F.regexp_count(t, F.lit(WS_RUN))
    edges = _is_ws_char(F.substring(t, 1, 1)).cast("int") + _is_ws_char(F.substring(t, -1, 1)).cast("int")
    return F.when(has_content(t), gaps + 1 - edges).otherwise(0).cast("long")


def word_tokens(clean: str | Column, stop_words: Iterable[str] = ()) -> Column:
    """Word tokens of a cleaned text with the given stop words removed, in order."""
    tokens = F.regexp_extract_all(_col(clean), F.lit(TOKEN), 0)
    stops = sorted(set(stop_words))
    if not stops:
        return tokens
    # A long literal IN list is planned as a hash-set lookup.
    return F.filter(tokens, lambda t: ~t.isin(stops))


def bigrams(tokens: str | Column) -> Column:
    """Adjacent token pairs joined by one space; empty for fewer than two tokens."""
    t = _col(tokens)
    n = F.size(t)
    pairs = F.zip_with(
        F.slice(t, 1, n - 1), F.slice(t, 2, n - 1), lambda a, b: F.concat(a, F.lit(" "), b)
    )
    return F.when(n >= 2, pairs).otherwise(F.array().cast("array<string>"))


def terms(clean: str | Column, stop_words: Iterable[str] = (), ngram_max: int = 2) -> Column:
    """Unigram and (optionally) bigram terms of a cleaned text.

    Stop words are removed before the bigrams are formed, so a bigram may bridge
    punctuation and removed words.
    """
    tokens = word_tokens(clean, stop_words)
    if ngram_max == 1:
        return tokens
    if ngram_max != 2:
        raise ValueError("ngram_max must be 1 or 2")
    # The array of one element names the tokens for the lambda, so the text is split once.
    return F.transform(F.array(tokens), lambda t: F.concat(t, bigrams(t)))[0]


def excerpt(text: str | Column, chars: int) -> Column:
    """The first ``chars`` code points followed by '...', always appended."""
    return F.concat(F.substring(_col(text), 1, chars), F.lit("..."))
