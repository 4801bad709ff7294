"""Similarity digests of texts: improbable byte windows in a chain of Bloom filters.

Every 64-byte window has an entropy, and how rare that entropy is in the corpus ranks the window.
Windows that are the rarest of many neighbourhoods are the text's features. They go into Bloom
filters of 2,048 bits, a new one every 160 features. Texts that share passages share bits, wherever the
passages stand; the likeness of two digests is the overlap beyond what chance gives.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType

WINDOW = 64
# A window is a feature if it is the rarest in at least this many of the 64 neighbourhoods around it.
LEAST_WINS = 16
FILTER_BITS = 2048
FILTER_FEATURES = 160
# Overlap counts from this share of the way between chance and the most that is possible.
OVERLAP_FROM = 0.3
# Windows of fewer entropy steps, such as ruled lines, are rare but say nothing.
LEAST_ENTROPY = 64
# Texts with fewer features than this are short; all their windows of eight bytes are features too.
FEW_FEATURES = 8
BLOCK_BYTES = 1 << 18

_COUNTS = np.arange(WINDOW + 1)
# count * log2(count) in 1,024ths, so that sums are exact and equal windows have equal entropy.
_TERMS = np.round(1024 * _COUNTS * np.log2(np.maximum(_COUNTS, 1))).astype(np.int32)
_STEPS = np.diff(_TERMS, prepend=0).astype(np.int32)
ENTROPIES = int(_TERMS[-1]) // 1024 + 1


def window_entropies(data: np.ndarray) -> np.ndarray:
    """The entropy of each 64-byte window, in 64ths of a bit, from how often its bytes recur in it."""
    size = len(data)
    entering, leaving = np.ones(size, np.uint8), np.ones(size, np.uint8)
    for shift in range(1, WINDOW):
        same = (data[shift:] == data[:-shift]).view(np.uint8)
        entering[shift:] += same
        leaving[:-shift] += same
    change = _STEPS[entering]
    change[WINDOW:] -= _STEPS[leaving[:-WINDOW]]
    return ENTROPIES - 1 - np.cumsum(change, dtype=np.int64)[WINDOW - 1 :] // 1024


def _blocks(texts: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Texts joined to blocks, with the borders between them; a long text is a block of its own."""
    held, size = [], 0
    for text in texts:
        held.append(text)
        size += len(text)
        if size >= BLOCK_BYTES:
            yield np.frombuffer(b"".join(held), np.uint8), np.cumsum([0, *map(len, held)])
            held, size = [], 0
    if held:
        yield np.frombuffer(b"".join(held), np.uint8), np.cumsum([0, *map(len, held)])


def _inside(borders: np.ndarray, length: int, reach: int) -> np.ndarray:
    """For each place, whether ``reach`` bytes from there lie in one text."""
    inside = np.ones(max(0, length), bool)
    for border in borders[1:].tolist():
        inside[max(0, border - reach + 1) : border] = False
    return inside


def entropy_ranks(df: DataFrame, text_column: str = "text") -> list[int]:
    """The rank of each entropy: 0 for the one that the fewest windows of all texts have."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(ENTROPIES, np.int64)
        for batch in batches:
            for data, borders in _blocks([(t.as_py() or "").encode() for t in batch["t"]]):
                if len(data) >= WINDOW:
                    found = window_entropies(data)
                    total += np.bincount(found[_inside(borders, len(data), WINDOW)[: len(found)]], minlength=ENTROPIES)
        yield pa.RecordBatch.from_pydict({"entropy": np.arange(ENTROPIES), "n": total})

    counts = df.select(F.col(text_column).alias("t")).mapInArrow(count, "entropy long, n long")
    seen = {r.entropy: r.n for r in counts.groupBy("entropy").agg(F.sum("n").alias("n")).collect()}
    order = sorted(range(ENTROPIES), key=lambda e: (e < LEAST_ENTROPY, seen.get(e, 0), e))
    ranks = [0] * ENTROPIES
    for rank, entropy in enumerate(order):
        ranks[entropy] = rank
    return ranks


def _bits(features: np.ndarray) -> np.ndarray:
    """Five bit numbers for each row of 64 bytes."""
    words = np.ascontiguousarray(features).view("<u8").astype(np.uint64)
    odd = np.arange(1, 17, 2, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15) | np.uint64(1)
    mixed = ((words ^ (words >> np.uint64(29))) * odd).sum(axis=1, dtype=np.uint64)
    mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    mixed ^= mixed >> np.uint64(32)
    return (mixed[:, None] >> np.array([0, 11, 22, 33, 44], np.uint64)).astype(np.int64) & (FILTER_BITS - 1)


def _chain(bits: np.ndarray) -> str:
    filters = np.zeros((-(-len(bits) // FILTER_FEATURES), FILTER_BITS), bool)
    filters[(np.arange(len(bits)) // FILTER_FEATURES)[:, None], bits] = True
    return base64.b64encode(np.packbits(filters, axis=1).tobytes()).decode()


def _short_windows(text: np.ndarray) -> np.ndarray:
    """The different windows of eight bytes in order, or the whole text if it is shorter; padded with zeros."""
    held = np.zeros(max(8, len(text)), np.uint8)
    held[: len(text)] = text
    words = np.lib.stride_tricks.sliding_window_view(held, 8).copy().view("<u8")[:, 0]
    rows = np.zeros((len(first := np.sort(np.unique(words, return_index=True)[1])), WINDOW), np.uint8)
    rows[:, :8] = words[first, None].view(np.uint8)
    return rows


def digests(texts: list[bytes], ranks: np.ndarray) -> Iterator[str]:
    """The fingerprint of each text: its filters in base64, nothing for an empty text."""
    for data, borders in _blocks(texts):
        padded = np.concatenate([data, np.zeros(2 * WINDOW, np.uint8)])
        keys = ranks[window_entropies(padded)[: len(data)]].astype(np.uint64) << np.uint64(32) | np.arange(len(data), dtype=np.uint64)
        lowest = np.concatenate([keys, np.full(WINDOW, 2**64 - 1, np.uint64)])
        for step in (1, 2, 4, 8, 16, 32):
            lowest = np.minimum(lowest[:-step], lowest[step:])
        won = lowest[: len(data)][_inside(borders, len(data), 2 * WINDOW - 1)] & np.uint64(0xFFFFFFFF)
        chosen = np.flatnonzero(np.bincount(won.astype(np.int64), minlength=len(data)) >= LEAST_WINS)
        bits = _bits(padded[chosen[:, None] + np.arange(WINDOW)]) if len(chosen) else np.zeros((0, 5), np.int64)
        cuts = np.searchsorted(chosen, borders)
        for first, end, a, b in zip(borders[:-1].tolist(), borders[1:].tolist(), cuts[:-1].tolist(), cuts[1:].tolist()):
            if first == end:
                yield ""
            elif b - a < FEW_FEATURES:
                yield _chain(np.concatenate([bits[a:b], _bits(_short_windows(data[first:end]))]))
            else:
                yield _chain(bits[a:b])


def fingerprint(ranks: list[int]):
    """A column function: the fingerprint of a text, equal for equal texts. Null counts as empty."""
    table = np.array(ranks)

    @F.pandas_udf(StringType())
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series(list(digests([(t or "").encode() for t in texts], table)), dtype=object)

    return of


def _likeness(one: str | None, other: str | None) -> float:
    if not one or not other:
        return float(not one and not other)
    if one == other:
        return 1.0
    a, b = (np.unpackbits(np.frombuffer(base64.b64decode(x), np.uint8)).reshape(-1, FILTER_BITS).astype(np.float32) for x in (one, other))
    if len(a) > len(b):
        a, b = b, a
    n_a, n_b = a.sum(axis=1)[:, None], b.sum(axis=1)[None, :]
    chance, most = n_a * n_b / FILTER_BITS, np.minimum(n_a, n_b)
    least = chance + OVERLAP_FROM * (most - chance)
    scores = np.clip((a @ b.T - least) / np.maximum(most - least, 1e-6), 0, 1)
    return float(np.average(scores.max(axis=1), weights=n_a[:, 0]))


@F.pandas_udf(DoubleType())
def likeness(one: pd.Series, other: pd.Series) -> pd.Series:
    """How alike two fingerprints are, 0 to 1: each filter of the shorter chain against its best match.

    Two empty texts are alike, an empty one and another are not.
    """
    return pd.Series([_likeness(a, b) for a, b in zip(one, other)], dtype="float64")
