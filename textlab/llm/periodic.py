"""Find stretches of words that repeat with a period, and collapse each to its first period.

Every run is found through its Lyndon root. The longest Lyndon word that starts at a place is known
once the first phase of Baier's suffix sorter has grouped the suffixes; done under an order of the
words and under its reverse, it shows a root of every run. A root is then extended both ways by the
longest common extension of two places one period apart.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# A run has this many periods and this many words at least.
LEAST_PERIODS = 4
LEAST_WORDS = 6


def lyndon_lengths(word: Sequence[int]) -> np.ndarray:
    """The length of the longest Lyndon word that starts at each place.

    Groups hold the places whose Lyndon words, as far as they are known, are equal. From the highest group down, each
    place hands its word on to the nearest place before it that lies in a lower group. Places that were in
    one group and got as many words form a new group just above their old one.
    """
    n = len(word)
    length = [1] * n
    before, after = list(range(-1, n + 1)), list(range(1, n + 2))  # neighbours not yet done; the last entry stands for both ends
    before[0] = after[n - 1] = n
    members: list[list[int]] = [[] for _ in range(max(word) + 1 if n else 0)]
    group = list(word)
    for place, w in enumerate(word):
        members[w].append(place)
    below = list(range(-1, len(members) - 1))
    above = list(range(1, len(members) + 1))
    now = len(members) - 1
    while now >= 0:
        receivers: list[int] = []
        times: list[int] = []
        size = 0
        for place in members[now]:
            if group[place] != now:
                continue
            size = length[place]
            left, right = before[place], after[place]
            after[left], before[right] = right, left
            if left != n:
                if receivers and receivers[-1] == left:
                    times[-1] += 1
                else:
                    receivers.append(left)
                    times.append(1)
        split: dict[tuple[int, int], list[int]] = {}
        for place, count in zip(receivers, times):
            length[place] += count * size
            split.setdefault((-count, group[place]), []).append(place)
        for count, old in sorted(split):
            new, over = len(members), above[old]
            members.append(split[count, old])
            below.append(old)
            above.append(over)
            above[old] = new
            if over < len(below) and below[over] == old:
                below[over] = new
            for place in members[new]:
                group[place] = new
        now = below[now]
    return np.array(length, np.int64)


class Extensions:
    """Longest common extensions of pairs of places, from ranks of all stretches whose length is a power of two."""

    def __init__(self, word: np.ndarray):
        self.size, self.ranks, step = len(word), [word], 1
        while 2 * step <= len(word):
            last = self.ranks[-1]
            pairs = last[:-step].astype(np.int64) << 32 | last[step:]
            self.ranks.append(np.unique(pairs, return_inverse=True)[1].astype(np.int32))
            step *= 2

    def forward(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many words from ``a`` and from ``b`` (the later place) on are equal."""
        done = np.zeros(len(a), np.int64)
        for k in range(len(self.ranks) - 1, -1, -1):
            at = np.flatnonzero(b + done + (1 << k) <= self.size)
            done[at[self.ranks[k][a[at] + done[at]] == self.ranks[k][b[at] + done[at]]]] += 1 << k
        return done

    def backward(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many words before ``a`` (the earlier place) and before ``b`` are equal."""
        done = np.zeros(len(a), np.int64)
        for k in range(len(self.ranks) - 1, -1, -1):
            at = np.flatnonzero(a - done >= 1 << k)
            done[at[self.ranks[k][a[at] - done[at] - (1 << k)] == self.ranks[k][b[at] - done[at] - (1 << k)]]] += 1 << k
        return done


def _runs_within(word: np.ndarray, periods: int, words: int) -> np.ndarray:
    word = np.unique(word, return_inverse=True)[1].astype(np.int32)
    extend, found = Extensions(word), []
    for order in (word, word.max() - word):
        period = lyndon_lengths(order.tolist())
        place = np.arange(len(word))
        start = place - extend.backward(place, place + period)
        length = place + period + extend.forward(place, place + period) - start
        is_run = length >= np.maximum(periods * period, words)
        found.append(np.stack([start, length, period], axis=1)[is_run])
    return np.unique(np.concatenate(found), axis=0)


def find_runs(word: np.ndarray, periods: int = LEAST_PERIODS, words: int = LEAST_WORDS) -> np.ndarray:
    """All runs of a text whose words are given as numbers: rows of start, length and smallest period.

    A run has at least ``periods`` (two or more) periods and ``words`` words. All of its words occur again one period away. So runs of a
    period up to 2^k lie in stretches whose words all occur again within 2^k places, and only stretches long enough for
    such a run are searched. Ordered by start, then length.
    """
    n = len(word)
    order = np.argsort(word, kind="stable")
    gaps = np.where(np.diff(word[order]) == 0, np.diff(order), n + 1)
    near = np.empty(n, np.int64)
    near[order] = np.minimum(np.append(gaps, n + 1), np.insert(gaps, 0, n + 1)) if n else near
    open_, reach = np.zeros(n + 1, np.int64), 1
    while reach < 2 * n:
        edges = np.flatnonzero(np.diff(np.concatenate([[False], near <= reach, [False]]).astype(np.int8)))
        first, end = edges[::2], edges[1::2]
        long = end - first >= max(words, periods * (reach // 2 + 1))
        np.add.at(open_, first[long], 1)
        np.add.at(open_, end[long], -1)
        reach *= 2
    edges = np.flatnonzero(np.diff(np.concatenate([[False], np.cumsum(open_)[:-1] > 0, [False]]).astype(np.int8)))
    found = [_runs_within(word[a:b], periods, words) + [a, 0, 0] for a, b in zip(edges[::2], edges[1::2])]
    return np.concatenate(found) if found else np.zeros((0, 3), np.int64)


def collapse(text: bytes) -> tuple[np.ndarray, bytes]:
    """The runs of a text and what is left, joined by spaces, without words that stand after a run's first period."""
    words = text.split()
    numbers: dict[bytes, int] = {}
    runs = find_runs(np.array([numbers.setdefault(w, len(numbers)) for w in words], np.int64))
    if len(runs):
        gone = np.zeros(len(words) + 1, np.int64)
        np.add.at(gone, runs[:, 0] + runs[:, 2], 1)
        np.add.at(gone, runs[:, 0] + runs[:, 1], -1)
        words = [w for w, drop in zip(words, np.cumsum(gone).tolist()) if not drop]
        runs = runs[np.lexsort((runs[:, 2], runs[:, 0]))]
    return runs, b" ".join(words)


def collapse_runs(df: DataFrame) -> DataFrame:
    """``doc_id, runs, top, collapsed`` for each row of ``df`` (``doc_id, text``); other columns are left out.

    Words are separated by ASCII white space and numbered from 0. ``runs`` lists (start, length, period) by start, then
    period; ``top`` is the run with the most periods, ties to the first, null without runs. ``collapsed`` holds the words kept,
    joined by one space. Null and blank texts have no runs and an empty result. Repeated rows are treated alike.
    """
    run = "struct<start:bigint,length:bigint,period:bigint>"
    schema = StructType(df.select("doc_id").schema.fields + StructType.fromDDL(f"runs array<{run}>, top {run}, collapsed string").fields)
    kind = pa.struct([(name, pa.int64()) for name in ("start", "length", "period")])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            runs, tops, kept = [], [], []
            for text in batch["text"].cast(pa.binary()):
                found, rest = collapse(text.as_py() or b"")
                rows = [dict(zip(("start", "length", "period"), r)) for r in found.tolist()]
                runs.append(rows)
                tops.append(max(rows, key=lambda r: Fraction(r["length"], r["period"]), default=None))
                kept.append(rest)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(runs, pa.list_(kind)), pa.array(tops, kind), pa.array(kept, pa.binary()).cast(pa.string())], schema.names)

    return df.select("doc_id", "text").mapInArrow(read, schema)


def run_digests(df: DataFrame) -> DataFrame:
    """Per document the number of runs, the run with the most periods, and digests of all runs and of the text kept."""
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", *(r[c].cast("string") for c in ("start", "length", "period"))), F.lit("\n")))
    listed = F.array_join(lines, "")
    return collapse_runs(df).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "top.start", "top.length", "top.period",
        F.expr("top.length * 1000 div top.period").alias("exponent_milli"),
        F.sha2(listed, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
