"""Cut out passages that occur more than once: every byte of a 200-byte string found twice goes.

Each window of 200 bytes has an anchor, the 96-byte string in it with the smallest hash. Equal windows
have equal anchors, and neighbouring windows mostly share one, so a text becomes a short list of runs,
each with the hash of its anchor and of all its bytes. Runs whose anchor occurs once hold nothing repeated. Runs
that occur again as a whole are repeated throughout. Only what is left, the borders of repeated
passages, is compared window by window.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textlab.llm.common import stored
from textlab.sources.tables import read_table

LEAST_BYTES = 200
_ANCHOR = 96
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _string_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """The hash of the ``size`` bytes from each place, joined from strings of doubling length."""
    hashes, length, total, rest = data.astype(np.uint64) + np.uint64(1), 1, None, size
    done = 0
    while rest:
        if rest & 1:
            part = hashes[done:]
            if total is None:
                total = part
            else:
                count = min(len(total), len(part))
                total = _mixed(total[:count] * _FACTOR + part[:count])
            done += length
        rest >>= 1
        if rest:
            hashes = _mixed(hashes[:-length] * _FACTOR + hashes[length:]) if len(hashes) > length else hashes[:0]
            length *= 2
    return total


def runs(data: np.ndarray, size: int = LEAST_BYTES) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of windows with one anchor: the first window of each, the number of windows, and the anchor's place."""
    windows = len(data) - size + 1
    if windows < 1:
        return (np.zeros(0, np.int64),) * 3
    keys = _string_hashes(data, _ANCHOR) & np.uint64(0xFFFFFFFF00000000)
    lowest = keys | np.arange(len(keys), dtype=np.uint64)
    reach, length = size - _ANCHOR + 1, 1
    while 2 * length <= reach:
        lowest = np.minimum(lowest[:-length], lowest[length:])
        length *= 2
    if length < reach:
        lowest = np.minimum(lowest[: windows], lowest[reach - length :][:windows])
    anchors = (lowest[:windows] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    first = np.flatnonzero(np.concatenate([[True], anchors[1:] != anchors[:-1]]))
    return first, np.diff(np.append(first, windows)), anchors[first]


class _Hasher:
    """Hashes of any substrings of a text, from running sums of its bytes' weights."""

    def __init__(self):
        self.values = _mixed(_mixed(np.arange(1, 257, dtype=np.uint64) * _FACTOR))
        self.powers = self.inverse = np.ones(1, np.uint64)

    def of(self, data: np.ndarray):
        if len(self.powers) <= len(data):
            size = 2 * len(data) + 1
            back = np.uint64(pow(int(_FACTOR), -1, 2**64))
            self.powers, self.inverse = (np.multiply.accumulate(np.concatenate([[np.uint64(1)], np.full(size, f)])) for f in (_FACTOR, back))
        sums = np.concatenate([[np.uint64(0)], np.cumsum(self.values[data] * self.powers[: len(data)], dtype=np.uint64)])
        return lambda first, end: _mixed((sums[end] - sums[first]) * self.inverse[first]).view(np.int64)


def text_runs(df: DataFrame) -> DataFrame:
    """``doc_id, first, n, anchor, whole`` of each run of windows; texts under 200 bytes have none."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = _Hasher()
        for batch in batches:
            docs, parts = [], []
            for index, text in enumerate(batch["text"]):
                data = np.frombuffer((text.as_py() or "").encode(), np.uint8)
                if len(data) >= LEAST_BYTES:
                    first, count, anchor = runs(data)
                    hashed = hasher.of(data)
                    docs.append(np.full(len(first), index))
                    parts.append((first, count, hashed(anchor, anchor + _ANCHOR), hashed(first, first + count + LEAST_BYTES - 1)))
            if parts:
                columns = [pa.array(np.concatenate(column)) for column in zip(*parts)]
                ids = batch["doc_id"].take(pa.array(np.concatenate(docs)))
                yield pa.RecordBatch.from_arrays([ids, *columns], ["doc_id", "first", "n", "anchor", "whole"])

    schema = df.select("doc_id").schema
    for name in ("first", "n", "anchor", "whole"):
        schema = schema.add(name, "long")
    return df.select("doc_id", "text").mapInArrow(read, schema)


def _windows(df: DataFrame) -> DataFrame:
    """Every window of the listed runs (``first, n, known``) of each text: ``doc_id, at, hash, known``."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = _Hasher()
        for batch in batches:
            for row in range(batch.num_rows):
                data = np.frombuffer(batch["text"][row].as_py().encode(), np.uint8)
                listed = batch["runs"][row].as_py()
                at = np.concatenate([np.arange(r["first"], r["first"] + r["n"]) for r in listed])
                known = np.repeat([r["known"] for r in listed], [r["n"] for r in listed])
                ids = batch["doc_id"].take(pa.array(np.full(len(at), row)))
                yield pa.RecordBatch.from_arrays([ids, pa.array(at), pa.array(hasher.of(data)(at, at + LEAST_BYTES)), pa.array(known)], ["doc_id", "at", "hash", "known"])

    return df.select("doc_id", "text", "runs").mapInArrow(read, df.select("doc_id").schema.add("at", "long").add("hash", "long").add("known", "boolean"))


def repeated_spans(spark: SparkSession, df: DataFrame, keep_first: bool = False) -> DataFrame:
    """The byte ranges of each document that other places hold too: ``doc_id, spans`` (first, end).

    With ``keep_first`` the first place of each repeated string, by document and then by position, is not listed.
    """
    found = stored(spark, text_runs(df), "text_runs")
    anchors = stored(spark, found.groupBy("anchor").agg(F.count(F.lit(1)).alias("c")).where("c > 1").select("anchor"), "repeated_anchors")
    found = stored(spark, found.join(anchors, "anchor"), "repeated_runs")
    one = F.min(F.struct("doc_id", "first", "n")).alias("one")
    wholes = stored(spark, found.groupBy("anchor", "whole").agg(F.count(F.lit(1)).alias("c"), one), "different_runs")
    again = stored(spark, wholes.where("c > 1").select("whole", F.col("one.doc_id").alias("one_doc"), F.col("one.first").alias("one_first")), "whole_repeats")
    sure = found.join(again, "whole")
    if keep_first:
        sure = sure.where("not (doc_id <=> one_doc and first = one_first)")
    sure = sure.select("doc_id", "first", (F.col("first") + F.col("n") + LEAST_BYTES - 1).alias("end"))

    # Where all runs of an anchor are copies of each other, or each occurs again as a whole, no window needs a look of its own,
    # unless the first copies are to be told apart.
    unlike = wholes.groupBy("anchor").agg(F.count(F.lit(1)).alias("wholes"), F.min("c").alias("fewest"))
    unlike = unlike.where("wholes > 1" if keep_first else "wholes > 1 and fewest = 1")
    known = F.lit(False) if keep_first else F.col("c") > 1
    unsure = wholes.join(stored(spark, unlike.select("anchor"), "open_anchors"), "anchor").select("one.*", known.alias("known"))
    listed = stored(spark, unsure.groupBy("doc_id").agg(F.collect_list(F.struct("first", "n", "known")).alias("runs")), "open_runs")
    windows = stored(spark, _windows(df.join(listed, "doc_id")), "open_windows")
    place = F.min(F.struct("doc_id", "at")).alias("place")
    twice = stored(spark, windows.groupBy("hash").agg(F.count(F.lit(1)).alias("c"), place).where("c > 1").select("hash", "place"), "repeated_windows")
    more = windows.where("not known").join(twice, "hash")
    if keep_first:
        more = more.where("not (doc_id <=> place.doc_id and at = place.at)")
    more = more.select("doc_id", F.col("at").alias("first"), (F.col("at") + LEAST_BYTES).alias("end"))
    return sure.unionByName(more).groupBy("doc_id").agg(F.collect_list(F.struct("first", "end")).alias("spans"))


def _whole_characters(text: bytes, gone: np.ndarray) -> np.ndarray:
    """Marks all bytes of each character of which some byte is marked."""
    first = np.flatnonzero(np.frombuffer(text, np.uint8) & 0xC0 != 0x80)
    return np.repeat(np.logical_or.reduceat(gone, first), np.diff(np.append(first, len(text))))


def cut_repeats(spark: SparkSession, df: DataFrame, carry: tuple[str, ...] = (), whole_characters: bool = False,
                keep_first: bool = False) -> DataFrame:
    """Each row's text without repeated passages: ``doc_id, kept, n_bytes, n_removed, n_spans``.

    Columns of ``df`` named in ``carry`` stand before these; others are left out.

    Texts are UTF-8 bytes; null counts as empty. A byte goes if a 200-byte string over it also
    starts anywhere else, in the same document or another; all its copies go, or all but the first with ``keep_first``. ``kept`` (binary) may begin or
    end within a character, unless ``whole_characters`` makes characters go as a whole. Ids should be unique; a repeated row counts as another place.
    """
    first = ["doc_id", *carry]
    spans = stored(spark, repeated_spans(spark, df, keep_first), "repeated_spans")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for text, spans in zip(batch["text"], batch["spans"]):
                text = (text.as_py() or "").encode()
                if spans.as_py() is None:
                    out.append((text, len(text), 0, 0))
                    continue
                places = spans.values.flatten()
                ends = np.zeros(len(text) + 1, np.int64)
                np.add.at(ends, places[0].to_numpy(), 1)
                np.add.at(ends, places[1].to_numpy(), -1)
                gone = np.cumsum(ends)[:-1] > 0
                if whole_characters:
                    gone = _whole_characters(text, gone)
                kept = np.frombuffer(text, np.uint8)[~gone].tobytes()
                out.append((kept, len(text), len(text) - len(kept), int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum())))
            columns = zip(*out) if out else ((),) * 4
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in first), *(pa.array(c, t) for c, t in zip(columns, (pa.binary(), pa.int64(), pa.int64(), pa.int64())))],
                                             [*first, "kept", "n_bytes", "n_removed", "n_spans"])

    schema = df.select(*first).schema.add("kept", "binary").add("n_bytes", "long").add("n_removed", "long").add("n_spans", "long")
    return df.select(*first, "text").join(spans, "doc_id", "left").mapInArrow(cut, schema)


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Cut repeated passages out of all documents and return how much went and a digest of the rest."""
    cut = cut_repeats(spark, read_table(spark, folder, "documents"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
