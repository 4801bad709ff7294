"""Find near-duplicate documents: sketches propose pairs, full word sets confirm them.

A document is the set of its five-word shingles. Its sketch has a fixed number of places. In each
round every shingle goes to one place by hash, and an empty place takes the smallest; a second series
of rounds fills the places still empty one after another. Two sets agree in a place with the
probability of their similarity. Places are joined to bands, and documents that agree in a band are
compared by their full sets, so no link rests on the sketch alone.

Equal sets are one node throughout. In each bucket of documents that agree in a band, all are first
compared with the best-connected one, which joins most groups of copies with few comparisons. Only
buckets that still hold several groups are compared in full, in blocks and within a task.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from textlab.llm.common import Memo, stored
from textlab.llm.components import connected_components
from textlab.sources.tables import read_table

SHINGLE_WORDS = 5
BAND_ROWS = 5
# How often a pair that is just similar enough may agree in no band.
MISSED = 1 / 1_700_000
LEAST_PERCENT = 85
# Buckets are compared in blocks of this many documents, so that a task holds two blocks' sets at most.
BLOCK_DOCS = 1000

_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def shingle_reader():
    """A function from a text to its sorted shingle hashes (64 bits).

    Words end at ASCII white space; only A to Z lose their case. A text of fewer than five words is one shingle.
    """
    import xxhash

    hashes = Memo(xxhash.xxh3_64_intdigest)

    def shingles(text: str | None) -> np.ndarray:
        words = (text or "").encode().lower().split()
        words = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
        size = min(SHINGLE_WORDS, len(words))
        if not size:
            return words
        found = np.full(len(words) - size + 1, size, np.uint64)
        for at in range(size):
            found = found * _FACTOR + words[at : len(words) - size + 1 + at]
        return np.unique(_mixed(found))

    return shingles


def band_count(percent: int) -> int:
    """Bands that a sketch needs to propose pairs of this similarity: 25 for 85 percent, 37 for 80."""
    return math.ceil(math.log(MISSED) / math.log(max(MISSED, 1 - (percent / 100) ** BAND_ROWS)))


def sketch(shingles: np.ndarray, size: int) -> np.ndarray:
    """The sketch of a non-empty set: for each of ``size`` places the round that filled it and the smallest hash."""
    seeds = (np.arange(1, 2 * size + 1, dtype=np.uint64) * np.uint64(0xD1342543DE82EF95))[:, None]
    places = np.full(size, 2**64 - 1, np.uint64)
    step, done = -(-8 * size // len(shingles)), 0
    while done < size and (places == 2**64 - 1).any():
        rounds = np.arange(done, min(size, done + step), dtype=np.uint64)[:, None]
        hashes = _mixed(shingles[None, :] ^ seeds[done : done + len(rounds)])
        to = (hashes >> np.uint64(32)) * np.uint64(size) >> np.uint64(32)
        # Earlier rounds have smaller numbers, so the minimum over some rounds is that of the first to fill a place.
        np.minimum.at(places, to.ravel().astype(np.int64), (rounds << np.uint64(32) | hashes & np.uint64(0xFFFFFFFF)).ravel())
        done += len(rounds)
    for place in np.flatnonzero(places == 2**64 - 1).tolist():
        places[place] = np.uint64((size + place) << 32) | _mixed(shingles ^ seeds[size + place]).min() & np.uint64(0xFFFFFFFF)
    return places


def bands(places: np.ndarray) -> np.ndarray:
    """One number per band; different bands never share one but by a chance of 1 in 2^64."""
    found = np.arange(1, len(places) // BAND_ROWS + 1, dtype=np.uint64)
    for column in places.reshape(-1, BAND_ROWS).T:
        found = _mixed(found * _FACTOR + column)
    return found.view(np.int64)


def sketch_texts(df: DataFrame, percent: int = LEAST_PERCENT) -> DataFrame:
    """``doc_id, n_shingles, set_key, bands`` of each row; equal sets have equal keys, an empty one has none."""
    size = band_count(percent) * BAND_ROWS

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingles = shingle_reader()
        for batch in batches:
            sets = (shingles(text.as_py()) for text in batch["text"])
            rows = [(len(s), hashlib.blake2b(s.tobytes(), digest_size=16).digest(), bands(sketch(s, size))) if len(s) else (0, None, None) for s in sets]
            columns = [pa.array([r[0] for r in rows], pa.int64()), pa.array([r[1] for r in rows], pa.binary()), pa.array([r[2] for r in rows], pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *columns], ["doc_id", "n_shingles", "set_key", "bands"])

    schema = df.select("doc_id").schema.add("n_shingles", "long").add("set_key", "binary").add("bands", ArrayType(LongType()))
    return df.select("doc_id", "text").mapInArrow(read, schema)


def _enough(shared, a, b, percent: int):
    """Whether sets of sizes a and b that share so many elements are similar enough."""
    return 100 * shared >= percent * (a + b - shared)


def _links_between(percent: int):
    """A function for the sets of one or two blocks of a bucket: links that join different groups."""

    def compare(group: pa.Table) -> pa.Table:
        group = group.sort_by([("doc_id", "ascending")])
        nodes, blocks = group["doc_id"].to_numpy(), group["block"].to_numpy()
        labels = dict.fromkeys(group["component"].to_pylist())
        parent = {label: label for label in labels}
        own = group["component"].to_pylist()
        sizes = np.diff(group["shingles"].combine_chunks().offsets.to_numpy())
        flat = group["shingles"].combine_chunks().flatten().to_numpy()
        owner = np.repeat(np.arange(len(nodes)), sizes)
        _, token, holders = np.unique(flat, return_inverse=True, return_counts=True)
        common = holders > 1
        column = np.cumsum(common) - 1
        shared = np.zeros((len(nodes), len(nodes)), np.float32)
        keep = common[token]
        owner, column = owner[keep], column[token[keep]]
        order = np.argsort(column, kind="stable")
        owner, column = owner[order], column[order]
        for first in range(0, int(common.sum()), 4096):
            a, b = np.searchsorted(column, [first, first + 4096])
            held = np.zeros((len(nodes), 4096), np.float32)
            held[owner[a:b], column[a:b] - first] = 1
            shared += held @ held.T
        linked = np.triu(_enough(shared.astype(np.int64), sizes[:, None].astype(np.int64), sizes[None, :].astype(np.int64), percent), 1)
        if len(np.unique(blocks)) > 1:
            linked &= blocks[:, None] != blocks[None, :]

        def root(label):
            while parent[label] != label:
                label = parent[label]
            return label

        found = []
        for i, j in np.argwhere(linked).tolist():
            a, b = root(own[i]), root(own[j])
            if a != b:
                parent[a] = b
                found.append((nodes[i], nodes[j]))
        return pa.table({"a": pa.array([f[0] for f in found], pa.int64()), "b": pa.array([f[1] for f in found], pa.int64())})

    return compare


def near_duplicate_groups(spark: SparkSession, df: DataFrame, percent: int = LEAST_PERCENT) -> DataFrame:
    """The group of each row of ``df`` (``doc_id, text``): ``doc_id, n_shingles, component_id, kept``.

    Two documents are linked if they share ``percent`` of the shingles that either has; groups are
    what links connect. ``component_id`` is the smallest id of the group, and ``kept`` marks that
    document. A text without words (null, empty, blank) has no shingles and is a group of its own.
    Ids should be unique; rows that repeat an id and text are all kept or none.
    """
    sketches = stored(spark, sketch_texts(df, percent), "sketches")
    sets = sketches.where("set_key is not null").groupBy("set_key")
    nodes = stored(spark, sets.agg(F.min("doc_id").alias("node"), F.count(F.lit(1)).alias("copies"), F.first("bands").alias("bands")), "shingle_sets")

    places = nodes.select("node", F.explode("bands").alias("band"))
    shared = stored(spark, places.groupBy("band").agg(F.count(F.lit(1)).alias("n")).where("n > 1"), "buckets")
    members = stored(spark, places.join(shared, "band"), "bucket_members")
    weights = stored(spark, members.groupBy("node").agg(F.sum("n").alias("weight")), "bucket_weights")
    hubs = members.join(weights, "node").groupBy("band").agg(F.max(F.struct("weight", (-F.col("node")).alias("low"))).alias("hub"))
    hubs = stored(spark, hubs.select("band", (-F.col("hub.low")).alias("hub")), "bucket_hubs")
    pairs = stored(spark, members.join(hubs, "band").where("node <> hub").select("node", "hub").distinct(), "hub_pairs")

    texts = df.select("doc_id", "text").join(weights.select(F.col("node").alias("doc_id")), "doc_id", "left_semi")
    full = stored(spark, shingle_sets(texts), "full_sets")
    both = pairs.join(full.select(F.col("doc_id").alias("node"), F.col("shingles").alias("s")), "node")
    both = both.join(full.select(F.col("doc_id").alias("hub"), F.col("shingles").alias("t")), "hub")
    alike = _enough(F.size(F.array_intersect("s", "t")), F.size("s"), F.size("t"), percent)
    links = stored(spark, both.where(alike).select(F.col("node").alias("a"), F.col("hub").alias("b")), "links")
    groups = stored(spark, connected_components(spark, links), "groups")

    placed = members.join(groups, "node", "left").select("band", "node", "n", F.coalesce("component", "node").alias("component"))
    split = placed.groupBy("band").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    split = stored(spark, split.where("low < high").select("band"), "split_buckets")
    open_members = placed.join(split, "band").withColumn("blocks", F.ceil(F.col("n") / BLOCK_DOCS).cast("int"))
    open_members = open_members.withColumn("block", F.pmod(F.xxhash64("node"), "blocks").cast("int"))
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    rows = open_members.select("band", "node", "component", "block", other.alias("other"))
    rows = rows.select(F.col("node").alias("doc_id"), "band", "component", "block", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
    rows = rows.join(full, "doc_id")
    more = rows.groupBy("band", "low", "high").applyInArrow(_links_between(percent), "a long, b long")
    more = stored(spark, more.distinct(), "links")
    if not more.isEmpty():
        groups = stored(spark, connected_components(spark, links.unionByName(more)), "groups")

    classes = nodes.join(groups, "node", "left").select("set_key", F.coalesce("component", "node").alias("component"), "copies", "node")
    classes = stored(spark, classes.where("copies > 1 or component <> node").select("set_key", "component"), "classes")
    component = F.coalesce("component", "doc_id")
    return sketches.select("doc_id", "n_shingles", "set_key").join(classes, "set_key", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept")
    )


def shingle_sets(df: DataFrame) -> DataFrame:
    """``doc_id, shingles``: the full set of each text."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingles = shingle_reader()
        for batch in batches:
            sets = pa.array([shingles(text.as_py()).view(np.int64) for text in batch["text"]], pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], sets], ["doc_id", "shingles"])

    return df.select("doc_id", "text").mapInArrow(read, df.select("doc_id").schema.add("shingles", ArrayType(LongType())))


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group all documents that are near-duplicates of each other."""
    return near_duplicate_groups(spark, read_table(spark, folder, "documents"))
