"""Byte-level BPE: encode texts to token ids and decode them, from a file of ranked byte strings.

A piece of text is covered from left to right with the longest tokens that fit. Two neighbours fit
if merging their joined bytes would leave them as they are. When no token fits, the last one is
taken back and shortened; places that led nowhere are remembered, so no place is tried twice. The
result is exactly what merging by rank gives, without merging: the work grows with the length.
Tokens are found with an Aho-Corasick automaton over strings whose characters stand for bytes.
"""

from __future__ import annotations

import base64
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textlab.llm.common import Memo, tokenizer_file
from textlab.sources.tables import read_table

# How the vocabulary's texts are cut into pieces before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# White space as Unicode defines it; the separators U+001C to U+001F are none.
SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
# Bytes of text or ids that a task joins at once, or one row that has more; and the words it encodes at once.
SLICE_BYTES = 4_000_000
WORDS_AT_ONCE = 20_000


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ranks, which are their ids, from a file of base64 strings and ranks."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def merge(piece: bytes, ranks: dict[bytes, int], below: int | None = None) -> list[bytes]:
    """The parts left when neighbours are merged, lowest rank and then leftmost first.

    ``below`` stops before merges of that rank. Used for tokens only, which are short.
    """
    parts = [piece[i : i + 1] for i in range(len(piece))]
    while len(parts) > 1:
        rank, at = min((ranks.get(a + b, len(ranks)), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
        if rank >= (len(ranks) if below is None else below):
            break
        parts[at : at + 2] = [parts[at] + parts[at + 1]]
    return parts


def token_halves(ranks: dict[bytes, int]) -> dict[bytes, tuple[bytes, bytes]]:
    """The two tokens whose merge makes each token; single bytes have none."""
    halves = {}
    for token, rank in ranks.items():
        if len(token) > 1 and len(parts := merge(token, ranks, rank)) == 2:
            halves[token] = (parts[0], parts[1])
    return halves


class ByteBpe:
    """Encoder and decoder of one vocabulary. Ids come as little-endian unsigned 32-bit integers."""

    def __init__(self, ranks: dict[bytes, int], halves: dict[bytes, tuple[bytes, bytes]], pattern: str = SPLIT_PATTERN):
        import ahocorasick
        import regex

        self.ranks, self.halves = ranks, halves
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.id_bytes = {token: rank.to_bytes(4, "little") for token, rank in ranks.items()}
        self.automaton = ahocorasick.Automaton()
        for token in ranks:
            self.automaton.add_word(token.decode("latin-1"), token)
        self.automaton.make_automaton()
        self.pieces = regex.compile(pattern.replace(r"[^\s", f"[^{SPACE}").replace(r"\S", f"[^{SPACE}]").replace(r"\s", f"[{SPACE}]")).findall
        # An entry takes 150 to 250 bytes, so all caches together stay under 100 MB.
        self.fits = Memo(self._fits, 250_000)
        self.shorter = Memo(self._shorter, 60_000)
        self.piece_ids = Memo(lambda piece: b"".join(map(self.id_bytes.__getitem__, self.cover(piece.encode()))), 100_000)

    def _edge(self, token: bytes, side: int) -> list[tuple[bytes, int]]:
        """The tokens that stand at one edge while ``token`` is made, with the rank that absorbs each."""
        edge = [(token, len(self.ranks))]
        while token in self.halves:
            half = self.halves[token][side]
            edge.append((half, self.ranks[token]))
            token = half
        return edge

    def _fits(self, pair: tuple[bytes, bytes]) -> bool:
        """Whether two neighbours stay apart: no merge across their border comes before those inside them."""
        left, right = self._edge(pair[0], 1), self._edge(pair[1], 0)
        get, none = self.ranks.get, len(self.ranks)
        for a, a_ends in left:
            for b, b_ends in right:
                rank = get(a + b, none)
                if rank < a_ends and rank <= b_ends and rank < none:
                    return False
        return True

    def _shorter(self, token: bytes) -> bytes | None:
        """The longest other token that ``token`` begins with."""
        return next((token[:n] for n in range(len(token) - 1, 0, -1) if token[:n] in self.ranks), None)

    def cover(self, piece: bytes) -> list[bytes]:
        """The tokens of one piece."""
        text, fits = piece.decode("latin-1"), self.fits
        found = [token for _, token in self.automaton.iter_long(text)]
        for at, pair in enumerate(zip(found, found[1:]), 1):
            if not fits[pair]:
                return self._backtrack(text, found[:at], found[at])
        return found

    def _backtrack(self, text: str, found: list[bytes], token: bytes | None) -> list[bytes]:
        """Go on after the tokens ``found``, which fit, with ``token``, the longest that stands there."""
        longest, fits, shorter = self.automaton.iter_long, self.fits, self.shorter
        dead, at, size = set(), sum(map(len, found)), len(text)
        while at < size:
            last = found[-1] if found else None
            while token and (last and not fits[last, token] or dead and at + len(token) in dead):
                token = shorter[token]
            if token:
                found.append(token)
                at += len(token)
                token = next(longest(text, at))[1] if at < size else None
            else:
                dead.add(at)
                last = found.pop()
                at -= len(last)
                token = shorter[last]
        return found

    def _chunk(self, chunk: str) -> bytes:
        if chunk[1:].isalpha() and chunk[0] == " ":
            return self.piece_ids[chunk]
        return b"".join(map(self.piece_ids.__getitem__, self.pieces(chunk)))

    def encode(self, text: str) -> bytes:
        """The ids of a whole text."""
        return self._chunk(text)

    def encode_all(self, texts: pa.Array) -> pa.Array:
        """The ids of each text. Without double white space, every space starts a piece, so equal words are encoded once."""
        parts, words = [], []
        for part in slices(texts.fill_null("")):
            double = pc.match_substring_regex(part, f"[{SPACE}]{{2}}")
            whole = pa.array(map(self.encode, part.filter(double).to_pylist()), pa.binary())
            split = pc.split_pattern(pc.if_else(double, "", part), " ")
            # The first word of a text has no space before it.
            first = pa.array(map(self.encode, pc.list_element(split, 0).to_pylist()), pa.binary())
            parts.append((double, whole, split.offsets.to_numpy(), first))
            words.append(split.flatten().dictionary_encode())
        words = pa.chunked_array(words, pa.dictionary(pa.int32(), texts.type)).unify_dictionaries().chunks
        known = words[0].dictionary if words else pa.array([], texts.type)
        after_space = [pa.array([self._chunk(" " + word) for word in known.slice(at, WORDS_AT_ONCE).to_pylist()], pa.binary())
                       for at in range(0, len(known), WORDS_AT_ONCE)]
        found = [pa.array([], pa.binary())]
        for (double, whole, bounds, first), coded in zip(parts, words):
            places = coded.indices.to_numpy().copy()
            places[bounds[:-1]] = len(known) + np.arange(len(first))
            found.append(pc.replace_with_mask(joined(pa.concat_arrays([*after_space, first]), places, bounds), double, whole))
        return pa.concat_arrays(found)

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


def slices(column: pa.Array) -> Iterator[pa.Array]:
    """Consecutive parts of a column of texts or bytes without nulls, of at most ``SLICE_BYTES`` each."""
    ends = np.concatenate([[0], np.cumsum(pc.binary_length(column).to_numpy(), dtype=np.int64)])
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(ends, ends[first] + SLICE_BYTES, "right")) - 1)
        yield column.slice(first, last - first)
        first = last


def joined(values: pa.Array, places: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """For each row the bytes of ``values`` at its ``places``, one after the other; row i has those from bounds[i] to bounds[i+1]."""
    _, ends, data = values.take(pa.array(places)).buffers()
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, [None, pa.py_buffer(np.frombuffer(ends, np.int32)[bounds]), data])


def encode_texts(df: DataFrame, ranks_path: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Encode each text: ``doc_id``, ``ids`` (binary, little-endian unsigned 32-bit integers).

    One row per input row, repeated rows included. A null or empty text has no ids. Strings of
    special tokens are ordinary text. Other columns are left out.
    """
    ranks = read_ranks(ranks_path)
    halves = token_halves(ranks)
    schema = df.select(F.col(id_column).alias("doc_id")).schema.add("ids", "binary")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = ByteBpe(ranks, halves)
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch["i"], bpe.encode_all(batch["t"])], ["doc_id", "ids"])

    return df.select(F.col(id_column).alias("i"), F.col(text_column).alias("t")).mapInArrow(encode, schema)


def decode_ids(df: DataFrame, ranks_path: str) -> DataFrame:
    """Add ``decoded`` (binary), the bytes that each row's ``ids`` stand for, to ``doc_id`` and ``ids``."""
    ranks = read_ranks(ranks_path)
    schema = df.select("doc_id", "ids").schema.add("decoded", "binary")

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = dict(zip(ranks.values(), ranks))
        by_id = pa.array(map(tokens.get, range(max(tokens) + 1)), pa.binary())
        for batch in batches:
            texts = [pa.array([], pa.binary())]
            for ids in slices(batch["ids"]):
                bounds = np.concatenate([[0], np.cumsum(pc.binary_length(ids).to_numpy())]) // 4
                texts.append(joined(by_id, np.frombuffer(b"".join(ids.to_pylist()), "<u4"), bounds))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["ids"], pa.concat_arrays(texts)], ["doc_id", "ids", "decoded"])

    return df.select("doc_id", "ids").mapInArrow(decode, schema)


def byte_bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document, decode the ids again and return a digest of both per document."""
    ranks_path = tokenizer_file("byte_bpe_50k.tiktoken")
    decoded = decode_ids(encode_texts(read_table(spark, folder, "documents"), ranks_path), ranks_path)
    return decoded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
