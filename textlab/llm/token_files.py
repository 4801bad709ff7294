"""Token ids of a corpus in binary files that give any token without decoding a block.

Ids are cut into bytes, lowest first. Level 0 has one byte of every id; a bitmap beside it marks the
ids that go on, whose next bytes make up level 1, and so on. A rank directory counts the marks before
every 512th entry, so the place of an id's next byte takes one count and a few bitmap bytes to find.

A file holds, as little-endian numbers: ``TOKDAC01``; the counts of levels, documents and ids; the
entries of each level; the document ids and, with one more, the first id of each document; then per
level the bytes, the bitmap and the rank directory.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from textlab.llm.common import Memo, file_store, stored, tokenizer_file
from textlab.session import run_folder
from textlab.sources.tables import read_table

MAGIC = b"TOKDAC01"
RANK_STEP = 512
# A file is closed when it has this many ids, so a task never holds more than these and one document.
FILE_IDS = 8_000_000
READ_IDS = 1_000_000


def pack_tokens(doc_ids: list[int], ids: list[np.ndarray]) -> bytes:
    """One file's content: the ids of documents, in the order given."""
    starts = np.concatenate([[0], np.cumsum([len(x) for x in ids])]).astype("<u8")
    rest = np.concatenate([*ids, np.empty(0, "<u4")]).astype("<u4")
    levels, sizes = [], []
    while len(rest) or not levels:
        more = rest > 0xFF
        bits = np.packbits(more, bitorder="little")
        ranks = np.concatenate([[0], np.cumsum(np.add.reduceat(more, np.arange(0, len(more), RANK_STEP), dtype=np.int64))]) if len(more) else np.zeros(1)
        levels += [(rest & 0xFF).astype("u1").tobytes(), bits.tobytes(), ranks.astype("<u8").tobytes()]
        sizes.append(len(rest))
        rest = rest[more] >> 8
    head = np.array([len(sizes), len(doc_ids), int(starts[-1]), *sizes], "<u8")
    return b"".join([MAGIC, head.tobytes(), np.array(doc_ids, "<i8").tobytes(), starts.tobytes(), *levels])


class TokenFile:
    """Reads tokens from an open file; only the bytes that an answer needs are read."""

    def __init__(self, source):
        self.source = source
        if source.read_at(8, 0) != MAGIC:
            raise ValueError("not a token file")
        n_levels, self.n_docs, self.n_ids = self._numbers(8, 3)
        sizes = self._numbers(32, n_levels)
        at = 32 + 8 * n_levels
        self.doc_ids = np.frombuffer(source.read_at(8 * self.n_docs, at), "<i8")
        at += 8 * self.n_docs
        self.starts = np.frombuffer(source.read_at(8 * self.n_docs + 8, at), "<u8").astype(np.int64)
        at += 8 * self.n_docs + 8
        self.levels = []
        for size in sizes:
            bits = at + size
            ranks = bits + (size + 7) // 8
            self.levels.append((at, bits, ranks))
            at = ranks + 8 * (1 + (size + RANK_STEP - 1) // RANK_STEP)

    def _numbers(self, at: int, count: int) -> list[int]:
        return np.frombuffer(self.source.read_at(8 * count, at), "<u8").tolist()

    def _marks_before(self, level: int, place: int) -> int:
        """How many entries of a level before ``place`` go on."""
        _, bits, ranks = self.levels[level]
        step, rest = divmod(place, RANK_STEP)
        count = self._numbers(ranks + 8 * step, 1)[0]
        if rest:
            raw = np.frombuffer(self.source.read_at((rest + 7) // 8, bits + step * RANK_STEP // 8), "u1")
            count += int(np.unpackbits(raw, bitorder="little")[:rest].sum())
        return count

    def ids(self, first: int, end: int) -> np.ndarray:
        """The ids at places ``first`` to ``end`` - 1; one id is ``ids(i, i + 1)``."""
        out = np.zeros(max(0, end - first), "<u4")
        places = slice(None)
        for level, (at, bits, _) in enumerate(self.levels):
            if end <= first:
                break
            out[places] |= np.frombuffer(self.source.read_at(end - first, at + first), "u1").astype("<u4") << (8 * level)
            if level + 1 == len(self.levels):
                break
            raw = np.frombuffer(self.source.read_at((end + 7) // 8 - first // 8, bits + first // 8), "u1")
            more = np.unpackbits(raw, bitorder="little")[first % 8 :][: end - first].astype(bool)
            places = np.flatnonzero(more) if level == 0 else places[more]
            first = self._marks_before(level, first)
            end = first + int(more.sum())
        return out


def word_encoder(tokenizer_json: str) -> Callable[[str], bytes]:
    """Encode texts with a tokenizer that treats every word by itself and drops white space.

    Words recur, so each is encoded once and its ids are kept. Words of letters below U+0250 go
    straight to the merge model: lower-casing is all that the tokenizer's preparation does to them
    (but for the dotted capital I, which becomes two characters).
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(tokenizer_json)
    model = tokenizer.model
    id_bytes = [i.to_bytes(4, "little") for i in range(tokenizer.get_vocab_size())]
    # The characters that stand for the bytes of UTF-8 in the vocabulary: printable ones for themselves.
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = (b for b in range(256) if b not in plain)
    byte_chars = {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(others)}

    def simple(word: str) -> bool:
        return word.isalpha() and (word.isascii() or max(word) < "\u0250" and "\u0130" not in word)

    def encode(word: str) -> bytes:
        if simple(word):
            seen = word.lower().encode("utf-8").decode("latin-1").translate(byte_chars)
            return b"".join([id_bytes[token.id] for token in model.tokenize(seen)])
        return np.array(tokenizer.encode(word, add_special_tokens=False).ids, "<u4").tobytes()

    letters = Memo(encode)

    def split_end(word: str) -> bytes:
        """A sentence's last word and its mark are separate words to the tokenizer."""
        if word[-1:] in {".", ",", "|"} and simple(word[:-1]):
            return letters[word[:-1]] + letters[word[-1]]
        return letters[word]

    words = Memo(split_end)
    return lambda text: b"".join(map(words.__getitem__, text.replace("\n", " ").split(" ")))


def write_token_files(df: DataFrame, tokenizer_json: str, folder: str, end_id: int | None = None, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Encode all texts, write them as token files under ``folder`` and return the list of files.

    Files follow each other in ascending id order, and so do the documents in each (null ids first,
    written as the lowest 64-bit number; repeated rows stay). A null or empty text has only
    ``end_id``, if that is given. The list has ``path``, ``first_doc``, ``n_docs`` and ``n_tokens``;
    it names only files of finished tasks, so a task that runs again leaves no doubles. An empty
    table gives an empty list.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, (files, root) = word_encoder(tokenizer_json), file_store(folder)
        end = b"" if end_id is None else end_id.to_bytes(4, "little")
        docs: list[int] = []
        ids: list[np.ndarray] = []

        def close() -> pa.RecordBatch:
            name = f"{root}/{docs[0]}-{uuid.uuid4().hex}.tokens"
            with files.open_output_stream(name) as out:
                out.write(pack_tokens(docs, ids))
            row = {"path": [name], "first_doc": [docs[0]], "n_docs": [len(docs)], "n_tokens": [sum(map(len, ids))]}
            docs.clear()
            ids.clear()
            return pa.RecordBatch.from_pydict(row)

        files.create_dir(root, recursive=True)
        held = 0
        for batch in batches:
            for doc, text in zip(batch["i"].to_pylist(), batch["t"]):
                docs.append(doc)
                ids.append(np.frombuffer(encode(text.as_py() or "") + end, "<u4"))
                held += len(ids[-1])
                if held >= FILE_IDS:
                    yield close()
                    held = 0
        if docs:
            yield close()

    lowest = F.lit(-(2**63)).cast("long")
    rows = df.select(F.coalesce(F.col(id_column).cast("long"), lowest).alias("i"), F.col(text_column).alias("t"))
    ordered = rows.repartitionByRange("i").sortWithinPartitions("i")
    return ordered.mapInArrow(write, "path string, first_doc long, n_docs long, n_tokens long")


def read_token_files(listed: DataFrame, folder: str) -> DataFrame:
    """Read files back: ``doc_id``, ``start`` (ids of all documents before it) and ``ids`` (binary)."""
    # One row per file of millions of ids, so the running total is over a short list.
    order = Window.orderBy("first_doc", "path").rowsBetween(Window.unboundedPreceding, -1)
    placed = listed.withColumn("before", F.coalesce(F.sum("n_tokens").over(order), F.lit(0)))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, _ = file_store(folder)
        for batch in batches:
            for path, before in zip(batch["path"].to_pylist(), batch["before"].to_pylist()):
                with files.open_input_file(path) as source:
                    tokens = TokenFile(source)
                    first = 0
                    while first < tokens.n_docs:
                        # As many whole documents as READ_IDS allows, one at least.
                        end = max(first + 1, int(np.searchsorted(tokens.starts, tokens.starts[first] + READ_IDS, "right")) - 1)
                        starts = tokens.starts[first : end + 1]
                        raw = tokens.ids(int(starts[0]), int(starts[-1])).tobytes()
                        cuts = (4 * (starts - starts[0])).tolist()
                        ids = pa.array([raw[a:b] for a, b in zip(cuts, cuts[1:])], pa.binary())
                        yield pa.RecordBatch.from_arrays([pa.array(tokens.doc_ids[first:end]), pa.array(starts[:-1] + before), ids], ["doc_id", "start", "ids"])
                        first = end

    spread = placed.select("path", "before").repartition(max(1, listed.count()), "path")
    return spread.mapInArrow(read, "doc_id long, start long, ids binary")


def document_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token files, each document closed by id 2, and return what the files hold.

    Per document: its first place in the corpus, its number of ids and their CRC-32.
    """
    with open(tokenizer_file("word_bpe_49k.json"), encoding="utf-8") as file:
        tokenizer_json = file.read()
    out = f"{run_folder(spark, 'token_files')}/files"
    listed = stored(spark, write_token_files(read_table(spark, folder, "documents"), tokenizer_json, out, end_id=2), "token_file_list")
    ids = read_token_files(listed, out)
    return ids.select("doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
