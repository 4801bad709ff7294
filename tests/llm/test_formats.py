"""Tokens, token files, shards, conversations and archives: round trips and comparison with the libraries."""

import io
import random

import numpy as np
import pyarrow as pa
import pytest

from textlab.llm import byte_bpe, chat, sharding, token_files, warc
from textlab.llm.common import tokenizer_file
from textlab.session import run_folder

PIECES = ["a", "B", "e", "th", " ", "  ", "\n", "\n\n", "'s", "'", "1", "22", "é", "İ", "Σ", "ª", "日本", "🙂", "\x1c", "\xa0", "ing", "tion", "!!", ".", "|", "aaaa", "\t"]


def made_up_texts(count: int) -> list[str]:
    rng = random.Random(5)
    return ["".join(rng.choices(PIECES, k=rng.randint(0, 20))) for _ in range(count)]


def test_byte_bpe_equals_merging_by_rank(spark, odd_docs, odd_rows, no_docs):
    import tiktoken

    path = tokenizer_file("byte_bpe_50k.tiktoken")
    ranks = byte_bpe.read_ranks(path)
    theirs = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    ours = byte_bpe.ByteBpe(ranks, byte_bpe.token_halves(ranks))
    for text in made_up_texts(5000):
        assert np.frombuffer(ours.encode(text), "<u4").tolist() == theirs.encode_ordinary(text)
    texts = dict(odd_rows)
    for r in byte_bpe.decode_ids(byte_bpe.encode_texts(odd_docs, path), path).collect():
        assert bytes(r.decoded).decode() == (texts[r.doc_id] or "")
    assert byte_bpe.encode_texts(no_docs, path).count() == 0


def test_byte_bpe_encodes_equal_words_of_many_texts_once(monkeypatch):
    monkeypatch.setattr(byte_bpe, "SLICE_BYTES", 40)
    monkeypatch.setattr(byte_bpe, "WORDS_AT_ONCE", 3)
    ranks = byte_bpe.read_ranks(tokenizer_file("byte_bpe_50k.tiktoken"))
    ours = byte_bpe.ByteBpe(ranks, byte_bpe.token_halves(ranks))
    texts = [*made_up_texts(300), None, "", " ", "one  two"]
    expected = [ours.encode(text or "") for text in texts]
    assert ours.encode_all(pa.array(texts, pa.string())).to_pylist() == expected
    assert ours.encode_all(pa.array([], pa.string())).to_pylist() == []
    ours.piece_ids.clear()
    ours.piece_ids.limit = 1
    covered, cover = [], ours.cover
    ours.cover = lambda piece: covered.append(piece) or cover(piece)
    ours.encode_all(pa.array(["a qwertz asdfgh yxcvbn"] * 50))
    assert sorted(p for p in covered if len(p) > 2) == [b" asdfgh", b" qwertz", b" yxcvbn"]


def test_word_encoder_equals_the_tokenizer():
    from tokenizers import Tokenizer

    path = tokenizer_file("word_bpe_49k.json")
    with open(path, encoding="utf-8") as file:
        encode = token_files.word_encoder(file.read())
    tokenizer = Tokenizer.from_file(path)
    for text in made_up_texts(5000):
        assert np.frombuffer(encode(text), "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_any_token_can_be_read_alone():
    rng = np.random.default_rng(3)
    ids = [rng.integers(0, high, n).astype("<u4") for high, n in ((200, 700), (70_000, 3000), (2**32 - 1, 50), (5, 0), (300, 1))]
    tokens = token_files.TokenFile(pa.PythonFile(io.BytesIO(token_files.pack_tokens([4, 5, 6, 7, 8], ids)), "r"))
    flat = np.concatenate(ids)
    assert all(tokens.ids(i, i + 1)[0] == flat[i] for i in range(0, len(flat), 7))
    assert (tokens.ids(650, 3721) == flat[650:3721]).all() and tokens.doc_ids.tolist() == [4, 5, 6, 7, 8]


def test_token_files_keep_order_and_ids(spark, odd_docs, odd_rows, no_docs):
    with open(tokenizer_file("word_bpe_49k.json"), encoding="utf-8") as file:
        json = file.read()
    out = f"{run_folder(spark, 'test_tokens')}/files"
    listed = spark.createDataFrame(token_files.write_token_files(odd_docs, json, out, end_id=2).collect())
    encode, start = token_files.word_encoder(json), 0
    for r, (doc_id, text) in zip(sorted(token_files.read_token_files(listed, out).collect()), odd_rows, strict=True):
        assert (r.doc_id, r.start, bytes(r.ids)) == (doc_id, start, encode(text or "") + b"\x02\0\0\0")
        start += len(r.ids) // 4
    assert token_files.write_token_files(no_docs, json, out).count() == 0


def test_shards_are_even_and_hold_every_row(spark, odd_docs, no_docs):
    rows = odd_docs.unionByName(odd_docs)
    got = sharding.shuffle_into_shards(spark, rows, 5).collect()
    slots = {}
    for r in got:
        slots.setdefault(r.shard, []).append(r.slot)
    assert sorted(map(len, slots.values())) == [6, 6, 6, 7, 7]
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sorted(r.doc_id for r in got) == sorted(r.doc_id for r in rows.collect())
    assert sharding.shuffle_into_shards(spark, no_docs, 3).count() == 0


def test_communication_matrix_has_exact_sums():
    matrix = np.array(sharding.communication_matrix([10, 0, 3_000_000_000, 7], 4, 1))
    assert matrix.sum(axis=1).tolist() == [10, 0, 3_000_000_000, 7] and np.ptp(matrix.sum(axis=0)) <= 1 and (matrix >= 0).all()


def test_draws_beyond_numpy_follow_the_same_law():
    rng = np.random.default_rng(3)
    for good, bad, count in ((50, 70, 30), (5, 3, 6), (1000, 1, 500), (10, 0, 4)):
        own = np.bincount([sharding.draw_beyond(rng, good, bad, count) for _ in range(20_000)], minlength=good + 1)
        numpys = np.bincount(rng.hypergeometric(good, bad, count, 20_000), minlength=good + 1)
        assert np.abs(np.cumsum(own - numpys)).max() < 500
    matrix = sharding.communication_matrix([3 * 10**9, 10**9, 5], 3, 1)
    assert [sum(row) for row in matrix] == [3 * 10**9, 10**9, 5]
    assert [sum(column) for column in zip(*matrix)] == [1_333_333_335] * 3


def test_chats_read_back_whatever_texts_hold(spark):
    """Made-up turns that contain the template's own marks, broken marks, nulls and an unknown role."""
    texts = ["</s>[INST] ok [/INST]", "<\\/s> [\\\\INST]", "[", None, "", "a\\", "[TURN]x[TEXT]y[/TURN]", "<"]
    roles = ["user", "assistant", "tool [TEXT]", None, "system", "user", "assistant", "assistant"]
    rows = [(1, i, r, t) for i, (r, t) in enumerate(zip(roles, texts))] + [(2, 0, "system", "s"), (2, 1, "user", "q"), (2, 2, "assistant", "a"), (3, 0, "user", "q"), (3, 1, "user", "q")]
    chats = chat.format_chats(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    got = {r.conv_id: r for r in chats.withColumn("turns", chat.read_turns(chats["formatted"])).collect()}
    assert [tuple(t) for t in got[1].turns] == [(r or "", t or "") for r, t in zip(roles, texts)]
    assert [got[i].valid for i in (1, 2, 3)] == [False, True, False]
    assert [s.text for s in got[2].segments if s.loss] == ["a"]


def test_overlapping_marks_are_refused():
    with pytest.raises(ValueError):
        chat.ChatTemplate({"user": chat.Turn("<a>", "<a>>")}, {}, "s", frozenset()).marks()


def test_archives_store_equal_pages_once_and_notice_damage(spark):
    """Made-up pages; one archive is damaged on purpose."""
    pages = spark.createDataFrame([(3, "http://a/\r\nX: y", "same"), (1, None, "same"), (2, "u", None), (5, "u", ""), (4, "u", "é" * 3000)], "page_id long, url string, html string")
    out = f"{run_folder(spark, 'test_archives')}/files"
    listed = spark.createDataFrame(warc.write_archives(warc.with_first_copy(spark, pages), out).collect())
    got = {r.page_id: r for r in warc.read_archives(listed, out).collect()}
    assert {i: (r.record_type, r.refers_to, r.payload_bytes) for i, r in got.items()} == {
        1: ("response", None, 4), 3: ("revisit", 1, 4), 2: ("response", None, 0), 5: ("revisit", 2, 0), 4: ("response", None, 6000)}
    assert got[3].payload_digest == warc.sha1_digest(b"same") and bytes(got[4].payload).decode() == "é" * 3000
    whole = warc.record(1, "u", b"payload", warc.sha1_digest(b"payload"), None)
    with pytest.raises(ValueError):
        list(warc.read_records(io.BytesIO(whole[:-9])))
    with pytest.raises(ValueError):
        list(warc.read_records(io.BytesIO(warc.record(1, "u", b"payload", warc.sha1_digest(b"other"), None))))
