"""WordPiece tokens against a plain implementation, padding, CSV round trips and stream resume."""

from __future__ import annotations

import unicodedata

import numpy as np
import pytest

from textlab.operators import sequence as Q
from textlab.operators import wordpiece as W
from textlab.sources import files

VOCAB = ["[PAD]", "[UNK]", "[CLS]", "[SEP]", "[MASK]", "play", "##ing", "cafe", "!"]


def plain_wordpiece(text, vocab, limit):
    """A direct reading of the rule: lower-case, strip accents, split, greedy longest prefix."""
    t = "".join(c for c in unicodedata.normalize("NFD", text.lower()) if unicodedata.category(c) != "Mn")
    words = []
    for chunk in t.split():
        cur = ""
        for c in chunk:
            if unicodedata.category(c).startswith("P"):
                if cur:
                    words.append(cur)
                words.append(c)
                cur = ""
            else:
                cur += c
        if cur:
            words.append(cur)
    pieces = []
    for w in words:
        out, start = [], 0
        while start < len(w):
            end = len(w)
            while end > start:
                sub = w[start:end] if start == 0 else "##" + w[start:end]
                if sub in vocab:
                    out.append(sub)
                    break
                end -= 1
            if end == start:
                out = ["[UNK]"]
                break
            start = end
        pieces += out if len(w) <= 100 else ["[UNK]"]
    ids = [vocab.index(p) for p in pieces]
    return [2, *ids[: limit - 2], 3], len(ids) + 2


@pytest.mark.parametrize("text", ["Playing CAFÉ! playing", "playx", "play, play!", "   ", "Caféing"])
def test_wordpiece_matches_plain_rule(spark, text):
    vocab = {t: i for i, t in enumerate(VOCAB)}
    df = spark.createDataFrame([(1, text)], "essay_id long, text string")
    row = W.wordpiece_tokenize(df, vocab, max_length=6).first()
    want_ids, want_len = plain_wordpiece(text, VOCAB, 6)
    assert row.input_ids == want_ids
    assert row.full_length == want_len
    assert row.attention_mask == [1] * len(want_ids)


def test_padding_per_batch(spark):
    rows = [(1, [2, 5, 3], [1, 1, 1]), (2, [2, 5, 6, 7, 3], [1] * 5), (3, [2, 3], [1, 1])]
    df = spark.createDataFrame(rows, "essay_id long, input_ids array<int>, attention_mask array<int>")
    got = {r.essay_id: r for r in W.pad_batches(df, batch_size=2).collect()}
    assert [len(got[i].input_ids) for i in (1, 2, 3)] == [5, 5, 2]
    assert got[1].attention_mask == [1, 1, 1, 0, 0] and got[1].batch_id == 0 and got[3].batch_id == 1


def test_scores_do_not_depend_on_batch_size(spark):
    rows = [(i, [2] + list(range(5, 5 + i)) + [3], [1] * (i + 2)) for i in range(1, 9)]
    df = spark.createDataFrame(rows, "essay_id long, input_ids array<int>, attention_mask array<int>")
    model = Q.mean_pool_model(32)
    a = {r.essay_id: r.logits for r in Q.score_batches(df, model, batch_size=1).collect()}
    b = {r.essay_id: r.logits for r in Q.score_batches(df, model, batch_size=8).collect()}
    for k in a:
        assert np.allclose(a[k], b[k], atol=1e-12)


def test_corpus_csv_round_trip(spark, tmp_path):
    # Made-up texts with the characters CSV has trouble with.
    rows = [(1, 'a, "quoted"\n\nline\\back', 1.0), (2, None, 0.0), (3, "", None), (4, "NA", 1.0),
            (5, " \r\n ", 0.0), (6, "x\ry", 0.1234567890123456789), (7, "café Ωμέγα", 1.0)]
    df = spark.createDataFrame(rows, files.CORPUS_SCHEMA).repartition(3)
    path = str(tmp_path / "csv")
    files.write_csv(df, path)
    back = files.read_corpus_csv(spark, [str(tmp_path / "missing"), path]).orderBy("essay_id").collect()
    assert [tuple(r) for r in back] == sorted(rows)
    with pytest.raises(FileNotFoundError):
        files.read_corpus_csv(spark, [str(tmp_path / "nothing")])


def test_malformed_csv_fails(spark, tmp_path):
    path = tmp_path / "bad"
    path.mkdir()
    (path / "part.csv").write_text('essay_id,text,generated\n1,"unclosed,1.0\n2,ok,zero\n')
    with pytest.raises(Exception):
        files.read_corpus_csv(spark, [str(path)]).collect()


def test_report_round_trip_keeps_nulls(spark, tmp_path):
    df = spark.createDataFrame([("m", 0.1, None)], "model string, f1 double, loss double")
    files.write_report(df, str(tmp_path / "r"))
    back = files.read_report(spark, str(tmp_path / "r"), "model string, f1 double, loss double").first()
    assert tuple(back) == ("m", 0.1, None)


def _essay_file(folder, name, rows):
    """One Parquet file of essays, as a producer would drop it into the folder."""
    import pyarrow as pa
    import pyarrow.parquet as pq

    folder.mkdir(exist_ok=True)
    cols = list(zip(*rows))
    table = pa.table(
        {
            "essay_id": pa.array(cols[0], pa.int64()),
            "prompt_id": pa.array(cols[1], pa.int64()),
            "text": pa.array(cols[2], pa.string()),
            "generated": pa.array(cols[3], pa.float64()),
            "submitted_at": pa.array(cols[4], pa.timestamp("us", tz="UTC")),
        }
    )
    pq.write_table(table, str(folder / name))
