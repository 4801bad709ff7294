"""What the stages of the corpus pipeline keep."""

import pytest

import corpus_pipeline
from textlab.llm import byte_bpe
from textlab.llm.common import tokenizer_file

from .conftest import words


@pytest.mark.parametrize("label", [None, "en"])
def test_texts_with_letters_stay_with_and_without_labels(spark, label):
    texts = ["some words", "日本", None, "", "12 %% 3", "é"]
    docs = spark.createDataFrame([(i, text, label) for i, text in enumerate(texts)], "doc_id long, text string, lang string")
    kept = corpus_pipeline.known_language(spark, docs, "")
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {0, 1, 5}


def test_one_of_two_documents_that_share_over_80_percent_stays(spark):
    """One word changed in 50 leaves 41 of 51 shingles, two leave 36 of 56."""
    texts = [words(80, 50).split() for _ in range(3)]
    texts[1][20] = texts[2][10] = texts[2][40] = "changed"
    docs = spark.createDataFrame([(i, " ".join(text)) for i, text in enumerate(texts)], "doc_id long, text string")
    assert {r.doc_id for r in corpus_pipeline.one_of_each(spark, docs, "").collect()} == {0, 2}


def test_a_missing_label_is_filled_in_and_languages_can_be_chosen(spark):
    """Made-up languages of different letters; further columns are named like columns that the stage adds."""
    texts = [("abab baba abba", "aa"), ("xyxy yxyx xyyx", "xx"), ("baab abab", None), ("yxxy", None), (None, "aa")]
    docs = spark.createDataFrame([(i, t, lang, "s", i) for i, (t, lang) in enumerate(texts)], "doc_id long, text string, lang string, lang_pred string, score long")
    kept = {r.doc_id: (r.lang, r.lang_pred, r.score) for r in corpus_pipeline.known_language(spark, docs, "").collect()}
    assert kept == {i: (lang, "s", i) for i, lang in enumerate(["aa", "xx", "aa", "xx"])}
    assert {r.doc_id for r in corpus_pipeline.known_language(spark, docs, "", ("xx",)).collect()} == {1, 3}


def test_cut_texts_keep_their_replacement_characters(spark):
    """The passage starts and ends within characters: the ones around it share a byte with those of the other copy.

    Its first copy stays. Further columns are named like columns that the stage adds.
    """
    passage = words(70, 60)
    texts = {1: "a \ufffd b", 2: "x\ufffd 1é" + passage + "ê 2", 3: "y 3ĩ" + passage + "ë \ufffd4"}
    docs = spark.createDataFrame([(i, text, len(text), "k", 5) for i, text in texts.items()], "doc_id long, text string, n_chars long, kept string, n_bytes int")
    got = {r.doc_id: (r.text, r.n_chars, r.kept, r.n_bytes) for r in corpus_pipeline.without_repeats(spark, docs, "").collect()}
    kept = texts | {3: "y 3 \ufffd4"}
    assert got == {i: (text, len(text), "k", 5) for i, text in kept.items()}


def test_whole_pipeline(spark, tmp_path):
    """One text without letters, one near-copy, one repeated passage and one benchmark item go."""
    a, b, shared, item = (words(90 + i, 80) for i in range(4))
    texts = {1: a, 2: a + " more", 3: b + " " + shared, 4: shared + " the end of it", 5: words(95, 30) + " " + item + " " + words(96, 30), 6: "12 34", 7: None}
    spark.createDataFrame([(i, t, "en" if t else None, "s", len(t or "")) for i, t in texts.items()],
                          "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    tokens = corpus_pipeline.run(spark, str(tmp_path))
    decoded = byte_bpe.decode_ids(tokens, tokenizer_file("byte_bpe_50k.tiktoken"))
    got = {r.doc_id: bytes(r.decoded).decode() for r in decoded.collect()}
    assert got == {1: a, 3: texts[3], 4: got[4]}
    assert got[4].strip() in " the end of it"
