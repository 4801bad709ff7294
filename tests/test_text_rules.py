"""Hand-made cases for the text rules: whitespace, cleaning, lengths, tokens, de-duplication."""

from __future__ import annotations


from textlab.functions import text as T
from textlab.operators import features as feat
from textlab.operators import prepare as P

# Small invented rows; the URLs point nowhere.
CASES = [
    (0, "Red  Fox\njumps", 1.0),
    (1, "red fox jumps", 0.0),
    (2, "Red fox HTTP://a.example jumps", 1.0),
    (3, " \t\n", 0.0),
    (4, "http://a.example", 1.0),
    (5, "www.b.example", 0.0),
    (6, "awww.nice httpd http", 1.0),
    (7, "café über", 0.0),
    (8, "don't x y_z 42", 1.0),
    (9, "fox and the hound", 0.0),
]


def frame(spark):
    return spark.createDataFrame(CASES, "essay_id long, text string, generated double")


def test_clean_text_rules(spark):
    got = {r.essay_id: r.c for r in frame(spark).select("essay_id", T.clean_text("text").alias("c")).collect()}
    assert got[0] == "red fox jumps"
    assert got[1] == "red fox jumps"
    assert got[2] == "red fox jumps"
    assert got[3] == ""
    assert got[4] == ""
    assert got[5] == ""
    assert got[6] == "a http"
    assert got[7] == "café über"
    assert got[8] == "don't x y_z 42"


def test_lower_case_has_no_context_rules(spark):
    df = spark.createDataFrame([("ΟΔΟΣ Σ İ",)], "t string")
    assert df.select(T.clean_text("t")).first()[0] == "οδοσ σ i̇"


def test_clean_is_idempotent(spark):
    df = frame(spark).select(T.clean_text("text").alias("c"))
    once = [r.c for r in df.collect()]
    twice = [r.c for r in df.select(T.clean_text("c").alias("c")).collect()]
    assert once == twice


def test_word_counts_and_blanks(spark):
    rows = frame(spark).select("essay_id", T.word_count("text").alias("w"), T.has_content("text").alias("h")).collect()
    got = {r.essay_id: (r.w, r.h) for r in rows}
    assert got[0] == (3, True)
    assert got[2] == (4, True)
    assert got[3] == (0, False)
    assert got[6] == (3, True)
    assert got[7] == (2, True)
    blank = spark.createDataFrame([("　\r\n ",), ("",)], "t string")
    assert [r[0] for r in blank.select(T.word_count("t")).collect()] == [0, 0]


def test_normalize_whitespace_keeps_case(spark):
    df = spark.createDataFrame([(" A b\t\tC  ",)], "t string")
    assert df.select(T.normalize_whitespace("t")).first()[0] == "A b C"


def test_tokens_and_bigrams(spark):
    df = frame(spark).select("essay_id", T.clean_text("text").alias("clean_text"))
    toks = {r.essay_id: r.t for r in df.select("essay_id", T.word_tokens("clean_text").alias("t")).collect()}
    assert toks[8] == ["don", "y_z", "42"]
    assert toks[7] == ["café", "über"]
    terms = {r.essay_id: r.t for r in df.select("essay_id", T.terms("clean_text", ["and", "the"]).alias("t")).collect()}
    assert terms[9] == ["fox", "hound", "fox hound"]
    assert terms[3] == []


def test_dedup_keeps_first_usable_row(spark):
    usable = P.with_clean_text(P.usable_corpus(frame(spark)))
    kept = sorted(r.essay_id for r in P.first_per_clean_text(usable).collect())
    assert kept == [0, 4, 6, 7, 8, 9]


def test_dedup_survives_repartitioning(spark):
    usable = P.with_clean_text(P.usable_corpus(frame(spark)))
    a = sorted(r.essay_id for r in P.first_per_clean_text(usable.repartition(7)).collect())
    b = sorted(r.essay_id for r in P.first_per_clean_text(usable.coalesce(1)).collect())
    assert a == b


def test_tfidf_weights_match_worked_example(spark):
    docs = spark.createDataFrame(
        [(1, "aa aa bb", 0), (2, "bb cc", 1), (3, "bb cc cc cc", 1)], "essay_id long, clean_text string, label int"
    )
    model = feat.fit_tfidf(docs, min_df=1, ngram_max=1)
    idf = {r.term: r.idf for r in model.vocabulary.collect()}
    assert abs(idf["aa"] - 1.693147) < 1e-6
    assert abs(idf["bb"] - 1.0) < 1e-6
    assert abs(idf["cc"] - 1.287682) < 1e-6
    ids = {r.term: r.term_id for r in model.vocabulary.collect()}
    w = {(r.essay_id, r.term_id): r.weight for r in model.transform(docs).collect()}
    assert abs(w[(1, ids["aa"])] - 0.944203) < 1e-6
    assert abs(w[(1, ids["bb"])] - 0.329364) < 1e-6
    assert abs(w[(2, ids["cc"])] - 0.789807) < 1e-6
    assert abs(w[(3, ids["cc"])] - 0.937847) < 1e-6


def test_validation_errors(spark):
    import pytest

    ok = spark.createDataFrame([(1, "a", 1.0), (2, "b", None)], "essay_id long, text string, generated double")
    assert [r.label for r in P.validate_corpus(ok).orderBy("essay_id").collect()] == [1, None]
    with pytest.raises(P.CorpusValidationError, match="generated, text"):
        P.validate_corpus(spark.createDataFrame([(1,)], "essay_id long"))
    for bad in ("2", "0.7", "yes"):
        df = spark.createDataFrame([(1, "a", bad)], "essay_id long, text string, generated string")
        with pytest.raises(P.CorpusValidationError):
            P.validate_corpus(df)
    assert P.validate_corpus(
        spark.createDataFrame([(1, "a", "1.0")], "essay_id long, text string, generated string")
    ).first().label == 1


def test_dense_positions_have_no_gaps(spark):
    df = spark.range(0, 5000, 7).withColumnRenamed("id", "essay_id").repartition(5)
    rows = P.dense_positions(df, "essay_id").orderBy("essay_id").collect()
    assert [r.row_id for r in rows] == list(range(len(rows)))


def test_word_count_matches_python_split_on_odd_whitespace(spark):
    texts = ["a", " a", "a ", " a　b ", "\r\na\t\tb c\u0085", "\u001cx\u001f", "x​y",
             "  a", "ab ", " ", "one two  three   ", "\n\nlast\n"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(T.word_count("t")).collect()]
    assert got == [len(t.split()) for t in texts]


def test_counting_terms_splits_each_text_once(spark, capsys):
    docs = frame(spark).select("essay_id", T.clean_text("text").alias("clean_text"))

    def splits(df):
        df.explain()
        return capsys.readouterr().out.count("regexp_extract_all")

    assert splits(feat.term_counts(docs)) == splits(feat.packed_terms(docs)) > 0
    assert {r.essay_id for r in feat.term_counts(docs).collect()} == {0, 1, 2, 6, 7, 8, 9}


def test_pairs_of_words_need_no_second_split(spark, capsys):
    docs = frame(spark).select("essay_id", T.clean_text("text").alias("clean_text"))
    docs.select(T.terms("clean_text", ["the"]).alias("terms")).explain()
    assert capsys.readouterr().out.count("regexp_extract_all") == 1
