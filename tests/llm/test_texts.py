"""Duplicates, repeated passages, leaks, languages and fingerprints against brute force and made-up cases."""

import random
import re
from itertools import combinations

import numpy as np
import pytest

from textlab.llm import contamination, fingerprints, language, near_duplicates, repeats

from .conftest import words


def groups_by_brute_force(rows):
    sets = {}
    for i, text in rows:
        found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(found[a : a + 5]) for a in range(max(1, len(found) - 4))} if found else set()
    group = {i: i for i in sets}
    for _ in sets:
        for a, b in combinations(sets, 2):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                group[a] = group[b] = min(group[a], group[b])
    return {i: (len(sets[i]), group[i], group[i] == i) for i in sets}


def test_near_duplicates_match_brute_force(spark, odd_rows, odd_docs):
    got = near_duplicates.near_duplicate_groups(spark, odd_docs).collect()
    assert {r.doc_id: tuple(r)[1:] for r in got} == groups_by_brute_force(odd_rows)


def test_a_bucket_with_several_groups_is_compared_in_full(spark, monkeypatch):
    """Copies with changes of their own are unlike each other; blocks of two make every pair of blocks count."""
    monkeypatch.setattr(near_duplicates, "BLOCK_DOCS", 2)
    rows = []
    for i in range(14):
        text = words(20, 300).split()
        for at in range(i % 7, 300, 60):
            text[at] = f"w{i // 2}x{at}"
        rows.append((i, " ".join(text)))
    got = near_duplicates.near_duplicate_groups(spark, spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: tuple(r)[1:] for r in got} == groups_by_brute_force(rows)


@pytest.mark.parametrize("keep_first", [False, True])
def test_repeats_match_brute_force(spark, odd_rows, odd_docs, keep_first):
    texts = {i: (t or "").encode() for i, t in odd_rows}
    seen = {}
    for i, text in texts.items():
        for at in range(len(text) - 199):
            seen.setdefault(text[at : at + 200], []).append((i, at))
    gone = {i: [False] * len(t) for i, t in texts.items()}
    for places in seen.values():
        for i, at in places[1:] if keep_first else places if len(places) > 1 else ():
            gone[i][at : at + 200] = [True] * 200
    for r in repeats.cut_repeats(spark, odd_docs, ("lang",), keep_first=keep_first).collect():
        flags = gone[r.doc_id]
        assert bytes(r.kept) == bytes(b for b, g in zip(texts[r.doc_id], flags) if not g)
        assert (r.n_bytes, r.n_removed) == (len(flags), sum(flags))
        assert r.n_spans == sum(g and not before for g, before in zip(flags, [False, *flags]))


def test_leaks_find_edited_copies_and_leave_others(spark):
    item = words(30, 40)
    edited = item.split()
    edited[5], edited[20] = "other", "words"
    del edited[30]
    docs = [(1, words(31, 200) + " " + item + ". " + words(32, 50)), (2, words(33, 80) + " " + " ".join(edited)), (3, words(34, 400)), (4, None), (5, ""), (6, " ".join(item.split()[:8]))]
    got = contamination.find_leaks(spark, spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame([(9, item), (9, item), (8, None), (7, "a b")], "item_id long, text string"))
    scores = {(r.doc_id, r.item_id): r.score for r in got.collect()}
    assert scores.keys() == {(1, 9), (2, 9)} and scores[1, 9] == 1 and 0.8 < scores[2, 9] < 1


@pytest.mark.parametrize("copies", [1, 60])
def test_leaks_are_found_however_edits_are_spread(spark, copies):
    """Each version is in the documents once or many times, beside one exact copy."""
    item = words(35, 40).split()
    versions = [[f"new{at}" if at % step == step - 1 else word for at, word in enumerate(item)] for step in (5, 4, 3, 2)]
    versions += [[part for word in item for part in (word, "more")], item[20:] + item[:20], item[:19], item]
    texts = [" ".join([words(36 + n, 150), *version, words(50 + n, 150)]) for n, version in enumerate(versions)]
    rows = [(100 * n + k, text) for n, text in enumerate(texts) for k in range(1 if n == len(texts) - 1 else copies)]
    got = contamination.find_leaks(spark, spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame([(1, " ".join(item))], "item_id long, text string"))
    number = {word: at for at, word in enumerate(dict.fromkeys(item), 1)}
    scores = {i: contamination.alignment_score(*(np.array([number.get(w, 0) for w in t]) for t in (item, text.split())))[0] for i, text in rows}
    assert {r.doc_id: r.score for r in got.collect()} == {i: score for i, score in scores.items() if score >= 0.5}
    assert {i // 100 for i, score in scores.items() if score >= 0.5} == {0, 1, 2, 4, 5, 7}


def test_leaks_equal_aligning_every_item_with_every_document(spark):
    draw = random.Random(5)
    words = [f"w{int(draw.paretovariate(0.7)) % 60}" for _ in range(4000)]
    docs = [(i, " ".join(words[40 * i : 40 * i + 40])) for i in range(100)]
    items = [(i, " ".join(w for w in words[97 * i : 97 * i + draw.randint(1, 25)] if draw.random() < 0.8)) for i in range(40)]
    for least_words in (0, contamination.LEAST_WORDS):
        got = contamination.find_leaks(spark, spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"), least_words=least_words)
        expected = {}
        for i, text in docs:
            for j, item in items:
                if item:
                    score, _ = contamination.alignment_score(np.array(item.split()), np.array(text.split()))
                    if score >= 0.5 and score * len(item.split()) >= least_words:
                        expected[i, j] = score
        assert {(r.doc_id, r.item_id): r.score for r in got.collect()} == pytest.approx(expected)


def test_languages_by_profile(spark):
    made = {"aa": "bado ke lumi tras", "bb": "xyl wroq vunt ziep"}
    rows = [(10 * n + k, " ".join(reversed(text.split())) + " " + text * (k + 1), lang) for n, (lang, text) in enumerate(made.items()) for k in range(5)]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    profiles = language.fit_profiles(labelled)
    asked = spark.createDataFrame([(1, "LUMI bado"), (2, "vunt, xyl!"), (3, None), (4, "12 %% 3"), (5, "")], "doc_id long, text string")
    got = {r.doc_id: r for r in language.predict_language(asked, profiles).collect()}
    assert [got[i].lang_pred for i in range(1, 6)] == ["aa", "bb", "und", "und", "und"]
    assert 0 < got[1].score <= 1 and got[3].score == 0
    assert {r.lang_pred for r in language.predict_language(asked, {}).collect()} == {"und"}


def test_rare_languages_and_copies_in_the_training_sample(spark):
    """Few texts of a language are all learned from, and a text counts once however often it occurs."""
    rows = [(words(200 + n, 12), "aa") for n in range(300)] + [("xyl wroq vunt", "bb"), ("ziep vunt", "bb"), ("qqq", "bb")]
    profiles = language.fit_profiles(spark.createDataFrame(rows, "text string, lang string"), training_rows=5)
    assert profiles.keys() == {"aa", "bb"}
    copied = language.fit_profiles(spark.createDataFrame(rows + [("qqq", "bb")] * 40, "text string, lang string"), training_rows=5)
    assert copied == profiles


def test_fingerprints_tell_edited_from_other_texts(spark):
    text = words(40, 600)
    rows = [(1, text, text), (2, text, text[:3000] + words(41, 150)), (3, text, words(42, 600)), (4, None, ""), (5, "", "abc"), (6, "short text here", "short text her")]
    df = spark.createDataFrame(rows, "id long, a string, b string")
    of = fingerprints.fingerprint(fingerprints.entropy_ranks(df, "a"))
    near = {r.id: r.near for r in df.select("id", fingerprints.likeness(of("a"), of("b")).alias("near")).collect()}
    assert near[1] == near[4] == 1 and near[2] > 0.5 and near[3] < 0.1 and near[5] == 0 and near[6] > 0.5


@pytest.mark.parametrize("table", ["no_docs", "null_docs"])
def test_empty_tables_and_null_ids(spark, request, table):
    docs = request.getfixturevalue(table)
    n = docs.count()
    benchmark = spark.createDataFrame([(1, words(8, 20))], "item_id long, text string")
    assert near_duplicates.near_duplicate_groups(spark, docs).count() == n
    assert repeats.cut_repeats(spark, docs).count() == n
    assert contamination.find_leaks(spark, docs, benchmark).count() == (2 if n else 0)
    assert language.predict_language(docs, {}).count() == n
