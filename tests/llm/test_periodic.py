"""Runs of repeated words against brute force."""

import random

import numpy as np

from textlab.llm import periodic


def longest_lyndon(word: list[int], start: int) -> int:
    """By definition: a Lyndon word is smaller than all of its proper suffixes."""
    ends = range(start + 1, len(word) + 1)
    return max(end - start for end in ends if all(word[start:end] < word[k:end] for k in range(start + 1, end)))


def all_runs(word: list[int], periods: int, words: int) -> list[tuple[int, int, int]]:
    """Each maximal stretch with a period, unless it has a smaller one."""
    found = []
    for p in range(1, len(word)):
        same = [a == b for a, b in zip(word, word[p:])] + [False]
        start = 0
        for at, equal in enumerate(same):
            if not equal:
                length = at - start + p
                stretch = word[start : start + length]
                smaller = any(stretch[q:] == stretch[:-q] for q in range(1, p))
                if at > start and length >= max(words, periods * p) and not smaller:
                    found.append((start, length, p))
                start = at + 1
    return sorted(found)


def test_lyndon_lengths_match_the_definition():
    rng = random.Random(1)
    for _ in range(1500):
        word = [rng.randrange(rng.randint(1, 4)) for _ in range(rng.randint(1, 16))]
        assert periodic.lyndon_lengths(word).tolist() == [longest_lyndon(word, i) for i in range(len(word))]


def test_runs_match_brute_force():
    rng = random.Random(2)
    for _ in range(1500):
        word: list[int] = []
        for _ in range(rng.randint(0, 8)):
            part = [rng.randrange(rng.randint(1, 12)) for _ in range(rng.randint(1, 6))]
            word += part * rng.choice([1, 1, 2, 4, 5, 7]) + part[: rng.randint(0, len(part))]
        for periods, words in ((4, 6), (2, 2)):
            got = periodic.find_runs(np.array(word, np.int64), periods, words)
            assert sorted(map(tuple, got.tolist())) == all_runs(word, periods, words)


def test_long_runs():
    assert periodic.find_runs(np.zeros(50_000, np.int64)).tolist() == [[0, 50_000, 1]]
    assert periodic.find_runs(np.tile(np.arange(900), 40)).tolist() == [[0, 36_000, 900]]


def test_collapsed_documents(spark, odd_docs, no_docs):
    texts = {1: "x a b a b\ta b a b y", 2: "one two", 3: None, 4: " \n", 5: "no " * 6 + "yes yes"}
    df = spark.createDataFrame([(i, t, "r", 1) for i, t in texts.items()], "doc_id long, text string, runs string, top int")
    got = {r.doc_id: ([tuple(x) for x in r.runs], r.top and tuple(r.top), r.collapsed) for r in periodic.collapse_runs(df).collect()}
    assert got == {1: ([(1, 8, 2)], (1, 8, 2), "x a b y"), 2: ([], None, "one two"), 3: ([], None, ""), 4: ([], None, ""),
                   5: ([(0, 6, 1)], (0, 6, 1), "no yes yes")}
    row = periodic.run_digests(df.where("doc_id = 1")).first()
    assert (row.n_runs, row.start, row.length, row.period, row.exponent_milli) == (1, 1, 8, 2, 4000)
    assert periodic.run_digests(odd_docs).count() == odd_docs.count() and periodic.run_digests(no_docs).count() == 0
