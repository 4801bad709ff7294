"""Small tables for the operators' tests; all texts are made up here."""

import random

import pytest

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, shard string, at int, score string"


def words(seed: int, count: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdeghilmnorstu", k=rng.randint(2, 9))) for _ in range(count))


@pytest.fixture(scope="session")
def odd_rows() -> list[tuple[int, str | None]]:
    """Copies, an edited copy, shared passages, nulls, empty and blank texts, accents and one very long text."""
    passage, long = words(1, 60), words(2, 30_000)
    edited = words(3, 100).split()
    edited[50] = "changed"
    texts = [words(3, 100), " ".join(edited), words(3, 100).upper(), None, "", " \n\t ", "one", "one two", "Éa ß 日本 🙂", long,
             words(4, 20) + " " + passage, passage + " " + words(5, 20), "aaaa" * 200, "x", "x", words(6, 50) + " é" * 40]
    return list(enumerate(texts))


@pytest.fixture(scope="session")
def odd_docs(spark, odd_rows):
    """The rows as a table with further columns, some named like columns that the operators add."""
    return spark.createDataFrame([(i, t, None if i % 5 == 0 else "en", None, None, "s", 1, "x") for i, t in odd_rows], COLUMNS)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], COLUMNS)


@pytest.fixture(scope="session")
def null_docs(spark):
    """Rows with null ids, and one row twice."""
    return spark.createDataFrame([(None, "some text here"), (None, None), (7, words(8, 90)), (7, words(8, 90))], "doc_id long, text string")
