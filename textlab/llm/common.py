"""Shared pieces of the training-data operators: stored tables, files written by tasks, memory-bounded caches."""

from __future__ import annotations

import os
from collections.abc import Callable, Hashable

from pyspark.sql import DataFrame, SparkSession

from textlab.session import run_folder


def stored(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back.

    Later steps start from these files, so a lost executor costs no recomputation, every reader
    sees the same rows, and adaptive execution can split skewed joins on the table.
    """
    path = f"{run_folder(spark, name)}/rows"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def file_store(uri: str):
    """The file system of a folder and the path in it, for files that tasks write themselves."""
    from pyarrow import fs

    if uri.startswith("file:"):
        return fs.LocalFileSystem(), "/" + uri.removeprefix("file:").lstrip("/")
    if uri.startswith("/"):
        return fs.LocalFileSystem(), uri
    return fs.FileSystem.from_uri(uri)


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer's vocabulary file; the folder defaults to the variable TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class Memo(dict):
    """A cache of ``compute(key)`` that starts afresh at ``limit`` entries and keeps no long keys.

    It only saves time: results do not depend on what it holds.
    """

    def __init__(self, compute: Callable, limit: int = 400_000, longest: int = 64):
        super().__init__()
        self.compute, self.limit, self.longest = compute, limit, longest

    def __missing__(self, key: Hashable):
        value = self.compute(key)
        if not isinstance(key, (str, bytes)) or len(key) <= self.longest:
            if len(self) >= self.limit:
                self.clear()
            self[key] = value
        return value
