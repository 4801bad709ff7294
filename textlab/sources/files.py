"""CSV sources and sinks: corpus files, summary reports and prediction exports.

Texts hold commas, quotes, backslashes and line breaks, so CSV is written with
every field that needs it quoted and read back in multi-line mode with a
declared schema; a malformed record fails the read instead of being split.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# A null is written as an unquoted empty field and an empty string as a quoted
# one (""); leading and trailing whitespace is kept. Quotes are escaped by
# doubling them.
WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# On reading, the parser reports an unquoted empty field as ``nullValue``, which
# Spark then turns into null, and a quoted empty field as ``emptyValue``. A
# marker that no real text equals keeps the two apart; with the default "" an
# empty string would read back as null.
NULL_MARKER = "\u0000textlab:null\u0000"
READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": NULL_MARKER,
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "multiLine": "true",
    "mode": "FAILFAST",
    "enforceSchema": "false",
}

CORPUS_SCHEMA = "essay_id bigint, text string, generated double"


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf).exists(p)


def first_existing(spark: SparkSession, candidates: Sequence[str]) -> str:
    """The first candidate path that exists; fails naming all of them if none does."""
    for c in candidates:
        if _exists(spark, c):
            return c
    raise FileNotFoundError(f"none of the candidate paths exists: {', '.join(candidates)}")


def write_csv(df: DataFrame, path: str, single_file: bool = False, compression: str | None = None) -> None:
    """Headed, double-quote-escaped CSV; ``single_file`` for small reports."""
    out = df.coalesce(1) if single_file else df
    w = out.write.options(**WRITE_OPTIONS)
    if compression:
        w = w.option("compression", compression)
    w.csv(path)


def read_csv(spark: SparkSession, path: str, schema: str | StructType) -> DataFrame:
    """Read headed CSV written by ``write_csv`` with a declared schema, failing fast."""
    return spark.read.schema(schema).options(**READ_OPTIONS).csv(path)


def read_corpus_csv(spark: SparkSession, candidates: Sequence[str], schema: str = CORPUS_SCHEMA) -> DataFrame:
    """Read the corpus from the first candidate folder that exists."""
    return read_csv(spark, first_existing(spark, candidates), schema)


def write_report(df: DataFrame, path: str) -> None:
    """Save a summary table as one headed CSV file."""
    write_csv(df, path, single_file=True)


def read_report(spark: SparkSession, path: str, schema: str | StructType) -> DataFrame:
    """Read a saved summary back with its declared schema in place of recomputing it."""
    return read_csv(spark, path, schema)


def write_predictions(pred: DataFrame, path: str, by: str | None = "model") -> None:
    """Gzip CSV with a header, one file per partition, one folder per ``by`` value."""
    w = pred.write.options(**WRITE_OPTIONS).option("compression", "gzip")
    if by:
        w = w.partitionBy(by)
    w.csv(path)


def read_predictions(spark: SparkSession, path: str, schema: str) -> DataFrame:
    return read_csv(spark, path, schema)


def new_version(spark: SparkSession, folder: str, write: Callable[[str], None]) -> str:
    """Let ``write`` fill a new folder under ``folder`` and make that its current version once it is whole.

    What a stopped run left behind is never read again and never deleted.
    """
    path = f"{folder.rstrip('/')}/version-{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    write(path)
    spark.range(1).coalesce(1).write.parquet(f"{path}/whole")
    return path


def current_version(spark: SparkSession, folder: str) -> str | None:
    """The latest whole version that ``new_version`` made under ``folder``, if any."""
    jvm = spark.sparkContext._jvm
    mark = jvm.org.apache.hadoop.fs.Path(f"{folder.rstrip('/')}/version-*/whole/_SUCCESS")
    found = mark.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(mark)
    paths = sorted(f.getPath().getParent().getParent().toString() for f in found or [])
    return paths[-1] if paths else None
