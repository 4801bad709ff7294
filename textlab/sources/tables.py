"""Reading the corpus tables from a folder of Parquet files.

Each table lives in ``<folder>/<name>.parquet``. Reads are lazy, so column
pruning and filters reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

ESSAY_TABLES = (
    "essays",
    "essay_logits",
    "split_assignments",
    "essay_vectors",
    "prompts",
    "stop_words",
    "wordpiece_vocab",
    "run_configs",
    "saved_metrics",
    "error_slices",
)

# Fixed side tables are read to the driver only after their size is checked.
SMALL_TABLE_LIMIT = 100_000


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def collect_small(df: DataFrame, limit: int = SMALL_TABLE_LIMIT) -> list:
    """Collect a side table whose size must stay bounded, failing if it does not."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"side table has more than {limit} rows; it cannot be collected")
    return rows


def read_stop_words(spark: SparkSession, folder: str) -> list[str]:
    """The corpus's own stop words as a sorted list."""
    rows = collect_small(read_table(spark, folder, "stop_words").select("word"))
    return sorted({r.word for r in rows if r.word is not None})
