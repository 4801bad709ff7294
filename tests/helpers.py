"""Comparison of Spark results with DuckDB results of the reference SQL."""

from __future__ import annotations

import datetime
import decimal
import math
from pathlib import Path

import duckdb

TABLES = ("essays", "essay_logits", "split_assignments", "essay_vectors", "prompts", "stop_words",
          "wordpiece_vocab", "run_configs", "saved_metrics", "error_slices")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = Path(folder) / f"{t}.parquet"
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, datetime.datetime):
        return (v.astimezone(datetime.timezone.utc).replace(tzinfo=None) if v.tzinfo else v).isoformat()
    if isinstance(v, datetime.date):
        return v.isoformat()
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def rows_of(rows) -> list[tuple]:
    rows = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(rows, key=lambda r: tuple((x is None, str(x)) for x in r))


def close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=2e-6)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(close(x, y) for x, y in zip(a, b))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=2e-6)
    return a == b


def compare(spark_df, sql: str, folder: str) -> tuple[bool, str]:
    cur = duck(folder).execute(sql)
    want_cols = [d[0] for d in cur.description]
    want = cur.fetchall()
    if list(spark_df.columns) != want_cols:
        return False, f"columns {list(spark_df.columns)} != {want_cols}"
    g, w = rows_of(spark_df.collect()), rows_of(want)
    if len(g) != len(w):
        return False, f"{len(g)} rows != {len(w)} rows"
    for a, b in zip(g, w):
        if not all(close(x, y) for x, y in zip(a, b)):
            return False, f"row {_short(a)} != {_short(b)}"
    return True, ""


def _short(row) -> tuple:
    return tuple(x[:60] if isinstance(x, str) else x for x in row)
