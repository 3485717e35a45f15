"""Comparison of a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = (
    "documents",
    "conversations",
    "corpus_files",
    "file_lines",
    "index_exports",
    "index_catalog",
    "search_requests",
)


def data_root() -> str:
    """Folder holding sf0.001, sf0.01 and sf0.1, from ``TEST_DATA_DIR``."""
    return os.environ["TEST_DATA_DIR"]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return v.item()
        except (ValueError, AttributeError):
            return v
    return v


def _key(row):
    return tuple(
        (0, "") if v is None else (1, round(v, 6)) if isinstance(v, float) else (1, v)
        for v in row
    )


def close(a, b, rel: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if math.isnan(a) and math.isnan(b):
            return True
        return abs(a - b) <= rel * max(1.0, abs(a), abs(b))
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(close(x, y, rel) for x, y in zip(a, b))
    return a == b


def diff(spark_df, con, sql: str, rel: float = 1e-9) -> list[str]:
    """Differences between a Spark DataFrame and a DuckDB statement, compared
    as multisets of rows in the DataFrame's column order; empty when equal."""
    cols = spark_df.columns
    got = [tuple(_norm(v) for v in r) for r in spark_df.collect()]
    rel_ = con.sql(sql)
    want_cols = [c for c in rel_.columns]
    if [c.lower() for c in want_cols] != [c.lower() for c in cols]:
        return [f"columns differ: {cols} vs {want_cols}"]
    want = [tuple(_norm(v) for v in r) for r in rel_.fetchall()]
    problems = []
    if len(got) != len(want):
        problems.append(f"row count {len(got)} vs {len(want)}")
    got.sort(key=_key)
    want.sort(key=_key)
    for g, w in zip(got, want):
        if not close(g, w, rel):
            problems.append(f"row {g} vs {w}")
            if len(problems) > 5:
                break
    return problems
