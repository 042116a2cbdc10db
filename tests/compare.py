"""Order-insensitive comparison of Spark rows with DuckDB rows."""

from __future__ import annotations

import math
from collections import Counter
from pathlib import Path

import duckdb
from pyspark.sql import Row


def normalize(v):
    if isinstance(v, Row):
        return tuple(normalize(x) for x in v)
    if isinstance(v, dict):
        return tuple(normalize(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(normalize(x) for x in v)
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    return v


def spark_rows(df) -> Counter:
    return Counter(normalize(r) for r in df.collect())


def duck_connection(root: Path) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for p in sorted(Path(root).glob("*.parquet")):
        con.execute(f"CREATE VIEW {p.stem} AS SELECT * FROM read_parquet('{p}')")
    return con


def duck_rows(sql: str, root: Path) -> Counter:
    con = duck_connection(root)
    try:
        return Counter(normalize(r) for r in con.execute(sql).fetchall())
    finally:
        con.close()


def diff(expected: Counter, got: Counter, limit: int = 5) -> str:
    missing = list((expected - got).elements())[:limit]
    extra = list((got - expected).elements())[:limit]
    return f"missing {sum((expected - got).values())}: {missing}\nextra {sum((got - expected).values())}: {extra}"
