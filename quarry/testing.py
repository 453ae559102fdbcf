"""Helpers for checking a job's output against a reference SQL statement run in DuckDB.

A data team keeps the reference SQL beside each job; these helpers run it over the same
Parquet tables and compare the two results as multisets of rows.
"""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections.abc import Iterable

from pyspark.sql import DataFrame


def duckdb_views(root: str, names: Iterable[str] | None = None):
    """A DuckDB connection with one view per Parquet table under ``root``; a table is a file
    ``<name>.parquet`` or a folder of that name holding Parquet part files."""
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    files = sorted(f for f in os.listdir(root) if f.endswith(".parquet"))
    for f in files:
        name = f[: -len(".parquet")]
        path = os.path.join(root, f)
        if os.path.isdir(path):
            path = os.path.join(path, "*.parquet")
        if names is None or name in names:
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, digits)) for k, x in v.items()))
    return v


def _key(row):
    return tuple((x is None, str(type(x).__name__), str(x)) for x in row)


def normalized(rows: Iterable[Iterable], digits: int = 6) -> list[tuple]:
    return sorted((tuple(_norm(v, digits) for v in r) for r in rows), key=_key)


def spark_rows(df: DataFrame) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def sql_rows(con, sql: str) -> list[tuple]:
    return [tuple(r) for r in con.execute(sql).fetchall()]


def diff(spark_result: list[tuple], sql_result: list[tuple], digits: int = 6, limit: int = 5) -> str:
    """Empty string when equal as multisets (floats compared to ``digits`` places), else a summary."""
    a, b = normalized(spark_result, digits), normalized(sql_result, digits)
    if a == b:
        return ""
    from collections import Counter

    ca, cb = Counter(a), Counter(b)
    only_a = list((ca - cb).elements())[:limit]
    only_b = list((cb - ca).elements())[:limit]
    return f"rows {len(a)} vs {len(b)}; only in job: {only_a}; only in SQL: {only_b}"
