"""Helpers for tests: data folders, DuckDB views and row comparison."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb
from pyspark.sql import Row

TABLES = ("charge_sessions", "charger_status", "session_feed", "status_feed")


def data_root() -> str:
    """Folder holding sf0.001, sf0.01, sf0.1 and odd (required, no default)."""
    return os.environ["TEST_DATA_DIR"]


def data_dir(name: str) -> str:
    return os.path.join(data_root(), name)


def duckdb_rows(sql: str, folder: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for table in TABLES:
        path = os.path.join(folder, f"{table}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{path}')")
    return con.sql(sql).fetchall()


def _canon(value):
    if value is None:
        return None
    if isinstance(value, bool):
        return value
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return float(f"{value:.9g}")
    if isinstance(value, int):
        return value
    if isinstance(value, decimal.Decimal):
        return float(f"{float(value):.12g}")
    if isinstance(value, dt.datetime):
        if value.tzinfo is None:
            value = value.replace(tzinfo=dt.timezone.utc)
        return round(value.timestamp() * 1_000_000)
    if isinstance(value, dt.date):
        return value.isoformat()
    if isinstance(value, Row):
        return tuple(_canon(v) for v in value)
    if isinstance(value, dict):
        return tuple(_canon(v) for v in value.values())
    if isinstance(value, (list, tuple)):
        return tuple(_canon(v) for v in value)
    return value


def canonical(rows) -> list:
    """Rows as comparable, order-insensitive canonical tuples."""
    return sorted((_canon(tuple(r)) for r in rows), key=repr)


def spark_rows(df) -> list:
    return canonical(df.collect())


def same_rows(left, right) -> bool:
    """Whether canonical rows agree, floats up to one unit of their ninth digit."""
    if isinstance(left, (list, tuple)) and isinstance(right, (list, tuple)):
        return len(left) == len(right) and all(map(same_rows, left, right))
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1.1e-8)
    return left == right


def diff_summary(left: list, right: list, limit: int = 5) -> str:
    from collections import Counter

    a, b = Counter(map(repr, left)), Counter(map(repr, right))
    only_left = list((a - b).elements())[:limit]
    only_right = list((b - a).elements())[:limit]
    return f"{len(left)} vs {len(right)} rows; only spark: {only_left}; only duckdb: {only_right}"
