"""Multiset comparison of Spark results with DuckDB results."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

TABLES = ("download_log", "download_lines", "access_feed", "attack_feed")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if hasattr(v, "is_finite"):  # Decimal
        return round(float(v), 6)
    return v


def normalise(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def diff(spark_rows, duck_rows, limit: int = 5) -> str:
    a, b = normalise(spark_rows), normalise(duck_rows)
    if a == b:
        return ""
    only_a = list((a - b).elements())[:limit]
    only_b = list((b - a).elements())[:limit]
    return (f"spark rows {sum(a.values())}, sql rows {sum(b.values())}; "
            f"only in spark: {only_a}; only in sql: {only_b}")
