"""Helpers that compare a Spark result with a DuckDB reference query."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb

TRADE_TABLES = ("trade_messages", "trade_drops", "trade_archive", "hour_report", "stats_changelog")


def duckdb_views(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TRADE_TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits=None):
    if v is None:
        return None
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat(sep=" ")
    if isinstance(v, decimal.Decimal):
        return f"{v:.6f}"
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return repr(float(v)) if digits is None else f"{v + 0.0:.{digits}g}"
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v).hex()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, int):
        return int(v)
    return v


def spark_rows(df, digits: int | None = None) -> Counter:
    """Rows with their counts; ``digits`` is for sums of fractions, whose last bits depend on the order."""
    return Counter(tuple(_norm(x, digits) for x in r) for r in df.collect())


def duck_rows(con, sql: str, digits: int | None = None) -> Counter:
    return Counter(tuple(_norm(x, digits) for x in r) for r in con.execute(sql).fetchall())


def diff(spark_counter: Counter, duck_counter: Counter, limit: int = 5) -> str:
    extra = spark_counter - duck_counter
    missing = duck_counter - spark_counter
    lines = [f"spark rows {sum(spark_counter.values())}, reference rows {sum(duck_counter.values())}"]
    lines += [f"  only in spark: {r}" for r in list(extra)[:limit]]
    lines += [f"  only in reference: {r}" for r in list(missing)[:limit]]
    return "\n".join(lines)
