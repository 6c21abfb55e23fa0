"""Order-insensitive comparison of Spark results with DuckDB results."""

from __future__ import annotations

import collections
import datetime as dt
from decimal import Decimal

import duckdb

TABLES = ("rate_docs", "rate_feed", "alert_log", "currency_dim", "calendar_days", "orders")


def normalise(value):
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, float):
        return float(f"{value:.12g}")
    if isinstance(value, (bytes, bytearray, memoryview)):
        return bytes(value)
    return value


def spark_rows(df) -> list[tuple]:
    return [tuple(normalise(v) for v in row) for row in df.collect()]


def duckdb_rows(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    rows = [tuple(normalise(v) for v in r) for r in cur.fetchall()]
    con.close()
    return cols, rows


def diff(left: list[tuple], right: list[tuple], limit: int = 5) -> str:
    a, b = collections.Counter(left), collections.Counter(right)
    only_left = list((a - b).elements())[:limit]
    only_right = list((b - a).elements())[:limit]
    if not only_left and not only_right:
        return ""
    return f"rows {len(left)} vs {len(right)}; only spark: {only_left}; only duckdb: {only_right}"


__all__ = ["Decimal", "diff", "duckdb_rows", "spark_rows"]
