"""Multiset comparison of Spark results with DuckDB results."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from decimal import Decimal

import duckdb

TABLES = ("raw_fraud", "fraud_messages", "fraud_online_stream", "landed_files")


def _norm(value):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        return float(f"{value:.9g}")
    if isinstance(value, Decimal):
        return _norm(float(value))
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if isinstance(value, (bytes, bytearray, memoryview)):
        return bytes(value)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    if isinstance(value, dict):
        return tuple(sorted((k, _norm(v)) for k, v in value.items()))
    return value


def normalized_rows(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in rows)


def duckdb_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def differences(spark_df, tables_dir: str, sql: str, limit: int = 5) -> list[str]:
    """Human-readable differences between the Spark rows and the SQL rows."""
    cols, expected = duckdb_rows(tables_dir, sql)
    problems = []
    if list(spark_df.columns) != cols:
        problems.append(f"columns differ: {spark_df.columns} vs {cols}")
    got = normalized_rows(tuple(r) for r in spark_df.collect())
    want = normalized_rows(expected)
    missing = want - got
    extra = got - want
    for row in list(missing)[:limit]:
        problems.append(f"missing {row}")
    for row in list(extra)[:limit]:
        problems.append(f"unexpected {row}")
    if missing or extra:
        problems.append(f"{sum(missing.values())} missing, {sum(extra.values())} unexpected of {sum(want.values())}")
    return problems
