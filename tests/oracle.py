"""Compare a Spark result with reference SQL run by DuckDB on the same
Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb

TABLES = ("topic_records", "http_requests", "route_map", "app_events", "app_orders")


def duck(root: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    return v


def rows_of(values) -> Counter:
    return Counter(tuple(_norm(x) for x in row) for row in values)


def sql_rows(root: str, sql: str) -> Counter:
    con = duck(root)
    try:
        return rows_of(con.execute(sql).fetchall())
    finally:
        con.close()


def spark_rows(df) -> Counter:
    return rows_of(tuple(r) for r in df.collect())


def assert_same(df, root: str, sql: str, columns: list[str] | None = None):
    got = spark_rows(df)
    want = sql_rows(root, sql)
    if columns is not None:
        assert df.columns == columns, (df.columns, columns)
    if got != want:
        missing = want - got
        extra = got - want
        raise AssertionError(
            f"result differs: {sum(missing.values())} rows missing, {sum(extra.values())} extra\n"
            f"missing (first 10): {list(missing.items())[:10]}\nextra (first 10): {list(extra.items())[:10]}"
        )
