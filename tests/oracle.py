"""Comparing a Spark result with DuckDB running reference SQL over the same
Parquet tables, as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb

TABLES = ("sensor_messages", "cars", "car_models", "car_colors", "car_versions", "drive_messages")


def duckdb_rows(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "as_integer_ratio") and not isinstance(v, (int, float)):
        return round(float(v), 6)
    return v


def normalize(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def _instants_to_utc(row, instant_cols):
    """PySpark returns TIMESTAMP (instant) values as naive local times of the
    Python process; turn them into naive UTC for comparison."""
    out = list(row)
    for i in instant_cols:
        if isinstance(out[i], dt.datetime) and out[i].tzinfo is None:
            out[i] = out[i].astimezone(dt.timezone.utc).replace(tzinfo=None)
    return tuple(out)


def assert_same(df, root: str, sql: str, limit: int = 10) -> int:
    """Assert that ``df`` equals the SQL result as a multiset; returns rows."""
    from pyspark.sql.types import TimestampType

    got_cols = df.columns
    want_cols, want = duckdb_rows(root, sql)
    assert got_cols == want_cols, (got_cols, want_cols)
    instant_cols = [i for i, f in enumerate(df.schema.fields) if isinstance(f.dataType, TimestampType)]
    got = normalize(_instants_to_utc(r, instant_cols) for r in df.collect())
    exp = normalize(want)
    if got != exp:
        extra = list((got - exp).items())[:limit]
        missing = list((exp - got).items())[:limit]
        raise AssertionError(f"rows differ\n only in Spark: {extra}\n only in SQL: {missing}")
    return sum(exp.values())
