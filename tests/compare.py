"""Row comparison between Spark results and DuckDB statements."""

from __future__ import annotations

import calendar
import datetime as dt
import math
from decimal import Decimal

import duckdb

TABLES = ("posts", "comments", "likes", "friendships", "feed_lines", "snapshots")


def canonical(value):
    """A hashable, order-stable form of a result value."""
    if value is None:
        return None
    if isinstance(value, float) and math.isnan(value):
        return None
    if isinstance(value, dt.datetime):
        if value.tzinfo is None:
            return calendar.timegm(value.timetuple()) * 1_000_000 + value.microsecond
        return round(value.timestamp() * 1_000_000)
    if isinstance(value, dt.date):
        return value.isoformat()
    if isinstance(value, Decimal):
        return float(value)
    if isinstance(value, dict):
        return tuple(canonical(v) for v in value.values())
    if hasattr(value, "asDict"):
        return tuple(canonical(v) for v in value)
    if isinstance(value, (list, tuple)):
        return tuple(canonical(v) for v in value)
    if hasattr(value, "tolist"):
        return canonical(value.tolist())
    return value


def spark_rows(df) -> list[tuple]:
    return sorted((tuple(canonical(v) for v in row) for row in df.collect()), key=repr)


def duck_rows(data_dir: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    rows = con.execute(sql).fetchall()
    return sorted((tuple(canonical(v) for v in row) for row in rows), key=repr)


def assert_same(spark_df, data_dir: str, sql: str) -> None:
    got = spark_rows(spark_df)
    want = duck_rows(data_dir, sql)
    if got != want:
        missing = [r for r in want if r not in set(got)][:5]
        extra = [r for r in got if r not in set(want)][:5]
        raise AssertionError(
            f"{len(got)} rows from Spark, {len(want)} from SQL; missing {missing}; unexpected {extra}"
        )
