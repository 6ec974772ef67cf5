"""Order-insensitive comparison of Spark results with DuckDB reference SQL."""

from __future__ import annotations

import datetime
import decimal
import math
import os
from collections import Counter

import duckdb

TABLES = ["actor_films", "actor_states", "actor_history", "quality_tiers", "feed_polls",
          "feed_items", "wire_articles", "blog_posts"]


def canon(v, digits: int = 9):
    """A hashable, comparable form of a value from either engine."""
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits)
    if isinstance(v, decimal.Decimal):
        return round(float(v), digits)
    if hasattr(v, "asDict"):
        return canon(v.asDict(recursive=True), digits)
    if isinstance(v, (list, tuple)):
        return tuple(canon(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple((k, canon(x, digits)) for k, x in v.items())
    if isinstance(v, (datetime.datetime, datetime.date)):
        return v.isoformat()
    return v


def duck_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        p = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def assert_same(df, folder: str, sql: str, digits: int = 9) -> int:
    """Assert that ``df`` and the SQL give the same multiset of rows and columns."""
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duck_rows(folder, sql)
    assert s_cols == d_cols, (s_cols, d_cols)
    a = Counter(tuple(canon(v, digits) for v in r) for r in s_rows)
    b = Counter(tuple(canon(v, digits) for v in r) for r in d_rows)
    only_s = a - b
    only_d = b - a
    assert not only_s and not only_d, (
        f"{len(s_rows)} vs {len(d_rows)} rows; only spark: {list(only_s.items())[:3]}; "
        f"only duckdb: {list(only_d.items())[:3]}")
    return len(s_rows)
