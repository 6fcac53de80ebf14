"""Comparison helpers: multisets of rows, with types made comparable."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb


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
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    if isinstance(v, bytes | bytearray | memoryview):
        return bytes(v)
    if isinstance(v, int) and not isinstance(v, bool):
        return int(v)
    return v


def rows_of(df) -> Counter:
    return Counter(tuple(_norm(x) for x in r) for r in df.collect())


def duckdb_rows(folder: str, sql: str, tables=None) -> Counter:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    import os
    for f in os.listdir(folder):
        if f.endswith(".parquet") and (tables is None or f[:-8] in tables):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{folder}/{f}')")
    return Counter(tuple(_norm(x) for x in r) for r in con.execute(sql).fetchall())


def assert_same_rows(actual: Counter, expected: Counter):
    missing = expected - actual
    extra = actual - expected
    assert not missing and not extra, (
        f"missing {sum(missing.values())} e.g. {list(missing)[:3]}; extra {sum(extra.values())} e.g. {list(extra)[:3]}")
