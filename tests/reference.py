"""Compare a Spark result with a DuckDB statement over the same input tables."""

from __future__ import annotations

import glob
import math
import os
from collections import Counter

import duckdb
import pandas as pd


def duckdb_over(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every Parquet table of ``folder`` registered as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(folder, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, digits)
    if isinstance(v, pd.Timestamp):
        if v is pd.NaT:
            return None
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.isoformat()
    if hasattr(v, "isoformat"):
        try:
            if getattr(v, "tzinfo", None) is not None:
                v = pd.Timestamp(v).tz_convert("UTC").tz_localize(None)
        except TypeError:
            pass
        return pd.Timestamp(v).isoformat() if not isinstance(v, str) else v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist(), digits)
    if isinstance(v, (bool, int, str)):
        return v
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def rows_of(records, digits: int) -> Counter:
    out = Counter()
    for rec in records:
        out[tuple(_norm(x, digits) for x in rec)] += 1
    return out


def compare(spark_df, con: duckdb.DuckDBPyConnection, sql: str, digits: int = 6) -> tuple[int, int, list]:
    """(spark rows, reference rows, up to 10 differing rows) with columns matched by position."""
    got = [tuple(r) for r in spark_df.collect()]
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    want = cur.fetchall()
    assert names == list(spark_df.columns), (list(spark_df.columns), names)
    a, b = rows_of(got, digits), rows_of(want, digits)
    diff = [("spark", r, n) for r, n in (a - b).items()] + [("reference", r, n) for r, n in (b - a).items()]
    return len(got), len(want), diff[:10]
