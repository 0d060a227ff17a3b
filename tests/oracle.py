"""Comparing a Spark result with the same query stated in SQL and run by DuckDB."""

from __future__ import annotations

import decimal
import glob
import math
import os

import duckdb
import pandas as pd


def duckdb_over(data_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with one view per Parquet table of ``data_dir``."""
    con = duckdb.connect()
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path).removesuffix(".parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, places: int):
    if v is None:
        return None
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        if math.isinf(v):
            return "inf" if v > 0 else "-inf"
        return round(v, places)
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, places) for x in v)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime()
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    if hasattr(v, "item"):
        v = v.item()
        return _norm(v, places)
    return v


def rows_of(records: list[tuple], places: int) -> list[tuple]:
    out = []
    for rec in records:
        out.append(tuple(_norm(v, places) for v in rec))
    return sorted(out, key=lambda t: tuple((x is None, str(x)) for x in t))


def assert_same_rows(spark_df, sql: str, data_dir: str, places: int = 6) -> None:
    """Asserts the two results hold the same multiset of rows (doubles rounded)."""
    got_cols = spark_df.columns
    got = [tuple(r) for r in spark_df.collect()]
    cur = duckdb_over(data_dir).execute(sql)
    want_cols = [d[0] for d in cur.description]
    want = cur.fetchall()
    assert got_cols == want_cols, (got_cols, want_cols)
    g, w = rows_of(got, places), rows_of(want, places)
    assert len(g) == len(w), (len(g), len(w))
    for a, b in zip(g, w):
        assert a == b, (a, b)
