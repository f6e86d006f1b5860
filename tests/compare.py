"""Helpers to compare Spark results with other statements of the same rows."""

from __future__ import annotations

import datetime as dt
import math
import os
from decimal import Decimal

import duckdb


def duck(data_folder: str):
    """A DuckDB connection with every Parquet table of a data folder as a view."""
    con = duckdb.connect()
    for f in sorted(os.listdir(data_folder)):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{data_folder}/{f}')")
    return con


def _norm(v):
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, float):
        return round(v, 6) if not math.isnan(v) else "nan"
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def normalise(rows):
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((v is None, str(v)) for v in r))


def assert_same(spark_df, other_rows, columns=None):
    """Multiset equality of a Spark DataFrame and rows from elsewhere."""
    cols = columns or spark_df.columns
    got = normalise(spark_df.select(*cols).collect())
    want = normalise(other_rows)
    assert len(got) == len(want), f"{len(got)} rows != {len(want)} rows"
    for a, b in zip(got, want):
        assert a == b, f"{a} != {b}"
