"""Dimension lookups for fact rows.

A fact table (sales, listings) takes attributes from a dimension keyed by id
(events, venues, categories, calendar days).  Dimensions here grow with the
data, so each is stored before the join: Spark then knows its bytes, sends it
to every executor only if it is small, and shuffles on the key otherwise.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from landfall.session import new_work_dir


def stored(df: DataFrame) -> DataFrame:
    """``df`` written to the shared folder and read back, so that its size is known."""
    path = new_work_dir(df.sparkSession, "stored")
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def lookup(fact: DataFrame, dim: DataFrame, on: str | Sequence[str], how: str = "left") -> DataFrame:
    """Join ``fact`` to a dimension with one row per key."""
    return fact.join(stored(dim), on, how)
