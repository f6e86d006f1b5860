"""Pick the latest appended row per key.

"Latest" orders rows by the arrival of their file (``landed_at``), then
``file_name``, then ``line_number``.  This is an aggregation, not a window: each
task keeps one candidate per key before the shuffle, so a hot key costs no
more than a cold one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ARRIVAL_ORDER = ("landed_at", "file_name", "line_number")


def latest_by_key(df: DataFrame, keys: Sequence[str], columns: Sequence[str],
                  order: Sequence[str] = ARRIVAL_ORDER) -> DataFrame:
    """One row per key holding ``columns`` from the key's latest row."""
    keys = list(keys)
    return (df.groupBy(*keys)
            .agg(F.max_by(F.struct(*columns), F.struct(*order)).alias("_latest"))
            .select(*keys, *[F.col(f"_latest.{c}").alias(c) for c in columns]))


def first_by_key(df: DataFrame, keys: Sequence[str], columns: Sequence[str],
                 order: Sequence[str] = ARRIVAL_ORDER) -> DataFrame:
    """One row per key holding ``columns`` from the key's earliest row."""
    return (df.groupBy(*keys)
            .agg(F.min_by(F.struct(*columns), F.struct(*order)).alias("_first"))
            .select(*keys, *[F.col(f"_first.{c}").alias(c) for c in columns]))
