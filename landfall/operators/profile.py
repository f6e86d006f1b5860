"""Key profiles: how often keys repeat in a table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PROFILE_COLUMNS = ["id_count", "duplicate_id_count", "total_row_count", "duplicate_row_count"]


def key_counts(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Row count ``n`` per key; rows with a NULL in any key column are dropped."""
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return df.where(cond).groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))


def duplicate_key_profile(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row of four counts over the keys of ``df``.

    ``id_count`` keys; ``duplicate_id_count`` keys with more than one row;
    ``total_row_count`` rows under non-NULL keys; ``duplicate_row_count`` rows
    under repeated keys, each key's first row included.  The two sums are NULL
    on empty input.  The per-key counts are combined map-side first, so a hot
    key is no burden.
    """
    n = F.col("n")
    return key_counts(df, keys).agg(
        F.count(F.lit(1)).cast("bigint").alias("id_count"),
        F.count_if(n > 1).cast("bigint").alias("duplicate_id_count"),
        F.sum(n).cast("bigint").alias("total_row_count"),
        F.sum(F.when(n > 1, n).otherwise(0)).cast("bigint").alias("duplicate_row_count"),
    )
