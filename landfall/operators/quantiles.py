"""Exact quantiles per group without holding a group in one task.

The value at position ``q * (n - 1)`` (counting from 0, interpolating linearly
between neighbours) is found by ranking every value within its group:

1. equal values of a group are counted first, so a very common value is one row;
2. the counted values are range-partitioned by (group, value), so a large group
   is spread over many partitions;
3. a small table of (partition, group) counts gives each partition's starting
   rank within the group, and a running count within the partition gives each
   value the ranks that it takes. Only values at the wanted positions are kept.

The counted values are checkpointed to the shared folder, so both passes see the
same partitions and an executor loss recomputes nothing upstream.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from landfall.operators.dims import lookup
from landfall.session import shared_dir


def exact_quantile(df: DataFrame, keys: Sequence[str], value: str, q: float = 0.5,
                   name: str = "quantile") -> DataFrame:
    """One row per group: ``keys`` and the exact ``q`` quantile of ``value`` as
    a double (NULL values ignored; groups without values are absent)."""
    spark = df.sparkSession
    shared_dir(spark)
    # A struct of the keys is never NULL itself, so groups with NULL keys join like any other.
    counted = (df.select(F.struct(*keys).alias("_k"), F.col(value).cast("double").alias("_v"))
               .where(F.col("_v").isNotNull()).groupBy("_k", "_v").agg(F.count(F.lit(1)).alias("_c")))
    parts = max(spark.sparkContext.defaultParallelism,
                int(spark.conf.get("spark.sql.shuffle.partitions")))
    ranged = counted.repartitionByRange(parts, "_k", "_v").select(
        "*", F.spark_partition_id().alias("_pid")).checkpoint()

    blocks = ranged.groupBy("_pid", "_k").agg(F.sum("_c").alias("_cnt"))
    before = Window.partitionBy("_k").orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("_start", F.coalesce(F.sum("_cnt").over(before), F.lit(0)))
    sizes = blocks.groupBy("_k").agg(F.sum("_cnt").alias("_n"))
    position = F.lit(q) * (F.col("_n") - 1)
    targets = sizes.select("_k", F.floor(position).alias("_lo"), F.ceil(position).alias("_hi"),
                           (position - F.floor(position)).alias("_frac"))

    up_to = Window.partitionBy("_pid", "_k").orderBy("_v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = lookup(ranged, blocks.select("_pid", "_k", "_start"), ["_pid", "_k"], "inner").select(
        "_k", "_v", "_c", (F.col("_start") + F.sum("_c").over(up_to)).alias("_end"))

    def holds(rank: str) -> Column:
        return (F.col(rank) >= F.col("_end") - F.col("_c")) & (F.col(rank) < F.col("_end"))

    picked = lookup(rows, targets, "_k", "inner").where(holds("_lo") | holds("_hi"))
    out = picked.groupBy("_k").agg(
        F.max(F.when(holds("_lo"), F.col("_v"))).alias("_a"),
        F.max(F.when(holds("_hi"), F.col("_v"))).alias("_b"),
        F.first("_frac").alias("_frac"))
    return out.select("_k.*", (F.col("_a") + (F.col("_b") - F.col("_a")) * F.col("_frac")).alias(name))
