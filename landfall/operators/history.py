"""Versioned history of records per key, without gathering a key in one task.

Rows of one key, in arrival order, form versions: a version starts at the
key's first row and wherever the tracked attributes differ from the previous
row's (NULL equals NULL).  A key may hold a large share of all rows, so the
ordering is spread instead of sorted per key:

1. rows are range-partitioned by (key, order) and sorted in each partition,
   then numbered with consecutive ids and checkpointed;
2. a row's predecessor is the row with the previous id when both sit in the
   same (partition, key) block; a block's first row takes the last row of the
   key's previous block.  The per-block table has at most one row per
   partition per key, so its windows are small;
3. version starts are numbered by a running count within each block plus the
   starts of the key's earlier blocks, and each version ends where the key's
   next version starts.

Joins are on unique row ids, so every shuffle is balanced whatever the skew.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from landfall.session import shared_dir


def versions(df: DataFrame, key: str, attributes: Sequence[str], order: Sequence[str],
             valid_from: str) -> DataFrame:
    """One row per version: ``key``, ``attributes`` of the version's first row,
    ``version`` (1, 2, ...), ``valid_from`` (``valid_from`` column of that row),
    ``valid_to`` (next version's ``valid_from``, NULL for the last) and
    ``is_current``."""
    spark = df.sparkSession
    shared_dir(spark)
    attributes, order = list(attributes), list(order)
    parts = max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
    rows = (df.select(key, *attributes, *order, F.col(valid_from).alias("_from"))
            .repartitionByRange(parts, key, *order).sortWithinPartitions(key, *order)
            .select("*", F.spark_partition_id().alias("_pid"), F.monotonically_increasing_id().alias("_id"),
                    F.struct(*attributes).alias("_attrs"))
            .checkpoint())

    blocks = rows.groupBy("_pid", key).agg(F.min("_id").alias("_first"), F.max("_id").alias("_last"))
    by_block = Window.partitionBy(key).orderBy("_pid")
    blocks = blocks.withColumn("_prev_last", F.lag("_last").over(by_block))

    with_pred = rows.join(blocks.select("_pid", key, "_first", "_prev_last"), ["_pid", key]).select(
        "*", F.when(F.col("_id") == F.col("_first"), F.col("_prev_last"))
        .otherwise(F.col("_id") - 1).alias("_pred"))
    pred = rows.select(F.col("_id").alias("_pred"), F.col("_attrs").alias("_pred_attrs"))
    starts = (with_pred.join(pred, "_pred", "left")
              .where(F.col("_pred").isNull() | ~F.col("_attrs").eqNullSafe(F.col("_pred_attrs")))
              .select(key, *attributes, "_pid", "_id", "_from"))

    in_block = Window.partitionBy("_pid", key).orderBy("_id")
    starts = starts.select("*", F.row_number().over(in_block).alias("_local"),
                           F.lead("_id").over(in_block).alias("_next_id"),
                           F.lead("_from").over(in_block).alias("_next_from"))
    start_blocks = starts.groupBy("_pid", key).agg(
        F.count(F.lit(1)).alias("_n"), F.min_by("_from", "_id").alias("_block_first_from"))
    earlier = Window.partitionBy(key).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    later = Window.partitionBy(key).orderBy("_pid").rowsBetween(1, Window.unboundedFollowing)
    start_blocks = start_blocks.select(
        "_pid", key, F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"),
        F.first("_block_first_from").over(later).alias("_next_block_from"),
        (F.count(F.lit(1)).over(later) > 0).alias("_has_next_block"))

    in_block_next = F.col("_next_id").isNotNull()
    return starts.join(start_blocks, ["_pid", key]).select(
        key, *attributes,
        (F.col("_offset") + F.col("_local")).cast("int").alias("version"),
        F.col("_from").alias("valid_from"),
        F.when(in_block_next, F.col("_next_from")).otherwise(F.col("_next_block_from")).alias("valid_to"),
        (~in_block_next & ~F.col("_has_next_block")).alias("is_current"))
