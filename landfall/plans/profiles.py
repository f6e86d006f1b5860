"""Duplicate-key profiles kept current as files land.

All that a profile needs of earlier files is how often each key has occurred. These
counts are stored. New files are counted alone, each key's new counts are added to its
stored one in order of arrival, and what that changes in the profile is summed up per
file. Earlier files are never read again.
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from landfall import tables as tb
from landfall.operators import load as ld
from landfall.operators.dims import stored
from landfall.operators.profile import PROFILE_COLUMNS
from landfall.plans.common import TABLE_ORDER, union_all
from landfall.session import new_work_dir
from landfall.sources.landed import read_landed
from landfall.streaming.arrival import read_or_empty

#: Keys profiled besides each table's first column.
FURTHER_KEYS = {"listing": ["sellerid"]}
HISTORY_SCHEMA = ("file_name string, landed_at timestamp_ntz, " + ", ".join(f"{c} bigint" for c in PROFILE_COLUMNS)
                  + ", counts string, run bigint")


def profile_history(spark: SparkSession, folder: str) -> DataFrame:
    """The profile after each file so far."""
    return read_or_empty(spark, f"{folder}/history", HISTORY_SCHEMA)


def extend_profile(rows: DataFrame, key: str, folder: str) -> None:
    """Add files to the profile of ``key`` that ``folder`` keeps; files that it holds already change nothing.

    rows: the key, file_name and landed_at of the new files' rows. Files count in order of
    landed_at, then file_name, after all earlier ones; rows with a null key don't count.
    """
    spark = rows.sparkSession
    history = profile_history(spark, folder)
    last = history.orderBy(F.desc("run"), F.desc("total_row_count")).first()
    new = stored(rows.join(history.select("file_name"), "file_name", "left_anti").groupBy(
        F.col(key).alias("key"), "file_name").agg(F.max("landed_at").alias("landed_at"), F.count(F.lit(1)).alias("n")))
    if not new.take(1):
        return
    known = spark.read.parquet(f"{folder}/counts/{last.counts}") if last else spark.createDataFrame([], new.select("key", "n").schema)
    counts = uuid.uuid4().hex
    new.where("key IS NOT NULL").select("key", "n").unionByName(known).groupBy("key").agg(F.sum("n").alias("n")).write.parquet(
        f"{folder}/counts/{counts}")

    order = ["landed_at", "file_name"]
    so_far = Window.partitionBy("key").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    changes = new.join(known.withColumnRenamed("n", "known"), "key", "left").withColumn(
        "before", F.coalesce(F.sum("n").over(so_far), F.lit(0)) + F.coalesce("known", F.lit(0))).withColumn(
        "after", F.col("before") + F.col("n"))

    def change(value) -> Column:
        return F.coalesce(F.sum(F.when(F.col("key").isNotNull(), value(F.col("after")) - value(F.col("before")))), F.lit(0))

    def repeated(n: Column) -> Column:
        return F.when(n > 1, n).otherwise(0)

    measures = [lambda n: (n > 0).cast("long"), lambda n: (n > 1).cast("long"), lambda n: n, repeated]
    per_file = changes.groupBy(*order).agg(*[change(m).alias(c) for m, c in zip(measures, PROFILE_COLUMNS, strict=True)])
    running = Window.orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # A single file, written last: the new counts take effect with the history that names them.
    per_file.select("file_name", "landed_at", *[
        (F.sum(c).over(running) + F.lit(last[c] if last else 0)).cast("bigint").alias(c) for c in PROFILE_COLUMNS],
        F.lit(counts).alias("counts"), F.lit(last.run + 1 if last else 0).cast("bigint").alias("run"),
    ).coalesce(1).write.parquet(f"{folder}/history/{counts}")


def key_profile_history(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """The duplicate-key profile of each ticket table after every file that its load appends rows of.

    With the ``root`` of an earlier run only files that landed since are read.
    """
    root = root or new_work_dir(spark, "profiles")

    def one(table: str) -> DataFrame:
        keys = [tb.spec(table).key_column, *FURTHER_KEYS.get(table, [])]
        known = profile_history(spark, f"{root}/{table}/{keys[-1]}").select("file_name")
        lines = read_landed(spark, base, table).join(known, "file_name", "left_anti")
        rows = stored(ld.load(lines, tb.spec(table)).appended().select("file_name", "landed_at", *keys))
        for key in keys:
            extend_profile(rows, key, f"{root}/{table}/{key}")
        return union_all([profile_history(spark, f"{root}/{table}/{key}").select(
            F.lit(table).alias("table_name"), F.lit(key).alias("key_column"), "file_name", "landed_at", *PROFILE_COLUMNS)
            for key in keys])

    with ThreadPoolExecutor(max_workers=len(TABLE_ORDER)) as pool:
        return union_all(list(pool.map(one, TABLE_ORDER)))
