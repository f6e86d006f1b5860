"""Output that a load can write again without doubling a row.

A load's output goes to a folder that nothing reads yet. One change in the catalog then
makes that folder the content of a partition, so readers see all of it or none. Loads of
one batch share a partition: each takes over the rows of the batch's other loads and
leaves out what an earlier attempt of its own left there. That makes a load repeatable,
and keeps the number of files small however many loads a table sees.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.operators.catalog import table_location


def partition_rows(spark: SparkSession, table: str, partition: dict[str, str]) -> DataFrame:
    """Rows of one partition, without the partition's own columns."""
    rows = spark.table(table)
    for column, value in partition.items():
        rows = rows.where(F.col(column) == value)
    return rows.drop(*partition)


def publish_folder(spark: SparkSession, table: str, partition: dict[str, str], folder: str) -> None:
    """Make the files of ``folder`` the content of a partition, in one step."""
    values = ", ".join(f"{column} = '{value}'" for column, value in partition.items())
    spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS PARTITION ({values}) LOCATION '{folder}'")
    spark.sql(f"ALTER TABLE {table} PARTITION ({values}) SET LOCATION '{folder}'")
    spark.catalog.refreshTable(table)


def write_batch(spark: SparkSession, table: str, partition: dict[str, str], rows: DataFrame, load_id: int,
                id_column: str) -> str:
    """Write a load's rows, and those of the other loads of its batch, to a new folder and return it.

    A bucketed table gets one sorted file per bucket. Loads of one batch must not run at the same time.
    """
    folder = f"{table_location(spark, table)}/{'/'.join(f'{c}={v}' for c, v in partition.items())}/{uuid.uuid4().hex}"
    others = partition_rows(spark, table, partition).where(F.col(id_column) != load_id)
    rows = others.unionByName(rows.select(others.columns))
    layout = bucket_layout(spark, table)
    if not layout:
        rows.write.parquet(folder)
        return folder
    buckets, keys, order = layout
    # Only a table can be written in buckets; this one serves to write the folder and then leaves the catalog.
    writer = f"{table.rsplit('.', 1)[0]}.`writing_{uuid.uuid4().hex}`"
    rows.repartition(buckets, *keys).write.bucketBy(buckets, *keys).sortBy(*order).option("path", folder).saveAsTable(writer)
    spark.sql(f"DROP TABLE {writer}")  # an external table: its files stay
    return folder


def write_batches(spark: SparkSession, table: str, partition: dict[str, str], rows: DataFrame, runs: DataFrame,
                  id_column: str) -> dict[str, str]:
    """Write the rows of many loads in one pass, as ``write_batch`` does for one, and return the folder of each batch.

    rows also hold their ``load_batch``. runs: load_id and load_batch of the loads. A batch without rows gets no folder.
    """
    batches = [r.load_batch for r in runs.select("load_batch").distinct().collect()]
    others = partition_rows(spark, table, partition).where(F.col("load_batch").isin(batches)).join(
        runs.select(F.col("load_id").alias(id_column)).distinct(), id_column, "left_anti")
    rows = rows.select(others.columns).unionByName(others)
    folder = f"{table_location(spark, table)}/{'/'.join([*(f'{c}={v}' for c, v in partition.items()), uuid.uuid4().hex])}"
    writer = f"{table.rsplit('.', 1)[0]}.`writing_{uuid.uuid4().hex}`"
    if layout := bucket_layout(spark, table):
        buckets, keys, order = layout
        writing = rows.repartition(buckets, *keys).write.bucketBy(buckets, *keys).sortBy(*order)
    else:
        writing = rows.hint("rebalance", "load_batch").write
    writing.partitionBy("load_batch").option("path", folder).saveAsTable(writer)
    written = [r.partition for r in spark.sql(f"SHOW PARTITIONS {writer}").collect()]
    spark.sql(f"DROP TABLE {writer}")  # an external table: its files stay
    return {name.split("=", 1)[1]: f"{folder}/{name}" for name in written}


def bucket_layout(spark: SparkSession, table: str) -> tuple[int, list[str], list[str]] | None:
    """Number of buckets, bucket columns and sort columns of a table; None if it has no buckets."""
    found = {r.col_name: r.data_type for r in spark.sql(f"DESCRIBE TABLE EXTENDED {table}").collect()}
    if not found.get("Num Buckets", "").isdigit():
        return None
    return int(found["Num Buckets"]), *([c.strip(" `") for c in found[name].strip("[]").split(",")]
                                        for name in ("Bucket Columns", "Sort Columns"))
