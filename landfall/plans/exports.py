"""Export jobs: tables to comma-separated files, partitioned by month, with a
round-trip check, and the clustered (bucketed and sorted) sales layout."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from landfall import tables as tb
from landfall.operators import export as ex
from landfall.plans.common import TABLE_ORDER, fresh_database
from landfall.plans.loads import load_all_or_raise
from landfall.session import new_work_dir
from landfall.sources.landed import loaded, loaded_many


def table_rows(spark: SparkSession, base: str, table: str) -> DataFrame:
    """The declared columns of a table as its load appends it."""
    return loaded(spark, base, table, with_landed_at=False).select(*tb.spec(table).column_names)


def export_table(df: DataFrame, prefix: str, table: str) -> str:
    """Write one table to ``<prefix>/<table>/``; refuses an existing folder."""
    path = f"{prefix.rstrip('/')}/{table}"
    ex.export_csv(df, path)
    return path


def export_sales(spark: SparkSession, base: str, prefix: str | None = None) -> DataFrame:
    """Export the loaded sales table and return the files read back."""
    prefix = prefix or new_work_dir(spark, "export")
    path = export_table(table_rows(spark, base, "sales"), prefix, "sales")
    return ex.read_csv(spark, path, tb.SALES.schema)


def export_all_tables(spark: SparkSession, base: str, prefix: str | None = None) -> DataFrame:
    """Export each loaded table under its own folder; report rows written.

    The tables are loaded into a catalog first. A table that can't be written, such as
    one whose folder exists, doesn't stop the others; the job then fails with the causes.
    """
    prefix = prefix or new_work_dir(spark, "export")
    database = load_all_or_raise(spark, base)

    def one(t: str):
        table = spark.table(f"`{database}`.`{t}`").select(*tb.spec(t).column_names)
        try:
            export_table(table, prefix, t)
        except Exception as error:  # raised below, once the other tables are written
            return t, error
        return t, table.count()  # answered from the stored table's footers

    # The seven exports are independent Spark jobs; run them side by side.
    with ThreadPoolExecutor(max_workers=len(TABLE_ORDER)) as pool:
        out = list(pool.map(one, TABLE_ORDER))
    failed = [f"{t}: {error}" for t, error in out if isinstance(error, Exception)]
    if failed:
        raise RuntimeError("exports failed: " + "; ".join(failed))
    return spark.createDataFrame(out, "table_name string, rows_written bigint")


def export_sales_by_month(spark: SparkSession, base: str, prefix: str | None = None) -> DataFrame:
    """Export sales into year=/month= folders of the sale time; rows per folder.

    Rows with no sale time go to the writer's default partition folder.
    """
    prefix = prefix or new_work_dir(spark, "export")
    path = f"{prefix.rstrip('/')}/sales_by_month"
    # Range-partitioning on the sale time gives each task a contiguous stretch
    # of time, so it writes files for one or two months instead of one per
    # month it happens to hold; a busy month is still split across tasks.
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = (table_rows(spark, base, "sales")
            .repartitionByRange(parts, "saletime")
            .select("*", F.year("saletime").alias("year"), F.month("saletime").alias("month")))
    ex.export_csv(rows, path, partition_by=["year", "month"])
    schema = tb.SALES.schema.add("year", T.IntegerType()).add("month", T.IntegerType())
    back = ex.read_csv(spark, path, schema)
    return back.groupBy("year", "month").agg(F.count(F.lit(1)).alias("rows"))


def multiset_difference(left: DataFrame, right: DataFrame) -> DataFrame:
    """Rows with their count in ``left`` minus their count in ``right``
    (NULL equals NULL); rows with equal counts are dropped."""
    cols = left.columns
    both = left.select(*cols, F.lit(1).alias("_d")).unionByName(right.select(*cols, F.lit(-1).alias("_d")))
    return both.groupBy(*cols).agg(F.sum("_d").alias("diff")).where(F.col("diff") != 0)


def export_roundtrip_check(spark: SparkSession, base: str, prefix: str | None = None) -> DataFrame:
    """Export each table, read it back with its schema and compare multisets."""
    prefix = prefix or new_work_dir(spark, "roundtrip")
    tables = loaded_many(spark, base, TABLE_ORDER, with_landed_at=False)

    def one(t: str):
        spec = tb.spec(t)
        table = tables[t].select(*spec.column_names)
        path = export_table(table, prefix, t)
        back = ex.read_csv(spark, path, spec.schema)
        diff = multiset_difference(table, back).agg(
            F.coalesce(F.sum(F.when(F.col("diff") > 0, F.col("diff"))), F.lit(0)).alias("missing"),
            F.coalesce(F.sum(F.when(F.col("diff") < 0, -F.col("diff"))), F.lit(0)).alias("extra")).first()
        return t, table.count(), back.count(), int(diff.missing), int(diff.extra)

    with ThreadPoolExecutor(max_workers=len(TABLE_ORDER)) as pool:
        out = list(pool.map(one, TABLE_ORDER))
    return spark.createDataFrame(
        out, "table_name string, rows_in_table bigint, rows_read_back bigint, rows_missing bigint, "
             "rows_extra bigint")


def write_clustered(df: DataFrame, table: str, buckets: int, bucket_by: str, sort_by: str) -> None:
    """Write ``df`` as a table bucketed by ``bucket_by`` and sorted by ``sort_by``
    within each bucket.  Repartitioning on the bucket key first leaves one file
    per bucket."""
    (df.repartition(buckets, bucket_by)
     .write.bucketBy(buckets, bucket_by).sortBy(sort_by).mode("errorifexists").saveAsTable(table))


def clustered_sales_layout(spark: SparkSession, base: str, buckets: int | None = None,
                           database: str | None = None) -> DataFrame:
    """Sales rewritten bucketed by listid and sorted by dateid in each bucket.

    A listing table written with the same bucket count on listid joins to it
    without moving either side.  The bucket count defaults to the session's
    shuffle partition count, which is sized to the cluster.
    """
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    database = database or fresh_database(spark, "layout")
    table = f"`{database}`.sales_clustered"
    write_clustered(table_rows(spark, base, "sales"), table, buckets, tb.SALES.distribution_key,
                    tb.SALES.sort_key)
    return spark.table(table)
