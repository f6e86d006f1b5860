"""Day-by-day refresh of the seven ticket tables from newly landed files."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from landfall import tables as tb
from landfall.operators import catalog as cat
from landfall.operators import jobs
from landfall.operators.dims import stored
from landfall.plans.common import TABLE_ORDER, fresh_database, union_all, with_table_name
from landfall.sources.landed import read_landed

#: Landed text of the largest table that makes one bucket.
BUCKET_BYTES = 16 << 20


def usual_buckets(spark: SparkSession, base: str) -> int:
    """Buckets for what has landed so far, at most as many as the session's shuffle partitions: a small table gets few files."""
    sizes = union_all([with_table_name(read_landed(spark, base, table).select("line"), table) for table in TABLE_ORDER])
    largest = sizes.groupBy("table_name").agg(F.sum(F.octet_length("line")).alias("size")).agg(F.max("size")).first()[0] or 0
    return min(1 + largest // BUCKET_BYTES, int(spark.conf.get("spark.sql.shuffle.partitions")))


def refresh_table(spark: SparkSession, base: str, table: str, database: str) -> None:
    """Load every landed file that the ledger doesn't hold yet, as one run per day of landing.

    All new files are parsed and written in one pass, however many days they span. The runs of a month
    share a partition, bucketed and sorted, which is rewritten once and swapped in one step, oldest
    month first. A run that was stopped leaves no trace and runs again under its number.
    """
    lines = read_landed(spark, base, table)
    ledger = spark.table(f"`{database}`.{cat.LOAD_FILES}").where(F.col("table_name") == table)
    # Files that land after their day's run are a further run of that day.
    earlier = ledger.groupBy(F.to_date("landed_at").alias("day")).agg(F.countDistinct("query").alias("runs"))
    number = F.date_format("day", "yyyyMMdd").cast("bigint") * 1000 + F.coalesce("runs", F.lit(0))
    runs = stored(lines.groupBy("file_name").agg(F.to_date(F.max("landed_at")).alias("day")).join(
        ledger.select("file_name"), "file_name", "left_anti").join(earlier, "day", "left").select(
        "file_name", number.alias("load_id"), F.date_format("day", "yyyy-MM").alias("load_batch")))
    if runs.take(1):
        jobs.run_load(spark, lines.join(runs, "file_name", "left_semi"), tb.spec(table), database, runs=runs)


def daily_warehouse_refresh(spark: SparkSession, base: str, database: str | None = None,
                            buckets: int | None = None) -> DataFrame:
    """Bring the ticket tables up to date, and report what each day's run did and the rows then in the table.

    Running it again loads only what has landed since. The tables are grouped by their
    distribution key into ``buckets`` (by default as many as suit the size of what has landed
    when the tables are created) and ordered by their sort key. Tables are refreshed side by side; if one fails, the
    others go on, and the job then fails with the causes.
    """
    database = database or fresh_database(spark, "refresh")
    cat.create_tables(spark, database, buckets=buckets or usual_buckets(spark, base))

    def one(table: str) -> str | None:
        try:
            refresh_table(spark, base, table, database)
        except Exception as error:  # raised below, once the other tables are done
            return f"{table}: {error}"

    with ThreadPoolExecutor(max_workers=len(TABLE_ORDER)) as pool:
        failed = [error for error in pool.map(one, TABLE_ORDER) if error]
    if failed:
        raise RuntimeError("refreshes failed: " + "; ".join(failed))
    runs = spark.table(f"`{database}`.{cat.LOAD_FILES}").groupBy("table_name", F.to_date("landed_at").alias("run_date")).agg(
        F.count(F.lit(1)).alias("files"), F.count_if("failed").alias("failed_files"),
        F.sum("rows_appended").alias("rows_appended"), F.sum("rejected").alias("rejects"))
    so_far = Window.partitionBy("table_name").orderBy("run_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return runs.withColumn("table_rows", F.sum("rows_appended").over(so_far))
