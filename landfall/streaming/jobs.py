"""Streaming jobs over a landing folder with one sub-folder per target table.

Each function starts (or resumes) its streams with an available-now trigger,
waits until everything landed so far is processed, and returns the current
result.  Called again after more files land, it picks up only the new files.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall import tables as tb
from landfall.operators import load as ld
from landfall.plans.common import union_all, with_table_name
from landfall.streaming.arrival import REJECT_SCHEMA, ArrivalLoader, RunningAggregate, make_folder
from landfall.streaming.growing import GrowingFileLoader

SALES_COLUMNS = tb.SALES.column_names


def _loader(spark: SparkSession, landing: str, root: str, table: str) -> ArrivalLoader:
    make_folder(spark, f"{landing.rstrip('/')}/{table}")
    return ArrivalLoader(spark, f"{landing.rstrip('/')}/{table}", table, f"{root.rstrip('/')}/{table}")


def _run(*queries) -> None:
    for q in queries:
        q.awaitTermination()
        if q.exception():
            raise RuntimeError(str(q.exception()))


def load_sales_on_arrival(spark: SparkSession, landing: str, root: str) -> DataFrame:
    """Sales rows appended by loading each newly landed sales file once."""
    loader = _loader(spark, landing, root, "sales")
    _run(loader.start())
    return loader.rows().select(*SALES_COLUMNS, *ld.LINEAGE)


def stream_daily_revenue(spark: SparkSession, landing: str, root: str) -> DataFrame:
    """Daily sales and revenue kept up to date as sales files land."""
    loader = _loader(spark, landing, root, "sales")
    _run(loader.start())

    def build(rows: DataFrame) -> DataFrame:
        return (rows.where(F.col("saletime").isNotNull())
                .groupBy(F.to_date("saletime").alias("sale_date"))
                .agg(F.count(F.lit(1)).alias("sales"), F.sum("pricepaid").cast("decimal(18,2)").alias("revenue")))

    agg = RunningAggregate(spark, loader.rows_dir, loader.rows_schema, ["sale_date"], build,
                           f"{root.rstrip('/')}/daily_revenue")
    _run(agg.start())
    return agg.current().select("sale_date", "sales", "revenue")


def stream_seller_listing_counts(spark: SparkSession, landing: str, root: str) -> DataFrame:
    """Per-seller listings, tickets offered and latest listing time as listing files land."""
    loader = _loader(spark, landing, root, "listing")
    _run(loader.start())

    def build(rows: DataFrame) -> DataFrame:
        return rows.groupBy("sellerid").agg(
            F.count(F.lit(1)).alias("listings"), F.sum("numtickets").cast("bigint").alias("tickets_listed"),
            F.max("listtime").alias("last_listtime"))

    agg = RunningAggregate(spark, loader.rows_dir, loader.rows_schema, ["sellerid"], build,
                           f"{root.rstrip('/')}/seller_listing_counts")
    _run(agg.start())
    return agg.current().select("sellerid", "listings", "tickets_listed", "last_listtime")


def stream_distinct_sales(spark: SparkSession, landing: str, root: str) -> DataFrame:
    """Sales with repeated records dropped as files land, keeping each record's
    first arrival (by landed_at, then file name, then line)."""
    loader = _loader(spark, landing, root, "sales")
    _run(loader.start())

    def build(rows: DataFrame) -> DataFrame:
        return rows.groupBy(*SALES_COLUMNS).agg(
            F.min(F.struct("landed_at", "file_name", "line_number")).alias("first"))

    agg = RunningAggregate(spark, loader.rows_dir, loader.rows_schema, SALES_COLUMNS, build,
                           f"{root.rstrip('/')}/distinct_sales")
    _run(agg.start())
    return agg.current().select(*SALES_COLUMNS, F.col("first.file_name").alias("file_name"),
                                F.col("first.line_number").alias("line_number"))


def stream_reject_counts(spark: SparkSession, landing: str, root: str) -> DataFrame:
    """Running rejects and files per table and error code as files of all seven tables land."""
    loaders = [_loader(spark, landing, root, t) for t in tb.TICKET_TABLES]
    _run(*[ld_.start() for ld_ in loaders])
    schema = REJECT_SCHEMA

    def build(rejects: DataFrame) -> DataFrame:
        return rejects.groupBy("table_name", "err_code", "file_name").agg(F.count(F.lit(1)).alias("rejects"))

    agg = RunningAggregate(spark, f"{root.rstrip('/')}/*/rejects", schema,
                           ["table_name", "err_code", "file_name"], build,
                           f"{root.rstrip('/')}/reject_counts")
    _run(agg.start())
    return (agg.current().groupBy("table_name", "err_code")
            .agg(F.sum("rejects").cast("bigint").alias("rejects"), F.count(F.lit(1)).alias("files")))


def load_growing_files(spark: SparkSession, landing: str, root: str, complete: bool = True) -> DataFrame:
    """Load the files of all seven tables from whatever pieces of them have landed.

    With ``complete`` no more lines are expected, so every file is held against its budget
    now; otherwise only files that an earlier call completed are in the result. Returns
    table_name, file_name, line_number and record_id (the table's first column).
    """
    loaders = [GrowingFileLoader(spark, f"{landing.rstrip('/')}/{t}", t, f"{root.rstrip('/')}/{t}") for t in tb.TICKET_TABLES]
    _run(*[loader.start_staging() for loader in loaders])
    if complete:
        with ThreadPoolExecutor(max_workers=len(loaders)) as pool:
            list(pool.map(GrowingFileLoader.finish, loaders))
    return union_all([with_table_name(loader.rows().select(
        "file_name", "line_number", F.col(loader.spec.column_names[0]).cast("bigint").alias("record_id")), loader.spec.name)
        for loader in loaders])
