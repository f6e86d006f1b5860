"""Reports over the warehouse's history of rejected load records.

``load_error_log`` holds one row per logged error, with blank-padded text
columns and one row per slice; ``table_perm`` is the table catalog, one row per
table per slice.  The report view joins them, trims the padded names and keeps
distinct rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from landfall.operators import catalog as cat
from landfall.plans.common import fresh_database
from landfall.plans.loads import load_all_or_raise
from landfall.session import table_path

LOAD_ERROR_LOG = "load_error_log"
TABLE_PERM = "table_perm"
VIEW_NAME = "loadview"

# The report view: the log without padding and repeats, then the table names of
# the catalog, which lists a table once per slice.
LOAD_ERROR_VIEW_SQL = """
WITH named AS (
    SELECT id, trim(name) AS table_name FROM {perm} GROUP BY ALL
), logged AS (
    SELECT tbl, query, starttime, trim(filename) AS input, line_number, colname, err_code, trim(err_reason) AS reason
    FROM {log}
    GROUP BY ALL
)
SELECT tbl, table_name, query, starttime, input, line_number, colname, err_code, reason
FROM logged JOIN named ON named.id = logged.tbl
"""


def register_error_tables(spark: SparkSession, base: str, database: str) -> tuple[str, str]:
    """Catalog tables over the stored error log and table catalog."""
    log = f"`{database}`.{LOAD_ERROR_LOG}"
    perm = f"`{database}`.{TABLE_PERM}"
    spark.sql(f"CREATE TABLE IF NOT EXISTS {log} USING parquet LOCATION '{table_path(base, LOAD_ERROR_LOG)}'")
    spark.sql(f"CREATE TABLE IF NOT EXISTS {perm} USING parquet LOCATION '{table_path(base, TABLE_PERM)}'")
    return log, perm


def load_error_view(spark: SparkSession, base: str, database: str | None = None) -> DataFrame:
    """Create or replace the ``loadview`` report view and return its rows."""
    database = database or fresh_database(spark, "errors")
    log, perm = register_error_tables(spark, base, database)
    view = f"`{database}`.{VIEW_NAME}"
    cat.create_or_replace_view(spark, view, LOAD_ERROR_VIEW_SQL.format(log=log, perm=perm))
    return spark.table(view)


def own_load_error_view(spark: SparkSession, base: str) -> DataFrame:
    """The same report over the rejects that this library's own loads log, with its own table registry."""
    database = load_all_or_raise(spark, base)
    view = f"`{database}`.{VIEW_NAME}"
    cat.create_or_replace_view(spark, view, LOAD_ERROR_VIEW_SQL.format(
        log=f"`{database}`.{cat.LOAD_ERRORS}", perm=f"`{database}`.{cat.TABLE_REGISTRY}"))
    return spark.table(view).withColumn("tbl", F.col("tbl").cast("bigint"))


def load_error_summary_by_table(spark: SparkSession, base: str) -> DataFrame:
    """View rows, loads, files and last start per table name and error code."""
    return load_error_view(spark, base).groupBy("table_name", "err_code").agg(
        F.count(F.lit(1)).alias("errors"), F.countDistinct("query").alias("loads"),
        F.countDistinct("input").alias("files"), F.max("starttime").alias("last_start"))


def load_error_daily_trend(spark: SparkSession, base: str) -> DataFrame:
    """View rows per table per day with a running total per table."""
    daily = load_error_view(spark, base).groupBy("table_name", F.to_date("starttime").alias("day")).agg(
        F.count(F.lit(1)).alias("errors"))
    w = Window.partitionBy("table_name").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return daily.withColumn("running_errors", F.sum("errors").over(w).cast("bigint"))


def load_error_orphans(spark: SparkSession, base: str) -> DataFrame:
    """Logged errors whose table id is missing from the table catalog."""
    log = spark.read.parquet(table_path(base, LOAD_ERROR_LOG))
    ids = spark.read.parquet(table_path(base, TABLE_PERM)).select(F.col("id").alias("tbl")).distinct()
    return (log.join(ids, "tbl", "left_anti").groupBy("tbl")
            .agg(F.count(F.lit(1)).alias("errors"), F.countDistinct("query").alias("queries"),
                 F.min("starttime").alias("first_start"), F.max("starttime").alias("last_start")))


# Errors and loads per table name and code over the report view.
LOAD_ERROR_SUMMARY_SQL = """
SELECT table_name, err_code, count(*) AS errors, count(DISTINCT query) AS loads,
       count(DISTINCT input) AS files, max(starttime) AS last_start
FROM ({view}) v
GROUP BY table_name, err_code
"""

# Errors per table per day with a running total per table.
LOAD_ERROR_DAILY_TREND_SQL = """
SELECT table_name, day, errors,
       sum(errors) OVER (PARTITION BY table_name ORDER BY day
                         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_errors
FROM (SELECT table_name, CAST(starttime AS DATE) AS day, count(*) AS errors
      FROM ({view}) v GROUP BY table_name, CAST(starttime AS DATE)) d
"""

# Logged errors whose table id is not in the catalog.
LOAD_ERROR_ORPHANS_SQL = """
SELECT tbl, count(*) AS errors, count(DISTINCT query) AS queries,
       min(starttime) AS first_start, max(starttime) AS last_start
FROM load_error_log
WHERE tbl NOT IN (SELECT id FROM table_perm)
GROUP BY tbl
"""


def error_report_sql() -> dict[str, str]:
    """The report statements over tables named ``load_error_log`` and ``table_perm``."""
    view = LOAD_ERROR_VIEW_SQL.format(log=LOAD_ERROR_LOG, perm=TABLE_PERM)
    return {
        "load_error_view": view,
        "load_error_summary_by_table": LOAD_ERROR_SUMMARY_SQL.format(view=view),
        "load_error_daily_trend": LOAD_ERROR_DAILY_TREND_SQL.format(view=view),
        "load_error_orphans": LOAD_ERROR_ORPHANS_SQL,
    }
