"""Bulk-load jobs over the landed line tables and their reject reports."""

from __future__ import annotations

import functools
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall import tables as tb
from landfall.operators import catalog as cat
from landfall.operators import jobs
from landfall.operators import load as ld
from landfall.operators.publish import publish_folder, write_batch
from landfall.plans.common import TABLE_ORDER, fresh_database, union_all, with_table_name
from landfall.sources.landed import load_landed, read_landed


def load_table(spark: SparkSession, base: str, table: str, database: str | None = None) -> DataFrame:
    """Create ``table`` if absent, load all of its landed files into it and
    return the table with each row's ``file_name`` and ``line_number``."""
    database = database or fresh_database(spark, "load")
    spec = tb.spec(table)
    cat.create_tables(spark, database, [spec])
    jobs.run_load(spark, read_landed(spark, base, table), spec, database)
    return spark.table(f"`{database}`.`{table}`").select(*spec.column_names, *ld.LINEAGE)


def load_users(spark: SparkSession, base: str) -> DataFrame:
    return load_table(spark, base, "users")


def load_venue(spark: SparkSession, base: str) -> DataFrame:
    return load_table(spark, base, "venue")


def load_category(spark: SparkSession, base: str) -> DataFrame:
    return load_table(spark, base, "category")


def load_date(spark: SparkSession, base: str) -> DataFrame:
    return load_table(spark, base, "date")


def load_event(spark: SparkSession, base: str) -> DataFrame:
    return load_table(spark, base, "event")


def load_listing(spark: SparkSession, base: str) -> DataFrame:
    return load_table(spark, base, "listing")


def load_sales(spark: SparkSession, base: str) -> DataFrame:
    return load_table(spark, base, "sales")


def load_all(spark: SparkSession, base: str, database: str | None = None,
             wait_seconds: float = 0) -> tuple[str, list[jobs.LoadSummary]]:
    """Load every landed file of the seven tables into a database, each table once it has input."""
    database = database or fresh_database(spark, "load")
    inputs = {t: functools.partial(read_landed, spark, base, t) for t in TABLE_ORDER}
    return database, jobs.load_tables(spark, inputs, database, wait_seconds=wait_seconds)


def load_all_or_raise(spark: SparkSession, base: str, database: str | None = None) -> str:
    """``load_all`` for jobs that need every table: once all loads have ended, a failed one raises."""
    database, summaries = load_all(spark, base, database)
    failed = [s for s in summaries if s.status == "failed"]
    if failed:
        raise RuntimeError("loads failed: " + "; ".join(f"{s.table_name}: {s.error}" for s in failed))
    return database


def load_ticket_tables(spark: SparkSession, base: str, wait_seconds: float = 30) -> DataFrame:
    """Per table: files, failed files, data lines, rows appended and rejects.

    A table without input is waited for, while the others load; all are 0 if none lands in time.
    A table whose load failed as a whole has NULL in all of them; its cause is logged as an error.
    """
    _, summaries = load_all(spark, base, wait_seconds=wait_seconds)
    for s in summaries:
        if s.status == "failed":
            logging.getLogger(__name__).error("the load of %s failed: %s", s.table_name, s.error)
    rows = [(s.table_name, *((None,) * 5 if s.status == "failed" else (
        s.files, s.failed_files, s.data_lines, s.rows_appended, s.rejects))) for s in summaries]
    return spark.createDataFrame(
        rows, "table_name string, files bigint, failed_files bigint, data_lines bigint, "
              "rows_appended bigint, rejects bigint")


def load_reject_log(spark: SparkSession, base: str) -> DataFrame:
    """Every record the seven loads reject, as the persistent reject log keeps them."""
    database = load_all_or_raise(spark, base)
    return spark.table(f"`{database}`.{cat.LOAD_ERRORS}").select(
        "table_name", F.col("filename").alias("file_name"), "line_number", "err_code",
        "colname", "err_reason", "raw_line")


def rejects(spark: SparkSession, base: str) -> DataFrame:
    """All rejected records of the seven tables (lazy; nothing is written)."""
    return union_all([
        with_table_name(load_landed(spark, base, t).rejects.select(
            "file_name", "line_number", "err_code", "colname", "err_reason", "raw_line"), t)
        for t in TABLE_ORDER])


def reject_summary_by_code(spark: SparkSession, base: str) -> DataFrame:
    """Rejects and files per table, error code and column."""
    return (rejects(spark, base).groupBy("table_name", "err_code", "colname")
            .agg(F.count(F.lit(1)).alias("rejects"),
                 F.countDistinct("file_name").alias("files")))


def file_outcomes(spark: SparkSession, base: str, table: str) -> DataFrame:
    """Per landed file of one table: data lines, accepted, rejected, budget,
    outcome and rows appended.  Files holding no data line report zeros."""
    lines = read_landed(spark, base, table)
    result = load_landed(spark, base, table)
    stats = result.file_stats().drop("landed_at")
    files = lines.select("file_name").distinct()
    budget = result.options.max_errors
    return (files.join(stats, "file_name", "left")
            .select(F.lit(table).alias("table_name"), "file_name",
                    F.coalesce("data_lines", F.lit(0)).alias("data_lines"),
                    F.coalesce("accepted", F.lit(0)).alias("accepted"),
                    F.coalesce("rejected", F.lit(0)).alias("rejected"),
                    F.lit(budget).cast("int").alias("budget"),
                    F.coalesce("failed", F.lit(False)).alias("failed"))
            .withColumn("rows_appended",
                        F.when(F.col("failed"), F.lit(0)).otherwise(F.col("accepted")).cast("bigint")))


def reject_summary_by_file(spark: SparkSession, base: str) -> DataFrame:
    """Accepted and rejected records per landed file and the budget outcome."""
    return union_all([file_outcomes(spark, base, t) for t in TABLE_ORDER])


def reload_refused_files(spark: SparkSession, base: str, database: str | None = None) -> DataFrame:
    """Append the good records of files that were refused for too many rejects.

    Without a ``database`` the seven tables are first loaded into a new one. Files already
    recovered are skipped, so a second run on the same database appends nothing. Returns table_name,
    file_name, line_number and record_id (the table's first column) of every recovered record.
    """
    database = database or load_all_or_raise(spark, base)
    recovered = []
    for table in TABLE_ORDER:
        spec, name = tb.spec(table), f"`{database}`.`{table}`"
        refused = spark.table(f"`{database}`.{cat.LOAD_FILES}").where(
            (F.col("table_name") == table) & F.col("failed")).select("file_name").distinct()
        missing = refused.join(spark.table(name).select("file_name"), "file_name", "left_anti")
        lines = read_landed(spark, base, table).join(missing, "file_name", "left_semi")
        load_id, batch = jobs.new_load_id(), {"load_batch": "recovered"}
        rows = ld.load(lines, spec).accepted.withColumn("load_id", F.lit(load_id))
        publish_folder(spark, name, batch, write_batch(spark, name, batch, rows, load_id, "load_id"))
        recovered.append(with_table_name(spark.table(name).join(refused, "file_name", "left_semi").select(
            "file_name", "line_number", F.col(spec.column_names[0]).cast("bigint").alias("record_id")), table))
    return union_all(recovered)


def load_text_folder(spark: SparkSession, folder: str, table: str, database: str | None = None) -> DataFrame:
    """Create ``table`` if absent and load every text file under ``folder``
    into it (files read directly, line numbers recovered per file)."""
    from landfall.sources.text import read_text_lines

    database = database or fresh_database(spark, "load")
    spec = tb.spec(table)
    cat.create_tables(spark, database, [spec])
    jobs.run_load(spark, read_text_lines(spark, folder), spec, database)
    return spark.table(f"`{database}`.`{table}`").select(*spec.column_names, *ld.LINEAGE)


def load_quoted_line_breaks(spark: SparkSession, folder: str, spec: tb.TableSpec = tb.DOCUMENTS) -> DataFrame:
    """Load text files whose quoted fields may hold line breaks, each file under its own budget.

    Files of any size are read in parallel. Returns the table's columns with each record's
    ``file_name`` and ``line_number``, the physical line on which it begins.
    """
    from landfall.sources.quoted import read_quoted_records

    return ld.load(read_quoted_records(spark, folder), spec).appended(with_landed_at=False)
