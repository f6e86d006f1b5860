"""Landed line tables.

A landed table holds one row per physical line of each landed file:
``file_name``, ``line_number`` (from 1), ``line`` (without ``\\n``) and
``landed_at``.  The target table is named by the file's folder; in a data
folder the lines of table ``t`` are stored as ``landed_t``.
"""

from __future__ import annotations

import contextlib
import contextvars
import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall import tables as tb
from landfall.operators import load as ld
from landfall.session import table_path


def landed_name(table: str) -> str:
    return f"landed_{table}"


def spread(df: DataFrame) -> DataFrame:
    """Spread input that arrives in fewer splits than the cluster has cores.

    A small landed table can be a single Parquet row group, which Spark reads in
    one task; parsing is CPU-bound, so the lines are dealt round-robin over the
    cores first.  Inputs with enough splits (any large input) are left alone,
    so at scale this adds no shuffle.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def read_landed(spark: SparkSession, base: str, table: str) -> DataFrame:
    """The landed lines of one target table."""
    return spread(spark.read.parquet(table_path(base, landed_name(table))).select(*ld.LINE_COLUMNS))


def load_landed(spark: SparkSession, base: str, table: str,
                options: tb.LoadOptions | None = None) -> ld.LoadResult:
    """Parse and check all landed lines of a table under its load options."""
    return ld.load(read_landed(spark, base, table), tb.spec(table), options)


_PREPARED: contextvars.ContextVar[dict | None] = contextvars.ContextVar("landfall_prepared", default=None)


def loaded(spark: SparkSession, base: str, table: str, with_landed_at: bool = True) -> DataFrame:
    """The rows a load of every landed file of ``table`` appends.

    Accepted records of files within their budget, with ``file_name``,
    ``line_number`` and (by default) ``landed_at`` of each row.
    """
    database = _DATABASE.get()
    if database is not None:
        return from_database(spark, database, table, with_landed_at)
    prepared = _PREPARED.get()
    if prepared is not None and (base, table) in prepared:
        df = prepared[(base, table)]
        return df if with_landed_at else df.drop("landed_at")
    return load_landed(spark, base, table).appended(with_landed_at)


_DATABASE: contextvars.ContextVar[str | None] = contextvars.ContextVar("landfall_database", default=None)


def from_database(spark: SparkSession, database: str, table: str, with_landed_at: bool = True) -> DataFrame:
    """The rows a load job appended to ``database.table``, in the shape
    ``loaded`` returns; ``landed_at`` comes from the load's per-file log."""
    from landfall.operators.catalog import LOAD_FILES
    from landfall.operators.dims import lookup

    rows = spark.table(f"`{database}`.`{table}`").select(*tb.spec(table).column_names, *ld.LINEAGE)
    if not with_landed_at:
        return rows
    files = (spark.table(f"`{database}`.{LOAD_FILES}").where(F.col("table_name") == table)
             .groupBy("file_name").agg(F.max("landed_at").alias("landed_at")))
    return lookup(rows, files, "file_name", "left")


@contextlib.contextmanager
def reading_database(database: str):
    """Within this block, jobs read the tables that load jobs wrote to
    ``database`` instead of loading the landed lines again: load once, then
    run many reports."""
    token = _DATABASE.set(database)
    try:
        yield
    finally:
        _DATABASE.reset(token)


def uses_tables(*tables: str):
    """Decorate a job of ``(spark, base, ...)`` that reads these loaded tables:
    their failed-file checks run concurrently before the job builds its plan,
    and only for the duration of that one call."""
    def wrap(fn):
        @functools.wraps(fn)
        def run(spark: SparkSession, base: str, *args, **kwargs):
            if _PREPARED.get() is not None or _DATABASE.get() is not None:
                return fn(spark, base, *args, **kwargs)
            frames = loaded_many(spark, base, tables)
            token = _PREPARED.set({(base, t): df for t, df in frames.items()})
            try:
                return fn(spark, base, *args, **kwargs)
            finally:
                _PREPARED.reset(token)
        return run
    return wrap


def loaded_many(spark: SparkSession, base: str, tables, with_landed_at: bool = True) -> dict[str, DataFrame]:
    """``loaded`` for several tables; their failed-file checks run as
    concurrent Spark jobs."""
    from concurrent.futures import ThreadPoolExecutor

    tables = list(tables)
    with ThreadPoolExecutor(max_workers=max(1, len(tables))) as pool:
        # Each task runs in a copy of the caller's context, so settings such as
        # ``reading_database`` apply in the worker threads too.
        futures = [pool.submit(contextvars.copy_context().run, loaded, spark, base, t, with_landed_at)
                   for t in tables]
        frames = [f.result() for f in futures]
    return dict(zip(tables, frames))
