"""Persistent load jobs: landed lines in, appended table rows and logs out.

One call loads every landed file of one table.  Each file is its own load with
its own error budget.  The job

1. parses the lines once and stages the records, accepted and rejected apart;
2. writes the rejects for ``load_errors`` (whether or not their file passes), one
   outcome row per file for ``load_files``, and the accepted records of the files
   within budget for the table, all out of readers' sight;
3. publishes the three, each in one step, and ``load_files`` last.

A file over budget appends nothing.  ``load_files`` is also the ledger of loads: a load id
that it holds is complete, and running it again changes nothing.  A load that was stopped
before that can run again under its id and leaves each row and reject once.
"""

from __future__ import annotations

import datetime as dt
import time
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall import tables as tb
from landfall.operators import catalog as cat
from landfall.operators import load as ld
from landfall.operators.publish import publish_folder, write_batch, write_batches
from landfall.session import new_work_dir

#: Seconds between looks for input that hasn't landed yet.
POLL_SECONDS = 1.0


@dataclass
class LoadSummary:
    table_name: str
    status: str
    files: int
    failed_files: int
    data_lines: int
    rows_appended: int
    rejects: int
    error: str | None = None


def new_load_id() -> int:
    """A load id: microseconds since the epoch."""
    return int(time.time() * 1_000_000)


def load_summary(spark: SparkSession, database: str, table: str, load_id: int,
                 batch: str | None = None) -> LoadSummary | None:
    """What a complete load did; None if it never ran or was stopped on the way."""
    done = spark.table(f"`{database}`.{cat.LOAD_FILES}").where(
        (F.col("table_name") == table) & (F.col("load_batch") == (batch or str(load_id))) & (F.col("query") == load_id))
    return _summary(done, table)


def _summary(files: DataFrame, table: str) -> LoadSummary | None:
    s = files.agg(F.count(F.lit(1)).alias("files"), F.count_if("failed").alias("failed_files"),
                  *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("data_lines", "rows_appended", "rejected")]).first()
    return LoadSummary(table, "loaded", *s) if s.files else None


def run_load(spark: SparkSession, lines: DataFrame, spec: tb.TableSpec, database: str,
             load_id: int | None = None, start_time: dt.datetime | None = None,
             options: tb.LoadOptions | None = None, batch: str | None = None, runs: DataFrame | None = None) -> LoadSummary:
    """Load landed lines into ``database.<table>``; see the module notes.

    Loads of one ``batch`` share a partition of the table (by default each load has its own).
    ``runs`` names the load_id and load_batch of every file_name instead: many loads are then parsed and
    written in one pass, and published batch by batch.
    """
    options = options or spec.options
    load_id = load_id if load_id is not None else new_load_id()
    batch = batch or str(load_id)
    if runs is None and (done := load_summary(spark, database, spec.name, load_id, batch)):
        return done
    start_time = start_time or dt.datetime.now().replace(tzinfo=None)
    table, errors, outcomes = (f"`{database}`.`{name}`" for name in (spec.name, cat.LOAD_ERRORS, cat.LOAD_FILES))

    def of_load(rows: DataFrame) -> DataFrame:
        rows = rows.join(runs, "file_name") if runs is not None else rows.withColumn("load_id", F.lit(load_id).cast("bigint"))
        return rows.withColumn("query", F.col("load_id"))

    def logged_at(rows: DataFrame) -> DataFrame:  # only for the logs: event has a starttime of its own
        return of_load(rows).withColumn("starttime", F.lit(start_time).cast("timestamp_ntz"))

    staged = new_work_dir(spark, f"load-{spec.name}")
    rejected = F.col("err_code").isNotNull()
    parsed = ld.load(lines, spec, options).records.select(
        *spec.column_names, *ld.LINEAGE, "err_code", "colname",
        "err_reason", F.when(rejected, F.col("raw_line")).alias("raw_line"), rejected.alias("rejected"))
    parsed.write.partitionBy("rejected").parquet(f"{staged}/records")
    records = spark.read.schema(parsed.schema).parquet(f"{staged}/records")

    # Files whose lines are all header or blank still get an outcome row.
    ld.file_outcomes(lines, records, options.max_errors).write.parquet(f"{staged}/files")
    files = spark.read.parquet(f"{staged}/files")
    rejects = logged_at(records.where("rejected")).withColumns({"tbl": F.lit(spec.id).cast("int"), "filename": F.col("file_name")})
    rows = of_load(records.where("NOT rejected").join(files.where("failed").select("file_name"), "file_name", "left_anti"))

    logged = {"table_name": spec.name}
    targets = [(errors, logged, rejects, "query"), (table, {}, rows, "load_id"), (outcomes, logged, logged_at(files), "query")]
    if runs is None:
        own = {"load_batch": batch}
        written = [(name, partition | own, write_batch(spark, name, partition | own, content, load_id, id_column))
                   for name, partition, content, id_column in targets]
    else:
        folders = [write_batches(spark, name, partition, content, runs, id_column) for name, partition, content, id_column in targets]
        written = [(name, partition | {"load_batch": one}, found[one]) for one in sorted(folders[-1])
                   for (name, partition, *_), found in zip(targets, folders, strict=True) if one in found]
    for target in written:
        publish_folder(spark, *target)
    return _summary(files, spec.name) or LoadSummary(spec.name, "no input", 0, 0, 0, 0, 0)


def wait_for_input(read: Callable[[], DataFrame], seconds: float) -> DataFrame | None:
    """The input that ``read`` finds once its first line has landed; None if there is none after ``seconds``."""
    deadline = time.monotonic() + seconds
    while True:
        try:
            lines = read()
            if lines.take(1):
                return lines
        except AnalysisException as error:
            # The folder isn't there yet, or no file in it is complete.
            if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
                raise
        if time.monotonic() >= deadline:
            return None
        time.sleep(POLL_SECONDS)


def load_tables(spark: SparkSession, inputs: dict[str, Callable[[], DataFrame]], database: str,
                load_id: int | None = None, start_time: dt.datetime | None = None,
                parallel: bool = True, wait_seconds: float = 0) -> list[LoadSummary]:
    """Load several tables independently; one table's failure does not stop
    the others.  ``inputs`` holds a function per table that reads its landed lines.

    Each table's load starts when its first file has landed; a table that has no input
    after ``wait_seconds`` is reported as ``no input``.  Loads run as concurrent Spark jobs
    from driver threads, so neither large tables nor missing ones hold up the others.
    """
    load_id = load_id if load_id is not None else new_load_id()
    start_time = start_time or dt.datetime.now().replace(tzinfo=None)
    cat.create_tables(spark, database, [tb.spec(t) for t in inputs])

    def one(name: str) -> LoadSummary:
        try:
            lines = wait_for_input(inputs[name], wait_seconds)
            if lines is None:
                return LoadSummary(name, "no input", 0, 0, 0, 0, 0)
            return run_load(spark, lines, tb.spec(name), database, load_id, start_time)
        except Exception as exc:  # reported per table; the other loads go on
            return LoadSummary(name, "failed", 0, 0, 0, 0, 0, str(exc))

    names = list(inputs)
    if parallel and len(names) > 1:
        with ThreadPoolExecutor(max_workers=len(names)) as pool:
            return list(pool.map(one, names))
    return [one(n) for n in names]
