"""Load files as they land, and keep running results over what was loaded.

Landed files arrive in a landing folder as Parquet files of their physical
lines (``file_name``, ``line_number``, ``line``, ``landed_at``); all lines of a
landed file arrive together, in one Parquet file if batches are limited in files.  Two kinds of Structured Streaming queries run over it:

* a **load stream** reads new files in arrival (modification-time) order and,
  per micro-batch, loads each new file under its table's rules with its own
  error budget (``foreachBatch``).  A file is never split across micro-batches,
  so per-file budgets are exact.  Accepted rows go to ``<root>/rows`` and
  rejects to ``<root>/rejects``, one folder per batch id.  A replayed batch
  finds its folder already committed and writes nothing, so no row lands twice.
* **running aggregates** read the load stream's output as a file stream and
  keep grouped state in Spark's state store (``outputMode("update")``); each
  micro-batch appends the groups it changed to a change log, and the current
  result is the latest change per group.

Progress lives in checkpoints, so a stopped stream resumes without loading or
counting a file twice and without skipping one.  No watermark is set: late
files count fully.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from landfall import tables as tb
from landfall.operators import load as ld
from landfall.operators.latest import latest_by_key

LINE_SCHEMA = "file_name string, line_number bigint, line string, landed_at timestamp_ntz"
REJECT_COLUMNS = ["table_name", "file_name", "line_number", "err_code", "colname", "err_reason", "raw_line"]
REJECT_SCHEMA = ("table_name string, file_name string, line_number bigint, err_code int, "
                 "colname string, err_reason string, raw_line string")


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf), p


def committed(spark: SparkSession, folder: str) -> bool:
    """True when a Spark write job has committed ``folder`` (``_SUCCESS`` exists)."""
    fs, p = _fs_path(spark, f"{folder}/_SUCCESS")
    return fs.exists(p)


def exists(spark: SparkSession, folder: str) -> bool:
    fs, p = _fs_path(spark, folder)
    return fs.exists(p)


def make_folder(spark: SparkSession, folder: str) -> None:
    fs, p = _fs_path(spark, folder)
    fs.mkdirs(p)


def read_or_empty(spark: SparkSession, folder: str, schema: T.StructType | str) -> DataFrame:
    """The Parquet files under ``folder``, or no rows when nothing was written yet."""
    if not exists(spark, folder):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(folder)


def write_once(df: DataFrame, folder: str) -> None:
    """Write ``df`` to ``folder`` unless an earlier attempt already committed it."""
    if not committed(df.sparkSession, folder):
        df.write.mode("overwrite").parquet(folder)


class ArrivalLoader:
    """Load stream of one target table from a landing folder into ``root``."""

    def __init__(self, spark: SparkSession, landing: str, table: str, root: str,
                 options: tb.LoadOptions | None = None, max_files_per_trigger: int | None = None,
                 file_format: str = "parquet"):
        """``file_format`` is ``parquet`` (files of landed lines) or ``text``
        (the landed text files themselves; lines are numbered per batch)."""
        self.spark = spark
        self.file_format = file_format
        self.landing = landing
        self.spec = tb.spec(table)
        self.options = options or self.spec.options
        self.root = root.rstrip("/")
        self.max_files_per_trigger = max_files_per_trigger

    @property
    def rows_dir(self) -> str:
        return f"{self.root}/rows"

    @property
    def rejects_dir(self) -> str:
        return f"{self.root}/rejects"

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/_checkpoints/load"

    def _load_batch(self, batch: DataFrame, batch_id: int) -> None:
        if self.file_format == "text":
            from landfall.sources.text import number_lines

            batch = number_lines(batch, self.landing)
        result = ld.load(batch, self.spec, self.options)
        write_once(result.rejects.select(F.lit(self.spec.name).alias("table_name"), *REJECT_COLUMNS[1:]),
                   f"{self.rejects_dir}/batch_id={batch_id}")
        write_once(result.appended().select(*self.spec.column_names, *ld.LINEAGE, "landed_at"),
                   f"{self.rows_dir}/batch_id={batch_id}")

    def start(self, available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
        """Start the load stream; with ``available_now`` it stops once every
        file present has been loaded."""
        # Output folders exist from the start, so streams reading them can
        # start before the first file lands.
        make_folder(self.spark, self.rows_dir)
        make_folder(self.spark, self.rejects_dir)
        if self.file_format == "text":
            from landfall.sources.text import raw_text_columns

            reader = self.spark.readStream.option("lineSep", "\n").option("recursiveFileLookup", "true")
        else:
            reader = self.spark.readStream.schema(LINE_SCHEMA)
        if self.max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", self.max_files_per_trigger)
        source = (reader.text(self.landing).select(*raw_text_columns()) if self.file_format == "text"
                  else reader.parquet(self.landing))
        writer = (source.writeStream
                  .foreachBatch(self._load_batch)
                  .option("checkpointLocation", self.checkpoint))
        if available_now:
            writer = writer.trigger(availableNow=True)
        elif processing_time:
            writer = writer.trigger(processingTime=processing_time)
        return writer.start()

    def rows(self) -> DataFrame:
        """Every row appended so far, with ``file_name``, ``line_number`` and ``landed_at``."""
        return read_or_empty(self.spark, self.rows_dir, self.rows_schema)

    @property
    def rows_schema(self) -> T.StructType:
        return (self.spec.schema.add("file_name", T.StringType()).add("line_number", T.LongType())
                .add("landed_at", T.TimestampNTZType()))

    def rejects(self) -> DataFrame:
        return read_or_empty(self.spark, self.rejects_dir, T.StructType.fromDDL(REJECT_SCHEMA))


class RunningAggregate:
    """Grouped running totals over a folder that a load stream fills.

    ``build`` turns the stream of loaded rows into a grouped aggregate; the
    groups changed by each micro-batch are appended to ``<root>/changes`` and
    :meth:`current` returns the latest value of every group.
    """

    def __init__(self, spark: SparkSession, source_dir: str, source_schema, keys: list[str], build,
                 root: str):
        self.spark = spark
        self.source_dir = source_dir
        self.source_schema = source_schema
        self.keys = keys
        self.build = build
        self.root = root.rstrip("/")

    @property
    def changes_dir(self) -> str:
        return f"{self.root}/changes"

    def _write_changes(self, batch: DataFrame, batch_id: int) -> None:
        write_once(batch.withColumn("_batch", F.lit(batch_id).cast("bigint")),
                   f"{self.changes_dir}/batch_id={batch_id}")

    def _stream(self) -> DataFrame:
        return (self.spark.readStream.schema(self.source_schema)
                .option("recursiveFileLookup", "true").parquet(self.source_dir))

    def start(self, available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
        writer = (self.build(self._stream()).writeStream.outputMode("update")
                  .foreachBatch(self._write_changes)
                  .option("checkpointLocation", f"{self.root}/_checkpoints/aggregate"))
        if available_now:
            writer = writer.trigger(availableNow=True)
        elif processing_time:
            writer = writer.trigger(processingTime=processing_time)
        return writer.start()

    def current(self) -> DataFrame:
        """The latest emitted value of every group."""
        schema = self.build(self._stream()).schema.add("_batch", T.LongType())
        changes = read_or_empty(self.spark, self.changes_dir, schema)
        values = [c for c in changes.columns if c not in self.keys and c != "_batch"]
        return latest_by_key(changes, self.keys, values, ["_batch"])
