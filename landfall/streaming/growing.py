"""Load files that land in pieces, each once it is complete and under one exact budget.

Three steps, each repeatable and each with its progress in a checkpoint or a log:

1. a **staging stream** parses whatever lines have landed and stages them by micro-batch,
   with a count of records and rejects per file;
2. a **completion stream** keeps one timer per file in the state store, which each new
   piece sets back; a file that stays quiet for long enough is complete. Only file names
   are kept in state, so a file may be of any size;
3. complete files are **published**: their counts over all pieces are held against the
   budget, and the rows of those that pass go to the table. The log of files is written
   last, and readers take only rows that it vouches for.

Lines that land after their file was complete are loaded as a further file of that name.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from landfall import tables as tb
from landfall.operators import load as ld
from landfall.operators.dims import stored
from landfall.streaming.arrival import LINE_SCHEMA, REJECT_COLUMNS, make_folder, write_once

COUNT_SCHEMA = "file_name string, batch bigint, data_lines bigint, rejected bigint"
FILE_SCHEMA = ("file_name string, first_batch bigint, last_batch bigint, data_lines bigint, rejected bigint, "
               "failed boolean, publication string")


class GrowingFileLoader:
    """Loads one table from a landing folder whose files may still be growing."""

    def __init__(self, spark: SparkSession, landing: str, table: str, root: str,
                 options: tb.LoadOptions | None = None, quiet_seconds: float = 600):
        self.spark = spark
        self.landing = landing
        self.spec = tb.spec(table)
        self.options = options or self.spec.options
        self.root = root.rstrip("/")
        self.quiet_ms = int(quiet_seconds * 1000)
        for folder in (landing, *(f"{self.root}/{name}" for name in ("records", "counts", "rows", "files"))):
            make_folder(spark, folder)
        self._record_schema = self._parse(spark.createDataFrame([], LINE_SCHEMA)).schema

    # 1. Staging

    def start_staging(self, **trigger) -> StreamingQuery:
        """Parse and stage landed lines; by default all that are there, then stop."""
        lines = self.spark.readStream.schema(LINE_SCHEMA).parquet(self.landing)
        return lines.writeStream.foreachBatch(self._stage).option(
            "checkpointLocation", f"{self.root}/_checkpoints/staging").trigger(**trigger or {"availableNow": True}).start()

    def _stage(self, lines: DataFrame, batch_id: int) -> None:
        folder = f"{self.root}/records/batch={batch_id}"
        write_once(self._parse(lines), folder)
        counts = self.spark.read.schema(self._record_schema).parquet(folder).groupBy("file_name").agg(
            F.count(F.lit(1)).alias("data_lines"), F.count("err_code").alias("rejected"))
        write_once(counts.select("file_name", F.lit(batch_id).cast("bigint").alias("batch"), "data_lines", "rejected"),
                   f"{self.root}/counts/{batch_id}")

    def _parse(self, lines: DataFrame) -> DataFrame:
        rejected = F.col("err_code").isNotNull()
        return ld.load(lines, self.spec, self.options).records.select(
            *self.spec.column_names, *ld.LINEAGE, "err_code", "colname", "err_reason",
            F.when(rejected, F.col("raw_line")).alias("raw_line"))

    # 2. Completion

    def start_completion(self, **trigger) -> StreamingQuery:
        """Publish files as soon as no piece of them has landed for the quiet time."""
        counts = self.spark.readStream.schema(COUNT_SCHEMA).option("recursiveFileLookup", "true").parquet(f"{self.root}/counts")
        quiet = counts.groupBy("file_name").applyInPandasWithState(
            _quiet_files(self.quiet_ms), "file_name string", "waiting boolean", "append",
            GroupStateTimeout.ProcessingTimeTimeout)
        return quiet.writeStream.foreachBatch(lambda files, _: self.publish(files)).option(
            "checkpointLocation", f"{self.root}/_checkpoints/completion").trigger(
            **trigger or {"processingTime": "10 seconds"}).start()

    def finish(self) -> None:
        """Publish every staged file: no more lines will land."""
        self.publish(self._counts().select("file_name"))

    # 3. Publishing

    def publish(self, files: DataFrame) -> None:
        """Load the staged lines of complete files, except those that are loaded already."""
        loaded = self.files().groupBy("file_name").agg(F.max("last_batch").alias("loaded"))
        pieces = self._counts().join(files.select("file_name").distinct(), "file_name").join(loaded, "file_name", "left").where(
            F.col("batch") > F.coalesce("loaded", F.lit(-1)))
        # Stored first, so that a file's outcome and its rows rest on the same pieces.
        outcomes = stored(pieces.groupBy("file_name").agg(
            F.min("batch").alias("first_batch"), F.max("batch").alias("last_batch"), F.sum("data_lines").alias("data_lines"),
            F.sum("rejected").alias("rejected"), (F.sum("rejected") > self.options.max_errors).alias("failed")))
        first, last = outcomes.agg(F.min("first_batch"), F.max("last_batch")).first()
        if first is None:
            return
        publication = uuid.uuid4().hex
        passed = outcomes.where("NOT failed").select("file_name", "first_batch", "last_batch")
        staged = self._records().where(F.col("batch").between(first, last) & F.col("err_code").isNull())
        staged.join(passed, "file_name").where(F.col("batch").between(F.col("first_batch"), F.col("last_batch"))).select(
            *self.spec.column_names, *ld.LINEAGE).write.parquet(f"{self.root}/rows/publication={publication}")
        # A single file, so the log takes in all of these outcomes or none.
        outcomes.select("*", F.lit(publication).alias("publication")).coalesce(1).write.parquet(f"{self.root}/files/{publication}")

    # Results

    def _counts(self) -> DataFrame:
        return self.spark.read.schema(COUNT_SCHEMA).option("recursiveFileLookup", "true").parquet(f"{self.root}/counts")

    def _records(self) -> DataFrame:
        return self.spark.read.schema(self._record_schema.add("batch", T.LongType())).parquet(f"{self.root}/records")

    def files(self) -> DataFrame:
        """Outcome of every complete file."""
        return self.spark.read.schema(FILE_SCHEMA).option("recursiveFileLookup", "true").parquet(f"{self.root}/files")

    def rows(self) -> DataFrame:
        """The table: accepted records of complete files within budget, with file_name and line_number."""
        schema = self.spec.schema.add("file_name", T.StringType()).add("line_number", T.LongType()).add(
            "publication", T.StringType())
        rows = self.spark.read.schema(schema).parquet(f"{self.root}/rows")
        return rows.join(self.files().select("publication").distinct(), "publication", "left_semi").drop("publication")

    def rejects(self) -> DataFrame:
        """Every reject once, those of failed and of still growing files included."""
        batches = self._counts().select("batch").distinct()
        return self._records().where("err_code IS NOT NULL").join(batches, "batch", "left_semi").select(
            F.lit(self.spec.name).alias("table_name"), *REJECT_COLUMNS[1:])


def _quiet_files(quiet_ms: int):
    """A timer per file that each piece sets back; it names the file once it runs out."""

    def watch(key: tuple, pieces: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        if state.hasTimedOut:
            state.remove()
            yield pd.DataFrame({"file_name": [key[0]]})
        else:
            state.update((True,))
            state.setTimeoutDuration(quiet_ms)

    return watch
