"""Line deduplication across documents with levelled sorted runs of line hashes.

A run is a table of line hashes, bucketed and sorted by hash, so that a new
batch merge-joins it without moving it. Each batch anti-joins the runs: lines
that no run holds become a run of their own, later sightings are only counted.
Once a level has several runs they are merged into one of the next level.
"""

from __future__ import annotations

import string
import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.session import new_work_dir

LEAST_CHARACTERS = 40
LEAST_DOCUMENTS = 5
#: Parts in which a whole table is added to the runs.
BATCHES = 4
#: Runs of a level that are merged into one.
RUNS_PER_LEVEL = 3

_HASH = ["hash_a", "hash_b"]


class LineRuns:
    """The line hashes seen so far: how many documents hold each line, and the largest doc_id of them."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
        self._name = f"line_runs_{uuid.uuid4().hex[:12]}"
        self._made = 0
        self._levels: list[list[str]] = [[]]
        self._later: list[str] = []

    def add(self, lines: DataFrame) -> None:
        """Add a batch of hash_a, hash_b and doc_id. A document's lines must come in one batch."""
        counted = self._write(lines.groupBy(*_HASH).agg(
            F.count_distinct(F.struct("doc_id")).alias("documents"), F.max("doc_id").alias("last")))
        batch = self._spark.table(counted)
        runs = [self._spark.table(name) for level in self._levels for name in level]
        if not runs:
            self._levels[0].append(counted)
            return
        new = reduce(lambda left, run: left.join(run, _HASH, "left_anti"), runs, batch)
        self._levels[0].append(self._write(new))
        self._later.append(self._write(batch.join(self._spark.table(self._levels[0][-1]), _HASH, "left_anti")))
        self._drop([counted])
        self._compact()

    def _compact(self) -> None:
        for level, runs in enumerate(self._levels):
            if len(runs) >= RUNS_PER_LEVEL:
                if level + 1 == len(self._levels):
                    self._levels.append([])
                self._levels[level + 1].append(self._write(self._union(runs)))
                self._levels[level] = []
                self._drop(runs)

    def totals(self) -> DataFrame:
        """Every line hash with its number of documents and largest doc_id."""
        # Spark takes a union of equally bucketed tables as bucketed too, though equal hashes lie in several of
        # its partitions. Grouping by a struct of the hash makes it shuffle.
        rows = self._union([*(name for level in self._levels for name in level), *self._later])
        return rows.groupBy(F.struct(*_HASH).alias("hash")).agg(
            F.sum("documents").alias("documents"), F.max("last").alias("last")).select("hash.*", "documents", "last")

    def close(self) -> None:
        """Drop the tables of these runs."""
        self._drop([*(name for level in self._levels for name in level), *self._later])

    def _union(self, names: list[str]) -> DataFrame:
        return reduce(DataFrame.unionByName, map(self._spark.table, names))

    def _write(self, rows: DataFrame) -> str:
        self._made += 1
        name = f"{self._name}_{self._made}"
        rows.repartition(self._buckets, *_HASH).write.bucketBy(self._buckets, *_HASH).sortBy(*_HASH).saveAsTable(name)
        return name

    def _drop(self, names: list[str]) -> None:
        for name in names:
            self._spark.sql(f"DROP TABLE {name}")


def line_key(line: Column) -> Column:
    """The line without ASCII white space at its ends, A-Z in lower case."""
    line = F.trim(line, F.lit(" \t\n\v\f\r"))
    return F.when(F.octet_length(line) == F.length(line), F.lower(line)).otherwise(
        F.translate(line, string.ascii_uppercase, string.ascii_lowercase))


def drop_repeated_lines(docs: DataFrame, least_characters: int = LEAST_CHARACTERS,
                        least_documents: int = LEAST_DOCUMENTS) -> DataFrame:
    """Take lines that many documents share out of all but the last document that holds them.

    docs: doc_id, text and any other columns. Lines are compared by ``line_key``;
    those of at least ``least_characters`` found in at least ``least_documents``
    documents stay only in the one with the largest doc_id. Returns a struct ``row``
    of all columns, n_lines, n_dropped and kept_text. A null text counts as one
    empty line; a null doc_id is a document before all others; rows that repeat a
    doc_id are one document; an empty table gives no rows.
    """
    spark = docs.sparkSession
    folder = new_work_dir(spark, "lines")
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = docs.select("doc_id", F.xxhash64(text).alias("text_hash"),
                        F.posexplode(F.split(text, "\n")).alias("place", "line")).select(
        "doc_id", "text_hash", "place", line_key(F.col("line")).alias("line"))
    lines.where(F.length("line") >= least_characters).select(
        "doc_id", "text_hash", "place", F.xxhash64(F.lit(1), "line").alias("hash_a"),
        F.xxhash64(F.lit(2), "line").alias("hash_b"), F.pmod(F.xxhash64("doc_id"), F.lit(BATCHES)).alias("batch"),
    ).write.partitionBy("batch").parquet(f"{folder}/lines")
    schema = "doc_id {}, text_hash long, place int, hash_a long, hash_b long, batch int".format(
        docs.schema["doc_id"].dataType.simpleString())
    lines = spark.read.schema(schema).parquet(f"{folder}/lines")

    runs = LineRuns(spark)
    for batch in range(BATCHES):
        runs.add(lines.where(F.col("batch") == batch))
    runs.totals().where(F.col("documents") >= least_documents).write.parquet(f"{folder}/repeated")
    runs.close()

    repeated = spark.read.parquet(f"{folder}/repeated")
    lines.join(repeated, _HASH).where(~F.col("doc_id").eqNullSafe(F.col("last"))).groupBy("doc_id", "text_hash").agg(
        F.collect_set("place").alias("dropped")).write.parquet(f"{folder}/dropped")
    dropped = spark.read.parquet(f"{folder}/dropped").withColumnsRenamed({"doc_id": "id", "text_hash": "hash"})
    rows = docs.select(F.struct("*").alias("row"), F.xxhash64(text).alias("text_hash"))
    rows = rows.join(dropped, F.col("row.doc_id").eqNullSafe(F.col("id")) & (F.col("text_hash") == F.col("hash")), "left")
    text = F.coalesce("row.text", F.lit(""))
    parts = F.split(text, "\n")
    kept = F.transform(F.array_except(F.sequence(F.lit(0), F.size(parts) - 1), "dropped"), lambda i: F.get(parts, i))
    return rows.select(
        "row", F.size(parts).cast("long").alias("n_lines"),
        F.coalesce(F.size("dropped"), F.lit(0)).cast("long").alias("n_dropped"),
        F.when(F.col("dropped").isNull(), text).otherwise(F.array_join(kept, "\n")).alias("kept_text"))


def without_repeated_lines(docs: DataFrame) -> DataFrame:
    """The documents with their remaining lines as text."""
    kept = drop_repeated_lines(docs)
    return kept.select(*[F.when(F.col("n_dropped") > 0, F.col("kept_text")).otherwise(F.col("row.text")).alias(c)
                         if c == "text" else F.col("row").getField(c).alias(c) for c in docs.columns])


def deduplicated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many lines each document loses, and a checksum of what stays."""
    kept = drop_repeated_lines(spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text"))
    return kept.select("row.doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256"))
