"""Even shards of a table by sampled splitters.

Rows are ordered by a hash of their group, so that equal texts lie together. A
sample, weighted by size, gives splitters for many ranges of that order. The
ranges are counted, overfull ones subdivided, and their totals summed up; a row's
place among all bytes then decides its shard. All of it runs as DataFrame
expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from landfall.session import new_work_dir

#: Rows of a range that one task sorts.
RANGE_ROWS = 500_000
SAMPLES_PER_RANGE = 16


def shard_evenly(rows: DataFrame, size: Column, group: Column, shards: int) -> DataFrame:
    """Deal rows into shards 0 to ``shards - 1`` of nearly equal total size.

    Returns all columns in a struct ``row``, then shard (int) and slot (long, the
    place in the shard, without gaps). Rows of an equal ``group`` share a shard
    unless a shard's end falls among them. A null size counts as 0; a null group is
    a group. Repeated rows are rows of their own; an empty table gives no rows.
    """
    spark = rows.sparkSession
    folder = new_work_dir(spark, "sharding")
    rows.select(F.struct("*").alias("row"), F.coalesce(size.cast("long"), F.lit(0)).alias("size"),
                F.struct(F.xxhash64(group).alias("group"), F.monotonically_increasing_id().alias("tie")).alias("key")
                ).write.parquet(f"{folder}/keyed")
    keyed = spark.read.parquet(f"{folder}/keyed")
    count, total = keyed.agg(F.count("*"), F.coalesce(F.sum("size"), F.lit(0))).first()
    ranges = max(4 * shards, -(-count // RANGE_ROWS))

    ranged = keyed.withColumn("range", _search(_splitters(keyed, count, total, ranges), F.col("key")))
    pieces = F.ceil(F.count("*") * ranges / F.lit(2.0 * max(1, count))).cast("int")
    crowded = ranged.groupBy("range").agg(pieces.alias("pieces"))
    ranged = ranged.join(F.broadcast(crowded), "range").withColumn(
        "piece", F.expr("pmod(xxhash64(key.tie), pieces)")).drop("pieces")

    cell = Window.partitionBy("range", "piece")
    earlier = Window.orderBy("range", "piece").rowsBetween(Window.unboundedPreceding, -1)
    cells = ranged.groupBy("range", "piece").agg(F.count("*").alias("rows"), F.sum("size").alias("bytes")).select(
        "range", "piece", F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("rows_before"),
        F.coalesce(F.sum("bytes").over(earlier), F.lit(0)).alias("bytes_before"))
    running = cell.orderBy("key").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    middle = F.col("bytes_before") + F.sum("size").over(running) - F.col("size") / 2
    ranged.join(F.broadcast(cells), ["range", "piece"]).select(
        "row", (F.col("rows_before") + F.row_number().over(cell.orderBy("key"))).alias("place"),
        F.least(F.lit(shards - 1), F.floor(middle * shards / max(1, total))).cast("int").alias("shard"),
    ).write.parquet(f"{folder}/placed")
    placed = spark.read.parquet(f"{folder}/placed")
    firsts = placed.groupBy("shard").agg(F.min("place").alias("first"))
    return placed.join(F.broadcast(firsts), "shard").select(
        "row", "shard", (F.col("place") - F.col("first")).alias("slot"))


def _splitters(keyed: DataFrame, count: int, total: int, ranges: int) -> Column:
    """Least keys of the ranges after the first, as an array; half of the weight is size, half is number."""
    share = (F.col("size") / max(1, total) + F.lit(1 / max(1, count))) / 2 * (ranges * SAMPLES_PER_RANGE)
    sample = keyed.select("key", share.alias("share")).where(F.rand(11) < F.col("share")).select(
        "key", F.greatest("share", F.lit(1.0)).alias("weight"))
    passed = F.sum("weight").over(Window.orderBy("key").rowsBetween(Window.unboundedPreceding, -1))
    least = sample.withColumn("range", F.floor(passed / SAMPLES_PER_RANGE)).where("range > 0").groupBy(
        "range").agg(F.min("key").alias("key")).orderBy("key").collect()
    return F.array(*[F.struct(F.lit(r.key.group).alias("group"), F.lit(r.key.tie).alias("tie")) for r in least]) \
        if least else F.array(F.lit(None).cast("struct<group:bigint,tie:bigint>"))


def _search(splitters: Column, key: Column) -> Column:
    """How many splitters are at most the key: a binary search that steps by falling powers of two."""
    steps = F.array(*[F.lit(1 << i) for i in reversed(range(24))])
    return F.aggregate(steps, F.lit(0), lambda at, step: F.when(
        F.get(splitters, at + step - 1) <= key, at + step).otherwise(at))


def sharded_documents(spark: SparkSession, sf_dir: str, shards: int = 40) -> DataFrame:
    """Deal the documents table into shards by bytes, keeping equal texts together."""
    text = F.coalesce(F.col("text"), F.lit(""))
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select(
        "doc_id", (F.octet_length(text) + 16).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64(text).alias("text_hash"))
    dealt = shard_evenly(docs, F.col("size"), F.col("text_hash"), shards)
    return dealt.select("row.doc_id", "row.size", "row.text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                        F.lit(None).cast("int").alias("grown_shard"))
