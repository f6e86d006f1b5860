"""A manifest that proves every row of a table: Merkle trees labelled with nested intervals.

Rows become leaves, ranked within their group by a distributed sort. Every node
carries the interval of leaf ranks that it covers. A node's parent is found by an
equi-join on the bucket of ranks that its level covers, with the parent's interval
holding the node's; the parent's other intervals are the siblings. Groups' roots are
the leaves of one last tree. Only digests and ranks move between tasks, never texts.
"""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from landfall.operators.dims import lookup
from landfall.session import new_work_dir

#: Neighbours that one node stands for.
RUN = 8


def row_digest(*values: Column) -> Column:
    """SHA-256 of several values, each written as its byte count, ``:`` and text, or ``-`` if null."""
    texts = [value.cast("string") for value in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts]), 256)


def fold(leaf: Column, proof: Column) -> Column:
    """The root that a leaf's digest leads to with the siblings of its proof."""
    return F.aggregate(proof, leaf, lambda own, step: F.sha2(F.concat(step["before"], own, step["after"]), 256))


def prove_rows(rows: DataFrame, leaf: Column, group: Column, order: Sequence[Column]) -> DataFrame:
    """Build a tree per group and one over the groups, and give every row its proof.

    Leaves stand in the given order, nulls first; rows that tie are ordered by digest.
    Groups are ordered by the bytes of their text, null first. Returns a struct ``row``
    of all columns, leaf, subroot (of the group's tree), root, and proof: for each
    level upwards the joined digests of the siblings before and after. Repeated rows
    are leaves of their own; a lone leaf is its tree's root; an empty table gives no rows.
    """
    spark = rows.sparkSession
    folder = new_work_dir(spark, "manifest")
    name = group.cast("string")
    keyed = rows.select(F.struct("*").alias("row"), leaf.alias("digest"), F.struct(*order).alias("key"),
                        F.when(name.isNull(), "").otherwise(F.concat(F.lit("="), name)).alias("tree"))
    leaves = _rank(keyed, f"{folder}/leaves")
    levels = _grow(leaves, f"{folder}/nodes")
    tops = _tops(levels).select(F.lit("").alias("tree"), "digest", F.col("tree").alias("key"))
    tops = _rank(tops.withColumn("row", F.struct("key")), f"{folder}/roots")
    roots = _attach(_grow(tops, f"{folder}/root-nodes")).select(
        F.col("row.key").alias("tree"), F.col("proof").alias("upper"), F.col("top").alias("root"))
    return lookup(_attach(levels), roots, "tree", "inner").select(
        "row", F.col("digest").alias("leaf"), F.col("top").alias("subroot"), "root",
        F.concat("proof", "upper").alias("proof"))


def _rank(keyed: DataFrame, folder: str) -> DataFrame:
    """Label leaves with their rank in their tree, as the interval from ``first`` to ``last``, and the tree's size."""
    spark = keyed.sparkSession
    tasks = max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
    order = ["tree", "key", "digest", "tie"]
    keyed.withColumn("tie", F.monotonically_increasing_id()).repartitionByRange(tasks, *order).sortWithinPartitions(
        *order).select("tree", "digest", "row", F.monotonically_increasing_id().alias("place")).write.parquet(folder)
    placed = spark.read.parquet(folder).withColumn("part", F.shiftright("place", 33))
    parts = placed.groupBy("tree", "part").agg(F.min("place").alias("start"), F.count("*").alias("rows"))
    whole = Window.partitionBy("tree")
    before = whole.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("tree", "part", F.sum("rows").over(whole).alias("size"),
                         (F.coalesce(F.sum("rows").over(before), F.lit(0)) - F.col("start")).alias("shift"))
    first = F.col("place") + F.col("shift")
    return lookup(placed, parts, ["tree", "part"], "inner").select(
        "tree", "size", first.alias("first"), first.alias("last"), "digest", "row")


def _grow(leaves: DataFrame, folder: str) -> list[DataFrame]:
    """The levels of all trees from the leaves up; trees that have come down to one node stop growing."""
    levels, largest, width = [leaves], leaves.agg(F.max("size")).first()[0] or 0, 1
    while width < largest:
        width *= RUN
        runs = levels[-1].where(F.col("last") - F.col("first") + 1 < F.col("size")).groupBy(
            "tree", "size", F.expr(f"first div {width}").alias("bucket")).agg(
            F.array_sort(F.collect_list(F.struct("first", "last", "digest"))).alias("children"))
        runs.select("tree", "size", F.array_min("children.first").alias("first"),
                    F.array_max("children.last").alias("last"),
                    F.sha2(F.array_join("children.digest", ""), 256).alias("digest"), "children",
                    ).write.parquet(f"{folder}/{len(levels)}")
        levels.append(leaves.sparkSession.read.parquet(f"{folder}/{len(levels)}"))
    return levels


def _tops(levels: list[DataFrame]) -> DataFrame:
    """Root of every tree: the node whose interval covers all of its leaves."""
    found = [level.where(F.col("last") - F.col("first") + 1 == F.col("size")).select("tree", "digest") for level in levels]
    out = found[0]
    for level in found[1:]:
        out = out.unionByName(level)
    return out


def _attach(levels: list[DataFrame]) -> DataFrame:
    """The leaves with ``top``, their tree's root, and ``proof``, their siblings from level to level."""
    empty = F.array().cast("array<struct<before:string,after:string>>")
    above = levels[-1].withColumns({"proof": empty, "top": F.col("digest")})
    for level in reversed(range(len(levels) - 1)):
        width = RUN ** (level + 1)
        parents = above.select(
            F.col("tree").alias("own_tree"), F.expr(f"first div {width}").alias("own_bucket"),
            F.col("first").alias("from"), F.col("last").alias("to"), F.col("children").alias("run"),
            F.col("proof").alias("upper"), F.col("top").alias("upper_top"))
        joined = levels[level].join(parents, (F.col("tree") == F.col("own_tree")) & (
            F.expr(f"first div {width}") == F.col("own_bucket")) & F.col("first").between(F.col("from"), F.col("to")), "left")
        siblings = F.struct(_digests(lambda x: x["last"] < F.col("first")).alias("before"),
                            _digests(lambda x: x["first"] > F.col("last")).alias("after"))
        above = joined.withColumns({
            "proof": F.when(F.col("run").isNull(), empty).otherwise(F.concat(F.array(siblings), "upper")),
            "top": F.coalesce("upper_top", "digest")}).drop(
            "own_tree", "own_bucket", "from", "to", "run", "upper", "upper_top")
    return above


def _digests(chosen) -> Column:
    """Joined digests of the chosen intervals of a run."""
    return F.array_join(F.transform(F.filter("run", chosen), lambda x: x["digest"]), "")


def proven_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Prove the documents table per language, and check the proofs against rows of which some were altered.

    Where 3 divides the checksum of doc_id, the altered row has its text's A-Z in lower case.
    """
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    fields = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    altered = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 0
    lowered = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    rows = docs.select("doc_id", "lang", row_digest(*fields, F.col("text")).alias("digest"),
                       F.when(altered, row_digest(*fields, lowered)).alias("altered"))
    proven = prove_rows(rows, F.col("digest"), F.col("lang"), [F.col("doc_id")])
    steps = F.transform("proof", lambda step: F.concat(step["before"], step["after"]))
    folded = fold(F.coalesce("row.altered", "leaf"), F.col("proof"))
    return proven.select("row.doc_id", "leaf", "subroot", "root", F.sha2(F.array_join(steps, ""), 256).alias("proof_sha256"),
                         folded.alias("folded_root")).withColumn("verified", F.col("folded_root") == F.col("root"))
