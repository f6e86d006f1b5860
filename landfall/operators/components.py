"""Connected components of an edge list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.session import shared_dir


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every vertex of an undirected edge list with the smallest vertex of
    its component.

    Each round takes the smallest label among a vertex and its neighbours and
    then jumps each label to its own label (pointer jumping), which shortens
    chains quickly; it goes on until no label changes.  Lineage is cut with a reliable checkpoint every round.
    Returns ``(vertex, label)`` for vertices with at least one edge.
    """
    spark = edges.sparkSession
    shared_dir(spark)
    both = edges.select("src", "dst").unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    both = both.checkpoint()
    labels = both.groupBy(F.col("src").alias("vertex")).agg(
        F.least(F.min("dst"), F.first("src")).alias("label")).checkpoint()
    while True:
        neighbour = (both.join(labels.withColumnRenamed("vertex", "dst").withColumnRenamed("label", "nl"), "dst")
                     .groupBy(F.col("src").alias("vertex")).agg(F.min("nl").alias("nl")))
        stepped = labels.join(neighbour, "vertex").select(
            "vertex", F.least("label", "nl").alias("label"))
        jumped = (stepped.alias("a").join(stepped.alias("b"), F.col("a.label") == F.col("b.vertex"), "left")
                  .select(F.col("a.vertex").alias("vertex"),
                          F.least(F.col("a.label"), F.coalesce(F.col("b.label"), F.col("a.label"))).alias("label")))
        jumped = jumped.checkpoint()
        changed = (jumped.join(labels.withColumnRenamed("label", "old"), "vertex")
                   .where(F.col("label") != F.col("old")).limit(1).count())
        labels = jumped
        if changed == 0:
            return labels
