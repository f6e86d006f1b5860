"""Landed text files read straight from a folder, as landed lines.

``spark.read.text`` gives lines but no line numbers, and a large file is read
in several splits.  Each line's number is recovered without moving the data:

* within a split, lines arrive in order, and ``monotonically_increasing_id``
  numbers them consecutively;
* a small table of (file, split start) -> (first id, line count) gives each
  split's first line number by a running sum over the file's earlier splits;
* each line joins its split's row of that table (broadcast after a size check,
  since there is one row per split).

Lines are split on ``\\n`` only, so a carriage return stays at the end of its
line, as the loader expects.  ``landed_at`` is the file's modification time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from landfall.operators.dims import lookup


def raw_text_columns():
    """Columns to select from a text scan before numbering its lines."""
    return [F.col("value").alias("line"),
            F.col("_metadata.file_path").alias("_path"),
            F.col("_metadata.file_block_start").alias("_block"),
            F.col("_metadata.file_modification_time").alias("_mtime")]


def number_lines(raw: DataFrame, base: str) -> DataFrame:
    """Landed lines from a text scan selected with ``raw_text_columns``.

    Works on a batch DataFrame as well as inside a streaming micro-batch.
    """
    raw = raw.select("*", F.monotonically_increasing_id().alias("_id"))
    blocks = raw.groupBy("_path", "_block").agg(F.min("_id").alias("_first"), F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy("_path").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("_start", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    rows = lookup(raw, blocks.select("_path", "_block", "_first", "_start"), ["_path", "_block"], "inner")
    return rows.select(relative_name(base).alias("file_name"),
                       (F.col("_start") + F.col("_id") - F.col("_first") + 1).alias("line_number"),
                       "line",
                       F.col("_mtime").cast("timestamp_ntz").alias("landed_at"))


def relative_name(base: str) -> Column:
    """A scanned file's path relative to ``base``."""
    prefix = F.regexp_replace(F.col("_path"), "^file:(//)?(?=/)", "")
    return F.regexp_replace(prefix, "^" + _quote(_strip_scheme(base.rstrip("/"))) + "/", "")


def read_text_lines(spark: SparkSession, path: str, base: str | None = None,
                    name_filter: str = "*") -> DataFrame:
    """Landed lines (``file_name``, ``line_number``, ``line``, ``landed_at``)
    of every text file under ``path`` whose own name matches ``name_filter``.  ``file_name`` is relative to ``base``
    (default ``path``)."""
    raw = (spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true").option(
        "pathGlobFilter", name_filter).text(path)
           .select(*raw_text_columns()))
    return number_lines(raw, base or path)


def _strip_scheme(path: str) -> str:
    return path.removeprefix("file://").removeprefix("file:")


def _quote(text: str) -> str:
    import re

    return re.escape(text)
