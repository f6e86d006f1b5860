"""Records of delimited text files whose quoted fields may hold line breaks.

A record ends at the first line feed outside quotes, and whether a line feed is outside
depends on all quotes before it. Files are read in splits all the same:

* one pass notes, per split, its lines, whether it turns the state of the quotes around,
  and where its last record begins in either case;
* a running sum over that small table tells each split the state it begins in, its first
  line number and where a record that is still open began;
* the second pass joins lines into records side by side. Only records that cross the
  border of a split or an Arrow batch are put together by a shuffle.

A quote that is never closed makes the rest of its file one record, which the loader rejects.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from landfall.operators.dims import lookup, stored
from landfall.sources.text import raw_text_columns, relative_name

_SPLIT = ["_path", "_block"]


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[bool, pa.RecordBatch, np.ndarray]]:
    """Batches cut where a file's split begins: whether it begins there, the lines, and the quotes up to each line."""
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        path, block = (batch.column(c) for c in _SPLIT)
        change = pc.or_(pc.not_equal(path[1:], path[:-1]), pc.not_equal(block[1:], block[:-1])).to_numpy(zero_copy_only=False)
        edges = [0, *(np.flatnonzero(change) + 1).tolist(), batch.num_rows]
        for a, b in zip(edges[:-1], edges[1:], strict=True):
            own = (path[a].as_py(), block[a].as_py())
            run = batch.slice(a, b - a)
            yield own != last, run, np.cumsum(pc.count_substring(run.column("line"), '"').to_numpy(zero_copy_only=False))
            last = own


def _survey(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per split: lines, whether quotes are odd, and the last line that begins a record if it begins closed or open."""
    rows: list[list] = []
    for begins, run, quotes in _runs(batches):
        if begins:
            rows.append([run.column("_path")[0].as_py(), run.column("_block")[0].as_py(), 0, 0, None, None])
        own = rows[-1]
        before = (own[3] + np.concatenate([[0], quotes[:-1]])) % 2
        for state in (0, 1):
            begun = np.flatnonzero(before == state)
            if len(begun):
                own[4 + state] = own[2] + int(begun[-1]) + 1
        own[2] += run.num_rows
        own[3] = int(own[3] + quotes[-1]) % 2
    yield pa.RecordBatch.from_arrays(
        [pa.array([r[i] for r in rows], pa.string() if i == 0 else pa.int64()) for i in range(6)],
        [*_SPLIT, "lines", "odd", "last_closed", "last_open"])


def _join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join lines into records, or into pieces of those that go on beyond a batch or split."""
    line = state = begun = 0
    for begins, run, quotes in _runs(batches):
        if begins:
            line, state, begun = (run.column(c)[0].as_py() for c in ("_start", "_open", "_begun"))
        after = (state + quotes) % 2
        before = np.concatenate([[state], after[:-1]])
        starts = np.flatnonzero(before == 0)
        cuts = starts if len(starts) and starts[0] == 0 else np.concatenate([[0], starts])
        ends = np.append(cuts[1:], run.num_rows)
        offsets = pa.array(np.append(cuts, run.num_rows), pa.int32())
        joined = pc.binary_join(pa.ListArray.from_arrays(offsets, run.column("line")), "\n")
        first = line + cuts + 1
        record = np.where(before[cuts] == 0, first, begun)
        yield pa.RecordBatch.from_arrays([
            run.column("_path").take(pa.array(cuts)), run.column("_mtime").take(pa.array(cuts)), pa.array(record),
            pa.array(first), pa.array((before[cuts] == 0) & (after[ends - 1] == 0)), joined],
            ["_path", "_mtime", "line_number", "piece", "whole", "line"])
        line, state, begun = line + run.num_rows, int(after[-1]), int(record[-1])


def read_quoted_records(spark: SparkSession, path: str) -> DataFrame:
    """Records of every text file under ``path`` in the shape of landed lines.

    ``line`` holds the whole record, with the line feeds inside its quotes, and
    ``line_number`` is the physical line on which it begins.
    """
    raw = spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true").text(path).select(*raw_text_columns())
    splits = raw.select(*_SPLIT, "line").mapInArrow(
        _survey, "_path string, _block bigint, lines bigint, odd bigint, last_closed bigint, last_open bigint")
    earlier = Window.partitionBy("_path").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.select("*", F.coalesce(F.sum("lines").over(earlier), F.lit(0)).alias("_start"),
                           (F.coalesce(F.sum("odd").over(earlier), F.lit(0)) % 2).alias("_open"))
    begins = F.col("_start") + F.when(F.col("_open") == 0, F.col("last_closed")).otherwise(F.col("last_open"))
    splits = splits.withColumn("begins", begins).select(
        *_SPLIT, "_start", "_open", F.coalesce(F.last("begins", ignorenulls=True).over(earlier), F.lit(0)).alias("_begun"))

    # If the table of splits is too large to broadcast, lines are shuffled by split, so their order is restored.
    lines = lookup(raw.withColumn("_id", F.monotonically_increasing_id()), splits, _SPLIT, "inner").sortWithinPartitions(
        *_SPLIT, "_id")
    pieces = stored(lines.drop("_id").mapInArrow(
        _join, "_path string, _mtime timestamp, line_number bigint, piece bigint, whole boolean, line string"))
    crossing = pieces.where("NOT whole").groupBy("_path", "_mtime", "line_number").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("piece", "line"))), lambda x: x["line"]), "\n").alias("line"))
    return pieces.where("whole").select(crossing.columns).unionByName(crossing).select(
        relative_name(path).alias("file_name"), "line_number", "line", F.col("_mtime").cast("timestamp_ntz").alias("landed_at"))
