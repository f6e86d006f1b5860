"""Mixture-controlled packing of documents into token sequences of one length.

Every source is a queue of tokens, cut into turns of equal length. A turn is due when
its source has to go on to keep its target share, and sequences are filled with the
turns of all sources in the order in which they are due. So every stretch of
sequences has the target mixture to within a turn per source.

The turns are sorted over all tasks, without their tokens. One pass encodes the
texts, a table of totals gives each task its place in every queue, and a second
pass cuts the documents into pieces and puts them where their turns are.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from landfall.llm.tokens import binary_rows, word_tokenizer
from landfall.llm.words import slices
from landfall.session import new_work_dir

SEQUENCE_TOKENS = 2048
TURN_TOKENS = 256
#: Turns of one source that a row stands for before they are spread over the tasks.
SPREAD_TURNS = 4096

ENCODED = "row long, run long, source string, before long, tokens long, ids binary"
PIECES = ("start long, length long, ids binary, doc_tokens long, sequence_id long, offset long, "
          "source string")


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int = 1,
                   mixture: Mapping[str, float] | None = None) -> DataFrame:
    """Pack every document into sequences of ``SEQUENCE_TOKENS`` ids.

    docs: doc_id, text and source; other columns are ignored. A null text has the
    end id alone; a null source is a source of its own. ``mixture`` gives sources
    their weights; by default all have their share of the corpus, so that
    they end together. Repeated rows are packed as often as they occur.

    Returns a row per piece: doc_id, start (ids of its document before it),
    length, ids (little-endian uint32), doc_tokens, sequence_id, offset (place in
    the sequence, without gaps), source. An empty table gives no rows.
    """
    spark = docs.sparkSession
    folder = new_work_dir(spark, "packing")
    id_type = docs.schema["doc_id"].dataType.simpleString()
    docs = docs.select("doc_id", F.col("text").cast("string"), F.col("source").cast("string"))
    encoded = docs.mapInArrow(_encoder(tokenizer, end_id), f"doc_id {id_type}, {ENCODED}")
    encoded.write.option("compression", "zstd").parquet(f"{folder}/encoded")
    encoded = spark.read.parquet(f"{folder}/encoded")

    runs = encoded.groupBy("run", F.xxhash64("source", F.col("source").isNull()).alias("queue")).agg(
        F.first("source").alias("source"), F.sum("tokens").alias("tokens"))
    runs.write.parquet(f"{folder}/runs")
    runs = spark.read.parquet(f"{folder}/runs")
    earlier = Window.partitionBy("queue").orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    runs.select("run", "queue", F.coalesce(F.sum("tokens").over(earlier), F.lit(0)).alias("ahead")).write.parquet(f"{folder}/places")
    begun = encoded.join(spark.read.parquet(f"{folder}/places"), "run").withColumn("begin", F.col("ahead") + F.col("before"))
    turns = begun.select("row", "queue", F.explode(F.expr(
        f"sequence(begin div {TURN_TOKENS}, (begin + tokens - 1) div {TURN_TOKENS})")).alias("turn"))
    placed = turns.join(_place_turns(runs, mixture or {}, f"{folder}/turns"), ["queue", "turn"]).groupBy("row").agg(
        F.sort_array(F.collect_list(F.struct("turn", "place"))).alias("turns"))
    return begun.join(placed, "row").select("doc_id", "source", "begin", "ids", F.col("turns.place").alias("places")).mapInArrow(
        _cut, f"doc_id {id_type}, {PIECES}")


def _encoder(path: str, end_id: int):
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = word_tokenizer(path, end_id)
        task = TaskContext.get().partitionId() << 32
        runs: dict[str | None, list[int]] = {}  # source: number of its run, tokens so far
        row = task
        for batch in slices(batches, "text"):
            ids, starts = tokenizer.encode(batch.column("text"))
            tokens = np.diff(starts)
            own, before = [], []
            for source, n in zip(batch.column("source").to_pylist(), tokens.tolist(), strict=True):
                run = runs.setdefault(source, [task + len(runs), 0])
                own.append(run[0])
                before.append(run[1])
                run[1] += n
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.arange(row, row + len(tokens))), pa.array(own, pa.int64()),
                 batch.column("source"), pa.array(before, pa.int64()), pa.array(tokens),
                 binary_rows(ids, starts)],
                ["doc_id", "row", "run", "source", "before", "tokens", "ids"])
            row += len(tokens)

    return encode


def _place_turns(runs: DataFrame, mixture: Mapping[str, float], folder: str) -> DataFrame:
    """Tokens before each turn of each queue, when all turns follow each other as they are due.

    Turn n of a queue with weight w is due at (n + x) / w. Each queue has its own x from 0
    to 1, or all sources of a single turn would come at once.
    """
    spark = runs.sparkSession
    queues = runs.groupBy("queue").agg(F.first("source").alias("source"), F.sum("tokens").alias("total")).withColumn(
        "turns", F.ceil(F.col("total") / TURN_TOKENS))
    everything = queues.agg(F.sum("turns")).first()[0] or 1
    given = spark.createDataFrame([(k, float(v)) for k, v in mixture.items()], "of string, share double")
    weight = F.greatest(F.coalesce("share", F.col("turns") / everything), F.lit(1e-12))
    turns = queues.join(given, F.col("source").eqNullSafe(F.col("of")) & F.lit(bool(mixture)), "left").select(
        "queue", "total", "turns", weight.alias("weight"), (F.pmod(F.xxhash64("queue"), F.lit(1000)) / 1000).alias("x"),
        F.explode(F.expr(f"sequence(0L, turns - 1, {SPREAD_TURNS}L)")).alias("first")).repartition("queue", "first").select(
        "queue", "total", "weight", "x", F.explode(F.expr(f"sequence(first, least(first + {SPREAD_TURNS}, turns) - 1)")).alias("turn"))
    due = turns.select("queue", "turn", ((F.col("turn") + F.col("x")) / F.col("weight")).alias("due"),
                       F.least(F.lit(TURN_TOKENS), F.col("total") - F.col("turn") * TURN_TOKENS).alias("size"))

    def follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, before = TaskContext.get().partitionId(), 0
        for batch in batches:
            ends = before + np.cumsum(batch.column("size").to_numpy())
            yield pa.RecordBatch.from_arrays(
                [batch.column("queue"), batch.column("turn"), pa.array(np.full(len(ends), part)),
                 pa.array(ends - batch.column("size").to_numpy()), pa.array(ends)], ["queue", "turn", "part", "begin", "end"])
            before = ends[-1] if len(ends) else before

    order = ["due", "queue", "turn"]
    due.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(
        follow, "queue long, turn long, part long, begin long, end long").write.parquet(folder)
    turns = spark.read.parquet(folder)
    parts = turns.groupBy("part").agg(F.max("end").alias("size")).orderBy("part").collect()
    ahead = np.cumsum([0, *(part.size for part in parts)]).tolist()
    ahead = spark.createDataFrame([(part.part, n) for part, n in zip(parts, ahead, strict=False)], "part long, ahead long")
    return turns.join(F.broadcast(ahead), "part").select("queue", "turn", (F.col("ahead") + F.col("begin")).alias("place"))


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut documents where their turns or sequences end."""
    for batch in slices(batches, "ids"):
        ids = batch.column("ids")
        offsets = np.frombuffer(ids.buffers()[1], np.int32)[ids.offset:ids.offset + len(ids) + 1].astype(np.int64)
        values = np.frombuffer(ids.buffers()[2], np.uint32)
        first = offsets[:-1] // 4
        size = np.diff(offsets) // 4
        begin = batch.column("begin").to_numpy()
        turns = (begin + size - 1) // TURN_TOKENS - begin // TURN_TOKENS + 1
        row = np.repeat(np.arange(len(size)), turns)
        turn = begin[row] // TURN_TOKENS + np.arange(len(row)) - np.repeat(np.cumsum(turns) - turns, turns)
        start = np.maximum(turn * TURN_TOKENS - begin[row], 0)
        end = np.minimum((turn + 1) * TURN_TOKENS - begin[row], size[row])
        place = batch.column("places").flatten().to_numpy() + np.maximum(begin[row] - turn * TURN_TOKENS, 0)
        # Turns that follow each other make one piece of a document, which ends with its sequence.
        new = np.ones(len(row), bool)
        new[1:] = (row[1:] != row[:-1]) | (place[1:] != place[:-1] + (end - start)[:-1])
        heads = np.flatnonzero(new)
        row, start, end, place = row[heads], start[heads], end[np.append(heads[1:], len(row)) - 1], place[heads]
        sequence = place // SEQUENCE_TOKENS
        pieces = (place + end - start - 1) // SEQUENCE_TOKENS - sequence + 1
        piece = np.repeat(np.arange(len(row)), pieces)
        sequence = sequence[piece] + np.arange(len(piece)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        row, shift = row[piece], (start - place)[piece]  # from a place to the id of the document there
        start = np.maximum(start[piece], sequence * SEQUENCE_TOKENS + shift)
        end = np.minimum(end[piece], (sequence + 1) * SEQUENCE_TOKENS + shift)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id").take(pa.array(row)), pa.array(start), pa.array(end - start),
             binary_rows(values, first[row] + start, first[row] + end), pa.array(size[row]),
             pa.array(sequence), pa.array(start - shift - sequence * SEQUENCE_TOKENS), batch.column("source").take(pa.array(row))],
            ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset", "source"])


def packed_pieces(spark: SparkSession, sf_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Pack the documents table and describe every piece by place, length and checksum."""
    pieces = pack_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"), tokenizer or default_tokenizer())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset", "source")


def default_tokenizer() -> str:
    """The word tokenizer in the folder that TOKENIZER_DIR names."""
    import os

    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
