"""Best-fit-decreasing packing of documents into an id matrix for training.

Each task packs the documents it reads, a couple of million tokens at a time, so no
text is shuffled and memory doesn't depend on the size of the table. Documents
longer than a sequence fill whole sequences first; what remains of them is
packed with the rest. The fullest sequence that still has room is found with a
segment tree over the free capacities.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from landfall.llm.tokens import word_tokenizer
from landfall.llm.words import slices

SEQUENCE_TOKENS = 2048
#: Tokens that a task gathers before it packs them.
GATHERED_TOKENS = 2_000_000


class Capacities:
    """Open sequences by free capacity, in a segment tree that counts them."""

    def __init__(self, most: int):
        self._leaves = 1 << most.bit_length()
        self._counts = [0] * (2 * self._leaves)
        self._open: list[list[int]] = [[] for _ in range(most + 1)]

    def _add(self, capacity: int, change: int) -> None:
        node = self._leaves + capacity
        while node:
            self._counts[node] += change
            node >>= 1

    def put(self, sequence: int, capacity: int) -> None:
        """Keep a sequence that has this much room."""
        if capacity:
            self._open[capacity].append(sequence)
            self._add(capacity, 1)

    def take(self, size: int) -> tuple[int, int] | None:
        """The sequence with the least room that is still enough, and its room."""
        node = self._leaves + size
        if not self._counts[node]:
            while node > 1 and (node & 1 or not self._counts[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self._leaves:
                node = 2 * node if self._counts[2 * node] else 2 * node + 1
        capacity = node - self._leaves
        self._add(capacity, -1)
        return self._open[capacity].pop(), capacity


def best_fit(sizes: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, int]:
    """Sequence and offset of each piece (none longer than ``length``), and the number of sequences."""
    capacities, count = Capacities(length), 0
    sequence, offset = np.empty(len(sizes), np.int64), np.empty(len(sizes), np.int64)
    order = np.argsort(-sizes, kind="stable")
    for piece, size in zip(order.tolist(), sizes[order].tolist(), strict=True):
        found = capacities.take(size)
        if found is None:
            found, count = (count, length), count + 1
        sequence[piece], offset[piece] = found[0], length - found[1]
        capacities.put(found[0], found[1] - size)
    return sequence, offset, count


def pack_best_fit(docs: DataFrame, tokenizer: str, end_id: int = 1, pad_id: int = 0) -> DataFrame:
    """Pack doc_id and text into rows of ``SEQUENCE_TOKENS`` ids; other columns are ignored.

    Returns a row per sequence: sequence_id (unique), ids (padded with ``pad_id``),
    positions (restarting at 0 with each segment, 0 in the padding), segment_ends
    (running sum of segment lengths), and for each segment its doc_id and start
    (ids of the document before it), which restore every document. A null or
    empty text has the end id alone; repeated rows are packed as often as they
    occur; an empty table gives no rows.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_tokenizer(tokenizer, end_id)
        made, held, waiting = TaskContext.get().partitionId() << 32, [], 0
        for batch in slices(batches, "text"):
            ids, starts = encoder.encode(batch.column("text"))
            held.append((batch.column("doc_id"), ids, np.diff(starts)))
            waiting += len(ids)
            if waiting >= GATHERED_TOKENS:
                for out in _matrices(held, made, pad_id):
                    made += out.num_rows
                    yield out
                held, waiting = [], 0
        if held:
            yield from _matrices(held, made, pad_id)

    return docs.select("doc_id", docs["text"].cast("string")).mapInArrow(
        pack, f"sequence_id long, ids array<int>, positions array<int>, segment_ends array<int>, "
              f"doc_ids array<{id_type}>, starts array<long>")


def _matrices(held: list, made: int, pad_id: int) -> Iterator[pa.RecordBatch]:
    """Pack the gathered documents, and give the sequences a few hundred at a time."""
    doc_ids = pa.chunked_array([h[0] for h in held]).combine_chunks()
    ids = np.concatenate([h[1] for h in held]).astype(np.int32)
    sizes = np.concatenate([h[2] for h in held])
    pieces = -(-sizes // SEQUENCE_TOKENS)
    doc = np.repeat(np.arange(len(sizes)), pieces)
    start = (np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * SEQUENCE_TOKENS
    length = np.minimum(sizes[doc] - start, SEQUENCE_TOKENS)
    sequence, offset, count = best_fit(length, SEQUENCE_TOKENS)
    order = np.lexsort((offset, sequence))
    doc, start, length, sequence, offset = (x[order] for x in (doc, start, length, sequence, offset))
    source = (np.cumsum(sizes) - sizes)[doc] + start
    for first in range(0, count, 256):
        rows = min(256, count - first)
        a, b = np.searchsorted(sequence, [first, first + rows])
        within = np.arange(length[a:b].sum()) - np.repeat(np.cumsum(length[a:b]) - length[a:b], length[a:b])
        target = np.repeat((sequence[a:b] - first) * SEQUENCE_TOKENS + offset[a:b], length[a:b]) + within
        matrix = np.full(rows * SEQUENCE_TOKENS, pad_id, np.int32)
        positions = np.zeros(rows * SEQUENCE_TOKENS, np.int32)
        matrix[target] = ids[np.repeat(source[a:b], length[a:b]) + within]
        positions[target] = within
        full = np.arange(rows + 1, dtype=np.int32) * SEQUENCE_TOKENS
        segments = np.searchsorted(sequence[a:b], np.arange(first, first + rows + 1)).astype(np.int32)
        lists = [pa.ListArray.from_arrays(pa.array(o), v) for o, v in (
            (full, pa.array(matrix)), (full, pa.array(positions)),
            (segments, pa.array((offset + length)[a:b].astype(np.int32))),
            (segments, doc_ids.take(pa.array(doc[a:b]))), (segments, pa.array(start[a:b])))]
        yield pa.RecordBatch.from_arrays(
            [pa.array(made + first + np.arange(rows)), *lists],
            ["sequence_id", "ids", "positions", "segment_ends", "doc_ids", "starts"])


def packed_matrix(spark: SparkSession, sf_dir: str, tokenizer: str | None = None) -> DataFrame:
    """The documents table as a packed id matrix."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_best_fit(spark.read.parquet(f"{sf_dir}/documents.parquet"), tokenizer)
