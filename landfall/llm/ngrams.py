"""Corpus-wide n-gram counts, brought to the texts that need them.

Texts are gathered into blocks of a few megabytes. A block sends the distinct
n-grams it holds, with its own counts, to shards that split all n-gram hashes by
range. A shard adds up what all blocks have sent, and answers each block with the
totals of just the n-grams it asked about, in the order it sent them. No task
holds the counts of the whole corpus, and a frequent n-gram is one entry per block.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.llm.words import find_words, mix, slices

BLOCK_BYTES = 8 << 20
#: Text whose n-grams make one shard.
SHARD_BYTES = 16 << 20

#: For the texts of a block and their training marks: per n-gram order, the hash of each place and its training mark.
Grams = Callable[[pa.RecordBatch], list[tuple[np.ndarray, np.ndarray]]]

#: For a word: different words before it, how often it stands before a word, and different words seen once, twice and more after it.
NEIGHBOURS = ("before", "followed", "after_1", "after_2", "after_3")
#: The token that closes each text; it also stands before the first word.
END = np.uint64(0x14057B7EF767814F)

_REQUESTS = "block long, gram_order int, shard long, hashes binary, counts binary"
_ANSWERS = ("block long, gram_order int, shard long, totals binary, leads binary, led long, types long, tokens long, "
            "rare array<long>")


def read_tokens(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, word and word before of every token; each text closes with an end token."""
    words = find_words(batch.column("text"))
    counts = np.bincount(words.row, minlength=batch.num_rows)
    row = np.repeat(np.arange(batch.num_rows), counts + 1)
    token = np.full(len(row), END)
    token[np.arange(len(words.row)) + words.row] = words.hash
    return row, token, np.concatenate([[END], token[:-1]])


def pair_hashes(before: np.ndarray, token: np.ndarray) -> np.ndarray:
    """One hash for each word with the word before."""
    return mix(before * np.uint64(0x9E3779B97F4A7C15) + token)


def write_blocks(docs: DataFrame, folder: str) -> DataFrame:
    """Gather rows with a ``text`` column into blocks: block (long), size (bytes of text), rows (packed)."""
    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 32
        for batch in slices(batches, "text", BLOCK_BYTES):
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, batch.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
                out.write_batch(batch)
            yield pa.RecordBatch.from_arrays(
                [pa.array([block]), pa.array([batch.column("text").nbytes]),
                 pa.array([sink.getvalue().to_pybytes()], pa.binary())], ["block", "size", "rows"])
            block += 1

    docs.mapInArrow(gather, "block long, size long, rows binary").write.parquet(folder)
    return docs.sparkSession.read.parquet(folder)


def read_block(packed: bytes) -> pa.RecordBatch:
    """The rows of a block."""
    return pa.ipc.open_stream(packed).read_next_batch()


def count_ngrams(blocks: DataFrame, grams: Grams, folder: str) -> DataFrame:
    """Total training counts of every n-gram of every block.

    Returns and stores block, gram_order (from 1), shard, totals (packed int64, for
    the block's distinct hashes of that shard in rising order), leads (packed bits:
    the n-grams for which this block, of all that hold them in training texts, was
    chosen), led (how many those are), and on one row per shard the number of its n-grams seen in training
    (types), their sum (tokens) and how many were seen once to four times (rare).
    """
    shards = _shards(blocks)

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, rows in zip(batch.column("block").to_pylist(), batch.column("rows"), strict=True):
                for order, (hashes, training) in enumerate(grams(read_block(rows.as_py())), 1):
                    distinct, place = np.unique(hashes, return_inverse=True)
                    counts = np.bincount(place, training, minlength=len(distinct)).astype(np.int64)
                    yield _requests(block, order, distinct, counts[:, None], shards)

    return _answers(blocks.select("block", "rows").mapInArrow(ask, _REQUESTS), folder)


def count_neighbours(blocks: DataFrame, totals: DataFrame, order: int, folder: str) -> DataFrame:
    """What surrounds every word of every block, over the different word pairs seen in training.

    totals: of ``count_ngrams``, with pairs as the n-grams of ``order``. Each pair is
    added up by the one block that leads it, so only blocks with training texts are moved.
    Returns and stores rows like those of ``count_ngrams``, with ``NEIGHBOURS`` as the totals
    of a word. Rows with a negative block hold counts that were sent, and answer no block.
    """
    shards = _shards(blocks)

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, rows in zip(batch.column("block").to_pylist(), batch.column("rows"), strict=True):
                words = np.unique(read_tokens(read_block(rows.as_py()))[1])
                yield _requests(block, 1, words, np.zeros((len(words), len(NEIGHBOURS)), np.int64), shards)

    def send(block: pa.Table, answers: pa.Table) -> pa.Table:
        _, token, before = read_tokens(read_block(block.column("rows")[0].as_py()))
        words, place = np.unique(token, return_inverse=True)
        place = place.astype(np.int64)
        _, first = np.unique(pair_hashes(before, token), return_index=True)
        seen, leads = block_totals(answers, order), block_leads(answers, order)
        seen, first = seen[leads], first[leads]
        context = np.searchsorted(words, before[first])
        counts = [np.bincount(place[first], minlength=len(words)), np.bincount(context, seen, minlength=len(words)),
                  *(np.bincount(context, np.minimum(seen, 3) == n, minlength=len(words)) for n in (1, 2, 3))]
        counts = np.stack(counts, 1).astype(np.int64)
        some = counts.any(1)
        return pa.Table.from_batches([_requests(-1 - block.column("block")[0].as_py(), 1, words[some], counts[some], shards)])

    totals = totals.where(F.col("gram_order") == order)
    leading = F.broadcast(totals.where("led > 0").select("block").distinct())
    sent = blocks.select("block", "rows").join(leading, "block", "left_semi").groupBy("block").cogroup(
        totals.select("block", "gram_order", "shard", "totals", "leads").join(leading, "block", "left_semi").groupBy("block")
    ).applyInArrow(send, _REQUESTS)
    return _answers(blocks.select("block", "rows").mapInArrow(ask, _REQUESTS).unionByName(sent), folder)


def _shards(blocks: DataFrame) -> int:
    return max(1, -(-(blocks.agg(F.sum("size")).first()[0] or 0) // SHARD_BYTES))


def _requests(block: int, order: int, distinct: np.ndarray, counts: np.ndarray, shards: int) -> pa.RecordBatch:
    """A block's distinct hashes in rising order and a row of counts for each, as one row per shard."""
    owner = _shard(distinct, shards)
    edges = np.searchsorted(owner, np.arange(shards + 1))
    own = np.flatnonzero(np.diff(edges))
    return pa.RecordBatch.from_arrays(
        [pa.array(np.full(len(own), block)), pa.array(np.full(len(own), order, np.int32)), pa.array(own),
         pa.array([_planes(distinct[edges[s]:edges[s + 1]]) for s in own], pa.binary()),
         pa.array([_planes(counts[edges[s]:edges[s + 1]]) for s in own], pa.binary())],
        ["block", "gram_order", "shard", "hashes", "counts"])


def _answers(asked: DataFrame, folder: str) -> DataFrame:
    """Add up the counts in each shard, and answer every request with the totals of its hashes."""
    def answer(asked: pa.Table) -> pa.Table:
        hashes = [_values(x.as_py(), np.uint64) for x in asked.column("hashes")]
        edges = np.cumsum([len(x) for x in hashes])[:-1]
        width = len(asked.column("counts")[0].as_py()) // 8 // len(hashes[0])
        counts = np.concatenate([_values(x.as_py(), np.int64, width) for x in asked.column("counts")]).reshape(-1, width)
        _, place = np.unique(np.concatenate(hashes), return_inverse=True)
        totals = np.stack([np.bincount(place, column) for column in counts.T], 1).astype(np.int64)
        leads = np.zeros(len(place), bool)
        seen = np.flatnonzero(counts[:, 0])
        leads[seen[np.unique(place[seen], return_index=True)[1]]] = True
        leads = np.split(leads, edges)
        top = np.arange(asked.num_rows) == 0
        rare = np.bincount(np.minimum(totals[:, 0], 5), minlength=6)[1:5].tolist()
        return pa.table([asked.column("block"), asked.column("gram_order"), asked.column("shard"),
                         pa.array([_planes(x) for x in np.split(totals[place], edges)], pa.binary()),
                         pa.array([np.packbits(x).tobytes() for x in leads], pa.binary()),
                         pa.array([np.count_nonzero(x) for x in leads], pa.int64()),
                         pa.array(top * np.count_nonzero(totals[:, 0])), pa.array(top * totals[:, 0].sum()),
                         pa.array([rare if x else None for x in top], pa.list_(pa.int64()))],
                        ["block", "gram_order", "shard", "totals", "leads", "led", "types", "tokens", "rare"])

    asked.groupBy("gram_order", "shard").applyInArrow(answer, _ANSWERS).write.parquet(folder)
    return asked.sparkSession.read.parquet(folder)


def block_totals(answers: pa.Table, order: int, width: int = 1) -> np.ndarray:
    """The totals of a block's distinct n-grams of one order, by rising hash; several to an n-gram come one after the other."""
    own = answers.filter(pc.equal(answers.column("gram_order"), order)).sort_by("shard")
    return np.concatenate([np.zeros(0, np.int64), *(_values(x, np.int64, width) for x in own.column("totals").to_pylist())])


def block_leads(answers: pa.Table, order: int) -> np.ndarray:
    """Which of a block's distinct n-grams of one order it leads."""
    own = answers.filter(pc.equal(answers.column("gram_order"), order)).sort_by("shard")
    return np.concatenate([np.zeros(0, bool), *(
        np.unpackbits(np.frombuffer(bits, np.uint8), count=len(totals) // 8).astype(bool)
        for bits, totals in zip(own.column("leads").to_pylist(), own.column("totals").to_pylist(), strict=True))])


def _shard(hashes: np.ndarray, shards: int) -> np.ndarray:
    return ((hashes >> np.uint64(32)) * np.uint64(shards)) >> np.uint64(32)


def _planes(values: np.ndarray) -> bytes:
    """Numbers of 64 bits byte by byte: the first bytes of sorted hashes and of counts repeat and compress well."""
    return np.ascontiguousarray(np.ascontiguousarray(values).view(np.uint8).reshape(len(values), -1).T).tobytes()


def _values(planes: bytes, kind: type, width: int = 1) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(planes, np.uint8).reshape(8 * width, -1).T).view(kind).ravel()
