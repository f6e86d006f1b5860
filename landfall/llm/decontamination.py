"""Remove benchmark passages from training text with a generalised suffix automaton.

The automaton holds every run of words of the test items. Training words stream
through it once, and at each word it knows the longest run of item words that
ends there. Whole texts are read in place: nothing is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.llm.words import PUNCTUATION, find_words, slices

#: Words that must match in a row; a shorter item must occur as a whole.
WINDOW_WORDS = 10
#: Share of matched words from which on a document is removed rather than cleaned.
MOST_COVERED = 0.5
#: Item text held by one automaton (about 200 MB in a task). Larger sets take a pass for each such block.
BLOCK_BYTES = 2_000_000


class ItemAutomaton:
    """A suffix automaton over all items, which knows the items of each window."""

    def __init__(self, items: list[tuple[str | None, str]], window: int):
        words = find_words(pa.array([text for _, text in items], pa.large_string()), PUNCTUATION)
        self.vocabulary, codes = np.unique(words.hash, return_inverse=True)
        bounds = np.searchsorted(words.row, np.arange(len(items) + 1)).tolist()
        texts = [codes[a:b].tolist() for a, b in pairwise(bounds)]
        self.window = window
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        for number, text in enumerate(texts):
            last = 0
            for code in [*text, -1 - number]:  # the mark at the end keeps matches within an item
                last = self._extend(last, code)
        self._index(items, texts)

    def _extend(self, last: int, code: int) -> int:
        if code in self.next[last]:
            return self._split(last, code)
        state = self._state(self.length[last] + 1, {}, 0)
        while last >= 0 and code not in self.next[last]:
            self.next[last][code] = state
            last = self.link[last]
        if last >= 0:
            self.link[state] = self._split(last, code)
        return state

    def _state(self, length: int, arcs: dict[int, int], link: int) -> int:
        self.next.append(arcs)
        self.length.append(length)
        self.link.append(link)
        return len(self.next) - 1

    def _split(self, state: int, code: int) -> int:
        """The state for a run one word longer than ``state``, made from its target if that holds longer runs."""
        target = self.next[state][code]
        if self.length[target] == self.length[state] + 1:
            return target
        clone = self._state(self.length[state] + 1, dict(self.next[target]), self.link[target])
        self.link[target] = clone
        while state >= 0 and self.next[state].get(code) == target:
            self.next[state][code] = clone
            state = self.link[state]
        return clone

    def _index(self, items: list[tuple[str | None, str]], texts: list[list[int]]) -> None:
        """Name the items at the states of their windows, and the windows that end at each state."""
        windows: dict[int, dict[int, set]] = {}
        self.shortest = self.window
        for (name, _), text in zip(items, texts, strict=True):
            size = min(self.window, len(text))
            if not size:
                continue
            self.shortest = min(self.shortest, size)
            state = 0
            for i, code in enumerate(text):
                state = self.next[state][code]
                while self.length[self.link[state]] >= size:
                    state = self.link[state]
                if i + 1 >= size:
                    windows.setdefault(state, {}).setdefault(size, set()).add(name)
        self.ends: list[list[tuple[int, set]]] = [[] for _ in self.next]
        for state in sorted(range(1, len(self.next)), key=self.length.__getitem__):
            inherited = self.ends[self.link[state]]
            own = windows.get(state)
            self.ends[state] = [*own.items(), *inherited] if own else inherited

    def scan(self, codes: list[int], first: int, hits: list[tuple[int, int]], names: set) -> None:
        """Note the places of all windows in a run of known words that starts at place ``first``."""
        arcs, link, length, ends = self.next, self.link, self.length, self.ends
        state = matched = 0
        for place, code in enumerate(codes, first + 1):
            while code not in arcs[state] and state:
                state = link[state]
                matched = length[state]
            if code in arcs[state]:
                state = arcs[state][code]
                matched += 1
            for size, own in ends[state]:
                if size <= matched:
                    hits.append((place - size, place))
                    names |= own


def mark_benchmark(docs: DataFrame, items: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Find the words of each text that lie in a window of an item.

    docs: text and any other columns; items: item_id and text. Returns a struct
    ``row`` of all columns, n_words, n_hit (words within windows), items (ids, as
    distinct strings) and clean_text (the text without those words; null if
    nothing was hit). A null or empty text or item has no words; an item without an
    id removes its passages but isn't named; repeated items count once.
    """
    items = items.select(F.col("item_id").cast("string"), F.coalesce("text", F.lit("")).alias("text")).distinct()
    volume = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-volume // BLOCK_BYTES) or 1
    marked = docs.select(F.struct("*").alias("row"), F.coalesce(docs["text"].cast("string"), F.lit("")).alias("text"),
                         F.lit(0).cast("long").alias("n_words"), F.array().cast("array<long>").alias("hits"),
                         F.array().cast("array<string>").alias("items"))
    for block in range(blocks):
        own = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        marked = marked.mapInArrow(_marker([(i.item_id, i.text) for i in own], window, block == blocks - 1),
                                   marked.schema if block < blocks - 1 else _result(marked))
    return marked


def _result(marked: DataFrame):
    return marked.select("row", "n_words", F.lit(0).cast("long").alias("n_hit"), "items",
                         F.lit(None).cast("string").alias("clean_text")).schema


def _marker(items: list[tuple[str | None, str]], window: int, final: bool):
    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = ItemAutomaton(items, window)
        for batch in slices(batches, "text"):
            words = find_words(batch.column("text"), PUNCTUATION)
            bounds = np.searchsorted(words.row, np.arange(batch.num_rows + 1))
            hits = batch.column("hits").to_pylist()
            names = [set(x) for x in batch.column("items").to_pylist()]
            for row, first, codes in _known_runs(automaton, words):
                found: list[tuple[int, int]] = []
                automaton.scan(codes, first - int(bounds[row]), found, names[row])
                hits[row].extend(x for pair in found for x in pair)
            named = pa.array([sorted(x - {None}) for x in names], pa.list_(pa.string()))
            counts = pa.array(np.diff(bounds))
            if not final:
                yield pa.RecordBatch.from_arrays(
                    [batch.column("row"), batch.column("text"), counts, pa.array(hits, pa.list_(pa.int64())), named],
                    ["row", "text", "n_words", "hits", "items"])
                continue
            n_hit, clean = np.zeros(batch.num_rows, np.int64), [None] * batch.num_rows
            for row in (i for i, x in enumerate(hits) if x):
                a, b = bounds[row], bounds[row + 1]
                hit = np.cumsum(np.bincount(hits[row][::2], minlength=b - a + 1)
                                - np.bincount(hits[row][1::2], minlength=b - a + 1))[:b - a] > 0
                n_hit[row] = hit.sum()
                clean[row] = _without(words, a, hit, row)
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), counts, pa.array(n_hit), named, pa.array(clean, pa.string())],
                ["row", "n_words", "n_hit", "items", "clean_text"])

    return mark


def _known_runs(automaton: ItemAutomaton, words) -> Iterator[tuple[int, int, list[int]]]:
    """Row, first word and codes of each run of item words that is long enough to hold a window."""
    if not len(automaton.vocabulary) or not len(words.hash):
        return
    codes = np.searchsorted(automaton.vocabulary, words.hash)
    codes[codes == len(automaton.vocabulary)] = 0
    known = automaton.vocabulary[codes] == words.hash
    change = np.ones(len(known) + 1, bool)
    change[1:-1] = (known[1:] != known[:-1]) | (words.row[1:] != words.row[:-1])
    edges = np.flatnonzero(change)
    long = known[edges[:-1]] & (np.diff(edges) >= automaton.shortest)
    for first, last in zip(edges[:-1][long].tolist(), edges[1:][long].tolist(), strict=True):
        yield int(words.row[first]), first, codes[first:last].tolist()


def _without(words, first: int, hit: np.ndarray, row: int) -> str:
    """The text of a row without its hit words and what stands between them."""
    edges = np.flatnonzero(np.diff(np.concatenate([[False], hit, [False]]).astype(np.int8)))
    kept, at = [], words.offsets[row]
    for a, b in edges.reshape(-1, 2) + first:
        kept.append(words.data[at:words.start[a]].tobytes())
        at = words.end[b - 1]
    kept.append(words.data[at:words.offsets[row + 1]].tobytes())
    return b"".join(kept).decode()


def decontaminate(docs: DataFrame, items: DataFrame, window: int = WINDOW_WORDS,
                  most_covered: float = MOST_COVERED) -> DataFrame:
    """The documents without benchmark passages; those mostly made of passages are left out."""
    marked = mark_benchmark(docs, items, window).where(F.col("n_hit") <= most_covered * F.col("n_words"))
    return marked.select(*[
        F.coalesce("clean_text", "row.text").alias(c) if c == "text" else F.col("row").getField(c).alias(c)
        for c in docs.columns])


def contaminated_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which documents hold passages of the benchmark table, and of which items."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    marked = mark_benchmark(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return marked.select("row.doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                         F.sha2(F.array_join(F.array_sort("items"), ","), 256).alias("items_sha256"),
                         (F.col("n_hit") > 0).alias("contaminated"))
