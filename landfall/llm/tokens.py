"""Token ids of whole Arrow batches, encoding each distinct word once per Python worker."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa

from landfall.llm.words import Words, find_words, keep_one

#: Distinct words whose ids a Python worker remembers before it starts afresh (about 80 MB).
REMEMBERED_WORDS = 2_000_000


def word_tokenizer(path: str, end_id: int) -> WordTokenizer:
    """The worker's tokenizer; later tasks of the same worker go on with its words."""
    return keep_one(("tokenizer", path, end_id), lambda: WordTokenizer(path, end_id))


class WordTokenizer:
    """Encodes texts with a tokenizer that never joins characters across white space.

    Such a tokenizer gives a text the ids of its words, one after the other, so
    only words that it hasn't met yet are encoded.
    """

    def __init__(self, path: str, end_id: int):
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self._end_id = end_id
        self._forget()

    def _forget(self) -> None:
        self._known = np.zeros(0, np.uint64)  # sorted hashes
        self._place = np.zeros(0, np.int32)
        self._count = 0
        self._sizes = np.zeros(1 << 16, np.int32)
        self._starts = np.zeros(1 << 16, np.int64)
        self._ids = np.zeros(1 << 18, np.uint32)
        self._filled = 0

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids (uint32), each text's followed by the end id, and where each text's begin."""
        words = find_words(texts, cut_after_letters=True)
        rows = len(words.offsets) - 1
        codes, hashes = pd.factorize(words.hash)
        if self._count > REMEMBERED_WORDS:
            self._forget()
        places = self._places(hashes, codes, words)[codes]
        sizes = self._sizes[places]
        ends = np.cumsum(sizes)
        total = int(ends[-1]) if len(ends) else 0
        ids = np.full(total + rows, self._end_id, np.uint32)
        source = np.repeat(self._starts[places] - (ends - sizes), sizes) + np.arange(total)
        ids[np.arange(total) + np.repeat(words.row, sizes)] = self._ids[source]
        counts = np.bincount(words.row, sizes, minlength=rows).astype(np.int64) + 1
        return ids, np.concatenate([[0], np.cumsum(counts)])

    def _places(self, hashes: np.ndarray, codes: np.ndarray, words: Words) -> np.ndarray:
        """Where the ids of these distinct words are kept; new words are encoded first."""
        at = np.searchsorted(self._known, hashes)
        new = np.flatnonzero(np.append(self._known, np.uint64(0))[at] != hashes)
        if len(new):
            first = np.empty(len(hashes), np.int64)
            first[codes[::-1]] = np.arange(len(codes))[::-1]
            data = words.data.tobytes()
            texts = [data[words.start[w]:words.end[w]].decode() for w in first[new]]
            encoded = [e.ids for e in self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
            order = np.argsort(hashes[new])
            places, new = self._remember(encoded)[order], new[order]
            self._known = np.insert(self._known, at[new], hashes[new])
            self._place = np.insert(self._place, at[new], places)
            at = np.searchsorted(self._known, hashes)
        return self._place[at]

    def _remember(self, encoded: list[list[int]]) -> np.ndarray:
        sizes = np.fromiter(map(len, encoded), np.int32, len(encoded))
        ids = np.fromiter((i for word in encoded for i in word), np.uint32, int(sizes.sum()))
        count, filled = self._count + len(sizes), self._filled + len(ids)
        if count > len(self._sizes):
            self._sizes = np.resize(self._sizes, 2 * count)
            self._starts = np.resize(self._starts, 2 * count)
        if filled > len(self._ids):
            self._ids = np.resize(self._ids, 2 * filled)
        self._sizes[self._count:count] = sizes
        self._starts[self._count:count] = self._filled + np.cumsum(sizes) - sizes
        self._ids[self._filled:filled] = ids
        places = np.arange(self._count, count, dtype=np.int32)
        self._count, self._filled = count, filled
        return places


def binary_rows(values: np.ndarray, starts: np.ndarray, ends: np.ndarray | None = None) -> pa.Array:
    """A binary array whose rows are slices of ``values``: consecutive ones, or given by both bounds."""
    if ends is not None:
        sizes = ends - starts
        offsets = np.concatenate([[0], np.cumsum(sizes)])
        values = values[np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])]
        starts = offsets
    offsets = (starts * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(starts) - 1,
                                 [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(values))])
