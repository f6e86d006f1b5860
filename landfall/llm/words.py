"""Words of whole Arrow batches as arrays: places in the text and 64-bit hashes.

Everything here is vectorised over the bytes of a batch, so a task never loops
over words in Python. A word is a run of bytes that ``gaps`` doesn't hold;
A-Z are lower-cased first. Bytes from 0x80 up belong to multi-byte characters
and never are gaps.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Space, tab, line feed, vertical tab, form feed and carriage return.
WHITE_SPACE = bytes([0x20, *range(0x09, 0x0E)])
#: Every ASCII character that is neither a letter nor a digit.
PUNCTUATION = bytes(c for c in range(0x80) if not chr(c).isalnum())

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 2**64))
_CODES = np.random.default_rng(20240229).integers(1, 2**63, 256).astype(np.uint64)
_STEP = 1 << 20


_KEPT: dict[tuple, object] = {}


def keep_one[T](key: tuple, build: Callable[[], T]) -> T:
    """What a Python worker keeps for its next tasks: one thing, which gives way to that of the next stage."""
    if key not in _KEPT:
        _KEPT.clear()
        _KEPT[key] = build()
    return _KEPT[key]


def forget_kept() -> None:
    """Free what earlier stages have kept in this Python worker."""
    _KEPT.clear()


@dataclass
class Words:
    """The words of a batch, in reading order."""

    row: np.ndarray  # row of the batch that each word belongs to
    start: np.ndarray  # first byte, counted from the batch's first byte
    end: np.ndarray  # byte after the last
    hash: np.ndarray  # uint64, equal for equal lower-cased words
    offsets: np.ndarray  # bytes before each row, and the total at the end
    data: np.ndarray  # the batch's bytes as they were


def mix(h: np.ndarray) -> np.ndarray:
    """Spread a uint64 hash over all of its bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes and row offsets of a string array; nulls count as empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data or b"", np.uint8)[offsets[0]:offsets[-1]]
    return data, offsets - offsets[0]


def find_words(texts: pa.Array, gaps: bytes = WHITE_SPACE, cut_after_letters: bool = False) -> Words:
    """All words of a string array; on request also cut where an ASCII letter meets another ASCII sign."""
    data, offsets = text_bytes(texts)
    n = len(data)
    lowered = _LOWER[data]
    inside = np.ones(256, bool)
    inside[list(gaps)] = False
    inside = np.concatenate([[False], inside[lowered], [False]])
    breaks = np.zeros(n + 1, bool)
    breaks[offsets] = True  # no word spans two rows
    if cut_after_letters:
        letter = (lowered >= 97) & (lowered <= 122)
        breaks[1:-1] |= letter[:-1] & ~letter[1:] & (lowered[1:] < 0x80)
    start = np.flatnonzero(inside[1:-1] & (breaks[:-1] | ~inside[:-2]))
    end = np.flatnonzero(inside[1:-1] & (breaks[1:] | ~inside[2:])) + 1
    row = np.searchsorted(offsets, start, "right") - 1
    return Words(row, start, end, _hashes(lowered, start, end), offsets, data)


def _hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A polynomial over each word's bytes, from running sums over about a megabyte at a time."""
    out = np.empty(len(start), np.uint64)
    powers = inverses = np.ones(0, np.uint64)
    first = 0
    while first < len(start):
        base = start[first]
        last = max(first + 1, int(np.searchsorted(end, base + _STEP, "right")))
        size = int(end[last - 1] - base)
        if len(powers) < size:
            powers, inverses = (np.cumprod(np.full(max(size, _STEP), f)) for f in (_FACTOR, _INVERSE))
        sums = np.zeros(size + 1, np.uint64)
        np.cumsum(_CODES[data[base:base + size]] * powers[:size], out=sums[1:])
        s, e = start[first:last] - base, end[first:last] - base
        out[first:last] = mix((sums[e] - sums[s]) * inverses[s])
        first = last
    return out


def shingles(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and hash of every run of ``width`` words; a shorter text is one run of its own."""
    counts = np.bincount(words.row, minlength=len(words.offsets) - 1)
    h = np.zeros(len(words.hash), np.uint64)
    for i in range(width):
        h[:len(h) - i] = mix(h[:len(h) - i] * _FACTOR + words.hash[i:] + np.uint64(i + 1))
    place = np.arange(len(h)) - (np.cumsum(counts) - counts)[words.row]
    whole = place + width <= counts[words.row]
    rows, out = words.row[whole], h[whole]
    few = np.flatnonzero((counts > 0) & (counts < width))
    if len(few):
        firsts = (np.cumsum(counts) - counts)[few]
        short = np.zeros(len(few), np.uint64)
        for i in range(width - 1):
            there = i < counts[few]
            at = firsts[there] + i
            short[there] = mix(short[there] * _FACTOR + words.hash[at] + np.uint64(i + 1))
        rows, out = np.concatenate([rows, few]), np.concatenate([out, mix(short + np.uint64(width))])
    return rows, out


def slices(batches: Iterator[pa.RecordBatch], text: str, limit: int = 2 << 20) -> Iterator[pa.RecordBatch]:
    """The same rows in order, in batches of about ``limit`` bytes of text; a longer text comes alone."""
    for batch in batches:
        if not batch.num_rows:
            continue
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False))
        first = 0
        while first < batch.num_rows:
            before = ends[first - 1] if first else 0
            last = max(first + 1, int(np.searchsorted(ends, before + limit, "right")))
            yield batch.slice(first, last - first)
            first = last
