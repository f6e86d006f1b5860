"""Languages of texts by cross-parsing against labelled text.

A suffix automaton per language knows every run of bytes in a sample of that
language. A text is cut into phrases, each the longest run that the sample holds; the
language that needs the fewest phrases, weighed by the bits that name a place in its
sample, describes the text best. Every task builds the automata from the small sample
and reads its texts in place, so nothing is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.llm.words import slices, text_bytes

#: Sample of a language: passages of different texts, and characters in each.
PASSAGES, PASSAGE_CHARS = 480, 100
#: Bytes after which a long text's parse starts anew, so that its parts are read side by side.
STRETCH = 1024
UNKNOWN = "und"


class SampleAutomaton:
    """A suffix automaton over the bytes of a language's sample, as a table of states by bytes."""

    def __init__(self, sample: bytes):
        arcs: list[dict[int, int]] = [{}]
        link, length, last = [-1], [0], 0
        for byte in sample:
            state, at = len(arcs), last
            arcs.append({})
            link.append(0)
            length.append(length[last] + 1)
            while at >= 0 and byte not in arcs[at]:
                arcs[at][byte] = state
                at = link[at]
            if at >= 0:
                target = arcs[at][byte]
                if length[target] > length[at] + 1:  # it also ends longer runs: give the short ones a state
                    short = len(arcs)
                    arcs.append(dict(arcs[target]))
                    link.append(link[target])
                    length.append(length[at] + 1)
                    link[target] = short
                    while at >= 0 and arcs[at].get(byte) == target:
                        arcs[at][byte] = short
                        at = link[at]
                    target = short
                link[state] = target
            last = state
        known = sorted(arcs[0])
        self.code = np.zeros(256, np.int32)  # 0 stands for bytes that the sample lacks
        self.code[known] = np.arange(1, len(known) + 1)
        self.next = np.full((len(arcs), len(known) + 1), -1, np.int32)
        sizes = [len(own) for own in arcs]
        places = np.repeat(np.arange(len(arcs)), sizes)
        self.next[places, self.code[[b for own in arcs for b in own]]] = [t for own in arcs for t in own.values()]
        self.bits = np.log2(max(2, len(sample)))

    def phrases(self, data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Number of phrases in each stretch of bytes; sizes must fall."""
        width = self.next.shape[1]
        arcs, codes, first = self.next.ravel(), self.code[data], self.next[0]
        count = np.zeros(len(starts), np.int64)
        state = np.zeros(len(starts), np.int32)
        active = np.searchsorted(-sizes, -np.arange(sizes[0] if len(sizes) else 0), "left")
        for step, n in enumerate(active.tolist()):
            code = codes[starts[:n] + step]
            to = arcs[state[:n] * width + code]
            ended = np.flatnonzero(to < 0)
            again = first[code[ended]]
            # The phrase so far ends, if there is one; a byte that the sample lacks is a phrase of its own.
            count[ended] += (state[ended] > 0).astype(np.int64) + (again < 0)
            to[ended] = np.maximum(again, 0)
            state[:n] = to
        return count + (state > 0)


def plain(texts: pa.Array) -> pa.Array:
    """Texts in lower case, with one space for whatever stands between letters."""
    return pc.replace_substring_regex(pc.utf8_lower(texts), r"[^\pL\pM]+", " ")


def labelled_sample(docs: DataFrame, training: Column) -> dict[str, bytes]:
    """Passages of up to PASSAGES different labelled texts per language, as plain bytes.

    Texts are chosen by a hash of what they say, so copies count once.
    """
    rows = docs.where(F.coalesce(training, F.lit(False)) & F.col("lang").isNotNull() & F.col("text").isNotNull()).select(
        F.col("lang").cast("string").alias("lang"), F.col("text").cast("string").alias("text")).withColumn(
        "hash", F.pmod(F.xxhash64("text"), F.lit(2 ** 40)))
    totals = rows.groupBy("lang").agg(F.approx_count_distinct("hash").alias("texts")).collect()
    if not totals:
        return {}
    # Twice as many as needed are drawn, so that there are enough; those with the least hashes are kept.
    below = F.create_map(*[x for r in totals for x in (F.lit(r.lang), F.lit(int(2 ** 41 * PASSAGES / max(1, r.texts))))])
    at = F.pmod("hash", F.greatest(F.lit(1), F.char_length("text") - PASSAGE_CHARS + 1)).cast("int") + 1
    drawn = rows.where(F.col("hash") < below[F.col("lang")]).select(
        "lang", "hash", F.substring("text", at, F.lit(PASSAGE_CHARS)).alias("passage")).groupBy("lang", "hash").agg(
        F.min("passage").alias("passage")).collect()
    sample: dict[str, list[str]] = {}
    for r in sorted(drawn):
        sample.setdefault(r.lang, []).append(r.passage)
    return {lang: " ".join(plain(pa.array(own[:PASSAGES])).to_pylist()).encode() for lang, own in sample.items()}


def identify_languages(docs: DataFrame, sample: dict[str, bytes]) -> DataFrame:
    """Name the language of every whole text, out of those of the sample.

    docs: text and any other columns. Returns a struct ``row`` of all columns, lang_pred and
    score, the share of the evidence that speaks for it (1: no other language comes near).
    A null text, one without letters, and any text where nothing was learned, is ``und``
    with score 0. On a tie the first language by name wins. Repeated rows are answered
    each; an empty table gives no rows.
    """
    names = sorted(sample)
    marked = docs.select(F.struct("*").alias("row"), docs["text"].cast("string").alias("text"))

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automata = [SampleAutomaton(sample[name]) for name in names]
        for batch in slices(batches, "text"):
            texts = pc.fill_null(batch.column("text"), "")
            lettered = pc.match_substring_regex(texts, r"\pL").to_numpy(zero_copy_only=False)
            bits = _cross_parse(automata, plain(texts.cast(pa.large_string())))
            if not automata:
                lettered[:] = False
            best = bits.argmin(0) if automata else np.zeros(batch.num_rows, int)
            weights = np.exp2(np.maximum(bits.min(0, initial=np.inf) - bits, -1000))
            named = pa.array(np.array([*names, UNKNOWN], object)[np.where(lettered, best, len(names))], pa.string())
            score = np.where(lettered, 1 / np.maximum(weights.sum(0), 1), 0.0)
            yield pa.RecordBatch.from_arrays([batch.column("row"), named, pa.array(score)], ["row", "lang_pred", "score"])

    return marked.mapInArrow(identify, marked.select(
        "row", F.lit("").alias("lang_pred"), F.lit(0.0).alias("score")).schema)


def _cross_parse(automata: list[SampleAutomaton], texts: pa.Array) -> np.ndarray:
    """Bits that each automaton needs for each text: phrases times the bits of a place in its sample."""
    data, offsets = text_bytes(texts)
    parts = -(-np.diff(offsets) // STRETCH)
    row = np.repeat(np.arange(len(parts)), parts)
    start = offsets[row] + (np.arange(len(row)) - (np.cumsum(parts) - parts)[row]) * STRETCH
    size = np.minimum(STRETCH, offsets[row + 1] - start)
    order = np.argsort(-size, kind="stable")
    return np.array([np.bincount(row[order], own.phrases(data, start[order], size[order]), len(parts)) * own.bits
                     for own in automata]).reshape(len(automata), len(parts))


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Languages of the documents table; a fourth of it, by checksum of doc_id, is held out of learning."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "lang", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    sample = labelled_sample(docs, ~held_out)
    named = identify_languages(docs.select("doc_id", held_out.alias("held_out"), "text"), sample)
    return named.select("row.doc_id", "row.held_out", "lang_pred", "score")
