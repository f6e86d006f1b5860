"""Toxicity of texts, seen through leetspeak, spacing and repetition.

The labelled texts teach which words and word beginnings mark toxic
texts, and how letters follow each other. Every run of letters is scored as written.
Words with foreign signs, drawn-out letters or letters set apart are decoded too:
every sign opens a few readings or is skipped, and the Viterbi paths through this
lattice under the letter model are the restored words. Each distinct run of signs
between white space is scored once per Python worker.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.llm.words import find_words, keep_one, slices
from landfall.session import new_work_dir

#: Share of the labelled texts that a mark or word occurs in at least; it bounds the vocabulary, however many texts there are.
LEAST_SHARE = 1 / 20_000
#: Marks that a task counts before it passes them on.
COUNTED_MARKS = 200_000
#: Places at which labels are noted as bits; they are sent to every task.
LABEL_BITS = 1 << 26
#: Letters of the word beginnings that count as marks beside the whole word.
BEGINNINGS = (4, 5, 6)
#: Texts of average toxicity that a mark's own texts are weighed against.
PRIOR_TEXTS = 12
THRESHOLD = 0.3
#: Decoded parts that a Python worker remembers.
REMEMBERED_PARTS = 200_000
#: Distinct words whose scores a Python worker remembers before it starts afresh.
REMEMBERED_WORDS = 1_000_000
#: Signs in which the beginning of a word shows, however it is disguised; decoding goes on from every later place too.
PART_SIGNS = 64
#: Steps of the word score in which learned texts are counted to turn it into a share.
STEPS = 50

#: What a sign in place of a letter may stand for.
READINGS = {"0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
            "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "(": "c", "€": "e", "£": "l"}
_SIGN, _SKIP, _REPEAT = math.log(0.3), math.log(0.2), math.log(0.3)
#: Longer repeats and gaps say no more than short ones.
_REPEATED, _GAPS = re.compile(r"(.)\1{3,}", re.DOTALL), re.compile(r"(?:_|[^\w@$!|+(€£])+")
_LETTERS = re.compile(r"[^\W\d_]+")
_NO_SPACE = dict.fromkeys(map(ord, " \t\n\v\f\r"))
#: Where a word may begin, what lies there between punctuation, and the same with signs that may stand for letters.
_START = re.compile(r"(?<![^\W\d_])[^\W\d_]|(?<![^\W_])\d|(?<![@$!|+(€£])[@$!|+(€£]")
_BARE, _PART = re.compile(r"[^\W_]*"), re.compile(r"(?:[^\W_]|[@$!|+(€£])+")
_ODD = re.compile(r"[^\W\d_][\W\d_]+[^\W\d_]|^[\W\d_]+[^\W\d_]|[^\W\d_][\d@$!|+(€£]+$|(.)\1\1|([^\W\d_])\2.*([^\W\d_])\3")


class LetterModel:
    """Log-probabilities of a letter after the one before, from words with their counts."""

    def __init__(self, words: dict[str, int]):
        pairs, firsts = Counter(), Counter()
        for word, n in words.items():
            for a, b in zip(" " + word, word + " ", strict=True):
                pairs[a, b] += n
                firsts[a] += n
        letters = len(firsts) + 1
        self._log = {k: math.log((n + 0.1) / (firsts[k[0]] + 0.1 * letters)) for k, n in pairs.items()}
        self._rare = {a: math.log(0.1 / (n + 0.1 * letters)) for a, n in firsts.items()}

    def log(self, before: str, letter: str) -> float:
        """Of ``letter`` after ``before``; a space stands for either end of a word."""
        found = self._log.get((before, letter))
        return self._rare.get(before, -9.0) if found is None else found

    def restore(self, written: str) -> list[str]:
        """The likeliest words behind a written form, where signs are read as letters or skipped and repeats may merge.

        One word each for no, one and more skipped signs that have a reading, with and without merged repeats.
        """
        # By last letter, skipped signs and whether repeats merged: log-probability and the word so far.
        paths = {(" ", 0, False): (0.0, "")}
        for sign in written:
            readings = READINGS.get(sign, "")
            options = [(sign, 0.0)] if sign.isalpha() else [(x, _SIGN) for x in readings]
            new: dict[tuple[str, int, bool], tuple[float, str]] = {}
            for (last, skipped, merged), (p, word) in paths.items():
                steps = [((x, skipped, merged), p + cost + self.log(last, x), word + x) for x, cost in options]
                if not sign.isalpha():
                    steps.append(((last, min(2, skipped + bool(readings)), merged), p + _SKIP, word))
                if any(x == last for x, _ in options):
                    steps.append(((last, skipped, True), p + _REPEAT, word))
                for state, q, longer in steps:
                    if state not in new or q > new[state][0]:
                        new[state] = (q, longer)
            paths = new
        best: dict[tuple[int, bool], tuple[float, str]] = {}
        for (last, skipped, merged), (p, word) in paths.items():
            way = skipped, merged
            best[way] = max(best.get(way, (-math.inf, "")), (p + self.log(last, " "), word))
        return [word for _, word in best.values()]


class ToxicWords:
    """Scores words by the marks they carry, and remembers them by hash."""

    def __init__(self, marks: dict[str, float], letters: dict[str, int], rate: float, shares: list[float]):
        self._shares = np.array(shares)
        self._marks, self._model, self.rate = marks, LetterModel(letters), rate
        #: Lengths of marks, and what closes them: a space after whole words, nothing after beginnings.
        self._sizes = sorted({(len(mark.rstrip()), mark[len(mark.rstrip()):]) for mark in marks if len(mark.rstrip()) >= 3})
        self._forget()
        self._restored = lru_cache(maxsize=REMEMBERED_PARTS)(self._of_restored)

    def _forget(self) -> None:
        self._known, self._scores = np.zeros(0, np.uint64), np.zeros(0)

    def score(self, word: str) -> float:
        """Share of toxic texts among those with the strongest mark of any word in a run of signs, as written or restored."""
        word = word.lower()
        best = max(map(self._of, _LETTERS.findall(word)), default=self.rate)
        word = _GAPS.sub("-", _REPEATED.sub(r"\1\1\1", word))
        if _ODD.search(word):
            best = max(best, *map(self._restored, _parts(word)), self.rate)
        return best

    def _of_restored(self, part: str) -> float:
        return max(map(self._of, self._model.restore(part)))

    def _of(self, word: str) -> float:
        return max(self._marks.get(mark, self.rate) for mark in marks_of(word))

    def batch(self, texts: pa.Array) -> np.ndarray:
        """From 0 to 1 for each text: the share of toxic texts among those with a word score as high."""
        highest = self.highest(texts)
        return 0.98 * self._shares[_step(highest)] + 0.02 * highest

    def highest(self, texts: pa.Array) -> np.ndarray:
        """The highest word score of each text; half the average rate for a text without words."""
        words = find_words(texts)
        codes, hashes = pd.factorize(words.hash)
        if len(self._known) > REMEMBERED_WORDS:
            self._forget()
        at = np.searchsorted(self._known, hashes)
        new = np.flatnonzero(np.append(self._known, np.uint64(0))[at] != hashes)
        first = np.empty(len(hashes), np.int64)
        first[codes[::-1]] = np.arange(len(codes))[::-1]
        data = words.data.tobytes()
        new = new[np.argsort(hashes[new])]
        scores = [self.score(data[words.start[w]:words.end[w]].decode()) for w in first[new]]
        self._known = np.insert(self._known, at[new], hashes[new])
        self._scores = np.insert(self._scores, at[new], scores)
        each = self._scores[np.searchsorted(self._known, hashes)][codes]
        out = np.full(len(texts), self.rate * 0.5)
        np.maximum.at(out, words.row, each)
        self._spelled(words, data, out)
        return out

    def _spelled(self, words, data: bytes, out: np.ndarray) -> None:
        """Also score words whose letters stand apart: in runs of single signs of a text, in any script.

        Written words are looked up at every place and length; those of three letters only if they are a whole run, as
        chance makes too many. Disguised ones are decoded from 4 to 12 signs.
        """
        lead = words.data[words.start]
        single = words.end - words.start == 1 + (lead >= 0xC0) + (lead >= 0xE0) + (lead >= 0xF0)
        on = single[1:] & single[:-1] & (words.row[1:] == words.row[:-1])
        firsts = np.flatnonzero(single & ~np.concatenate([[False], on])[:len(single)])
        lasts = np.flatnonzero(single & ~np.concatenate([on, [False]])[:len(single)])
        for a, b in zip(firsts.tolist(), lasts.tolist(), strict=True):
            if b - a < 2:
                continue
            signs = data[words.start[a]:words.end[b]].decode().translate(_NO_SPACE).lower()
            if not _LETTERS.search(signs):
                continue
            spelled = max((self._marks.get(signs[i:i + size] + end, 0.0) for size, end in self._sizes
                           if size > 3 or size == len(signs) for i in range(len(signs) - size + 1)), default=0.0)
            disguised = {signs[i:i + size] for size in range(4, min(13, len(signs) + 1))
                         for i in range(len(signs) - size + 1)} if _ODD.search(signs) else ()
            out[words.row[a]] = max(out[words.row[a]], self.rate, spelled, *(
                self.score(part) for part in disguised if _ODD.search(part)))


def _toxic_words(sent: Broadcast) -> ToxicWords:
    """One scorer for all tasks of a Python worker."""
    return keep_one(("toxic words", sent), lambda: ToxicWords(*sent.value))


def _parts(written: str) -> set[str]:
    """What may be a disguised word: from each place where one may begin, to the next punctuation and beyond."""
    found = set()
    for start in _START.finditer(written):
        first, last = start.start(), start.start() + PART_SIGNS
        found |= {_BARE.match(written, first, last)[0], _PART.match(written, first, last)[0], written[first:last]}
    return {part for part in found if _ODD.search(part)}


def _step(scores: np.ndarray) -> np.ndarray:
    return (scores * STEPS).astype(np.int64)


def marks_of(word: str) -> list[str]:
    """The word itself and its beginnings."""
    return [word + " ", *(word[:n] for n in BEGINNINGS if len(word) >= n)]


def learn(labelled: DataFrame) -> tuple[dict[str, float], dict[str, int], float, list[float]]:
    """Marks with their share of toxic texts, frequent words, the overall share, and the share by word score.

    labelled: text and toxic (0 or 1), as ``labelled_texts`` gives them.
    """
    rows = labelled.where("text IS NOT NULL AND toxic IS NOT NULL")
    size, toxic = rows.agg(F.count("*"), F.avg("toxic")).first()
    if not size:
        return {}, {}, 0.0, [0.0] * (STEPS + 1)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[str, list[int]] = {}

        def counted() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array(list(found), pa.string()), pa.array([x[0] for x in found.values()], pa.int64()),
                 pa.array([x[1] for x in found.values()], pa.int64())], ["mark", "clean", "toxic"])

        for batch in slices(batches, "text"):
            if len(found) > COUNTED_MARKS:
                yield counted()
                found.clear()
            for text, toxic in zip(batch.column("text").to_pylist(), batch.column("toxic").to_pylist(), strict=True):
                words = set(re.findall(r"[^\W\d_]+", text.lower()))
                for mark in {m for word in words for m in marks_of(word)}:
                    found.setdefault(mark, [0, 0])[toxic] += 1
        yield counted()

    marks = rows.select("text", F.col("toxic").cast("int")).mapInArrow(
        count, "mark string, clean long, toxic long").groupBy("mark").agg(
        F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")).where(F.col("clean") + F.col("toxic") >= LEAST_SHARE * size)
    share = (F.col("toxic") + PRIOR_TEXTS * toxic) / (F.col("toxic") + F.col("clean") + PRIOR_TEXTS)
    kept = marks.withColumn("share", share).where(
        (F.col("share") >= 1.5 * toxic) | (F.col("mark").endswith(" ") & (F.col("clean") + F.col("toxic") >= 20))).collect()
    model = ({r.mark: r.share for r in kept if r.share >= 1.5 * toxic},
             {r.mark[:-1]: r.clean + r.toxic for r in kept if r.mark.endswith(" ")}, toxic)

    def grade(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = ToxicWords(*model, [])
        for batch in slices(batches, "text"):
            yield pa.RecordBatch.from_arrays(
                [pa.array(_step(words.highest(batch.column("text")))), batch.column("toxic")], ["step", "toxic"])

    steps = rows.select("text", F.col("toxic").cast("int")).mapInArrow(grade, "step long, toxic int").groupBy(
        "step").agg(F.count("*").alias("texts"), F.sum("toxic").alias("toxic")).collect()
    return *model, _rising_shares({r.step: (r.toxic, r.texts) for r in steps}, toxic)


def _rising_shares(counts: dict[int, tuple[int, int]], rate: float) -> list[float]:
    """Share of toxic texts at each step, pooled with lower steps wherever it would fall."""
    pools: list[list[float]] = []  # toxic texts, texts, steps
    for step in range(STEPS + 1):
        toxic, texts = counts.get(step, (0, 0))
        pools.append([toxic + 0.1 * rate, texts + 0.1, 1])
        while len(pools) > 1 and pools[-2][0] / pools[-2][1] >= pools[-1][0] / pools[-1][1]:
            last = pools.pop()
            pools[-1] = [a + b for a, b in zip(pools[-1], last, strict=True)]
    return [toxic / texts for toxic, texts, steps in pools for _ in range(int(steps))]


def score_toxicity(docs: DataFrame, labelled: DataFrame) -> DataFrame:
    """Score every whole text from 0 to 1, higher for texts likelier to be toxic.

    docs: text and any other columns, which are returned in a struct ``row`` beside
    ``score``. Null, empty and wordless texts get half the average rate. Without
    labelled texts all scores are 0.
    """
    sent = docs.sparkSession.sparkContext.broadcast(learn(labelled))  # bounded by LEAST_SHARE

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        words = _toxic_words(sent)
        for texts in batches:
            parts = slices(iter([pa.RecordBatch.from_arrays([texts], ["text"])]), "text")
            yield pa.array(np.concatenate([np.zeros(0), *(words.batch(part.column("text")) for part in parts)]))

    # Only the texts go to Python, and only their scores come back.
    return docs.select(F.struct("*").alias("row"), score.asNondeterministic()(docs["text"].cast("string")).alias("score"))


def labelled_texts(docs: DataFrame, labels: DataFrame, learned: Column) -> DataFrame:
    """All different labelled texts that may be learned from, stored for several passes.

    One document is chosen for each text by hashes alone. Its label is noted as a bit at a place that its hash gives, and
    the documents look it up there, so texts don't move. Only those that share a place are joined with their labels.
    """
    spark = docs.sparkSession
    folder = new_work_dir(spark, "toxicity")
    texts = docs.where(learned & F.col("text").isNotNull()).select("doc_id", "text", F.xxhash64("doc_id", "text").alias("key"))
    texts.select("doc_id", "key", F.xxhash64("text").alias("same"), F.length("text").alias("size")).write.parquet(f"{folder}/keys")
    keys = spark.read.parquet(f"{folder}/keys")
    chosen = keys.join(labels.where("toxic IS NOT NULL").select("doc_id", "toxic"), "doc_id").groupBy("same", "size").agg(
        F.min(F.struct("key", "toxic")).alias("first")).select("first.*")
    chosen.write.parquet(f"{folder}/chosen")
    chosen = spark.read.parquet(f"{folder}/chosen")

    place = F.pmod("key", F.lit(LABEL_BITS))
    places = keys.select(place.alias("place"), F.lit(1).alias("texts"), F.lit(None).alias("toxic")).unionByName(
        chosen.select(place.alias("place"), F.lit(0).alias("texts"), "toxic")).groupBy("place").agg(
        F.sum("texts").alias("texts"), F.max("toxic").alias("toxic")).where("toxic IS NOT NULL")
    bit, shared = F.bitmap_bit_position("place"), F.col("texts") > 1
    bits = places.groupBy(F.bitmap_bucket_number("place").alias("bucket")).agg(
        F.bitmap_construct_agg(F.when(shared | (F.col("toxic") == 0), bit)).alias("clean"),
        F.bitmap_construct_agg(F.when(shared | (F.col("toxic") != 0), bit)).alias("toxic"))
    noted = "shiftright(CAST(conv(hex(substring({}, CAST(bit DIV 8 AS INT) + 1, 1)), 16, 10) AS INT), CAST(bit % 8 AS INT)) % 2"
    found = texts.withColumns({"bucket": F.bitmap_bucket_number(place), "bit": F.bitmap_bit_position(place)}).join(
        F.broadcast(bits), "bucket").select("text", "key", F.expr(noted.format("clean")).alias("clean"), F.expr(noted.format("toxic")).alias("toxic"))
    alone = found.where("clean + toxic = 1").select("text", F.col("toxic").cast("int"))
    others = found.where("clean + toxic = 2").select("text", "key").join(chosen, "key").select(
        "text", F.col("toxic").cast("int")).dropDuplicates(["text"])
    alone.unionByName(others).write.parquet(f"{folder}/labelled")
    return spark.read.parquet(f"{folder}/labelled")


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score the documents table; a quarter of it, by checksum of doc_id, is held out of training."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    labelled = labelled_texts(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"), ~held_out)
    scored = score_toxicity(docs, labelled).select("row.doc_id", "score")
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
