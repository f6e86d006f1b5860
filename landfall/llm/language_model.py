"""Log-probabilities of texts under a bigram model of the corpus, as a weighted backoff automaton.

Each word is a state. A known pair of words is an arc to the second word's state
with the pair's smoothed probability. Any other word is reached over the failure
arc, which costs the state's backoff weight and leads to the root, where every
word has an arc with its own probability. A text is read once from left to right:
the state is the word just read, and the weights of the arcs add up.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.llm.ngrams import END, block_totals, count_ngrams, pair_hashes, read_block, read_tokens, write_blocks
from landfall.session import new_work_dir


def _grams(batch: pa.RecordBatch) -> list[tuple[np.ndarray, np.ndarray]]:
    row, token, before = read_tokens(batch)
    training = batch.column("training").to_numpy(zero_copy_only=False)[row]
    return [(token, training), (pair_hashes(before, token), training)]


def score_texts(docs: DataFrame, training: Column) -> DataFrame:
    """Score every text under a model of the texts marked by ``training``.

    docs: doc_id and text; other columns are ignored. Words are runs without ASCII
    white space, A-Z in lower case. A null or empty text is an end token alone; a
    null mark means no training; repeated rows count and are scored each; an empty
    table gives no rows. Returns doc_id, training, n_tokens, n_known (tokens seen in
    training), train_tokens, base_score (log10 under single words, one added to each
    count) and score (log10 under the automaton).
    """
    spark = docs.sparkSession
    folder = new_work_dir(spark, "language-model")
    id_type = docs.schema["doc_id"].dataType.simpleString()
    blocks = write_blocks(docs.select("doc_id", docs["text"].cast("string"),
                                      F.coalesce(training, F.lit(False)).alias("training")), f"{folder}/blocks")
    totals = count_ngrams(blocks, _grams, f"{folder}/totals")
    sums = {r.gram_order: r for r in totals.groupBy("gram_order").agg(
        F.sum("types").alias("types"), F.sum("tokens").alias("tokens")).collect()}
    types, tokens, pairs = (sums[1].types, sums[1].tokens, sums[2].types) if sums else (0, 0, 0)
    # How many different words follow a word seen c times: c to this power, as for the average word.
    variety = np.log(max(1, pairs / max(1, types))) / np.log(max(2, tokens / max(1, types)))

    def score(block: pa.Table, answers: pa.Table) -> pa.Table:
        batch = read_block(block.column("rows")[0].as_py())
        row, token, before = read_tokens(batch)
        distinct, place = np.unique(token, return_inverse=True)
        known = block_totals(answers, 1).astype(float)
        count = known[place]
        ends = distinct[place] == END  # a text starts as often as one ends
        context = np.concatenate([[0.0], count[:-1]])
        context[np.concatenate([[True], ends[:-1]])] = count[ends][0]
        _, place = np.unique(pair_hashes(before, token), return_inverse=True)
        together = block_totals(answers, 2)[place]

        alone = (count + 1) / (tokens + types + 1)
        follow = context ** variety
        backoff = np.where(context > 0, follow / np.maximum(context + follow, 1), 1.0)
        arc = (1 - backoff) * together / np.maximum(context, 1) + backoff * alone
        n = batch.num_rows
        return pa.table([
            batch.column("doc_id"), batch.column("training"), pa.array(np.bincount(row, minlength=n)),
            pa.array(np.bincount(row, count > 0, minlength=n).astype(np.int64)), pa.array(np.full(n, tokens)),
            pa.array(np.bincount(row, np.log10(alone), minlength=n)), pa.array(np.bincount(row, np.log10(arc), minlength=n))],
            ["doc_id", "training", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    return blocks.select("block", "rows").groupBy("block").cogroup(
        totals.select("block", "gram_order", "shard", "totals").groupBy("block")).applyInArrow(
        score, f"doc_id {id_type}, training boolean, n_tokens long, n_known long, train_tokens long, "
               "base_score double, score double")


def document_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score the documents table; a seventh of it, by checksum of doc_id, is held out of training."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    scored = score_texts(docs, ~held_out)
    return scored.select("doc_id", (~F.col("training")).alias("held_out"), "n_tokens", "n_known", "train_tokens",
                         "base_score", "score")
