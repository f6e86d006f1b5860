"""Packing, sharding and vector links: exact round trips and brute force."""

import os
from collections import defaultdict

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from landfall.llm import bestfit, mixture, sharding

TEXTS = [(i, ("It's rock'n'roll, 12 Été!  " * (i * 7 % 40 + 1)) + "x" * i, f"s{i % 3}") for i in range(60)]
TEXTS += [(100, None, None), (101, "", "s0"), (102, "word " * 9000, "s1"), (102, "again", "s1")]


def expected_ids():
    tokenizer = Tokenizer.from_file(mixture.default_tokenizer())
    return sorted([*tokenizer.encode(t or "", add_special_tokens=False).ids, 1] for _, t, _ in TEXTS)


def docs(spark, rows=TEXTS):
    return spark.createDataFrame(rows, "doc_id long, text string, source string")


def test_mixture_packing_keeps_every_id(spark):
    for weights in (None, {"s0": 0.8, "s1": 0.1}):
        pieces = mixture.pack_documents(docs(spark), mixture.default_tokenizer(), mixture=weights).collect()
        by_doc, by_sequence = defaultdict(list), defaultdict(list)
        for p in pieces:
            assert len(p.ids) == 4 * p.length
            by_doc[p.doc_id, p.doc_tokens].append(p)
            by_sequence[p.sequence_id].append(p)
        texts = []
        for own in by_doc.values():
            own.sort(key=lambda p: p.start)
            assert [p.start for p in own] == list(np.cumsum([0, *(p.length for p in own[:-1])]))
            texts.append(np.frombuffer(b"".join(p.ids for p in own), "<u4").tolist())
        assert sorted(texts) == expected_ids()
        for own in by_sequence.values():
            own.sort(key=lambda p: p.offset)
            ends = np.cumsum([p.length for p in own])
            assert [p.offset for p in own] == [0, *ends[:-1]] and ends[-1] <= mixture.SEQUENCE_TOKENS
    assert mixture.pack_documents(docs(spark, []), mixture.default_tokenizer()).count() == 0


def test_many_small_sources_are_mixed(spark):
    rows = [(i, "word " * 1500, f"s{i // 4}") for i in range(400)]  # each source has a hundredth, one after the other
    pieces = mixture.pack_documents(docs(spark, rows), mixture.default_tokenizer()).collect()
    length = sum(p.length for p in pieces)
    early = defaultdict(int)
    for p in pieces:
        place = p.sequence_id * mixture.SEQUENCE_TOKENS + p.offset
        early[p.source] += max(0, min(p.length, length // 2 - place))
    assert len(early) == 100
    assert all(abs(n - length / 200) <= 2 * mixture.TURN_TOKENS for n in early.values())


def test_best_fit_matrix_restores_documents(spark):
    found = defaultdict(list)
    for r in bestfit.pack_best_fit(docs(spark), mixture.default_tokenizer()).collect():
        first = 0
        for end, doc_id, start in zip(r.segment_ends, r.doc_ids, r.starts):
            found[doc_id].append((start, r.ids[first:end]))
            assert r.positions[first:end] == list(range(end - first))
            first = end
    ids = sorted(x for own in found.values() for x in _joined(own))
    assert ids == expected_ids()


def _joined(pieces):
    """Documents from (start, ids) pieces; pieces that start at 0 begin a document of their own."""
    whole = []
    for start, ids in sorted(pieces, key=lambda p: (p[0], -len(p[1]))):
        if start == 0:
            whole.append(ids)
        else:
            next(x for x in whole if len(x) == start).extend(ids)
    return whole


def test_best_fit_takes_the_least_room_that_is_enough():
    sequence, offset, count = bestfit.best_fit(np.array([6, 3, 5, 4, 2, 10]), 10)
    assert count == 3 and sorted(zip(sequence.tolist(), offset.tolist())) == [(0, 0), (1, 0), (1, 6), (2, 0), (2, 5), (2, 8)]


def test_shards_are_even_and_keep_copies_together(spark):
    rows = spark.range(6000).select(
        "id", F.when(F.col("id") < 2000, "hot").otherwise(F.col("id").cast("string")).alias("shard"), (F.col("id") % 50 + 1).alias("size"))
    dealt = sharding.shard_evenly(rows, F.col("size"), F.col("shard"), 10).select("row.id", "row.size", "row.shard", F.col("shard").alias("to"), "slot").toPandas()
    sizes = dealt.groupby("to")["size"].sum()
    assert len(dealt) == 6000 and len(sizes) == 10 and sizes.max() - sizes.min() <= 100
    assert all(sorted(own.slot) == list(range(len(own))) for _, own in dealt.groupby("to"))
    assert dealt[dealt.shard == "hot"].to.nunique() <= 5
    assert sharding.shard_evenly(rows.limit(0), F.col("size"), F.col("shard"), 10).count() == 0


def test_tokenizer_path_comes_from_the_environment():
    assert mixture.default_tokenizer().startswith(os.environ["TOKENIZER_DIR"])
