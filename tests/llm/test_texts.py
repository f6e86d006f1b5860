"""The text operators against plain restatements of what they compute."""

import itertools
import math
import random
import re
import string
import time
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from landfall.llm import (
    decontamination,
    language_model,
    lines,
    ngrams,
    similarity,
    toxicity,
    words,
)

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
SCHEMA = "doc_id long, text string, n_words string"  # the last column clashes with a result's name


def split(text):
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))


def frame(spark, docs):
    return spark.createDataFrame([(d, t, "x") for d, t in docs], SCHEMA)


def test_words_match_a_regular_expression():
    texts = ["a  b\tc", None, "", "É Été\x0bX", "end ", "straße\nTHE the"]
    found = words.find_words(pa.array(texts))
    got = [(int(r), found.data[a:b].tobytes().decode().translate(LOWER)) for r, a, b in zip(found.row, found.start, found.end)]
    assert got == [(i, w) for i, t in enumerate(texts) for w in split(t)]
    assert len(set(found.hash.tolist())) == len({w for _, w in got})


def test_benchmark_windows(spark, monkeypatch):
    r = random.Random(3)
    items = [(i, " ".join(r.choice("abc") for _ in range(r.choice([0, 2, 4, 9, 10, 11, 25])))) for i in range(20)]
    items += [(99, None), items[3]]
    docs = [(i, " ".join(r.choice("abcd" if i % 2 else "ABC") for _ in range(r.randint(0, 60)))) for i in range(120)]
    docs += [(1000, None), (1001, ""), (None, "a b a"), docs[0]]
    windows = defaultdict(set)
    for name, text in items:
        item = split(text)
        size = min(10, len(item))
        for i in range(len(item) - size + 1 if size else 0):
            windows[tuple(item[i:i + size])].add(str(name))
    expected = []
    for doc_id, text in docs:
        own, hit, names = split(text), set(), set()
        for size in {len(w) for w in windows}:
            for i in range(len(own) - size + 1):
                if found := windows.get(tuple(own[i:i + size])):
                    hit.update(range(i, i + size))
                    names |= found
        expected.append((doc_id, len(own), len(hit), sorted(names)))
    tests = spark.createDataFrame(items, "item_id long, text string")
    for block in (2_000_000, 150):  # one automaton, then several
        monkeypatch.setattr(decontamination, "BLOCK_BYTES", block)
        marked = decontamination.mark_benchmark(frame(spark, docs), tests)
        got = [(x.doc_id, x.n_words, x.n_hit, x["items"]) for x in marked.select("row.doc_id", "n_words", "n_hit", "items").collect()]
        assert sorted(got, key=str) == sorted(expected, key=str)


def test_passages_are_cut_out(spark):
    item = " ".join(f"w{i}" for i in range(12))
    docs = frame(spark, [(1, f"Before this {item}. After it, more words follow here and there, and some others too."), (2, item), (3, "clean")])
    kept = {r.doc_id: r.text for r in decontamination.decontaminate(
        docs, spark.createDataFrame([(1, item)], "item_id long, text string")).collect()}
    assert kept == {1: "Before this . After it, more words follow here and there, and some others too.", 3: "clean"}


def test_repeated_lines(spark):
    r = random.Random(1)
    pool = [("ÉÀ word line " * 5) + str(i) for i in range(12)] + ["short", "", " \x0b" + "X y" * 20 + "\t", "x Y" * 20 + "\r", "é" * 39, "é" * 40]
    docs = [(i if i % 17 else None, "\n".join(r.choice(pool) for _ in range(r.randint(0, 8)))) for i in range(80)]
    docs += [*docs[:9], (500, None), (501, ""), (5, "other\n" + pool[3])]
    holders = defaultdict(set)
    key = lambda line: line.strip(" \t\n\v\f\r").translate(LOWER)
    for doc_id, text in docs:
        for line in (text or "").split("\n"):
            if len(key(line)) >= 40:
                holders[key(line)].add(doc_id)
    last = {k: max((x for x in v if x is not None), default=None) for k, v in holders.items() if len(v) >= 5}
    expected = []
    for doc_id, text in docs:
        own = (text or "").split("\n")
        kept = [x for x in own if key(x) not in last or last[key(x)] == doc_id]
        expected.append((doc_id, len(own), len(own) - len(kept), "\n".join(kept)))
    result = lines.drop_repeated_lines(frame(spark, docs)).select("row.doc_id", "n_lines", "n_dropped", "kept_text")
    assert sorted(map(tuple, result.collect()), key=str) == sorted(expected, key=str)
    assert lines.drop_repeated_lines(frame(spark, [])).count() == 0


def test_scores_match_the_formula(spark, monkeypatch):
    monkeypatch.setattr(ngrams, "SHARD_BYTES", 200)  # several shards
    r = random.Random(2)
    docs = [(1, None), (2, ""), (3, "A  b\tc a b"), *((i, " ".join(r.choice("abcdefg") for _ in range(9))) for i in range(4, 60))]
    held = {d for d, _ in docs if zlib.crc32(str(d).encode()) % 7 == 2}
    read = lambda text: [*split(text), "\0end"]
    alone, pairs = Counter(), Counter()
    for doc_id, text in docs:
        if doc_id not in held:
            alone.update(read(text))
            pairs.update(zip(["\0", *read(text)], read(text)))
    tokens, types = alone.total(), len(alone)
    alone["\0"] = alone["\0end"]
    power = math.log(len(pairs) / types) / math.log(tokens / types)
    scored = language_model.score_texts(frame(spark, docs), F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 != 2)
    got = {x.doc_id: x for x in scored.collect()}
    for doc_id, text in docs:
        base = score = 0
        for before, word in zip(["\0", *read(text)], read(text)):
            p = (alone[word] + 1) / (tokens + types + 1)
            c = alone[before]
            backoff = c ** power / (c + c ** power) if c else 1
            base += math.log10(p)
            score += math.log10((1 - backoff) * pairs[before, word] / max(1, c) + backoff * p)
        x = got[doc_id]
        assert (x.training, x.n_tokens, x.train_tokens) == (doc_id not in held, len(read(text)), tokens)
        assert abs(x.base_score - base) < 1e-9 and abs(x.score - score) < 1e-9
    assert language_model.score_texts(frame(spark, []), F.lit(True)).count() == 0


def test_totals_may_exceed_32_bits(spark, tmp_path):
    weigh = lambda batch: [(np.array([5, 9, 5], np.uint64), np.array([2e9, 1, 0]))]
    blocks = ngrams.write_blocks(frame(spark, [(1, "a"), (2, "b")]).repartition(2, "doc_id").select("text"), f"{tmp_path}/blocks")
    rows = ngrams.count_ngrams(blocks, weigh, f"{tmp_path}/totals")
    n = blocks.count()
    block = rows.where(F.col("block") == rows.first().block).toArrow()
    assert n == 2 and ngrams.block_totals(block, 1).tolist() == [4_000_000_000, 2]


def test_similar_groups(spark):
    r, docs = random.Random(5), []
    for _ in range(25):
        text = [r.choice("abcdefghijklmnop") * 2 for _ in range(r.choice([1, 2, 5, 11, 14, 20, 40, 90, 200]))]
        for _ in range(8):
            own = list(text)
            for _ in range(r.choice([0, 1, 1, 2, 4])):
                i = r.randrange(len(own))
                own[i:i + 1] = r.choice([["zz"], ["q", "r"]])
            docs.append((len(docs), " ".join(own)))
    docs += [(9000, None), (9001, ""), (9002, "  ")]
    for width, percent in ((3, 90), (5, 80)):
        sets = {d: {tuple(w[i:i + width]) for i in range(max(1, len(w) - width + 1))} if (w := split(t)) else set() for d, t in docs}
        name = {d: d for d in sets}
        for a in sets:
            for b in sets:
                if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]) and name[a] != name[b]:
                    old, new = max(name[a], name[b]), min(name[a], name[b])
                    name = {d: new if n == old else n for d, n in name.items()}
        linked = similarity.link_similar(frame(spark, docs), width, percent).select("row.doc_id", "n_shingles", "component_id")
        assert sorted(map(tuple, linked.collect())) == [(d, len(s), name[d]) for d, s in sets.items()]


def test_one_row_of_each_group_stays(spark):
    text = lambda name: " ".join(f"{name}{i}" for i in range(60))
    docs = [(1, text("a")), (1, text("a")), (1, text("a") + " end"), (2, text("a")), (1, text("b")), (None, text("c")),
            (None, text("c")), (None, text("c") + " end"), (None, text("d")), (3, text("d")), (4, ""), (4, ""), (None, None)]
    kept = similarity.keep_one_of_each_group(frame(spark, docs))
    assert kept.columns == ["doc_id", "text", "n_words"]
    got = sorted(((x.doc_id, (x.text or "")[:1]) for x in kept.collect()), key=str)
    assert got == sorted([(1, "a"), (1, "b"), (None, "c"), (3, "d"), (4, ""), (4, ""), (None, "")], key=str)


def test_linked_sets_share_a_signature_and_others_do_not():
    draw = np.random.default_rng(6)
    for percent in (80, 90):
        for size in (1, 3, 9, 19, 40, 150, 900):
            for _ in range(40):
                one = draw.integers(1, 2**63, size).astype(np.uint64)
                apart = size * (100 - percent) // (100 + percent)  # changed in both sets
                near = np.concatenate([one[apart:], draw.integers(1, 2**63, apart).astype(np.uint64)])
                far = draw.integers(1, 2**63, size).astype(np.uint64)
                sets = [np.sort(x) for x in (one, near, far)]
                row, found = similarity._signatures(np.repeat(np.arange(3), size), np.concatenate(sets), np.full(3, size), percent)
                one, near, far = (set(found[row == i].tolist()) for i in range(3))
                assert one & near
                assert size < 100 or not one & far


def test_outlines_keep_linked_sets_and_rule_out_others_of_any_size():
    draw = np.random.default_rng(8)
    for percent in (80, 90):
        for size in (1, 9, 70, 900, 20_000):
            one = draw.integers(1, 2**63, size).astype(np.uint64)
            apart = size * (100 - percent) // (100 + percent)
            near = np.concatenate([one[apart:], draw.integers(1, 2**63, apart).astype(np.uint64)])
            part = one[:-(-size * percent // 100)]
            far = np.concatenate([one[size // 2:], draw.integers(1, 2**63, size // 2).astype(np.uint64)])
            for other in (near, part):
                assert similarity._do_link(np.sort(one).tobytes(), np.sort(other).tobytes(), percent)
                assert similarity._may_link(similarity._outline(one), similarity._outline(other), percent)
            assert size < 70 or not similarity._may_link(similarity._outline(one), similarity._outline(far), percent)


def test_disguised_words_are_found(spark):
    # Invented texts; "grumpf" and "blarnok" stand for insults.
    r = random.Random(4)
    plain = lambda: " ".join("".join(r.choice(["ta", "mi", "so", "len"]) for _ in range(3)) for _ in range(15))
    rows = [(plain() + (" grumpf" if i % 2 else " blarnok") * (i % 5 == 0), int(i % 5 == 0)) for i in range(600)]
    labelled = spark.createDataFrame(rows, "text string, toxic int")
    bad = ["gr0mpf blarnok", "you GRUMPF!", "gruuumpf", "b.l.a.r.n.o.k", "b l a r n o k", "bl@rn0k"]
    good = [plain() for _ in range(10)] + [None, "", "?!"]
    docs = frame(spark, [(i, t) for i, t in enumerate([*bad, *good])])
    scores = [x.score for x in toxicity.score_toxicity(docs, labelled).orderBy("row.doc_id").select("score").collect()]
    assert min(scores[:6]) >= toxicity.THRESHOLD > max(scores[6:])
    assert toxicity.score_toxicity(docs, labelled.limit(0)).where("score = 0").count() >= 3


def insult_scorer():
    # Invented words; "grumpf", "blarnok" and "vuss" stand for insults.
    plain = {"".join(x): 50 for x in itertools.product(["ta", "mi", "so", "len"], repeat=3)}
    marks = {mark: 0.9 for word in ("grumpf", "blarnok", "vuss") for mark in toxicity.marks_of(word)}
    return toxicity.ToxicWords(marks, plain | {"grumpf": 50, "blarnok": 50, "vuss": 50}, 0.1, [])


def test_insults_are_found_anywhere_between_spaces():
    words = insult_scorer()
    for text in ("tamiso-grumpf", "so,blarnok", "<b>vuss</b>", "(vuss)", "!vuss!", "vu$$", "vu$$!", "(bl4rn0k)", "tamiso,bl@rnok", "tamiso(vu55)"):
        assert words.score(text) == 0.9, text
    for text in ("tamiso-lenmiso", "(tamiso)", "so,len", "!?", "$100", "2024-01-10"):
        assert words.score(text) == 0.1, text


def test_insults_are_found_at_any_length():
    words = insult_scorer()
    path = "tamiso/lenmiso/" * 20
    for text in ("bl" + "a" * 90 + "rnok", "b" + "-_" * 40 + "l.a.r.n.o.k", path + "bl@rn0k", path + "vu$$/" + path, "9" * 50 + "bl4rnok"):
        assert words.score(text) == 0.9, text
    assert words.score(path + "2024") == 0.1


def test_insults_spelled_apart_are_found_in_any_script_and_length():
    # Invented words that stand for insults.
    insults = ["vuk", "grumpf", "blarnok", "gr\u00f6mpf", "\u0431\u043b\u0430\u0440\u043d", "tamisolenblarnok"]
    marks = {word + " ": 0.9 for word in insults}
    words = toxicity.ToxicWords(marks, dict.fromkeys(insults, 50), 0.1, [])
    bad = [*(" ".join(word) for word in insults), "so G R U M P F  so", "a b g r u m p f c", "g r u m p f\nx", "b l 4 r n o k"]
    good = ["v u", "a v u k b", "g r u m p", "1 2 3 4 5", "g", "", None, "vu k"]
    scores = words.highest(pa.array([*bad, *good, "g r u", "m p f"]))  # the last two are texts of their own
    assert (scores[:len(bad)] == 0.9).all() and (scores[len(bad):] <= 0.1).all()
    started = time.process_time()
    assert words.highest(pa.array(["1 7 " * 100_000 + "a b " * 100_000])).max() <= 0.1
    assert time.process_time() - started < 60
