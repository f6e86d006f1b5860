"""Language identification against a greedy search, and on texts held out of learning."""

import zlib

import numpy as np
import pyarrow as pa

from landfall.llm import language

WORDS = {"en": "the of and to in that was with for this have from they which one would there their",
         "de": "der die und das nicht von ist des sich mit dem dass auch auf eine über für wäre",
         "ru": "и в не на что он как это она они мы весь который из за свой так один"}


def texts(lang, seed, count=40, words=30):
    r = np.random.default_rng(seed)
    return [" ".join(r.choice(WORDS[lang].split(), words)) + "." for _ in range(count)]


def test_phrases_are_the_longest_known_runs(monkeypatch):
    monkeypatch.setattr(language, "STRETCH", 64)
    sample = " ".join(texts("de", 1, 5)).encode()
    automaton = language.SampleAutomaton(sample)
    for text in [*texts("de", 2, 5), *texts("en", 2, 5), "", "x", "ü" * 200, "qqq die qq"]:
        data, expected = text.encode(), 0
        for a in range(0, len(data), 64):
            part = data[a:a + 64]
            while part:
                size = next((n for n in range(len(part), 0, -1) if part[:n] in sample), 1)
                part, expected = part[size:], expected + 1
        bits = language._cross_parse([automaton], pa.array([text], pa.large_string()))
        assert round(bits[0, 0] / automaton.bits) == expected, text


def test_languages_of_held_out_documents(spark, tmp_path):
    rows = [(i, t, lang, "x") for lang in WORDS for i, t in enumerate(texts(lang, 3), 100 * len(lang + WORDS[lang]))]
    rows += [(1, None, "en", None), (2, "", "en", None), (3, "12 !?", "de", None), (None, WORDS["de"], None, None),
             (4, "THE " * 50_000, None, None), (5, "Ü" * 3, None, None)]
    rows += [(10_000 + i, rows[0][1], "en", None) for i in range(100)]  # copies
    schema = "doc_id long, text string, lang string, row string"
    spark.createDataFrame(rows, schema).repartition(2).write.parquet(f"{tmp_path}/documents.parquet")
    found = {r.doc_id: r for r in language.document_languages(spark, str(tmp_path)).collect()}
    assert len(found) == len(rows)
    for doc_id, text, lang, _ in rows:
        r = found[doc_id]
        assert 0 <= r.score <= 1
        assert r.held_out == (doc_id is not None and zlib.crc32(str(doc_id).encode()) % 4 == 2)
        if not text or text == "12 !?":
            assert (r.lang_pred, r.score) == ("und", 0)
        elif lang:
            assert r.lang_pred == lang
    assert (found[None].lang_pred, found[4].lang_pred, found[5].lang_pred) == ("de", "en", "de")


def test_nothing_learned_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "some text", None)], "doc_id long, text string, lang string")
    sample = language.labelled_sample(docs, docs["doc_id"].isNotNull())
    assert [(r.lang_pred, r.score) for r in language.identify_languages(docs, sample).collect()] == [("und", 0.0)]
    assert language.identify_languages(docs.limit(0), {"en": b"some text"}).count() == 0
