"""The pipeline on a small table. All texts are made up for the test; some are odd on purpose."""

from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from landfall.llm import mixture

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def prose(seed, words=80):
    r = np.random.default_rng(seed)
    return " ".join("".join(r.choice(list("abcdefghiklmnoprstuvw"), r.integers(3, 9))) for _ in range(words))


def test_each_stage_takes_effect_and_clean_documents_stay(spark, tmp_path):
    line = "this line of a licence stands in each of these many documents of ours"
    passage = " ".join(prose(900, 30).split())
    texts = {i: prose(i) for i in range(60)}
    texts |= {i: f"{prose(i)} nastyword {prose(i + 500, 5)}" for i in range(100, 140)}  # half of them labelled toxic below
    texts |= {200 + i: f"{line}\n{prose(200 + i)}" for i in range(6)}
    texts |= {300: prose(300), 301: prose(300), 302: prose(300) + " end"}
    texts |= {400: f"{prose(400)} {passage} {prose(401)}", 500: None, 501: "", 502: "word"}
    rows = [(i, t, "en", f"s{i % 2}", len(t or "")) for i, t in texts.items()] + [(None, prose(600), None, None, None)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(i, 1, int(100 <= i < 120)) for i in [*range(40), *range(100, 120)]]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([("q1", passage)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")

    tokenizer, pieces = Tokenizer.from_file(mixture.default_tokenizer()), defaultdict(list)
    for p in corpus_pipeline.run(spark, str(tmp_path)).collect():
        pieces[p.doc_id].append((p.start, p.ids))
    found = {i: np.frombuffer(b"".join(ids for _, ids in sorted(own)), "<u4").tolist()[:-1] for i, own in pieces.items()}

    def ids(text):
        return tokenizer.encode(text or "", add_special_tokens=False).ids

    assert not set(range(100, 140)) & set(found)  # toxic, whether labelled or not
    assert {i: found[i] for i in range(60)} == {i: ids(texts[i]) for i in range(60)}
    assert found[None] == ids(prose(600)) and found[502] == ids("word")
    assert [i for i in range(200, 206) if found[i] == ids(texts[i])] == [205]  # the shared line stays in one
    assert len({300, 301, 302} & set(found)) == 1
    assert 400 in found and len(found[400]) < len(ids(texts[400])) - len(ids(passage)) // 2


def test_an_empty_table_gives_no_sequences(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
