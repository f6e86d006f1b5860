"""Learning of toxic words. All texts are made up for the tests."""

from pyspark.sql import functions as F
from pyspark.sql.classic.dataframe import DataFrame

from landfall.llm import toxicity


def test_every_labelled_text_is_learned_from(spark):
    docs = spark.range(60_000).select(F.col("id").alias("doc_id"), F.format_string("text %d", "id").alias("text"))
    labels = docs.where("doc_id % 2 = 0").select("doc_id", (F.col("doc_id") % 4 == 0).cast("int").alias("toxic"))
    learned = toxicity.labelled_texts(docs, labels, F.col("doc_id") >= 10_000)
    found = learned.agg(F.count("*"), F.countDistinct("text"), F.sum("toxic")).first()
    assert tuple(found) == (25_000, 25_000, 12_500)


def test_labelled_texts_do_not_move_to_their_labels(spark, tmp_path, monkeypatch):
    docs = spark.range(3000).select(F.col("id").alias("doc_id"), F.format_string("text %d", F.col("id") % 2000).alias("text"))
    docs = docs.unionByName(docs.where("doc_id < 10"))
    labels = spark.range(0, 3000, 2).select(F.col("id").alias("doc_id"), (F.col("id") % 1000 < 500).cast("int").alias("toxic"))
    expected = {(f"text {i}", int(i % 1000 < 500)) for i in range(0, 2000, 2)}
    joined, join = [], DataFrame.join

    def noted(left, right, on=None, how=None):
        if on in ("doc_id", "key") and "text" in left.columns:
            joined.append(left.count())
        return join(left, right, on, how)

    monkeypatch.setattr(DataFrame, "join", noted)
    for bits, most in ((1 << 26, 50), (1 << 15, 3010)):  # with few places, many texts share one
        monkeypatch.setattr(toxicity, "LABEL_BITS", bits)
        assert sorted(map(tuple, toxicity.labelled_texts(docs, labels, F.lit(True)).collect())) == sorted(expected)
        assert joined and joined.pop() <= most


def test_a_task_passes_its_counts_on_without_losing_any(spark, monkeypatch):
    monkeypatch.setattr(toxicity, "slices", lambda batches, text: (b.slice(i, 1) for b in batches for i in range(b.num_rows)))
    rows = spark.createDataFrame([(f"plain words number{'abcdefgh'[i % 8]}", 0) for i in range(60)] + [("vile words", 1)] * 30,
                                 "text string, toxic int").coalesce(1)
    whole = toxicity.learn(rows)
    monkeypatch.setattr(toxicity, "COUNTED_MARKS", 3)
    assert toxicity.learn(rows) == whole
    assert whole[0]["vile "] > 0.7 and whole[1]["words"] == 90


def test_columns_beside_the_text_stay_out_of_python(spark):
    # Python can't take intervals of months, so they only come through if they are not sent there.
    docs = spark.range(5).selectExpr("id AS doc_id", "if(id = 3, NULL, 'plain words') AS text", "make_ym_interval(1, CAST(id AS INT)) AS age")
    labelled = spark.createDataFrame([("plain words", 0), ("vile words", 1)], "text string, toxic int")
    scored = toxicity.score_toxicity(docs, labelled).where("score >= 0").select("row.doc_id", F.col("row.age").cast("string").alias("age"))
    assert {r.doc_id: r.age for r in scored.collect()} == {i: f"INTERVAL '1-{i}' YEAR TO MONTH" for i in range(5)}
