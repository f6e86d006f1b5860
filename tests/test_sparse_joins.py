from pyspark.sql import functions as F

from landfall.operators.sparse import split_by_keys


def test_rows_without_a_key_are_told_apart(spark):
    rows = spark.range(3000).select(F.when(F.col("id") > 0, F.col("id")).alias("name"), F.lit("x").alias("text"))
    keys = spark.range(0, 3000, 10).select(F.col("id").alias("name"))
    perhaps, others = split_by_keys(rows, keys, "name")
    assert perhaps.columns == others.columns == ["name", "text"]
    assert perhaps.join(keys, "name").count() == 299
    assert others.join(keys, "name").count() == 0
    assert perhaps.count() + others.count() == 3000
    assert perhaps.count() < 310

    perhaps, others = split_by_keys(rows, keys.limit(0), "name")
    assert (perhaps.count(), others.count()) == (0, 3000)
