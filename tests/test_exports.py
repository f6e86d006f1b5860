from pyspark.sql import functions as F

from landfall import tables as tb
from landfall.operators import export as ex
from landfall.plans import exports


def test_roundtrip_is_exact(spark, data_dir):
    rows = {r.table_name: r for r in exports.export_roundtrip_check(spark, f"{data_dir}/sf0.01").collect()}
    assert set(rows) == set(tb.TICKET_TABLES)
    for r in rows.values():
        assert r.rows_missing == 0 and r.rows_extra == 0 and r.rows_in_table == r.rows_read_back


def test_awkward_text_survives(spark, tmp_path):
    # Made-up rows with commas, quotes, newlines, spaces, empty text and NULLs.
    rows = [(1, 'a, "b"', " lead", None), (2, "", "line\nbreak", "ü日本"), (3, None, "|pipe|", "x")]
    df = spark.createDataFrame(rows, "id int, a string, b string, c string")
    ex.export_csv(df, str(tmp_path / "t"))
    back = ex.read_csv(spark, str(tmp_path / "t"), df.schema)
    assert sorted(back.collect()) == sorted(df.collect())


def test_export_refuses_existing_folder(spark, tmp_path):
    df = spark.range(3)
    ex.export_csv(df, str(tmp_path / "t"))
    try:
        ex.export_csv(df, str(tmp_path / "t"))
    except Exception:
        return
    raise AssertionError("an existing folder was overwritten")


def test_by_month_counts_match(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    got = {(r.year, r.month): r.rows for r in exports.export_sales_by_month(spark, folder).collect()}
    rows = exports.table_rows(spark, folder, "sales")
    want = {(r.y, r.m): r.c for r in rows.groupBy(F.year("saletime").alias("y"), F.month("saletime").alias("m"))
            .agg(F.count("*").alias("c")).collect()}
    assert got == want


def test_clustered_layout_joins_without_exchange(spark, data_dir):
    from landfall.plans.common import fresh_database

    folder = f"{data_dir}/sf0.01"
    database = fresh_database(spark, "layout")
    clustered = exports.clustered_sales_layout(spark, folder, buckets=4, database=database)
    assert clustered.count() == exports.table_rows(spark, folder, "sales").count()
    listing = exports.table_rows(spark, folder, "listing")
    exports.write_clustered(listing, f"`{database}`.listing_clustered", 4, "listid", "dateid")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = clustered.join(spark.table(f"`{database}`.listing_clustered"), "listid")
        plan = joined._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "Exchange" not in plan


def test_export_all_tables_reports_table_counts(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    got = {r.table_name: r.rows_written for r in exports.export_all_tables(spark, folder).collect()}
    want = {t: exports.table_rows(spark, folder, t).count() for t in tb.TICKET_TABLES}
    assert got == want
