"""Key profiles that grow file by file, and statements that prepare only what they read. Rows are made up for the tests."""

import datetime as dt

from landfall.operators.profile import PROFILE_COLUMNS, duplicate_key_profile
from landfall.plans import landing, profiles, sql
from landfall.session import new_work_dir

FILES = {"a": [1, 1, 2], "b": [3, None], "c": [2, 3, 3, 4], "d": [None], "e": [1, 9, 9]}


def test_profile_after_each_file_equals_a_full_one(spark):
    folder = new_work_dir(spark, "profile")
    rows = [(k, name, dt.datetime(2024, 1, 1 + i)) for i, (name, keys) in enumerate(FILES.items()) for k in keys]
    schema = "k int, file_name string, landed_at timestamp_ntz"
    for names in ("a", "bc", "abc", "de"):  # files that come again change nothing
        profiles.extend_profile(spark.createDataFrame([r for r in rows if r[1] in names], schema), "k", folder)
    found = {r.file_name: tuple(r[c] for c in PROFILE_COLUMNS) for r in profiles.profile_history(spark, folder).collect()}
    assert set(found) == set(FILES)
    for name, profile in found.items():
        whole = spark.createDataFrame([r for r in rows if r[1] <= name], schema)
        assert profile == tuple(duplicate_key_profile(whole, ["k"]).first())


def test_last_profile_equals_that_of_the_table(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    last = {}
    for r in profiles.key_profile_history(spark, folder).orderBy("landed_at", "file_name").collect():
        last[r.table_name, r.key_column] = tuple(r[c] for c in PROFILE_COLUMNS)
    assert last.pop(("listing", "sellerid")) == tuple(sql.seller_duplicate_profile(spark, folder).first())
    assert last == {(r.table_name, r.key_column): tuple(r[c] for c in PROFILE_COLUMNS)
                    for r in landing.key_profile_all_tables(spark, folder).collect()}


def test_a_statement_prepares_only_the_tables_it_reads(spark, data_dir, monkeypatch):
    prepared, load = [], sql.loaded
    monkeypatch.setattr(sql, "loaded", lambda spark, base, table, **kw: (prepared.append(table), load(spark, base, table, **kw))[1])
    statement = """WITH x AS (SELECT * FROM Category WHERE catid IN (SELECT catid FROM `event`))
                   SELECT count(*) AS n, 'FROM sales' AS note FROM x JOIN other.users USING (catid)"""
    assert sql.tables_read(spark, statement) == ["category", "event"]
    row = sql.run_sql_statement(spark, f"{data_dir}/sf0.001", "SELECT count(*) AS n, min(catname) AS name FROM category").first()
    assert prepared == ["category"] and row.n > 0
    sold = sql.run_sql_statement(spark, f"{data_dir}/sf0.001")
    assert sold.columns == ["eventid", "tickets", "revenue"] and sold.count() > 0
    assert prepared == ["category", "sales"]
