"""Loads that stop and run again, wait for input, and keep tables clustered. All lines are made up for the tests."""

import datetime as dt
import threading
import time

import pytest
from landed_lines import lines_frame

from landfall import tables as tb
from landfall.operators import catalog as cat
from landfall.operators import jobs, publish
from landfall.plans import loads, refresh
from landfall.plans.common import fresh_database

DAY = dt.datetime(2024, 1, 1)


def _listing(first, count, seller=7):
    return ["header", *[f"{i}|{seller}|3|{i % 50 + 1}|2|10|20|2024-01-01 00:00:00" for i in range(first, first + count)]]


def _content(spark, database, table="listing"):
    rows = spark.table(f"`{database}`.{table}").select("file_name", "line_number").collect()
    errors = spark.table(f"`{database}`.{cat.LOAD_ERRORS}").select("filename", "line_number").collect()
    files = spark.table(f"`{database}`.{cat.LOAD_FILES}").select("file_name", "rows_appended", "rejected").collect()
    return sorted(map(tuple, rows)), sorted(map(tuple, errors)), sorted(map(tuple, files))


@pytest.mark.parametrize("stop", [1, 4, 5])  # while writing; with only the rejects published; before the ledger
def test_a_stopped_load_runs_again_without_doubling_or_losing_a_row(spark, monkeypatch, stop):
    database = fresh_database(spark, "stopped")
    cat.create_tables(spark, database, [tb.LISTING])
    first = lines_frame(spark, {"a.txt": (DAY, _listing(1, 3))})
    second = lines_frame(spark, {"b.txt": (DAY, [*_listing(4, 3), "x", "y"]), "bad.txt": (DAY, ["header"] + ["x"] * 6)})
    jobs.run_load(spark, first, tb.LISTING, database, load_id=1, batch="month")

    steps = []

    def stopping(step):
        def run(*args):
            if len(steps) == stop:
                raise OSError("stopped")
            steps.append(step)
            return step(*args)
        return run

    with monkeypatch.context() as patch:
        patch.setattr(jobs, "write_batch", stopping(publish.write_batch))
        patch.setattr(jobs, "publish_folder", stopping(publish.publish_folder))
        with pytest.raises(OSError, match="stopped"):
            jobs.run_load(spark, second, tb.LISTING, database, load_id=2, batch="month")
    for _ in range(2):  # the second time there is nothing left to do
        summary = jobs.run_load(spark, second, tb.LISTING, database, load_id=2, batch="month")
        assert (summary.files, summary.failed_files, summary.rows_appended, summary.rejects) == (2, 1, 3, 8)
        rows, errors, files = _content(spark, database)
        assert rows == [("a.txt", n) for n in (2, 3, 4)] + [("b.txt", n) for n in (2, 3, 4)]
        assert errors == [("b.txt", 5), ("b.txt", 6)] + [("bad.txt", n) for n in range(2, 8)]
        assert files == [("a.txt", 3, 0), ("b.txt", 3, 2), ("bad.txt", 0, 6)]


def test_appended_tables_stay_clustered_in_few_files(spark):
    database = fresh_database(spark, "appended")
    cat.create_tables(spark, database, [tb.LISTING, tb.SALES], buckets=4)
    for i in range(5):
        for spec, lines in ((tb.LISTING, _listing(i * 40, 40)), (tb.SALES, ["header", *[
                f"{n}\t{n}\t7\t8\t3\t{n % 9 + 1}\t1\t5\t1\t1/2/2024 0:00:00" for n in range(i * 40, i * 40 + 40)]])):
            jobs.run_load(spark, lines_frame(spark, {f"{i}.txt": (DAY, lines)}), spec, database, load_id=i, batch="month")
    listing, sales = (spark.table(f"`{database}`.{t}") for t in ("listing", "sales"))
    assert listing.count() == sales.count() == 200
    assert len(sales.inputFiles()) <= 4 and len(listing.inputFiles()) <= 4
    for file in sales.inputFiles():
        days = [r.dateid for r in spark.read.parquet(file).select("dateid").collect()]
        assert days == sorted(days)
    # Sales are grouped by listid; a listing table written on the same key joins without moving either side.
    other = f"`{database}`.other"
    listing.select("listid", "numtickets").repartition(4, "listid").write.bucketBy(4, "listid").saveAsTable(other)
    joined = sales.hint("merge").join(spark.table(other), "listid")
    assert joined.count() == 200
    assert "hashpartitioning" not in joined._jdf.queryExecution().executedPlan().toString()


def test_tables_load_while_one_waits_for_its_file(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(jobs, "POLL_SECONDS", 0.1)
    late, database = f"{tmp_path}/late", fresh_database(spark, "waiting")
    inputs = {"category": lambda: lines_frame(spark, {"c.txt": (DAY, ["header", "1|Shows|Plays|All plays"])}),
              "venue": lambda: spark.read.parquet(late), "date": lambda: spark.read.parquet(f"{tmp_path}/never")}

    def land():
        files = spark.table(f"`{database}`.{cat.LOAD_FILES}")
        while not files.where("table_name = 'category'").count():  # the venue file lands after this load
            time.sleep(0.2)
            files = spark.table(f"`{database}`.{cat.LOAD_FILES}")
        lines_frame(spark, {"v.txt": (DAY, ["header", "1|Hall|Avon|NY|10"])}).write.parquet(late)

    cat.create_tables(spark, database, [tb.spec(t) for t in inputs])
    thread = threading.Thread(target=land)
    thread.start()
    found = {s.table_name: (s.status, s.rows_appended) for s in jobs.load_tables(spark, inputs, database, wait_seconds=40)}
    thread.join()
    assert found == {"category": ("loaded", 1), "venue": ("loaded", 1), "date": ("no input", 0)}


def test_daily_refresh_equals_one_load_of_everything(spark, data_dir, monkeypatch):
    folder, database = f"{data_dir}/sf0.001", fresh_database(spark, "daily")
    load, calls = jobs.run_load, []

    def stopping(*args, **kwargs):
        calls.append(1)
        if len(calls) == 6:
            raise OSError("stopped")
        return load(*args, **kwargs)

    with monkeypatch.context() as patch:
        patch.setattr(jobs, "run_load", stopping)
        with pytest.raises(RuntimeError, match="stopped"):
            refresh.daily_warehouse_refresh(spark, folder, database, 2)
    report = sorted(map(tuple, refresh.daily_warehouse_refresh(spark, folder, database, 2).collect()))
    assert sorted(map(tuple, refresh.daily_warehouse_refresh(spark, folder, database, 2).collect())) == report
    last = {r[0]: r[-1] for r in report}
    whole = {r.table_name: r for r in loads.load_ticket_tables(spark, folder).collect()}
    assert last == {t: r.rows_appended for t, r in whole.items()}
    for table, r in whole.items():
        assert spark.table(f"`{database}`.`{table}`").count() == r.rows_appended
        assert sum(x[5] for x in report if x[0] == table) == r.rejects


def test_days_that_landed_together_are_loaded_in_one_pass(spark, tmp_path, monkeypatch):
    database, load, calls = fresh_database(spark, "days"), jobs.run_load, []
    monkeypatch.setattr(jobs, "run_load", lambda *args, **kwargs: calls.append(1) or load(*args, **kwargs))
    cat.create_tables(spark, database, [tb.LISTING], buckets=2)
    files = {f"{day}.txt": (DAY + dt.timedelta(day), _listing(day * 10, 3)) for day in (0, 1, 40)}
    files["bad.txt"] = (DAY + dt.timedelta(80), ["header"] + ["x"] * 6)
    for late in ({}, {"late.txt": (DAY, _listing(900, 2))}, {}):  # the last time there is nothing new
        files |= late
        lines_frame(spark, files).write.mode("overwrite").parquet(f"{tmp_path}/landed_listing.parquet")
        spark.catalog.refreshByPath(str(tmp_path))
        refresh.refresh_table(spark, str(tmp_path), "listing", database)
    assert len(calls) == 2
    rows, errors, logged = _content(spark, database)
    assert rows == sorted([(f"{day}.txt", n) for day in (0, 1, 40) for n in (2, 3, 4)] + [("late.txt", 2), ("late.txt", 3)])
    assert errors == [("bad.txt", n) for n in range(2, 8)]
    assert logged == [("0.txt", 3, 0), ("1.txt", 3, 0), ("40.txt", 3, 0), ("bad.txt", 0, 6), ("late.txt", 2, 0)]
    runs = {(r.file_name, r.query) for r in spark.table(f"`{database}`.{cat.LOAD_FILES}").collect()}
    assert runs == {("0.txt", 20240101000), ("late.txt", 20240101001), ("1.txt", 20240102000), ("40.txt", 20240210000),
                    ("bad.txt", 20240321000)}
    assert len(spark.table(f"`{database}`.listing").inputFiles()) <= 4
