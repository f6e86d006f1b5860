"""Jobs that run again on new input, and jobs of which a part fails. All rows are made up for the tests."""

import datetime as dt
import io
import math
import random
import zipfile

import pytest
from landed_lines import lines_frame

from landfall import tables as tb
from landfall.operators import jobs
from landfall.operators.quantiles import exact_quantile
from landfall.plans import exports, loads, model, users
from landfall.plans.common import fresh_database
from landfall.sources import archives as arc


def _user_files(spark, folder, files):
    lines_frame(spark, files).write.parquet(f"{folder}/landed_users.parquet")
    return str(folder)


def test_history_goes_on_from_the_stored_versions(spark, tmp_path):
    first = {"a.txt": (dt.datetime(2024, 1, 1), ["header", "1|one|||||a@x", "2|two"])}
    change = {"b.txt": (dt.datetime(2024, 1, 2), ["header", "1|one|||||a@x", "1|one|||||b@x", "3|three"])}
    database = fresh_database(spark, "history")
    users.user_history(spark, _user_files(spark, tmp_path / "first", first), database).collect()
    changed = _user_files(spark, tmp_path / "change", change)
    for _ in range(2):  # the same files again change nothing
        rows = users.user_history(spark, changed, database)
        got = sorted((r.userid, r.version, r.email, r.valid_from.day, r.is_current) for r in rows.collect())
        assert got == [(1, 1, "a@x", 1, False), (1, 2, "b@x", 2, True), (2, 1, None, 1, True), (3, 1, None, 2, True)]


def _zip(spark, members, spoil=None):
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as out:
        for name, content in members.items():
            out.writestr(name, content)
    data = bytearray(buffer.getvalue())
    if spoil:
        data[data.index(spoil.encode()) + len(spoil)] = 0xFF  # no valid deflate block begins so
    return spark.createDataFrame([("x.zip", data)], "archive_name string, content binary")


def test_redelivered_members_replace_those_of_equal_size(spark, tmp_path):
    for price in ("10", "99"):
        arc.extract(_zip(spark, {"1:notes.txt": f"price {price}"}), str(tmp_path)).collect()
    assert (tmp_path / "x" / "1:notes.txt").read_text() == "price 99"


def test_a_corrupt_member_is_unreadable_and_others_are_written(spark, tmp_path):
    rows = arc.extract(_zip(spark, {"bad.txt": "text " * 50, "good.txt": "fine"}, spoil="bad.txt"), str(tmp_path)).collect()
    assert {r.member: r.status for r in rows} == {"bad.txt": arc.UNREADABLE, "good.txt": arc.WRITTEN}


def test_clashing_members_are_refused_and_others_are_written(spark, tmp_path):
    members = {"a//b.txt": "1", "a/b.txt": "2", "x": "3", "x/y/z.txt": "4", "./c.txt": "5", ".": "6", "x2/y.txt": "7"}
    rows = arc.extract(_zip(spark, members), str(tmp_path)).collect()
    assert {r.member: r.status for r in rows} == {
        **dict.fromkeys(["a//b.txt", "a/b.txt", "x", "x/y/z.txt"], arc.DUPLICATE_NAME),
        ".": arc.UNSAFE_NAME, "./c.txt": arc.WRITTEN, "x2/y.txt": arc.WRITTEN}
    written = {str(p.relative_to(tmp_path / "x")): p.read_text() for p in tmp_path.rglob("*") if p.is_file()}
    assert written == {"c.txt": "5", "x2/y.txt": "7"}


def test_a_failed_load_is_seen_and_the_others_go_on(spark, data_dir, monkeypatch):
    load = jobs.run_load

    def without_sales(spark, lines, spec, *args):
        if spec.name == "sales":
            raise OSError("disk full")
        return load(spark, lines, spec, *args)

    monkeypatch.setattr(jobs, "run_load", without_sales)
    folder = f"{data_dir}/sf0.001"
    rows = {r.table_name: r.rows_appended for r in loads.load_ticket_tables(spark, folder).collect()}
    assert set(rows) == set(tb.TICKET_TABLES) and [t for t, n in rows.items() if n is None] == ["sales"]
    for job in (loads.load_reject_log, exports.export_all_tables):
        with pytest.raises(RuntimeError, match="sales: disk full"):
            job(spark, folder)


def test_an_existing_export_folder_fails_after_the_others_are_written(spark, data_dir, tmp_path):
    (tmp_path / "venue").mkdir()
    with pytest.raises(RuntimeError, match="venue"):
        exports.export_all_tables(spark, f"{data_dir}/sf0.001", str(tmp_path))
    assert {p.name for p in tmp_path.iterdir() if (p / "_SUCCESS").exists()} == set(tb.TICKET_TABLES) - {"venue"}


def test_refused_files_are_recovered_once(spark, data_dir):
    folder, database = f"{data_dir}/sf0.01", fresh_database(spark, "refused")
    loads.load_all_or_raise(spark, folder, database)
    first = sorted(loads.reload_refused_files(spark, folder, database).collect())
    assert first and len(set(first)) == len(first)
    assert sorted(loads.reload_refused_files(spark, folder, database).collect()) == first


def test_medians_of_common_values_and_null_groups(spark):
    rows = [("a", 5.0)] * 500 + [("a", 1.0)] * 3 + [(None, 2.0), (None, 4.0), ("b", None)]
    got = exact_quantile(spark.createDataFrame(rows, "k string, v double"), ["k"], "v", name="median")
    assert {r.k: r.median for r in got.collect()} == {"a": 5.0, None: 3.0}


def test_sale_model_learns_a_real_signal(spark):
    draw, start = random.Random(3), dt.datetime(2024, 1, 1)
    rows = []
    for i in range(600):
        price, listed = draw.uniform(10, 500), start + dt.timedelta(hours=i)
        sold = price < 200
        rows.append((i, i % 20, i % 7, listed, listed + dt.timedelta(hours=5) if sold else None, price, float(sold),
                     math.log1p(price), 2.0, math.log1p(2 * price), 0.0, 0.0, "Shows"))
    examples = spark.createDataFrame(rows, "listid int, sellerid int, eventid int, listtime timestamp_ntz, first_sale timestamp_ntz, "
                                           "price double, label double, log_price double, numtickets double, log_total double, "
                                           "venueseats double, has_venue double, catgroup string")
    assert model.fit_sale_model(examples).first().auc > 0.9
