import datetime as dt
import io
import zipfile

import pytest
from pyspark.sql import functions as F

from landfall.operators.history import versions
from landfall.operators.latest import ARRIVAL_ORDER, latest_by_key
from landfall.operators.profile import duplicate_key_profile
from landfall.plans import landing, sales, setup, users
from landfall.sources import archives as arc
from landfall.sources.landed import read_landed
from landfall import tables as tb
from line_rules import split_fields


def test_profile_edge_cases(spark):
    df = spark.createDataFrame([(1,), (1,), (1,), (2,), (3,), (3,), (None,), (None,)], "k int")
    assert tuple(duplicate_key_profile(df, ["k"]).first()) == (3, 2, 6, 5)
    empty = spark.createDataFrame([], "k int")
    assert tuple(duplicate_key_profile(empty, ["k"]).first()) == (0, 0, None, None)


@pytest.mark.parametrize("scale,expected", [
    ("sf0.001", (150, 150, 1500, 1500)), ("sf0.01", (1500, 1498, 15000, 14998))])
def test_profile_on_order_customers(spark, data_dir, scale, expected):
    orders = spark.read.parquet(f"{data_dir}/{scale}/orders.parquet")
    assert tuple(duplicate_key_profile(orders, ["o_custkey"]).first()) == expected


def test_latest_by_key_orders_by_arrival(spark):
    rows = [(1, "a", dt.datetime(2024, 1, 1), "f1", 5), (1, "b", dt.datetime(2024, 1, 2), "f0", 1),
            (1, "c", dt.datetime(2024, 1, 2), "f0", 2), (2, "d", dt.datetime(2023, 1, 1), "f9", 1)]
    df = spark.createDataFrame(rows, "k int, v string, landed_at timestamp_ntz, file_name string, line_number int")
    got = {r.k: r.v for r in latest_by_key(df, ["k"], ["v"]).collect()}
    assert got == {1: "c", 2: "d"}


def test_field_count_profile_matches_rules(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    got = {(r.table_name, r.field_count): (r.lines, r.files) for r in landing.field_count_profile(spark, folder).collect()}
    want = {}
    for t, spec in tb.TICKET_TABLES.items():
        per = {}
        for r in read_landed(spark, folder, t).collect():
            text = r.line[:-1] if r.line.endswith("\r") else r.line
            if r.line_number == 1 or text == "":
                continue
            f = split_fields(text, spec.options.delimiter)
            n = None if f is None else len(f)
            lines, files = per.get(n, (0, set()))
            per[n] = (lines + 1, files | {r.file_name})
        for n, (lines, files) in per.items():
            want[(t, n)] = (lines, len(files))
    assert got == want


def test_approximations_within_bounds(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    rows = sales.inputs.sales(spark, folder)
    exact = {r.eventid: r.n for r in rows.groupBy("eventid").agg(F.countDistinct("buyerid").alias("n")).collect()}
    for r in sales.approx_distinct_buyers_per_event(spark, folder).collect():
        assert abs(r.est_buyers - exact[r.eventid]) <= 0.05 * exact[r.eventid] + 1
    counts = {r.sellerid: r["count"] for r in rows.groupBy("sellerid").count().collect()}
    total = sum(counts.values())
    top = {r.sellerid: r.est_sales for r in sales.approx_top_sellers(spark, folder).collect()}
    assert len(top) <= 100
    for s, c in counts.items():
        if c > 0.01 * total:
            assert s in top
        if c < 0.005 * total:
            assert s not in top
    for s, est in top.items():
        assert abs(est - counts[s]) <= 0.001 * total


def test_sample_is_reproducible_and_sized(spark, data_dir):
    folder = f"{data_dir}/sf0.1"
    a = sales.sales_sample_by_month(spark, folder, seed=11)
    b = sales.sales_sample_by_month(spark, folder, seed=11)
    key = ["file_name", "line_number"]
    assert sorted(a.select(*key).collect()) == sorted(b.select(*key).collect())
    n = {(r.y, r.m): r.c for r in sales.inputs.sales(spark, folder).where("saletime is not null")
         .groupBy(F.year("saletime").alias("y"), F.month("saletime").alias("m")).agg(F.count("*").alias("c")).collect()}
    k = {(r.y, r.m): r.c for r in a.groupBy(F.year("saletime").alias("y"), F.month("saletime").alias("m"))
         .agg(F.count("*").alias("c")).collect()}
    for key_, total in n.items():
        assert abs(k.get(key_, 0) - 0.01 * total) <= 4 * (0.01 * total) ** 0.5 + 2


def test_merge_is_repeatable_and_keeps_latest(spark, data_dir):
    from landfall.plans.common import fresh_database

    folder = f"{data_dir}/sf0.01"
    database = fresh_database(spark, "merge")
    first = sorted(users.merge_user_changes(spark, folder, database).collect())
    again = sorted(users.merge_user_changes(spark, folder, database).collect())
    assert first == again
    assert len({r.userid for r in first}) == len(first)


def test_history_versions(spark):
    cols = tb.USERS.column_names
    base = [None] * (len(cols) - 1)
    def row(uid, email, day, line):
        vals = list(base)
        vals[5] = email
        return (uid, *vals, dt.datetime(2024, 1, day), "f", line)
    schema = ", ".join(f"{c.name} {c.spark_type.simpleString()}" for c in tb.USERS.columns)
    df = spark.createDataFrame([row(1, "a@x", 1, 1), row(1, "a@x", 2, 1), row(1, "b@x", 3, 1), row(1, "a@x", 4, 1)],
                               schema + ", landed_at timestamp_ntz, file_name string, line_number bigint")
    got = [(r.version, r.email, r.valid_from.day, r.valid_to.day if r.valid_to else None, r.is_current)
           for r in versions(df, "userid", users.USER_ATTRIBUTES, ARRIVAL_ORDER, "landed_at").orderBy("version").collect()]
    assert got == [(1, "a@x", 1, 3, False), (2, "b@x", 3, 4, False), (3, "a@x", 4, None, True)]


def test_connected_components_against_union_find(spark):
    edges = [(1, 2), (2, 3), (4, 5), (6, 7), (7, 8), (8, 9), (9, 10), (11, 6)]
    df = spark.createDataFrame(edges, "src long, dst long")
    got = {r.vertex: r.label for r in users.connected_components(df).collect()}
    parent = {}
    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x
    for a, b in edges:
        ra, rb = find(a), find(b)
        parent[max(ra, rb)] = min(ra, rb)
    comp = {}
    for v in parent:
        comp.setdefault(find(v), []).append(v)
    want = {v: min(vs) for vs in comp.values() for v in vs}
    assert got == want


def _zip(members):
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        for name, data in members:
            if name.endswith("/"):
                z.writestr(zipfile.ZipInfo(name), b"")
            else:
                z.writestr(name, data)
    return buf.getvalue()


def test_archive_members_and_extract(spark, tmp_path):
    import warnings

    # A made-up archive with a directory entry, nested and empty members, an
    # unsafe name and a repeated name; the second "archive" is not a ZIP.
    with warnings.catch_warnings():
        warnings.simplefilter("ignore")
        good = _zip([("drop/", b""), ("drop/a.txt", b"abc"), ("drop/2024/n.txt", b"x"), ("drop/empty.txt", b""),
                     ("../outside.txt", b"no"), ("drop/a2.txt", b"1"), ("drop/a2.txt", b"2")])
    df = spark.createDataFrame([("in/one.zip", good), ("in/bad.zip", b"not a zip")], "archive_name string, content binary")
    listed = sorted((r.archive_name, r.member, r.is_dir, r.size_bytes) for r in arc.list_members(df).collect()
                    if r.member is not None)
    assert ("in/one.zip", "drop/", True, 0) in listed and len(listed) == 7
    out = {(r.archive_name, r.member): (r.size_bytes, r.status)
           for r in arc.extract(df, str(tmp_path)).collect()}
    assert out[("in/one.zip", "drop/a.txt")] == (3, "written")
    assert out[("in/one.zip", "drop/empty.txt")] == (0, "written")
    assert out[("in/one.zip", "../outside.txt")] == (None, "unsafe_name")
    assert out[("in/one.zip", "drop/a2.txt")] == (None, "duplicate_name")
    assert out[("in/bad.zip", None)] == (None, "unreadable")
    assert (tmp_path / "in" / "one" / "drop" / "a.txt").read_bytes() == b"abc"
    assert not (tmp_path / "in" / "outside.txt").exists()
    again = {(r.archive_name, r.member): r.status for r in arc.extract(df, str(tmp_path)).collect()}
    assert again[("in/one.zip", "drop/a.txt")] == "written"


def test_archive_members_of_landed_archives(spark, data_dir):
    rows = setup.archive_members(spark, f"{data_dir}/sf0.1").collect()
    assert any(r.member is None for r in rows)
    assert any(r.member == "../outside.txt" for r in rows)


def test_exact_quantile_matches_interpolated_median(spark):
    import random

    from landfall.operators.quantiles import exact_quantile

    rnd = random.Random(5)
    rows = [("a", float(rnd.randint(0, 50))) for _ in range(501)] + [("b", 1.0), ("b", 4.0)] + \
           [("c", None), ("c", 7.0)] + [("a", None)]
    df = spark.createDataFrame(rows, "k string, v double")
    got = {r.k: r.m for r in exact_quantile(df, ["k"], "v", 0.5, "m").collect()}
    for q in (0.5,):
        for key in ("a", "b", "c"):
            vals = sorted(v for k, v in rows if k == key and v is not None)
            pos = q * (len(vals) - 1)
            lo, hi = int(pos), min(int(pos) + 1, len(vals) - 1)
            want = vals[lo] + (vals[hi] - vals[lo]) * (pos - lo)
            assert abs(got[key] - want) < 1e-9


def test_medians_match_sql(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    got = {r.eventid: (r.listings, r.median_price) for r in sales.event_price_median(spark, folder).collect()}
    rows = sales.inputs.listing(spark, folder).where("priceperticket is not null").groupBy("eventid").agg(
        F.count("*").alias("n"), F.percentile(F.col("priceperticket").cast("double"), F.lit(0.5)).alias("m"))
    want = {r.eventid: (r.n, r.m) for r in rows.collect()}
    assert got.keys() == want.keys()
    for k in want:
        assert got[k][0] == want[k][0] and abs(got[k][1] - want[k][1]) < 1e-9


def _python_versions(rows):
    """Versions by a plain sort per key, for comparison."""
    out = []
    by_key = {}
    for r in rows:
        by_key.setdefault(r[0], []).append(r)
    for k, rs in by_key.items():
        rs.sort(key=lambda r: (r[2], r[3], r[4]))
        starts = [r for i, r in enumerate(rs) if i == 0 or r[1] != rs[i - 1][1]]
        for i, r in enumerate(starts):
            nxt = starts[i + 1][2] if i + 1 < len(starts) else None
            out.append((k, r[1], i + 1, r[2], nxt, nxt is None))
    return sorted(out, key=lambda t: (t[0], t[2]))


def test_versions_with_a_hot_key_split_over_partitions(spark):
    import random

    from landfall.operators.history import versions

    rnd = random.Random(3)
    rows = []
    for i in range(4000):  # one hot key, spread over many partitions
        rows.append((7, rnd.choice(["a", "b", None]), dt.datetime(2024, 1, 1) + dt.timedelta(minutes=i),
                     f"f{i % 3}", i))
    for k in range(20):
        for i in range(rnd.randint(1, 6)):
            rows.append((k, rnd.choice(["x", "y"]), dt.datetime(2024, 1, 1 + i), "g", i))
    df = spark.createDataFrame(rows, "k int, v string, landed_at timestamp_ntz, file_name string, line_number int")
    got = sorted(((r.k, r.v, r.version, r.valid_from, r.valid_to, r.is_current)
                  for r in versions(df, "k", ["v"], ["landed_at", "file_name", "line_number"], "landed_at").collect()),
                 key=lambda t: (t[0], t[2]))
    assert got == _python_versions(rows)


def test_user_history_table_is_extended_not_rewritten(spark, data_dir):
    from landfall.plans.common import fresh_database

    folder = f"{data_dir}/sf0.01"
    database = fresh_database(spark, "history")
    first = sorted(map(tuple, users.user_history(spark, folder, database).collect()))
    again = sorted(map(tuple, users.user_history(spark, folder, database).collect()))
    assert first == again
    current = [r for r in first if r[-1]]
    assert len({r[0] for r in current}) == len(current)
