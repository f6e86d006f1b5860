"""Jobs checked against plain-Python computations over the rows that the
line-by-line load rules produce from the same landed lines."""

import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from landfall import tables as tb
from landfall.plans import checks, landing, loads, sales, users
from landfall.sources.landed import read_landed
from line_rules import check_line, load_rows, split_fields

SCALE = "sf0.01"


@pytest.fixture(scope="module")
def py_tables(spark, data_dir):
    """{table: [dict(row, file_name, line_number, landed_at)]} by the Python rules."""
    folder = f"{data_dir}/{SCALE}"
    out = {}
    for name, spec in tb.TICKET_TABLES.items():
        lines = read_landed(spark, folder, name).collect()
        landed = {r.file_name: r.landed_at for r in lines}
        appended, _ = load_rows(lines, spec)
        out[name] = [dict(zip(spec.column_names, v), file_name=f, line_number=n, landed_at=landed[f])
                     for f, n, v in appended]
    return folder, out


def _latest(rows, key):
    best = {}
    for r in rows:
        k = r[key]
        if k not in best or (r["landed_at"], r["file_name"], r["line_number"]) > \
                (best[k]["landed_at"], best[k]["file_name"], best[k]["line_number"]):
            best[k] = r
    return best


def test_weekday_hour_sales(spark, py_tables):
    folder, t = py_tables
    want = defaultdict(lambda: [0, 0, None])
    for r in t["sales"]:
        if r["saletime"] is None:
            continue
        w = want[(r["saletime"].isoweekday(), r["saletime"].hour)]
        w[0] += 1
        w[1] += r["qtysold"]
        if r["pricepaid"] is not None:
            w[2] = (w[2] or 0) + r["pricepaid"]
    got = {(r.weekday, r.hour): [r.sales, r.tickets, r.revenue]
           for r in sales.weekday_hour_sales(spark, folder).collect()}
    assert got == {k: v for k, v in want.items()}


def test_listing_sell_through(spark, py_tables):
    folder, t = py_tables
    latest = _latest(t["listing"], "listid")
    sold, first = Counter(), {}
    for s in t["sales"]:
        sold[s["listid"]] += s["qtysold"]
        if s["saletime"] is not None and (s["listid"] not in first or s["saletime"] < first[s["listid"]]):
            first[s["listid"]] = s["saletime"]
    got = {r.listid: r for r in sales.listing_sell_through(spark, folder).collect()}
    assert set(got) == set(latest)
    for k, row in latest.items():
        g = got[k]
        assert g.tickets_sold == sold[k]
        assert g.first_sale == first.get(k)
        if row["numtickets"] == 0:
            assert g.sell_through is None
        else:
            assert abs(g.sell_through - sold[k] / row["numtickets"]) < 1e-12
        if first.get(k) is None or row["listtime"] is None:
            assert g.hours_to_first_sale is None
        else:
            want = (first[k] - row["listtime"]).total_seconds() / 3600
            assert abs(g.hours_to_first_sale - want) < 1e-9


def test_time_to_sale_by_category(spark, py_tables):
    folder, t = py_tables
    lt = {k: r["listtime"] for k, r in _latest(t["listing"], "listid").items()}
    ev = _latest(t["event"], "eventid")
    cat = _latest(t["category"], "catid")
    hours = defaultdict(list)
    for s in t["sales"]:
        e = ev.get(s["eventid"])
        if s["listid"] not in lt or e is None or e["catid"] not in cat:
            continue
        if s["saletime"] is None or lt[s["listid"]] is None:
            continue
        c = cat[e["catid"]]
        hours[(c["catgroup"], c["catname"])].append((s["saletime"] - lt[s["listid"]]).total_seconds() / 3600)
    got = {(r.catgroup, r.catname): r for r in sales.time_to_sale_by_category(spark, folder).collect()}
    assert set(got) == set(hours)
    for k, hs in hours.items():
        hs.sort()
        pos = 0.5 * (len(hs) - 1)
        lo, hi = math.floor(pos), math.ceil(pos)
        median = hs[lo] + (hs[hi] - hs[lo]) * (pos - lo)
        assert got[k].sales == len(hs)
        assert abs(got[k].median_hours - median) < 1e-6
        assert abs(got[k].avg_hours - sum(hs) / len(hs)) < 1e-6


def test_text_width_report(spark, data_dir):
    folder = f"{data_dir}/{SCALE}"
    got = {(r.table_name, r.column_name): (r.non_null, r.too_long, r.max_length)
           for r in landing.text_width_report(spark, folder).collect()}
    want = {}
    for name, spec in tb.TICKET_TABLES.items():
        stats = {c.name: [0, 0, None] for c in spec.columns if c.is_text}
        for r in read_landed(spark, folder, name).collect():
            text = r.line[:-1] if r.line.endswith("\r") else r.line
            if r.line_number == 1 or text == "":
                continue
            f = split_fields(text, spec.options.delimiter)
            k = len(spec.columns)
            if f is None or len(f) > k or (len(f) < k and not spec.options.fill_record):
                continue
            f = f + [None] * (k - len(f))
            for v, c in zip(f, spec.columns):
                if c.is_text and v is not None:
                    s = stats[c.name]
                    s[0] += 1
                    s[1] += len(v) > c.width
                    s[2] = max(s[2] or 0, len(v))
        for c, s in stats.items():
            want[(name, c)] = tuple(s)
    assert got == want


def test_late_file_report(spark, data_dir):
    folder = f"{data_dir}/{SCALE}"
    newest, landed = {}, {}
    for r in read_landed(spark, folder, "sales").collect():
        text = r.line[:-1] if r.line.endswith("\r") else r.line
        if r.line_number == 1 or text == "":
            continue
        code, _, values = check_line(text, tb.SALES, tb.SALES.options)
        if code is None:
            landed[r.file_name] = r.landed_at
            t = values[tb.SALES.column_names.index("saletime")]
            if t is not None and (newest.get(r.file_name) is None or t > newest[r.file_name]):
                newest[r.file_name] = t
            newest.setdefault(r.file_name, None)
    got = {r.file_name: r for r in landing.late_file_report(spark, folder).collect()}
    assert set(got) == set(landed)
    for f, g in got.items():
        assert g.newest_sale == newest[f]
        if newest[f] is not None:
            lag = (landed[f] - newest[f]).total_seconds() / 3600
            assert abs(g.lag_hours - lag) < 1e-9 and g.late == (lag > 168)


def test_identity_clusters(spark, py_tables):
    folder, t = py_tables
    current = _latest(t["users"], "userid")
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    groups = defaultdict(list)
    for uid, r in current.items():
        e = (r["email"] or "").strip(" ").lower()
        p = (r["phone"] or "").strip(" ")
        if e:
            groups["e" + e].append(uid)
        if p:
            groups["p" + p].append(uid)
    for members in groups.values():
        for m in members[1:]:
            a, b = find(members[0]), find(m)
            parent[max(a, b)] = min(a, b)
    comps = defaultdict(list)
    for uid in current:
        comps[find(uid)].append(uid)
    want = {u: (min(c), len(c)) for c in comps.values() if len(c) > 1 for u in c}
    got = {r.userid: (r.cluster_id, r.cluster_size) for r in users.user_identity_clusters(spark, folder).collect()}
    assert got == want


def test_approx_distinct_keys_within_bounds(spark, py_tables):
    folder, t = py_tables
    got = {r.table_name: r for r in landing.approx_distinct_keys(spark, folder).collect()}
    for name, spec in tb.TICKET_TABLES.items():
        keys = {r[spec.key_column] for r in t[name] if r[spec.key_column] is not None}
        assert got[name].rows == len(t[name])
        assert abs(got[name].est_keys - len(keys)) <= 0.02 * len(keys) + 1


def test_price_quantiles_within_rank_bounds(spark, py_tables):
    folder, t = py_tables
    ev = _latest(t["event"], "eventid")
    cat = _latest(t["category"], "catid")
    prices = defaultdict(list)
    for s in t["sales"]:
        e = ev.get(s["eventid"])
        if e is None or e["catid"] not in cat or s["pricepaid"] is None or s["qtysold"] <= 0:
            continue
        c = cat[e["catid"]]
        prices[(c["catgroup"], c["catname"])].append(float(s["pricepaid"]) / s["qtysold"])
    got = {(r.catgroup, r.catname): r for r in sales.approx_price_quantiles_by_category(spark, folder).collect()}
    assert set(got) == set(prices)
    for k, xs in prices.items():
        xs.sort()
        n = len(xs)
        assert got[k].sales == n
        for q, v in ((0.5, got[k].p50), (0.9, got[k].p90), (0.99, got[k].p99)):
            lo = xs[max(1, math.floor((q - 0.01) * n)) - 1]
            hi = xs[min(n, math.ceil((q + 0.01) * n)) - 1]
            assert lo - 1e-9 <= v <= hi + 1e-9


def test_load_summary_and_reject_log_agree(spark, data_dir):
    folder = f"{data_dir}/{SCALE}"
    summary = {r.table_name: r for r in loads.load_ticket_tables(spark, folder).collect()}
    per_file = loads.reject_summary_by_file(spark, folder)
    totals = {r.table_name: r for r in per_file.groupBy("table_name").agg(
        F.count("*").alias("files"), F.count_if("failed").alias("failed_files"),
        F.sum("data_lines").alias("data_lines"), F.sum("rows_appended").alias("rows_appended"),
        F.sum("rejected").alias("rejects")).collect()}
    for name in tb.TICKET_TABLES:
        s, t = summary[name], totals[name]
        assert (s.files, s.failed_files, s.data_lines, s.rows_appended, s.rejects) == \
            (t.files, t.failed_files, t.data_lines, t.rows_appended, t.rejects)
    log = loads.load_reject_log(spark, folder)
    lazy = loads.rejects(spark, folder)
    cols = ["table_name", "file_name", "line_number", "err_code", "colname", "err_reason", "raw_line"]
    assert sorted(map(tuple, log.select(*cols).collect())) == sorted(map(tuple, lazy.select(*cols).collect()))


def test_conflicting_records_by_hand(spark, data_dir):
    folder, expected = f"{data_dir}/sf0.01", []
    for name, spec in tb.TICKET_TABLES.items():
        by_id = {}
        for row in loads.load_table(spark, folder, name).select(*spec.column_names).distinct().collect():
            by_id.setdefault(row[0], []).append(row)
        for id_, rows in by_id.items():
            if len(rows) > 1:
                expected.append((name, id_, len(rows), [c for i, c in enumerate(spec.column_names) if len({r[i] for r in rows}) > 1]))
    assert {t for t, *_ in expected} >= {"venue", "sales"}
    assert sorted(map(tuple, checks.conflicting_records(spark, folder).collect())) == sorted(expected)
