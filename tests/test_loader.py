import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from landed_lines import lines_frame
from landfall import tables as tb
from landfall.operators import load as ld
from landfall.sources.landed import read_landed
from line_rules import load_rows

# A made-up venue file exercising every rule: quoting, short and long records,
# missing keys, overflow, too-long text, a blank line and an unbalanced quote.
VENUE_LINES = [
    "venueid|venuename|venuecity|venuestate|venueseats",
    "1|North Hall|Avon|OH|500",
    '2|"East | ""Annex"" Room"|""||',
    "3|Short Row|Avon",
    "4|Long Row|Avon|OH|10|extra",
    "|No Key|Avon|OH|10",
    "40000|Big Key|Avon|OH|10",
    "7|Wide State|Avon|OHIO|10",
    "",
    '8|"Open Quote|Avon|OH|10',
]


def _venue(spark, fill_record, max_errors):
    lines = lines_frame(spark, {"landing/venue/v.txt": (None, VENUE_LINES)})
    opts = tb.LoadOptions("|", 1, fill_record, max_errors)
    return ld.load(lines, tb.VENUE, opts)


def test_venue_rejects_by_line(spark):
    res = _venue(spark, False, 5)
    got = {r.line_number: (r.err_code, r.colname) for r in res.rejects.collect()}
    assert got == {4: (3, "venuestate"), 5: (2, None), 6: (4, "venueid"), 7: (5, "venueid"),
                   8: (6, "venuestate"), 10: (1, None)}


def test_quoted_values_and_nulls(spark):
    res = _venue(spark, False, 6)
    rows = {r.venueid: r for r in res.appended().collect()}
    assert set(rows) == {1, 2}
    assert rows[2].venuename == 'East | "Annex" Room'
    assert rows[2].venuecity == ""
    assert rows[2].venuestate is None and rows[2].venueseats is None
    assert rows[1].venuestate == "OH"


@pytest.mark.parametrize("fill,budget,loaded,rejected", [
    (False, 5, 0, 6), (False, 6, 2, 6), (True, 5, 3, 5), (True, 0, 0, 5)])
def test_budget_boundary(spark, fill, budget, loaded, rejected):
    res = _venue(spark, fill, budget)
    assert res.rejects.count() == rejected
    assert res.appended().count() == loaded


def test_fill_record_gives_nulls(spark):
    res = _venue(spark, True, 5)
    row = res.appended().where("venueid = 3").first()
    assert row.venuestate is None and row.venueseats is None


def test_sales_time_format_and_zone(spark):
    # Made-up sales lines with valid and invalid sale times.
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        head = "\t".join(tb.SALES.column_names)
        body = ["1\t1\t1\t1\t1\t1\t1\t10.00\t1.50\t" + t for t in
                ["2/8/2008 2:36:48", "02/18/2008 14:36:48", "02/30/2008 01:00:00",
                 "2008-02-08 02:36:48", "3/9/2008 02:30:00", "1/1/2008 1:00:00 PM"]]
        lines = lines_frame(spark, {"landing/sales/s.txt": (None, [head] + body)})
        res = ld.load(lines, tb.SALES)
        got = {r.line_number: (r.err_code, r.saletime) for r in res.records.collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got[2] == (None, dt.datetime(2008, 2, 8, 2, 36, 48))
    assert got[3] == (None, dt.datetime(2008, 2, 18, 14, 36, 48))
    assert got[4][0] == 5 and got[5][0] == 5 and got[7][0] == 5
    assert got[6] == (None, dt.datetime(2008, 3, 9, 2, 30, 0))


def test_decimal_rounding_and_overflow(spark):
    head = "|".join(tb.LISTING.column_names)
    body = ["1|2|3|4|5|46.925|1.005|2024-01-01 00:00:00",
            "2|2|3|4|5|1000000.00|1|2024-01-01 00:00:00",
            "3|2|3|4|5|1e3|1|2024-01-01 00:00:00",
            "4|2|3|4|x|1|1|2024-01-01 00:00:00"]
    res = ld.load(lines_frame(spark, {"f": (None, [head] + body)}), tb.LISTING)
    got = {r.line_number: r for r in res.records.collect()}
    assert got[2].priceperticket == Decimal("46.93") and got[2].totalprice == Decimal("1.01")
    assert (got[3].err_code, got[3].colname) == (5, "priceperticket")
    assert (got[4].err_code, got[4].colname) == (5, "priceperticket")
    assert (got[5].err_code, got[5].colname) == (5, "numtickets")


def test_char_padding_and_crlf(spark):
    head = "|".join(tb.VENUE.column_names)
    lines = lines_frame(spark, {"f": (None, [head + "\r", "9|Hall|Avon|N|5\r", "\r"])})
    res = ld.load(lines, tb.VENUE)
    rows = res.appended().collect()
    assert len(rows) == 1 and rows[0].venuestate == "N " and rows[0].venueseats == 5


@pytest.mark.parametrize("table", list(tb.TICKET_TABLES))
def test_matches_line_by_line_rules(spark, data_dir, table):
    """The Spark loader agrees with the plain-Python rules on a whole table."""
    spec = tb.spec(table)
    lines = read_landed(spark, f"{data_dir}/sf0.01", table)
    expected_rows, expected_rejects = load_rows(lines.collect(), spec)
    res = ld.load(lines, spec)
    got_rejects = sorted((r.file_name, r.line_number, r.err_code, r.colname)
                         for r in res.rejects.collect())
    assert got_rejects == sorted(expected_rejects)
    got_rows = sorted((r.file_name, r.line_number, tuple(r[c] for c in spec.column_names))
                      for r in res.appended().collect())
    assert got_rows == sorted((f, n, tuple(v)) for f, n, v in expected_rows)


def test_rejects_plus_accepted_equal_data_lines(spark, data_dir):
    lines = read_landed(spark, f"{data_dir}/sf0.01", "sales")
    stats = ld.load(lines, tb.SALES).file_stats().agg(
        F.sum("data_lines"), F.sum("accepted"), F.sum("rejected")).first()
    assert stats[0] == stats[1] + stats[2]


def test_a_trailing_carriage_return_is_no_part_of_a_value(spark):
    from pyspark.sql import functions as F

    from landfall.functions import fields

    row = spark.createDataFrame([("5\r", "1.5\r", "5")], "a string, b string, c string").select(
        fields.parse_int(F.col("a")), fields.parse_decimal(F.col("b")), fields.parse_int(F.col("c"))).first()
    assert tuple(row) == (None, None, 5)


def test_seller_profile_counts_repeats(spark):
    from landfall.operators.profile import duplicate_key_profile

    rows = spark.createDataFrame([(1,), (1,), (1,), (2,), (None,)], "sellerid int")
    assert sorted(duplicate_key_profile(rows, ["sellerid"]).first().asDict().values(), key=str) == [1, 2, 3, 4]
