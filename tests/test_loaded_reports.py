"""Reports over loaded tables, checked against SQL statements run by DuckDB
over tables that the plain-Python load rules produce from the same lines."""

import duckdb
import pytest

from compare import assert_same
from landfall import tables as tb
from landfall.plans import checks, market, sales, users
from landfall.sources.landed import read_landed
from line_rules import load_rows

DDL_TYPES = {"int": "INTEGER", "smallint": "SMALLINT", "decimal(8,2)": "DECIMAL(8,2)", "boolean": "BOOLEAN",
             "date": "DATE", "timestamp_ntz": "TIMESTAMP", "char": "VARCHAR", "varchar": "VARCHAR"}

JOBS = {
    "sales_by_event": sales.sales_by_event,
    "seller_revenue": sales.seller_revenue,
    "buyer_spend": sales.buyer_spend,
    "daily_revenue_running_total": sales.daily_revenue_running_total,
    "unsold_listings": sales.unsold_listings,
    "monthly_sales_by_category": sales.monthly_sales_by_category,
    "venue_sales": sales.venue_sales,
    "top_sellers_per_month": sales.top_sellers_per_month,
    "buyer_cohort_retention": sales.buyer_cohort_retention,
    "sales_dedup": sales.sales_dedup,
    "resold_tickets": sales.resold_tickets,
    "orphan_sales_rows": checks.orphan_sales_rows,
    "commission_rule_check": checks.commission_rule_check,
    "listing_total_check": checks.listing_total_check,
    "oversold_listings": checks.oversold_listings,
    "seller_mismatch_check": checks.seller_mismatch_check,
    "holiday_sales": sales.holiday_sales,
    "sales_by_buyer_state": sales.sales_by_buyer_state,
    "price_band_histogram": sales.price_band_histogram,
    "venue_capacity_check": checks.venue_capacity_check,
    "event_schedule_conflicts": checks.event_schedule_conflicts,
    "sale_time_window_check": checks.sale_time_window_check,
    "dateid_consistency_check": checks.dateid_consistency_check,
    "orphan_key_report": checks.orphan_key_report,
    "user_preference_counts": users.user_preference_counts,
    "sale_price_vs_offers": market.sale_price_vs_offers,
    "events_bought_together": market.events_bought_together,
}
SQL = {**sales.LOADED_TABLE_SQL, **checks.LOADED_TABLE_SQL, **users.LOADED_TABLE_SQL, **market.LOADED_TABLE_SQL}


@pytest.fixture(scope="module")
def loaded_duck(spark, data_dir):
    """DuckDB tables users .. sales filled by the plain-Python load rules."""
    folder = f"{data_dir}/sf0.01"
    con = duckdb.connect()
    for name, spec in tb.TICKET_TABLES.items():
        rows = read_landed(spark, folder, name).collect()
        landed_at = {r.file_name: r.landed_at for r in rows}
        appended, _ = load_rows(rows, spec)
        cols = ", ".join(f'"{c.name}" {DDL_TYPES[c.kind]}' for c in spec.columns)
        con.execute(f'CREATE TABLE "{name}" ({cols}, file_name VARCHAR, line_number BIGINT, landed_at TIMESTAMP)')
        marks = ", ".join(["?"] * (len(spec.columns) + 3))
        con.executemany(f'INSERT INTO "{name}" VALUES ({marks})',
                        [list(v) + [f, n, landed_at[f]] for f, n, v in appended])
    return folder, con


@pytest.mark.parametrize("name", list(JOBS))
def test_matches_sql(spark, loaded_duck, name):
    folder, con = loaded_duck
    got = JOBS[name](spark, folder)
    assert_same(got, con.execute(SQL[name]).fetchall())


def test_reports_from_a_loaded_database_match(spark, data_dir):
    """Load once into a database, then run reports against it."""
    from landfall.plans.loads import load_all
    from landfall.sources.landed import reading_database

    folder = f"{data_dir}/sf0.01"
    database, summaries = load_all(spark, folder)
    assert all(s.status == "loaded" for s in summaries)
    for job in (sales.sales_by_event, checks.orphan_key_report, sales.monthly_sales_by_category,
                users.user_preference_counts):
        direct = sorted(map(tuple, job(spark, folder).collect()))
        with reading_database(database):
            stored = sorted(map(tuple, job(spark, folder).collect()))
        assert direct == stored
