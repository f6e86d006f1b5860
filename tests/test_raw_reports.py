"""Reports computed from the raw tables, checked against DuckDB statements."""

import pytest

from compare import assert_same, duck
from landfall.plans import errors, landing

CASES = {
    "load_error_view": errors.load_error_view,
    "load_error_summary_by_table": errors.load_error_summary_by_table,
    "load_error_daily_trend": errors.load_error_daily_trend,
    "load_error_orphans": errors.load_error_orphans,
    "landed_file_inventory": landing.landed_file_inventory,
    "duplicate_record_report": landing.duplicate_record_report,
    "redelivered_files": landing.redelivered_files,
}

SQL = {**errors.error_report_sql(),
       "landed_file_inventory": landing.LANDED_FILE_INVENTORY_SQL,
       "duplicate_record_report": landing.DUPLICATE_RECORD_SQL,
       "redelivered_files": landing.REDELIVERED_FILES_SQL}


@pytest.mark.parametrize("name", list(CASES))
@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_matches_sql(spark, data_dir, name, scale):
    folder = f"{data_dir}/{scale}"
    got = CASES[name](spark, folder)
    want = duck(folder).execute(SQL[name]).fetchall()
    assert_same(got, want)


def test_error_view_is_repeatable_and_trimmed(spark, data_dir):
    from landfall.plans.common import fresh_database

    folder = f"{data_dir}/sf0.01"
    database = fresh_database(spark, "view")
    first = errors.load_error_view(spark, folder, database=database)
    again = errors.load_error_view(spark, folder, database=database)
    assert first.count() == again.count()
    row = first.first()
    assert row.table_name == row.table_name.strip() and row.input == row.input.strip()
    assert row.colname != row.colname.strip()


def test_odd_tables(spark, data_dir):
    """Nulls, repeated rows and repeated keys in the small odd copy."""
    folder = f"{data_dir}/odd"
    for name, fn in CASES.items():
        assert_same(fn(spark, folder), duck(folder).execute(SQL[name]).fetchall())
