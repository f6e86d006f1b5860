"""The error report over the log that loads write."""

from landfall.plans import errors, loads


def test_report_holds_every_logged_reject_once(spark, data_dir):
    base = f"{data_dir}/sf0.001"
    logged = {(r.table_name.strip(), r.file_name.strip(), r.line_number, r.err_code)
              for r in loads.load_reject_log(spark, base).collect()}
    reported = [(r.table_name, r.input, r.line_number, r.err_code)
                for r in errors.own_load_error_view(spark, base).collect()]
    assert logged
    assert sorted(reported) == sorted(logged)
