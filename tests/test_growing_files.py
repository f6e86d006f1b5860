"""Files that land in pieces. All lines are made up for the tests."""

import datetime as dt
import time

from landed_lines import lines_frame
from pyspark.sql import functions as F

from landfall import tables as tb
from landfall.session import new_work_dir
from landfall.streaming.growing import GrowingFileLoader

DAY = dt.datetime(2024, 1, 1)
GOOD = [f"{i}|7|3|1|2|10|20|2024-01-01 00:00:00" for i in range(1, 10)]


def _land(spark, folder, frame, *numbers):
    frame.where(F.col("line_number").isin(*numbers)).coalesce(1).write.mode("append").parquet(folder)


def _rows(loader):
    return sorted((r.file_name, r.line_number) for r in loader.rows().collect())


def test_one_budget_holds_over_all_pieces(spark):
    work = new_work_dir(spark, "pieces")
    # Five rejects are allowed. Each piece of the second file stays within that, the whole doesn't.
    files = lines_frame(spark, {"good.txt": (DAY, ["header", *GOOD, "x"]), "bad.txt": (DAY, ["header", *["x", "y"] * 3, *GOOD])})
    for numbers in ((9, 3, 4), (1, 2, 5, 8, 11), (6, 7, 10, 12, 13, 14, 15, 16)):
        _land(spark, f"{work}/landing", files, *numbers)
        loader = GrowingFileLoader(spark, f"{work}/landing", "listing", f"{work}/out")  # each time as after a restart
        loader.start_staging().awaitTermination()
        assert _rows(loader) == []
    for _ in range(2):
        loader.finish()
        assert _rows(loader) == [("good.txt", n) for n in range(2, 11)]
        assert sorted((r.file_name, r.data_lines, r.rejected, r.failed) for r in loader.files().collect()) == [
            ("bad.txt", 15, 6, True), ("good.txt", 10, 1, False)]
        assert sorted((r.file_name, r.line_number) for r in loader.rejects().collect()) == [
            *[("bad.txt", n) for n in range(2, 8)], ("good.txt", 11)]


def test_a_quiet_file_is_complete_while_the_stream_runs(spark):
    work = new_work_dir(spark, "quiet")
    frame = lines_frame(spark, {"a.txt": (DAY, ["header", *GOOD])})
    loader = GrowingFileLoader(spark, f"{work}/landing", "listing", f"{work}/out", quiet_seconds=1)
    watching = loader.start_completion(processingTime="1 second")
    try:
        for numbers in ((1, 2, 3), (4, 5)):
            _land(spark, f"{work}/landing", frame, *numbers)
        loader.start_staging().awaitTermination()
        deadline = time.monotonic() + 90
        while not _rows(loader) and time.monotonic() < deadline and watching.isActive:
            time.sleep(1)
        assert _rows(loader) == [("a.txt", n) for n in (2, 3, 4, 5)]
        # Lines that come too late are a further file of that name.
        _land(spark, f"{work}/landing", frame, 6, 7)
        loader.start_staging().awaitTermination()
        loader.finish()
        assert _rows(loader) == [("a.txt", n) for n in range(2, 8)]
        assert loader.files().count() == 2
    finally:
        watching.stop()


def test_unwritten_outcomes_hide_their_rows(spark):
    work = new_work_dir(spark, "stopped")
    _land(spark, f"{work}/landing", lines_frame(spark, {"a.txt": (DAY, ["header", *GOOD])}), *range(1, 11))
    loader = GrowingFileLoader(spark, f"{work}/landing", "listing", f"{work}/out")
    loader.start_staging().awaitTermination()
    # As a publication leaves it that was stopped before its outcomes were written.
    loader._records().select(*tb.LISTING.column_names, "file_name", "line_number").write.parquet(
        f"{work}/out/rows/publication=stopped")
    assert _rows(loader) == []
    loader.finish()
    assert _rows(loader) == [("a.txt", n) for n in range(2, 11)]
