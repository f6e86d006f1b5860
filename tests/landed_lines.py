"""Landed text lines as a DataFrame."""

import datetime as dt


def lines_frame(spark, files):
    """A landed-lines DataFrame from {file_name: (landed_at, [lines])}."""
    rows = []
    for name, (landed_at, lines) in files.items():
        for i, line in enumerate(lines, start=1):
            rows.append((name, i, line, landed_at if landed_at else dt.datetime(2024, 1, 1)))
    return spark.createDataFrame(rows, "file_name string, line_number bigint, line string, landed_at timestamp_ntz")
