"""landfall: get raw landed files into trustworthy Spark tables and back out again.

The library bulk-loads delimited text into typed tables under per-load rules
(header lines, short records, time formats, per-file error budgets), logs every
rejected record with its file, line, column and reason, reports on data quality,
and exports tables as text. Everything is expressed with DataFrames, Spark SQL
and Structured Streaming so that Catalyst plans the work across the cluster.
"""

__version__ = "0.1.0"
