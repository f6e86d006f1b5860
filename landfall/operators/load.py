"""Bulk load of landed text lines into a typed table, with a reject log.

Input is a DataFrame of physical lines, one row per line of a landed file:
``file_name``, ``line_number`` (from 1), ``line`` and ``landed_at``.  Each file
is one load with its own error budget.

A record is rejected for its first fault only, so rejects equal bad records.
Shape is checked first, then each column in table order:

===  =========================  ==============================================
code reason                     column
===  =========================  ==============================================
1    unbalanced quote           NULL
2    extra fields               NULL
3    missing fields             first missing column (never under fill_record)
4    null in required column    that column
5    invalid value              that column (unparseable or out of range)
6    value too long             that column (width in characters)
===  =========================  ==============================================

Everything here is built from Spark expressions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall import tables as tb
from landfall.functions import fields as fx
from landfall.operators.dims import stored

LINE_COLUMNS = ["file_name", "line_number", "line", "landed_at"]
LINEAGE = ["file_name", "line_number"]


def is_data_line(text: Column, line_number: Column, skip_header: int) -> Column:
    """A line that holds a record: past the header and not empty."""
    return (line_number > skip_header) & (text != "")


def data_lines(lines: DataFrame, options: tb.LoadOptions) -> DataFrame:
    """Data lines with the trailing carriage return dropped, as ``raw_line``."""
    text = fx.drop_trailing_cr(F.col("line"))
    return (lines.select("file_name", "line_number", "landed_at", text.alias("raw_line"))
            .where(is_data_line(F.col("raw_line"), F.col("line_number"), options.skip_header)))


def field_texts(lines: DataFrame, spec: tb.TableSpec, options: tb.LoadOptions | None = None,
                keep_all_lines: bool = False) -> DataFrame:
    """Data lines split into field texts, before any typing.

    Columns: ``file_name``, ``line_number``, ``landed_at``, ``raw_line``,
    ``_odd`` (odd number of quotes), ``field_count`` (NULL when odd) and
    ``_s0`` .. ``_s{k-1}``, the unquoted text of each target column's field
    (NULL when the field is missing or an unquoted empty field).
    """
    options = options or spec.options
    k = len(spec.columns)
    text = fx.drop_trailing_cr(F.col("line"))
    base = lines.select("file_name", "line_number", "landed_at", text.alias("raw_line"))
    data = is_data_line(F.col("raw_line"), F.col("line_number"), options.skip_header)
    if keep_all_lines:
        base = base.withColumn("is_data", data)
    else:
        base = base.where(data)
    keep = ["file_name", "line_number", "landed_at", "raw_line"] + (["is_data"] if keep_all_lines else [])
    raw = F.col("raw_line")
    # Each projection below becomes its own generated function; all tokens are
    # unquoted by one array expression to keep generated code small.
    return base.select(
        *keep,
        (fx.quote_count(raw) % 2 == 1).alias("_odd"),
        fx.split_fields(raw, options.delimiter).alias("_tokens"),
    ).select(*keep, "_odd",
             F.when(~F.col("_odd"), F.size("_tokens")).alias("field_count"),
             fx.unquote_all(F.col("_tokens")).alias("_values"),
    ).select(*keep, "_odd", "field_count",
             *[F.try_element_at("_values", F.lit(i + 1)).alias(f"_s{i}") for i in range(k)])


def parse_records(lines: DataFrame, spec: tb.TableSpec,
                  options: tb.LoadOptions | None = None,
                  keep_all_lines: bool = False) -> DataFrame:
    """Parse and check every data line.

    Returns one row per data line (or per line with ``keep_all_lines``, adding
    ``is_data``) with ``file_name``, ``line_number``, ``landed_at``,
    ``raw_line``, ``field_count``, the table's columns as stored (typed,
    ``char`` padded) and ``err_code``, ``colname``, ``err_reason`` (NULL when
    the record is accepted).
    """
    options = options or spec.options
    cols = spec.columns
    k = len(cols)
    keep = ["file_name", "line_number", "landed_at", "raw_line"] + (["is_data"] if keep_all_lines else [])
    split = field_texts(lines, spec, options, keep_all_lines)

    typed = split.select(
        *keep, "_odd", "field_count",
        *[f"_s{i}" for i in range(k)],
        *[fx.parse_value(F.col(f"_s{i}"), c, options.time_format).alias(f"_v{i}")
          for i, c in enumerate(cols)])

    def column_check(i: int, c: tb.ColumnSpec) -> Column:
        s, v = F.col(f"_s{i}"), F.col(f"_v{i}")
        code = F.when(s.isNull(), F.lit(4) if c.required else F.lit(None).cast("int"))
        code = code.when(v.isNull(), F.lit(5))
        if c.is_text:
            code = code.when(F.char_length(s) > c.width, F.lit(6))
        return code.alias(f"_e{i}")

    n = F.col("field_count")
    shape = F.when(F.col("_odd"), F.lit(1)).when(n > k, F.lit(2))
    if not options.fill_record:
        shape = shape.when(n < k, F.lit(3))
    checked = typed.select(
        *keep, "field_count",
        *[fx.stored_value(F.col(f"_v{i}"), c).cast(c.spark_type).alias(c.name)
          for i, c in enumerate(cols)],
        shape.alias("_shape"),
        *[column_check(i, c) for i, c in enumerate(cols)])

    # A one-row generator fences off the parsing: filters on the outcome (such
    # as "accepted only") are not pushed below it, where Catalyst would inline
    # and repeat the split and unquote work for every use.
    inner = ["field_count", *spec.column_names, "_shape", *[f"_e{i}" for i in range(k)]]
    checked = checked.select(*keep, F.inline(F.array(F.struct(*inner))))

    names = F.array(*[F.lit(c.name) for c in cols])
    err_code = F.coalesce(F.col("_shape"), *[F.col(f"_e{i}") for i in range(k)])
    column_index = F.coalesce(*[F.when(F.col(f"_e{i}").isNotNull(), F.lit(i + 1)) for i in range(k)])
    colname = (F.when(F.col("_shape") == 3, F.try_element_at(names, n + 1))
               .when(F.col("_shape").isNull(), F.try_element_at(names, column_index)))
    if keep_all_lines:
        err_code = F.when(F.col("is_data"), err_code)
        colname = F.when(F.col("is_data"), colname)
    reasons = F.create_map(*[x for code, reason in tb.ERROR_REASONS.items()
                             for x in (F.lit(code), F.lit(reason))])
    return checked.select(
        *keep, "field_count", *spec.column_names,
        err_code.alias("err_code"), colname.alias("colname"),
    ).withColumn("err_reason", F.element_at(reasons, F.col("err_code")))


def file_stats(records: DataFrame, max_errors: int) -> DataFrame:
    """Per file: landed_at, data lines, accepted and rejected records, budget and outcome."""
    return (records.groupBy("file_name")
            .agg(F.max("landed_at").alias("landed_at"),
                 F.count(F.lit(1)).alias("data_lines"),
                 F.count("err_code").alias("rejected"))
            .select("file_name", "landed_at", "data_lines",
                    (F.col("data_lines") - F.col("rejected")).alias("accepted"),
                    "rejected",
                    F.lit(max_errors).alias("budget"),
                    (F.col("rejected") > max_errors).alias("failed")))


def file_outcomes(lines: DataFrame, records: DataFrame, max_errors: int) -> DataFrame:
    """Outcome of every landed file, those without a data line included."""
    files = lines.groupBy("file_name").agg(F.max("landed_at").alias("landed_at"))
    counts = records.groupBy("file_name").agg(F.count(F.lit(1)).alias("data_lines"), F.count("err_code").alias("rejected"))
    data_lines, rejected = (F.coalesce(c, F.lit(0)).cast("bigint") for c in ("data_lines", "rejected"))
    failed, accepted = rejected > max_errors, data_lines - rejected
    return files.join(counts, "file_name", "left").select(
        "file_name", "landed_at", data_lines.alias("data_lines"), accepted.alias("accepted"), rejected.alias("rejected"),
        F.lit(max_errors).cast("int").alias("budget"), failed.alias("failed"),
        F.when(failed, F.lit(0)).otherwise(accepted).cast("bigint").alias("rows_appended"))


def drop_files(rows: DataFrame, files: DataFrame) -> DataFrame:
    """Remove the rows of the listed files; the list is stored first, so that Spark knows its size."""
    return rows.join(stored(files.select("file_name").distinct()), "file_name", "left_anti")


@dataclass
class LoadResult:
    """The outcome of loading a set of landed lines into one table.

    All members are lazy DataFrames except where noted.
    """

    spec: tb.TableSpec
    options: tb.LoadOptions
    records: DataFrame

    @property
    def rejects(self) -> DataFrame:
        """Every rejected record, whether or not its file passes its budget."""
        return self.records.where(F.col("err_code").isNotNull())

    @property
    def accepted(self) -> DataFrame:
        """Records passing every check, before file budgets are applied."""
        return self.records.where(F.col("err_code").isNull())

    def file_stats(self) -> DataFrame:
        return file_stats(self.records, self.options.max_errors)

    def failed_files(self) -> DataFrame:
        return (self.rejects.groupBy("file_name").count()
                .where(F.col("count") > self.options.max_errors).select("file_name"))

    def appended(self, with_landed_at: bool = True) -> DataFrame:
        """Rows appended to the table: accepted records of files within budget.

        Runs one job that stores the list of failed files.
        """
        cols = self.spec.column_names + LINEAGE + (["landed_at"] if with_landed_at else [])
        rows = self.accepted.select(*cols)
        return drop_files(rows, self.failed_files())


def load(lines: DataFrame, spec: tb.TableSpec, options: tb.LoadOptions | None = None) -> LoadResult:
    """Parse and check landed lines of one table under its load options."""
    options = options or spec.options
    return LoadResult(spec, options, parse_records(lines, spec, options))
