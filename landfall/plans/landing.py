"""Reports over the landed files themselves: inventory, record shapes, repeated
records, resent files, text widths, arrival lag and key profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from landfall import tables as tb
from landfall.functions import fields as fx
from landfall.operators import load as ld
from landfall.operators.profile import duplicate_key_profile
from landfall.plans.common import TABLE_ORDER, union_all
from landfall.sources.landed import load_landed, loaded_many, read_landed


def _text():
    return fx.drop_trailing_cr(F.col("line"))


def _data_line(skip_header: int = 1):
    return ld.is_data_line(_text(), F.col("line_number"), skip_header)


def file_inventory(lines: DataFrame, spec: tb.TableSpec) -> DataFrame:
    """Per landed file: arrival, line counts, blank and CRLF lines, header check."""
    options = spec.options
    header = options.delimiter.join(spec.column_names)
    text = _text()
    return (lines.groupBy("file_name")
            .agg(F.max("landed_at").alias("landed_at"),
                 F.count(F.lit(1)).alias("line_count"),
                 F.count_if(_data_line(options.skip_header)).alias("data_lines"),
                 F.count_if((F.col("line_number") > 1) & (text == "")).alias("blank_lines"),
                 F.count_if(F.col("line").endswith("\r")).alias("crlf_lines"),
                 F.max(F.when(F.col("line_number") == 1, text == header)).alias("_header"))
            .select(F.lit(spec.name).alias("table_name"), "file_name", "landed_at",
                    "line_count", "data_lines", "blank_lines", "crlf_lines",
                    F.coalesce("_header", F.lit(False)).alias("header_ok")))


def landed_file_inventory(spark: SparkSession, base: str) -> DataFrame:
    return union_all([file_inventory(read_landed(spark, base, t), tb.spec(t)) for t in TABLE_ORDER])


def field_count_profile(spark: SparkSession, base: str) -> DataFrame:
    """Data lines per number of fields (NULL for unbalanced quotes), per table."""
    frames = []
    for t in TABLE_ORDER:
        spec = tb.spec(t)
        data = ld.data_lines(read_landed(spark, base, t), spec.options)
        counted = data.select("file_name", fx.field_count(F.col("raw_line"), spec.options.delimiter)
                              .alias("field_count"))
        frames.append(counted.groupBy("field_count")
                      .agg(F.count(F.lit(1)).alias("lines"), F.countDistinct("file_name").alias("files"))
                      .select(F.lit(t).alias("table_name"), F.col("field_count").cast("int"),
                              "lines", "files", F.lit(len(spec.columns)).alias("expected")))
    return union_all(frames)


def duplicate_record_report(spark: SparkSession, base: str) -> DataFrame:
    """Record texts occurring more than once among a table's data lines."""
    frames = []
    for t in TABLE_ORDER:
        data = ld.data_lines(read_landed(spark, base, t), tb.spec(t).options)
        frames.append(data.groupBy(F.col("raw_line").alias("line"))
                      .agg(F.count(F.lit(1)).alias("copies"), F.countDistinct("file_name").alias("files"))
                      .where(F.col("copies") > 1)
                      .select(F.lit(t).alias("table_name"), "line", "copies", "files"))
    return union_all(frames)


def file_fingerprints(lines: DataFrame) -> DataFrame:
    """Per file: line count and two independent order-aware content hashes.

    Each line contributes hashes of (line_number, text); XOR-ing them needs no
    sort and no collection of a file's lines, and line numbers are unique within
    a file, so equal files give equal fingerprints.
    """
    text = _text()
    return (lines.groupBy("file_name")
            .agg(F.max("landed_at").alias("landed_at"),
                 F.count(F.lit(1)).alias("lines"),
                 F.bit_xor(F.xxhash64(F.col("line_number"), text)).alias("h1"),
                 F.bit_xor(F.xxhash64(F.lit("content"), text, F.col("line_number"))).alias("h2")))


def redelivered(lines: DataFrame, table: str) -> DataFrame:
    """Files whose content equals an earlier-landed file of the same table."""
    fp = file_fingerprints(lines)
    content = Window.partitionBy("lines", "h1", "h2").orderBy("landed_at", "file_name")
    ranked = fp.select("*", F.row_number().over(content).alias("_rank"),
                       F.first("file_name").over(content).alias("original_file"),
                       F.first("landed_at").over(content).alias("original_landed_at"))
    return (ranked.where(F.col("_rank") > 1)
            .select(F.lit(table).alias("table_name"), "file_name", "landed_at",
                    "original_file", "original_landed_at"))


def redelivered_files(spark: SparkSession, base: str) -> DataFrame:
    return union_all([redelivered(read_landed(spark, base, t), t) for t in TABLE_ORDER])


def text_width_report(spark: SparkSession, base: str) -> DataFrame:
    """Every char/varchar column against its width, over well-shaped records."""
    frames = []
    for t in TABLE_ORDER:
        spec = tb.spec(t)
        k = len(spec.columns)
        texts = ld.field_texts(read_landed(spark, base, t), spec)
        n = F.col("field_count")
        shaped = ~F.col("_odd") & (n <= k)
        if not spec.options.fill_record:
            shaped = shaped & (n == k)
        texts = texts.where(shaped)
        aggs = []
        text_cols = [(i, c) for i, c in enumerate(spec.columns) if c.is_text]
        if not text_cols:
            continue
        for i, c in text_cols:
            s = F.col(f"_s{i}")
            aggs += [F.count(s).alias(f"nn{i}"),
                     F.count_if(F.char_length(s) > c.width).alias(f"tl{i}"),
                     F.max(F.char_length(s)).alias(f"ml{i}")]
        wide = texts.agg(*aggs)
        rows = F.array(*[F.struct(F.lit(c.name).alias("column_name"), F.lit(c.width).alias("width"),
                                  F.col(f"nn{i}").alias("non_null"), F.col(f"tl{i}").alias("too_long"),
                                  F.col(f"ml{i}").cast("int").alias("max_length"))
                         for i, c in text_cols])
        frames.append(wide.select(F.lit(t).alias("table_name"), F.inline(rows)))
    return union_all(frames)


def late_file_report(spark: SparkSession, base: str) -> DataFrame:
    """How long after its newest accepted sale each sales file landed."""
    accepted = load_landed(spark, base, "sales").accepted
    per_file = accepted.groupBy("file_name").agg(F.max("landed_at").alias("landed_at"),
                                                 F.max("saletime").alias("newest_sale"))
    lag = F.expr("timestampdiff(MICROSECOND, newest_sale, landed_at)") / F.lit(3_600_000_000.0)
    return per_file.select("file_name", "landed_at", "newest_sale", lag.alias("lag_hours"),
                           (lag > 168).alias("late"))


def key_profile_all_tables(spark: SparkSession, base: str) -> DataFrame:
    """The duplicate-key profile of each loaded table's first column."""
    frames = []
    tables = loaded_many(spark, base, TABLE_ORDER, with_landed_at=False)
    for t in TABLE_ORDER:
        key = tb.spec(t).key_column
        prof = duplicate_key_profile(tables[t], [key])
        frames.append(prof.select(F.lit(t).alias("table_name"), F.lit(key).alias("key_column"), "*"))
    return union_all(frames)


def approx_distinct_keys(spark: SparkSession, base: str, rsd: float = 0.005) -> DataFrame:
    """Row count and a HyperLogLog++ estimate of distinct first-column keys per
    loaded table.  ``rsd`` 0.005 keeps the estimate within 2% with a wide margin."""
    frames = []
    tables = loaded_many(spark, base, TABLE_ORDER, with_landed_at=False)
    for t in TABLE_ORDER:
        key = tb.spec(t).key_column
        df = tables[t]
        frames.append(df.agg(F.count(F.lit(1)).alias("rows"),
                             F.approx_count_distinct(key, rsd).cast("bigint").alias("est_keys"))
                      .select(F.lit(t).alias("table_name"), "rows", "est_keys"))
    return union_all(frames)


def _landed_sql(template: str) -> str:
    parts = []
    for t in TABLE_ORDER:
        spec = tb.spec(t)
        header = spec.options.delimiter.join(spec.column_names).replace("\t", "' || chr(9) || '")
        parts.append(template.format(table=t, header=header))
    return "\nUNION ALL\n".join(parts)


# Per landed file of each table: arrival, lines, data/blank/CRLF lines and the
# header check, from the landed line tables (landed_<table>).
LANDED_FILE_INVENTORY_SQL = _landed_sql("""
SELECT '{table}' AS table_name, file_name, max(landed_at) AS landed_at, count(*) AS line_count,
       count(*) FILTER (WHERE line_number > 1 AND t <> '') AS data_lines,
       count(*) FILTER (WHERE line_number > 1 AND t = '') AS blank_lines,
       count(*) FILTER (WHERE suffix(line, chr(13))) AS crlf_lines,
       coalesce(bool_or(line_number = 1 AND t = '{header}'), false) AS header_ok
FROM (SELECT *, CASE WHEN suffix(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END AS t
      FROM landed_{table}) x
GROUP BY file_name""")

# Data-line texts occurring more than once in a landed table.
DUPLICATE_RECORD_SQL = _landed_sql("""
SELECT '{table}' AS table_name, t AS line, count(*) AS copies, count(DISTINCT file_name) AS files
FROM (SELECT *, CASE WHEN suffix(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END AS t
      FROM landed_{table}) x
WHERE line_number > 1 AND t <> ''
GROUP BY t HAVING count(*) > 1""")

# Files whose full content (line numbers and texts) repeats an earlier file.
REDELIVERED_FILES_SQL = _landed_sql("""
SELECT '{table}' AS table_name, file_name, landed_at, original_file, original_landed_at
FROM (SELECT file_name, landed_at, content,
             first_value(file_name) OVER w AS original_file,
             first_value(landed_at) OVER w AS original_landed_at,
             row_number() OVER w AS rn
      FROM (SELECT file_name, max(landed_at) AS landed_at,
                   string_agg(line_number::VARCHAR || chr(1) ||
                              CASE WHEN suffix(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END,
                              chr(2) ORDER BY line_number) AS content
            FROM landed_{table} GROUP BY file_name) f
      WINDOW w AS (PARTITION BY content ORDER BY landed_at, file_name
                   ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) r
WHERE rn > 1""")
