"""Setting up the sample data: unpack landed archives and create the tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall import tables as tb
from landfall.operators import catalog as cat
from landfall.operators.jobs import run_load
from landfall.operators.load import LINE_COLUMNS
from landfall.plans.common import fresh_database
from landfall.session import new_work_dir, table_path
from landfall.sources import archives as arc
from landfall.sources.text import read_text_lines

ARCHIVES = "archives"
#: Name of the listing file within an archive.
LISTING_MEMBER = "drop/listings_pipe.txt"


def read_archives(spark: SparkSession, base: str) -> DataFrame:
    return spark.read.parquet(table_path(base, ARCHIVES)).select("archive_name", "content")


def archive_members(spark: SparkSession, base: str) -> DataFrame:
    """Members of every landed archive, without extracting them."""
    return arc.list_members(read_archives(spark, base))


def setup_sample_data(spark: SparkSession, base: str, landing: str | None = None,
                      database: str | None = None) -> DataFrame:
    """Unpack every archive into ``landing`` and create the seven empty tables.

    The member outcomes are written once as a table, so reading the result
    never unpacks again.
    """
    landing = landing or new_work_dir(spark, "landing")
    database = database or fresh_database(spark, "setup")
    cat.create_tables(spark, database, with_lineage=False)
    outcomes = f"`{database}`.archive_outcomes"
    arc.extract(read_archives(spark, base), landing).write.saveAsTable(outcomes)
    return spark.table(outcomes)


def load_archived_listings(spark: SparkSession, base: str, database: str | None = None) -> DataFrame:
    """Unpack the archives and load the listing file of each under the listing rules.

    Each file has its own budget, and its rejects are logged under ``<archive>/<member>``.
    Returns the appended rows with archive_name and line_number.
    """
    landing = new_work_dir(spark, "landing")
    database = database or fresh_database(spark, "archived")
    unpacked = setup_sample_data(spark, base, landing)
    written = unpacked.where((F.col("member") == LISTING_MEMBER) & (F.col("status") == arc.WRITTEN)).select(
        "archive_name", F.concat(F.regexp_replace("archive_name", r"(?i)\.zip$", ""), F.lit(f"/{LISTING_MEMBER}")).alias(
            "path")).distinct()
    spec = tb.spec("listing")
    cat.create_tables(spark, database, [spec])
    if written.take(1):
        # Paths of read files are percent-encoded, where a plus sign stands for itself.
        path = F.url_decode(F.replace("file_name", F.lit("+"), F.lit("%2B")))
        lines = read_text_lines(spark, landing, name_filter=LISTING_MEMBER.rsplit("/", 1)[-1]).withColumn("path", path)
        lines = lines.join(written, "path").withColumn("file_name", F.concat("archive_name", F.lit(f"/{LISTING_MEMBER}")))
        run_load(spark, lines.select(*LINE_COLUMNS), spec, database)
    rows = spark.table(f"`{database}`.listing")
    return rows.select(*spec.column_names, F.expr(f"left(file_name, length(file_name) - {len(LISTING_MEMBER) + 1})").alias(
        "archive_name"), "line_number")
