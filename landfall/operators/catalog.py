"""Catalog objects: databases, the seven target tables, the reject log, the
table registry and report views.

All statements are repeatable: creating an existing table changes nothing.
Parquet does not enforce ``not null``; the loader does, before anything is
written.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall import tables as tb

LOAD_ERRORS = "load_errors"
LOAD_FILES = "load_files"
TABLE_REGISTRY = "table_registry"

# Both logs have a partition per table and batch of loads: loads of different
# tables write apart and can run at the same time.
LOAD_ERRORS_DDL = (
    "tbl int, query bigint, starttime timestamp_ntz, filename string, "
    "line_number bigint, colname string, err_code int, err_reason string, raw_line string, "
    "table_name string, load_batch string")
LOAD_FILES_DDL = (
    "query bigint, starttime timestamp_ntz, file_name string, "
    "landed_at timestamp_ntz, data_lines bigint, accepted bigint, rejected bigint, "
    "budget int, failed boolean, rows_appended bigint, table_name string, load_batch string")
LINEAGE_DDL = "file_name string, line_number bigint"
LOAD_DDL = "load_id bigint, load_batch string"


def create_database(spark: SparkSession, name: str, location: str) -> str:
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name}` LOCATION '{location}'")
    return name


def create_table(spark: SparkSession, database: str, spec: tb.TableSpec,
                 with_lineage: bool = True, buckets: int | None = None) -> str:
    """``CREATE TABLE IF NOT EXISTS`` for one target table.

    With ``with_lineage`` the table also keeps the source ``file_name`` and
    ``line_number`` of each row and the load that appended it, and has a partition
    per batch of loads.  With ``buckets`` its rows are grouped by the distribution key
    and ordered by the sort key.
    """
    cols = spec.ddl() + (f", {LINEAGE_DDL}, {LOAD_DDL}" if with_lineage else "")
    layout = " PARTITIONED BY (load_batch)" if with_lineage else ""
    if buckets:
        layout += (f" CLUSTERED BY ({spec.distribution_key}) SORTED BY ({spec.sort_key}) INTO {buckets} BUCKETS")
    name = f"`{database}`.`{spec.name}`"
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({cols}) USING parquet{layout}")
    return name


def create_tables(spark: SparkSession, database: str,
                  specs: Iterable[tb.TableSpec] = tb.TICKET_TABLES.values(),
                  with_lineage: bool = True, buckets: int | None = None) -> list[str]:
    """Create the target tables, their reject log, file log and registry."""
    names = [create_table(spark, database, s, with_lineage, buckets) for s in specs]
    for log, ddl in ((LOAD_ERRORS, LOAD_ERRORS_DDL), (LOAD_FILES, LOAD_FILES_DDL)):
        spark.sql(f"CREATE TABLE IF NOT EXISTS `{database}`.{log} ({ddl}) USING parquet "
                  "PARTITIONED BY (table_name, load_batch)")
    register_tables(spark, database, specs)
    return names


def register_tables(spark: SparkSession, database: str,
                    specs: Iterable[tb.TableSpec] = tb.TICKET_TABLES.values()) -> None:
    """Record table ids and names in the registry; ids already present are kept."""
    spark.sql(f"CREATE TABLE IF NOT EXISTS `{database}`.{TABLE_REGISTRY} (id int, name string) USING parquet")
    wanted = spark.createDataFrame([(s.id, s.name) for s in specs], "id int, name string")
    present = spark.table(f"`{database}`.{TABLE_REGISTRY}").select("id")
    new = wanted.join(present, "id", "left_anti")
    if new.take(1):
        new.write.insertInto(f"`{database}`.{TABLE_REGISTRY}")


def align_to_table(df: DataFrame, spec: tb.TableSpec, extra: Iterable[str] = ()) -> DataFrame:
    """Columns in table order with table types; a column the input lacks takes
    its declared default (NULL when there is none)."""
    out = []
    for c in spec.columns:
        if c.name in df.columns:
            out.append(F.col(c.name).cast(c.spark_type).alias(c.name))
        else:
            out.append(F.lit(c.default).cast(c.spark_type).alias(c.name))
    return df.select(*out, *extra)


def create_or_replace_view(spark: SparkSession, name: str, sql: str) -> None:
    """A stored, repeatable view definition."""
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS {sql}")


def table_location(spark: SparkSession, table: str) -> str:
    """Storage folder of a catalog table."""
    row = (spark.sql(f"DESCRIBE TABLE EXTENDED {table}")
           .where(F.col("col_name") == "Location").first())
    return row["data_type"]
