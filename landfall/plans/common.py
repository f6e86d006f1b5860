"""Shared helpers of the jobs."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall import tables as tb
from landfall.operators import catalog as cat
from landfall.session import new_work_dir

TABLE_ORDER = list(tb.TICKET_TABLES)


def fresh_database(spark: SparkSession, purpose: str) -> str:
    """A new database in its own folder under the shared work folder."""
    name = f"lf_{purpose}_{uuid.uuid4().hex[:10]}"
    cat.create_database(spark, name, new_work_dir(spark, purpose))
    return name


def union_all(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def with_table_name(df: DataFrame, table: str) -> DataFrame:
    return df.select(F.lit(table).alias("table_name"), "*")
