"""Hand a query result to a later step by id.

A result is stored as a Parquet dataset named by its id under a results folder
that every step can reach; fetching reads it back whole as a DataFrame.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from landfall.session import shared_dir


def results_root(spark: SparkSession) -> str:
    return f"{shared_dir(spark)}/landfall/results"


def store_result(df: DataFrame, root: str | None = None, result_id: str | None = None) -> str:
    """Write ``df`` under a new (or given) result id and return the id."""
    root = root or results_root(df.sparkSession)
    result_id = result_id or uuid.uuid4().hex
    df.write.mode("errorifexists").parquet(f"{root}/{result_id}")
    return result_id


def fetch_result(spark: SparkSession, result_id: str, root: str | None = None) -> DataFrame:
    """The stored result with this id."""
    root = root or results_root(spark)
    return spark.read.parquet(f"{root}/{result_id}")
