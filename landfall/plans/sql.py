"""Caller SQL over the loaded ticket tables, and the seller duplicate profile."""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from landfall.operators.profile import duplicate_key_profile
from landfall.operators.results import fetch_result, store_result
from landfall.plans.common import TABLE_ORDER
from landfall.sources.landed import loaded

# What a caller gets who names no statement: sold tickets and revenue of each event.
EVENT_REVENUE_SQL = "SELECT eventid, sum(qtysold) AS tickets, sum(pricepaid) AS revenue FROM sales GROUP BY eventid"


def tables_read(spark: SparkSession, statement: str) -> list[str]:
    """The ticket tables that a statement names without a database, as Spark's parser finds them."""
    plan = spark._jsparkSession.sessionState().sqlParser().parsePlan(statement).toJSON()
    named = {name.lower() for name in re.findall(r'"multipartIdentifier":"\[([^],]+)]"', plan)}
    return [t for t in TABLE_ORDER if t in named]


def register_loaded_views(spark: SparkSession, base: str, tables: Iterable[str] = TABLE_ORDER) -> list[str]:
    """Temporary views of the given tables over the rows their loads append."""
    for t in tables:
        loaded(spark, base, t, with_landed_at=False).createOrReplaceTempView(t)
    return list(tables)


def run_sql(spark: SparkSession, statement: str, args: dict | None = None, store: bool = False):
    """Run a statement to completion.

    Returns the result DataFrame, or with ``store`` the id under which the
    result was written for a later step to fetch.
    """
    df = spark.sql(statement, args or None)
    if store:
        return store_result(df)
    return df


def run_sql_statement(spark: SparkSession, base: str, statement: str = EVENT_REVENUE_SQL) -> DataFrame:
    """Run a caller's statement over the loaded tables, store the result and
    hand back the stored rows fetched by their id.  Only tables that it names are prepared."""
    register_loaded_views(spark, base, tables_read(spark, statement))
    result_id = run_sql(spark, statement, store=True)
    return fetch_result(spark, result_id)


def seller_duplicate_profile(spark: SparkSession, base: str) -> DataFrame:
    """Profile repeated seller ids in the loaded listing table; the result is
    stored under an id and fetched back by it."""
    profile = duplicate_key_profile(loaded(spark, base, "listing", with_landed_at=False), ["sellerid"])
    return fetch_result(spark, store_result(profile))
