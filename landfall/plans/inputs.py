"""Loaded tables and the dimensions derived from them.

Each function returns the rows a load of all landed files appends (with
``file_name``, ``line_number`` and ``landed_at``), or a one-row-per-key view of
them.  "Latest" means the row of the latest-landed file, then greatest file
name, then greatest line number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.operators.dims import lookup
from landfall.operators.latest import latest_by_key
from landfall.sources.landed import loaded


def sales(spark: SparkSession, base: str) -> DataFrame:
    return loaded(spark, base, "sales")


def listing(spark: SparkSession, base: str) -> DataFrame:
    return loaded(spark, base, "listing")


def latest_events(spark: SparkSession, base: str) -> DataFrame:
    return latest_by_key(loaded(spark, base, "event"), ["eventid"],
                         ["venueid", "catid", "dateid", "eventname", "starttime"])


def latest_venues(spark: SparkSession, base: str) -> DataFrame:
    return latest_by_key(loaded(spark, base, "venue"), ["venueid"],
                         ["venuename", "venuecity", "venuestate", "venueseats"])


def latest_categories(spark: SparkSession, base: str) -> DataFrame:
    return latest_by_key(loaded(spark, base, "category"), ["catid"], ["catgroup", "catname", "catdesc"])


def latest_listings(spark: SparkSession, base: str) -> DataFrame:
    return latest_by_key(listing(spark, base), ["listid"],
                         ["sellerid", "eventid", "dateid", "numtickets", "priceperticket",
                          "totalprice", "listtime"])


def event_categories(spark: SparkSession, base: str) -> DataFrame:
    """eventid -> catgroup, catname through the latest event and category rows.

    ``has_category`` tells a matched category from a missing one (whose
    catgroup and catname are NULL)."""
    events = latest_events(spark, base).select("eventid", "catid")
    cats = latest_categories(spark, base).select("catid", "catgroup", "catname",
                                                 F.lit(True).alias("has_category"))
    return lookup(events, cats, "catid").select(
        "eventid", "catgroup", "catname", F.coalesce("has_category", F.lit(False)).alias("has_category"))


def calendar(spark: SparkSession, base: str) -> DataFrame:
    """caldate -> dateid and holiday of the date row with the smallest dateid."""
    return (loaded(spark, base, "date", with_landed_at=False)
            .groupBy("caldate")
            .agg(F.min_by(F.struct("dateid", "holiday"), F.col("dateid")).alias("_d"))
            .select("caldate", F.col("_d.dateid").alias("dateid"), F.col("_d.holiday").alias("holiday")))


def latest_dates(spark: SparkSession, base: str) -> DataFrame:
    return latest_by_key(loaded(spark, base, "date"), ["dateid"], ["caldate", "holiday"])


def latest_users(spark: SparkSession, base: str) -> DataFrame:
    return latest_by_key(loaded(spark, base, "users"), ["userid"], ["username", "state"])
