"""What buyers could have chosen: cheaper tickets on offer, and events they also went to."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from landfall.operators.dims import stored
from landfall.plans import inputs
from landfall.plans.sales import LATEST_LISTING_SQL, SALES_DEDUP_SQL, sales_dedup
from landfall.session import new_work_dir
from landfall.sources.landed import uses_tables

#: Buyers of the most events, whose purchases are compared as bits instead of pair by pair.
BUSIEST_BUYERS = 4
#: Sales and offers that meet in one task.
TOGETHER = 200_000
#: A second after all others.
FOREVER = 1 << 60


def _second(column: str):
    return F.expr(f"timestampdiff(SECOND, TIMESTAMP_NTZ'1970-01-01 00:00:00', {column})")


@uses_tables("listing", "sales")
def sale_price_vs_offers(spark: SparkSession, base: str) -> DataFrame:
    """Each sale with the number of listings then open for its event, their least ticket price, and what it cost more.

    A listing is open from its listtime until earlier sales have used up its tickets.
    """
    sales = sales_dedup(spark, base).where(F.col("saletime").isNotNull()).withColumn("second", _second("saletime"))
    listings = inputs.latest_listings(spark, base).where("listtime IS NOT NULL AND priceperticket IS NOT NULL").select(
        "listid", "eventid", "numtickets", "priceperticket", _second("listtime").alias("listed"))
    # After every sale a listing has so many tickets sold until the next sale; before the first it has none sold.
    moves = sales.groupBy("listid", "second").agg(F.sum("qtysold").alias("sold")).unionByName(
        listings.select("listid", F.lit(None).cast("long").alias("second"), F.lit(0).cast("long").alias("sold")))
    by_time = Window.partitionBy("listid").orderBy(F.col("second").asc_nulls_first())
    states = moves.select("listid", F.col("second").alias("after"), F.lead("second").over(by_time).alias("until"),
                          F.sum("sold").over(by_time).alias("sold"))
    opened = states.join(listings, "listid").where("sold < numtickets").select(
        "eventid", F.expr("CAST(priceperticket * 100 AS BIGINT)").alias("cents"),
        F.greatest("listed", F.col("after") + 1).alias("low"),
        F.coalesce(F.col("until") + 1, F.lit(FOREVER)).alias("high")).where("low < high")
    found = open_offers(sales.select("eventid", "second"), opened).withColumn(
        "cheapest_price", (F.col("cents") * F.expr("0.01")).cast(listings.schema["priceperticket"].dataType))
    return sales.join(found, ["eventid", "second"], "left").select(
        "salesid", "eventid", F.coalesce("open_listings", F.lit(0).cast("long")).alias("open_listings"), "cheapest_price",
        (F.col("pricepaid") - F.col("qtysold") * F.col("cheapest_price")).cast("decimal(18,2)").alias("overpaid"),
        "file_name", "line_number")


def open_offers(moments: DataFrame, offers: DataFrame, together: int = TOGETHER) -> DataFrame:
    """How many offers are open at each moment of an event, and the least of their prices.

    moments: eventid and second. offers: eventid, cents, and the seconds from ``low`` to before ``high`` in
    which they are open. About ``together`` rows meet in one task. Returns eventid, second, open_listings
    and cents of the moments with an open offer, each once.
    """
    moments, offers = _gather(moments, stored(offers), together)
    return moments.groupBy("gathered").cogroup(offers.groupBy("gathered")).applyInArrow(
        _open_at, "eventid int, second long, open_listings long, cents long")


def _gather(moments: DataFrame, offers: DataFrame, together: int) -> tuple[DataFrame, DataFrame]:
    """Moments and offers with the number of the group in which they meet.

    Most events lie whole in one group. The time of an event with more than ``together`` rows is
    cut into pieces; its offers stand in each piece that they reach into, and those open all
    through a piece count there as one.
    """
    points = moments.unionByName(offers.select("eventid", F.col("low").alias("second")))
    events = stored(points.groupBy("eventid").count())
    rows, most = events.agg(F.sum("count"), F.max("count")).first()
    groups, pieces = (max(least, -(-(n or 0) // together)) for n, least in ((rows, 1), (most, 2)))
    cuts = F.broadcast(stored(points.join(F.broadcast(events.where(F.col("count") > together)), "eventid", "left_semi").groupBy(
        "eventid").agg(F.percentile_approx("second", [n / pieces for n in range(1, pieces)]).alias("cuts"))))
    none = F.array().cast("array<bigint>")

    def piece(second):
        return F.size(F.filter(F.coalesce("cuts", none), lambda cut: cut <= second))

    group = F.pmod(F.xxhash64("eventid", "piece"), F.lit(groups)).alias("gathered")
    moments = moments.join(cuts, "eventid", "left").withColumn("piece", piece(F.col("second"))).select("eventid", "second", group)
    offers = offers.join(cuts, "eventid", "left").withColumn(
        "piece", F.explode(F.sequence(piece(F.col("low")), piece(F.col("high") - 1)))).select(
        "eventid", "piece", "cents", F.greatest("low", F.get("cuts", F.col("piece") - 1)).alias("low"),
        F.least("high", F.get("cuts", "piece")).alias("high"))
    return moments, offers.groupBy("eventid", "piece", "low", "high").agg(
        F.count("*").alias("listings"), F.min("cents").alias("cents")).select("eventid", "low", "high", "listings", "cents", group)


def _open_at(moments: pa.Table, offers: pa.Table) -> pa.Table:
    """Count and least price of the offers open at each moment, for all events of a group at once."""
    event, second = (moments.column(c).to_numpy() for c in ("eventid", "second"))
    offers = offers.filter(pc.is_in(offers.column("eventid"), pc.unique(moments.column("eventid"))))
    of, low, high, listings, cents = (offers.column(c).to_numpy() for c in ("eventid", "low", "high", "listings", "cents"))
    # Events one after the other, each with its moments in order: an offer is open at a run of places.
    events = np.unique(event)
    start, width = second.min(initial=FOREVER), np.int64(1 << 40)
    at = np.unique(np.searchsorted(events, event) * width + second - start)
    first, last = (np.searchsorted(at, np.searchsorted(events, of) * width + np.clip(x, start, start + width) - start) for x in (low, high))
    reached = first < last
    first, last, listings, cents = (x[reached] for x in (first, last, listings, cents))
    count = np.cumsum(np.bincount(first, listings, len(at) + 1) - np.bincount(last, listings, len(at) + 1))[:-1].astype(np.int64)
    # Two runs of a power of two cover the run of an offer; long runs hand their price on to their halves.
    power = np.frexp(last - first)[1] - 1
    least = np.full(len(at), FOREVER)
    for n in range(power.max(initial=-1), -1, -1):
        half, own = 1 << n, power == n
        least[half:] = np.minimum(least[half:], least[:-half])
        np.minimum.at(least, first[own], cents[own])
        np.minimum.at(least, last[own] - half, cents[own])
    some = count > 0
    return pa.table([pa.array(events[at[some] // width], pa.int32()), at[some] % width + start, count[some], least[some]],
                    ["eventid", "second", "open_listings", "cents"])


def events_bought_together(spark: SparkSession, base: str, most: int = 10) -> DataFrame:
    """For each event, the ``most`` other events that share the largest part of their buyers with it.

    Ties go to more shared buyers, then to the smaller id. Purchases are paired per buyer, but for
    the few buyers of the most events, who would pair nearly everything: each event notes as bits
    which of them it has. Events that share only such buyers rank by their number of
    buyers, so the first few of each pattern of bits are all that can be among the best.
    """
    path = new_work_dir(spark, "bought-together")
    sales_dedup(spark, base).select("buyerid", "eventid").distinct().write.parquet(path)
    bought = spark.read.parquet(path)
    busiest = [row.buyerid for row in bought.groupBy("buyerid").count().orderBy(F.desc("count"), "buyerid").limit(BUSIEST_BUYERS).collect()]
    bit = F.lit(0)
    for place, buyer in enumerate(busiest):
        bit = F.when(F.col("buyerid") == buyer, 1 << place).otherwise(bit)
    bought = bought.withColumn("bit", bit)
    bought.groupBy("eventid").agg(F.count("*").alias("buyers"), F.bit_or("bit").alias("bits")).write.parquet(f"{path}-events")
    events = spark.read.parquet(f"{path}-events")

    others = bought.where("bit = 0").select("buyerid", "eventid")
    pairs = others.join(others.withColumnRenamed("eventid", "other_eventid"), "buyerid").where(
        "eventid < other_eventid").groupBy("eventid", "other_eventid").agg(F.count("*").alias("shared"))
    pairs = pairs.unionByName(pairs.select(F.col("other_eventid").alias("eventid"), F.col("eventid").alias("other_eventid"), "shared"))
    # An event may itself be among the first of its pattern, so one more is kept.
    first = events.where("bits > 0").withColumn("place", F.row_number().over(
        Window.partitionBy("bits").orderBy("buyers", "eventid"))).where(F.col("place") <= most + 1)
    patterns = F.explode(F.sequence(F.lit(1), F.lit((1 << BUSIEST_BUYERS) - 1)))
    first = first.select(F.col("eventid").alias("other_eventid"), F.col("bits").alias("other_bits"), patterns.alias("bits")).where(
        "bits & other_bits != 0")
    busy = events.join(first, "bits").where("eventid != other_eventid").select(
        "eventid", "other_eventid", F.lit(0).cast("long").alias("shared"))

    shared = pairs.unionByName(busy).groupBy("eventid", "other_eventid").agg(F.sum("shared").alias("shared"))
    shared = shared.join(events, "eventid").join(events.select(
        F.col("eventid").alias("other_eventid"), F.col("buyers").alias("other_buyers"), F.col("bits").alias("other_bits")), "other_eventid")
    shared = shared.withColumn("shared_buyers", F.expr("shared + bit_count(bits & other_bits)")).withColumn(
        "similarity", F.expr("CAST(shared_buyers AS DOUBLE) / (buyers + other_buyers - shared_buyers)"))
    best = Window.partitionBy("eventid").orderBy(F.desc("similarity"), F.desc("shared_buyers"), "other_eventid")
    return shared.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= most).select(
        "eventid", "rank", "other_eventid", "shared_buyers", "similarity")


# The same results stated over the loaded tables, sale by sale and pair by pair.

SALE_PRICE_VS_OFFERS_SQL = f"""
WITH s AS (SELECT * FROM ({SALES_DEDUP_SQL}) d WHERE saletime IS NOT NULL),
l AS (SELECT * FROM ({LATEST_LISTING_SQL}) d WHERE listtime IS NOT NULL AND priceperticket IS NOT NULL),
o AS (SELECT s.file_name, s.line_number, count(*) AS open_listings, min(l.priceperticket) AS cheapest_price
      FROM s JOIN l ON l.eventid = s.eventid AND l.listtime <= s.saletime
      WHERE l.numtickets > coalesce((SELECT sum(e.qtysold) FROM s e WHERE e.listid = l.listid AND e.saletime < s.saletime), 0)
      GROUP BY s.file_name, s.line_number)
SELECT s.salesid, s.eventid, coalesce(o.open_listings, 0), o.cheapest_price, s.pricepaid - s.qtysold * o.cheapest_price,
       s.file_name, s.line_number
FROM s LEFT JOIN o ON s.file_name = o.file_name AND s.line_number = o.line_number"""

EVENTS_BOUGHT_TOGETHER_SQL = f"""
WITH b AS (SELECT DISTINCT buyerid, eventid FROM ({SALES_DEDUP_SQL}) d),
n AS (SELECT eventid, count(*) AS buyers FROM b GROUP BY eventid),
p AS (SELECT x.eventid, y.eventid AS other_eventid, count(*) AS shared_buyers
      FROM b x JOIN b y ON x.buyerid = y.buyerid AND x.eventid <> y.eventid GROUP BY x.eventid, y.eventid),
r AS (SELECT p.*, CAST(shared_buyers AS DOUBLE) / (n.buyers + m.buyers - shared_buyers) AS similarity
      FROM p JOIN n ON p.eventid = n.eventid JOIN n m ON p.other_eventid = m.eventid)
SELECT eventid, rank, other_eventid, shared_buyers, similarity
FROM (SELECT *, row_number() OVER (PARTITION BY eventid ORDER BY similarity DESC, shared_buyers DESC, other_eventid) AS rank
      FROM r) q WHERE rank <= 10"""

LOADED_TABLE_SQL = {
    "sale_price_vs_offers": SALE_PRICE_VS_OFFERS_SQL,
    "events_bought_together": EVENTS_BOUGHT_TOGETHER_SQL,
}
