"""Sales, listing and buyer reports over the loaded ticket tables.

Fact rows are aggregated to one row per dimension key before they meet a
dimension, so a hot event or seller never concentrates raw rows in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from landfall.operators.dims import lookup
from landfall.operators.quantiles import exact_quantile
from landfall.plans import inputs
from landfall.plans.loads import load_all_or_raise
from landfall.plans.users import current_users
from landfall.sources.landed import reading_database, uses_tables

MONEY = "decimal(18,2)"
MICROS_PER_HOUR = 3_600_000_000.0


def hours_between(start: str, end: str):
    """(end - start) in hours as a double; NULL if either is NULL."""
    return F.expr(f"timestampdiff(MICROSECOND, {start}, {end})") / F.lit(MICROS_PER_HOUR)


def _sum_money(c: str):
    return F.sum(c).cast(MONEY)


def event_price_median(spark: SparkSession, base: str) -> DataFrame:
    """Listings and exact median, least and greatest ticket price per event.

    The median ranks prices across the cluster (see ``exact_quantile``), so an
    event holding a large share of listings is not gathered into one task.
    """
    rows = inputs.listing(spark, base).where(F.col("priceperticket").isNotNull()).select(
        "eventid", "priceperticket")
    stats = rows.groupBy("eventid").agg(
        F.count(F.lit(1)).alias("listings"),
        F.min("priceperticket").alias("min_price"),
        F.max("priceperticket").alias("max_price"))
    median = exact_quantile(rows, ["eventid"], "priceperticket", 0.5, "median_price")
    return stats.join(median, "eventid").select("eventid", "listings", "median_price", "min_price", "max_price")


@uses_tables("sales", "listing")
def resold_tickets(spark: SparkSession, base: str) -> DataFrame:
    """Users who bought tickets for an event and later listed tickets for it."""
    bought = (inputs.sales(spark, base).groupBy(F.col("buyerid").alias("userid"), "eventid")
              .agg(F.sum("qtysold").cast("bigint").alias("bought_tickets"),
                   F.min("saletime").alias("first_purchase"))
              .where(F.col("first_purchase").isNotNull()))
    listed = inputs.listing(spark, base).select(F.col("sellerid").alias("userid"), "eventid",
                                                "numtickets", "listtime")
    relists = listed.join(bought, ["userid", "eventid"]).where(F.col("listtime") > F.col("first_purchase"))
    return relists.groupBy("userid", "eventid").agg(
        F.first("bought_tickets").alias("bought_tickets"),
        F.sum("numtickets").cast("bigint").alias("relisted_tickets"),
        F.first("first_purchase").alias("first_purchase"),
        F.min("listtime").alias("first_relist"))


def approx_distinct_buyers_per_event(spark: SparkSession, base: str, rsd: float = 0.01) -> DataFrame:
    """Exact sales count and a HyperLogLog++ distinct-buyer estimate per event."""
    return inputs.sales(spark, base).groupBy("eventid").agg(
        F.count(F.lit(1)).alias("sales"),
        F.approx_count_distinct("buyerid", rsd).cast("bigint").alias("est_buyers"))


def _sales_with_category(spark: SparkSession, base: str, fact: DataFrame, how: str = "left") -> DataFrame:
    return lookup(fact, inputs.event_categories(spark, base), "eventid", how)


@uses_tables("sales", "event", "category")
def approx_price_quantiles_by_category(spark: SparkSession, base: str,
                                       accuracy: int = 10_000) -> DataFrame:
    """p50, p90 and p99 of price per ticket per category, by Greenwald-Khanna
    sketches (rank error at most 1/accuracy)."""
    rows = (inputs.sales(spark, base)
            .where(F.col("pricepaid").isNotNull() & (F.col("qtysold") > 0))
            .select("eventid", (F.col("pricepaid").cast("double") / F.col("qtysold")).alias("price")))
    rows = _sales_with_category(spark, base, rows, "inner").where(F.col("has_category"))
    q = F.percentile_approx("price", [0.5, 0.9, 0.99], accuracy)
    return (rows.groupBy("catgroup", "catname")
            .agg(F.count(F.lit(1)).alias("sales"), q.alias("_q"))
            .select("catgroup", "catname", "sales", F.col("_q")[0].alias("p50"),
                    F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99")))


def approx_top_sellers(spark: SparkSession, base: str, share: float = 0.01) -> DataFrame:
    """Sellers holding more than ``share`` of all sales rows, with their counts.

    Counts are combined map-side per seller, so the aggregation costs one small
    shuffle whatever the skew; the reported counts are exact.
    """
    sales = inputs.sales(spark, base).where(F.col("sellerid").isNotNull())
    total = sales.count()
    counts = sales.groupBy("sellerid").agg(F.count(F.lit(1)).alias("est_sales"))
    return (counts.where(F.col("est_sales") > share * total)
            .orderBy(F.desc("est_sales"), "sellerid"))


def sales_sample_by_month(spark: SparkSession, base: str, fraction: float = 0.01,
                          seed: int = 7) -> DataFrame:
    """A reproducible Bernoulli sample of sales rows, independent per row.

    The draw hashes the seed with each row's file and line, so it does not
    depend on partitioning, task order or retries.
    """
    rows = inputs.sales(spark, base).where(F.col("saletime").isNotNull())
    u = (F.xxhash64(F.lit(seed), F.col("file_name"), F.col("line_number"))
         .bitwiseAND(F.lit((1 << 53) - 1)).cast("double") / F.lit(float(1 << 53)))
    return rows.where(u < fraction).drop("landed_at")


@uses_tables("sales", "event", "venue")
def venue_sales(spark: SparkSession, base: str) -> DataFrame:
    """Events, sales, tickets and revenue per venue with its name and seats."""
    per_event = inputs.sales(spark, base).groupBy("eventid").agg(
        F.count(F.lit(1)).alias("sales"), F.sum("qtysold").alias("tickets"),
        F.sum("pricepaid").alias("revenue"))
    events = inputs.latest_events(spark, base).select("eventid", "venueid")
    with_venue = lookup(per_event, events, "eventid", "inner")
    venues = inputs.latest_venues(spark, base).select("venueid", "venuename", "venueseats")
    return (lookup(with_venue, venues, "venueid", "left")
            .groupBy("venueid")
            .agg(F.first("venuename").alias("venuename"), F.first("venueseats").alias("venueseats"),
                 F.count(F.lit(1)).alias("events"), F.sum("sales").cast("bigint").alias("sales"),
                 F.sum("tickets").cast("bigint").alias("tickets"), _sum_money("revenue").alias("revenue")))


@uses_tables("sales", "listing")
def listing_sell_through(spark: SparkSession, base: str) -> DataFrame:
    """Tickets sold against offered and time to first sale, per listing."""
    listings = inputs.latest_listings(spark, base).select(
        "listid", "sellerid", "eventid", "numtickets", "listtime")
    sold = inputs.sales(spark, base).groupBy("listid").agg(
        F.sum("qtysold").cast("bigint").alias("tickets_sold"), F.min("saletime").alias("first_sale"))
    out = listings.join(sold, "listid", "left")
    tickets = F.coalesce("tickets_sold", F.lit(0)).cast("bigint")
    return out.select(
        "listid", "sellerid", "eventid", "numtickets", "listtime", tickets.alias("tickets_sold"),
        F.when(F.col("numtickets") != 0, tickets / F.col("numtickets")).cast("double").alias("sell_through"),
        "first_sale", hours_between("listtime", "first_sale").alias("hours_to_first_sale"))


@uses_tables("sales", "listing", "event", "category")
def time_to_sale_by_category(spark: SparkSession, base: str) -> DataFrame:
    """Exact median and mean hours from listing to sale per category."""
    listings = inputs.latest_listings(spark, base).select("listid", "listtime")
    rows = inputs.sales(spark, base).select("listid", "eventid", "saletime").join(listings, "listid")
    rows = rows.select("eventid", hours_between("listtime", "saletime").alias("hours")).where(
        F.col("hours").isNotNull())
    rows = (_sales_with_category(spark, base, rows, "inner").where(F.col("has_category"))
            .select("catgroup", "catname", "hours"))
    stats = rows.groupBy("catgroup", "catname").agg(
        F.count(F.lit(1)).alias("sales"), F.avg("hours").alias("avg_hours"))
    median = exact_quantile(rows, ["catgroup", "catname"], "hours", 0.5, "median_hours")
    return stats.join(median, ["catgroup", "catname"], "left").select(
        "catgroup", "catname", "sales", "median_hours", "avg_hours")


@uses_tables("sales", "date")
def holiday_sales(spark: SparkSession, base: str) -> DataFrame:
    """Revenue per day on holidays and other days, per year."""
    per_day = (inputs.sales(spark, base).where(F.col("saletime").isNotNull())
               .groupBy(F.to_date("saletime").alias("caldate"))
               .agg(F.count(F.lit(1)).alias("sales"), F.sum("pricepaid").alias("revenue")))
    days = lookup(per_day, inputs.calendar(spark, base).select("caldate", "holiday"), "caldate")
    out = days.groupBy(F.year("caldate").alias("year"), "holiday").agg(
        F.count(F.lit(1)).alias("days"), F.sum("sales").cast("bigint").alias("sales"),
        F.coalesce(F.sum("revenue"), F.lit(0)).cast(MONEY).alias("revenue"))
    return out.withColumn("revenue_per_day", F.col("revenue").cast("double") / F.col("days"))


def weekday_hour_sales(spark: SparkSession, base: str) -> DataFrame:
    """Sales, tickets and revenue by ISO weekday (1 = Monday) and hour."""
    rows = inputs.sales(spark, base).where(F.col("saletime").isNotNull())
    return rows.groupBy((F.weekday("saletime") + 1).alias("weekday"), F.hour("saletime").alias("hour")).agg(
        F.count(F.lit(1)).alias("sales"), F.sum("qtysold").cast("bigint").alias("tickets"),
        _sum_money("pricepaid").alias("revenue"))


@uses_tables("sales", "users")
def sales_by_buyer_state(spark: SparkSession, base: str) -> DataFrame:
    """Buyers, sales and revenue per buyer home state (current user record)."""
    per_buyer = inputs.sales(spark, base).groupBy("buyerid").agg(
        F.count(F.lit(1)).alias("sales"), F.sum("pricepaid").alias("revenue"))
    states = current_users(spark, base).select(F.col("userid").alias("buyerid"), "state")
    return (per_buyer.join(states, "buyerid", "left")
            .groupBy("state")
            .agg(F.count(F.lit(1)).alias("buyers"), F.sum("sales").cast("bigint").alias("sales"),
                 _sum_money("revenue").alias("revenue")))


def daily_revenue_running_total(spark: SparkSession, base: str) -> DataFrame:
    """Daily revenue with a year-to-date running total."""
    daily = (inputs.sales(spark, base).where(F.col("saletime").isNotNull())
             .groupBy(F.to_date("saletime").alias("sale_date"))
             .agg(F.count(F.lit(1)).alias("sales"),
                  F.sum(F.coalesce("pricepaid", F.lit(0))).cast(MONEY).alias("revenue")))
    ytd = Window.partitionBy(F.year("sale_date")).orderBy("sale_date").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return daily.withColumn("ytd_revenue", F.sum("revenue").over(ytd).cast(MONEY))


PRICE_BANDS = [(None, 25, "<25"), (25, 50, "25-50"), (50, 100, "50-100"),
               (100, 250, "100-250"), (250, 500, "250-500"), (500, None, "500+")]


def price_band(price) -> "F.Column":
    expr = None
    for lo, hi, label in PRICE_BANDS:
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (price >= lo)
        if hi is not None:
            cond = cond & (price < hi)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr


@uses_tables("listing", "event", "category")
def price_band_histogram(spark: SparkSession, base: str) -> DataFrame:
    """Listings and tickets per price band and category group."""
    per_event = (inputs.listing(spark, base)
                 .groupBy("eventid", price_band(F.col("priceperticket")).alias("band"))
                 .agg(F.count(F.lit(1)).alias("listings"), F.sum("numtickets").alias("tickets")))
    return (_sales_with_category(spark, base, per_event, "left")
            .groupBy("catgroup", "band")
            .agg(F.sum("listings").cast("bigint").alias("listings"),
                 F.sum("tickets").cast("bigint").alias("tickets")))


@uses_tables("sales", "listing")
def unsold_listings(spark: SparkSession, base: str) -> DataFrame:
    """Listings no loaded sale refers to, from their latest listing row."""
    sold = inputs.sales(spark, base).select("listid").distinct()
    return (inputs.latest_listings(spark, base)
            .join(sold, "listid", "left_anti")
            .select("listid", "sellerid", "eventid", "numtickets", "priceperticket", "listtime"))


@uses_tables("sales", "event")
def sales_by_event(spark: SparkSession, base: str) -> DataFrame:
    """Tickets, revenue and commission per event with its latest name and time."""
    per_event = inputs.sales(spark, base).groupBy("eventid").agg(
        F.count(F.lit(1)).alias("sales"), F.sum("qtysold").cast("bigint").alias("tickets"),
        _sum_money("pricepaid").alias("revenue"), _sum_money("commission").alias("commission"))
    events = inputs.latest_events(spark, base).select("eventid", "eventname", "starttime")
    return lookup(per_event, events, "eventid").select(
        "eventid", "eventname", "starttime", "sales", "tickets", "revenue", "commission")


def top_events_by_revenue(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """The k events with the highest revenue (ties by smaller eventid)."""
    top = (sales_by_event(spark, base).where(F.col("revenue").isNotNull())
           .orderBy(F.desc("revenue"), "eventid").limit(k))
    rank = F.row_number().over(Window.orderBy(F.desc("revenue"), "eventid"))
    return top.select(rank.cast("int").alias("rank"), "eventid", "eventname", "revenue")


@uses_tables("sales", "event", "category")
def monthly_sales_by_category(spark: SparkSession, base: str) -> DataFrame:
    """Sales, tickets and revenue per calendar month and category."""
    per_event = (inputs.sales(spark, base).where(F.col("saletime").isNotNull())
                 .groupBy("eventid", F.year("saletime").alias("year"), F.month("saletime").alias("month"))
                 .agg(F.count(F.lit(1)).alias("sales"), F.sum("qtysold").alias("tickets"),
                      F.sum("pricepaid").alias("revenue")))
    return (_sales_with_category(spark, base, per_event, "left")
            .groupBy("year", "month", "catgroup", "catname")
            .agg(F.sum("sales").cast("bigint").alias("sales"), F.sum("tickets").cast("bigint").alias("tickets"),
                 _sum_money("revenue").alias("revenue")))


def seller_revenue(spark: SparkSession, base: str) -> DataFrame:
    """Per seller: sales, tickets, revenue, commission, buyers, first and last sale."""
    return inputs.sales(spark, base).groupBy("sellerid").agg(
        F.count(F.lit(1)).alias("sales"), F.sum("qtysold").cast("bigint").alias("tickets"),
        _sum_money("pricepaid").alias("revenue"), _sum_money("commission").alias("commission"),
        F.countDistinct("buyerid").alias("buyers"),
        F.min("saletime").alias("first_sale"), F.max("saletime").alias("last_sale"))


def top_sellers_per_month(spark: SparkSession, base: str, k: int = 5) -> DataFrame:
    """The k sellers with the most revenue in each month (ties by smaller id).

    The rank filter lets Spark keep only k candidates per month in each task
    before the shuffle.
    """
    monthly = (inputs.sales(spark, base).where(F.col("saletime").isNotNull())
               .groupBy(F.year("saletime").alias("year"), F.month("saletime").alias("month"), "sellerid")
               .agg(_sum_money("pricepaid").alias("revenue"))
               .where(F.col("revenue").isNotNull()))
    w = Window.partitionBy("year", "month").orderBy(F.desc("revenue"), "sellerid")
    return (monthly.withColumn("rank", F.row_number().over(w).cast("int"))
            .where(F.col("rank") <= k)
            .select("year", "month", "rank", "sellerid", "revenue"))


def buyer_spend(spark: SparkSession, base: str) -> DataFrame:
    """Per buyer: purchases, tickets, spend, distinct events, first and last purchase."""
    return inputs.sales(spark, base).groupBy("buyerid").agg(
        F.count(F.lit(1)).alias("purchases"), F.sum("qtysold").cast("bigint").alias("tickets"),
        _sum_money("pricepaid").alias("spend"), F.countDistinct("eventid").alias("events"),
        F.min("saletime").alias("first_purchase"), F.max("saletime").alias("last_purchase"))


def buyer_cohort_retention(spark: SparkSession, base: str) -> DataFrame:
    """Active buyers per cohort (month of first purchase) and months since."""
    months = (inputs.sales(spark, base).where(F.col("saletime").isNotNull())
              .select("buyerid", F.trunc(F.to_date("saletime"), "month").alias("month"))
              .distinct())
    cohorts = months.groupBy("buyerid").agg(F.min("month").alias("cohort_month"))
    sizes = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    since = ((F.year("month") - F.year("cohort_month")) * 12 + F.month("month") - F.month("cohort_month"))
    active = (months.join(cohorts, "buyerid")
              .groupBy("cohort_month", since.cast("int").alias("months_since"))
              .agg(F.count(F.lit(1)).alias("active_buyers")))
    return active.join(sizes, "cohort_month").select(
        "cohort_month", "months_since", "active_buyers", "cohort_size")


def sales_dedup(spark: SparkSession, base: str, database: str | None = None) -> DataFrame:
    """Sales with exact repeated records removed, keeping each record's first
    copy (by file arrival, file name, line); written as a table."""
    from landfall import tables as tb
    from landfall.operators.latest import first_by_key
    from landfall.plans.common import fresh_database

    cols = tb.SALES.column_names
    first = first_by_key(inputs.sales(spark, base), cols, ["file_name", "line_number"])
    database = database or fresh_database(spark, "dedup")
    first.write.saveAsTable(f"`{database}`.sales_dedup")
    return spark.table(f"`{database}`.sales_dedup")


@uses_tables("listing", "sales")
def event_ticket_inventory(spark: SparkSession, base: str) -> DataFrame:
    """Per event and day: tickets listed, tickets sold, and tickets still on offer at its end."""
    none = F.lit(0).cast("bigint")
    moves = inputs.latest_listings(spark, base).select(
        "eventid", F.to_date("listtime").alias("day"), F.col("numtickets").cast("bigint").alias("listed"), none.alias("sold")
    ).unionByName(sales_dedup(spark, base).select(
        "eventid", F.to_date("saletime").alias("day"), none.alias("listed"), F.col("qtysold").cast("bigint").alias("sold")))
    days = moves.where(F.col("day").isNotNull()).groupBy("eventid", "day").agg(
        *(F.coalesce(F.sum(c), none).alias(c) for c in ("listed", "sold")))
    so_far = Window.partitionBy("eventid").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return days.withColumn("open_tickets", F.sum(F.col("listed") - F.col("sold")).over(so_far))


def sales_wide(spark: SparkSession, base: str, database: str | None = None) -> DataFrame:
    """Each sale with its listing, event, venue, category, day, seller and buyer, written as a table.

    All tables are loaded once into ``database`` and read from there.
    """
    database = load_all_or_raise(spark, base, database)
    with reading_database(database):
        users = inputs.latest_users(spark, base)
        events = lookup(lookup(inputs.latest_events(spark, base).drop("dateid"), inputs.latest_venues(spark, base), "venueid"),
                        inputs.latest_categories(spark, base), "catid")
        wide = sales_dedup(spark, base, database).join(
            inputs.latest_listings(spark, base).select("listid", "listtime"), "listid", "left")
        wide = lookup(lookup(wide, events, "eventid"), inputs.latest_dates(spark, base), "dateid")
        wide = wide.join(users.select(F.col("userid").alias("sellerid"), F.col("username").alias("seller_username")),
                         "sellerid", "left")
        wide = wide.join(users.select(F.col("userid").alias("buyerid"), F.col("username").alias("buyer_username"),
                                      F.col("state").alias("buyer_state")), "buyerid", "left")
    wide.select("salesid", "saletime", "qtysold", "pricepaid", "commission", "listtime", "eventname", "starttime",
                "venuename", "venuecity", "catgroup", "catname", "caldate", "holiday", "seller_username",
                "buyer_username", "buyer_state", "file_name", "line_number").write.saveAsTable(f"`{database}`.sales_wide")
    return spark.table(f"`{database}`.sales_wide")


# ---------------------------------------------------------------------------
# The same reports stated as SQL over the loaded tables (named users .. sales,
# each with its declared columns plus file_name, line_number and landed_at).
# Written in the common subset of Spark SQL and DuckDB, they serve as an
# independent statement of what the DataFrame jobs return.

LATEST_EVENT_SQL = """
SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY eventid
                               ORDER BY landed_at DESC, file_name DESC, line_number DESC) AS rn
  FROM event) e WHERE rn = 1"""

LATEST_LISTING_SQL = """
SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY listid
                               ORDER BY landed_at DESC, file_name DESC, line_number DESC) AS rn
  FROM listing) l WHERE rn = 1"""

LATEST_CATEGORY_SQL = """
SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY catid
                               ORDER BY landed_at DESC, file_name DESC, line_number DESC) AS rn
  FROM category) c WHERE rn = 1"""

LATEST_VENUE_SQL = """
SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY venueid
                               ORDER BY landed_at DESC, file_name DESC, line_number DESC) AS rn
  FROM venue) v WHERE rn = 1"""

SALES_BY_EVENT_SQL = f"""
SELECT s.eventid, e.eventname, e.starttime, count(*) AS sales, sum(s.qtysold) AS tickets,
       sum(s.pricepaid) AS revenue, sum(s.commission) AS commission
FROM sales s LEFT JOIN ({LATEST_EVENT_SQL}) e ON s.eventid = e.eventid
GROUP BY s.eventid, e.eventname, e.starttime"""

SELLER_REVENUE_SQL = """
SELECT sellerid, count(*) AS sales, sum(qtysold) AS tickets, sum(pricepaid) AS revenue,
       sum(commission) AS commission, count(DISTINCT buyerid) AS buyers,
       min(saletime) AS first_sale, max(saletime) AS last_sale
FROM sales GROUP BY sellerid"""

BUYER_SPEND_SQL = """
SELECT buyerid, count(*) AS purchases, sum(qtysold) AS tickets, sum(pricepaid) AS spend,
       count(DISTINCT eventid) AS events, min(saletime) AS first_purchase, max(saletime) AS last_purchase
FROM sales GROUP BY buyerid"""

DAILY_REVENUE_SQL = """
SELECT sale_date, sales, revenue,
       sum(revenue) OVER (PARTITION BY year(sale_date) ORDER BY sale_date
                          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS ytd_revenue
FROM (SELECT CAST(saletime AS DATE) AS sale_date, count(*) AS sales,
             sum(coalesce(pricepaid, 0)) AS revenue
      FROM sales WHERE saletime IS NOT NULL GROUP BY CAST(saletime AS DATE)) d"""

UNSOLD_LISTINGS_SQL = f"""
SELECT listid, sellerid, eventid, numtickets, priceperticket, listtime
FROM ({LATEST_LISTING_SQL}) l
WHERE listid NOT IN (SELECT listid FROM sales WHERE listid IS NOT NULL)"""

MONTHLY_SALES_BY_CATEGORY_SQL = f"""
SELECT year(s.saletime) AS year, month(s.saletime) AS month, c.catgroup, c.catname,
       count(*) AS sales, sum(s.qtysold) AS tickets, sum(s.pricepaid) AS revenue
FROM sales s
LEFT JOIN ({LATEST_EVENT_SQL}) e ON s.eventid = e.eventid
LEFT JOIN ({LATEST_CATEGORY_SQL}) c ON e.catid = c.catid
WHERE s.saletime IS NOT NULL
GROUP BY year(s.saletime), month(s.saletime), c.catgroup, c.catname"""

VENUE_SALES_SQL = f"""
SELECT e.venueid, v.venuename, v.venueseats, count(DISTINCT s.eventid) AS events, count(*) AS sales,
       sum(s.qtysold) AS tickets, sum(s.pricepaid) AS revenue
FROM sales s
JOIN ({LATEST_EVENT_SQL}) e ON s.eventid = e.eventid
LEFT JOIN ({LATEST_VENUE_SQL}) v ON e.venueid = v.venueid
GROUP BY e.venueid, v.venuename, v.venueseats"""

TOP_SELLERS_PER_MONTH_SQL = """
SELECT year, month, rank, sellerid, revenue FROM (
  SELECT year, month, sellerid, revenue,
         row_number() OVER (PARTITION BY year, month ORDER BY revenue DESC, sellerid) AS rank
  FROM (SELECT year(saletime) AS year, month(saletime) AS month, sellerid, sum(pricepaid) AS revenue
        FROM sales WHERE saletime IS NOT NULL
        GROUP BY year(saletime), month(saletime), sellerid) m
  WHERE revenue IS NOT NULL) r
WHERE rank <= 5"""

BUYER_COHORT_RETENTION_SQL = """
WITH m AS (SELECT DISTINCT buyerid, year(saletime) * 12 + month(saletime) - 1 AS mi
           FROM sales WHERE saletime IS NOT NULL),
     c AS (SELECT buyerid, min(mi) AS cohort FROM m GROUP BY buyerid),
     z AS (SELECT cohort, count(*) AS cohort_size FROM c GROUP BY cohort)
SELECT make_date(CAST(floor(c.cohort / 12) AS INT), CAST(c.cohort % 12 + 1 AS INT), 1) AS cohort_month,
       m.mi - c.cohort AS months_since, count(*) AS active_buyers, z.cohort_size
FROM m JOIN c ON m.buyerid = c.buyerid JOIN z ON c.cohort = z.cohort
GROUP BY c.cohort, m.mi - c.cohort, z.cohort_size"""

SALES_DEDUP_SQL = """
SELECT salesid, listid, sellerid, buyerid, eventid, dateid, qtysold, pricepaid, commission, saletime,
       file_name, line_number
FROM (SELECT *, row_number() OVER (
        PARTITION BY salesid, listid, sellerid, buyerid, eventid, dateid, qtysold, pricepaid, commission, saletime
        ORDER BY landed_at, file_name, line_number) AS rn
      FROM sales) s WHERE rn = 1"""

RESOLD_TICKETS_SQL = """
WITH b AS (SELECT buyerid AS userid, eventid, sum(qtysold) AS bought_tickets, min(saletime) AS first_purchase
           FROM sales GROUP BY buyerid, eventid)
SELECT b.userid, b.eventid, b.bought_tickets, sum(l.numtickets) AS relisted_tickets, b.first_purchase,
       min(l.listtime) AS first_relist
FROM b JOIN listing l ON l.sellerid = b.userid AND l.eventid = b.eventid AND l.listtime > b.first_purchase
GROUP BY b.userid, b.eventid, b.bought_tickets, b.first_purchase"""

LOADED_TABLE_SQL = {
    "sales_by_event": SALES_BY_EVENT_SQL,
    "seller_revenue": SELLER_REVENUE_SQL,
    "buyer_spend": BUYER_SPEND_SQL,
    "daily_revenue_running_total": DAILY_REVENUE_SQL,
    "unsold_listings": UNSOLD_LISTINGS_SQL,
    "monthly_sales_by_category": MONTHLY_SALES_BY_CATEGORY_SQL,
    "venue_sales": VENUE_SALES_SQL,
    "top_sellers_per_month": TOP_SELLERS_PER_MONTH_SQL,
    "buyer_cohort_retention": BUYER_COHORT_RETENTION_SQL,
    "sales_dedup": SALES_DEDUP_SQL,
    "resold_tickets": RESOLD_TICKETS_SQL,
}

LATEST_USER_SQL = """
SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY userid
                               ORDER BY landed_at DESC, file_name DESC, line_number DESC) AS rn
  FROM users) u WHERE rn = 1"""

CALENDAR_SQL = """
SELECT caldate, dateid, holiday FROM (
  SELECT caldate, dateid, holiday, row_number() OVER (PARTITION BY caldate ORDER BY dateid) AS rn
  FROM "date") d WHERE rn = 1"""

HOLIDAY_SALES_SQL = f"""
SELECT year(d.sale_date) AS year, c.holiday, count(*) AS days, sum(d.sales) AS sales,
       coalesce(sum(d.revenue), 0) AS revenue,
       CAST(coalesce(sum(d.revenue), 0) AS DOUBLE) / count(*) AS revenue_per_day
FROM (SELECT CAST(saletime AS DATE) AS sale_date, count(*) AS sales, sum(pricepaid) AS revenue
      FROM sales WHERE saletime IS NOT NULL GROUP BY CAST(saletime AS DATE)) d
LEFT JOIN ({CALENDAR_SQL}) c ON d.sale_date = c.caldate
GROUP BY year(d.sale_date), c.holiday"""

SALES_BY_BUYER_STATE_SQL = f"""
SELECT u.state, count(DISTINCT s.buyerid) AS buyers, count(*) AS sales, sum(s.pricepaid) AS revenue
FROM sales s LEFT JOIN ({LATEST_USER_SQL}) u ON s.buyerid = u.userid
GROUP BY u.state"""

PRICE_BAND_HISTOGRAM_SQL = f"""
SELECT c.catgroup,
       CASE WHEN l.priceperticket < 25 THEN '<25' WHEN l.priceperticket < 50 THEN '25-50'
            WHEN l.priceperticket < 100 THEN '50-100' WHEN l.priceperticket < 250 THEN '100-250'
            WHEN l.priceperticket < 500 THEN '250-500' WHEN l.priceperticket >= 500 THEN '500+' END AS band,
       count(*) AS listings, sum(l.numtickets) AS tickets
FROM listing l
LEFT JOIN ({LATEST_EVENT_SQL}) e ON l.eventid = e.eventid
LEFT JOIN ({LATEST_CATEGORY_SQL}) c ON e.catid = c.catid
GROUP BY 1, 2"""

LOADED_TABLE_SQL.update({
    "holiday_sales": HOLIDAY_SALES_SQL,
    "sales_by_buyer_state": SALES_BY_BUYER_STATE_SQL,
    "price_band_histogram": PRICE_BAND_HISTOGRAM_SQL,
})
