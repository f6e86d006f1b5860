"""Integrity checks across the loaded ticket tables: orphan keys, business
rules, time windows, calendar ids, seller consistency, capacity and schedule
conflicts.  Every input row counts, repeats included."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall import tables as tb
from landfall.operators.dims import lookup, stored
from landfall.plans import inputs
from landfall.plans.common import TABLE_ORDER, union_all, with_table_name
from landfall.plans.loads import load_all_or_raise
from landfall.plans.sales import sales_dedup
from landfall.sources.landed import loaded, loaded_many, reading_database, uses_tables

# (child table, child column, parent table, parent column), in report order.
FOREIGN_KEYS = [
    ("listing", "sellerid", "users", "userid"),
    ("sales", "sellerid", "users", "userid"),
    ("sales", "buyerid", "users", "userid"),
    ("listing", "eventid", "event", "eventid"),
    ("sales", "eventid", "event", "eventid"),
    ("sales", "listid", "listing", "listid"),
    ("event", "venueid", "venue", "venueid"),
    ("event", "catid", "category", "catid"),
    ("event", "dateid", "date", "dateid"),
    ("listing", "dateid", "date", "dateid"),
    ("sales", "dateid", "date", "dateid"),
]


def orphan_key_report(spark: SparkSession, base: str) -> DataFrame:
    """Per foreign key: child rows, orphan rows and distinct orphan values.

    Child values are counted per value before the parent lookup, so a hot value
    is one row in the anti-join.
    """
    frames = []
    tables = loaded_many(spark, base, TABLE_ORDER, with_landed_at=False)

    def table(name):
        return tables[name]

    for child, ccol, parent, pcol in FOREIGN_KEYS:
        values = (table(child).where(F.col(ccol).isNotNull())
                  .groupBy(F.col(ccol).cast("bigint").alias("v")).agg(F.count(F.lit(1)).alias("n")))
        parents = (table(parent).select(F.col(pcol).cast("bigint").alias("v")).where(F.col("v").isNotNull())
                   .distinct().select("v", F.lit(True).alias("found")))
        orphan = F.col("found").isNull()
        counts = values.join(parents, "v", "left").agg(
            F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("child_rows"),
            F.coalesce(F.sum(F.when(orphan, F.col("n"))), F.lit(0)).cast("bigint").alias("orphan_rows"),
            F.count_if(orphan).alias("orphan_values"))
        frames.append(counts.select(
            F.lit(child).alias("child_table"), F.lit(ccol).alias("child_column"),
            F.lit(parent).alias("parent_table"), F.lit(pcol).alias("parent_column"),
            "child_rows", "orphan_rows", "orphan_values"))
    return union_all(frames)


@uses_tables("sales", "listing")
def orphan_sales_rows(spark: SparkSession, base: str) -> DataFrame:
    """Sales rows whose listid matches no loaded listing."""
    listids = inputs.listing(spark, base).select("listid").distinct()
    return (inputs.sales(spark, base).join(listids, "listid", "left_anti")
            .select("salesid", "listid", "sellerid", "eventid", "file_name", "line_number"))


def commission_rule_check(spark: SparkSession, base: str) -> DataFrame:
    """Sales whose commission is not 15% of the price, rounded half up to cents."""
    expected = F.round(F.col("pricepaid") * F.lit(0.15).cast("decimal(3,2)"), 2).cast("decimal(10,2)")
    return (inputs.sales(spark, base)
            .where(F.col("pricepaid").isNotNull() & F.col("commission").isNotNull())
            .select("salesid", "pricepaid", "commission", expected.alias("expected_commission"),
                    "file_name", "line_number")
            .where(F.col("commission") != F.col("expected_commission")))


def listing_total_check(spark: SparkSession, base: str) -> DataFrame:
    """Listings whose total is not tickets times price per ticket."""
    expected = (F.col("numtickets").cast("decimal(5,0)") * F.col("priceperticket")).cast("decimal(14,2)")
    return (inputs.listing(spark, base)
            .where(F.col("numtickets").isNotNull() & F.col("priceperticket").isNotNull()
                   & F.col("totalprice").isNotNull())
            .select("listid", "numtickets", "priceperticket", "totalprice", expected.alias("expected_total"),
                    "file_name", "line_number")
            .where(F.col("totalprice") != F.col("expected_total")))


@uses_tables("sales", "listing")
def oversold_listings(spark: SparkSession, base: str) -> DataFrame:
    """Listings whose sales sold more tickets than the listing offered."""
    listed = inputs.listing(spark, base).groupBy("listid").agg(
        F.max("numtickets").cast("int").alias("tickets_listed"),
        F.min_by("sellerid", F.struct((-F.col("numtickets").cast("int")).alias("n"), F.col("sellerid"))).alias("sellerid"))
    sold = inputs.sales(spark, base).groupBy("listid").agg(
        F.sum("qtysold").cast("bigint").alias("tickets_sold"), F.count(F.lit(1)).alias("sales_rows"))
    return (listed.join(sold, "listid").where(F.col("tickets_sold") > F.col("tickets_listed"))
            .select("listid", "sellerid", "tickets_listed", "tickets_sold", "sales_rows"))


@uses_tables("sales", "listing", "event")
def sale_time_window_check(spark: SparkSession, base: str) -> DataFrame:
    """Sales made before their listing was posted or after their event started."""
    listed = inputs.listing(spark, base).groupBy("listid").agg(F.min("listtime").alias("listtime"))
    starts = loaded(spark, base, "event").groupBy("eventid").agg(F.min("starttime").alias("starttime"))
    rows = inputs.sales(spark, base).select("salesid", "listid", "eventid", "saletime", "file_name", "line_number")
    rows = lookup(rows.join(listed, "listid", "left"), starts, "eventid")
    problems = F.array_compact(F.array(
        F.when(F.col("saletime") < F.col("listtime"), F.lit("before_listing")),
        F.when(F.col("saletime") > F.col("starttime"), F.lit("after_event"))))
    return (rows.select("*", F.explode(problems).alias("problem"))
            .select("salesid", "listid", "eventid", "saletime", "listtime", "starttime", "problem",
                    "file_name", "line_number"))


@uses_tables("event", "listing", "sales", "date")
def dateid_consistency_check(spark: SparkSession, base: str) -> DataFrame:
    """Events, listings and sales whose dateid does not name the day of their time."""
    days = inputs.calendar(spark, base).select("caldate", F.col("dateid").alias("expected_dateid"))
    frames = []
    for table, time_col in (("event", "starttime"), ("listing", "listtime"), ("sales", "saletime")):
        rows = (loaded(spark, base, table).where(F.col(time_col).isNotNull())
                .select("file_name", "line_number", "dateid", F.col(time_col).alias("time_value"),
                        F.to_date(time_col).alias("caldate")))
        checked = lookup(rows, days, "caldate").where(
            F.col("expected_dateid").isNull() | (F.col("dateid") != F.col("expected_dateid")))
        frames.append(checked.select(F.lit(table).alias("table_name"), "file_name", "line_number",
                                     "dateid", "time_value", "expected_dateid"))
    return union_all(frames)


@uses_tables("sales", "listing")
def seller_mismatch_check(spark: SparkSession, base: str) -> DataFrame:
    """Sales whose seller is none of the sellers of the listing's rows."""
    listings = inputs.listing(spark, base)
    first_seller = listings.groupBy("listid").agg(F.min("sellerid").alias("listing_sellerid"))
    pairs = listings.select("listid", "sellerid").distinct()
    return (inputs.sales(spark, base).join(first_seller, "listid")
            .join(pairs, ["listid", "sellerid"], "left_anti")
            .select("salesid", "listid", "sellerid", "listing_sellerid", "file_name", "line_number"))


@uses_tables("sales", "event", "venue")
def venue_capacity_check(spark: SparkSession, base: str) -> DataFrame:
    """Events whose tickets sold exceed their venue's seats."""
    sold = inputs.sales(spark, base).groupBy("eventid").agg(F.sum("qtysold").cast("bigint").alias("tickets_sold"))
    events = inputs.latest_events(spark, base).select("eventid", "venueid")
    venues = inputs.latest_venues(spark, base).select("venueid", "venueseats")
    rows = lookup(lookup(sold, events, "eventid", "inner"),
                  venues, "venueid", "inner")
    return (rows.where(F.col("venueseats").isNotNull() & (F.col("venueseats") != 0)
                       & (F.col("tickets_sold") > F.col("venueseats")))
            .select("eventid", "venueid", "venueseats", "tickets_sold"))


def event_schedule_conflicts(spark: SparkSession, base: str) -> DataFrame:
    """Venues booked for two or more events at the same start time."""
    events = inputs.latest_events(spark, base).where(F.col("starttime").isNotNull())
    return (events.groupBy("venueid", "starttime")
            .agg(F.count(F.lit(1)).alias("events"), F.min("eventid").alias("first_eventid"),
                 F.max("eventid").alias("last_eventid"))
            .where(F.col("events") >= 2))


def trusted_sales(spark: SparkSession, base: str, database: str | None = None) -> DataFrame:
    """Split the sales into ``sales_trusted`` and ``sales_quarantine`` by the rules they break.

    All tables are loaded once into ``database``, and every check reads them from there.
    Returns the names of the broken rules of each sale, in alphabetical order.
    """
    database = load_all_or_raise(spark, base, database)
    with reading_database(database):
        sales = sales_dedup(spark, base, database)
        found = [(sale_time_window_check(spark, base), F.col("problem")),
                 (orphan_sales_rows(spark, base), F.lit("no_listing")),
                 (sales.where(F.col("qtysold") < 1), F.lit("no_tickets")),
                 (commission_rule_check(spark, base), F.lit("wrong_commission")),
                 (dateid_consistency_check(spark, base).where(F.col("table_name") == "sales"), F.lit("wrong_dateid")),
                 (seller_mismatch_check(spark, base), F.lit("wrong_seller"))]
    broken = union_all([rows.select("file_name", "line_number", rule.alias("rule")) for rows, rule in found])
    problems = broken.groupBy("file_name", "line_number").agg(F.sort_array(F.collect_set("rule")).alias("problems"))
    checked = stored(sales.join(problems, ["file_name", "line_number"], "left").withColumn(
        "problems", F.coalesce("problems", F.array().cast("array<string>"))))
    good = F.size("problems") == 0
    checked.where(good).drop("problems").write.saveAsTable(f"`{database}`.sales_trusted")
    checked.where(~good).write.saveAsTable(f"`{database}`.sales_quarantine")
    return checked.select("salesid", "file_name", "line_number", "problems")


# The same checks stated as SQL over the loaded tables (see the note in
# landfall.plans.sales), as an independent statement of their results.
ORPHAN_SALES_ROWS_SQL = """
SELECT salesid, listid, sellerid, eventid, file_name, line_number FROM sales
WHERE listid NOT IN (SELECT listid FROM listing WHERE listid IS NOT NULL)"""

COMMISSION_RULE_SQL = """
SELECT salesid, pricepaid, commission, expected_commission, file_name, line_number
FROM (SELECT *, CAST(round(pricepaid * CAST(0.15 AS DECIMAL(3,2)), 2) AS DECIMAL(10,2)) AS expected_commission
      FROM sales WHERE pricepaid IS NOT NULL AND commission IS NOT NULL) s
WHERE commission <> expected_commission"""

LISTING_TOTAL_SQL = """
SELECT listid, numtickets, priceperticket, totalprice, expected_total, file_name, line_number
FROM (SELECT *, CAST(numtickets * priceperticket AS DECIMAL(14,2)) AS expected_total FROM listing
      WHERE numtickets IS NOT NULL AND priceperticket IS NOT NULL AND totalprice IS NOT NULL) l
WHERE totalprice <> expected_total"""

OVERSOLD_LISTINGS_SQL = """
WITH l AS (SELECT listid, sellerid, numtickets,
                  row_number() OVER (PARTITION BY listid ORDER BY numtickets DESC, sellerid) AS rn
           FROM listing),
     s AS (SELECT listid, sum(qtysold) AS tickets_sold, count(*) AS sales_rows FROM sales GROUP BY listid)
SELECT l.listid, l.sellerid, CAST(l.numtickets AS INT) AS tickets_listed, s.tickets_sold, s.sales_rows
FROM l JOIN s ON l.listid = s.listid
WHERE l.rn = 1 AND s.tickets_sold > l.numtickets"""

SELLER_MISMATCH_SQL = """
SELECT s.salesid, s.listid, s.sellerid, m.listing_sellerid, s.file_name, s.line_number
FROM sales s
JOIN (SELECT listid, min(sellerid) AS listing_sellerid FROM listing GROUP BY listid) m ON s.listid = m.listid
WHERE NOT EXISTS (SELECT 1 FROM listing l WHERE l.listid = s.listid AND l.sellerid = s.sellerid)"""

LOADED_TABLE_SQL = {
    "orphan_sales_rows": ORPHAN_SALES_ROWS_SQL,
    "commission_rule_check": COMMISSION_RULE_SQL,
    "listing_total_check": LISTING_TOTAL_SQL,
    "oversold_listings": OVERSOLD_LISTINGS_SQL,
    "seller_mismatch_check": SELLER_MISMATCH_SQL,
}

VENUE_CAPACITY_SQL = """
WITH e AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY eventid
             ORDER BY landed_at DESC, file_name DESC, line_number DESC) AS rn FROM event) x WHERE rn = 1),
     v AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY venueid
             ORDER BY landed_at DESC, file_name DESC, line_number DESC) AS rn FROM venue) x WHERE rn = 1),
     s AS (SELECT eventid, sum(qtysold) AS tickets_sold FROM sales GROUP BY eventid)
SELECT s.eventid, e.venueid, v.venueseats, s.tickets_sold
FROM s JOIN e ON s.eventid = e.eventid JOIN v ON e.venueid = v.venueid
WHERE v.venueseats IS NOT NULL AND v.venueseats <> 0 AND s.tickets_sold > v.venueseats"""

EVENT_SCHEDULE_CONFLICTS_SQL = """
SELECT venueid, starttime, count(*) AS events, min(eventid) AS first_eventid, max(eventid) AS last_eventid
FROM (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY eventid
        ORDER BY landed_at DESC, file_name DESC, line_number DESC) AS rn FROM event) x WHERE rn = 1) e
WHERE starttime IS NOT NULL
GROUP BY venueid, starttime HAVING count(*) >= 2"""

SALE_TIME_WINDOW_SQL = """
WITH l AS (SELECT listid, min(listtime) AS listtime FROM listing GROUP BY listid),
     e AS (SELECT eventid, min(starttime) AS starttime FROM event GROUP BY eventid),
     r AS (SELECT s.salesid, s.listid, s.eventid, s.saletime, l.listtime, e.starttime, s.file_name, s.line_number
           FROM sales s LEFT JOIN l ON s.listid = l.listid LEFT JOIN e ON s.eventid = e.eventid)
SELECT salesid, listid, eventid, saletime, listtime, starttime, 'before_listing' AS problem, file_name, line_number
FROM r WHERE saletime < listtime
UNION ALL
SELECT salesid, listid, eventid, saletime, listtime, starttime, 'after_event' AS problem, file_name, line_number
FROM r WHERE saletime > starttime"""

DATEID_CONSISTENCY_SQL = "\nUNION ALL\n".join(f"""
SELECT '{table}' AS table_name, t.file_name, t.line_number, t.dateid, t.{col} AS time_value,
       d.dateid AS expected_dateid
FROM {table} t
LEFT JOIN (SELECT caldate, min(dateid) AS dateid FROM "date" GROUP BY caldate) d
  ON CAST(t.{col} AS DATE) = d.caldate
WHERE t.{col} IS NOT NULL AND (d.dateid IS NULL OR t.dateid <> d.dateid)"""
    for table, col in (("event", "starttime"), ("listing", "listtime"), ("sales", "saletime")))

ORPHAN_KEY_SQL = "\nUNION ALL\n".join(f"""
SELECT '{child}' AS child_table, '{ccol}' AS child_column, '{parent}' AS parent_table,
       '{pcol}' AS parent_column, count(*) AS child_rows,
       count(*) FILTER (WHERE p.v IS NULL) AS orphan_rows,
       count(DISTINCT CASE WHEN p.v IS NULL THEN c.{ccol} END) AS orphan_values
FROM {'"date"' if child == 'date' else child} c
LEFT JOIN (SELECT DISTINCT {pcol} AS v FROM {'"date"' if parent == 'date' else parent}) p ON c.{ccol} = p.v
WHERE c.{ccol} IS NOT NULL""" for child, ccol, parent, pcol in FOREIGN_KEYS)

LOADED_TABLE_SQL.update({
    "venue_capacity_check": VENUE_CAPACITY_SQL,
    "event_schedule_conflicts": EVENT_SCHEDULE_CONFLICTS_SQL,
    "sale_time_window_check": SALE_TIME_WINDOW_SQL,
    "dateid_consistency_check": DATEID_CONSISTENCY_SQL,
    "orphan_key_report": ORPHAN_KEY_SQL,
})


def conflicting_records(spark: SparkSession, base: str) -> DataFrame:
    """Ids that name different records of a loaded ticket table, and the columns in which these differ.

    The id is the table's first column. Equal records count once, so a file loaded twice
    changes nothing. Whether a column differs follows from its least and greatest value
    and its nulls, which Spark combines before it shuffles, however many records an id has.
    """
    tables = loaded_many(spark, base, TABLE_ORDER, with_landed_at=False)
    frames = []
    for table in TABLE_ORDER:
        spec = tb.spec(table)
        id_, *others = spec.column_names
        differs = [(F.min(c) != F.max(c)) | ((F.count(c) > 0) & (F.count(c) < F.count(F.lit(1)))) for c in others]
        names = F.array_compact(F.array(*[F.when(d, F.lit(c)) for c, d in zip(others, differs, strict=True)]))
        records = tables[table].select(*spec.column_names).distinct().groupBy(F.col(id_).cast("bigint").alias("record_id"))
        frames.append(with_table_name(records.agg(F.count(F.lit(1)).alias("records"), names.alias("differing_columns"))
                                      .where("records > 1"), table))
    return union_all(frames)
