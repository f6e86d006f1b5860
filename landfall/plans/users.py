"""User records: the current record per user, its version history, identity
clusters and preference counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall import tables as tb
from landfall.operators.components import connected_components
from landfall.operators.history import versions
from landfall.operators.latest import ARRIVAL_ORDER, latest_by_key
from landfall.plans.common import fresh_database
from landfall.session import shared_dir
from landfall.sources.landed import loaded

USER_COLUMNS = tb.USERS.column_names
USER_ATTRIBUTES = USER_COLUMNS[1:]


def current_users(spark: SparkSession, base: str) -> DataFrame:
    """One row per userid from its latest row (latest file, then name, then line)."""
    return latest_by_key(loaded(spark, base, "users"), ["userid"], USER_ATTRIBUTES)


def upsert_latest(spark: SparkSession, table: str, incoming: DataFrame, key: str,
                  columns: list[str], order: tuple[str, ...] = ARRIVAL_ORDER) -> None:
    """Merge ``incoming`` rows into ``table`` keyed by ``key``.

    New keys are inserted and a key's row is replaced when an incoming row is
    later by ``order``.  The merged result is staged in a new table and then
    overwrites the target, so rerunning on the same input changes nothing.
    """
    keep = [key, *columns, *order]
    latest = latest_by_key(incoming.select(*keep), [key], [*columns, *order], order)
    if not spark.catalog.tableExists(table):
        latest.write.saveAsTable(table)
        return
    merged = latest_by_key(spark.table(table).select(*keep).unionByName(latest), [key],
                           [*columns, *order], order)
    staging = f"{table}__merge"
    merged.write.mode("overwrite").saveAsTable(staging)
    spark.table(staging).write.mode("overwrite").insertInto(table)
    spark.sql(f"DROP TABLE IF EXISTS {staging}")


def merge_user_changes(spark: SparkSession, base: str, database: str | None = None) -> DataFrame:
    """Upsert initial and change files into a current users table."""
    database = database or fresh_database(spark, "users")
    table = f"`{database}`.users_current"
    incoming = loaded(spark, base, "users")
    upsert_latest(spark, table, incoming, "userid", USER_ATTRIBUTES)
    return spark.table(table).select(*USER_COLUMNS)


def user_history(spark: SparkSession, base: str, database: str | None = None) -> DataFrame:
    """Versioned history of each user's record, kept in a table that later
    runs extend.

    A new version starts where any attribute differs from the previous row in
    arrival order (NULL equals NULL). The table stores version starts only, with
    the place of each in that order. A run takes the rows that arrived after their
    user's last stored start and goes on from there, so it may hold new files alone
    or all of them again. ``valid_to`` and ``is_current`` are derived when reading.
    """
    database = database or fresh_database(spark, "users")
    table = f"`{database}`.user_history"
    place = F.struct(*ARRIVAL_ORDER).alias("place")
    rows = loaded(spark, base, "users").select("userid", *USER_ATTRIBUTES, place)
    if spark.catalog.tableExists(table):
        known = spark.table(table)
        last = known.groupBy("userid").agg(F.max_by(F.struct("version", "place"), "version").alias("last")).select(
            "userid", F.col("last.version").alias("stored"), F.col("last.place").alias("since")).checkpoint()
        newer = rows.join(last, "userid", "left").where(F.col("since").isNull() | (F.col("place") > F.col("since")))
        starts = known.join(last, "userid").where(F.col("version") == F.col("stored"))
        found = versions(newer.select(*rows.columns).unionByName(starts.select(*rows.columns)), "userid",
                         USER_ATTRIBUTES, ["place"], "place")
        # The first version of a known user is the stored one.
        found = found.join(last, "userid", "left").where(F.col("stored").isNull() | (F.col("version") > 1)).withColumn(
            "version", F.when(F.col("stored").isNull(), F.col("version")).otherwise(
                F.col("stored") + F.col("version") - 1).cast("int"))
    else:
        found = versions(rows, "userid", USER_ATTRIBUTES, ["place"], "place")
    found.select("userid", *USER_ATTRIBUTES, "version", F.col("valid_from").alias("place")).write.mode("append").saveAsTable(table)
    return read_user_history(spark, table)


def read_user_history(spark: SparkSession, table: str) -> DataFrame:
    """The history table with each version's end and whether it is current."""
    versions_ = spark.table(table).withColumn("valid_from", F.col(f"place.{ARRIVAL_ORDER[0]}"))
    following = versions_.select("userid", (F.col("version") - 1).alias("version"),
                                 F.col("valid_from").alias("valid_to"))
    return (versions_.join(following, ["userid", "version"], "left")
            .select("userid", *USER_ATTRIBUTES, "version", "valid_from", "valid_to",
                    F.col("valid_to").isNull().alias("is_current")))


def user_preference_counts(spark: SparkSession, base: str) -> DataFrame:
    """Current users who like, dislike or left blank each preference."""
    users = current_users(spark, base)
    aggs = []
    for p in tb.PREFERENCES:
        aggs += [F.count_if(F.col(p)).alias(f"{p}__likes"),
                 F.count_if(~F.col(p)).alias(f"{p}__dislikes"),
                 F.count_if(F.col(p).isNull()).alias(f"{p}__unknown")]
    wide = users.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(p).alias("preference"), F.col(f"{p}__likes").alias("likes"),
                              F.col(f"{p}__dislikes").alias("dislikes"),
                              F.col(f"{p}__unknown").alias("unknown"))
                     for p in tb.PREFERENCES])
    return wide.select(F.inline(rows))


def _identity_edges(users: DataFrame) -> DataFrame:
    """Star edges: each user links to the smallest userid sharing its
    normalised e-mail or phone.  Linear in users; no pairs within a group."""
    email = F.lower(F.trim(F.col("email")))
    phone = F.trim(F.col("phone"))
    keys = users.select("userid", F.concat(F.lit("e:"), email).alias("k")).where(email != "").unionByName(
        users.select("userid", F.concat(F.lit("p:"), phone).alias("k")).where(phone != ""))
    hubs = keys.groupBy("k").agg(F.min("userid").alias("hub"), F.count(F.lit(1)).alias("n"))
    return (keys.join(hubs.where(F.col("n") > 1), "k")
            .where(F.col("userid") != F.col("hub"))
            .select(F.col("userid").alias("src"), F.col("hub").alias("dst")).distinct())


def user_identity_clusters(spark: SparkSession, base: str) -> DataFrame:
    """Users linked transitively through a shared e-mail or phone."""
    users = current_users(spark, base).select("userid", "email", "phone")
    labels = connected_components(_identity_edges(users))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("cluster_size"))
    return (labels.join(sizes, "label").where(F.col("cluster_size") >= 2)
            .select(F.col("vertex").cast("int").alias("userid"), F.col("label").cast("int").alias("cluster_id"),
                    "cluster_size"))


# Preference counts over current users, stated as SQL over the loaded users
# table (latest row per userid by landed_at, file_name, line_number).
USER_PREFERENCE_COUNTS_SQL = "\nUNION ALL\n".join(f"""
SELECT '{p}' AS preference, count(*) FILTER (WHERE {p}) AS likes, count(*) FILTER (WHERE NOT {p}) AS dislikes,
       count(*) FILTER (WHERE {p} IS NULL) AS unknown
FROM (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY userid
        ORDER BY landed_at DESC, file_name DESC, line_number DESC) AS rn FROM users) x WHERE rn = 1) u"""
    for p in tb.PREFERENCES)

LOADED_TABLE_SQL = {"user_preference_counts": USER_PREFERENCE_COUNTS_SQL}
