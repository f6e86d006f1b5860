"""Predict whether a new listing will sell any ticket.

One example per listing (its latest row).  The label is whether any valid sale
record refers to it, also one in a file refused for other records: a refused file
doesn't mean that nothing was sold.  Listings are split by time into three periods.
The first only supplies what is known of sellers and events when later listings
appear: their listings, prices, and sales made by its end.  The second trains the
model and the third tests it, so nothing is learned from an example's own outcome or
from the future.  The model is a logistic regression from Spark ML, trained on the
cluster.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.operators.dims import lookup
from landfall.plans import inputs
from landfall.session import new_work_dir, shared_dir
from landfall.sources.landed import load_landed, uses_tables

NUMERIC = ["log_price", "rel_price", "numtickets", "log_total", "venueseats", "has_venue",
           "event_listings", "event_sell_rate", "seller_listings", "seller_sell_rate"]
#: Listings of average success that a seller's or an event's own are weighed against.
PRIOR_LISTINGS = 5.0


def listing_examples(spark: SparkSession, base: str) -> DataFrame:
    """One row per listing: its own and its event's attributes, the first sale and the sold label."""
    listings = inputs.latest_listings(spark, base).where(F.col("listtime").isNotNull())
    sold = load_landed(spark, base, "sales").accepted.groupBy("listid").agg(
        F.lit(1.0).alias("label"), F.min("saletime").alias("first_sale"))
    events = inputs.latest_events(spark, base).select("eventid", "venueid")
    venues = inputs.latest_venues(spark, base).select("venueid", "venueseats")
    cats = inputs.event_categories(spark, base).select("eventid", "catgroup")
    rows = lookup(listings.join(sold, "listid", "left"), lookup(lookup(events, venues, "venueid"), cats, "eventid"), "eventid")
    price, seats = F.col("priceperticket").cast("double"), F.col("venueseats").cast("double")
    return rows.select(
        "listid", "sellerid", "eventid", "listtime", "first_sale", price.alias("price"),
        F.coalesce("label", F.lit(0.0)).alias("label"),
        F.log1p(F.coalesce(price, F.lit(0.0))).alias("log_price"),
        F.coalesce(F.col("numtickets").cast("double"), F.lit(0.0)).alias("numtickets"),
        F.log1p(F.coalesce(F.col("totalprice").cast("double"), F.lit(0.0))).alias("log_total"),
        F.coalesce(seats, F.lit(0.0)).alias("venueseats"), seats.isNotNull().cast("double").alias("has_venue"),
        F.coalesce("catgroup", F.lit("unknown")).alias("catgroup"))


def with_history(examples: DataFrame, past: DataFrame, end: datetime) -> DataFrame:
    """Examples with what ``past`` examples tell of their seller and event by ``end``."""
    sold = F.coalesce((F.col("first_sale") <= F.lit(end)).cast("double"), F.lit(0.0))
    prior = past.agg(F.avg(sold)).first()[0] or 0.0
    for key, name in (("sellerid", "seller"), ("eventid", "event")):
        known = past.groupBy(key).agg(
            F.count("*").cast("double").alias(f"{name}_listings"), F.avg("price").alias(f"{name}_price"),
            ((F.sum(sold) + PRIOR_LISTINGS * prior) / (F.count("*") + PRIOR_LISTINGS)).alias(f"{name}_sell_rate"))
        examples = examples.join(known, key, "left").fillna({f"{name}_listings": 0.0, f"{name}_sell_rate": prior})
    return examples.withColumn("rel_price", F.coalesce(F.try_divide("price", "event_price"), F.lit(1.0)))


@uses_tables("listing", "event", "venue", "category")
def listing_sale_model(spark: SparkSession, base: str, model_path: str | None = None,
                       history_share: float = 0.4, train_share: float = 0.8) -> DataFrame:
    """Train, evaluate on the latest listings, save the model; one row of metrics."""
    return fit_sale_model(listing_examples(spark, base), model_path, history_share, train_share)


def fit_sale_model(examples: DataFrame, model_path: str | None = None, history_share: float = 0.4,
                   train_share: float = 0.8) -> DataFrame:
    """The model of ``listing_examples``: listings up to ``history_share`` of all by time are history, those up to
    ``train_share`` train it and the rest test it.

    Examples are checkpointed to the shared folder first: the optimiser passes over them many times.
    """
    spark = examples.sparkSession
    shared_dir(spark)
    examples = examples.withColumn("micros", F.unix_micros(F.col("listtime").cast("timestamp"))).checkpoint()
    ends = examples.select(F.percentile_approx("micros", [history_share, train_share], 10_000)).first()[0]
    past = examples.where(F.col("micros") <= ends[0])
    end = past.agg(F.max("listtime")).first()[0]
    known = with_history(examples.where(F.col("micros") > ends[0]), past, end).checkpoint()
    train, test = known.where(F.col("micros") <= ends[1]), known.where(F.col("micros") > ends[1])
    prior = train.agg(F.avg("label")).first()[0] or 0.0
    pipeline = Pipeline(stages=[
        StringIndexer(inputCol="catgroup", outputCol="cat_index", handleInvalid="keep"),
        OneHotEncoder(inputCols=["cat_index"], outputCols=["cat_vec"], handleInvalid="keep"),
        VectorAssembler(inputCols=NUMERIC + ["cat_vec"], outputCol="features", handleInvalid="keep"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01),
    ])
    model = pipeline.fit(train)
    model_path = model_path or new_work_dir(spark, "listing-model")
    model.write().save(model_path)
    scored = model.transform(test)
    auc = BinaryClassificationEvaluator(labelCol="label", metricName="areaUnderROC").evaluate(scored)
    summary = scored.agg(F.count(F.lit(1)).alias("test_rows"), F.avg("label").alias("test_positive_rate"),
                         F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("accuracy")).first()
    rows = [(train.count(), summary.test_rows, float(prior), summary.test_positive_rate, float(auc),
             summary.accuracy, model_path)]
    return spark.createDataFrame(
        rows, "train_rows bigint, test_rows bigint, train_positive_rate double, test_positive_rate double, "
              "auc double, accuracy double, model_path string")
