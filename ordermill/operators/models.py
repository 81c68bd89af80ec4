"""Learned reports with Spark ML: delivery time, low ratings and customer segments.

Features are built with DataFrame expressions and per-order aggregates;
fitting runs on Spark ML's distributed estimators. Held-out orders
(``order_id % 10 == 0`` by default) are never used for fitting or for
feature statistics.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import OneHotEncoder, StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.functions import minutes_between
from ordermill.operators.facts import by_order, is_delivered, order_sizes
from ordermill.operators.group_means import GroupMeans
from ordermill.operators.joins import with_scalars

HOLDOUT_MODULUS = 10
MIN_MINUTES = 1.0
PRIOR_WEIGHT = 20.0  # pseudo-count pulling a courier's mean toward the global one


def held_out(modulus: int = HOLDOUT_MODULUS) -> F.Column:
    return F.pmod(F.col("order_id"), F.lit(modulus)) == 0


def _order_context(items: DataFrame) -> DataFrame:
    """Per order: item count, hour of day and weekday (1-7) of its first order time."""
    return (order_sizes(items)
            .select("order_id", F.col("rows").alias("items"),
                    F.hour("first_order_time").alias("hour"),
                    F.dayofweek("first_order_time").alias("weekday"),
                    "first_order_time"))


def duration_examples(items: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Distinct delivered courier rows of known orders with a distance and a positive duration."""
    rows = by_order(deliveries.where(is_delivered() & F.col("distance").isNotNull() & (F.col("duration") > 0)))
    rows = rows.distinct()
    return (rows.join(_order_context(items), "order_id")
            .select("order_id", "runner_id", F.col("distance").cast("double").alias("distance"),
                    "items", "hour", "weekday", F.col("duration").cast("double").alias("label")))


def fit_persisted(pipeline: Pipeline, train: DataFrame):
    """Fit with the training rows persisted: iterative estimators pass over them many times."""
    train = train.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return pipeline.fit(train)
    finally:
        train.unpersist()


def _mae(df: DataFrame, prediction: F.Column) -> F.Column:
    return F.avg(F.abs(prediction - F.col("label")))


def fit_duration_model(examples: DataFrame):
    """Fit the duration model on non-held-out examples.

    Returns (predictions for every example, fitted pipeline, metrics DataFrame
    with held-out MAE of the model and of the training mean). The pipeline
    holds all it needs to score new rows of ``duration_examples``.
    """
    train = examples.where(~held_out())
    overall = train.agg(F.avg("label").alias("train_mean"))
    pipeline = Pipeline(stages=[
        GroupMeans("runner_id", "courier_mean", PRIOR_WEIGHT),
        OneHotEncoder(inputCols=["hour", "weekday"], outputCols=["hour_vec", "weekday_vec"],
                      handleInvalid="keep"),
        VectorAssembler(inputCols=["distance", "items", "courier_mean", "hour_vec", "weekday_vec"],
                        outputCol="features"),
        LinearRegression(featuresCol="features", labelCol="label", regParam=0.01, elasticNetParam=0.0),
    ])
    model = fit_persisted(pipeline, train)
    scored = model.transform(examples).transform(with_scalars, overall).withColumn(
        "predicted_minutes", F.greatest(F.col("prediction"), F.lit(MIN_MINUTES)))
    held = scored.where(held_out())
    metrics = held.agg(_mae(held, F.col("predicted_minutes")).alias("model_mae"),
                       _mae(held, F.col("train_mean")).alias("mean_baseline_mae"),
                       F.count(F.lit(1)).alias("held_out_rows"))
    predictions = scored.select("order_id", "runner_id", "predicted_minutes")
    return predictions, model, metrics


def rating_examples(items: DataFrame, deliveries: DataFrame, ratings: DataFrame) -> DataFrame:
    """Delivered orders with features; label 1 for a lowest rating of 1 or 2, missing without a valid rating."""
    valid = (ratings.where(F.col("rating").between(1, 5)).groupBy("order_id")
             .agg(F.min("rating").alias("rating")))
    rows = by_order(deliveries.where(is_delivered())).distinct()
    speed = F.when(F.col("duration") > 0, F.col("distance") * 60 / F.col("duration"))
    return (rows.join(_order_context(items), "order_id").join(valid, "order_id", "left")
            .select("order_id", "runner_id", "rating", "items",
                    F.coalesce("hour", F.lit(0)).alias("hour"), F.coalesce("weekday", F.lit(0)).alias("weekday"),
                    F.coalesce(minutes_between("first_order_time", "pickup_time").cast("double"), F.lit(0.0)).alias("wait_minutes"),
                    F.coalesce(F.col("duration").cast("double"), F.lit(0.0)).alias("duration"),
                    F.coalesce(F.col("distance").cast("double"), F.lit(0.0)).alias("distance"),
                    F.coalesce(speed.cast("double"), F.lit(0.0)).alias("speed"),
                    (F.col("rating") <= 2).cast("double").alias("label")))


def fit_low_rating_model(examples: DataFrame):
    """Logistic model of a low (1-2) rating, learned from rated orders; returns (scores, model, metrics).

    Every order is scored, rated or not. The model holds all it needs to
    score new rows of ``rating_examples``.
    """
    train = examples.where(~held_out() & F.col("label").isNotNull())
    overall = train.agg(F.avg("label").alias("train_rate"))
    pipeline = Pipeline(stages=[
        GroupMeans("runner_id", "courier_low_rate", PRIOR_WEIGHT),
        OneHotEncoder(inputCols=["hour", "weekday"], outputCols=["hour_vec", "weekday_vec"],
                      handleInvalid="keep"),
        VectorAssembler(inputCols=["wait_minutes", "duration", "distance", "speed", "items",
                                   "courier_low_rate", "hour_vec", "weekday_vec"], outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", regParam=0.01, maxIter=50),
    ])
    model = fit_persisted(pipeline, train)
    scored = (model.transform(examples).transform(with_scalars, overall)
              .withColumn("p_low", vector_to_array("probability")[1]))
    # Flag the riskiest orders: those at or above the training base rate of low ratings.
    flagged = scored.withColumn("likely_low", F.col("p_low") >= F.col("train_rate"))
    held = flagged.where(held_out() & F.col("label").isNotNull())
    hits = F.col("likely_low") & (F.col("label") == 1)
    metrics = held.agg(
        F.count(F.lit(1)).alias("held_out_rows"),
        F.avg("label").alias("low_rate"),
        F.avg(F.pow(F.col("p_low") - F.col("label"), 2)).alias("model_error"),
        F.avg(F.pow(F.col("train_rate") - F.col("label"), 2)).alias("constant_error"),
        F.try_divide(F.count_if(hits), F.count_if("likely_low")).alias("precision"),
        F.try_divide(F.count_if(hits), F.count_if(F.col("label") == 1)).alias("recall"))
    scores = flagged.select("order_id", "runner_id", "rating", F.round("p_low", 6).alias("p_low"), "likely_low")
    return scores, model, metrics


def unrated_risk(scores: DataFrame) -> DataFrame:
    """Risk of a low rating per order, for orders without a valid rating and for held-out ones.

    An order that several couriers served has the highest of its risks.
    """
    return (scores.where(F.col("rating").isNull() | held_out()).groupBy("order_id")
            .agg(F.max("rating").isNotNull().alias("rated"), F.max("p_low").alias("low_risk")))


SEGMENT_FEATURES = ["orders", "recency_days", "avg_items", "modified_share"]


def customer_features(items: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Per customer: orders, items, days since last order, items per order, share of
    modified items and share of delivered orders. Built from per-order rows, so a
    hot customer costs one row per order, not per item."""
    changed = F.col("exclusions").isNotNull() | F.col("extras").isNotNull()
    per_order = items.groupBy("customer_id", "order_id").agg(
        F.count(F.lit(1)).alias("items"), F.count_if(changed).alias("modified"),
        F.max("order_time").alias("last_time"))
    delivered = deliveries.where(is_delivered()).select("order_id").distinct().withColumn("_d", F.lit(1))
    latest = items.agg(F.max("order_time").alias("_end"))
    per_customer = (per_order.join(delivered, "order_id", "left").groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("items").alias("items"),
        F.sum("modified").alias("modified"), F.max("last_time").alias("last_time"),
        F.count("_d").alias("delivered_orders")))
    return (per_customer.transform(with_scalars, latest).select(
        "customer_id", "orders", "items",
        F.datediff(F.to_date("_end"), F.to_date("last_time")).alias("recency_days"),
        (F.col("items") / F.col("orders")).alias("avg_items"),
        (F.col("modified") / F.col("items")).alias("modified_share"),
        (F.col("delivered_orders") / F.col("orders")).alias("delivered_share")))


def segment_customers(features: DataFrame, k: int = 5, seed: int = 7):
    """K-means segments on standardised log-frequency, recency, size and modification share."""
    prepared = features.select("*", F.log1p("orders").alias("log_orders"),
                               F.log1p("recency_days").alias("log_recency"))
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=["log_orders", "log_recency", "avg_items", "modified_share"],
                        outputCol="raw", handleInvalid="skip"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        KMeans(featuresCol="features", predictionCol="segment", k=k, seed=seed, maxIter=40),
    ])
    model = fit_persisted(pipeline, prepared)
    segments = model.transform(prepared).select(
        "customer_id", "segment", "orders", "items", "recency_days",
        F.round("avg_items", 4).alias("avg_items"), F.round("modified_share", 4).alias("modified_share"),
        F.round("delivered_share", 4).alias("delivered_share"))
    return segments, model
