"""Delivery-time quotes: minutes until an order reaches the customer, from what is known when it is placed."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import Bucketizer, OneHotEncoder, SQLTransformer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.operators.cleaning import one_row_per_order
from ordermill.operators.facts import is_delivered
from ordermill.operators.joins import with_scalars
from ordermill.operators.models import fit_persisted, held_out

#: Item counts from which on an order counts as larger; the time grows less and less with each item.
SIZES = [2, 3, 4, 5, 6, 8, 10, 13, 17]
MAX_WAIT_HOURS = 24


def placed_orders(items: DataFrame) -> DataFrame:
    """One row per order with what the order itself tells: its time, items, different products and changed items."""
    changed = F.col("exclusions").isNotNull() | F.col("extras").isNotNull()
    return items.groupBy("order_id").agg(
        F.min("order_time").alias("order_time"), F.count(F.lit(1)).alias("items"),
        F.size(F.collect_set("pizza_id")).alias("products"), F.count_if(changed).alias("changed_items"))


def delivery_minutes(orders: DataFrame, deliveries: DataFrame) -> DataFrame:
    """``orders`` with ``label``: minutes from order to delivery, where they are known.

    They are known of delivered orders that were picked up within a day and have a positive duration. Of
    several courier rows of an order, one counts (see ``one_row_per_order``).
    """
    seconds = F.timestamp_diff("SECOND", F.col("order_time"), F.col("pickup_time"))
    return (orders.join(one_row_per_order(deliveries), "order_id")
            .where(is_delivered() & (F.col("duration") > 0) & (F.col("pickup_time") >= F.col("order_time"))
                   & (F.col("pickup_time") <= F.col("order_time") + F.expr(f"interval {MAX_WAIT_HOURS} hours")))
            .select(*orders.columns, (seconds / 60 + F.col("duration")).cast("double").alias("label")))


def fit_quotes(examples: DataFrame) -> PipelineModel:
    """A model that quotes minutes for rows of ``placed_orders``, learned from examples that aren't held out.

    All it needs is in the pipeline, the reading of the order time and the lower limit of a minute included.
    """
    return fit_persisted(Pipeline(stages=[
        SQLTransformer(statement="SELECT *, hour(order_time) AS hour, dayofweek(order_time) AS weekday, "
                                 "CAST(items AS DOUBLE) AS size FROM __THIS__"),
        Bucketizer(splits=[-float("inf"), *SIZES, float("inf")], inputCol="size", outputCol="size_class"),
        OneHotEncoder(inputCols=["hour", "weekday", "size_class"], outputCols=["hour_vec", "weekday_vec", "size_vec"], handleInvalid="keep"),
        VectorAssembler(inputCols=["products", "changed_items", "hour_vec", "weekday_vec", "size_vec"], outputCol="features"),
        LinearRegression(featuresCol="features", labelCol="label", regParam=0.01, elasticNetParam=0.0),
        SQLTransformer(statement="SELECT *, greatest(prediction, 1.0D) AS quoted_minutes FROM __THIS__"),
    ]), examples.where(~held_out()))


def quote_errors(quotes: DataFrame, examples: DataFrame) -> DataFrame:
    """One row: mean absolute error of the quotes of held-out orders, and that of always quoting the trained mean."""
    mean = examples.where(~held_out()).agg(F.avg("label").alias("trained_mean"))
    judged = quotes.join(examples.where(held_out()).select("order_id", "label"), "order_id").transform(with_scalars, mean)
    error = lambda quoted: F.avg(F.abs(F.col(quoted) - F.col("label")))
    return judged.agg(error("quoted_minutes").alias("model_mae"), error("trained_mean").alias("mean_baseline_mae"),
                      F.count(F.lit(1)).alias("held_out_rows"))
