"""Models over feeds with very many couriers."""

from pyspark.sql import functions as F

from ordermill.operators import models
from ordermill.sources import TableStore

COURIERS = 30_001


def test_duration_model_learns_from_very_many_couriers(spark, fresh_store):
    """Made-up examples: half of the couriers take 20 minutes and the others 40."""
    examples = TableStore.for_session(spark).replace(spark.range(4 * COURIERS).select(
        F.col("id").alias("order_id"), (F.col("id") % COURIERS).alias("runner_id"),
        (F.col("id") % 7).cast("double").alias("distance"), F.lit(1).alias("items"), (F.col("id") % 24).cast("int").alias("hour"),
        (F.col("id") % 7 + 1).cast("int").alias("weekday"),
        F.when(F.col("id") % COURIERS < COURIERS // 2, 20.0).otherwise(40.0).alias("label")), "examples")
    predictions, model, metrics = models.fit_duration_model(examples)
    assert predictions.count() == 4 * COURIERS
    quality = metrics.first()
    assert quality["model_mae"] <= 0.2 * quality["mean_baseline_mae"]
    saved = TableStore.for_session(spark).save_model(model, "models/many_couriers")
    unseen = examples.drop("label").limit(5).withColumn("runner_id", F.lit(10**9).cast("long"))
    assert saved.transform(unseen).where("abs(courier_mean - 30) < 1").count() == 5


def test_low_rating_model_scores_orders_of_very_many_couriers(spark, fresh_store):
    """Made-up examples: half of the couriers get low ratings only; a third of the orders isn't rated."""
    low = (F.col("id") % COURIERS < COURIERS // 2).cast("double")
    rated = F.col("id") % 3 > 0
    zero = [F.lit(0.0).alias(c) for c in ("wait_minutes", "duration", "distance", "speed")]
    examples = TableStore.for_session(spark).replace(spark.range(8 * COURIERS).select(
        F.col("id").alias("order_id"), (F.col("id") % COURIERS).alias("runner_id"), F.when(rated, 5 - 4 * low.cast("int")).alias("rating"),
        F.lit(1).alias("items"), F.lit(12).alias("hour"), F.lit(3).alias("weekday"), *zero, F.when(rated, low).alias("label")), "examples")
    scores, _, metrics = models.fit_low_rating_model(examples)
    assert metrics.first()["model_error"] < 0.05
    assert scores.count() == 8 * COURIERS
    risks = models.unrated_risk(scores)
    assert risks.where("NOT rated").count() == examples.where("rating IS NULL").count()
    assert risks.where(F.col("low_risk").isNull()).count() == 0
