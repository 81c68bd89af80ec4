"""Approximate and learned reports over a feed folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.operators import approx, bundles, forecasts, ingredients, models, quotes, returning
from ordermill.plans.inputs import DeliveryInputs
from ordermill.sources import TableStore
from ordermill.sources.store import folder_key


def approx_daily_customers(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_daily_customers(DeliveryInputs(spark, folder).items)


def approx_duration_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_duration_quantiles(DeliveryInputs(spark, folder).deliveries)


def approx_heavy_customers(spark: SparkSession, folder: str) -> DataFrame:
    return approx.heavy_customers(DeliveryInputs(spark, folder).items)


def model_name(folder: str, name: str) -> str:
    """Where the store keeps a model; each feed folder has models of its own."""
    return f"models/{name}-{folder_key(folder)}"


def _record_metrics(store: TableStore, metrics: DataFrame, name: str) -> DataFrame:
    return store.replace(metrics.withColumn("model", F.lit(name)), f"model_metrics/{name}")


def predict_delivery_duration(spark: SparkSession, folder: str) -> DataFrame:
    """Fit the delivery-time model, save it and its held-out error, and return predictions."""
    d = DeliveryInputs(spark, folder)
    store = TableStore.for_session(spark)
    examples = store.replace(models.duration_examples(d.items, d.deliveries), "features/delivery_duration")
    predictions, model, metrics = models.fit_duration_model(examples)
    store.save_model(model, model_name(folder, "delivery_duration"))
    _record_metrics(store, metrics, "delivery_duration")
    return store.replace(predictions, "predictions/delivery_duration")


def predict_low_rating(spark: SparkSession, folder: str) -> DataFrame:
    """Fit the low-rating model, save it and its held-out quality, and score every delivered order."""
    d = DeliveryInputs(spark, folder)
    store = TableStore.for_session(spark)
    examples = store.replace(models.rating_examples(d.items, d.deliveries, d.ratings), "features/low_rating")
    scores, model, metrics = models.fit_low_rating_model(examples)
    store.save_model(model, model_name(folder, "low_rating"))
    _record_metrics(store, metrics, "low_rating")
    return store.replace(scores, "predictions/low_rating")


def unrated_order_risk(spark: SparkSession, folder: str) -> DataFrame:
    """Risk of a low rating for delivered orders that nobody has rated, so that support can follow up.

    Held-out rated orders are listed too, to judge the risks by.
    """
    return models.unrated_risk(predict_low_rating(spark, folder))


def customer_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Segment delivery customers with k-means and save the model and the segment table."""
    d = DeliveryInputs(spark, folder)
    store = TableStore.for_session(spark)
    features = store.replace(models.customer_features(d.items, d.deliveries), "features/customers")
    segments, model = models.segment_customers(features)
    store.save_model(model, model_name(folder, "customer_segments"))
    return store.replace(segments, "customer_segments")


def quote_delivery_times(spark: SparkSession, folder: str) -> DataFrame:
    """Quote every order's delivery minutes from what was known when it was placed.

    Saves the model and its held-out error, and scores all orders with the model as loaded from storage.
    Needs at least one order with known minutes that isn't held out.
    """
    d, store = DeliveryInputs(spark, folder), TableStore.for_session(spark)
    orders = store.replace(quotes.placed_orders(d.items), "features/placed_orders")
    examples = store.replace(quotes.delivery_minutes(orders, d.deliveries), "features/delivery_minutes")
    model = store.save_model(quotes.fit_quotes(examples), model_name(folder, "delivery_quotes"))
    quoted = store.replace(model.transform(orders).select("order_id", "quoted_minutes"), "predictions/delivery_quotes")
    _record_metrics(store, quotes.quote_errors(quoted, examples), "delivery_quotes")
    return quoted


def topping_demand_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Expected topping quantities for the next four weeks, and a back-test for the last four with its error."""
    d, store = DeliveryInputs(spark, folder), TableStore.for_session(spark)
    demand = ingredients.daily_topping_demand(d.items, d.deliveries, d.recipe, d.pizza_toppings)
    history = store.replace(forecasts.demand_history(demand, d.items, d.pizza_toppings), "topping_demand_history")
    forecast = store.replace(forecasts.demand_forecast(history), "topping_demand_forecast")
    _record_metrics(store, forecasts.forecast_errors(forecast, history), "topping_demand")
    return forecast.drop("quantity")


def product_bundles(spark: SparkSession, folder: str) -> DataFrame:
    """Sets of products that at least one order in a hundred contains, and how that compares with chance."""
    d = DeliveryInputs(spark, folder)
    orders = TableStore.for_session(spark).replace(bundles.baskets(d.customer_orders, d.pizza_names), "baskets")
    return bundles.product_bundles(orders, d.pizza_names)


def predict_returning_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Chance of each delivery customer to order again within 30 days: from tomorrow, and as of 30 days earlier.

    The earlier day is a back-test by a model that learned from still earlier days only; its quality is recorded.
    The model of the later day is saved. Where there is no earlier day to learn from, chances are even.
    """
    d, store = DeliveryInputs(spark, folder), TableStore.for_session(spark)
    rows = store.replace(returning.snapshots(returning.order_days(d.items)), "features/returning_customers")
    scored = []
    for snapshot, name in ((1, "returning_customers_back_test"), (0, "returning_customers")):
        examples, model = rows.where(rows["snapshot"] > snapshot), None
        if not examples.isEmpty():
            model = store.save_model(returning.fit_returning(examples), model_name(folder, name))
        scored.append(returning.return_chances(model, rows.where(rows["snapshot"] == snapshot)))
    result = store.replace(scored[0].union(scored[1]), "predictions/returning_customers")
    quality = returning.ranking_quality(result.where("snapshot = 1"))
    _record_metrics(store, spark.createDataFrame([(quality,)], "pairs_ranked_right DOUBLE"), "returning_customers")
    return result.select("as_of", "customer_id", "return_probability")
