"""Error bounds of the sketch reports and quality of the learned ones."""

import pytest
from pyspark.sql import functions as F

from ordermill.operators import approx, cleaning
from ordermill.plans import analytics
from ordermill.sources import Feeds, TableStore
from tests.compare import rows_differ


@pytest.fixture(scope="module")
def feeds(spark, data_root):
    return Feeds(spark, f"{data_root}/sf0.01")


def test_daily_customers_within_bounds(spark, feeds):
    items = feeds.customer_orders
    exact = {r[0]: r[1] for r in items.groupBy(F.to_date("order_time")).agg(F.count_distinct("customer_id")).collect()}
    got = {r[0]: r[1] for r in approx.approx_daily_customers(items).collect()}
    assert set(got) == set(exact)
    for day, n in exact.items():
        assert got[day] == n if n <= 100 else abs(got[day] - n) <= 0.05 * n


def test_duration_quantiles_are_observed_values_near_rank(spark, feeds):
    deliveries = cleaning.clean_deliveries(feeds.runner_orders)
    result = {r["month"]: r for r in approx.approx_duration_quantiles(deliveries).collect()}
    rows = (deliveries.where("cancellation IS NULL AND duration IS NOT NULL AND pickup_time IS NOT NULL")
            .select(F.trunc(F.to_date("pickup_time"), "month").alias("m"), F.col("duration").cast("double").alias("d")))
    by_month = {}
    for r in rows.collect():
        by_month.setdefault(r["m"], []).append(r["d"])
    for month, values in by_month.items():
        values.sort()
        n = len(values)
        assert result[month]["n"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = result[month][col]
            lo = sum(1 for x in values if x < v)
            hi = sum(1 for x in values if x <= v)
            assert v in values and lo - 0.01 * n <= q * n <= hi + 0.01 * n


def test_heavy_customers(spark, feeds):
    items = feeds.customer_orders
    n = items.count()
    exact = {r[0]: r[1] for r in items.groupBy("customer_id").count().collect()}
    got = {r[0]: r[1] for r in approx.heavy_customers(items).collect()}
    assert {c for c, k in exact.items() if k >= 0.01 * n} <= set(got)
    assert all(exact[c] >= 0.009 * n and abs(got[c] - exact[c]) <= 0.001 * n for c in got)


def test_duration_model_beats_mean(spark, data_root, fresh_store):
    predictions = analytics.predict_delivery_duration(spark, f"{data_root}/sf0.01")
    assert predictions.where("predicted_minutes IS NULL OR predicted_minutes <= 0").count() == 0
    metrics = TableStore.for_session(spark).read("model_metrics/delivery_duration").first()
    assert metrics["model_mae"] <= 0.9 * metrics["mean_baseline_mae"]
    store = TableStore.for_session(spark)
    saved = store.load_model(analytics.model_name(f"{data_root}/sf0.01", "delivery_duration"))
    new = store.read("features/delivery_duration").drop("label").limit(20).withColumn("runner_id", F.lit(10**9).cast("long"))
    assert saved.transform(new).where("prediction is not null").count() == 20


def test_low_rating_model_and_segments(spark, data_root, fresh_store):
    scores = analytics.predict_low_rating(spark, f"{data_root}/sf0.001")
    assert scores.where("p_low < 0 OR p_low > 1").count() == 0
    store = TableStore.for_session(spark)
    saved = store.load_model(analytics.model_name(f"{data_root}/sf0.001", "low_rating"))
    assert saved.transform(store.read("features/low_rating").drop("label", "rating").limit(20)).count() == 20
    segments = analytics.customer_segments(spark, f"{data_root}/sf0.001")
    customers = Feeds(spark, f"{data_root}/sf0.001").customer_orders.select("customer_id").distinct().count()
    assert segments.count() == customers
    assert segments.select("segment").distinct().count() > 1


def test_every_delivered_order_without_rating_has_a_risk(spark, data_root, fresh_store):
    feeds = Feeds(spark, f"{data_root}/odd")
    risks = analytics.unrated_order_risk(spark, f"{data_root}/odd")
    delivered = cleaning.clean_deliveries(feeds.runner_orders).where("cancellation IS NULL").select("order_id")
    rated = feeds.ratings.where("rating BETWEEN 1 AND 5").select("order_id")
    orders = feeds.customer_orders.select("order_id").distinct().join(delivered, "order_id", "left_semi")
    unrated = orders.join(rated, "order_id", "left_anti")
    held_out = orders.join(rated, "order_id", "left_semi").where("order_id % 10 = 0")
    assert rows_differ(risks.where("NOT rated").select("order_id").collect(), unrated.collect()) is None
    assert rows_differ(risks.where("rated").select("order_id").collect(), held_out.collect()) is None
    assert risks.where("low_risk IS NULL OR low_risk NOT BETWEEN 0 AND 1").count() == 0
