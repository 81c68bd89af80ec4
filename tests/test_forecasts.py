"""Quotes, demand forecast, bundles and returning customers: quality, laws and brute-force counts."""

import datetime as dt
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from ordermill.operators import bundles, returning
from ordermill.plans import analytics
from ordermill.sources import Feeds, TableStore
from tests.compare import duckdb_for, rows_differ


def _metrics(spark, name):
    return TableStore.for_session(spark).read(f"model_metrics/{name}").first()


def _copy(spark, source, folder, **changed):
    """A feed folder with some feeds of ``source`` changed."""
    for name in ("customer_orders", "runner_orders", "pizza_names", "pizza_recipes", "pizza_toppings"):
        changed.get(name, Feeds(spark, source).read(name)).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def test_quotes_beat_the_mean_and_ignore_the_orders_own_courier_rows(spark, data_root, tmp_path, fresh_store):
    source = f"{data_root}/sf0.01"
    quotes = {r[0]: r[1] for r in analytics.quote_delivery_times(spark, source).collect()}
    assert set(quotes) == {r[0] for r in Feeds(spark, source).customer_orders.select("order_id").distinct().collect()}
    assert all(minutes > 0 for minutes in quotes.values())
    metrics = _metrics(spark, "delivery_quotes")
    assert metrics["held_out_rows"] > 1000 and metrics["model_mae"] < metrics["mean_baseline_mae"]
    held_out = F.col("order_id") % 10 == 0
    rows = Feeds(spark, source).runner_orders.withColumn("duration", F.when(held_out, "999 minutes").otherwise(F.col("duration")))
    other = analytics.quote_delivery_times(spark, _copy(spark, source, tmp_path / "feed", runner_orders=rows.where("order_id % 20 <> 0")))
    assert all(abs(quotes[r[0]] - r[1]) < 1e-6 for r in other.collect())


def test_a_saved_quote_model_scores_new_orders(spark, data_root, fresh_store):
    folder = f"{data_root}/sf0.001"
    analytics.quote_delivery_times(spark, folder)
    model = TableStore.for_session(spark).load_model(analytics.model_name(folder, "delivery_quotes"))
    new = spark.createDataFrame([(1, dt.datetime(2026, 1, 1, 12), 2, 2, 0), (2, dt.datetime(2026, 1, 1, 3), 500, 8, 500)],
                                "order_id long, order_time timestamp_ntz, items long, products int, changed_items long")
    assert model.transform(new).where("quoted_minutes > 0").count() == 2


DEMAND = """
WITH d AS (SELECT DISTINCT order_id FROM runner_orders WHERE cancellation IS NULL OR lower(trim(cancellation)) IN ('', 'null')),
ids AS (SELECT row_number() OVER () AS n, * FROM customer_orders SEMI JOIN d USING (order_id)),
lists AS (SELECT n, order_time::DATE AS day, pizza_id, [try_cast(trim(x) AS INT) FOR x IN string_split(coalesce(exclusions, ''), ',')] AS ex,
                 [try_cast(trim(x) AS INT) FOR x IN string_split(coalesce(extras, ''), ',')] AS plus FROM ids),
recipe AS (SELECT pizza_id, [try_cast(trim(x) AS INT) FOR x IN string_split(toppings, ',')] AS r FROM pizza_recipes)
SELECT topping_id, day, sum(coalesce(list_contains(r, topping_id) AND NOT list_contains(ex, topping_id), false)::INT
                            + coalesce(list_contains(plus, topping_id), false)::INT) AS quantity
FROM lists LEFT JOIN recipe USING (pizza_id), pizza_toppings GROUP BY ALL"""


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_demand_forecast_covers_eight_weeks_and_keeps_up_with_the_mean(spark, data_root, fresh_store, scale):
    folder = f"{data_root}/{scale}"
    forecast = analytics.topping_demand_forecast(spark, folder).collect()
    feeds = Feeds(spark, folder)
    last = feeds.customer_orders.agg(F.max("order_time")).first()[0].date()
    days = [last + dt.timedelta(days=n) for n in range(-27, 29)]
    toppings = [r[0] for r in feeds.pizza_toppings.collect()]
    assert sorted((r["topping_id"], r["demand_date"]) for r in forecast) == sorted((t, day) for t in toppings for day in days)
    assert all(r["expected_quantity"] >= 0 for r in forecast)
    history = TableStore.for_session(spark).read("topping_demand_history").where("quantity > 0").select("topping_id", "demand_date", "quantity")
    expected = [row for row in duckdb_for(folder).execute(DEMAND).fetchall() if row[2]]
    assert rows_differ(history.collect(), expected) is None
    errors = _metrics(spark, "topping_demand")
    assert errors["model_error"] <= 1.1 * errors["mean_baseline_error"]


def test_the_back_test_of_demand_knows_only_earlier_orders(spark, data_root, tmp_path, fresh_store):
    source = f"{data_root}/sf0.001"
    items = Feeds(spark, source).customer_orders
    last = items.agg(F.max("order_time")).first()[0]
    begin = F.lit(str(last.date() - dt.timedelta(days=27))).cast("timestamp_ntz")
    fewer = items.where((F.col("order_time") < begin) | (F.col("order_time") == F.lit(str(last)).cast("timestamp_ntz")))
    tested = lambda folder: analytics.topping_demand_forecast(spark, folder).where(F.col("demand_date") <= F.lit(last.date())).collect()
    assert rows_differ(tested(source), tested(_copy(spark, source, tmp_path / "feed", customer_orders=fewer))) is None


def _brute_bundles(orders, least_percent=1):
    total = len(orders)
    counts = Counter(chosen for products in orders for size in range(1, len(products) + 1) for chosen in combinations(sorted(products), size))
    result = []
    for chosen, n in counts.items():
        if len(chosen) > 1 and 100 * n >= least_percent * total:
            lift = n / total
            for product in chosen:
                lift /= counts[(product,)] / total
            result.append((chosen, n, lift))
    return result


def test_bundles_equal_brute_force(spark, data_root, fresh_store):
    for scale in ("sf0.01", "odd"):
        feeds = Feeds(spark, f"{data_root}/{scale}")
        names = {r[0]: r[1] for r in feeds.pizza_names.collect()}
        orders = {}
        for order, product in feeds.customer_orders.select("order_id", "pizza_id").collect():
            if product in names:
                orders.setdefault(order, set()).add(product)
        rows = analytics.product_bundles(spark, f"{data_root}/{scale}").collect()
        assert rows_differ([(r["pizza_ids"], r["orders"], r["lift"]) for r in rows], _brute_bundles(list(orders.values()))) is None
        assert all(r["product_names"] == [names[i] for i in r["pizza_ids"]] for r in rows)


@pytest.mark.parametrize("orders", [[], [[1]], [[1, 2]] * 3 + [[3]] * 297, [[1, 2, 3, 4]] * 7 + [[2, 4]] + [[5]] * 692])
def test_bundles_at_the_limit_of_one_in_a_hundred(spark, orders):
    rows = spark.createDataFrame([(i, products) for i, products in enumerate(orders)], "order_id long, products array<int>")
    names = spark.createDataFrame([(i, f"p{i}") for i in range(1, 6)], "pizza_id int, pizza_name string")
    got = bundles.product_bundles(rows, names).select("pizza_ids", "orders", "lift").collect()
    assert rows_differ(got, _brute_bundles(orders)) is None


def test_returning_customers_are_ranked_without_later_knowledge(spark, data_root, tmp_path, fresh_store):
    source = f"{data_root}/sf0.01"
    chances = analytics.predict_returning_customers(spark, source)
    items = Feeds(spark, source).customer_orders
    last = items.agg(F.max("order_time")).first()[0]
    tested, coming = last.date() - dt.timedelta(days=29), last.date() + dt.timedelta(days=1)
    customers = lambda day: items.where(F.to_date("order_time") < F.lit(day)).select(F.lit(day), "customer_id").distinct()
    assert rows_differ(chances.select("as_of", "customer_id").collect(), customers(tested).union(customers(coming)).collect()) is None
    assert chances.where("return_probability IS NULL OR return_probability NOT BETWEEN 0 AND 1").isEmpty()
    returned = {r[0] for r in items.where(F.to_date("order_time") >= F.lit(tested)).select("customer_id").distinct().collect()}
    scored = [(r["return_probability"], r["customer_id"] in returned) for r in chances.where(F.col("as_of") == F.lit(tested)).collect()]
    pairs = [(yes > no) + (yes == no) / 2 for yes, did in scored if did for no, other in scored if not other]
    assert sum(pairs) / len(pairs) >= 0.58
    assert abs(_metrics(spark, "returning_customers")["pairs_ranked_right"] - sum(pairs) / len(pairs)) < 1e-6

    # The back-test stays the same without the orders that came later.
    fewer = items.where((F.to_date("order_time") < F.lit(tested)) | (F.col("order_time") == F.lit(str(last)).cast("timestamp_ntz")))
    other = analytics.predict_returning_customers(spark, _copy(spark, source, tmp_path / "feed", customer_orders=fewer))
    back_test = lambda df: df.where(F.col("as_of") == F.lit(tested)).collect()
    assert rows_differ(back_test(chances), back_test(other)) is None


def test_customers_of_a_short_history_have_even_chances(spark, fresh_store):
    days = spark.createDataFrame([(1, dt.date(2025, 1, 1)), (2, dt.date(2025, 1, 2))], "customer_id long, day date")
    rows = returning.snapshots(days)
    assert rows.where("snapshot > 0").isEmpty()
    assert {r["return_probability"] for r in returning.return_chances(None, rows).collect()} == {0.5}
