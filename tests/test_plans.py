"""Physical plan checks: no Python evaluation, no Cartesian product, aggregation before fan-out."""

import inspect

import pytest

from ordermill.operators import ingredients
from ordermill.plans import deliveries, loyalty

# Jobs that only build a plan; those that write tables are exercised elsewhere.
WRITERS = {"daily_order_summary", "courier_scorecard", "delivery_report", "customer_profiles", "courier_payroll",
           "clean_loyalty_feeds", "loyalty_statements", "purchase_paths"}
JOBS = [f for m in (deliveries, loyalty) for n, f in vars(m).items()
        if inspect.isfunction(f) and f.__module__ == m.__name__ and not n.startswith("_") and n not in WRITERS]


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("fn", JOBS, ids=lambda f: f.__name__)
def test_no_python_and_no_cartesian(spark, data_root, fn):
    text = plan(fn(spark, f"{data_root}/sf0.001"))
    assert "EvalPython" not in text and "CartesianProduct" not in text
    if "BroadcastNestedLoopJoin" in text:
        # Only joins to one-row aggregates (scalar lookups) may be nested loops.
        assert fn.__name__ in {"item_descriptions", "ingredient_lists", "ingredient_lists_legacy",
                               "ingredient_usage", "revenue_with_extras", "net_profit"}, text


def test_legacy_fan_out_joins_see_one_row_per_order(spark, data_root):
    text = plan(deliveries.avg_distance_per_customer_legacy(spark, f"{data_root}/sf0.001"))
    # Both join inputs are aggregates; the pairs-by-courier product never exists as rows.
    assert text.count("HashAggregate") >= 4


@pytest.mark.parametrize("name", ["items_ordered", "items_by_product", "customer_product_mix", "changed_vs_unchanged", "both_modifiers",
                                  "largest_order", "volume_by_hour", "volume_by_weekday"])
def test_legacy_counts_make_no_pairs(spark, data_root, name):
    assert "Generate" not in plan(getattr(deliveries, f"{name}_legacy")(spark, f"{data_root}/sf0.001"))


def test_scan_prunes_columns(spark, data_root):
    text = plan(deliveries.volume_by_hour(spark, f"{data_root}/sf0.001"))
    schema = text.split("ReadSchema: struct<")[1].split(">")[0]
    assert {c.split(":")[0] for c in schema.split(",")} == {"order_time"}


def test_hourly_volume_shuffles_only_partial_counts(spark, data_root):
    text = plan(deliveries.volume_by_hour(spark, f"{data_root}/sf0.001"))
    assert text.count("Exchange hashpartitioning") == 1 and text.index("Exchange hashpartitioning") < text.index("partial_sum")


@pytest.mark.parametrize("fn", [deliveries.item_descriptions, deliveries.ingredient_lists, deliveries.ingredient_usage,
                                deliveries.revenue_with_extras, deliveries.net_profit],
                         ids=lambda f: f.__name__)
def test_one_row_lookups_stay_nested_loops_without_auto_broadcast(spark, data_root, fn):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        text = plan(fn(spark, f"{data_root}/sf0.001"))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", str(10 * 1024 * 1024))
    assert "CartesianProduct" not in text


@pytest.mark.parametrize("as_written", [False, True])
def test_ingredient_lists_split_each_list_once(spark, as_written):
    """Texts split inside a function over toppings would be split again for each of them."""
    items = spark.createDataFrame([
        (1, 1, 1, 1, "2, 2", "3,9,x", None), (2, 1, 1, 1, "1,2,3", None, None), (3, 1, 1, 2, None, "1", None), (4, 1, 1, 1, "3", "3", None),
    ], "record_id BIGINT, order_id BIGINT, customer_id BIGINT, pizza_id INT, exclusions STRING, extras STRING, order_time TIMESTAMP_NTZ")
    recipe = spark.createDataFrame([(1, 1), (1, 2), (1, 3)], "pizza_id INT, toppings INT")
    names = spark.createDataFrame([(1, "Plain"), (2, "Own")], "pizza_id INT, pizza_name STRING")
    toppings = spark.createDataFrame([(1, "olives"), (2, "Ham"), (3, "Basil")], "topping_id INT, topping_name STRING")
    lists = ingredients.ingredient_lists(items, recipe, names, toppings, as_written)
    expected = ({1: "Plain: 2x Basil, olives", 4: "Plain: 2x Basil, Ham, olives"} if as_written else
                {1: "Plain: 2xBasil, olives", 3: "Own: olives", 4: "Plain: Basil, Ham, olives"})
    assert {r["record_id"]: r["order_description"] for r in lists.collect()} == expected
    plan = lists._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("split(exclusions") == plan.count("split(extras") == 1
