"""Purchase paths against brute force, and the loyalty tables beside the cleaned purchases."""

import random

import pytest
from pyspark.sql import functions as F

from ordermill.operators import loyalty, paths
from ordermill.plans import loyalty as jobs
from ordermill.sources import Feeds, TableStore
from tests.compare import rows_differ


def _brute_paths(purchases, least_percent=1):
    """``purchases``: (customer, day, product)."""
    customers = {}
    for customer, day, product in purchases:
        customers.setdefault(customer, {}).setdefault(day, set()).add(product)
    histories = [[days[day] for day in sorted(days)] for days in customers.values()]
    follows = lambda path: sum(any(all(p in visit for p, visit in zip(path, history[i:])) for i in range(len(history) - len(path) + 1))
                               for history in histories)
    enough = lambda n: n >= 2 and 100 * n >= least_percent * len(histories)
    products = sorted({row[2] for row in purchases})
    result, level = [], [(p,) for p in products if enough(follows((p,)))]
    while level:
        longer = [(path + (p,), follows(path + (p,))) for path in level for p in products]
        longer = [(path, n) for path, n in longer if enough(n)]
        result += longer
        level = [path for path, _ in longer]
    return result


def _found(result):
    return [(tuple(r["product_ids"]), r["customers"]) for r in result.collect()]


@pytest.mark.parametrize("seed, percent", [(1, 1), (2, 30), (3, 60)])
def test_paths_equal_brute_force(spark, tmp_path, seed, percent):
    draw = random.Random(seed)
    rows = [(f"C{customer}", day, draw.choice([1, 2, 2, 3])) for customer in range(12) for day in range(draw.randrange(6)) for _ in range(draw.randint(1, 2))]
    purchases = spark.createDataFrame(rows, "customer_id string, order_date int, product_id int").selectExpr(
        "customer_id", "date_add(date'2025-01-01', order_date) AS order_date", "product_id")
    menu = spark.createDataFrame([(1, "a"), (2, "b"), (3, "b")], "product_id int, product_name string")
    store = TableStore(spark, str(tmp_path))
    got = paths.purchase_paths(paths.visits(purchases), menu, store.replace, least_percent=percent)
    assert rows_differ(_found(got), _brute_paths(rows, percent)) is None


def test_visits_number_days_once_and_skip_missing_dates(spark):
    rows = [("A", "2025-01-03", 1), ("A", "2025-01-03", 1), ("A", "2025-01-03", 2), ("A", "2025-01-05", 1), ("B", None, 1), ("B", "2025-01-05", 3), (None, "2025-01-05", 3)]
    purchases = spark.createDataFrame(rows, "customer_id string, order_date string, product_id int").withColumn("order_date", F.col("order_date").cast("date"))
    numbered = paths.visits(purchases)
    plan = numbered._jdf.queryExecution().executedPlan().toString()
    # A missing date takes a number of its own, before the others.
    assert sorted(tuple(r) for r in numbered.collect()) == [("A", 1, 1), ("A", 1, 2), ("A", 2, 1), ("B", 2, 3)]
    assert plan.count("Exchange hashpartitioning") == 2 and "Join" not in plan


def test_a_customer_has_one_row_a_path_however_many_visits(spark, tmp_path):
    rows = [(customer, visit, product) for customer in "AB" for visit in range(1, 41) for product in (1, 2)]
    bought = spark.createDataFrame(rows, "customer_id string, visit int, product_id int")
    kept = {}

    def keep(df, name):
        kept[name] = TableStore(spark, str(tmp_path)).replace(df, name)
        return kept[name] if name != "paths_4" else kept[name].limit(0)  # every longer path would be frequent too

    found = paths.purchase_paths(bought, spark.createDataFrame([(1, "a"), (2, "b")], "product_id int, product_name string"), keep)
    assert {kept[f"places_{n}"].count() for n in (2, 3)} == {2 * 2 ** 2, 2 * 2 ** 3}
    assert found.count() == 2 ** 2 + 2 ** 3 and found.where("customers = 2").count() == found.count()


def test_paths_of_the_feeds_equal_brute_force(spark, data_root, fresh_store):
    f = Feeds(spark, f"{data_root}/sf0.001")
    rows = [tuple(r) for r in loyalty.known_purchases(f.purchases, f.menu).collect()]
    result = jobs.purchase_paths(spark, f"{data_root}/sf0.001")
    assert rows_differ(_found(result), _brute_paths(rows)) is None


def test_every_purchase_is_cleaned_or_set_aside(spark, data_root, fresh_store):
    folder, store = f"{data_root}/odd", TableStore.for_session(spark)
    for _ in range(2):  # a rerun replaces all tables
        cleaned = jobs.clean_loyalty_feeds(spark, folder)
        assert cleaned.count() + store.read("quarantine/purchases").count() == Feeds(spark, folder).purchases.count()
    members = store.read("loyalty/members")
    assert members.count() == members.select("customer_id").distinct().count() > 0
