"""Hand-derived answers on the seed rows, for both the default and the legacy forms."""

from datetime import date
from decimal import Decimal

import pytest

from ordermill.plans import deliveries, loading, loyalty
from ordermill.operators import loyalty as loyalty_ops
from ordermill.sources import Feeds
from tests.seed_rows import write_feed_folder


@pytest.fixture(scope="module")
def seed(spark, tmp_path_factory):
    return write_feed_folder(spark, tmp_path_factory.mktemp("seed"))


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def as_map(df):
    return {r[0]: tuple(r[1:]) if len(r) > 2 else r[1] for r in df.collect()}


def test_cleaning_row_counts(spark, seed):
    assert deliveries.items_ordered(spark, seed).first()[0] == 14
    assert loading.explode_order_modifiers(spark, seed).count() == 18
    assert loading.clean_deliveries(spark, seed).count() == 10
    assert loading.explode_recipes(spark, seed).count() == 14


def test_record_ids(spark, seed):
    ids = {r["record_id"] for r in loading.clean_order_items(spark, seed).collect()}
    assert {10001, 10002, 4001, 4002, 4003} <= ids and len(ids) == 14


def test_order_volumes(spark, seed):
    assert deliveries.items_ordered_legacy(spark, seed).first()[0] == 18
    assert deliveries.unique_orders(spark, seed).first()[0] == 10
    assert as_map(deliveries.deliveries_per_runner(spark, seed)) == {1: 4, 2: 3, 3: 1}
    assert as_map(deliveries.items_by_product_legacy(spark, seed)) == {1: 14, 2: 4}
    assert as_map(deliveries.items_by_product(spark, seed)) == {1: 9, 2: 3}
    assert as_map(deliveries.customer_product_mix_legacy(spark, seed)) == {
        101: (2, 1), 102: (2, 1), 103: (4, 1), 104: (6, 0), 105: (0, 1)}
    assert as_map(deliveries.customer_product_mix(spark, seed)) == {
        101: (2, 1), 102: (2, 1), 103: (3, 1), 104: (3, 0), 105: (0, 1)}
    assert rows(deliveries.largest_order_legacy(spark, seed)) == [(104, 10, 5)]
    assert rows(deliveries.largest_order(spark, seed)) == [(103, 4, 3)]
    assert as_map(deliveries.changed_vs_unchanged_legacy(spark, seed)) == {
        101: (0, 2), 102: (0, 3), 103: (3, 0), 104: (5, 1), 105: (1, 0)}
    assert as_map(deliveries.changed_vs_unchanged(spark, seed))[104] == (2, 1)
    assert rows(deliveries.both_modifiers_legacy(spark, seed)) == [(1, 4)]
    assert rows(deliveries.both_modifiers(spark, seed)) == [(1, 1)]
    assert as_map(deliveries.volume_by_hour_legacy(spark, seed)) == {11: 2, 13: 3, 18: 6, 19: 1, 21: 3, 23: 3}
    assert as_map(deliveries.volume_by_hour(spark, seed)) == {11: 1, 13: 3, 18: 3, 19: 1, 21: 3, 23: 3}
    assert as_map(deliveries.volume_by_weekday_legacy(spark, seed)) == {
        "Wednesday": 5, "Thursday": 3, "Friday": 2, "Saturday": 8}
    assert as_map(deliveries.volume_by_weekday(spark, seed)) == {
        "Wednesday": 5, "Thursday": 3, "Friday": 1, "Saturday": 5}


def test_couriers(spark, seed):
    assert as_map(deliveries.signups_by_week(spark, seed)) == {0: 1, 1: 2, 2: 1}
    assert as_map(deliveries.signups_by_period(spark, seed)) == {1: 2, 2: 1, 3: 1}
    assert as_map(deliveries.avg_pickup_minutes_legacy(spark, seed)) == {1: 15.22, 2: 23.4, 3: 10.0}
    assert as_map(deliveries.avg_pickup_minutes(spark, seed)) == {1: 14.0, 2: 19.67, 3: 10.0}
    assert as_map(deliveries.prep_time_by_size_legacy(spark, seed)) == {1: 10, 2: 21, 3: 29, 5: 15}
    assert as_map(deliveries.prep_time_by_size(spark, seed)) == {1: 12.0, 2: 18.0, 3: 29.0}
    assert deliveries.prep_time_correlation_legacy(spark, seed).first()[0] == pytest.approx(0.408324, abs=1e-6)
    assert deliveries.prep_time_correlation(spark, seed).first()[0] == pytest.approx(0.837251, abs=1e-6)
    assert as_map(deliveries.avg_distance_per_customer_legacy(spark, seed)) == {
        101: 20.0, 102: 16.73, 103: 23.4, 104: 10.0, 105: 25.0}
    assert as_map(deliveries.avg_distance_per_customer(spark, seed))[102] == 18.4
    assert deliveries.delivery_time_range(spark, seed).first()[0] == Decimal("30.00")
    assert deliveries.delivery_speed(spark, seed).count() == 8
    assert as_map(deliveries.runner_success_rate(spark, seed)) == {1: 100.0, 2: 75.0, 3: 50.0}


def test_ingredients(spark, seed):
    legacy = as_map(deliveries.standard_ingredients_legacy(spark, seed).select("pizza_id", "ingredients"))
    assert legacy[2] == "Cheese, ,Mushrooms, ,Onions, ,Peppers, ,Tomatoes, ,Tomato Sauce, "
    plain = as_map(deliveries.standard_ingredients(spark, seed).select("pizza_id", "ingredients"))
    assert plain[2] == "Cheese, Mushrooms, Onions, Peppers, Tomatoes, Tomato Sauce"
    assert rows(deliveries.top_extra_legacy(spark, seed)) == [("Bacon", 5)]
    assert rows(deliveries.top_extra(spark, seed)) == [("Bacon", 4)]
    assert as_map(deliveries.exclusion_counts(spark, seed)) == {"Cheese": 5, "BBQ Sauce": 2, "Mushrooms": 2}
    assert rows(deliveries.top_exclusion(spark, seed)) == [("Cheese", 4)]

    legacy_lines = deliveries.order_descriptions_legacy(spark, seed)
    assert legacy_lines.count() == 18
    texts = {r["order_id"]: r["order_description"] for r in legacy_lines.collect()}
    assert texts[1] == "Meatlovers  "
    assert texts[10] == "Meatlovers - Exclude BBQ Sauce, Mushrooms - Extra Bacon, Cheese"
    items = deliveries.item_descriptions(spark, seed)
    assert items.count() == 14
    order10 = sorted(r["order_description"] for r in items.where("order_id = 10").collect())
    assert order10 == ["Meatlovers", "Meatlovers - Exclude BBQ Sauce, Mushrooms - Extra Bacon, Cheese"]

    lists = {r["record_id"]: r["order_description"] for r in deliveries.ingredient_lists_legacy(spark, seed).collect()}
    assert len(lists) == 14
    assert lists[10002] == "Meatlovers: 2x Bacon, 2x Cheese, Beef, Chicken, Pepperoni, Salami"
    assert "Bacon" not in lists[7001]
    intent = {r["record_id"]: r["order_description"] for r in deliveries.ingredient_lists(spark, seed).collect()}
    assert intent[10002] == "Meatlovers: 2xBacon, Beef, 2xCheese, Chicken, Pepperoni, Salami"
    assert "Bacon" in intent[7001]

    usage = as_map(deliveries.ingredient_usage_legacy(spark, seed))
    assert usage == {"Cheese": 36, "Bacon": 28, "Chicken": 28, "Beef": 14, "Pepperoni": 14, "Salami": 14,
                     "Onions": 4, "Peppers": 4, "Tomatoes": 4, "Tomato Sauce": 4, "BBQ Sauce": 0, "Mushrooms": 0}
    delivered = deliveries.ingredient_usage(spark, seed).collect()
    assert [tuple(r) for r in delivered[:3]] == [("Bacon", 12), ("Mushrooms", 11), ("Cheese", 10)]
    assert {r[0]: r[1] for r in delivered}["BBQ Sauce"] == 8


def test_pricing(spark, seed):
    assert deliveries.revenue_legacy(spark, seed).first()[0] == 174
    assert deliveries.revenue(spark, seed).first()[0] == 138
    assert deliveries.revenue_with_extras_legacy(spark, seed).first()[0] == 182
    assert deliveries.revenue_with_extras(spark, seed).first()[0] == 143
    report = deliveries.delivery_report_legacy(spark, seed)
    assert report.count() == 9
    order9 = report.where("order_id = 9").first()
    assert order9["pickup_time"] is None and order9["average_speed"] is None
    assert report.where("order_id = 10").first()["pizza_count"] == 5
    clean_report = deliveries.delivery_report(spark, seed)
    assert clean_report.count() == 8
    assert clean_report.where("order_id = 10").first()["pizza_count"] == 2
    assert tuple(deliveries.net_profit_legacy(spark, seed).first()) == (174, Decimal("73.62"), Decimal("100.38"))
    assert tuple(deliveries.net_profit(spark, seed).first()) == (138, Decimal("43.56"), Decimal("94.44"))
    assert loading.ratings_table(spark, seed).count() == 9


def test_loyalty(spark, seed):
    assert as_map(loyalty.customer_spend(spark, seed)) == {"A": 51, "B": 26, "C": 19}
    assert as_map(loyalty.customer_visit_days(spark, seed)) == {"A": 5, "B": 3, "C": 1}
    assert rows(loyalty.first_purchase(spark, seed)) == [("A", "soup"), ("C", "noodles"), ("C", "sushi")]
    assert rows(loyalty.first_purchase_by_customer(spark, seed)) == [
        ("A", "soup"), ("B", "sushi"), ("C", "noodles"), ("C", "sushi")]
    assert rows(loyalty.top_product(spark, seed)) == [("noodles", 4)]
    assert rows(loyalty.favourite_products(spark, seed)) == [
        ("A", "noodles", 3), ("B", "soup", 2), ("B", "sushi", 2), ("C", "noodles", 1), ("C", "sushi", 1)]
    assert rows(loyalty.first_purchase_as_member(spark, seed)) == [("A", "soup"), ("B", "soup")]
    assert rows(loyalty.last_purchase_before_member(spark, seed)) == [("A", "sushi"), ("B", "sushi")]
    assert rows(loyalty.pre_member_spend(spark, seed)) == [("A", 3, Decimal("24.00")), ("B", 1, Decimal("8.00"))]
    assert as_map(loyalty.loyalty_points(spark, seed)) == {"A": 590, "B": 420, "C": 270}
    f = Feeds(spark, seed)
    promo = loyalty_ops.promo_points(f.purchases, f.menu, f.members, cutoff="2021-01-31")
    assert as_map(promo) == {"A": 430, "B": 200}


def _flags(df):
    out = {}
    for r in df.orderBy("customer_id", "order_date", "product_name").collect():
        out.setdefault(r["customer_id"], []).append((r["member"], r["ranking"]) if "ranking" in r else r["member"])
    return out


def test_member_flags_and_ranks(spark, seed):
    legacy = _flags(loyalty.member_flagged_sales_legacy(spark, seed))
    assert legacy == {"A": list("NNNNYY"), "B": list("NYYY")}
    intent = _flags(loyalty.member_flagged_sales(spark, seed))
    assert intent == {"A": list("NNNYYY"), "B": list("NYYY"), "C": list("NN")}
    ranked = _flags(loyalty.member_ranked_sales_legacy(spark, seed))
    assert [r for m, r in ranked["A"] if m == "Y"] == [1, 2]
    assert [r for m, r in ranked["B"] if m == "Y"] == [1, 1, 2]
    ranked = _flags(loyalty.member_ranked_sales(spark, seed))
    assert [r for m, r in ranked["A"] if m == "Y"] == [1, 2, 3]
    assert all(r is None for _, r in ranked["C"])


def test_customer_profiles(spark, seed, fresh_store):
    profiles = {r["customer_id"]: r for r in loyalty.customer_profiles(spark, seed).collect()}
    assert set(profiles) == {"A", "B", "C", "D"}
    assert profiles["D"]["total_sales"] == 0 and profiles["D"]["first_items"] == []
    assert profiles["C"]["first_items"] == ["noodles", "sushi"]
    assert profiles["B"]["favourite_items"] == ["soup", "sushi"]
    assert profiles["A"]["total_points"] == 590


def test_customer_profiles_of_odd_rows(spark):
    purchases = spark.sql("""SELECT * FROM VALUES ('A', DATE'2025-01-02', 1), ('A', DATE'2025-01-02', 1), ('A', DATE'2025-01-01', 2),
        ('A', DATE'2025-01-03', 3), ('A', DATE'2025-01-01', 99), ('B', NULL, 2), ('B', DATE'2025-01-01', 1), ('E', DATE'2025-01-01', NULL),
        (NULL, DATE'2025-01-01', 1) AS t(customer_id, order_date, product_id)""")
    menu = spark.sql("""SELECT product_id, product_name, CAST(price AS DECIMAL(12,2)) AS price FROM VALUES (1, 'tea', 2), (2, 'rice', 5),
        (3, 'rice', NULL) AS t(product_id, product_name, price)""")  # two products of one name
    members = spark.sql("""SELECT * FROM VALUES ('A', DATE'2025-01-05'), ('A', DATE'2025-01-04'), ('D', DATE'2025-01-04') AS t(customer_id, join_date)""")
    profiles = loyalty_ops.customer_profiles(purchases, menu, members)
    joined = date(2025, 1, 4)
    assert {r["customer_id"]: tuple(r)[1:] for r in profiles.collect()} == {
        "A": (9, 3, 130, joined, ["rice"], ["rice", "tea"]), "B": (7, 1, 90, None, ["rice"], ["rice", "tea"]),
        "D": (0, 0, 0, joined, [], []), "E": (0, 1, 0, None, [], []), None: (0, 0, 0, None, [], [])}


def test_customer_profiles_deal_out_only_partial_results(spark, data_root):
    f = Feeds(spark, f"{data_root}/sf0.001")
    profiles = loyalty_ops.customer_profiles(f.purchases, f.menu, f.members)
    plan = profiles._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 8


def test_courier_scorecard(spark, seed, fresh_store):
    card = {r["runner_id"]: r for r in deliveries.courier_scorecard(spark, seed).collect()}
    assert card[4]["assigned"] == 0 and card[4]["success_pct"] is None
    assert card[2]["assigned"] == 4 and card[2]["delivered"] == 3 and card[2]["success_pct"] == 75.0
    assert card[1]["avg_pickup_minutes"] == 14.0
    assert card[2]["avg_rating"] == 2.67


def test_order_with_more_than_999_items_fails(spark):
    import datetime as dt

    from ordermill.operators import cleaning
    from ordermill.sources.schemas import FEEDS

    # Made-up order of 1000 identical items.
    rows = [(1, 1, 1, None, None, dt.datetime(2024, 1, 1, 12))] * 1000
    items = cleaning.clean_order_items(spark.createDataFrame(rows, FEEDS["customer_orders"]))
    with pytest.raises(Exception, match="more than 999 items"):
        items.collect()
