"""Laws that hold between jobs, whatever the data and the partitioning."""

import pytest
from pyspark.sql import functions as F

from ordermill.functions import id_list
from ordermill.operators import cleaning
from ordermill.plans import deliveries, loyalty
from ordermill.sources import Feeds
from tests.compare import rows_differ


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


def _total(df, col):
    return df.agg(F.sum(col)).first()[0] or 0


def test_pairs_row_law(spark, folder):
    items = cleaning.normalise_items(Feeds(spark, folder).customer_orders)
    size = lambda c: F.greatest(F.lit(1), F.coalesce(F.size(id_list(c)), F.lit(0)))
    expected = _total(items.select((size("exclusions") * size("extras")).alias("n")), "n")
    assert cleaning.explode_order_modifiers(items).count() == expected


def test_hour_and_weekday_volumes_add_up(spark, folder):
    items = Feeds(spark, folder).customer_orders.where("order_time IS NOT NULL").count()
    pairs = cleaning.explode_order_modifiers(cleaning.normalise_items(
        Feeds(spark, folder).customer_orders)).where("order_time IS NOT NULL").count()
    for job, total in ((deliveries.volume_by_hour, items), (deliveries.volume_by_weekday, items),
                       (deliveries.volume_by_hour_legacy, pairs), (deliveries.volume_by_weekday_legacy, pairs)):
        assert _total(job(spark, folder), "volume_of_pizza") == total


def test_delivered_counts_do_not_exceed_all_counts(spark, folder):
    by_product = {r[0]: r[1] for r in deliveries.items_by_product(spark, folder).collect()}
    all_items = Feeds(spark, folder).customer_orders.groupBy("pizza_id").count().collect()
    assert all(by_product.get(p, 0) <= n for p, n in all_items)


def test_spend_and_points_agree(spark, folder):
    spend = {r[0]: r[1] for r in loyalty.customer_spend(spark, folder).collect()}
    points = {r[0]: r[1] for r in loyalty.loyalty_points(spark, folder).collect()}
    assert set(spend) == set(points)
    assert all(10 * spend[c] <= points[c] <= 20 * spend[c] for c in spend)


@pytest.mark.parametrize("job", [deliveries.avg_distance_per_customer_legacy, deliveries.changed_vs_unchanged,
                                 deliveries.ingredient_lists, loyalty.member_ranked_sales, deliveries.revenue_legacy])
def test_results_do_not_depend_on_partitioning(spark, folder, job):
    few = job(spark, folder).collect()
    spark.conf.set("spark.sql.shuffle.partitions", "31")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "64k")
    try:
        many = job(spark, folder).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert rows_differ(few, many) is None
