"""Products that customers order together."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.operators.joins import with_scalars


def baskets(items: DataFrame, pizza_names: DataFrame) -> DataFrame:
    """One row per order with a known product: ``products``, its different known product ids."""
    known = items.join(pizza_names, "pizza_id", "left_semi")
    return known.groupBy("order_id").agg(F.collect_set("pizza_id").alias("products"))


def product_bundles(orders: DataFrame, pizza_names: DataFrame, least_percent: int = 1) -> DataFrame:
    """Sets of two or more products that at least ``least_percent`` of all ``baskets`` contain.

    ``lift`` compares a set's share of the baskets with the share it would have if its products were
    ordered independently. Frequent sets of any size are found by FP-growth, which splits its work by product; only
    baskets with several products take part in it. Costs two passes over ``orders``, which should be a written table.
    """
    several = orders.where(F.size("products") > 1)
    total, some = orders.agg(F.count(F.lit(1)), F.count_if(F.size("products") > 1)).first()
    # FP-growth takes a share and rounds the count up; half an order less keeps that exact.
    least = -(-total * least_percent // 100)
    share = min(1.0, max(0.0, least - 0.5) / max(some, 1))
    found = FPGrowth(itemsCol="products", minSupport=share).fit(several).freqItemsets
    single = orders.select(F.explode("products").alias("pizza_id")).groupBy("pizza_id").count().join(pizza_names, "pizza_id")
    # One row for a menu: its products with their orders.
    menu = single.agg(F.map_from_entries(F.collect_list(F.struct("pizza_id", F.struct("pizza_name", "count")))).alias("menu"))
    by_chance = F.aggregate("pizza_ids", F.lit(1.0), lambda product, i: product * F.col("menu")[i]["count"] / F.lit(float(total or 1)))
    return (found.where((F.size("items") > 1) & (F.col("freq") >= least)).select(F.array_sort("items").alias("pizza_ids"), F.col("freq").alias("orders"))
            .transform(with_scalars, menu)
            .select("pizza_ids", F.transform("pizza_ids", lambda i: F.col("menu")[i]["pizza_name"]).alias("product_names"), "orders",
                    (F.col("orders") / F.lit(float(total or 1)) / by_chance).alias("lift")))
