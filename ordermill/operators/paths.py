"""Products that many customers buy one after another, from visit to visit."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def visits(purchases: DataFrame) -> DataFrame:
    """One row per customer, visit and product; ``visit`` numbers a customer's different days from 1."""
    bought = purchases.select("customer_id", "order_date", "product_id").distinct()  # a row a day and product at most
    visit = F.dense_rank().over(Window.partitionBy("customer_id").orderBy("order_date"))
    return (bought.withColumn("visit", visit).where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
            .select("customer_id", "visit", "product_id"))


def purchase_paths(bought: DataFrame, menu: DataFrame, keep: Callable[[DataFrame, str], DataFrame],
                   least_percent: int = 1, least_customers: int = 2) -> DataFrame:
    """Lists of two or more products that enough customers bought on successive visits.

    ``bought`` has the rows of ``visits``. A customer has one row for each path followed, with the visits at which it starts, so a path
    has as many customers as rows, and a customer's many visits don't multiply them. Two paths make one that is longer by a product
    if the first without its start is the second without its end. Only frequent paths are joined, since no path has more customers
    than its parts. ``keep`` writes a table under a name and reads it back. The loop ends when no longer path is frequent.
    """
    total = bought.select("customer_id").distinct().count()
    least = max(least_customers, -(-total * least_percent // 100))

    def frequent(places: DataFrame) -> DataFrame:
        return places.groupBy("path").agg(F.count(F.lit(1)).alias("customers")).where(F.col("customers") >= least)

    found, length = [], 1
    places = keep(bought.groupBy("customer_id", F.array("product_id").alias("path")).agg(F.collect_list("visit").alias("starts")), "places_1")
    common = keep(frequent(places), "paths_1")
    while True:
        known = places.join(common, "path", "left_semi")
        first = known.select("customer_id", F.slice("path", 2, length - 1).alias("shared"), F.col("path")[0].alias("first"), "starts")
        second = known.select("customer_id", F.slice("path", 1, length - 1).alias("shared"), F.col("path")[length - 1].alias("last"),
                              F.transform("starts", lambda visit: visit - 1).alias("before"))
        longer = first.join(second, ["customer_id", "shared"]).select(
            "customer_id", F.concat(F.array("first"), "shared", F.array("last")).alias("path"), F.array_intersect("starts", "before").alias("starts"))
        length += 1
        places = keep(longer.where(F.size("starts") > 0), f"places_{length}")
        common = keep(frequent(places), f"paths_{length}")
        if common.isEmpty():
            break
        found.append(common)
    result = common
    for paths in found:
        result = result.union(paths)
    names = menu.agg(F.map_from_entries(F.collect_list(F.struct("product_id", "product_name"))).alias("names"))
    return result.crossJoin(F.broadcast(names)).select(
        F.col("path").alias("product_ids"), F.transform("path", lambda i: F.col("names")[i]).alias("product_names"), "customers")
