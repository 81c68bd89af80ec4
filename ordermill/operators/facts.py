"""Per-order facts shared by the delivery reports.

Several legacy reports join every exclusion-extra row of an order to every
courier row of that order and then count or average over the product. That
fan-out is never materialised here: both sides are first reduced to one row
per order (or per order and the columns the report groups by) with counts,
and the report multiplies the counts. The result is identical to the
row-level join, and each join sees at most one row per order per side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def is_delivered() -> F.Column:
    """A courier row counts as delivered when its cleaned cancellation is NULL."""
    return F.col("cancellation").isNull()


def by_order(df: DataFrame) -> DataFrame:
    """Hash-partition rows by order id.

    Aggregates keyed by (order_id, ...) and joins on order_id all accept this
    partitioning, so a report that groups both sides per order and then
    joins them shuffles each side once instead of twice. Repeated calls on
    the same lineage collapse into one exchange.
    """
    return df.repartition("order_id")


def delivered_items(items: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Items of orders with at least one courier row whose cancellation is NULL.

    A semi-join: a re-sent courier row adds nothing, and orders without a
    courier row are not delivered.
    """
    return items.join(deliveries.where(is_delivered()), "order_id", "left_semi")


def courier_rows_per_order(deliveries: DataFrame) -> DataFrame:
    """Per order: courier rows, delivered rows, distance sums, first pickup."""
    return deliveries.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("courier_rows"),
        F.count_if(is_delivered()).alias("delivered_rows"),
        F.sum(F.when(is_delivered(), F.col("distance"))).alias("delivered_km"),
        F.count_if(F.col("pickup_time").isNotNull()).alias("pickup_rows"),
        F.min("pickup_time").alias("first_pickup"),
        F.sum("distance").alias("km"),
        F.count("distance").alias("km_rows"),
    )


def order_sizes(items: DataFrame) -> DataFrame:
    """Per order: item (or pair) rows and the earliest order time."""
    return items.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("order_time").alias("first_order_time"),
    )


def order_customers(customer_orders: DataFrame) -> DataFrame:
    """Distinct (order_id, customer_id): the customer or customers of each order."""
    return by_order(customer_orders.select("order_id", "customer_id")).distinct()
