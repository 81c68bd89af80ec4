"""Order volume reports over ordered items.

Each report exists in two forms. The default counts *items* (ordered-item
rows) and, where it says delivered, only items of delivered orders. With
``as_written=True`` it counts exclusion-extra *pairs* rows and, where courier
rows take part, multiplies by every courier row of the order - the legacy
figures, kept so that old dashboards can be reproduced. Pairs are counted
from the list sizes of each item (``count_order_modifiers``), never made:
reports that take ``number`` sum that column instead of counting rows.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.functions import price_of, weekday_name
from ordermill.operators.facts import by_order, courier_rows_per_order, delivered_items, is_delivered

PRICES = {1: 12}
DEFAULT_PRICE = 10


def _number(number: str | None, where: F.Column | None = None) -> F.Column:
    """How many rows there are, or the sum of the column ``number``; only ``where`` a condition holds, if given."""
    value = F.lit(1) if number is None else F.col(number)
    return F.coalesce(F.sum(value if where is None else F.when(where, value)), F.lit(0)).cast("bigint")


def items_ordered(rows: DataFrame, number: str | None = None) -> DataFrame:
    """Number of items (or of their pairs, for the legacy figure) with a product id."""
    return rows.agg(_number(number, F.col("pizza_id").isNotNull()).alias("total_pizza_orderd"))


def unique_orders(items: DataFrame) -> DataFrame:
    """Number of distinct order ids."""
    return items.agg(F.count_distinct("order_id").alias("unique_customer_orders"))


def deliveries_per_runner(deliveries: DataFrame) -> DataFrame:
    """Delivered courier rows per courier (a re-sent row counts again)."""
    return (deliveries.where(is_delivered()).groupBy("runner_id")
            .agg(F.count(F.lit(1)).alias("successful_orders")))


def items_by_product(rows: DataFrame, number: str | None = None) -> DataFrame:
    """Rows per product id, NULL being its own group."""
    return rows.groupBy("pizza_id").agg(_number(number).alias("no_of_pizzas"))


def delivered_items_by_product(items: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Items of delivered orders per product id."""
    return items_by_product(delivered_items(items, deliveries))


def customer_product_mix(rows: DataFrame, number: str | None = None, first_id: int = 1, second_id: int = 2) -> DataFrame:
    """Per customer, rows of two products (0 when none)."""
    return rows.groupBy("customer_id").agg(
        _number(number, F.col("pizza_id") == first_id).alias("product_1_count"),
        _number(number, F.col("pizza_id") == second_id).alias("product_2_count"))


def _changed() -> F.Column:
    return F.col("exclusions").isNotNull() | F.col("extras").isNotNull()


def changed_vs_unchanged(items: DataFrame, deliveries: DataFrame, as_written: bool = False) -> DataFrame:
    """Per customer, delivered rows with any modification and with none.

    Default: items of delivered orders. ``as_written``: the pairs of the
    items, each counted once per delivered courier row of its order.
    """
    if not as_written:
        return (delivered_items(items, deliveries).groupBy("customer_id").agg(
            F.count_if(_changed()).alias("change_in_pizza"),
            F.count_if(~_changed()).alias("no_change_in_pizza")))
    per_order = items.groupBy("order_id", "customer_id").agg(
        F.sum(F.col("pairs") - F.col("plain_pairs")).alias("changed"), F.sum("plain_pairs").alias("unchanged"))
    couriers = courier_rows_per_order(deliveries).where(F.col("delivered_rows") > 0)
    return (per_order.join(couriers, "order_id").groupBy("customer_id").agg(
        F.sum(F.col("changed") * F.col("delivered_rows")).alias("change_in_pizza"),
        F.sum(F.col("unchanged") * F.col("delivered_rows")).alias("no_change_in_pizza")))


def _both() -> F.Column:
    return F.col("exclusions").isNotNull() & F.col("extras").isNotNull()


def both_modifiers(items: DataFrame, deliveries: DataFrame, as_written: bool = False) -> DataFrame:
    """Per product, delivered rows with both an exclusion and an extra.

    Default: items of delivered orders with a product id. ``as_written``:
    pairs of the items times delivered courier rows; a NULL product id forms a group
    whose count is 0.
    """
    if not as_written:
        return (delivered_items(items, deliveries).where(_both() & F.col("pizza_id").isNotNull())
                .groupBy("pizza_id").agg(F.count(F.lit(1)).alias("delivered_pizzas")))
    per_order = items.where("double_pairs > 0").groupBy("order_id", "pizza_id").agg(F.sum("double_pairs").alias("rows"))
    couriers = courier_rows_per_order(deliveries).where(F.col("delivered_rows") > 0)
    counted = F.when(F.col("pizza_id").isNotNull(), F.col("rows") * F.col("delivered_rows")).otherwise(0)
    return (per_order.join(couriers, "order_id").groupBy("pizza_id")
            .agg(F.sum(counted).cast("bigint").alias("delivered_pizzas")))


def largest_order(rows: DataFrame, number: str | None = None) -> DataFrame:
    """The (customer, order) with most rows; ties by smallest order_id, then customer_id."""
    counts = rows.groupBy("customer_id", "order_id").agg(_number(number).alias("pizza_count"))
    return counts.orderBy(F.desc("pizza_count"), F.asc("order_id"), F.asc("customer_id")).limit(1)


def largest_delivered_order(items: DataFrame, deliveries: DataFrame) -> DataFrame:
    """The delivered order with the most items."""
    return largest_order(delivered_items(items, deliveries))


def volume_by_hour(rows: DataFrame, number: str | None = None) -> DataFrame:
    """Rows per hour of day (0-23) of order_time as stored; empty hours absent."""
    return (rows.where(F.col("order_time").isNotNull())
            .groupBy(F.hour("order_time").alias("hour_of_day"))
            .agg(_number(number).alias("volume_of_pizza")))


def volume_by_weekday(rows: DataFrame, number: str | None = None) -> DataFrame:
    """Rows per weekday name of order_time."""
    return (rows.where(F.col("order_time").isNotNull())
            .groupBy(weekday_name("order_time").alias("day_of_week"))
            .agg(_number(number).alias("volume_of_pizza")))


def item_price(prices: Mapping[int, int] = PRICES, default: int = DEFAULT_PRICE) -> F.Column:
    """Fixed price of an item; an item without product id earns nothing."""
    return F.when(F.col("pizza_id").isNull(), F.lit(0)).otherwise(price_of("pizza_id", prices, default))


def daily_order_summary(items: DataFrame, deliveries: DataFrame,
                        prices: Mapping[int, int] = PRICES, default: int = DEFAULT_PRICE) -> DataFrame:
    """Per calendar day of each order's first item: orders, items, delivered and
    cancelled orders, and revenue of delivered items.

    An order is delivered if any courier row has a NULL cancellation, and
    cancelled if it has courier rows and none of them is delivered.
    """
    per_order = items.groupBy("order_id").agg(
        F.min("order_time").alias("first_time"),
        F.count(F.lit(1)).alias("items"),
        F.sum(item_price(prices, default)).alias("value"))
    status = courier_rows_per_order(deliveries).select("order_id", "courier_rows", "delivered_rows")
    delivered = F.coalesce(F.col("delivered_rows"), F.lit(0)) > 0
    cancelled = (F.coalesce(F.col("courier_rows"), F.lit(0)) > 0) & ~delivered
    return (per_order.join(status, "order_id", "left")
            .groupBy(F.to_date("first_time").alias("order_date"))
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.sum("items").alias("items"),
                 F.count_if(delivered).alias("delivered_orders"),
                 F.count_if(cancelled).alias("cancelled_orders"),
                 F.sum(F.when(delivered, F.col("value")).otherwise(0)).cast("bigint").alias("revenue")))


def cohort_retention(items: DataFrame) -> DataFrame:
    """Customers by month of first order, and how many were active each later month.

    Activity is first reduced to distinct (customer, month) by a partial
    aggregation, so a hot customer costs one row per month.
    """
    active = (items.where(F.col("order_time").isNotNull())
              .select("customer_id", F.trunc(F.to_date("order_time"), "month").alias("month")).distinct())
    cohorts = active.groupBy("customer_id").agg(F.min("month").alias("cohort_month"))
    since = (F.year("month") * 12 + F.month("month")) - (F.year("cohort_month") * 12 + F.month("cohort_month"))
    return (active.join(cohorts, "customer_id")
            .groupBy("cohort_month", since.cast("int").alias("months_since"))
            .agg(F.count(F.lit(1)).alias("customers")))
