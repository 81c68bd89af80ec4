"""Revenue, courier pay, ratings and the delivery report.

Prices are fixed per product: 12 for product 1 and 10 otherwise, and each
extra topping costs 1 (topping 4 costs 2); all are parameters. Defaults count
items of delivered orders. ``as_written=True`` variants take pairs rows and
count each once per courier row of its order, as the legacy reports did;
they are evaluated on per-order counts, never on the multiplied rows.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.functions import known_ids, id_list, minutes_between, price_of
from ordermill.operators.facts import by_order, courier_rows_per_order, delivered_items, is_delivered
from ordermill.operators.ingredients import topping_names
from ordermill.operators.joins import with_scalars
from ordermill.operators.orders import DEFAULT_PRICE, PRICES, item_price

EXTRA_FEE = 1
FEE_OVERRIDES = {4: 2}
PAY_PER_KM = "0.30"


def _legacy_kept(pairs: DataFrame, deliveries: DataFrame, value: F.Column) -> DataFrame:
    """Sum of ``value`` over pairs rows left-joined to courier rows and kept where
    cancellation is NULL: a pairs row counts once per delivered courier row of
    its order, or once if the order has no courier row at all."""
    per_order = pairs.groupBy("order_id").agg(F.sum(value).alias("value"))
    couriers = courier_rows_per_order(deliveries).select("order_id", "courier_rows", "delivered_rows")
    times = F.when(F.col("courier_rows").isNull(), 1).otherwise(F.col("delivered_rows"))
    return per_order.join(couriers, "order_id", "left").select((F.col("value") * times).alias("v"))


def extra_fee(col: F.Column, fee: int = EXTRA_FEE, overrides: Mapping[int, int] = FEE_OVERRIDES) -> F.Column:
    return price_of(col, overrides, fee)


def revenue(rows: DataFrame, deliveries: DataFrame, prices: Mapping[int, int] = PRICES,
            default: int = DEFAULT_PRICE, as_written: bool = False) -> DataFrame:
    """Money earned at fixed product prices.

    Default: items of delivered orders; items without product id earn 0.
    ``as_written``: pairs rows, any product id (NULL too) at the default price.
    """
    if as_written:
        kept = _legacy_kept(rows, deliveries, price_of("pizza_id", prices, default))
        return kept.agg(F.sum("v").cast("bigint").alias("earned_money"))
    return (delivered_items(rows, deliveries)
            .agg(F.coalesce(F.sum(item_price(prices, default)), F.lit(0)).cast("bigint").alias("earned_money")))


def revenue_with_extras(rows: DataFrame, deliveries: DataFrame, pizza_toppings: DataFrame | None = None,
                        prices: Mapping[int, int] = PRICES, default: int = DEFAULT_PRICE,
                        fee: int = EXTRA_FEE, overrides: Mapping[int, int] = FEE_OVERRIDES,
                        as_written: bool = False) -> DataFrame:
    """Revenue plus a charge per extra topping.

    Default: delivered items, each distinct known extra charged once.
    ``as_written``: each kept pairs row adds the fee of its single extra.
    """
    if as_written:
        value = price_of("pizza_id", prices, default) + F.when(
            F.col("extras").isNotNull(), extra_fee(F.col("extras"), fee, overrides)).otherwise(0)
        return _legacy_kept(rows, deliveries, value).agg(F.sum("v").cast("bigint").alias("updated_money"))
    # Fees depend only on the extras text: count items per (product, text) first.
    value = _item_value(prices, default, fee, overrides)
    groups = delivered_items(rows, deliveries).groupBy("pizza_id", "extras").agg(F.count(F.lit(1)).alias("_n"))
    return (groups.transform(with_scalars, topping_names(pizza_toppings))
            .agg(F.coalesce(F.sum(value * F.col("_n")), F.lit(0)).cast("bigint").alias("updated_money")))


def _item_value(prices: Mapping[int, int], default: int, fee: int, overrides: Mapping[int, int]) -> F.Column:
    """Price of an item and of its distinct known extras; needs the column ``names`` of ``topping_names``."""
    fees = F.aggregate(known_ids(id_list("extras"), F.col("names")), F.lit(0),
                       lambda acc, i: acc + extra_fee(i, fee, overrides))
    return item_price(prices, default) + F.coalesce(fees, F.lit(0))


def order_values(items: DataFrame, pizza_toppings: DataFrame, prices: Mapping[int, int] = PRICES,
                 default: int = DEFAULT_PRICE, fee: int = EXTRA_FEE,
                 overrides: Mapping[int, int] = FEE_OVERRIDES) -> DataFrame:
    """Per order: its smallest customer id, earliest time, number of items, and ``item_value``, what they
    and their extras cost, whether delivered or not."""
    value = _item_value(prices, default, fee, overrides)
    return (items.transform(with_scalars, topping_names(pizza_toppings)).groupBy("order_id").agg(
        F.min("customer_id").alias("customer_id"), F.min("order_time").alias("order_time"),
        F.count(F.lit(1)).alias("items"), F.coalesce(F.sum(value), F.lit(0)).cast("bigint").alias("item_value")))


def order_profits(values: DataFrame, deliveries: DataFrame, pay_per_km: str = PAY_PER_KM) -> DataFrame:
    """Status, revenue, courier pay and profit of each order in ``values`` (see ``order_values``).

    ``deliveries`` has at most one row for each order. An order without one is waiting; only a delivered
    order earns and costs anything.
    """
    delivered = F.col("_known") & is_delivered()
    status = F.when(delivered, "delivered").when(F.col("_known"), "cancelled").otherwise("waiting")
    pay = F.when(delivered, F.col("distance") * F.lit(pay_per_km).cast("decimal(9,2)"))
    return (values.join(deliveries.withColumn("_known", F.lit(True)), "order_id", "left")
            .withColumns({"status": status, "revenue": F.when(delivered, F.col("item_value")).otherwise(0),
                          "courier_pay": F.coalesce(pay, F.lit(0)).cast("decimal(19,4)")})
            .withColumn("profit", (F.col("revenue") - F.col("courier_pay")).cast("decimal(19,4)"))
            .select(*values.columns, "runner_id", "status", "revenue", "courier_pay", "profit"))


def ratings_rows(ratings: DataFrame) -> DataFrame:
    """Ratings as submitted, typed; nothing is validated."""
    return ratings.select(F.col("order_id").cast("bigint"), F.col("rating").cast("int"))


def _speed_kmh() -> F.Column:
    return F.when(F.col("duration") > 0, F.col("distance") * 60 / F.col("duration"))


REPORT_COLUMNS = ["customer_id", "order_id", "runner_id", "rating", "order_time", "pickup_time",
                  "time_betn_order_and_pickup", "duration", "average_speed", "pizza_count"]


def delivery_report(rows: DataFrame, deliveries: DataFrame, ratings: DataFrame,
                    as_written: bool = False) -> DataFrame:
    """One row per rated order with courier, rating, times, minutes to pickup,
    duration, speed (km/h, 1 place) and size.

    Default: distinct delivered courier rows of known orders with a valid
    (1-5) rating; the order's lowest valid rating, first order time,
    smallest customer id and item count. ``as_written``: pairs rows
    left-joined to courier rows and joined to every rating row, grouped by
    customer, order, courier, order time, pickup time and duration;
    cancelled orders stay with NULLs and sizes multiply.
    """
    if as_written:
        pairs = rows.groupBy("order_id", "customer_id", "order_time").agg(F.count(F.lit(1)).alias("c"))
        couriers = deliveries.groupBy("order_id", "runner_id", "pickup_time", "duration").agg(
            F.count(F.lit(1)).alias("k"), F.avg(_speed_kmh()).alias("speed"))
        rated = ratings.groupBy("order_id").agg(F.count(F.lit(1)).alias("r"), F.min("rating").alias("rating"))
        joined = pairs.join(couriers, "order_id", "left").join(rated, "order_id")
        size = F.col("c") * F.coalesce(F.col("k"), F.lit(1)) * F.col("r")
    else:
        valid = (ratings.where(F.col("rating").between(1, 5)).groupBy("order_id")
                 .agg(F.min("rating").alias("rating")))
        orders = rows.groupBy("order_id").agg(
            F.min("customer_id").alias("customer_id"), F.min("order_time").alias("order_time"),
            F.count(F.lit(1)).alias("c"))
        couriers = (by_order(deliveries.where(is_delivered())).distinct()
                    .select("order_id", "runner_id", "pickup_time", "duration", _speed_kmh().alias("speed")))
        joined = couriers.join(orders, "order_id").join(valid, "order_id")
        size = F.col("c")
    return joined.select(
        "customer_id", "order_id", "runner_id", F.col("rating").cast("int").alias("rating"),
        "order_time", "pickup_time",
        minutes_between("order_time", "pickup_time").alias("time_betn_order_and_pickup"),
        F.col("duration").cast("decimal(9,2)").alias("duration"),
        F.round("speed", 1).cast("double").alias("average_speed"),
        size.cast("bigint").alias("pizza_count"))


def net_profit(rows: DataFrame, deliveries: DataFrame, prices: Mapping[int, int] = PRICES,
               default: int = DEFAULT_PRICE, pay_per_km: str = PAY_PER_KM,
               as_written: bool = False) -> DataFrame:
    """Revenue less courier pay per km, both rounded half up to 2 places.

    Default: revenue of delivered items; pay for each distinct delivered
    courier row with a distance, once. ``as_written``: pairs rows times
    delivered courier rows, with the order's distance paid once per pairs row.
    """
    rate = F.lit(pay_per_km).cast("decimal(5,2)")
    if as_written:
        pairs = rows.groupBy("order_id").agg(
            F.count(F.lit(1)).alias("c"), F.sum(price_of("pizza_id", prices, default)).alias("value"))
        couriers = courier_rows_per_order(deliveries).where(F.col("delivered_rows") > 0)
        totals = pairs.join(couriers, "order_id").agg(
            F.sum(F.col("value") * F.col("delivered_rows")).alias("revenue"),
            F.sum(F.col("delivered_km") * F.col("c")).alias("km"))
    else:
        earned = revenue(rows, deliveries, prices, default)
        paid_rows = (by_order(deliveries.where(is_delivered() & F.col("distance").isNotNull())).distinct()
                     .join(rows.select("order_id"), "order_id", "left_semi"))
        km = paid_rows.agg(F.sum("distance").alias("km"))
        totals = earned.transform(with_scalars, km).withColumnRenamed("earned_money", "revenue")
    pay = F.coalesce(F.col("km"), F.lit(0)) * rate
    return totals.select(
        F.coalesce(F.col("revenue"), F.lit(0)).cast("bigint").alias("revenue"),
        F.round(pay, 2).cast("decimal(38,2)").alias("runner_paid"),
        F.round(F.coalesce(F.col("revenue"), F.lit(0)) - pay, 2).cast("decimal(38,2)").alias("money_left"))
