"""Cleaning of the raw delivery feeds into typed working tables.

* ``clean_order_items``  - ordered items with missing lists normalised and a record id.
* ``explode_order_modifiers`` - one row per item, exclusion element and extra element.
* ``clean_deliveries``   - the courier feed typed: pickup time, km, minutes, cancellation.
* ``explode_recipes``    - one row per product and listed topping id.

Cleaning never deduplicates: identical ordered items are separate items, and
a re-sent courier row stays a row until ``merge_deliveries`` collapses it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordermill.functions import id_list, missing_to_null, parse_timestamp, strip_units

MAX_ITEMS_PER_ORDER = 999

ITEM_COLUMNS = ["order_id", "customer_id", "pizza_id", "exclusions", "extras", "order_time"]


def normalise_items(customer_orders: DataFrame) -> DataFrame:
    """Ordered items with '' / 'null' modifier lists as NULL; no record id, no shuffle."""
    return customer_orders.select(
        "order_id", "customer_id", "pizza_id",
        missing_to_null("exclusions").alias("exclusions"),
        missing_to_null("extras").alias("extras"),
        "order_time",
    )


def clean_order_items(customer_orders: DataFrame) -> DataFrame:
    """Items with a record id: ``order_id * 1000 + n``.

    ``n`` numbers the items of an order from 1 by pizza_id, then cleaned
    exclusions, then cleaned extras (NULLs first, text in binary order), and
    finally customer_id and order_time, so that only identical items tie and
    the id is repeatable whatever the partitioning. The window is partitioned
    by order, whose item count is bounded; an order with more than 999 items
    fails the job rather than produce colliding ids. When only other columns
    are used downstream, Catalyst prunes the window and its shuffle away.
    """
    items = normalise_items(customer_orders)
    n = F.row_number().over(
        Window.partitionBy("order_id").orderBy(
            F.col("pizza_id").asc_nulls_first(),
            F.col("exclusions").asc_nulls_first(),
            F.col("extras").asc_nulls_first(),
            F.col("customer_id").asc_nulls_first(),
            F.col("order_time").asc_nulls_first(),
        ))
    record_id = F.when(
        n > MAX_ITEMS_PER_ORDER,
        F.raise_error(F.concat(F.lit("order has more than 999 items: "), F.col("order_id").cast("string"))),
    ).otherwise(F.col("order_id") * 1000 + n)
    return items.select(record_id.cast("bigint").alias("record_id"), *ITEM_COLUMNS)


def explode_order_modifiers(items: DataFrame) -> DataFrame:
    """One row per item, exclusion element and extra element.

    A NULL list counts as one NULL element, so every item yields
    ``max(1, e) * max(1, x)`` rows. Elements are integers; junk becomes NULL.
    Two generators in one stage: no shuffle.
    """
    cols = [c for c in ["record_id", "order_id", "customer_id", "pizza_id"] if c in items.columns]
    return (items
            .withColumn("exclusions", F.explode_outer(id_list("exclusions")))
            .withColumn("extras", F.explode_outer(id_list("extras")))
            .select(*cols, "exclusions", "extras", "order_time"))


def count_order_modifiers(items: DataFrame) -> DataFrame:
    """Items with the number of rows that ``explode_order_modifiers`` would make of each, without making them.

    ``pairs`` counts them all, ``plain_pairs`` those with neither an exclusion nor an extra, and ``double_pairs``
    those with both.
    """
    # A missing list is one missing element; elements that aren't ids count as missing too.
    lists = [F.coalesce(id_list(name), F.array(F.lit(None).cast("int"))) for name in ("exclusions", "extras")]
    sizes = [F.size(elements).cast("bigint") for elements in lists]
    known = [F.size(F.array_compact(elements)).cast("bigint") for elements in lists]
    return items.select("order_id", "customer_id", "pizza_id", "order_time", (sizes[0] * sizes[1]).alias("pairs"),
                        ((sizes[0] - known[0]) * (sizes[1] - known[1])).alias("plain_pairs"), (known[0] * known[1]).alias("double_pairs"))


def clean_deliveries(runner_orders: DataFrame) -> DataFrame:
    """The courier feed typed, one row per feed row (repeats kept).

    Delivered means the cleaned ``cancellation`` is NULL.
    """
    return runner_orders.select(
        "order_id", "runner_id",
        parse_timestamp("pickup_time").alias("pickup_time"),
        strip_units("distance").alias("distance"),
        strip_units("duration").alias("duration"),
        missing_to_null("cancellation").alias("cancellation"),
    )


def explode_recipes(pizza_recipes: DataFrame) -> DataFrame:
    """One row per product and element of its topping list (ids as INT, junk as NULL)."""
    return pizza_recipes.select("pizza_id", F.explode(id_list("toppings")).alias("toppings"))


def _merge_order() -> list:
    """Ordering used to pick one row per order when distinct courier rows disagree."""
    return [
        F.col("pickup_time").isNull().asc(),
        F.col("pickup_time").desc_nulls_last(),
        F.col("runner_id").desc_nulls_last(),
        F.col("distance").desc_nulls_last(),
        F.col("duration").desc_nulls_last(),
        F.col("cancellation").asc_nulls_first(),
    ]


def one_row_per_order(deliveries: DataFrame) -> DataFrame:
    """Keep one cleaned courier row per order_id.

    The kept row is the first under a total order of the row values, so the
    choice is the same whatever set of copies is seen: merging a feed twice,
    or a subset of it after the full feed, changes nothing. ``row_number() = 1``
    is planned with a partial per-partition top-1 before the shuffle.
    """
    w = Window.partitionBy("order_id").orderBy(*_merge_order())
    return (deliveries.withColumn("_rank", F.row_number().over(w))
            .where(F.col("_rank") == 1).drop("_rank"))
