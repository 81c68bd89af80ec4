"""The working inputs every delivery job starts from, derived from the raw feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ordermill.operators import cleaning
from ordermill.sources import Feeds


class DeliveryInputs:
    """Cleaned views over one feed folder, built lazily.

    ``items`` has no record id (and so no shuffle); ``items_with_ids`` adds it.
    ``pairs`` is the exclusion-extra explosion of ``items``; ``counted_items`` has only the number of
    these rows for each item.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.feeds = Feeds(spark, folder)

    @property
    def customer_orders(self) -> DataFrame:
        return self.feeds.customer_orders

    @property
    def items(self) -> DataFrame:
        return cleaning.normalise_items(self.feeds.customer_orders)

    @property
    def items_with_ids(self) -> DataFrame:
        return cleaning.clean_order_items(self.feeds.customer_orders)

    @property
    def pairs(self) -> DataFrame:
        return cleaning.explode_order_modifiers(self.items)

    @property
    def counted_items(self) -> DataFrame:
        return cleaning.count_order_modifiers(self.items)

    @property
    def deliveries(self) -> DataFrame:
        return cleaning.clean_deliveries(self.feeds.runner_orders)

    @property
    def recipe(self) -> DataFrame:
        return cleaning.explode_recipes(self.feeds.pizza_recipes)

    def __getattr__(self, name: str) -> DataFrame:
        return getattr(self.feeds, name)
