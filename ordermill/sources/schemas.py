"""Declared schemas of the raw feeds.

Every field is nullable: the feeds carry no constraints, and cleaning decides
what a missing value means. Ids are 64-bit except the small product and
topping codes.
"""

from __future__ import annotations

from pyspark.sql.types import StructType

DELIVERY_FEEDS = {
    "runners": "runner_id BIGINT, registration_date DATE",
    "customer_orders": ("order_id BIGINT, customer_id BIGINT, pizza_id INT, "
                        "exclusions STRING, extras STRING, order_time TIMESTAMP_NTZ"),
    "runner_orders": ("order_id BIGINT, runner_id BIGINT, pickup_time STRING, "
                      "distance STRING, duration STRING, cancellation STRING"),
    "pizza_names": "pizza_id INT, pizza_name STRING",
    "pizza_recipes": "pizza_id INT, toppings STRING",
    "pizza_toppings": "topping_id INT, topping_name STRING",
    "ratings": "order_id BIGINT, rating INT",
}

LOYALTY_FEEDS = {
    "purchases": "customer_id STRING, order_date DATE, product_id INT",
    "menu": "product_id INT, product_name STRING, price DECIMAL(12,2)",
    "members": "customer_id STRING, join_date DATE",
}

FEEDS = {**DELIVERY_FEEDS, **LOYALTY_FEEDS}


def schema_of(name: str) -> StructType:
    """The declared schema of feed ``name`` as a ``StructType``."""
    return StructType.fromDDL(FEEDS[name])
