"""Sketch-based reports for very large order feeds.

* ``approx_daily_customers``: distinct customers per day, by one rule for
  days of any size.
* ``approx_duration_quantiles``: monthly p50/p90/p99 from Greenwald-Khanna
  summaries (``percentile_approx``); every returned value is an observed one.
* ``heavy_customers``: customers holding a share of all items; counts come
  from a partial aggregation, so a hot customer costs one row per partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.operators.facts import is_delivered


def approx_daily_customers(items: DataFrame) -> DataFrame:
    """Distinct customers per calendar day of order_time; one row per day and customer is all that is shuffled."""
    daily = items.where(F.col("order_time").isNotNull()).select(F.to_date("order_time").alias("order_date"), "customer_id")
    return daily.distinct().groupBy("order_date").agg(F.count("customer_id").alias("customers"))


def approx_duration_quantiles(deliveries: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per month of pickup: delivered rows with a duration, and approximate p50, p90, p99."""
    rows = deliveries.where(is_delivered() & F.col("duration").isNotNull() & F.col("pickup_time").isNotNull())
    q = F.percentile_approx(F.col("duration").cast("double"), [0.5, 0.9, 0.99], accuracy)
    return (rows.groupBy(F.trunc(F.to_date("pickup_time"), "month").alias("month"))
            .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("month", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                    F.col("_q")[2].alias("p99")))


def heavy_customers(items: DataFrame, share: float = 0.01) -> DataFrame:
    """Customers with at least ``share`` of all item rows, with their item counts."""
    counts = items.groupBy("customer_id").agg(F.count(F.lit(1)).alias("items"))
    total = items.select(F.count(F.lit(1))).scalar()
    return counts.where(F.col("items") >= total * F.lit(share))
