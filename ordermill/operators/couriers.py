"""Courier and customer-experience reports.

Defaults answer each question per order or per delivery. ``as_written=True``
variants weight by exclusion-extra pairs rows times courier rows, as the legacy
reports did; they take the pairs table in place of the items table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.functions import mean_half_up, minutes_between, ratio_half_up, sunday_week
from ordermill.operators.facts import (
    by_order,
    is_delivered,
    courier_rows_per_order,
    order_customers,
    order_sizes,
)

KM_SCALE = 2  # fraction digits of cleaned distance and duration


def signups_by_week(runners: DataFrame) -> DataFrame:
    """Couriers per Sunday-based week-of-year number; years are not distinguished."""
    return (runners.groupBy(sunday_week("registration_date").alias("week_of_registration"))
            .agg(F.count(F.lit(1)).alias("number_of_runner")))


def signups_by_period(runners: DataFrame, anchor: str = "2021-01-01") -> DataFrame:
    """Couriers per seven-day period counted from ``anchor`` (its own week is 1)."""
    days = F.datediff("registration_date", F.to_date(F.lit(anchor)))
    week = (F.floor(days / 7) + 1).cast("int")
    return runners.groupBy(week.alias("week_of_registration")).agg(F.count(F.lit(1)).alias("number_of_runner"))


def _pickup_minutes_per_order(items: DataFrame, deliveries: DataFrame, distinct_rows: bool = False) -> DataFrame:
    """Distinct courier rows with a pickup, each with minutes from the order's first item.

    ``distinct_rows``: ``deliveries`` already holds distinct rows.
    """
    rows = by_order(deliveries.where(F.col("pickup_time").isNotNull()))
    rows = rows if distinct_rows else rows.distinct()
    firsts = order_sizes(items).select("order_id", "first_order_time")
    return (rows.join(firsts, "order_id")
            .withColumn("minutes", minutes_between("first_order_time", "pickup_time")))


def avg_pickup_minutes(items: DataFrame, deliveries: DataFrame, as_written: bool = False) -> DataFrame:
    """Per courier, mean whole minutes from order to pickup, rounded half up to 2 places.

    Default: each distinct courier row of a known order counts once.
    ``as_written``: every pairs row times every courier row of its order.
    """
    if not as_written:
        per_row = _pickup_minutes_per_order(items, deliveries)
        return (per_row.groupBy("runner_id")
                .agg(ratio_half_up(F.sum("minutes"), F.count(F.lit(1)), 2).alias("avg_arrive_time_to_hq")))
    pairs = items.groupBy("order_id", "order_time").agg(F.count(F.lit(1)).alias("c"))
    pickups = (by_order(deliveries.where(F.col("pickup_time").isNotNull()))
               .groupBy("order_id", "runner_id", "pickup_time").agg(F.count(F.lit(1)).alias("k")))
    weight = F.col("c") * F.col("k")
    return (pairs.join(pickups, "order_id")
            .withColumn("minutes", minutes_between("order_time", "pickup_time"))
            .groupBy("runner_id")
            .agg(ratio_half_up(F.sum(F.col("minutes") * weight), F.sum(weight), 2).alias("avg_arrive_time_to_hq")))


def prep_times(items: DataFrame, deliveries: DataFrame, as_written: bool = False) -> DataFrame:
    """Per picked-up order: size and whole minutes from first order time to first pickup.

    Default: size is the order's item count. ``as_written``: size is pairs
    rows times courier rows with a pickup.
    """
    sizes = order_sizes(items)
    pickups = (courier_rows_per_order(deliveries).where(F.col("pickup_rows") > 0)
               .select("order_id", "pickup_rows", "first_pickup"))
    size = (F.col("rows") * F.col("pickup_rows")) if as_written else F.col("rows")
    return (sizes.join(pickups, "order_id")
            .select("order_id", size.cast("bigint").alias("pizza_count"),
                    minutes_between("first_order_time", "first_pickup").alias("minutes")))


def prep_time_by_size(items: DataFrame, deliveries: DataFrame, as_written: bool = False) -> DataFrame:
    """Preparation minutes per order size.

    Default: mean minutes, rounded half up to 2 places. ``as_written``: the
    smallest minutes among orders of that size.
    """
    per_order = prep_times(items, deliveries, as_written).groupBy("pizza_count")
    if as_written:
        return per_order.agg(F.min("minutes").alias("order_prep_time"))
    return per_order.agg(ratio_half_up(F.sum("minutes"), F.count(F.lit(1)), 2).alias("order_prep_time"))


def pearson(x: F.Column, y: F.Column) -> F.Column:
    """Sample Pearson correlation; NULL for fewer than 2 rows or a constant variable."""
    return F.try_divide(F.covar_samp(x, y), F.stddev_samp(x) * F.stddev_samp(y))


def prep_time_correlation(items: DataFrame, deliveries: DataFrame, as_written: bool = False) -> DataFrame:
    """Correlation of order size and preparation minutes over picked-up orders, 6 places."""
    per_order = prep_times(items, deliveries, as_written).where(F.col("minutes").isNotNull())
    r = pearson(F.col("pizza_count").cast("double"), F.col("minutes").cast("double"))
    return per_order.agg(F.round(r, 6).alias("pearson_r"))


def avg_distance_per_customer(items: DataFrame, deliveries: DataFrame, as_written: bool = False) -> DataFrame:
    """Per customer, mean km, rounded half up to 2 places.

    Default: each distinct courier row with a distance counts once for each
    customer of its order. ``as_written``: every pairs row times every
    courier row of its order, NULL when none of them has a distance.
    """
    if not as_written:
        rows = by_order(deliveries.where(F.col("distance").isNotNull())).distinct()
        per_customer = rows.join(order_customers(items), "order_id").groupBy("customer_id")
        return per_customer.agg(
            mean_half_up(F.sum("distance"), F.count(F.lit(1)), 2, KM_SCALE).alias("avg_distance"))
    pairs = items.groupBy("order_id", "customer_id").agg(F.count(F.lit(1)).alias("c"))
    couriers = courier_rows_per_order(deliveries).select("order_id", "km", "km_rows")
    joined = pairs.join(couriers, "order_id")
    return joined.groupBy("customer_id").agg(
        mean_half_up(F.sum(F.col("km") * F.col("c")), F.sum(F.col("km_rows") * F.col("c")), 2, KM_SCALE)
        .alias("avg_distance"))


def delivery_time_range(deliveries: DataFrame) -> DataFrame:
    """Longest minus shortest duration, exactly; NULL without durations."""
    return deliveries.agg((F.max("duration") - F.min("duration")).cast("decimal(10,2)").alias("difference"))


def _speed_m_per_s() -> F.Column:
    ok = F.col("duration").isNotNull() & (F.col("duration") != 0)
    return F.when(ok, F.col("distance") * 1000 / (F.col("duration") * 60))


def delivery_speed(items: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Mean speed (m/s, 2 places) per delivery with a distance, for each customer of its order."""
    rows = by_order(deliveries.where(F.col("distance").isNotNull())).distinct()
    speeds = rows.groupBy("order_id", "runner_id").agg(F.avg(_speed_m_per_s()).alias("speed"))
    return (speeds.join(order_customers(items), "order_id")
            .select("customer_id", "runner_id", "order_id",
                    F.round("speed", 2).cast("double").alias("avg_speed_m_per_s")))


def runner_success_rate(deliveries: DataFrame) -> DataFrame:
    """Per courier, 100 x delivered rows / all rows, rounded half up to 4 places."""
    return deliveries.groupBy("runner_id").agg(
        ratio_half_up(F.count_if(is_delivered()) * 100, F.count(F.lit(1)), 4).alias("percentage"))


def courier_scorecard(runners: DataFrame, deliveries: DataFrame, items: DataFrame,
                      ratings: DataFrame) -> DataFrame:
    """One performance row per courier.

    Over the courier's distinct courier rows: assigned and delivered counts,
    success percentage (2 places), mean pickup minutes (as
    ``avg_pickup_minutes``), mean km/h over delivered rows with a positive
    duration (1 place), and the mean valid rating (1-5) of delivered orders,
    each distinct (order, rating) once (2 places).
    """
    # Distinct courier rows once, partitioned by order; every part below reuses them.
    rows = by_order(deliveries).distinct()
    positive = is_delivered() & (F.col("duration") > 0)
    kmh = F.when(positive, F.col("distance") * 60 / F.col("duration"))
    counts = rows.groupBy("runner_id").agg(
        F.count(F.lit(1)).alias("assigned"),
        F.count_if(is_delivered()).alias("delivered"),
        F.round(F.avg(kmh), 1).cast("double").alias("avg_speed_kmh"))
    pickup = (_pickup_minutes_per_order(items, rows, distinct_rows=True).groupBy("runner_id")
              .agg(ratio_half_up(F.sum("minutes"), F.count(F.lit(1)), 2).alias("avg_pickup_minutes")))
    valid = ratings.where(F.col("rating").between(1, 5)).select("order_id", "rating").distinct()
    delivered_orders = rows.where(is_delivered()).select("order_id", "runner_id").distinct()
    rating = (delivered_orders.join(valid, "order_id").groupBy("runner_id")
              .agg(ratio_half_up(F.sum("rating"), F.count(F.lit(1)), 2).alias("avg_rating")))
    return (runners.select("runner_id", "registration_date")
            .join(counts, "runner_id", "left")
            .join(pickup, "runner_id", "left")
            .join(rating, "runner_id", "left")
            .select("runner_id", "registration_date",
                    F.coalesce("assigned", F.lit(0)).cast("bigint").alias("assigned"),
                    F.coalesce("delivered", F.lit(0)).cast("bigint").alias("delivered"),
                    ratio_half_up(F.col("delivered") * 100, F.col("assigned"), 2).alias("success_pct"),
                    "avg_pickup_minutes", "avg_speed_kmh", "avg_rating"))


def courier_weekly_trend(items: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Per courier and week of pickup (weeks start on Monday): delivered orders, mean
    pickup minutes (2 places) and mean km/h over rows with a positive duration (1 place).

    Over distinct delivered courier rows of known orders with a pickup time;
    minutes run from the order's first order time.
    """
    rows = by_order(deliveries.where(is_delivered() & F.col("pickup_time").isNotNull())).distinct()
    firsts = order_sizes(items).select("order_id", "first_order_time")
    kmh = F.when(F.col("duration") > 0, F.col("distance") * 60 / F.col("duration"))
    return (rows.join(firsts, "order_id")
            .withColumn("minutes", minutes_between("first_order_time", "pickup_time"))
            .groupBy("runner_id", F.to_date(F.date_trunc("week", "pickup_time")).alias("week_start"))
            .agg(F.count_distinct("order_id").alias("delivered_orders"),
                 ratio_half_up(F.sum("minutes"), F.count(F.lit(1)), 2).alias("avg_pickup_minutes"),
                 F.round(F.avg(kmh), 1).cast("double").alias("avg_speed_kmh")))
