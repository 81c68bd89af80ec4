"""Reports over time: courier shifts, unusual order hours and the load of the kitchen.

Rows are first put together per day, hour or instant, so that no window has to sort more of them than a day, an hour
or a calendar holds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermill.operators.facts import is_delivered
from ordermill.operators.joins import with_scalars

SHIFT_GAP = "4 hours"
MAX_PREPARATION = "24 hours"


def _grouped_by_gaps(rows: DataFrame, keys: list[str], gap: str, *sums: Column) -> DataFrame:
    """Rows ``first``, ``last``, ``end`` of each key put together where less than ``gap`` lies between them."""
    order = Window.partitionBy(*keys).orderBy("first", "last")
    opens = F.coalesce(F.col("first") - F.lag("last").over(order) >= F.expr(f"interval {gap}"), F.lit(True))
    numbered = rows.withColumn("opens", opens.cast("int")).withColumn("shift", F.sum("opens").over(order))
    return numbered.groupBy(*keys, "shift").agg(F.min("first").alias("first"), F.max("last").alias("last"), F.max("end").alias("end"), *sums).drop("shift")


def courier_shifts(merged: DataFrame, gap: str = SHIFT_GAP) -> DataFrame:
    """Shifts of each courier: deliveries picked up less than ``gap`` after the one before.

    ``merged`` has one courier row per order. A shift ends when its last customer is served. The deliveries of each
    day are put together first and the parts of neighbouring days after that, so shifts may pass midnight.
    """
    seconds = F.when(F.col("duration") > 0, F.col("duration") * 60).otherwise(0).cast("decimal(18,6)")
    served = F.col("pickup_time") + F.make_dt_interval(secs=seconds)
    rows = merged.where(is_delivered() & F.col("pickup_time").isNotNull()).select(
        "runner_id", F.to_date("pickup_time").alias("day"), F.col("pickup_time").alias("first"), F.col("pickup_time").alias("last"),
        served.alias("end"), F.lit(1).alias("deliveries"), F.coalesce("distance", F.lit(0)).alias("km"))
    sums = F.sum("deliveries").alias("deliveries"), F.sum("km").alias("km")
    shifts = _grouped_by_gaps(_grouped_by_gaps(rows, ["runner_id", "day"], gap, *sums), ["runner_id"], gap, *sums)
    return shifts.select("runner_id", F.col("first").alias("shift_start"), F.col("end").alias("shift_end"), "deliveries",
                         F.col("km").cast("decimal(19,2)").alias("km"))


def _hour(time: Column | str) -> Column:
    return F.date_trunc("hour", time).cast("timestamp_ntz")


def order_volume_alerts(items: DataFrame, weeks: int = 8, sigmas: float = 5.0) -> DataFrame:
    """Hours with far more or far fewer orders than usual.

    Usual is the median of the same hour in the ``weeks`` weeks before. An hour is reported if its orders differ from
    that by more than ``sigmas`` times its square root, at least ``sigmas``. The first weeks, which have no full
    baseline, and the hour of the latest order, which may not be over, are not judged.
    """
    placed = items.groupBy("order_id").agg(F.min("order_time").alias("order_time")).where("order_time IS NOT NULL")
    counts = placed.groupBy(_hour("order_time").alias("hour_start")).agg(F.count(F.lit(1)).alias("orders"))
    span = counts.agg(F.min("hour_start").alias("first"), F.max("hour_start").alias("last"))
    # One row per calendar hour, so that hours without orders count as 0.
    hours = (span.select("first", "last", F.explode(F.sequence("first", "last", F.expr("interval 1 hour"))).alias("hour_start"))
             .join(counts, "hour_start", "left").withColumn("orders", F.coalesce("orders", F.lit(0))))
    later = F.explode(F.transform(F.sequence(F.lit(1), F.lit(weeks)), lambda k: F.col("hour_start") + F.make_dt_interval(days=k * 7)))
    usual = (hours.select(later.alias("hour_start"), "orders").groupBy("hour_start")
             .agg(F.median("orders").alias("expected"), F.count(F.lit(1)).alias("known")).where(F.col("known") == weeks))
    limit = sigmas * F.sqrt(F.greatest("expected", F.lit(1.0)))
    return (hours.join(usual, "hour_start").where((F.col("hour_start") < F.col("last")) & (F.abs(F.col("orders") - F.col("expected")) > limit))
            .select("hour_start", "orders", "expected"))


def kitchen_load(items: DataFrame, merged: DataFrame) -> DataFrame:
    """The most orders and items in preparation at one instant, for each hour with an order in preparation.

    An order is in preparation from its time to its pickup, the latter excluded. Only delivered orders picked
    up within a day count. Each order adds to every hour that it touches; within an hour, changes are summed for
    each instant before they are added up in order.
    """
    placed = items.groupBy("order_id").agg(F.min("order_time").alias("start"), F.count(F.lit(1)).alias("items"))
    ready = merged.where(is_delivered()).select("order_id", F.col("pickup_time").alias("end"))
    busy = placed.join(ready, "order_id").where(
        (F.col("end") > F.col("start")) & (F.col("end") <= F.col("start") + F.expr(f"interval {MAX_PREPARATION}")))
    hours = F.explode(F.sequence(_hour("start"), _hour(F.col("end") - F.expr("interval 1 microsecond")), F.expr("interval 1 hour")))
    parts = busy.select("*", hours.alias("hour_start"))
    change = lambda time, sign: F.struct(time.alias("instant"), F.lit(sign).alias("orders"), (sign * F.col("items")).alias("items"))
    begins = change(F.greatest("start", "hour_start"), 1)
    changes = (parts.select("hour_start", F.explode(F.array(begins, change(F.col("end"), -1))).alias("change")).select("hour_start", "change.*")
               .where(F.col("instant") < F.col("hour_start") + F.expr("interval 1 hour"))
               .groupBy("hour_start", "instant").agg(F.sum("orders").alias("orders"), F.sum("items").alias("items")))
    so_far = Window.partitionBy("hour_start").orderBy("instant")
    return (changes.select("hour_start", F.sum("orders").over(so_far).alias("orders"), F.sum("items").over(so_far).alias("items"))
            .groupBy("hour_start").agg(F.max("orders").alias("peak_orders"), F.max("items").alias("peak_items")))


def courier_payroll(items: DataFrame, merged: DataFrame, per_km: str = "0.30") -> DataFrame:
    """Monthly pay per courier: each delivered order of ``items`` once, by the kilometres of its courier row.

    Deliveries without a pickup time are paid under a missing month; pay is rounded half up after summing.
    """
    paid = merged.where(is_delivered()).join(items, "order_id", "left_semi")
    km = F.coalesce(F.sum("distance"), F.lit(0)).cast("decimal(19,2)")
    return (paid.groupBy("runner_id", F.trunc(F.to_date("pickup_time"), "month").alias("pay_month"))
            .agg(F.count(F.lit(1)).alias("deliveries"), km.alias("km"))
            .withColumn("pay", F.round(F.col("km") * F.lit(per_km).cast("decimal(9,4)"), 2).cast("decimal(19,2)")))
