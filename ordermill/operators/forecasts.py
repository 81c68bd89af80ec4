"""Topping demand forecast: expected daily quantities for the coming weeks, with a back-test on the latest ones.

A forecast is a topping's recent mean times the share that weekdays usually have. How many days count as recent is
decided by how well each choice would have done in the weeks before the forecast starts, so growing demand
is followed and steady demand is averaged over a long time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.operators.joins import with_scalars

HORIZON = 28
#: Days over which demand may be averaged.
MEMORIES = [28, 91, 364]


def demand_history(demand: DataFrame, items: DataFrame, pizza_toppings: DataFrame) -> DataFrame:
    """Quantity of every topping on every day from the first order to the last, 0 on days without demand.

    A row for each topping and day, so its size doesn't depend on the number of orders.
    """
    days = items.agg(F.to_date(F.min("order_time")).alias("first"), F.to_date(F.max("order_time")).alias("last"))
    return (pizza_toppings.transform(with_scalars, days)
            .select("topping_id", "topping_name", F.explode(F.sequence("first", "last")).alias("demand_date"))
            .join(demand, ["topping_id", "demand_date"], "left")
            .withColumn("quantity", F.coalesce("quantity", F.lit(0)).cast("double")))


def _forecasts(history: DataFrame) -> DataFrame:
    """Forecasts by each memory from three starts: ``start`` 0 after the last day, 1 and 2 one and two horizons earlier.

    A start uses no day that it forecasts. ``quantity`` is what came of it, missing for days to come.
    """
    last = history.agg(F.max("demand_date").alias("last"))
    starts = F.explode(F.array(*map(F.lit, range(3)))).alias("start")
    dated = history.transform(with_scalars, last).select("*", starts).withColumn(
        "day", F.datediff("demand_date", "last") + F.col("start") * HORIZON)  # 1 is the first day of the forecast
    known = dated.where("day <= 0")
    levels = (known.select("*", F.explode(F.array(*map(F.lit, MEMORIES))).alias("memory")).where(F.col("day") > -F.col("memory"))
              .groupBy("topping_id", "start", "memory").agg(F.avg("quantity").alias("level")))
    recent = known.where(F.col("day") > -max(MEMORIES)).withColumn("weekday", F.dayofweek("demand_date"))
    usual = recent.groupBy("start").agg(F.avg("quantity").alias("usual"))
    weekdays = (recent.groupBy("start", "weekday").agg(F.avg("quantity").alias("on_day")).join(usual, "start")
                .select("start", "weekday", F.coalesce(F.try_divide("on_day", "usual"), F.lit(1.0)).alias("factor")))
    coming = (history.select("topping_id", "topping_name").distinct().transform(with_scalars, last)
              .select("topping_id", "topping_name", F.explode(F.transform(F.sequence(F.lit(1), F.lit(HORIZON)), lambda n: F.date_add("last", n)))
                      .alias("demand_date"), F.lit(0).alias("start"), F.lit(None).cast("double").alias("quantity")))
    wanted = dated.where(F.col("day").between(1, HORIZON)).select(coming.columns).union(coming).withColumn("weekday", F.dayofweek("demand_date"))
    memories = F.explode(F.array(*map(F.lit, MEMORIES))).alias("memory")
    return (wanted.select("*", memories).join(levels, ["topping_id", "start", "memory"], "left").join(weekdays, ["start", "weekday"], "left")
            .withColumn("expected_quantity", F.coalesce("level", F.lit(0.0)) * F.coalesce("factor", F.lit(1.0))))


def demand_forecast(history: DataFrame) -> DataFrame:
    """Expected quantity of each topping on the last ``HORIZON`` days (the back-test) and the next ones.

    Returns ``topping_id``, ``topping_name``, ``demand_date``, ``expected_quantity`` and ``quantity``, which is missing
    for days to come. The back-test uses days before it only, for the choice of the memory too. Where history is
    too short for a choice, the longest memory counts.
    """
    forecasts = _forecasts(history)
    errors = forecasts.where("start > 0").groupBy("start", "memory").agg(F.sum(F.abs(F.col("expected_quantity") - F.col("quantity"))).alias("error"))
    best = errors.groupBy((F.col("start") - 1).alias("start")).agg(F.min_by("memory", F.struct("error", -F.col("memory"))).alias("best"))
    return (forecasts.where("start < 2").join(best, "start", "left").where(F.col("memory") == F.coalesce("best", F.lit(max(MEMORIES))))
            .select("topping_id", "topping_name", "demand_date", "expected_quantity", "quantity"))


def forecast_errors(forecast: DataFrame, history: DataFrame) -> DataFrame:
    """One row: summed absolute error of the back-test, and that of each topping's mean over all days before it."""
    tested = forecast.where("quantity IS NOT NULL")
    begin = tested.agg(F.min("demand_date").alias("begin"))
    means = (history.transform(with_scalars, begin).where(F.col("demand_date") < F.col("begin"))
             .groupBy("topping_id").agg(F.avg("quantity").alias("mean")))
    return tested.join(means, "topping_id", "left").agg(
        F.sum(F.abs(F.col("expected_quantity") - F.col("quantity"))).alias("model_error"),
        F.sum(F.abs(F.coalesce("mean", F.lit(0.0)) - F.col("quantity"))).alias("mean_baseline_error"))
