"""Loyalty-programme reports over purchases, the menu and member enrolments.

Customer ids are compared exactly as stored ('CU1', 'cu1' and 'CU1 ' are three
customers). One customer may hold a large share of all purchases:

* sums and counts per customer are plain aggregations, whose map-side
  partial aggregation reduces a hot customer to one row per task before
  the shuffle;
* reports that join purchases to members, or rank within a customer, first
  collapse purchases into *purchase lines* - one row per (customer, day,
  product) with a count - so per-customer work is bounded by days x
  products, whatever the skew.
"""

from __future__ import annotations

import string
from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordermill.operators.joins import with_scalars


def purchase_lines(purchases: DataFrame) -> DataFrame:
    """(customer_id, order_date, product_id, n): identical purchases counted, not dropped."""
    return (purchases.groupBy("customer_id", "order_date", "product_id")
            .agg(F.count(F.lit(1)).alias("n")))


def priced(purchases: DataFrame, menu: DataFrame) -> DataFrame:
    """Purchases with menu name and price; products not on the menu drop out.

    The menu is a dimension table: Catalyst broadcasts it when its size is
    under the broadcast threshold and falls back to a shuffle join otherwise.
    """
    return purchases.join(menu, "product_id")


def priced_lines(purchases: DataFrame, menu: DataFrame) -> DataFrame:
    """Purchase lines with menu name and price; products not on the menu drop out.

    The menu is a dimension table: Catalyst broadcasts it when its size is
    under the broadcast threshold and falls back to a shuffle join otherwise.
    """
    return purchase_lines(purchases).join(menu, "product_id")


def first_join_dates(members: DataFrame) -> DataFrame:
    """A member's join date: the earliest of their enrolment rows."""
    return members.groupBy("customer_id").agg(F.min("join_date").alias("join_date"))


def customer_spend(purchases: DataFrame, menu: DataFrame) -> DataFrame:
    """Total spent per customer at menu prices."""
    return (priced(purchases, menu).groupBy("customer_id")
            .agg(F.sum("price").cast("decimal(22,2)").alias("total_sales")))


def customer_visit_days(purchases: DataFrame) -> DataFrame:
    """Distinct purchase days per customer, whatever the product."""
    return (purchases.groupBy("customer_id")
            .agg(F.count_distinct("order_date").alias("no_of_days_visited")))


def first_purchase(purchases: DataFrame, menu: DataFrame) -> DataFrame:
    """Products bought on the earliest purchase date of the whole table.

    Customers who started later are absent; see ``first_purchase_by_customer``
    for each customer's own first day.
    """
    rows = priced(purchases, menu)
    first_day = rows.select(F.min("order_date")).scalar()
    return (rows.where(F.col("order_date") == first_day)
            .select("customer_id", "product_name").distinct())


def _first_day_products(rows: DataFrame) -> DataFrame:
    # A name's first day is enough: the window then sees a row per name and customer. A missing date comes before all others.
    first_day = F.when(F.count("order_date") == F.count(F.lit(1)), F.min("order_date"))
    names = rows.groupBy("customer_id", "product_name").agg(first_day.alias("order_date"))
    first = F.rank().over(Window.partitionBy("customer_id").orderBy("order_date"))
    return (names.withColumn("_r", first).where(F.col("_r") == 1)
            .select("customer_id", "product_name"))


def first_purchase_by_customer(purchases: DataFrame, menu: DataFrame) -> DataFrame:
    """Products each customer bought on their own first purchase day."""
    return _first_day_products(priced(purchases, menu))


def product_counts(purchases: DataFrame, menu: DataFrame) -> DataFrame:
    """(customer_id, product_name, order_count); products sharing a name count together."""
    return (priced(purchases, menu).groupBy("customer_id", "product_name")
            .agg(F.count(F.lit(1)).alias("order_count")))


def top_product(purchases: DataFrame, menu: DataFrame, k: int = 1) -> DataFrame:
    """The ``k`` most purchased names overall, ties by name in binary order."""
    counts = (priced(purchases, menu).groupBy("product_name")
              .agg(F.count(F.lit(1)).alias("times_purchased")))
    return (counts.orderBy(F.desc("times_purchased"), F.asc("product_name")).limit(k)
            .select(F.col("product_name").alias("most_purchased_item"), "times_purchased"))


def _favourites(counts: DataFrame) -> DataFrame:
    best = F.rank().over(Window.partitionBy("customer_id").orderBy(F.desc("order_count")))
    return (counts.withColumn("_r", best).where(F.col("_r") == 1)
            .select("customer_id", "product_name", "order_count"))


def favourite_products(purchases: DataFrame, menu: DataFrame) -> DataFrame:
    """Each customer's most purchased names, all ties kept."""
    return _favourites(product_counts(purchases, menu))


def _member_lines(purchases: DataFrame, menu: DataFrame, members: DataFrame) -> DataFrame:
    # Purchase lines bound the rows per member; join dates are broadcast when their count allows.
    return priced_lines(purchases, menu).join(first_join_dates(members), "customer_id")


def first_purchase_as_member(purchases: DataFrame, menu: DataFrame, members: DataFrame) -> DataFrame:
    """Each member's first purchase on or after joining; ties by smallest product_id."""
    lines = _member_lines(purchases, menu, members).where(F.col("order_date") >= F.col("join_date"))
    first = F.min(F.struct("order_date", "product_id", "product_name"))
    return (lines.groupBy("customer_id").agg(first.alias("_f"))
            .select("customer_id", F.col("_f.product_name").alias("product_name")))


def last_purchase_before_member(purchases: DataFrame, menu: DataFrame, members: DataFrame) -> DataFrame:
    """Each member's last purchase strictly before joining; ties by smallest product_id."""
    lines = _member_lines(purchases, menu, members).where(F.col("order_date") < F.col("join_date"))
    last = F.max(F.struct(F.col("order_date"), (-F.col("product_id")).alias("neg_id"), F.col("product_name")))
    return (lines.groupBy("customer_id").agg(last.alias("_l"))
            .select("customer_id", F.col("_l.product_name").alias("product_name")))


def pre_member_spend(purchases: DataFrame, menu: DataFrame, members: DataFrame) -> DataFrame:
    """Items bought and amount spent by each member before joining."""
    lines = _member_lines(purchases, menu, members).where(F.col("order_date") < F.col("join_date"))
    return lines.groupBy("customer_id").agg(
        F.sum("n").alias("total_item"),
        F.sum(F.col("price") * F.col("n")).cast("decimal(22,2)").alias("amount"))


def _points(price: F.Column, n: F.Column, factor: F.Column) -> F.Column:
    return price * (n * factor)


def loyalty_points(purchases: DataFrame, menu: DataFrame, rate: int = 10,
                   bonus_ids: Iterable[int] = (1,), multiplier: int = 2) -> DataFrame:
    """Points per customer: ``rate`` per currency unit, times ``multiplier`` for bonus products."""
    factor = F.when(F.col("product_id").isin(*bonus_ids), F.lit(rate * multiplier)).otherwise(F.lit(rate))
    return (priced(purchases, menu).groupBy("customer_id")
            .agg(F.sum(F.col("price") * factor).cast("decimal(38,2)").alias("total_points")))


def promo_points(purchases: DataFrame, menu: DataFrame, members: DataFrame, cutoff: str = "2025-01-31",
                 promo_days: int = 7, rate: int = 10, bonus_ids: Iterable[int] = (1,),
                 multiplier: int = 2) -> DataFrame:
    """Member points from the join day to ``cutoff`` inclusive.

    Bonus products and every purchase in the first ``promo_days`` days of
    membership earn ``multiplier`` times; the two bonuses do not stack.
    """
    day = F.col("order_date")
    lines = _member_lines(purchases, menu, members).where(
        (day >= F.col("join_date")) & (day <= F.to_date(F.lit(cutoff))))
    doubled = F.col("product_id").isin(*bonus_ids) | (day <= F.date_add("join_date", promo_days - 1))
    factor = F.when(doubled, F.lit(rate * multiplier)).otherwise(F.lit(rate))
    return (lines.groupBy("customer_id")
            .agg(F.sum(_points(F.col("price"), F.col("n"), factor)).cast("decimal(38,2)").alias("points")))


def _flagged(purchases: DataFrame, menu: DataFrame, members: DataFrame, join_day_counts: bool,
             members_only: bool) -> DataFrame:
    # Row-level output: purchases are joined as rows. Join dates (one row per
    # member) are broadcast when their count allows; beyond that the join
    # shuffles and AQE's skew-join handling splits a hot member's partition.
    priced = purchases.join(menu, "product_id")
    joined = priced.join(first_join_dates(members), "customer_id",
                         "inner" if members_only else "left")
    day, joined_on = F.col("order_date"), F.col("join_date")
    after = (day >= joined_on) if join_day_counts else (day > joined_on)
    member = F.when(F.col("join_date").isNotNull() & after, F.lit("Y")).otherwise(F.lit("N"))
    return joined.select("customer_id", "order_date", "product_name", "price", member.alias("member"))


def member_flagged_sales(purchases: DataFrame, menu: DataFrame, members: DataFrame,
                         as_written: bool = False) -> DataFrame:
    """Purchases with name, price and a Y/N membership flag.

    By default every customer appears and the join day counts as membership.
    ``as_written=True`` gives the legacy report: members only, and 'Y' only
    strictly after the join day.
    """
    return _flagged(purchases, menu, members, join_day_counts=not as_written, members_only=as_written)


def member_ranked_sales(purchases: DataFrame, menu: DataFrame, members: DataFrame,
                        as_written: bool = False) -> DataFrame:
    """``member_flagged_sales`` rows plus the dense rank of each 'Y' row's date per customer.

    Ranks are computed on the distinct (customer, date) pairs of 'Y' rows -
    at most one row per customer and day - and joined back on both columns,
    so neither the window nor the join is keyed by customer alone.
    """
    flagged = member_flagged_sales(purchases, menu, members, as_written)
    days = flagged.where(F.col("member") == "Y").select("customer_id", "order_date").distinct()
    ranked = days.withColumn(
        "ranking", F.row_number().over(Window.partitionBy("customer_id").orderBy("order_date")).cast("int"))
    return (flagged.join(ranked, ["customer_id", "order_date"], "left")
            .select("customer_id", "order_date", "product_name", "price", "member",
                    F.when(F.col("member") == "Y", F.col("ranking")).alias("ranking")))


def customer_profiles(purchases: DataFrame, menu: DataFrame, members: DataFrame,
                      rate: int = 10, bonus_ids: Iterable[int] = (1,), multiplier: int = 2) -> DataFrame:
    """One row per customer found in purchases or members.

    Spend, visit days, points, join date, first-day items and favourite items.
    Every part is summed up from the purchases as they are read, by no more
    columns than it needs, so that each shuffle moves partial results. All
    parts have one row per customer: the joins between them are one-to-one
    and skew-free.
    """
    factor = F.when(F.col("product_id").isin(*bonus_ids), F.lit(rate * multiplier)).otherwise(F.lit(rate))
    # Purchases without a customer id count towards nobody's money, and members need not have bought anything.
    price = F.when(F.col("customer_id").isNotNull(), F.col("price"))
    sales = purchases.join(menu, "product_id", "left").select(
        "customer_id", price.alias("price"), _points(price, F.lit(1), factor).alias("points"))
    everyone = sales.unionByName(members.select("customer_id"), allowMissingColumns=True).groupBy("customer_id").agg(
        F.sum("price").cast("decimal(22,2)").alias("total_sales"), F.sum("points").cast("decimal(38,2)").alias("total_points"))
    visits = purchase_lines(purchases).groupBy("customer_id").agg(F.count_distinct("order_date").alias("visit_days"))
    joined = first_join_dates(members)
    firsts = (_first_day_products(priced(purchases, menu)).groupBy("customer_id")
              .agg(F.array_sort(F.collect_set("product_name")).alias("first_items")))
    favourites = (_favourites(product_counts(purchases, menu)).groupBy("customer_id")
                  .agg(F.array_sort(F.collect_set("product_name")).alias("favourite_items")))
    empty = F.array().cast("array<string>")
    return (everyone
            .join(visits, "customer_id", "left")
            .join(joined, "customer_id", "left")
            .join(firsts, "customer_id", "left")
            .join(favourites, "customer_id", "left")
            .select("customer_id",
                    F.coalesce("total_sales", F.lit(0).cast("decimal(22,2)")).alias("total_sales"),
                    F.coalesce("visit_days", F.lit(0).cast("bigint")).alias("visit_days"),
                    F.coalesce("total_points", F.lit(0).cast("decimal(38,2)")).alias("total_points"),
                    "join_date",
                    F.coalesce("first_items", empty).alias("first_items"),
                    F.coalesce("favourite_items", empty).alias("favourite_items")))


def menu_monthly_sales(purchases: DataFrame, menu: DataFrame) -> DataFrame:
    """Per calendar month and menu product: items sold, revenue and distinct buyers.

    Buyers are counted from distinct (month, product, customer) triples, a
    partial aggregation that keeps a hot customer to one row per month and
    product.
    """
    rows = priced(purchases, menu).withColumn("month", F.trunc("order_date", "month"))
    return (rows.groupBy("month", "product_id", "product_name").agg(
        F.count(F.lit(1)).alias("items"),
        F.sum("price").cast("decimal(22,2)").alias("revenue"),
        F.count_distinct("customer_id").alias("buyers")))


def member_conversion(purchases: DataFrame, menu: DataFrame, members: DataFrame,
                      window_days: int = 30) -> DataFrame:
    """Per month of joining: members, and how many bought and how much they spent in the
    ``window_days`` days before joining and in the ``window_days`` days from the join day.
    """
    daily = (priced(purchases, menu).groupBy("customer_id", "order_date")
             .agg(F.sum("price").alias("spend")))
    joined = first_join_dates(members)
    day, start = F.col("order_date"), F.col("join_date")
    before = (day >= F.date_sub(start, window_days)) & (day < start)
    after = (day >= start) & (day < F.date_add(start, window_days))
    per_member = (joined.join(daily, "customer_id", "left").groupBy("customer_id", "join_date").agg(
        F.sum(F.when(before, F.col("spend"))).alias("spend_before"),
        F.sum(F.when(after, F.col("spend"))).alias("spend_after")))
    return (per_member.groupBy(F.trunc("join_date", "month").alias("join_month")).agg(
        F.count(F.lit(1)).alias("members"),
        F.count("spend_before").alias("active_before"),
        F.count("spend_after").alias("active_after"),
        F.coalesce(F.sum("spend_before"), F.lit(0)).cast("decimal(22,2)").alias("spend_before"),
        F.coalesce(F.sum("spend_after"), F.lit(0)).cast("decimal(22,2)").alias("spend_after")))


def standard_customer_id(col: str = "customer_id") -> F.Column:
    """The id without surrounding spaces and with a-z as A-Z, so that every spelling is one customer."""
    return F.translate(F.trim(F.col(col)), string.ascii_lowercase, string.ascii_uppercase).alias(col)


def known_purchases(purchases: DataFrame, menu: DataFrame) -> DataFrame:
    """Purchases of products on the menu under their standard customer id; repeated rows are separate purchases."""
    return (purchases.join(menu, "product_id", "left_semi")
            .select(standard_customer_id(), "order_date", "product_id"))


def unknown_purchases(purchases: DataFrame, menu: DataFrame) -> DataFrame:
    """Purchases without a product or of one that isn't on the menu, unchanged."""
    return purchases.join(menu, "product_id", "left_anti").select(purchases.columns)


def standard_members(members: DataFrame) -> DataFrame:
    """One row per customer with the earliest join date."""
    return members.select(standard_customer_id(), "join_date").groupBy("customer_id").agg(F.min("join_date").alias("join_date"))


def loyalty_statements(purchases: DataFrame, menu: DataFrame, members: DataFrame, rate: int = 10, bonus_ids=(1,),
                       multiplier: int = 2, bonus_days: int = 7) -> DataFrame:
    """Monthly statements of each member: opening balance, points earned in the month, closing balance.

    Takes ``known_purchases`` and ``standard_members``. Purchases from the join date on earn ``rate`` points per
    currency unit, multiplied for bonus products and in the first ``bonus_days`` days, once at most. Every month from
    joining to the latest purchase of all has a row. Points are summed per member and month before they are added up.
    """
    month = lambda day: F.trunc(day, "month")
    lines = purchases.groupBy("customer_id", "order_date", "product_id").agg(F.count(F.lit(1)).alias("n"))
    since = F.datediff("order_date", "join_date")
    factor = F.when(F.col("product_id").isin(*bonus_ids) | (since < bonus_days), rate * multiplier).otherwise(rate)
    earned = (lines.join(members, "customer_id").where(since >= 0).join(menu.select("product_id", "price"), "product_id")
              .groupBy("customer_id", month("order_date").alias("month")).agg(F.sum(F.col("price") * F.col("n") * factor).alias("points")))
    last = purchases.agg(F.max("order_date").alias("last"))
    months = (members.transform(with_scalars, last).where(F.col("join_date") <= F.col("last"))
              .select("customer_id", F.explode(F.sequence(month("join_date"), month("last"), F.expr("interval 1 month"))).alias("month")))
    points = F.coalesce("points", F.lit(0)).cast("decimal(38,2)")
    so_far = Window.partitionBy("customer_id").orderBy("month")
    return (months.join(earned, ["customer_id", "month"], "left").withColumn("earned_points", points)
            .withColumn("closing_points", F.sum("earned_points").over(so_far).cast("decimal(38,2)"))
            .select("customer_id", "month", (F.col("closing_points") - F.col("earned_points")).cast("decimal(38,2)").alias("opening_points"),
                    "earned_points", "closing_points"))
