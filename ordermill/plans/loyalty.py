"""Loyalty-programme jobs over a feed folder (purchases, menu, members)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ordermill.operators import loyalty, paths
from ordermill.sources import Feeds, TableStore


def customer_spend(spark: SparkSession, folder: str) -> DataFrame:
    f = Feeds(spark, folder)
    return loyalty.customer_spend(f.purchases, f.menu)


def customer_visit_days(spark: SparkSession, folder: str) -> DataFrame:
    return loyalty.customer_visit_days(Feeds(spark, folder).purchases)


def first_purchase(spark: SparkSession, folder: str) -> DataFrame:
    f = Feeds(spark, folder)
    return loyalty.first_purchase(f.purchases, f.menu)


def first_purchase_by_customer(spark: SparkSession, folder: str) -> DataFrame:
    f = Feeds(spark, folder)
    return loyalty.first_purchase_by_customer(f.purchases, f.menu)


def top_product(spark: SparkSession, folder: str) -> DataFrame:
    f = Feeds(spark, folder)
    return loyalty.top_product(f.purchases, f.menu)


def favourite_products(spark: SparkSession, folder: str) -> DataFrame:
    f = Feeds(spark, folder)
    return loyalty.favourite_products(f.purchases, f.menu)


def first_purchase_as_member(spark: SparkSession, folder: str) -> DataFrame:
    f = Feeds(spark, folder)
    return loyalty.first_purchase_as_member(f.purchases, f.menu, f.members)


def last_purchase_before_member(spark: SparkSession, folder: str) -> DataFrame:
    f = Feeds(spark, folder)
    return loyalty.last_purchase_before_member(f.purchases, f.menu, f.members)


def pre_member_spend(spark: SparkSession, folder: str) -> DataFrame:
    f = Feeds(spark, folder)
    return loyalty.pre_member_spend(f.purchases, f.menu, f.members)


def loyalty_points(spark: SparkSession, folder: str) -> DataFrame:
    f = Feeds(spark, folder)
    return loyalty.loyalty_points(f.purchases, f.menu)


def promo_points(spark: SparkSession, folder: str) -> DataFrame:
    f = Feeds(spark, folder)
    return loyalty.promo_points(f.purchases, f.menu, f.members)


def member_flagged_sales_legacy(spark: SparkSession, folder: str) -> DataFrame:
    f = Feeds(spark, folder)
    return loyalty.member_flagged_sales(f.purchases, f.menu, f.members, as_written=True)


def member_flagged_sales(spark: SparkSession, folder: str) -> DataFrame:
    f = Feeds(spark, folder)
    return loyalty.member_flagged_sales(f.purchases, f.menu, f.members)


def member_ranked_sales_legacy(spark: SparkSession, folder: str) -> DataFrame:
    f = Feeds(spark, folder)
    return loyalty.member_ranked_sales(f.purchases, f.menu, f.members, as_written=True)


def member_ranked_sales(spark: SparkSession, folder: str) -> DataFrame:
    f = Feeds(spark, folder)
    return loyalty.member_ranked_sales(f.purchases, f.menu, f.members)


def customer_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """The customer profile table: one row per loyalty customer."""
    f = Feeds(spark, folder)
    profiles = loyalty.customer_profiles(f.purchases, f.menu, f.members)
    return TableStore.for_session(spark).replace(profiles, "customer_profiles")


def menu_monthly_sales(spark: SparkSession, folder: str) -> DataFrame:
    f = Feeds(spark, folder)
    return loyalty.menu_monthly_sales(f.purchases, f.menu)


def member_conversion(spark: SparkSession, folder: str) -> DataFrame:
    f = Feeds(spark, folder)
    return loyalty.member_conversion(f.purchases, f.menu, f.members)


def clean_loyalty_feeds(spark: SparkSession, folder: str) -> DataFrame:
    """The cleaned purchases table; members and purchases of unknown products go to tables of their own."""
    f, store = Feeds(spark, folder), TableStore.for_session(spark)
    store.replace(loyalty.unknown_purchases(f.purchases, f.menu), "quarantine/purchases")
    store.replace(loyalty.standard_members(f.members), "loyalty/members")
    return store.replace(loyalty.known_purchases(f.purchases, f.menu), "loyalty/purchases")


def loyalty_statements(spark: SparkSession, folder: str) -> DataFrame:
    """The monthly points statements of all members."""
    f = Feeds(spark, folder)
    statements = loyalty.loyalty_statements(loyalty.known_purchases(f.purchases, f.menu), f.menu, loyalty.standard_members(f.members))
    return TableStore.for_session(spark).replace(statements, "loyalty/statements")


def purchase_paths(spark: SparkSession, folder: str) -> DataFrame:
    """Products that at least one loyalty customer in a hundred, and two in all, bought from visit to visit."""
    f, store = Feeds(spark, folder), TableStore.for_session(spark)
    bought = store.replace(paths.visits(loyalty.known_purchases(f.purchases, f.menu)), "purchase_paths/visits")
    return paths.purchase_paths(bought, f.menu, lambda df, name: store.replace(df, f"purchase_paths/{name}"))
