"""Delivery-business jobs over a feed folder.

Functions suffixed ``_legacy`` reproduce the historical figures, which count
exclusion-extra pairs rows and multiply by courier rows; the unsuffixed ones
answer the question per item, order or delivery.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from ordermill.operators import couriers, ingredients, orders, pricing, timelines
from ordermill.operators.cleaning import one_row_per_order
from ordermill.plans.inputs import DeliveryInputs
from ordermill.sources import TableStore


def _in(spark: SparkSession, folder: str) -> DeliveryInputs:
    return DeliveryInputs(spark, folder)


# Order volumes


def items_ordered_legacy(spark, folder):
    return orders.items_ordered(_in(spark, folder).counted_items, "pairs")


def items_ordered(spark, folder):
    return orders.items_ordered(_in(spark, folder).items)


def unique_orders(spark, folder):
    return orders.unique_orders(_in(spark, folder).items)


def deliveries_per_runner(spark, folder):
    return orders.deliveries_per_runner(_in(spark, folder).deliveries)


def items_by_product_legacy(spark, folder):
    return orders.items_by_product(_in(spark, folder).counted_items, "pairs")


def items_by_product(spark, folder):
    d = _in(spark, folder)
    return orders.delivered_items_by_product(d.items, d.deliveries)


def customer_product_mix_legacy(spark, folder):
    return orders.customer_product_mix(_in(spark, folder).counted_items, "pairs")


def customer_product_mix(spark, folder):
    return orders.customer_product_mix(_in(spark, folder).items)


def changed_vs_unchanged_legacy(spark, folder):
    d = _in(spark, folder)
    return orders.changed_vs_unchanged(d.counted_items, d.deliveries, as_written=True)


def changed_vs_unchanged(spark, folder):
    d = _in(spark, folder)
    return orders.changed_vs_unchanged(d.items, d.deliveries)


def both_modifiers_legacy(spark, folder):
    d = _in(spark, folder)
    return orders.both_modifiers(d.counted_items, d.deliveries, as_written=True)


def both_modifiers(spark, folder):
    d = _in(spark, folder)
    return orders.both_modifiers(d.items, d.deliveries)


def largest_order_legacy(spark, folder):
    return orders.largest_order(_in(spark, folder).counted_items, "pairs")


def largest_order(spark, folder):
    d = _in(spark, folder)
    return orders.largest_delivered_order(d.items, d.deliveries)


def volume_by_hour_legacy(spark, folder):
    return orders.volume_by_hour(_in(spark, folder).counted_items, "pairs")


def volume_by_hour(spark, folder):
    return orders.volume_by_hour(_in(spark, folder).items)


def volume_by_weekday_legacy(spark, folder):
    return orders.volume_by_weekday(_in(spark, folder).counted_items, "pairs")


def volume_by_weekday(spark, folder):
    return orders.volume_by_weekday(_in(spark, folder).items)


def daily_order_summary(spark, folder):
    """The daily summary table."""
    d = _in(spark, folder)
    return TableStore.for_session(spark).replace(orders.daily_order_summary(d.items, d.deliveries),
                                                 "daily_order_summary")


def cohort_retention(spark, folder):
    return orders.cohort_retention(_in(spark, folder).items)


# Couriers


def signups_by_week(spark, folder):
    return couriers.signups_by_week(_in(spark, folder).runners)


def signups_by_period(spark, folder):
    return couriers.signups_by_period(_in(spark, folder).runners)


def avg_pickup_minutes_legacy(spark, folder):
    d = _in(spark, folder)
    return couriers.avg_pickup_minutes(d.pairs, d.deliveries, as_written=True)


def avg_pickup_minutes(spark, folder):
    d = _in(spark, folder)
    return couriers.avg_pickup_minutes(d.items, d.deliveries)


def prep_time_by_size_legacy(spark, folder):
    d = _in(spark, folder)
    return couriers.prep_time_by_size(d.pairs, d.deliveries, as_written=True)


def prep_time_by_size(spark, folder):
    d = _in(spark, folder)
    return couriers.prep_time_by_size(d.items, d.deliveries)


def prep_time_correlation_legacy(spark, folder):
    d = _in(spark, folder)
    return couriers.prep_time_correlation(d.pairs, d.deliveries, as_written=True)


def prep_time_correlation(spark, folder):
    d = _in(spark, folder)
    return couriers.prep_time_correlation(d.items, d.deliveries)


def avg_distance_per_customer_legacy(spark, folder):
    d = _in(spark, folder)
    return couriers.avg_distance_per_customer(d.pairs, d.deliveries, as_written=True)


def avg_distance_per_customer(spark, folder):
    d = _in(spark, folder)
    return couriers.avg_distance_per_customer(d.items, d.deliveries)


def delivery_time_range(spark, folder):
    return couriers.delivery_time_range(_in(spark, folder).deliveries)


def delivery_speed(spark, folder):
    d = _in(spark, folder)
    return couriers.delivery_speed(d.items, d.deliveries)


def runner_success_rate(spark, folder):
    return couriers.runner_success_rate(_in(spark, folder).deliveries)


def courier_scorecard(spark, folder):
    """The courier scorecard table."""
    d = _in(spark, folder)
    card = couriers.courier_scorecard(d.runners, d.deliveries, d.items, d.ratings)
    return TableStore.for_session(spark).replace(card, "courier_scorecard")


def courier_shifts(spark, folder):
    return timelines.courier_shifts(one_row_per_order(_in(spark, folder).deliveries))


def courier_payroll(spark, folder):
    """The payroll table: monthly pay per courier."""
    d = _in(spark, folder)
    payroll = timelines.courier_payroll(d.items, one_row_per_order(d.deliveries))
    return TableStore.for_session(spark).replace(payroll, "courier_payroll")


def order_volume_alerts(spark, folder):
    return timelines.order_volume_alerts(_in(spark, folder).items)


def kitchen_load(spark, folder):
    d = _in(spark, folder)
    return timelines.kitchen_load(d.items, one_row_per_order(d.deliveries))


# Ingredients


def standard_ingredients_legacy(spark, folder):
    d = _in(spark, folder)
    return ingredients.standard_ingredients(d.recipe, d.pizza_names, d.pizza_toppings, as_written=True)


def standard_ingredients(spark, folder):
    d = _in(spark, folder)
    return ingredients.standard_ingredients(d.recipe, d.pizza_names, d.pizza_toppings)


def top_extra_legacy(spark, folder):
    d = _in(spark, folder)
    return ingredients.top_extra(d.pairs, d.pizza_toppings, as_written=True)


def top_extra(spark, folder):
    d = _in(spark, folder)
    return ingredients.top_extra(d.items, d.pizza_toppings)


def exclusion_counts(spark, folder):
    d = _in(spark, folder)
    return ingredients.exclusion_counts(d.pairs, d.pizza_toppings)


def top_exclusion(spark, folder):
    d = _in(spark, folder)
    return ingredients.top_exclusion(d.items, d.pizza_toppings)


def order_descriptions_legacy(spark, folder):
    d = _in(spark, folder)
    return ingredients.order_descriptions(d.pairs, d.pizza_names, d.pizza_toppings)


def item_descriptions(spark, folder):
    d = _in(spark, folder)
    return ingredients.item_descriptions(d.items_with_ids, d.pizza_names, d.pizza_toppings)


def ingredient_lists_legacy(spark, folder):
    d = _in(spark, folder)
    return ingredients.ingredient_lists(d.items_with_ids, d.recipe, d.pizza_names, d.pizza_toppings,
                                        as_written=True)


def ingredient_lists(spark, folder):
    d = _in(spark, folder)
    return ingredients.ingredient_lists(d.items_with_ids, d.recipe, d.pizza_names, d.pizza_toppings)


def ingredient_usage_legacy(spark, folder):
    d = _in(spark, folder)
    return ingredients.ingredient_usage(d.items, d.counted_items, d.recipe, d.pizza_toppings)


def ingredient_usage(spark, folder):
    d = _in(spark, folder)
    return ingredients.delivered_ingredient_usage(d.items, d.deliveries, d.recipe, d.pizza_toppings)


# Pricing


def revenue_legacy(spark, folder):
    d = _in(spark, folder)
    return pricing.revenue(d.pairs, d.deliveries, as_written=True)


def revenue(spark, folder):
    d = _in(spark, folder)
    return pricing.revenue(d.items, d.deliveries)


def revenue_with_extras_legacy(spark, folder):
    d = _in(spark, folder)
    return pricing.revenue_with_extras(d.pairs, d.deliveries, as_written=True)


def revenue_with_extras(spark, folder):
    d = _in(spark, folder)
    return pricing.revenue_with_extras(d.items, d.deliveries, d.pizza_toppings)


def delivery_report_legacy(spark, folder):
    d = _in(spark, folder)
    return pricing.delivery_report(d.pairs, d.deliveries, d.ratings, as_written=True)


def delivery_report(spark, folder):
    """The delivery report table."""
    d = _in(spark, folder)
    report = pricing.delivery_report(d.items, d.deliveries, d.ratings)
    return TableStore.for_session(spark).replace(report, "delivery_report")


def net_profit_legacy(spark, folder):
    d = _in(spark, folder)
    return pricing.net_profit(d.pairs, d.deliveries, as_written=True)


def net_profit(spark, folder):
    d = _in(spark, folder)
    return pricing.net_profit(d.items, d.deliveries)


def courier_weekly_trend(spark, folder):
    d = _in(spark, folder)
    return couriers.courier_weekly_trend(d.items, d.deliveries)
