"""Column expressions shared by the operators."""

from ordermill.functions.columns import (
    id_list,
    known_ids,
    mean_half_up,
    minutes_between,
    missing_to_null,
    parse_timestamp,
    price_of,
    ratio_half_up,
    sort_names,
    strip_units,
    sunday_week,
    weekday_name,
)

__all__ = [
    "id_list", "known_ids", "mean_half_up", "minutes_between", "missing_to_null",
    "parse_timestamp", "price_of", "ratio_half_up", "sort_names", "strip_units",
    "sunday_week", "weekday_name",
]
