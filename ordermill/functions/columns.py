"""Column helpers: missing markers, id lists, unit text, time buckets and exact rounding.

All helpers return ``Column`` expressions built from Spark built-ins, so they
stay inside whole-stage code generation; none of them runs Python per row.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Texts that mean "no value" in the raw feeds, compared after trimming and
# lower-casing (a real NULL is missing too).
MISSING_MARKERS = ("", "null")

PICKUP_FORMAT = "yyyy-MM-dd HH:mm:ss"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def missing_to_null(col: Column | str) -> Column:
    """NULL for NULL, '' and 'null' (case and surrounding spaces ignored); other text unchanged."""
    col = _c(col)
    return F.when(~F.lower(F.trim(col)).isin(*MISSING_MARKERS), col)


def id_list(col: Column | str) -> Column:
    """Comma-separated id text as ``array<int>``.

    Every comma splits, so a trailing comma gives an empty last element.
    Elements are trimmed of spaces; an empty or non-integer element (such as
    'x4') becomes NULL. NULL text gives a NULL array.
    """
    return F.transform(F.split(_c(col), ","), lambda e: F.trim(e).try_cast("int"))


def known_ids(ids: Column, names: Column) -> Column:
    """The distinct non-NULL ids of ``ids`` that are keys of the id-to-name map ``names``."""
    return F.filter(F.array_distinct(ids), lambda x: x.isNotNull() & F.map_contains_key(names, x))


def strip_units(col: Column | str, dtype: str = "decimal(9,2)") -> Column:
    """A number written with unit words ('23.4 km', '25mins') as ``dtype``.

    Every letter a-z in either case is removed, then surrounding spaces; the
    rest is read as a decimal, rounded half up to the type's scale. Text
    that leaves no number ('null', 'unknown') gives NULL.
    """
    return F.trim(F.regexp_replace(_c(col), "[A-Za-z]", "")).try_cast(dtype)


def parse_timestamp(col: Column | str, fmt: str = PICKUP_FORMAT) -> Column:
    """Wall-clock text as ``TIMESTAMP_NTZ``; NULL for text that does not match ``fmt``.

    ``to_timestamp_ntz`` raises on bad text under ANSI mode, so it only runs
    where the tolerant parser has accepted the text.
    """
    col = _c(col)
    return F.when(F.try_to_timestamp(col, F.lit(fmt)).isNotNull(),
                  F.to_timestamp_ntz(col, F.lit(fmt)))


def minutes_between(start: Column | str, end: Column | str) -> Column:
    """Whole minutes elapsed from ``start`` to ``end``, truncated toward zero (BIGINT)."""
    return F.timestamp_diff("MINUTE", _c(start), _c(end))


def sunday_week(day: Column | str) -> Column:
    """Week of the year with weeks starting on Sunday (0-53).

    Days before the year's first Sunday are week 0; that Sunday starts week 1.
    ``dayofweek`` is 1 on Sunday, so ``dayofyear - dayofweek + 1`` is the day
    of the year of the Sunday that starts the day's week (0 or less in week 0);
    adding 6 and dividing by 7 numbers those Sundays from 1.
    """
    day = _c(day)
    return F.floor((F.dayofyear(day) + 7 - F.dayofweek(day)) / 7).cast("int")


def weekday_name(ts: Column | str) -> Column:
    """Full English weekday name, 'Monday' to 'Sunday'."""
    return F.date_format(_c(ts), "EEEE")


def _integral(col: Column) -> Column:
    return col.cast("decimal(38,0)")


def ratio_half_up(num: Column, den: Column, places: int) -> Column:
    """``num / den`` rounded half away from zero at ``places`` decimals, as DOUBLE.

    ``num`` and ``den`` are integral. The quotient is computed exactly on
    38-digit integers as ``(2 |num| 10^k + den) div (2 den)``, so the result
    never depends on floating-point error or on how the sums were partitioned.
    NULL when ``den`` is 0 or NULL.
    """
    scale = 10 ** places
    n, d = _integral(num), _integral(den)
    x = F.abs(n) * F.lit(2 * scale) + d
    q = (x - F.pmod(x, d * 2)) / (d * 2)
    return F.when(d > 0, (F.signum(n) * q / F.lit(scale)).cast("double"))


def mean_half_up(total: Column, count: Column, places: int, total_scale: int = 0) -> Column:
    """Mean ``total / count`` rounded half up at ``places``, exactly.

    ``total`` is a sum of decimals with ``total_scale`` fraction digits (0 for
    integers); it is shifted to an integer before dividing.
    """
    shift = 10 ** total_scale
    return ratio_half_up(total * F.lit(shift), count * F.lit(shift), places)


def sort_names(names: Column) -> Column:
    """Sort an array of names case-insensitively, ties in binary order."""
    keyed = F.transform(names, lambda x: F.struct(F.lower(x).alias("k"), x.alias("v")))
    return F.transform(F.array_sort(keyed), lambda s: s["v"])


def price_of(col: Column | str, prices: Mapping[int, int], default: int | None) -> Column:
    """Fixed price per product id: ``prices[id]``, else ``default`` (used for NULL ids too
    when ``default`` applies to every other value)."""
    col = _c(col)
    expr = None
    for key, value in prices.items():
        expr = (F.when(col == key, F.lit(value)) if expr is None
                else expr.when(col == key, F.lit(value)))
    fallback = F.lit(default) if default is not None else F.lit(None)
    return fallback if expr is None else expr.otherwise(fallback)
