"""Data-quality checks over the delivery feeds.

Each check names the rows of one feed that fail it. Failing rows are kept
once each, typed as in their feed, with the names of all the checks they
fail; there is one quarantine table per feed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.functions import id_list, missing_to_null, strip_units
from ordermill.operators.joins import join_on_values, with_scalars

CHECKS = [
    ("customer_orders", "missing_marker"),
    ("customer_orders", "bad_list_element"),
    ("customer_orders", "unknown_topping"),
    ("customer_orders", "unknown_product"),
    ("runner_orders", "bad_distance"),
    ("runner_orders", "bad_duration"),
    ("runner_orders", "repeated_row"),
    ("runner_orders", "orphan_order"),
    ("ratings", "bad_rating"),
]


def _is_marker(col: str) -> F.Column:
    return F.col(col).isNotNull() & F.lower(F.trim(F.col(col))).isin("", "null")


def _has_bad_element(col: str) -> F.Column:
    return F.coalesce(F.exists(id_list(missing_to_null(col)), lambda e: e.isNull()), F.lit(False))


def _has_unknown_id(col: str) -> F.Column:
    ids = id_list(missing_to_null(col))
    unknown = F.exists(ids, lambda e: e.isNotNull() & ~F.array_contains(F.col("_toppings"), e))
    return F.coalesce(unknown, F.lit(False))


def _text_flags(customer_orders: DataFrame, col: str, toppings: DataFrame) -> DataFrame:
    """The list checks of ``col``, evaluated once per distinct list text."""
    texts = customer_orders.select(col).distinct().transform(with_scalars, toppings)
    return texts.select(col, _is_marker(col).alias(f"_{col}_marker"), _has_bad_element(col).alias(f"_{col}_bad"),
                        _has_unknown_id(col).alias(f"_{col}_unknown"))


def _unparsed(col: str) -> F.Column:
    text = F.col(col)
    return text.isNotNull() & (text != "null") & strip_units(text).isNull()


def _flagged(df: DataFrame, checks: dict[str, F.Column], extra: F.Column | None = None) -> DataFrame:
    """Rows failing at least one check: the source columns plus ``failed_checks``."""
    tags = F.array(*[F.when(cond, F.lit(name)) for name, cond in checks.items()])
    failed = F.filter(tags, lambda t: t.isNotNull())
    if extra is not None:
        failed = F.concat(failed, extra)
    source = [df[c] for c in df.columns if not c.startswith("_")]
    return (df.select(*source, failed.alias("failed_checks"))
            .where(F.size("failed_checks") > 0))


def quarantine_tables(customer_orders: DataFrame, runner_orders: DataFrame, ratings: DataFrame,
                      pizza_names: DataFrame, pizza_toppings: DataFrame) -> dict[str, DataFrame]:
    """Failing rows of each feed, typed as in the feed, once each with the names of every check they fail.

    Repeated courier rows are counted per distinct row: a row seen ``n``
    times appears ``n`` times, the copies after the first tagged
    ``repeated_row``.
    """
    toppings = pizza_toppings.agg(F.collect_set("topping_id").alias("_toppings"))
    products = pizza_names.agg(F.collect_set("pizza_id").alias("_products"))
    orders = customer_orders
    for col in ("exclusions", "extras"):
        orders = join_on_values(orders, _text_flags(customer_orders, col, toppings), [col], "left")
    orders = orders.transform(with_scalars, products)
    either = lambda flag: F.col(f"_exclusions_{flag}") | F.col(f"_extras_{flag}")
    order_checks = {
        "missing_marker": either("marker"),
        "bad_list_element": either("bad"),
        "unknown_topping": either("unknown"),
        "unknown_product": F.col("pizza_id").isNull() | ~F.array_contains(F.col("_products"), F.col("pizza_id")),
    }
    known_orders = customer_orders.select("order_id").distinct().withColumn("_known", F.lit(True))
    courier_rows = (runner_orders.groupBy(*runner_orders.columns).agg(F.count(F.lit(1)).alias("_n"))
                    .join(known_orders, "order_id", "left")
                    .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_n")))))
    courier_checks = {
        "bad_distance": _unparsed("distance"),
        "bad_duration": _unparsed("duration"),
        "orphan_order": F.col("_known").isNull(),
    }
    repeated = F.when(F.col("_copy") > 1, F.array(F.lit("repeated_row"))).otherwise(F.array().cast("array<string>"))
    rating_checks = {"bad_rating": F.col("rating").isNull() | ~F.col("rating").between(1, 5)}
    return {
        "customer_orders": _flagged(orders, order_checks),
        "runner_orders": _flagged(courier_rows.select(*runner_orders.columns, "_known", "_copy"), courier_checks,
                                  repeated),
        "ratings": _flagged(ratings, rating_checks),
    }


def check_counts(quarantine: dict[str, DataFrame]) -> DataFrame:
    """Failing rows per check, all nine checks present (0 when none)."""
    tagged = None
    for table, rows in quarantine.items():
        part = rows.select(F.lit(table).alias("table_name"), F.explode("failed_checks").alias("check_name"))
        tagged = part if tagged is None else tagged.unionByName(part)
    spark = tagged.sparkSession
    checks = spark.createDataFrame(CHECKS, "table_name STRING, check_name STRING")
    counts = tagged.groupBy("table_name", "check_name").agg(F.count(F.lit(1)).alias("bad_rows"))
    return (checks.join(counts, ["table_name", "check_name"], "left")
            .select("table_name", "check_name", F.coalesce("bad_rows", F.lit(0)).cast("bigint").alias("bad_rows")))
