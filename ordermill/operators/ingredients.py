"""Ingredient reports: recipes, modifiers and topping usage.

The product, recipe and topping tables are small dimensions. Where a report
needs topping names for ids held in arrays, the topping table is folded into
a one-row id-to-name map and attached as a single broadcast row.

An item's text is built on its own row with array functions: items are read
once, nothing is exploded and regrouped, and the only joins are those to the
product tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordermill.functions import id_list, known_ids, sort_names
from ordermill.operators.facts import delivered_items
from ordermill.operators.joins import with_scalars

# The toppings that an item uses depend only on these columns; usage is counted per combination.
COMBINATION = ["pizza_id", "exclusions", "extras"]


def topping_names(pizza_toppings: DataFrame) -> DataFrame:
    """One row: ``names``, a map from topping id to topping name."""
    return pizza_toppings.agg(
        F.map_from_entries(F.collect_list(F.struct("topping_id", "topping_name"))).alias("names"))


def recipe_toppings(recipe: DataFrame, pizza_toppings: DataFrame) -> DataFrame:
    """Recipe rows whose id is a known topping, with its name."""
    return (recipe.join(pizza_toppings, recipe["toppings"] == pizza_toppings["topping_id"])
            .select("pizza_id", "topping_id", "topping_name"))


def standard_ingredients(recipe: DataFrame, pizza_names: DataFrame, pizza_toppings: DataFrame,
                         as_written: bool = False) -> DataFrame:
    """Topping names of each product in ascending topping id order.

    Default: distinct names joined by ', '. ``as_written``: every listed
    topping as 'name, ', the pieces joined by ',' - the doubled separator of
    the legacy report ('A, ,B, ,C, ').
    """
    rows = recipe_toppings(recipe, pizza_toppings).join(pizza_names, "pizza_id")
    pieces = F.struct("topping_id", "topping_name")
    collect = F.collect_list(pieces) if as_written else F.collect_set(pieces)
    grouped = rows.groupBy("pizza_id", "pizza_name").agg(F.array_sort(collect).alias("_t"))
    if as_written:
        text = F.array_join(F.transform("_t", lambda t: F.concat(t["topping_name"], F.lit(", "))), ",")
    else:
        text = F.array_join(F.transform("_t", lambda t: t["topping_name"]), ", ")
    return grouped.select("pizza_id", "pizza_name", text.alias("ingredients"))


def _ranked_top(counts: DataFrame, count_col: str) -> DataFrame:
    return counts.orderBy(F.desc(count_col), F.asc("topping_name")).limit(1)


def modifier_counts(pairs: DataFrame, pizza_toppings: DataFrame, column: str, count_col: str) -> DataFrame:
    """Pairs rows per topping name, by the topping id in ``column`` ('extras' or 'exclusions')."""
    return (pairs.join(pizza_toppings, pairs[column] == pizza_toppings["topping_id"])
            .groupBy("topping_name").agg(F.count(F.lit(1)).alias(count_col)))


def item_modifier_counts(items: DataFrame, pizza_toppings: DataFrame, column: str, count_col: str) -> DataFrame:
    """Items per topping name having that known topping in list ``column``; repeats count once."""
    per_text = items.groupBy(F.col(column).alias("_text")).agg(F.count(F.lit(1)).alias("_n"))
    ids = per_text.select("_n", F.explode(F.array_distinct(id_list("_text"))).alias("topping_id"))
    return (ids.join(pizza_toppings, "topping_id").groupBy("topping_name")
            .agg(F.sum("_n").cast("bigint").alias(count_col)))


def top_extra(rows: DataFrame, pizza_toppings: DataFrame, as_written: bool = False) -> DataFrame:
    """The extra topping added most often; ties by name in binary order.

    Default: ``rows`` are items and each item counts a topping once.
    ``as_written``: ``rows`` are pairs rows.
    """
    counts = (modifier_counts(rows, pizza_toppings, "extras", "times_added") if as_written
              else item_modifier_counts(rows, pizza_toppings, "extras", "times_added"))
    return _ranked_top(counts, "times_added")


def exclusion_counts(pairs: DataFrame, pizza_toppings: DataFrame) -> DataFrame:
    """Pairs rows per excluded topping name (the legacy count)."""
    return modifier_counts(pairs, pizza_toppings, "exclusions", "exclusions_count")


def top_exclusion(items: DataFrame, pizza_toppings: DataFrame) -> DataFrame:
    """The topping excluded from the most items; ties by name in binary order."""
    return _ranked_top(item_modifier_counts(items, pizza_toppings, "exclusions", "exclusions_count"),
                       "exclusions_count")


def _joined_names(names: F.Column) -> F.Column:
    return F.array_join(sort_names(names), ", ")


def order_descriptions(pairs: DataFrame, pizza_names: DataFrame, pizza_toppings: DataFrame) -> DataFrame:
    """Legacy order lines: one per pairs row of a named product, with the
    exclusion and extra names pooled over the whole order.

    The pooling is a window partitioned by order: orders are small, and the
    window needs one shuffle and no self-join.
    """
    excl = pizza_toppings.select(F.col("topping_id").alias("exclusions"), F.col("topping_name").alias("_x"))
    extra = pizza_toppings.select(F.col("topping_id").alias("extras"), F.col("topping_name").alias("_e"))
    per_order = Window.partitionBy("order_id")
    rows = (pairs.join(pizza_names, "pizza_id")
            .join(excl, "exclusions", "left")
            .join(extra, "extras", "left")
            .withColumn("_xs", F.collect_set("_x").over(per_order))
            .withColumn("_es", F.collect_set("_e").over(per_order)))
    part = lambda label, arr: F.when(F.size(arr) > 0, F.concat(F.lit(label), _joined_names(arr))).otherwise("")
    text = F.concat(F.col("pizza_name"), F.lit(" "), part("- Exclude ", F.col("_xs")), F.lit(" "),
                    part("- Extra ", F.col("_es")))
    return rows.select("order_id", "customer_id", "pizza_id", text.alias("order_description"))


def item_descriptions(items: DataFrame, pizza_names: DataFrame, pizza_toppings: DataFrame) -> DataFrame:
    """One line per item of a named product: 'Name - Exclude A, B - Extra C'.

    Only the item's own known toppings appear; empty parts are left out.
    """
    names = F.col("names")
    to_names = lambda col: F.transform(known_ids(id_list(col), names), lambda i: names[i])
    xs, es = to_names("exclusions"), to_names("extras")
    text = F.concat(F.col("pizza_name"),
                    F.when(F.size(xs) > 0, F.concat(F.lit(" - Exclude "), _joined_names(xs))).otherwise(""),
                    F.when(F.size(es) > 0, F.concat(F.lit(" - Extra "), _joined_names(es))).otherwise(""))
    return (items.join(pizza_names, "pizza_id")
            .transform(with_scalars, topping_names(pizza_toppings))
            .select("record_id", "order_id", "customer_id", "pizza_id", text.alias("order_description")))


def product_recipes(recipe: DataFrame, pizza_toppings: DataFrame) -> DataFrame:
    """Per product: ``recipe_ids``, the distinct known topping ids of its recipe."""
    return (recipe_toppings(recipe, pizza_toppings).groupBy("pizza_id")
            .agg(F.array_sort(F.collect_set("topping_id")).alias("recipe_ids")))


def _with_listed_ids(items: DataFrame) -> DataFrame:
    """Adds ``excluded_ids`` and ``extra_ids``, the ids in an item's two lists; empty arrays for missing lists.

    Call it before joining the product tables. Spark repeats an expression for every element of a function over
    an array that uses it, unless a join lies between; the texts would be split again for each topping.
    """
    present = lambda column: F.coalesce(F.array_compact(id_list(column)), F.array().cast("array<int>"))
    return items.withColumns({"excluded_ids": present("exclusions"), "extra_ids": present("extras")})


def _quantities() -> F.Column:
    """Array of (id, q): q = (in recipe and not excluded) + (listed as extra), known ids only."""
    recipe = F.coalesce(F.col("recipe_ids"), F.array().cast("array<int>"))
    candidates = known_ids(F.concat(recipe, F.col("extra_ids")), F.col("names"))
    in_recipe = lambda i: F.coalesce(F.array_contains("recipe_ids", i), F.lit(False))
    return F.transform(candidates, lambda i: F.struct(
        i.alias("id"),
        ((in_recipe(i) & ~F.array_contains("excluded_ids", i)).cast("int")
         + F.array_contains("extra_ids", i).cast("int")).alias("q")))


def written_toppings(pizza_toppings: DataFrame, twice: str, by_text: bool) -> DataFrame:
    """One row with all that a topping can be written as: its name, or its name after ``twice`` for a double one.

    ``texts`` has these texts in the order of lists: by name, or by the whole text, ignoring case first. ``places`` maps a
    topping id to where its single (``one``) and double (``two``) text stand in ``texts``, from 1.
    """
    name = F.col("topping_name")

    def entry(quantity: int) -> F.Column:
        text = name if quantity == 1 else F.concat(F.lit(twice), name)
        key = text if by_text else name
        return F.struct(F.lower(key).alias("k"), key.alias("v"), F.lit(0 if by_text else quantity).alias("q"), text.alias("text"))

    place = lambda e: F.array_position("_all", e).cast("int")
    return (pizza_toppings.select("topping_id", entry(1).alias("one"), entry(2).alias("two"))
            .agg(F.sort_array(F.array_union(F.collect_set("one"), F.collect_set("two"))).alias("_all"),
                 F.collect_list(F.struct("topping_id", "one", "two")).alias("_toppings"))
            .select(F.col("_all.text").alias("texts"),
                    F.map_from_entries(F.transform("_toppings", lambda t: F.struct(
                        t["topping_id"], F.struct(place(t["one"]).alias("one"), place(t["two"]).alias("two"))))).alias("places")))


def ingredient_lists(items: DataFrame, recipe: DataFrame, pizza_names: DataFrame, pizza_toppings: DataFrame,
                     as_written: bool = False) -> DataFrame:
    """Each item's ingredient line 'Name: ...'.

    Default: every known topping with positive quantity, sorted by name
    (case-insensitively, ties binary), written 'Name' or '2xName'.
    ``as_written``: recipe toppings only - '2x Name' if also an extra, dropped
    if excluded, else 'Name' - sorted after prefixing, so doubles come first;
    extras outside the recipe vanish. Items left with nothing are absent.

    Names are put in order once, in the topping table; an item sorts only the places of its toppings.
    """
    products = pizza_names.join(product_recipes(recipe, pizza_toppings), "pizza_id", "inner" if as_written else "left")
    base = (_with_listed_ids(items).join(products, "pizza_id")
            .transform(with_scalars, written_toppings(pizza_toppings, "2x " if as_written else "2x", by_text=as_written)))
    places = F.col("places")
    in_recipe = F.coalesce("recipe_ids", F.array().cast("array<int>"))
    if as_written:
        ids = F.array_except(in_recipe, F.array_except("excluded_ids", "extra_ids"))
        double = lambda i: F.array_contains("extra_ids", i)
    else:
        ids = F.array_union(F.array_except(in_recipe, "excluded_ids"), known_ids(F.col("extra_ids"), places))
        double = lambda i: (F.array_contains("extra_ids", i) & F.coalesce(F.array_contains("recipe_ids", i), F.lit(False))
                            & ~F.array_contains("excluded_ids", i))
    listed = F.transform(ids, lambda i: F.when(double(i), places[i]["two"]).otherwise(places[i]["one"]))
    listed = F.sort_array(F.array_distinct(listed) if as_written else listed)
    text = F.concat(F.col("pizza_name"), F.lit(": "), F.array_join(F.transform(listed, lambda at: F.get("texts", at - 1)), ", "))
    return (base.where(F.size(ids) > 0)
            .select("record_id", "order_id", "customer_id", "pizza_id", "order_time", text.alias("order_description")))


def ingredient_usage(items: DataFrame, counted: DataFrame, recipe: DataFrame, pizza_toppings: DataFrame) -> DataFrame:
    """Legacy topping usage with global flags.

    For each pairs row and recipe topping of its product: 2 if the topping is
    an extra anywhere in the table, else 0 if excluded anywhere, else 1.
    Because the flags are global, the total is (pairs rows per product) x
    (recipe entries) x flag value, computed from a per-product count. The ids
    in use come from the different list texts, which are few.
    """
    per_product = counted.groupBy("pizza_id").agg(F.sum("pairs").alias("rows"))
    used = lambda column: (items.select(column).distinct().select(F.explode(id_list(column)).alias("topping_id"))
                           .where("topping_id IS NOT NULL").distinct())
    ever_extra, ever_excluded = used("extras"), used("exclusions")
    flags = (pizza_toppings
             .join(ever_extra.withColumn("_extra", F.lit(True)), "topping_id", "left")
             .join(ever_excluded.withColumn("_excluded", F.lit(True)), "topping_id", "left")
             .select("topping_id",
                     F.when(F.col("_extra"), 2).when(F.col("_excluded"), 0).otherwise(1).alias("value")))
    rows = recipe_toppings(recipe, pizza_toppings).join(per_product, "pizza_id").join(flags, "topping_id")
    return (rows.groupBy("topping_name")
            .agg(F.sum(F.col("rows") * F.col("value")).cast("bigint").alias("times_used")))


def delivered_ingredient_usage(items: DataFrame, deliveries: DataFrame, recipe: DataFrame,
                               pizza_toppings: DataFrame) -> DataFrame:
    """Total quantity of each topping over items of delivered orders, most used first.

    Items are first counted per (product, exclusions text, extras text): the
    quantities depend only on those, and there are few distinct combinations.
    """
    combos = (delivered_items(items, deliveries)
              .groupBy("pizza_id", "exclusions", "extras").agg(F.count(F.lit(1)).alias("n")))
    return (_used(combos, recipe, pizza_toppings).join(pizza_toppings, "topping_id").groupBy("topping_name")
            .agg(F.sum(F.col("n") * F.col("q")).cast("bigint").alias("times_used"))
            .where(F.col("times_used") > 0)
            .orderBy(F.desc("times_used"), F.asc("topping_name")))


def _used(combos: DataFrame, recipe: DataFrame, pizza_toppings: DataFrame) -> DataFrame:
    """``combos`` (item texts counted as ``n``) with one row for each topping, ``topping_id``, and its quantity ``q``."""
    kept = [c for c in combos.columns if c not in COMBINATION]
    return (_with_listed_ids(combos).join(product_recipes(recipe, pizza_toppings), "pizza_id", "left")
            .transform(with_scalars, topping_names(pizza_toppings))
            .select(*kept, F.explode(_quantities()).alias("t"))
            .select(*kept, F.col("t.id").alias("topping_id"), F.col("t.q").alias("q")))


def daily_topping_demand(items: DataFrame, deliveries: DataFrame, recipe: DataFrame, pizza_toppings: DataFrame) -> DataFrame:
    """Quantity of each topping used per order day in items of delivered orders."""
    combos = (delivered_items(items, deliveries).withColumn("demand_date", F.to_date("order_time"))
              .groupBy("demand_date", *COMBINATION).agg(F.count(F.lit(1)).alias("n")))
    return (_used(combos, recipe, pizza_toppings).groupBy("topping_id", "demand_date")
            .agg(F.sum(F.col("n") * F.col("q")).alias("quantity")))
