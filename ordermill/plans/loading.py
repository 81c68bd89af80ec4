"""Loading and cleaning jobs: typed copies of the feeds and the working tables."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.operators import cleaning, quality
from ordermill.operators.pricing import order_profits, order_values, ratings_rows
from ordermill.plans.inputs import DeliveryInputs
from ordermill.sources import BlockTable, Feeds, TableStore
from ordermill.sources.feeds import feed_path
from ordermill.sources.schemas import DELIVERY_FEEDS, LOYALTY_FEEDS, schema_of
from ordermill.sources.store import folder_key, path_exists


def _load(spark: SparkSession, folder: str, names) -> DataFrame:
    """Write each feed, read with its declared schema, as a typed table; replace earlier copies.

    The writes are independent Spark jobs, submitted together so that small
    feeds do not wait for large ones. Returns (table_name, row_count) with
    the counts of the written tables.
    """
    store = TableStore.for_session(spark)
    feeds = Feeds(spark, folder)
    with ThreadPoolExecutor(max_workers=len(names)) as pool:
        tables = list(pool.map(lambda name: store.replace(feeds.read(name), f"raw/{name}"), names))
    counts = [table.select(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("row_count"))
              for name, table in zip(names, tables)]
    result = counts[0]
    for df in counts[1:]:
        result = result.unionByName(df)
    return result


def load_delivery_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Typed tables of the seven delivery feeds, rows unchanged."""
    return _load(spark, folder, list(DELIVERY_FEEDS))


def load_loyalty_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Typed tables of the three loyalty feeds, rows unchanged."""
    return _load(spark, folder, list(LOYALTY_FEEDS))


def clean_order_items(spark: SparkSession, folder: str) -> DataFrame:
    """The items table: normalised modifier lists and a record id per item."""
    return TableStore.for_session(spark).replace(DeliveryInputs(spark, folder).items_with_ids, "items")


def explode_order_modifiers(spark: SparkSession, folder: str) -> DataFrame:
    """The pairs table: one row per item, exclusion element and extra element."""
    pairs = cleaning.explode_order_modifiers(DeliveryInputs(spark, folder).items_with_ids)
    return TableStore.for_session(spark).replace(pairs, "pairs")


def clean_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """The deliveries table: the courier feed typed, repeats kept."""
    return TableStore.for_session(spark).replace(DeliveryInputs(spark, folder).deliveries, "deliveries")


def explode_recipes(spark: SparkSession, folder: str) -> DataFrame:
    """The recipe table: one row per product and listed topping id."""
    return TableStore.for_session(spark).replace(DeliveryInputs(spark, folder).recipe, "recipe")


def ratings_table(spark: SparkSession, folder: str) -> DataFrame:
    """Append the submitted ratings to the folder's ratings table and return the table.

    The table (one per source folder) is partitioned by load, one load per
    feed file, identified by the file's path. A run replaces the partitions
    of the files it reads and no others (dynamic partition overwrite), so a
    repeated run or a file that is delivered again leaves each feed row in
    the table once. Loads whose files have left the feed stay stored but
    are not returned, so a feed rewritten under new names counts once too.
    """
    table = TableStore.for_session(spark).path(f"ratings-{folder_key(folder)}")
    source = spark.read.schema(schema_of("ratings")).parquet(feed_path(folder, "ratings"))
    load_id = F.substring(F.sha2(F.col("_metadata.file_path"), 256), 1, 16).alias("load_id")
    (source.select(*ratings_rows(source).columns, load_id)
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("load_id").parquet(table))
    stored = spark.read.schema("order_id BIGINT, rating INT, load_id STRING").parquet(table)
    return stored.join(source.select(load_id).distinct(), "load_id", "left_semi").select("order_id", "rating")


def validate_delivery_feeds(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of failing rows per check; failing rows go to one quarantine table per feed."""
    f = Feeds(spark, folder)
    tables = quality.quarantine_tables(f.customer_orders, f.runner_orders, f.ratings, f.pizza_names,
                                       f.pizza_toppings)
    store = TableStore.for_session(spark)
    stored = {name: store.replace(rows, f"quarantine/{name}") for name, rows in tables.items()}
    return quality.check_counts(stored)


ORDER_BLOCK = 1_000_000  # orders per block of the merged deliveries table
MERGED_SCHEMA = ("order_id BIGINT, runner_id BIGINT, pickup_time TIMESTAMP_NTZ, distance DECIMAL(9,2), "
                 "duration DECIMAL(9,2), cancellation STRING")


def merge_deliveries(spark: SparkSession, folder: str, block_size: int = ORDER_BLOCK) -> DataFrame:
    """Upsert the cleaned courier feed into the folder's one-row-per-order deliveries table.

    The table consists of blocks of consecutive order ids. A merge keeps one
    row per order over old and new rows (``one_row_per_order``) of the blocks
    that incoming rows fall in and writes new versions of those. Merging the
    same rows again gives the same table.
    """
    path = TableStore.for_session(spark).path(f"deliveries_by_order-{block_size}-{folder_key(folder)}")
    table = BlockTable(spark, path, MERGED_SCHEMA)
    table.merge(DeliveryInputs(spark, folder).deliveries, F.floor(F.col("order_id") / block_size), cleaning.one_row_per_order)
    return table.read()


PROFITS_SCHEMA = ("order_id BIGINT, customer_id BIGINT, order_time TIMESTAMP_NTZ, items BIGINT, item_value BIGINT, "
                  "runner_id BIGINT, status STRING, revenue BIGINT, courier_pay DECIMAL(19,4), profit DECIMAL(19,4), "
                  "revision BIGINT")


def merge_order_profits(spark: SparkSession, folder: str, block_size: int = ORDER_BLOCK) -> DataFrame:
    """Bring the folder's table of order profits up to date with its feeds, and return it.

    Orders in the order feed are valued anew, stored orders that have left it keep their items, and both
    take their courier row from the merged deliveries. Only blocks of orders with a new or corrected row are
    written; ``revision`` counts the corrections of an order. A run that finds no change writes nothing.
    """
    path = TableStore.for_session(spark).path(f"order_profits-{block_size}-{folder_key(folder)}")
    table = BlockTable(spark, path, PROFITS_SCHEMA)
    stored = table.read() if path_exists(spark, f"{path}/_ended") else spark.createDataFrame([], PROFITS_SCHEMA)
    inputs = DeliveryInputs(spark, folder)
    values = order_values(inputs.items, inputs.pizza_toppings)
    values = values.unionByName(stored.select(values.columns).join(values, "order_id", "left_anti"))
    current = order_profits(values, merge_deliveries(spark, folder, block_size))

    facts = lambda: F.struct(*current.columns)
    before = stored.select("order_id", facts().alias("_before"), "revision")
    changed = (current.select("order_id", facts().alias("_now")).join(before, "order_id", "left")
               .where(~F.col("_now").eqNullSafe(F.col("_before")))
               .select("_now.*", F.coalesce(F.col("revision") + 1, F.lit(0)).cast("bigint").alias("revision"))).persist()
    try:
        if not changed.isEmpty():
            row = F.struct(*[c for c in changed.columns if c != "order_id"])
            table.merge(changed, F.floor(F.col("order_id") / block_size), lambda rows: rows.groupBy("block", "order_id").agg(
                F.max_by(row, "revision").alias("_row")).select("order_id", "_row.*", "block"), one_per_key=True)
            stored = table.read()
    finally:
        changed.unpersist()
    return stored.drop("item_value", "revision")
