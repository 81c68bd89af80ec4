"""Structured Streaming jobs over feed folders.

Each job reads a feed as a file stream (new files are picked up as they
land), keeps its progress in a checkpoint under the session's shared
checkpoint folder, and writes through a sink that makes a replayed
micro-batch harmless:

* the file sink (``stream_clean_order_items``) commits each batch once in its
  ``_spark_metadata`` log;
* the other jobs keep a table with one row per key. Each batch brings the new
  totals of the keys it touched, which replace the old ones, so a batch
  replayed after a failure writes the same rows again.

The ``(spark, folder)`` functions run the stream to the end of the files now
present (``availableNow``) and return the maintained table. Run them again
after new files land and they continue from the checkpoint. ``checkpoint``
overrides the default location, ``<spark.checkpoint.dir>/streams/<job>-...``
named after the sink folder and an identity stored in it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.functions import minutes_between, missing_to_null, ratio_half_up
from ordermill.operators.cleaning import ITEM_COLUMNS, clean_deliveries
from ordermill.operators.facts import is_delivered
from ordermill.sources import BlockTable, Feeds, TableStore, checkpoint_root
from ordermill.sources.feeds import feed_session
from ordermill.sources.store import folder_key, path_exists
from ordermill.sources.schemas import schema_of


def feed_stream(spark: SparkSession, folder: str, name: str,
                files_per_trigger: int | None = None) -> DataFrame:
    """Feed ``name`` of ``folder`` as a stream, read with its declared schema.

    The path pattern matches ``<name>.parquet`` whether it is one file or a
    folder of part files, plus files that land beside it later. A batch
    takes all files that wait, or at most ``files_per_trigger``.
    """
    reader = spark.readStream.schema(schema_of(name))
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(f"{folder.rstrip('/')}/{name}*.parquet")


def stream_tables(spark: SparkSession, folder: str, job: str) -> str:
    """Folder of the tables a stream job maintains for one source folder.

    A stream is bound to its source: the same job over another folder keeps
    separate tables and a separate checkpoint.
    """
    return TableStore.for_session(spark).path(f"streams/{job}-{folder_key(folder)}")


def table_name(folder: str, job: str) -> str:
    """Name, in the table store, of the table with one row per key that a stream job maintains."""
    return f"streams/{job}-{folder_key(folder)}/current"


def _sink_identity(spark: SparkSession, tables: str) -> str:
    """A random id stored in the sink folder when it is first used.

    The default checkpoint is named after it: if the sink's tables are
    removed, the next run starts a new checkpoint and reprocesses the feed
    instead of resuming into an empty sink.
    """
    marker = f"{tables}/_stream_id"
    if path_exists(spark, marker):
        return spark.read.text(marker).first()[0]
    ident = uuid.uuid4().hex[:12]
    spark.createDataFrame([(ident,)], "value STRING").coalesce(1).write.mode("overwrite").text(marker)
    return ident


def _checkpoint(spark: SparkSession, tables: str, job: str) -> str:
    # Keyed by the sink location and identity, so a checkpoint never outlives its sink.
    return f"{checkpoint_root(spark)}/streams/{job}-{folder_key(tables)}-{_sink_identity(spark, tables)}"


def _run(writer, spark: SparkSession, tables: str, job: str, trigger_once: bool,
         checkpoint: str | None = None) -> None:
    writer = writer.option("checkpointLocation", checkpoint or _checkpoint(spark, tables, job)).queryName(job)
    if trigger_once:
        writer = writer.trigger(availableNow=True)
    query = writer.start()
    if trigger_once:
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()


def clean_items_stream(items: DataFrame) -> DataFrame:
    """Ordered items with missing modifier markers as NULL (no record id in a stream)."""
    return items.select("order_id", "customer_id", "pizza_id",
                        missing_to_null("exclusions").alias("exclusions"),
                        missing_to_null("extras").alias("extras"), "order_time")


def stream_clean_order_items(spark: SparkSession, folder: str, trigger_once: bool = True,
                             checkpoint: str | None = None) -> DataFrame:
    """Append cleaned ordered items to the streamed items table.

    Every source row is written once; late rows are ordinary rows, since the
    job keeps no time-based state that could drop them.
    """
    target = stream_tables(spark, folder, "items")
    writer = (clean_items_stream(feed_stream(spark, folder, "customer_orders"))
              .writeStream.format("parquet").option("path", target).outputMode("append"))
    _run(writer, spark, target, "items", trigger_once, checkpoint)
    return spark.read.schema(schema_of("customer_orders")).parquet(target).select(*ITEM_COLUMNS)


def _upserts(spark: SparkSession, table: str, keys: list[str]):
    """A foreachBatch function that upserts each batch's rows into ``table`` of the session's store."""
    store = TableStore.for_session(spark)

    def write(batch: DataFrame, batch_id: int) -> None:
        store.upsert(batch, table, keys)
    return write


def stream_loyalty_points(spark: SparkSession, folder: str, trigger_once: bool = True,
                          checkpoint: str | None = None,
                          rate: int = 10, bonus_ids=(1,), multiplier: int = 2) -> DataFrame:
    """Running loyalty points per customer, upserted as purchases arrive.

    A streaming aggregation keeps one running total per customer in the
    state store (partial sums are combined before the state shuffle, so a
    hot customer is no hot spot). In update mode each batch emits the new
    totals of the customers it touched, which replace their rows in the table.
    """
    tables = stream_tables(spark, folder, "customer_points")
    menu = Feeds(spark, folder).menu.select("product_id", "price")
    factor = F.when(F.col("product_id").isin(*bonus_ids), F.lit(rate * multiplier)).otherwise(F.lit(rate))
    totals = (feed_stream(spark, folder, "purchases").join(menu, "product_id")
              .groupBy("customer_id")
              .agg(F.sum(F.col("price") * factor).cast("decimal(38,2)").alias("total_points")))
    table = table_name(folder, "customer_points")
    writer = totals.writeStream.outputMode("update").foreachBatch(_upserts(spark, table, ["customer_id"]))
    _run(writer, spark, tables, "customer_points", trigger_once, checkpoint)
    return TableStore.for_session(spark).read(table)


def stream_runner_success_rate(spark: SparkSession, folder: str, trigger_once: bool = True,
                               checkpoint: str | None = None) -> DataFrame:
    """Running assigned and delivered counts per courier from the courier feed."""
    tables = stream_tables(spark, folder, "courier_totals")
    rows = feed_stream(spark, folder, "runner_orders")
    counts = rows.groupBy("runner_id").agg(
        F.count(F.lit(1)).alias("assigned"),
        F.count_if(missing_to_null("cancellation").isNull()).alias("delivered"))
    table = table_name(folder, "courier_totals")
    writer = counts.writeStream.outputMode("update").foreachBatch(_upserts(spark, table, ["runner_id"]))
    _run(writer, spark, tables, "courier_totals", trigger_once, checkpoint)
    return TableStore.for_session(spark).read(table).select(
        "runner_id", "assigned", "delivered",
        ratio_half_up(F.col("delivered") * 100, F.col("assigned"), 4).alias("percentage"))


def _hourly_writer(spark: SparkSession, tables: str, table: str):
    """foreachBatch function maintaining items and distinct orders per hour.

    Each batch's items are counted per (hour, order) and written, sorted by
    hour, to ``hour_orders/batch_id=<id>``, which a replay replaces. The hours
    of the batch are then counted anew from these rows of all batches so far
    (row groups of other hours are skipped) and upserted into the table. Late
    rows simply add to their own hour; no state is ever dropped.
    """
    log, store = f"{tables}/hour_orders", TableStore.for_session(spark)

    def write(batch: DataFrame, batch_id: int) -> None:
        (batch.where(F.col("order_time").isNotNull())
         .groupBy(F.date_trunc("hour", "order_time").cast("timestamp_ntz").alias("hour_start"), "order_id")
         .agg(F.count(F.lit(1)).alias("items"))
         .orderBy("hour_start").write.mode("overwrite").parquet(f"{log}/batch_id={batch_id}"))
        hours = spark.read.parquet(f"{log}/batch_id={batch_id}").select("hour_start").distinct()
        span = hours.agg(F.min("hour_start").alias("lo"), F.max("hour_start").alias("hi")).first()
        if span["lo"] is None:
            return
        # Bounds as wall-clock text: a datetime literal would be read in the session time zone.
        lo, hi = (F.lit(v.isoformat(sep=" ")).cast("timestamp_ntz") for v in (span["lo"], span["hi"]))
        totals = (spark.read.parquet(log)
                  .where((F.col("batch_id") <= batch_id) & F.col("hour_start").between(lo, hi))
                  .join(hours, "hour_start", "left_semi")
                  .groupBy("hour_start", "order_id").agg(F.sum("items").alias("items"))
                  .groupBy("hour_start").agg(F.sum("items").alias("items"), F.count("order_id").alias("orders")))
        store.upsert(totals, table, ["hour_start"])
    return write


def stream_volume_by_hour(spark: SparkSession, folder: str, trigger_once: bool = True,
                          checkpoint: str | None = None) -> DataFrame:
    """Items and distinct orders per calendar hour, maintained as order files arrive."""
    spark = feed_session(spark, folder)
    tables, table = stream_tables(spark, folder, "hourly_volume"), table_name(folder, "hourly_volume")
    writer = (feed_stream(spark, folder, "customer_orders").writeStream
              .foreachBatch(_hourly_writer(spark, tables, table)))
    _run(writer, spark, tables, "hourly_volume", trigger_once, checkpoint)
    return TableStore.for_session(spark).read(table)


#: Orders per block of the order board.
BOARD_BLOCK = 1_000_000
BOARD_SCHEMA = "order_id BIGINT, order_time TIMESTAMP_NTZ, items BIGINT, courier_rows BIGINT, delivered_rows BIGINT, first_pickup TIMESTAMP_NTZ"


def order_events(items: DataFrame, courier_rows: DataFrame) -> DataFrame:
    """Both feeds as events of one kind: an ordered item has its order time, a courier row what became of the order."""
    placed = items.select("order_id", "order_time", F.lit(1).alias("items"), F.lit(0).alias("courier_rows"),
                          F.lit(0).alias("delivered_rows"), F.lit(None).cast("timestamp_ntz").alias("pickup_time"))
    handed = clean_deliveries(courier_rows).select(
        "order_id", F.lit(None).cast("timestamp_ntz").alias("order_time"), F.lit(0).alias("items"), F.lit(1).alias("courier_rows"),
        is_delivered().cast("int").alias("delivered_rows"), F.when(is_delivered(), F.col("pickup_time")).alias("pickup_time"))
    return placed.unionByName(handed)


def order_totals(events: DataFrame) -> DataFrame:
    """One row per order from its events in any order."""
    return events.groupBy("order_id").agg(
        F.min("order_time").alias("order_time"), F.sum("items").alias("items"), F.sum("courier_rows").alias("courier_rows"),
        F.sum("delivered_rows").alias("delivered_rows"), F.min("pickup_time").alias("first_pickup"))


def latest_totals(totals: DataFrame) -> DataFrame:
    """The totals of each order that cover the most events; totals only grow, so these are the newest."""
    row = F.struct(*[c for c in totals.columns if c not in ("order_id", "block")])
    newest = totals.groupBy("order_id", "block").agg(F.max_by(row, F.col("items") + F.col("courier_rows")).alias("row"))
    return newest.select("order_id", "row.*", "block")


def order_board(totals: DataFrame) -> DataFrame:
    """Status and waiting minutes of each order that has items.

    An order is delivered if any of its courier rows isn't cancelled, cancelled if all are, and waiting if it has
    none. The minutes run from the order to the first pickup that wasn't cancelled.
    """
    status = F.when(F.col("delivered_rows") > 0, "delivered").when(F.col("courier_rows") > 0, "cancelled").otherwise("waiting")
    return totals.where("items > 0").select("order_id", "order_time", "items", status.alias("status"),
                                            minutes_between("order_time", "first_pickup").alias("pickup_minutes"))


def stream_order_status(spark: SparkSession, folder: str, trigger_once: bool = True, checkpoint: str | None = None,
                        files_per_trigger: int | None = None) -> DataFrame:
    """Live order board: each order's status and waiting time, kept up to date as orders and courier rows arrive.

    The two feeds are one stream of events, so they share their state: one row of totals per order in the state
    store, for as long as the table lives, since a courier row may come days before or after its order. Each batch
    writes the new totals of the orders it touched; only their blocks of the table are written anew, and a batch that
    runs again after a failure writes the same totals. Orders of which only courier rows have come are kept
    until their items arrive, and not shown.
    """
    tables = stream_tables(spark, folder, "order_status")
    board = BlockTable(spark, f"{tables}/totals", BOARD_SCHEMA)
    events = order_events(feed_stream(spark, folder, "customer_orders", files_per_trigger),
                          feed_stream(spark, folder, "runner_orders", files_per_trigger))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()  # read for its blocks and for its rows
        try:
            board.merge(batch, F.floor(F.col("order_id") / BOARD_BLOCK), latest_totals)
        finally:
            batch.unpersist()

    _run(order_totals(events).writeStream.outputMode("update").foreachBatch(write), spark, tables, "order_status", trigger_once, checkpoint)
    return order_board(board.read())
