"""Streams fed in several files, stopped and restarted, end where the batch jobs end."""

import pytest
from pyspark.sql import functions as F

from ordermill.operators import cleaning, couriers, loyalty
from ordermill.plans.reference_sql import reference_sql
from ordermill.sources import Feeds, TableStore
from ordermill.streaming import jobs as streams
from tests.compare import duckdb_for, rows_differ


def _land(spark, source, landing, name, parts):
    """Split a feed into ``parts`` files, each with rows of all times, so that some arrive late."""
    df = Feeds(spark, source).read(name)
    part = F.pmod(F.xxhash64(*df.columns), F.lit(parts))
    return [(lambda i=i: df.where(part == i).coalesce(1).write.mode("overwrite").parquet(f"{landing}/{name}-{i:03d}.parquet"))
            for i in range(parts)]


@pytest.fixture
def landing(spark, data_root, tmp_path):
    folder = tmp_path / "landing"
    source = f"{data_root}/sf0.001"
    for lookup in ("menu",):
        Feeds(spark, source).read(lookup).write.parquet(f"{folder}/{lookup}.parquet")
    return str(folder), source


def _run_in_two_halves(spark, landing_folder, source, name, run, tmp_path):
    writers = _land(spark, source, landing_folder, name, 4)
    ckpt = str(tmp_path / "ckpt")
    for w in writers[:2]:
        w()
    run(spark, landing_folder, checkpoint=ckpt)
    for w in writers[2:]:
        w()
    run(spark, landing_folder, checkpoint=ckpt)
    return run(spark, landing_folder, checkpoint=ckpt)  # nothing new: unchanged


def test_stream_items_resume_without_loss_or_repeat(spark, landing, tmp_path, fresh_store):
    folder, source = landing
    result = _run_in_two_halves(spark, folder, source, "customer_orders", streams.stream_clean_order_items, tmp_path)
    expected = cleaning.normalise_items(Feeds(spark, source).customer_orders)
    assert rows_differ(result.collect(), expected.collect()) is None


def test_stream_points_equal_batch_points(spark, landing, tmp_path, fresh_store):
    folder, source = landing
    result = _run_in_two_halves(spark, folder, source, "purchases", streams.stream_loyalty_points, tmp_path)
    f = Feeds(spark, source)
    assert rows_differ(result.collect(), loyalty.loyalty_points(f.purchases, f.menu).collect()) is None


def test_stream_success_rate_equals_batch(spark, landing, tmp_path, fresh_store):
    folder, source = landing
    result = _run_in_two_halves(spark, folder, source, "runner_orders", streams.stream_runner_success_rate, tmp_path)
    batch = couriers.runner_success_rate(cleaning.clean_deliveries(Feeds(spark, source).runner_orders))
    assert rows_differ(result.select("runner_id", "percentage").collect(), batch.collect()) is None


def test_stream_hourly_volume_with_late_rows(spark, landing, tmp_path, fresh_store):
    folder, source = landing
    result = _run_in_two_halves(spark, folder, source, "customer_orders", streams.stream_volume_by_hour, tmp_path)
    items = Feeds(spark, source).customer_orders
    expected = (items.where("order_time IS NOT NULL")
                .groupBy(F.date_trunc("hour", "order_time").cast("timestamp_ntz").alias("hour_start"))
                .agg(F.count(F.lit(1)).alias("items"), F.count_distinct("order_id").alias("orders")))
    assert rows_differ(result.collect(), expected.collect()) is None


@pytest.mark.parametrize("order", [["customer_orders", "runner_orders"], ["runner_orders", "customer_orders"], None])
def test_order_board_is_the_same_for_every_order_of_arrival(spark, data_root, tmp_path, fresh_store, order, monkeypatch):
    monkeypatch.setattr(streams, "BOARD_BLOCK", 500)
    source, folder, checkpoint = f"{data_root}/odd", str(tmp_path / "landing"), str(tmp_path / "ckpt")
    writers = {name: _land(spark, source, folder, name, 2) for name in ("customer_orders", "runner_orders")}
    steps = ([writers[order[0]], writers[order[1]]] if order
             else [[writers["customer_orders"][0], writers["runner_orders"][1]], [writers["runner_orders"][0], writers["customer_orders"][1]]])
    for writes in steps:  # stopped and started again between the steps
        for write in writes:
            write()
        board = streams.stream_order_status(spark, folder, checkpoint=checkpoint, files_per_trigger=1)
    expected = duckdb_for(source).execute(reference_sql("stream_order_status")).fetchall()
    assert rows_differ(board.collect(), expected) is None
    # Courier rows that are sent again, after a restart, change nothing.
    Feeds(spark, source).runner_orders.write.parquet(f"{folder}/runner_orders-again.parquet")
    assert rows_differ(streams.stream_order_status(spark, folder, checkpoint=checkpoint).collect(), expected) is None


def test_removed_sink_is_rebuilt_from_the_feed(spark, data_root, fresh_store):
    import shutil

    folder = f"{data_root}/sf0.001"
    expected = Feeds(spark, folder).customer_orders.count()
    assert streams.stream_clean_order_items(spark, folder).count() == expected
    # The test removes the tables it made; the default checkpoint stays behind.
    shutil.rmtree(fresh_store / "tables")
    assert streams.stream_clean_order_items(spark, folder).count() == expected


def test_stream_table_on_disk_has_each_key_once(spark, landing, tmp_path, fresh_store):
    folder, source = landing
    _run_in_two_halves(spark, folder, source, "purchases", streams.stream_loyalty_points, tmp_path)
    table = TableStore.for_session(spark).read(streams.table_name(folder, "customer_points"))
    assert table.count() == table.select("customer_id").distinct().count() > 0


def test_upsert_replaces_rows_by_key_and_drops_its_old_versions(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    for rows in ([(1, "a"), (None, "b")], [(None, "c"), (2, "d")], [(2, "e")], [(2, "e")]):
        table = store.upsert(spark.createDataFrame(rows, "id int, name string"), "t", ["id"])
    assert sorted(table.collect(), key=str) == sorted([(1, "a"), (None, "c"), (2, "e")], key=str)
    assert len(list((tmp_path / "t").iterdir())) == 2
