"""Jobs that own tables give the same tables when run again."""

from pyspark.sql import functions as F

from tests.compare import rows_differ

from ordermill.sources import BlockTable, TableStore
from ordermill.plans import loading


def test_loads_replace_not_append(spark, data_root, fresh_store):
    folder = f"{data_root}/sf0.001"
    first = sorted(loading.load_delivery_sources(spark, folder).collect())
    second = sorted(loading.load_delivery_sources(spark, folder).collect())
    assert first == second and len(first) == 7
    assert sorted(loading.load_loyalty_sources(spark, folder).collect()) == sorted(
        loading.load_loyalty_sources(spark, folder).collect())


def test_ratings_rerun_keeps_each_row_once(spark, data_root, fresh_store):
    folder = f"{data_root}/odd"
    first = loading.ratings_table(spark, folder).collect()
    second = loading.ratings_table(spark, folder).collect()
    assert rows_differ(first, second) is None
    assert len(second) == spark.read.parquet(f"{folder}/ratings.parquet").count()


def test_merge_is_idempotent(spark, data_root, fresh_store):
    folder = f"{data_root}/odd"
    first = loading.merge_deliveries(spark, folder).collect()
    second = loading.merge_deliveries(spark, folder).collect()
    assert rows_differ(first, second) is None
    assert len({r["order_id"] for r in second}) == len(second)


def test_quarantine_holds_failing_rows(spark, data_root, fresh_store):
    folder = f"{data_root}/odd"
    counts = {(r["table_name"], r["check_name"]): r["bad_rows"]
              for r in loading.validate_delivery_feeds(spark, folder).collect()}
    assert len(counts) == 9
    tagged = 0
    for table in ("customer_orders", "runner_orders", "ratings"):
        rows = TableStore.for_session(spark).read(f"quarantine/{table}")
        assert rows.where("size(failed_checks) = 0").count() == 0
        tagged += rows.selectExpr("explode(failed_checks)").count()
    assert tagged == sum(counts.values())


def test_ratings_new_file_appends_only_its_rows(spark, data_root, tmp_path, fresh_store):
    feed = tmp_path / "feed" / "ratings.parquet"
    source = spark.read.parquet(f"{data_root}/sf0.001/ratings.parquet")
    first, second = source.randomSplit([1.0, 1.0], seed=5)
    first.write.parquet(str(feed))
    assert loading.ratings_table(spark, str(tmp_path / "feed")).count() == first.count()
    assert loading.ratings_table(spark, str(tmp_path / "feed")).count() == first.count()
    second.write.mode("append").parquet(str(feed))
    table = loading.ratings_table(spark, str(tmp_path / "feed"))
    assert rows_differ(table.collect(), source.collect()) is None


def test_ratings_delivered_again_count_once(spark, data_root, tmp_path, fresh_store):
    source, feed = spark.read.parquet(f"{data_root}/sf0.001/ratings.parquet"), tmp_path / "feed"
    source.write.parquet(str(feed / "ratings.parquet"))
    loading.ratings_table(spark, str(feed))
    for file in (feed / "ratings.parquet").glob("*.parquet"):
        file.touch()  # the same file copied again
    assert rows_differ(loading.ratings_table(spark, str(feed)).collect(), source.collect()) is None
    source.coalesce(1).write.mode("overwrite").parquet(str(feed / "ratings.parquet"))  # new file names
    assert rows_differ(loading.ratings_table(spark, str(feed)).collect(), source.collect()) is None


def test_replaced_tables_keep_earlier_results_and_survive_a_stopped_write(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    first = store.replace(spark.range(3), "t")
    store.replace(spark.range(5), "t")
    (tmp_path / "t" / "99999999999999999999-stopped").mkdir()  # a write that never ended
    assert first.count() == 3 and store.read("t").count() == 5


def test_merge_rewrites_only_touched_blocks(spark, data_root, tmp_path, fresh_store):
    import os

    from ordermill.operators import cleaning

    feed = tmp_path / "feed"
    full = spark.read.parquet(f"{data_root}/sf0.001/runner_orders.parquet")
    full.where("order_id < 1000").write.parquet(str(feed / "runner_orders.parquet"))
    loading.merge_deliveries(spark, str(feed), block_size=500)
    table = next((fresh_store / "tables").glob("deliveries_by_order-*"))
    first_block = sorted((p.name, p.stat().st_mtime_ns) for p in (table / "block=0").iterdir())
    full.where("order_id >= 1000").write.mode("overwrite").parquet(str(feed / "runner_orders.parquet"))
    merged = loading.merge_deliveries(spark, str(feed), block_size=500)
    assert sorted((p.name, p.stat().st_mtime_ns) for p in (table / "block=0").iterdir()) == first_block
    expected = cleaning.one_row_per_order(cleaning.clean_deliveries(full))
    assert rows_differ(merged.collect(), expected.collect()) is None
    assert os.path.isdir(table / "block=2")


def test_stopped_merge_changes_nothing(spark, data_root, tmp_path, fresh_store):
    feed = tmp_path / "feed" / "runner_orders.parquet"
    full = spark.read.parquet(f"{data_root}/sf0.001/runner_orders.parquet")
    full.where("order_id < 1000").write.parquet(str(feed))
    first = loading.merge_deliveries(spark, str(feed.parent), block_size=500)
    before = first.collect()
    table = next((fresh_store / "tables").glob("deliveries_by_order-*"))
    # A later version of a block whose merge never ended.
    first.limit(3).write.parquet(str(table / "block=0" / "version=99999999999999999999-stopped"))
    full.where("order_id >= 1000").write.mode("overwrite").parquet(str(feed))
    merged = loading.merge_deliveries(spark, str(feed.parent), block_size=500)
    assert rows_differ(merged.where("order_id < 1000").collect(), before) is None
    assert rows_differ(first.collect(), before) is None


def test_block_table_reads_only_the_newest_versions(spark, tmp_path):
    table = BlockTable(spark, str(tmp_path / "t"), "k BIGINT, v STRING")
    largest = lambda rows: rows.groupBy("block", "k").agg(F.max("v").alias("v"))
    merge = lambda rows: table.merge(spark.createDataFrame(rows, "k BIGINT, v STRING"), F.floor(F.col("k") / 10), largest)
    merge([])
    assert table.read().columns == ["k", "v"] and table.read().count() == 0
    merge([(1, "a"), (1, "b"), (12, None), (None, "c")])
    merge([(2, "d"), (1, None)])
    rows = table.read()
    assert rows_differ(rows.collect(), [(1, "b"), (2, "d"), (12, None), (None, "c")]) is None
    # One scan of one version a block: nothing is joined or dealt out to find them.
    assert len({f.split("/version=")[0] for f in rows.inputFiles()}) == len({f.rsplit("/", 1)[0] for f in rows.inputFiles()}) == 3
    plan = rows._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") == 1 and "Join" not in plan and "Exchange" not in plan


def test_first_merge_of_single_rows_has_nothing_to_choose(spark, tmp_path):
    table, chosen = BlockTable(spark, str(tmp_path / "t"), "k BIGINT, v STRING"), []

    def largest(rows):
        chosen.append(rows)
        return rows.groupBy("block", "k").agg(F.max("v").alias("v"))

    for rows in ([(1, "a"), (12, None)], [(1, "b"), (2, "c")]):
        table.merge(spark.createDataFrame(rows, "k BIGINT, v STRING"), F.floor(F.col("k") / 10), largest, one_per_key=True)
    assert len(chosen) == 1 and rows_differ(table.read().collect(), [(1, "b"), (2, "c"), (12, None)]) is None


def test_order_profits_follow_late_orders_and_courier_rows(spark, data_root, tmp_path, fresh_store):
    feed = tmp_path / "feed"
    names = ["customer_orders", "runner_orders", "pizza_toppings"]
    full = {name: spark.read.parquet(f"{data_root}/odd/{name}.parquet") for name in names}

    def deliver(part: str) -> list:
        for name, rows in full.items():
            kept = rows if name == "pizza_toppings" else rows.where(part)
            kept.write.mode("overwrite").parquet(str(feed / f"{name}.parquet"))
        return sorted(loading.merge_order_profits(spark, str(feed), block_size=500).collect())

    deliver("xxhash64(*) % 2 = 0")  # some items and courier rows of an order come later
    merged = deliver("true")
    files = sorted((fresh_store / "tables").glob("order_profits-*/**/*.parquet"))
    assert merged == sorted(loading.merge_order_profits(spark, f"{data_root}/odd").collect())
    assert deliver("true") == merged
    assert [f for f in files if not f.exists()] == []
    assert len(set((fresh_store / "tables").glob("order_profits-500-*/**/*.parquet")) - set(files)) == 0
    # Orders that leave the feed keep their row.
    assert deliver("order_id < 0") == merged
