"""The session that feeds are read in grows its partitions with the feeds."""

from ordermill.sources.feeds import Feeds, feed_session


def test_large_feeds_get_more_partitions(spark, data_root):
    folder = f"{data_root}/sf0.01"
    before = spark.conf.get("spark.sql.shuffle.partitions")
    session = feed_session(spark, folder, task_bytes=1024)
    assert int(session.conf.get("spark.sql.shuffle.partitions")) > int(before)
    assert spark.conf.get("spark.sql.shuffle.partitions") == before
    for name in ("spark.sql.session.timeZone", "spark.sql.autoBroadcastJoinThreshold", "spark.sql.warehouse.dir"):
        assert session.conf.get(name) == spark.conf.get(name)


def test_small_feeds_keep_the_session(spark, data_root):
    assert Feeds(spark, f"{data_root}/sf0.001").spark is spark
