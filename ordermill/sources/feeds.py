"""Readers for the raw feeds.

A feed folder holds one Parquet dataset per feed, named ``<feed>.parquet``
(a file or a folder of part files). Each feed is read with its declared
schema, so a drifting file schema fails loudly instead of silently changing
column types, and Parquet scans get column pruning and filter pushdown.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ordermill.sources.schemas import FEEDS, schema_of
from ordermill.sources.store import stored_bytes

#: Most bytes of feed files whose rows one task sorts or groups at a time. Feeds pack about 100,000 rows into a megabyte.
TASK_BYTES = 8 * 1024 * 1024


def feed_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def feed_session(spark: SparkSession, folder: str, task_bytes: int = TASK_BYTES) -> SparkSession:
    """The session to read the feeds of ``folder`` in, whose tasks need as much memory however large the feeds are.

    A fixed number of shuffle partitions gives each task more rows as feeds grow. Feeds that are too large for the
    partitions of ``spark`` get a session with its settings and more partitions; ``spark`` itself isn't changed.
    """
    partitions = -(-stored_bytes(spark, [feed_path(folder, name) for name in FEEDS]) // task_bytes)
    if partitions <= int(spark.conf.get("spark.sql.shuffle.partitions")):
        return spark
    session = spark.newSession()
    smaller = {"spark.sql.shuffle.partitions": str(partitions), "spark.sql.files.maxPartitionBytes": f"{2 * task_bytes}b",
               "spark.sql.adaptive.advisoryPartitionSizeInBytes": f"{2 * task_bytes}b"}
    for key, value in {**spark.conf.getAll, **smaller}.items():
        if session.conf.get(key, None) != value:
            session.conf.set(key, value)
    return session


class Feeds:
    """Lazy access to the feeds of one folder: ``Feeds(spark, path).customer_orders``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = feed_session(spark, folder)
        self.folder = folder

    def read(self, name: str) -> DataFrame:
        if name not in FEEDS:
            raise KeyError(f"unknown feed {name!r}")
        return self.spark.read.schema(schema_of(name)).parquet(feed_path(self.folder, name))

    def __getattr__(self, name: str) -> DataFrame:
        if name in FEEDS:
            return self.read(name)
        raise AttributeError(name)
