"""Where jobs write their tables and checkpoints.

Tables live under one root folder, by default ``<spark.sql.warehouse.dir>/ordermill``;
set ``ordermill.tables.dir`` to place them elsewhere. On a cluster both
settings name shared storage, so every executor and a restarted driver see
the same tables.
"""

from __future__ import annotations

import hashlib
import time
import uuid
from collections.abc import Callable

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

TABLES_DIR_CONF = "ordermill.tables.dir"


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _hadoop_fs(spark, path)
    return bool(fs.exists(jpath))


def stored_bytes(spark: SparkSession, paths: list[str]) -> int:
    """Bytes of the files at or below ``paths``; missing paths have none."""
    found = [_hadoop_fs(spark, path) for path in paths if path_exists(spark, path)]
    return sum(fs.getContentSummary(jpath).getLength() for fs, jpath in found)


def folder_key(folder: str) -> str:
    """Short digest naming the tables a stateful job keeps for one source folder."""
    return hashlib.sha1(folder.rstrip("/").encode()).hexdigest()[:12]


class TableStore:
    """Parquet tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.written: dict[str, list[str]] = {}  # versions that this store wrote, oldest first

    @classmethod
    def for_session(cls, spark: SparkSession) -> "TableStore":
        root = spark.conf.get(TABLES_DIR_CONF, None)
        if not root:
            root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/ordermill"
        return cls(spark, root)

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def newest(self, name: str) -> str | None:
        """Folder of the newest version of table ``name`` that was written to its end."""
        if not path_exists(self.spark, self.path(name)):
            return None
        fs, folder = _hadoop_fs(self.spark, self.path(name))
        versions = sorted((status.getPath().toString() for status in fs.listStatus(folder)), reverse=True)
        return next((v for v in versions if path_exists(self.spark, f"{v}/_SUCCESS")), None)

    def read(self, name: str) -> DataFrame:
        """The newest version of table ``name`` that was written to its end."""
        version = self.newest(name)
        if version is None:
            raise FileNotFoundError(f"no table {name} under {self.root}")
        return self.spark.read.parquet(version)

    def replace(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` as the new version of table ``name`` and read it back.

        Each version has a folder of its own, named by its time: a write that
        stops half way leaves the earlier version in force, and results that
        were read from earlier versions stay valid. Old versions are kept.
        Reading back the written files also cuts the lineage.
        """
        version = f"{self.path(name)}/{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
        df.write.parquet(version)
        self.written.setdefault(name, []).append(version)
        return self.spark.read.parquet(version)

    def save_model(self, model: PipelineModel, name: str) -> PipelineModel:
        """Save a model as the new version of ``name`` and return it as loaded from there.

        It counts once it is saved whole, so a stopped save leaves the earlier version in force.
        """
        version = f"{self.path(name)}/{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
        model.save(version)
        fs, done = _hadoop_fs(self.spark, f"{version}/_SUCCESS")
        fs.create(done).close()
        return self.load_model(name)

    def load_model(self, name: str) -> PipelineModel:
        """The newest version of a saved model."""
        version = self.newest(name)
        if version is None:
            raise FileNotFoundError(f"no model {name} under {self.root}")
        return PipelineModel.load(version)

    def upsert(self, df: DataFrame, name: str, keys: list[str]) -> DataFrame:
        """Write a new version of table ``name`` in which the rows of ``df`` replace those with the same keys.

        ``df`` has each key once; missing keys are equal to each other. Doing
        it again with the same rows changes nothing. Of the versions that
        this store wrote, the newest two are kept.
        """
        values = F.struct(*[c for c in df.columns if c not in keys])
        rows = df.select(*keys, values.alias("_row"), F.lit(1).alias("_new"))
        if self.newest(name):
            rows = rows.unionByName(self.read(name).select(*keys, values.alias("_row"), F.lit(0).alias("_new")))
        merged = rows.groupBy(*keys).agg(F.max_by("_row", "_new").alias("_row")).select(*keys, "_row.*")
        table = self.replace(merged, name)
        while len(self.written[name]) > 2:
            fs, version = _hadoop_fs(self.spark, self.written[name].pop(0))
            fs.delete(version, True)
        return table


class BlockTable:
    """A table with one row per key, stored in blocks of keys that have versions of their own.

    A merge writes new versions of only those blocks that its rows fall in. They count from the moment the
    merge is added to the list of ended ones, so a merge that stops half way changes nothing, and results
    that were read earlier stay valid.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark = spark
        self.path = path
        self.schema = f"{schema}, block BIGINT, version STRING"
        self.written: dict[str, list] = {}  # folders of each block that this object wrote, oldest first

    def _newest(self) -> DataFrame:
        ended = {row["version"] for row in self.spark.read.schema("version STRING").parquet(f"{self.path}/_ended").collect()}
        fs, pattern = _hadoop_fs(self.spark, f"{self.path}/block=*/version=*")
        newest = {}  # folders by their names alone, so that no stored row is read to find them
        for version in sorted(status.getPath().toString() for status in fs.globStatus(pattern)):
            block, _, name = version.rpartition("/version=")
            if name in ended:
                newest[block] = version
        if not newest:
            return self.spark.createDataFrame([], self.schema).drop("version")
        return self.spark.read.schema(self.schema).option("basePath", self.path).parquet(*newest.values()).drop("version")

    def read(self) -> DataFrame:
        """Rows of each block's newest version among the merges that ended."""
        return self._newest().drop("block")

    def merge(self, rows: DataFrame, block: Column, choose: Callable[[DataFrame], DataFrame], one_per_key: bool = False) -> None:
        """Merge ``rows`` into the blocks that ``block`` names; of old and new rows together, ``choose`` keeps one per key.

        ``one_per_key`` says that ``rows`` has each key once, so that the first merge has nothing to choose from.
        """
        rows = rows.withColumn("block", F.coalesce(block.cast("bigint"), F.lit(-1).cast("bigint")))
        stored = path_exists(self.spark, f"{self.path}/_ended")
        if stored:
            rows = rows.unionByName(self._newest().join(rows.select("block").distinct(), "block", "left_semi"))
        if stored or not one_per_key:
            rows = choose(rows)
        version = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
        (rows.withColumn("version", F.lit(version)).repartition("block")
         .write.mode("append").partitionBy("block", "version").parquet(self.path))
        self.spark.createDataFrame([(version,)], "version STRING").coalesce(1).write.mode("append").parquet(f"{self.path}/_ended")
        # Of the versions of a block that this object wrote, the newest two are kept.
        fs, pattern = _hadoop_fs(self.spark, f"{self.path}/block=*/version={version}")
        for status in fs.globStatus(pattern):
            versions = self.written.setdefault(status.getPath().getParent().getName(), [])
            versions.append(status.getPath())
            if len(versions) > 2:
                fs.delete(versions.pop(0), True)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared, stable checkpoint folder of the session.

    Uses ``spark.checkpoint.dir``; if it is unset, falls back to
    ``_checkpoints`` under the table root. Stream checkpoints must outlive the
    session, so this is a fixed folder, never one made up per run. The
    context's checkpoint folder (for ``DataFrame.checkpoint``) is set to it
    when the context has none.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = TableStore.for_session(spark).path("_checkpoints")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")
