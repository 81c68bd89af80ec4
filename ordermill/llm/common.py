"""Helpers shared by the operators: staged tables, row keys, graph components and numbering."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def shared_folder(spark: SparkSession) -> str:
    """A new folder name under the session's checkpoint folder, which all executors share.

    Only a session that runs in one local process may do without the setting; it gets a temporary folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local["):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        root = tempfile.mkdtemp(prefix="ordermill-")
        spark.sparkContext.setCheckpointDir(root)
    return f"{root.rstrip('/')}/staged-{uuid.uuid4().hex}"


def staged(df: DataFrame) -> DataFrame:
    """``df`` written to the shared folder and read back: its plan runs once, and lost executors cost nothing."""
    path = shared_folder(df.sparkSession)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def row_key() -> Column:
    """Identifies a document by its id and text, so that repeated ids and missing ids stay apart.

    Rows that share a key are full repeats of each other and get the same answer.
    """
    return F.struct(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_hash"))


def components(edges: DataFrame) -> DataFrame:
    """Connected components of the graph with edges ``(a, b)``: one row ``(node, component)`` for each node.

    A component is named by its smallest node. Nodes are linked to the smallest node around them, from
    their larger and their smaller neighbours in turn, until every component is a star. Minima are
    aggregated before they are joined back, so that a node with very many edges can be split.
    """
    def minima(links: DataFrame) -> DataFrame:
        return staged(links.groupBy("a").agg(F.min("b").alias("low")))

    def stars(links: DataFrame) -> bool:
        """Whether every node either has one smaller neighbour or is the smallest itself."""
        ends = links.select(F.explode(F.array(F.struct(F.col("a").alias("node"), F.lit(1).alias("up")),
                                              F.struct(F.col("b").alias("node"), F.lit(0).alias("up")))).alias("end")).select("end.*")
        ups = ends.groupBy("node").agg(F.sum("up").alias("ups"), F.min("up").alias("least"))
        return ups.where("ups > 1 or ups = 1 and least = 0").isEmpty()

    edges = edges.select("a", "b").where("a <> b")
    links = staged(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    while not stars(links):
        both = links.union(links.select("b", "a"))
        low = minima(both).select("a", F.least("a", "low").alias("low"))
        large = staged(both.join(low, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).where("a <> b"))
        small = large.join(minima(large), "a")
        links = staged(small.select("a", F.col("low").alias("b"))
                       .union(small.where("b <> low").select("b", "low")).distinct())
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        links.select("b", "b").distinct())
