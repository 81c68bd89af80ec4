"""Approximate nearest neighbours by a tree of k-means clusters, searched best bin first.

The tree is fitted on a bounded sample; every vector is then filed under a leaf. A query opens the branches
with the nearest centres first, through a priority queue, until it has seen a number of leaves. That number
is widened on sample queries until enough of their true neighbours are found. Queries meet the vectors of
their leaves in blocks of bounded size, whatever the size of a leaf.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordermill.llm.common import staged

#: Vectors and queries that meet in one task at a time.
BLOCK = 20_000


@dataclass(frozen=True)
class Tree:
    """Centres of all nodes, the children of each inner node, and the leaf number of the others (else -1)."""

    centres: np.ndarray
    children: list[np.ndarray]
    leaf: np.ndarray
    visits: int

    def file(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of each unit vector, always by the nearest child."""
        at = np.zeros(len(vectors), np.int64)
        while (inner := self.leaf[at] < 0).any():
            for node in np.unique(at[inner]):
                rows = np.flatnonzero(at == node)
                at[rows] = self.children[node][np.argmax(vectors[rows] @ self.centres[self.children[node]].T, axis=1)]
        return self.leaf[at]

    def search(self, vector: np.ndarray, visits: int, sizes: np.ndarray | None = None, enough: int = 0) -> list[int]:
        """The first ``visits`` leaves for a unit vector, best bin first.

        With the ``sizes`` of all leaves, more are opened until they hold ``enough`` vectors.
        """
        near = self.centres @ vector
        queue, leaves, held = [(-near[0], 0)], [], 0
        while queue and (len(leaves) < visits or sizes is not None and held < enough):
            _, node = heapq.heappop(queue)
            if self.leaf[node] >= 0:
                leaves.append(int(self.leaf[node]))
                held += 0 if sizes is None else int(sizes[leaves[-1]])
            for child in self.children[node]:
                heapq.heappush(queue, (-near[child], int(child)))
        return leaves


def k_means(vectors: np.ndarray, k: int, random: np.random.Generator, turns: int = 8) -> np.ndarray:
    """The cluster of each unit vector by cosine."""
    centres = vectors[random.choice(len(vectors), k, replace=False)]
    for _ in range(turns):
        own = np.argmax(vectors @ centres.T, axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, own, vectors)
        lengths = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(lengths > 0, sums / np.maximum(lengths, 1e-12), centres)
    return np.argmax(vectors @ centres.T, axis=1)


def fit_tree(sample: np.ndarray, nearest: int, recall: float, branches: int = 8, leaf_size: int = 150, seed: int = 1) -> Tree:
    """Cluster unit vectors into a tree and find how many leaves reach ``recall`` on up to 300 of them."""
    random = np.random.default_rng(seed)
    centres, children, leaf, leaves = [sample.mean(axis=0) if len(sample) else np.zeros(1)], [np.array([], np.int64)], [-1], 0
    waiting = [(0, np.arange(len(sample)))]
    while waiting:
        node, rows = waiting.pop()
        own = k_means(sample[rows], branches, random) if len(rows) > max(leaf_size, branches) else np.zeros(len(rows), np.int64)
        groups = np.unique(own)
        if len(groups) < 2:
            leaf[node], leaves = leaves, leaves + 1
            continue
        children[node] = np.arange(len(centres), len(centres) + len(groups))
        for group in groups:
            centre = sample[rows[own == group]].mean(axis=0)
            centres.append(centre / max(np.linalg.norm(centre), 1e-12))
            children.append(np.array([], np.int64))
            leaf.append(-1)
            waiting.append((len(centres) - 1, rows[own == group]))
    tree = Tree(np.array(centres), children, np.array(leaf), leaves)
    if leaves < 2:
        return tree
    filed = tree.file(sample)
    queries = random.choice(len(sample), min(300, len(sample)), replace=False)
    needed = []
    for query in queries:
        scores = sample @ sample[query]
        scores[query] = -np.inf
        turn = {found: k + 1 for k, found in enumerate(tree.search(sample[query], leaves))}
        needed += [turn[filed[i]] for i in np.argsort(-scores)[:nearest]]
    return Tree(tree.centres, children, tree.leaf, int(np.quantile(needed, recall, method="higher")))


def unit(vectors: pd.Series) -> np.ndarray:
    data = np.array(vectors.tolist(), np.float64)
    return data / np.linalg.norm(data, axis=1, keepdims=True)


def nearest_neighbours(vectors: DataFrame, is_query, nearest: int = 5, recall: float = 0.97, sample_rows: int = 20_000) -> DataFrame:
    """The ``nearest`` vectors by cosine for each vector that the condition ``is_query`` selects.

    ``vectors`` needs ``vec_id`` and ``embedding``, all of one length. Missing ids, and vectors that are
    missing, zero, or hold missing or infinite numbers, take no part. Returns ``query_id, rank, vec_id,
    score``, ties by the smaller id. Rows that repeat an id and its vector count once. The tree is fitted on at
    most ``sample_rows`` vectors drawn by a hash. Equal vectors are searched as one, so copies cost nothing.
    """
    sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & sound & F.exists("embedding", lambda x: x != 0))
    rows = staged(rows.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"),
                              is_query.alias("query")).distinct())

    # Of equal vectors, only the smallest ids can be among the nearest of any query, itself left out.
    smallest = Window.partitionBy("embedding").orderBy("vec_id")
    kinds = staged(rows.withColumn("n", F.row_number().over(smallest)).where(F.col("n") <= nearest + 1)
                   .groupBy("embedding").agg(F.sort_array(F.collect_list("vec_id")).alias("ids")).withColumn("kind", F.element_at("ids", 1)))
    sample = kinds.select("kind", "embedding").orderBy(F.xxhash64("kind"), "kind").limit(sample_rows).toPandas()
    if sample.empty:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    tree = fit_tree(unit(sample["embedding"]), nearest, recall)

    @F.pandas_udf("long")
    def file(embeddings: pd.Series) -> pd.Series:
        return pd.Series(tree.file(unit(embeddings)))

    filed = staged(kinds.select("kind", "embedding", file("embedding").alias("leaf")))
    sizes = np.zeros(tree.leaf.max() + 1, np.int64)
    for row in filed.groupBy("leaf").agg(F.count("*").alias("held")).collect():  # a row for each leaf
        sizes[row["leaf"]] = row["held"]

    @F.pandas_udf("array<long>")
    def visit(embeddings: pd.Series) -> pd.Series:
        return pd.Series([tree.search(vector, tree.visits, sizes, nearest + 1) for vector in unit(embeddings)])

    asked = rows.where("query").join(kinds.select("kind", F.col("embedding")), "embedding")
    asking = staged(asked.select("vec_id", "kind"))
    queries = staged(kinds.join(asking.select("kind").distinct(), "kind").select(
        "kind", "embedding", F.explode(visit("embedding")).alias("leaf")))

    # Both sides of a leaf are cut into blocks; a row for each leaf says into how many.
    blocks = staged(filed.groupBy("leaf").agg(F.ceil(F.count("*") / BLOCK).alias("of_vectors"))
                    .join(queries.groupBy("leaf").agg(F.ceil(F.count("*") / BLOCK).alias("of_queries")), "leaf"))

    def dealt(side: DataFrame, own: str, other: str) -> DataFrame:
        return (side.join(blocks, "leaf").withColumn(own, F.pmod(F.xxhash64("kind"), own))
                .withColumn(other, F.explode(F.sequence(F.lit(0).cast("long"), F.col(other) - 1))))

    def compare(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        if left.empty or right.empty:
            return pd.DataFrame({"query": [], "kind": [], "score": []}).astype({"query": "int64", "kind": "int64"})
        asked, found = np.array(left["embedding"].tolist()), np.array(right["embedding"].tolist())
        norms, kinds = np.sqrt((found * found).sum(axis=1)), right["kind"].to_numpy()
        parts = []
        for start in range(0, len(asked), 500):
            scores = asked[start : start + 500] @ found.T / norms
            keep = min(nearest + 1, len(found))
            edge = np.partition(scores, -keep, axis=1)[:, -keep]
            # A margin for rounding; the exact scores below decide.
            query, vector = np.nonzero(scores >= edge[:, None] - 1e-9 * np.abs(edge[:, None]) - 1e-12)
            parts.append((query + start, vector))
        query, vector = (np.concatenate(x) for x in zip(*parts))
        exact = (asked[query] * found[vector]).sum(axis=1) / (np.sqrt((asked[query] ** 2).sum(axis=1)) * norms[vector])
        return pd.DataFrame({"query": left["kind"].to_numpy()[query], "kind": kinds[vector], "score": exact})

    keys = ["leaf", "of_vectors", "of_queries"]
    near = (dealt(queries, "of_queries", "of_vectors").groupBy(keys)
            .cogroup(dealt(filed, "of_vectors", "of_queries").groupBy(keys)).applyInPandas(compare, "query long, kind long, score double"))
    best = Window.partitionBy("query").orderBy(F.desc("score"), "kind")
    near = near.withColumn("n", F.row_number().over(best)).where(F.col("n") <= nearest + 1).drop("n")
    # Each query has at most (nearest + 1) kinds with as many ids.
    answers = staged(near.join(kinds.select("kind", "ids"), "kind").groupBy("query").agg(F.flatten(F.collect_list(
        F.transform("ids", lambda i: F.struct((-F.col("score")).alias("away"), i.alias("vec_id"))))).alias("found")))
    others = F.filter(F.sort_array("found"), lambda x: x["vec_id"] != F.col("query_id"))
    return (asking.distinct().select(F.col("vec_id").alias("query_id"), F.col("kind").alias("query")).join(answers, "query")
            .select("query_id", F.posexplode(F.slice(others, 1, nearest)).alias("at", "item"))
            .select("query_id", (F.col("at") + 1).alias("rank"), "item.vec_id", (-F.col("item.away")).alias("score")))
