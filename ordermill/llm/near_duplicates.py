"""Near-duplicate documents: sketches of shingle sets, banding, and exact verification on the full sets.

Documents are linked when the Jaccard similarity of their sets of word shingles reaches a threshold, and
grouped by the links. Equal sets are collapsed first, so exact copies cost one comparison. Sets that share
a band of their sketches may be similar; chains of such candidates form families, and only within a family
are sets compared. A large family is dealt into blocks of bounded size. Blocks are linked inside first, then
the largest groups of the blocks through a few of their sets, level by level. After that only sets outside
the family's largest group still have to meet the other blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordermill.llm.common import components, row_key, staged
from ordermill.llm.sketches import band_keys, shingle_set, sketch

BANDS, ROWS = 40, 5
#: Sets compared in one task at a time.
BLOCK = 1000
#: Pairs whose sketches agree in fewer coordinates than this below the threshold aren't compared in full:
#: about seven standard deviations.
SLACK = 0.2
#: Sets that stand for the largest group of a block when blocks are linked.
DELEGATES = 20


def _features(batches: Iterator[pd.DataFrame], width: int) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for start in range(0, len(batch), 500):
            part = batch.iloc[start : start + 500]
            sets = [shingle_set(text, width) for text in part["text"]]
            prints = np.array([np.frombuffer(xxhash.xxh3_128_digest(s.tobytes()), np.int64) for s in sets])
            filled = [i for i, s in enumerate(sets) if len(s)]
            bands: list = [None] * len(sets)
            for i, keys in zip(filled, band_keys(sketch([sets[i] for i in filled], BANDS * ROWS), ROWS)):
                bands[i] = keys
            yield pd.DataFrame({"doc_id": part["doc_id"].astype("Int64"), "text_hash": part["text_hash"],
                                "n_shingles": [len(s) for s in sets], "set_a": prints[:, 0], "set_b": prints[:, 1],
                                "bands": pd.Series(bands, index=part.index, dtype=object)})


def _sets(batches: Iterator[pd.DataFrame], width: int) -> Iterator[pd.DataFrame]:
    for batch in batches:
        items = [shingle_set(text, width).tobytes() for text in batch["text"]]
        yield batch[["node", "family"]].assign(items=items)


def link_sets(rows: pd.DataFrame, percent: int) -> pd.DataFrame:
    """Links between sets of one block that connect its groups: ``label, items`` in, pairs of labels ``a, b`` out.

    Rows with the same ``label`` are known to be connected. Sets that share a band are compared unless
    links found so far connect them already. With a column ``side``, only rows of different sides meet.
    """
    sets = [np.frombuffer(x, np.uint64) for x in rows["items"]]
    labels, sizes = rows["label"].to_numpy(), np.array([len(s) for s in sets])
    group = np.unique(labels, return_inverse=True)[1]
    sides = rows["side"].to_numpy() if "side" in rows else None
    sketches = sketch(sets, BANDS * ROWS)
    bands = band_keys(sketches, ROWS)
    links, compared = [], set()
    for column in range(BANDS):
        order = np.argsort(bands[:, column], kind="stable")
        starts = np.flatnonzero(bands[order[1:], column] != bands[order[:-1], column]) + 1
        for bucket in np.split(order, starts):
            for k, i in enumerate(bucket.tolist()):
                if (group[bucket] == group[i]).all():
                    break
                others = bucket[k + 1 :]
                others = others[group[others] != group[i]]
                if sides is not None:
                    others = others[sides[others] != sides[i]]
                others = others[100 * np.minimum(sizes[others], sizes[i]) >= percent * np.maximum(sizes[others], sizes[i])]
                alike = (sketches[others] == sketches[i]).mean(axis=1) >= percent / 100 - SLACK
                for j in others[alike].tolist():
                    pair = (min(i, j), max(i, j))
                    if group[i] == group[j] or pair in compared:
                        continue
                    compared.add(pair)
                    shared = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
                    if 100 * shared >= percent * (len(sets[i]) + len(sets[j]) - shared):
                        group[group == group[j]] = group[i]
                        links.append((labels[i], labels[j]))
    return pd.DataFrame(links, columns=["a", "b"], dtype="int64")


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Group near-duplicate documents.

    Needs columns ``doc_id`` and ``text``. Words end at ASCII white space, and A-Z count as a-z. Documents
    are linked when at least ``percent`` of all distinct shingles of two texts are in both. A text of fewer
    than ``shingle_words`` words is one shingle; an empty or missing text has none and is linked with nothing.

    Returns a row for each input row: ``row_key`` (see ``common.row_key``), ``n_shingles``, ``component_id``
    (the smallest doc_id of the group; missing ids are passed over) and ``first_row``, true for the
    one row key that stands for the group. Repeated rows share a key and so all their values.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_hash"), "text")
    rows = staged(texts.mapInPandas(
        lambda batches: _features(batches, shingle_words),
        "doc_id long, text_hash long, n_shingles long, set_a long, set_b long, bands array<long>"))
    key = F.struct("doc_id", "text_hash")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "text_hash")
    classes = staged(rows.where("n_shingles > 0").groupBy("set_a", "set_b")
                     .agg(F.min("doc_id").alias("low_id"), F.min(order).alias("low_row"), F.first("bands").alias("bands"))
                     .withColumn("node", F.monotonically_increasing_id()))

    members = classes.select("node", F.explode("bands").alias("band"))
    buckets = staged(members.groupBy("band").agg(F.min("node").alias("low"), F.max("node").alias("high"))
                     .where("low < high").select("band", "low"))
    families = staged(components(members.join(buckets, "band").select(F.col("node").alias("a"), F.col("low").alias("b")))
                      .withColumnRenamed("component", "family"))

    wanted = families.join(classes.select("node", "low_row"), "node").select(
        "node", "family", F.struct("low_row.doc_id", "low_row.text_hash").alias("row"))
    sets = staged(texts.select(key.alias("row"), "text").join(wanted, "row").dropDuplicates(["row"])
                  .select("node", "family", "text").mapInPandas(lambda b: _sets(b, shingle_words),
                                                                "node long, family long, items binary"))
    named = classes.join(_groups(sets, percent), "node", "left").withColumn("component", F.coalesce("label", "node"))
    lowest = staged(named.groupBy("component").agg(F.min("low_id").alias("component_id"), F.min("low_row").alias("first")))
    named = staged(named.select("set_a", "set_b", "component").join(lowest, "component").drop("component"))
    alone = F.col("n_shingles") == 0
    return rows.drop("bands").join(named, ["set_a", "set_b"], "left").select(
        key.alias("row_key"), "n_shingles",
        F.when(alone, F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"),
        (alone | (order == F.col("first"))).alias("first_row"))


def _relabelled(rows: DataFrame, links: DataFrame) -> DataFrame:
    """``rows`` with each ``label`` replaced by the smallest label that the links connect it to."""
    joined = components(links).withColumnRenamed("node", "label")
    return staged(rows.join(joined, "label", "left").withColumn("label", F.coalesce("component", "label")).drop("component"))


def _groups(sets: DataFrame, percent: int) -> DataFrame:
    """``node`` and ``label``: equal for sets of a family that chains of similar sets connect."""
    def linked(rows: DataFrame, *keys: str) -> DataFrame:
        return staged(rows.groupBy("family", *keys).applyInPandas(lambda block: link_sets(block, percent), "a long, b long"))

    sizes = staged(sets.groupBy("family").agg(F.ceil(F.count("*") / BLOCK).alias("blocks")))
    dealt = staged(sets.join(sizes, "family").withColumn("block", F.pmod(F.xxhash64("node"), "blocks")).withColumn("label", F.col("node")))
    labels = _relabelled(dealt.select("node", "label"), linked(dealt, "block"))
    blocks = sizes.agg(F.max("blocks")).first()[0] or 0
    if blocks < 2:
        return labels

    split = staged(dealt.where("blocks > 1").drop("label").join(labels, "node"))
    bridges = _bridges(split, blocks, linked)
    split, labels = _relabelled(split, bridges), _relabelled(labels, bridges)

    largest = split.groupBy("family", "label").count().groupBy("family").agg(F.max_by("label", "count").alias("largest"))
    marked = split.join(staged(largest), "family")
    # Sets outside the largest group meet every block; they are dealt into blocks of their own.
    rest = marked.where("label <> largest")
    tiles = staged(rest.select("family", F.col("block").alias("rest_block")).distinct())
    if tiles.isEmpty():
        return labels
    homes = marked.join(tiles, "family").withColumn("side", F.lit(0))
    guests = (rest.withColumn("rest_block", F.col("block"))
              .withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
              .withColumn("side", F.lit(1)))
    columns = ["family", "block", "rest_block", "label", "items", "side"]
    across = homes.select(columns).union(guests.select(columns)).where("block <> rest_block")
    return _relabelled(labels, linked(across, "block", "rest_block"))


def _bridges(split: DataFrame, blocks: int, linked) -> DataFrame:
    """Links between the largest groups of all blocks of a family, found in levels of bounded size."""
    keys, fan = ["family", "block"], BLOCK // DELEGATES
    largest = split.groupBy(*keys, "label").count().groupBy(keys).agg(F.max_by("label", "count").alias("label"))
    chosen, links = split.join(staged(largest), [*keys, "label"]), None
    drawn = Window.partitionBy(keys).orderBy(F.xxhash64("node"), "node")  # a block at most
    while blocks > 1:
        chosen = staged(chosen.withColumn("n", F.row_number().over(drawn)).where(F.col("n") <= DELEGATES).drop("n")
                        .withColumn("block", F.floor(F.col("block") / fan)))
        found = linked(chosen, "block")
        links, blocks = found if links is None else links.union(found), -(-blocks // fan)
    return links
