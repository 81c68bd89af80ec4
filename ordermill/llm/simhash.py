"""Near-duplicate documents by SimHash fingerprints, linked by search in BK-trees.

A fingerprint has 64 bits, each the majority vote of the hashes of all word shingles of a text, so similar texts
have fingerprints that differ in few bits. Equal fingerprints count once. The others are dealt to shards such that
any two within the radius share a shard: of ``radius + 2`` blocks of bits, two at least are equal. A shard is
searched by its BK-tree, in which a child is keyed by its distance to the parent: for a fingerprint at distance d
from a node, only children keyed from d - radius to d + radius can hold a match. A shard that grows large is dealt
again by its other bits, which leaves room for a bounded number of different fingerprints in each.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.llm.common import components, staged
from ordermill.llm.sketches import LOWER

#: Spark's own seed for this hash.
SEED = 42
#: Fingerprints of a shard from which on it is dealt again.
LARGE = 1000
#: Shingles whose votes are counted at a time, and fingerprints searched at a time.
BLOCK = 20_000


def fingerprint(text: str | None, width: int = 3) -> int:
    """The fingerprint of a text as a signed integer.

    A-Z count as a-z; words end at ASCII white space. Every shingle of ``width`` words votes as often as it
    occurs. A shorter text is one shingle; a text without words has fingerprint 0.
    """
    words = (text or "").encode("utf-8", "surrogatepass").translate(LOWER).split()
    if not words:
        return 0
    joined, lengths = b" ".join(words), np.fromiter(map(len, words), np.int64, len(words))
    ends, run = np.cumsum(lengths + 1) - 1, min(width, len(words))
    spans = zip((ends - lengths)[: len(words) - run + 1].tolist(), ends[run - 1 :].tolist())
    hashes = np.fromiter((xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in spans), ">u8", len(words) - run + 1)
    votes = sum(np.unpackbits(hashes[k : k + BLOCK].view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
                for k in range(0, len(hashes), BLOCK))
    return int.from_bytes(np.packbits(2 * votes > len(hashes)).tobytes(), "big", signed=True)


def _fingerprints(batches: Iterator[pd.DataFrame], width: int) -> Iterator[pd.DataFrame]:
    for batch in batches:
        yield pd.DataFrame({"doc_id": batch["doc_id"].astype("Int64"),
                            "fingerprint": np.array([fingerprint(text, width) for text in batch["text"]], np.int64)})


def masks(radius: int, places: list[int]) -> list[list[int]]:
    """Choices of two blocks of the bit ``places``: one at least is equal in any two fingerprints within the radius."""
    blocks = np.array_split(places, radius + 2)
    return [[*map(int, a), *map(int, b)] for a, b in combinations(blocks, 2)]


def _signed(places: list[int]) -> int:
    value = sum(1 << place for place in places)
    return value - (1 << 64) if value >> 63 else value


class Forest:
    """BK-trees over groups of fingerprints, built and searched a level at a time for all trees together."""

    def __init__(self, prints: np.ndarray, group: np.ndarray):
        """``group`` numbers the tree of each of the different (unsigned) ``prints``, in ascending order."""
        self.prints = prints
        # In each slot - a tree, or a parent and a distance - the first fingerprint becomes the node.
        self.children: list[tuple[np.ndarray, np.ndarray]] = []
        rows, slots = np.arange(len(prints)), group
        while len(rows):
            keys, heads, slot = np.unique(slots, return_index=True, return_inverse=True)
            nodes = rows[heads]
            self.children.append((keys, nodes))
            others = np.ones(len(rows), bool)
            others[heads] = False
            rows, parents = rows[others], nodes[slot[others]]
            slots = parents * 65 + np.bitwise_count(prints[rows] ^ prints[parents])

    def links(self, group: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of places in ``prints``, the first smaller, of the same tree and within the radius."""
        found = []
        for start in range(0, len(self.prints), BLOCK):
            asked = np.arange(start, min(start + BLOCK, len(self.prints)))
            slots = group[asked]
            for keys, nodes in self.children:
                at = np.minimum(np.searchsorted(keys, slots), len(keys) - 1)
                there = keys[at] == slots
                asked, node = asked[there], nodes[at[there]]
                distance = np.bitwise_count(self.prints[asked] ^ self.prints[node]).astype(np.int64)
                near = (distance <= radius) & (asked < node)
                found.append((asked[near], node[near]))
                edges = distance[:, None] + np.arange(-radius, radius + 1)
                allowed = (edges > 0) & (edges <= 64)
                slots = (node[:, None] * 65 + edges)[allowed]
                asked = np.repeat(asked, allowed.sum(axis=1))
        return tuple(np.concatenate(side) for side in zip(*found))


def joined(size: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of ``size`` places, the smallest place that the pairs ``a, b`` connect it to."""
    label = np.arange(size)
    while True:
        low, before = np.minimum(label[a], label[b]), label.copy()
        np.minimum.at(label, label[a], low)
        np.minimum.at(label, label[b], low)
        label = label[label]
        if (label == before).all():
            return label


def _search(batches: Iterator[pd.DataFrame], radius: int) -> Iterator[pd.DataFrame]:
    """Links that connect the similar fingerprints of each shard, at most one for each fingerprint."""
    for batch in batches:
        prints = np.concatenate(batch["members"].tolist()).view(np.uint64) if len(batch) else np.empty(0, np.uint64)
        group = np.repeat(np.arange(len(batch)), [len(members) for members in batch["members"]])
        if len(prints):
            label = joined(len(prints), *Forest(prints, group).links(group, radius))
            linked = label != np.arange(len(prints))
            yield pd.DataFrame({"a": prints[linked].view(np.int64), "b": prints[label[linked]].view(np.int64)})


def similar_fingerprints(prints: DataFrame, radius: int = 2, large: int = LARGE) -> DataFrame:
    """Links ``a, b`` that connect the different values of ``fingerprint`` within the radius (up to 3) of each other."""
    def dealt(rows: DataFrame, choices: dict[int, list[int]]) -> DataFrame:
        keys = [F.struct(F.lit(number).alias("choice"), F.col("fingerprint").bitwiseAND(F.lit(_signed(places))).alias("bits"))
                for number, places in choices.items()]
        return rows.select("fingerprint", F.explode(F.array(*keys)).alias("key")).select("fingerprint", "key.*")

    shard, outer = ["choice", "bits"], dict(enumerate(masks(radius, list(range(64)))))
    members = dealt(prints, outer)
    sizes = staged(members.groupBy(*shard).count().where("count > 1"))
    shards = members.join(sizes.where(F.col("count") <= large), shard).select("fingerprint", *shard)
    crowded = staged(members.join(sizes.where(F.col("count") > large), shard).select("fingerprint", "choice"))
    for number, places in outer.items():
        rest = [place for place in range(64) if place not in places]
        inner = {len(outer) * (number + 1) + k: places + more for k, more in enumerate(masks(radius, rest))}
        shards = shards.union(dealt(crowded.where(F.col("choice") == number).select("fingerprint"), inner))
    grouped = shards.groupBy(*shard).agg(F.collect_list("fingerprint").alias("members")).where(F.size("members") > 1)
    return grouped.select("members").mapInPandas(lambda batches: _search(batches, radius), "a long, b long")


def fingerprint_groups(docs: DataFrame, width: int = 3, radius: int = 2, large: int = LARGE) -> DataFrame:
    """Group documents whose fingerprints differ in at most ``radius`` bits, directly or through others.

    Needs ``doc_id`` and ``text``. Returns a row for each input row: ``doc_id``, ``fingerprint`` (16 hexadecimal
    digits) and ``component_id``, the smallest doc_id of the group (missing ids are passed over). Missing and empty
    texts all have fingerprint 0 and so are one group. Shards of more than ``large`` fingerprints are dealt again.
    """
    rows = staged(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
                  .mapInPandas(lambda batches: _fingerprints(batches, width), "doc_id long, fingerprint long"))
    prints = staged(rows.groupBy("fingerprint").agg(F.min("doc_id").alias("low")))
    groups = components(staged(similar_fingerprints(prints.select("fingerprint"), radius, large))).withColumnRenamed("node", "fingerprint")
    named = staged(prints.join(groups, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint")))
    lowest = named.groupBy("component").agg(F.min("low").alias("component_id"))
    named = staged(named.join(lowest, "component").select("fingerprint", "component_id"))
    return rows.join(named, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
