"""Training-order materialisation: token ids of a corpus in a fixed random order, in files read front to back.

The ids of the documents follow each other in sequences of a fixed length, and a keyed permutation gives every
sequence a global slot. It needs no sort and no random state: the same key and count always give the same
order. Each shard file holds a range of slots, and all but the last hold equally many, so the file and the
place of any slot follow by arithmetic: a reader that knows how many sequences it has used continues with one seek.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.llm.common import staged
from ordermill.llm.files import read_range, write_file
from ordermill.llm.sketches import GOLDEN, mix
from ordermill.llm.tokens import token_ids, vocabulary_path

TURNS = 4
#: Sequences handed on at a time, however long a document is.
CHUNK = 2048


def permute(index: np.ndarray, count: int, key: int) -> np.ndarray:
    """A keyed permutation of 0 to ``count - 1``: a Feistel network over the next even power of two.

    Results beyond the range go through the network again until they fall inside (cycle walking), which
    keeps the mapping one to one.
    """
    half = np.uint64(max(1, (max(count - 1, 1).bit_length() + 1) // 2))
    mask = np.uint64((1 << int(half)) - 1)
    keys = mix(np.arange(1, TURNS + 1, dtype=np.uint64) * GOLDEN + np.uint64(key))
    slots = index.astype(np.uint64)
    outside = np.arange(len(slots))
    while len(outside):
        left, right = slots[outside] >> half, slots[outside] & mask
        for turn in keys:
            left, right = right, left ^ (mix(right ^ turn) & mask)
        slots[outside] = left << half | right
        outside = outside[slots[outside] >= count]
    return slots.astype(np.int64)


def sequences(batches: Iterator[pd.DataFrame], record: int, path: str, end: int, chunk: int) -> Iterator[pd.DataFrame]:
    """The ids of a partition's documents cut into sequences of ``record`` ids; the last is filled up with ``end``.

    ``pieces`` tells which part of which document stands where in the sequence. ``chunk`` sequences are handed
    on at a time.
    """
    part, count = TaskContext.get().partitionId(), 0
    open_ids, open_pieces = np.empty(0, "<u2"), []

    def rows(ids: np.ndarray, pieces: list[list[dict]]) -> pd.DataFrame:
        return pd.DataFrame({"part": part, "n": np.arange(count, count + len(pieces)),
                             "ids": [x.tobytes() for x in ids.reshape(-1, record)], "pieces": pieces})

    for batch in batches:
        for doc_id, text in zip(batch["doc_id"].astype(object).where(batch["doc_id"].notna(), None), batch["text"]):
            ids = token_ids(text, path, end).astype("<u2")
            start = 0
            while start < len(ids):
                taken = ids[start : start + chunk * record - len(open_ids)]
                at, done = len(open_ids), 0
                open_ids = np.concatenate([open_ids, taken])
                while done < len(taken):
                    first = (at + done) % record
                    piece = taken[done : done + record - first]
                    if first == 0:
                        open_pieces.append([])
                    open_pieces[-1].append({"doc_id": doc_id, "start": start + done, "first": first, "length": len(piece),
                                            "ids_crc32": zlib.crc32(piece.tobytes())})
                    done += len(piece)
                start += len(taken)
                if len(open_ids) == chunk * record:
                    yield rows(open_ids, open_pieces)
                    count, open_ids, open_pieces = count + chunk, open_ids[:0], []
    if len(open_ids):
        yield rows(np.append(open_ids, np.full(-len(open_ids) % record, end, "<u2")), open_pieces)


def with_slots(rows: DataFrame, key: int) -> tuple[DataFrame, int]:
    """``rows``, numbered by ``part`` and ``n`` in it, with a column ``slot``; and their number."""
    parts = rows.groupBy("part").count().orderBy("part").toPandas()  # a row for each task
    starts = np.zeros(int(parts["part"].max()) + 1 if len(parts) else 1, np.int64)
    starts[parts["part"]] = parts["count"].cumsum() - parts["count"]
    count = int(parts["count"].sum())

    @F.pandas_udf("long")
    def slot(part: pd.Series, n: pd.Series) -> pd.Series:
        return pd.Series(permute(starts[part.to_numpy()] + n.to_numpy(), count, key))

    return rows.withColumn("slot", slot("part", "n")), count


def materialise(docs: DataFrame, folder: str, key: int = 1, record: int = 1024, shard_records: int = 8192,
                path: str | None = None, end: int = 2) -> DataFrame:
    """Write the token ids of all documents (``doc_id, text``) to ``folder`` in the order of ``key``.

    Shard ``n`` holds the sequences with slots from ``n * shard_records`` on, each of ``record`` unsigned 16-bit
    little-endian ids. Every document ends with ``end``; a missing or empty text has only that id. Returns
    the index, a row for each piece of a document in a sequence: ``doc_id, start`` (ids of the document
    before the piece), ``slot, first`` (its place in the sequence), ``length`` and ``ids_crc32``. Repeated
    documents each have their pieces; without documents nothing is written.
    """
    path = path or vocabulary_path()
    cut = staged(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInPandas(
        lambda batches: sequences(batches, record, path, end, CHUNK),
        "part int, n long, ids binary, "
        "pieces array<struct<doc_id: long, start: long, first: int, length: int, ids_crc32: long>>"))
    placed, count = with_slots(cut, key)

    def write(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("slot")
        shard = int(group["shard"].iloc[0])
        if group["slot"].tolist() != list(range(shard * shard_records, min((shard + 1) * shard_records, count))):
            raise ValueError(f"shard {shard} lacks sequences")
        write_file(folder, shard_name(shard), group["ids"])
        return pd.DataFrame({"shard": [shard]})

    shards = placed.select("slot", "ids", F.floor(F.col("slot") / shard_records).alias("shard")).groupBy("shard")
    written = shards.applyInPandas(write, "shard long").count()
    if written != -(-count // shard_records):
        raise ValueError(f"{written} shards written for {count} sequences")
    return placed.select("slot", F.explode("pieces").alias("piece")).select(
        "piece.doc_id", "piece.start", "slot", "piece.first", "piece.length", "piece.ids_crc32")


def shard_name(shard: int) -> str:
    return f"shard-{shard:08d}.u16"


def read_records(folder: str, first: int, count: int, record: int = 1024, shard_records: int = 8192) -> np.ndarray:
    """The sequences with slots from ``first`` on, ``count`` of them, one in each row; all must be there."""
    parts = [np.empty(0, "<u2")]
    while count > 0:
        shard, at = divmod(first, shard_records)
        taken = min(count, shard_records - at)
        parts.append(np.frombuffer(read_range(folder, shard_name(shard), 2 * record * at, 2 * record * taken), "<u2"))
        first, count = first + taken, count - taken
    return np.concatenate(parts).reshape(-1, record)


def verified(index: DataFrame, folder: str, record: int = 1024, shard_records: int = 8192) -> DataFrame:
    """The index with ``intact``: whether the ids read back from the shards have the recorded checksum.

    Pieces are brought into the order of their slots first, so that each batch of them reads one stretch of a shard.
    """
    def check(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            intact = np.zeros(len(batch), bool)
            slots = batch["slot"].to_numpy()
            for shard in np.unique(slots // shard_records):
                rows = np.flatnonzero(slots // shard_records == shard)
                low = int(slots[rows].min())
                ids = read_records(folder, low, int(slots[rows].max()) - low + 1, record, shard_records)
                for i, slot, first, length, crc in zip(rows, slots[rows], *(batch[c].to_numpy()[rows] for c in ("first", "length", "ids_crc32"))):
                    intact[i] = zlib.crc32(ids[slot - low, first : first + length].tobytes()) == crc
            yield batch.assign(intact=intact, doc_id=batch["doc_id"].astype("Int64"))

    near = index.repartition(F.floor(F.col("slot") / shard_records)).sortWithinPartitions("slot")
    return near.mapInPandas(check, "doc_id long, start long, slot long, first int, length int, ids_crc32 long, intact boolean")
