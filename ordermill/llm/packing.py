"""Best-fit packing: place tokenised documents into as few fixed-length sequences as possible.

How documents are packed depends only on their lengths, and there are no more lengths than a sequence has
tokens. So documents are counted by length, a packing of the counts is searched, and every document then
finds its place from its length and its number among documents of that length.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, bisect_right, insort
from collections import Counter, deque
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordermill.llm.common import staged
from ordermill.llm.tokens import token_ids, vocabulary_path

Step = tuple[int, tuple[int, ...]]


def likely_fillings(left: np.ndarray) -> list[Step]:
    """A few good ways to fill a sequence around the longest document left, least waste first.

    ``left[n]`` documents of length ``n`` remain; the last index is the capacity. For every length that may
    come second, the longest that still fit follow. Fillings are left out if another wastes no more and has a
    longer second document. Each comes with the number of times it can be repeated.
    """
    capacity = len(left) - 1
    lengths = np.flatnonzero(left)
    longest = int(lengths[-1])
    fit = np.maximum.accumulate(np.where(left > 0, np.arange(capacity + 1), 0))
    second = lengths[lengths <= capacity - longest][::-1]
    if not len(second):
        return [(int(left[longest]), (longest,))]
    chosen, room = [second], capacity - longest - second
    while (item := fit[room]).any():
        chosen.append(item)
        room = room - item
    found, widest = [], 0
    for k in np.lexsort((-second, room)):
        if second[k] <= widest:
            continue
        filling = (longest, *(int(c[k]) for c in chosen if c[k]))
        if times := _repeats(left, filling):
            widest = second[k]
            found.append((times, filling))
    return found or [(1, _greedy(left, longest))]


def _repeats(left: np.ndarray, filling: tuple[int, ...]) -> int:
    return min(int(left[n]) // use for n, use in Counter(filling).items())


def _greedy(left: np.ndarray, longest: int) -> tuple[int, ...]:
    """The longest document with the longest ones that fit, no length more often than it is there."""
    rest, filling, room = left.copy(), [longest], len(left) - 1 - longest
    rest[longest] -= 1
    while len(fitting := np.flatnonzero(rest[: room + 1])):
        filling.append(int(fitting[-1]))
        rest[fitting[-1]] -= 1
        room -= filling[-1]
    return tuple(filling)


def best_fit(counts: np.ndarray) -> list[Step]:
    """A packing that always takes the filling with the least waste."""
    left, steps = counts.copy(), []
    while left.any():
        times, filling = likely_fillings(left)[0]
        np.subtract.at(left, list(filling), times)
        steps.append((times, filling))
    return steps


def exact_fillings(lengths: list[int], counts: list[int], sums: list[int], total: int, below: int) -> Iterator[tuple[int, ...]]:
    """All choices among the ``below`` shortest lengths that add up to ``total``, longest first.

    Bit ``s`` of ``sums[i]`` tells whether the ``i`` shortest lengths can add up to ``s``.
    """
    if not total:
        yield ()
        return
    for i in range(min(below, bisect_right(lengths, total)) - 1, -1, -1):
        if not sums[i + 1] >> total & 1:
            return
        for uses in range(min(counts[i], total // lengths[i]), 0, -1):
            rest = total - uses * lengths[i]
            if sums[i] >> rest & 1:
                for others in exact_fillings(lengths, counts, sums, rest, i):
                    yield (lengths[i],) * uses + others


def fits_into(pieces: tuple[int, ...], places: tuple[int, ...]) -> bool:
    """Whether the pieces, longest first, are seen to fit into the places; each goes to the tightest one."""
    room = sorted(places)
    for piece in pieces:
        at = bisect_left(room, piece)
        if at == len(room):
            return False
        insort(room, room.pop(at) - piece)
    return True


def fillings(left: np.ndarray) -> Iterator[Step | None]:
    """All undominated fillings around the longest document left, least waste first; None for each dominated one.

    A filling is dominated if its documents fit into the places of another's: exchanging them never takes more
    sequences. Each filling comes as often as it can be repeated, and later half as often, down to once.
    """
    longest = int(np.flatnonzero(left)[-1])
    room = len(left) - 1 - longest
    rest = left[: room + 1].copy()
    if longest <= room:
        rest[longest] -= 1
    lengths = np.flatnonzero(rest).tolist()
    if not lengths:
        yield int(left[longest]) if longest > room else 1, (longest,)
        return
    counts, sums, within = rest[lengths].tolist(), [1], (2 << room) - 1
    for length, count in zip(lengths, counts):
        reached, uses, step = sums[-1], min(count, room // length), 1
        while uses:
            step = min(step, uses)
            reached |= reached << step * length & within
            uses, step = uses - step, 2 * step
        sums.append(reached)
    found: list[tuple[int, ...]] = []
    fewer: deque[Step] = deque()
    # The longest document that fits, alone, dominates all that is no longer in total.
    for total in range(room, lengths[-1] - 1, -1):
        if not sums[-1] >> total & 1:
            continue
        for others in exact_fillings(lengths, counts, sums, total, len(lengths)):
            if any(fits_into(others, other) for other in found):
                yield None
            else:
                found.append(others)
                filling = (longest, *others)
                times = _repeats(left, filling)
                yield times, filling
                if len(others) == 1 and total == room:
                    return  # nothing is better than a pair without waste
                if times > 1:
                    fewer.append((times // 2, filling))
            if total == lengths[-1]:
                break
    while fewer:
        times, filling = fewer.popleft()
        yield times, filling
        if times > 1:
            fewer.append((times // 2, filling))


def search(counts: np.ndarray, branches: Callable[[np.ndarray], Iterable[Step | None]], best: list[Step], tries: int) -> list[Step]:
    """Branch and bound over the fillings that ``branches`` gives for the documents left; the best packing found.

    A branch ends when the sequences used, plus the fewest that the remaining tokens need, don't beat the
    incumbent ``best``. The search ends at a packing that wastes less than one sequence, which none can beat,
    or after ``tries`` steps.
    """
    capacity = len(counts) - 1
    weights = np.arange(capacity + 1)
    fewest, used = sum(times for times, _ in best), 0
    bound = -(-int(counts @ weights) // capacity)
    left, path, open_steps = counts.copy(), [], [iter(branches(counts))] if counts.any() else []
    while open_steps and fewest > bound and tries:
        step = next(open_steps[-1], ())
        if step == ():
            open_steps.pop()
            if path:
                times, filling = path.pop()
                np.add.at(left, list(filling), times)
                used -= times
            continue
        tries -= 1
        if step is None:
            continue
        times, filling = step
        np.subtract.at(left, list(filling), times)
        if used + times - (-int(left @ weights) // capacity) >= fewest:
            np.add.at(left, list(filling), times)
            continue
        path.append(step)
        used += times
        if left.any():
            open_steps.append(iter(branches(left)))
        else:
            best, fewest = path.copy(), used
            open_steps.append(iter(()))
    return best


def complete_bins(counts: np.ndarray, tries: int = 3000) -> list[Step]:
    """A packing in few sequences; ``counts[n]`` documents have length ``n``, the last index is the capacity.

    The best-fit packing is improved by a search over likely fillings, then by one over all undominated ones.
    If that ends within its ``tries`` steps, no packing takes fewer sequences.
    """
    return search(counts, fillings, search(counts, likely_fillings, best_fit(counts), tries), tries)


def places(steps: list[Step]) -> pd.DataFrame:
    """For each length, the runs of documents that a step places: ``length, first, sequence, offset, uses``."""
    rows, following, sequence = [], Counter(), 0
    for times, filling in steps:
        offset = 0
        for length, uses in Counter(filling).items():
            rows.append((length, following[length], sequence, offset, uses))
            following[length] += times * uses
            offset += uses * length
        sequence += times
    return pd.DataFrame(rows, columns=["length", "first", "sequence", "offset", "uses"], dtype="int64").sort_values(["length", "first"])


def pieces(docs: DataFrame, capacity: int, path: str, end: int) -> DataFrame:
    """Documents as token pieces of at most ``capacity``: only the first piece of a longer one may be shorter."""
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        part, seen = TaskContext.get().partitionId(), Counter()
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                ids = token_ids(text, path, end)
                bounds = [0, *range(len(ids) % capacity or capacity, len(ids) + 1, capacity)] if len(ids) > capacity else [0, len(ids)]
                for piece, (start, stop) in enumerate(zip(bounds, bounds[1:])):
                    length = stop - start
                    rows.append((doc_id, piece, start, length, zlib.crc32(ids[start:stop].tobytes()), part, seen[length]))
                    seen[length] += 1
            table = pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32", "part", "nth"])
            yield table.astype({"doc_id": "Int64"})

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInPandas(
        cut, "doc_id long, piece int, start long, length long, ids_crc32 long, part int, nth long")


def pack(docs: DataFrame, capacity: int = 1024, path: str | None = None, end: int = 2) -> DataFrame:
    """Pack all documents (``doc_id, text``) into sequences of at most ``capacity`` tokens.

    Returns a row for each piece: ``doc_id, piece, start, length, ids_crc32`` (of the ids as little-endian
    unsigned 32-bit integers), ``sequence_id`` and ``offset``, its place in the sequence. Every document ends
    with the id ``end``, so that a missing or empty text is one token. Repeated rows are packed each.
    """
    rows = staged(pieces(docs, capacity, path or vocabulary_path(), end))
    counts = staged(rows.groupBy("length", "part").count())
    histogram = np.zeros(capacity + 1, np.int64)
    for row in counts.groupBy("length").agg(F.sum("count").alias("count")).collect():  # a row for each length
        histogram[row["length"]] = row["count"]
    plan = places(complete_bins(histogram))
    keys = plan["length"].to_numpy() << 44 | plan["first"].to_numpy()
    table = plan[["first", "sequence", "offset", "uses"]].to_numpy()

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, number: pd.Series) -> pd.DataFrame:
        first, sequence, offset, uses = table[np.searchsorted(keys, length.to_numpy() << 44 | number.to_numpy(), side="right") - 1].T
        turn = number.to_numpy() - first
        return pd.DataFrame({"sequence_id": sequence + turn // uses, "offset": offset + turn % uses * length.to_numpy()})

    # Numbers before each task's documents of a length: one row for each length and task.
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("length", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before"))
    return (rows.join(staged(starts), ["length", "part"])
            .withColumn("place", place("length", F.col("before") + F.col("nth")))
            .select("doc_id", "piece", "start", "length", "ids_crc32", "place.sequence_id", "place.offset"))
