"""Periodic runs: stretches of a text in which the same words come again and again, found with minimizers.

In a run of period p, the words of any window come again p words later. Of the word groups that begin in a window,
the one with the least hash - its minimizer - therefore comes again too. So equal minimizers at distance p seed
each run, and comparing the text with itself, moved by p, extends a seed to the whole run. Each scale serves the
periods from four to eight times the length of its word groups; texts that have no minimizer twice are done and
skip the larger scales. Periods too short for the first scale are found by comparing the text with itself at each
of these distances.

All words of a batch of texts stand in one array, kept apart by numbers that occur once.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.llm.sketches import GOLDEN, mix

#: Words of a group at the first scale, as a power of two.
FIRST_SCALE = 2
#: Words of several texts that are searched together.
TOGETHER = 300_000


class Levels:
    """Hashes of the word groups of 1, 2, 4, ... words that begin at each place."""

    def __init__(self, words: np.ndarray):
        self.hashes = [mix(words.astype(np.uint64) * GOLDEN)]

    def __getitem__(self, power: int) -> np.ndarray:
        while len(self.hashes) <= power:
            last = self.hashes[-1]
            self.hashes.append(mix(last * GOLDEN + np.roll(last, -(1 << len(self.hashes) - 1))))
        return self.hashes[power]

    def keep(self, places: np.ndarray) -> None:
        self.hashes = [level[places] for level in self.hashes]

    def matching(self, a: np.ndarray, b: np.ndarray, top: int, step: int) -> np.ndarray:
        """How many words from ``a`` and ``b`` on are equal, going right (``step`` 1) or left from the words before them (-1)."""
        length = np.zeros(len(a), np.int64)
        going = np.arange(len(a))
        for power in range(top, -1, -1):
            level, size = self[power], 1 << power
            shift, trying = (0 if step > 0 else -size), going
            while len(trying):
                moved = length[trying] * step + shift
                trying = trying[level.take(a[trying] + moved, mode="wrap") == level.take(b[trying] + moved, mode="wrap")]
                length[trying] += size
                if power < top:  # a second step of this size would have been one of the size before
                    break
        return length


def minimizers(hashes: np.ndarray, window: int) -> np.ndarray:
    """Places of the least hash of every window, the first of equal ones; hashes are compared by their upper bits."""
    if len(hashes) < window:
        return np.empty(0, np.int64)
    low = np.uint64((1 << len(hashes).bit_length()) - 1)
    least, span = hashes & ~low | np.arange(len(hashes), dtype=np.uint64), 1
    while 2 * span <= window:
        least, span = np.minimum(least[:-span], least[span:]), 2 * span
    last = len(hashes) - window + 1
    places = (np.minimum(least[:last], least[window - span : window - span + last]) & low).astype(np.int64)
    return places[np.concatenate([[True], places[1:] != places[:-1]])]


def seeds(places: np.ndarray, hashes: np.ndarray, group: int, shortest: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and distances of equal minimizers from ``shortest`` to less than twice as far apart.

    Where a word group repeats within half its length, the text has a short period there, and its places form
    an evenly spaced chain. Pairs inside a chain belong to that short period and are left out. Between two chains,
    each distance is taken once: from the last place of one, or to the last place of the other.
    """
    order = np.argsort(hashes, kind="stable")
    places, hashes = places[order], hashes[order]
    same = np.concatenate([[False], hashes[1:] == hashes[:-1]])
    gaps = np.where(same, np.diff(places, prepend=0), 0)
    linked = same & (gaps <= group // 2) & ((gaps == np.roll(gaps, 1)) | ~np.roll(same, 1))
    first = np.flatnonzero(~linked)
    last = np.append(first[1:], len(places)) - 1
    found_at, found_by = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    chain, ahead = np.arange(len(first)), 1
    while len(chain):
        chain = chain[chain + ahead < len(first)]
        other = chain + ahead
        close = (hashes[first[chain]] == hashes[first[other]]) & (places[first[other]] - places[last[chain]] < 2 * shortest)
        chain, other = chain[close], other[close]
        for fixed, begin, end, sign in ((last[chain], first[other], last[other], 1), (last[other], first[chain], last[chain], -1)):
            sizes = end - begin + 1
            moving = np.repeat(begin - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
            distance = (places[moving] - places[np.repeat(fixed, sizes)]) * sign
            fits = (distance >= shortest) & (distance < 2 * shortest)
            found_at.append((places[np.repeat(fixed, sizes)] if sign > 0 else places[moving])[fits])
            found_by.append(distance[fits])
        ahead += 1
    return np.concatenate(found_at), np.concatenate(found_by)


def find_runs(words: np.ndarray, text: np.ndarray, least: int = 12) -> np.ndarray:
    """All runs of an array of numbers as rows ``start, length, period``, sorted.

    ``text`` numbers the texts in ascending order; a number that occurs once in all must stand before the first
    text and after each one.
    """
    first = 4 << FIRST_SCALE
    found = []

    def add(start: np.ndarray, matching: np.ndarray, period: np.ndarray) -> None:
        """Runs from the stretches that equal themselves ``period`` words later."""
        whole = (matching >= period) & (matching + period >= least)
        found.append(np.stack([start[whole], (matching + period)[whole], period[whole]], axis=1))

    for period in range(1, min(first, len(words))):
        equal = np.concatenate([[False], words[period:] == words[:-period], [False]])
        edges = np.flatnonzero(equal[1:] != equal[:-1])
        add(edges[::2], edges[1::2] - edges[::2], np.full(len(edges) // 2, period))

    levels, place, scale = Levels(words), np.arange(len(words)), FIRST_SCALE
    while len(place) > 1:
        group, shortest = 1 << scale, 4 << scale
        chosen = minimizers(levels[scale], shortest - group + 1)
        hashes = levels[scale][chosen]
        at, period = seeds(chosen, hashes, group, shortest)
        right = levels.matching(at, at + period, scale + 3, 1)
        left = levels.matching(at, at + period, scale + 3, -1)
        add(place[at - left], left + right, period)

        # Only texts that have a minimizer twice can hold longer periods.
        order = np.lexsort((text[chosen], hashes))
        twice = (hashes[order][1:] == hashes[order][:-1]) & (text[chosen][order][1:] == text[chosen][order][:-1])
        keep = np.isin(text, text[chosen][order][1:][twice])
        keep[-1] = True  # the number that ends the last text
        levels.keep(keep)
        place, text, scale = place[keep], text[keep], scale + 1

    rows = np.concatenate(found)
    # A run is found with every multiple of its period too; the smallest counts.
    rows = rows[np.lexsort((rows[:, 2], rows[:, 1], rows[:, 0]))]
    rows = rows[np.concatenate([[True], (rows[1:, :2] != rows[:-1, :2]).any(axis=1)])[: len(rows)]]
    return rows[np.lexsort((rows[:, 2], rows[:, 0]))]


def _runs_of(texts: list[list[bytes]], least: int) -> Iterator[tuple[np.ndarray, bytes]]:
    """The runs of each text, and its words without repetitions."""
    numbers: defaultdict[bytes, int] = defaultdict(count().__next__)
    known = [np.fromiter(map(numbers.__getitem__, words), np.int64, len(words)) for words in texts]
    ends = np.cumsum([0, *(len(words) + 1 for words in texts)])
    array = np.empty(ends[-1] + 1, np.int64)
    array[ends] = -1 - np.arange(len(ends))
    for start, words in zip(ends, known):
        array[start + 1 : start + 1 + len(words)] = words
    number = np.repeat(np.arange(len(texts) + 1), np.diff(np.append(ends, len(array))))
    runs = find_runs(array, number, least)
    starts = np.searchsorted(runs[:, 0], ends)
    for words, begin, low, high in zip(texts, ends, starts, starts[1:]):
        own = runs[low:high] - [begin + 1, 0, 0]
        if len(own):
            change = np.zeros(len(words) + 1, np.int64)
            np.add.at(change, own[:, 0] + own[:, 2], 1)
            np.add.at(change, own[:, 0] + own[:, 1], -1)
            words = [words[i] for i in np.flatnonzero(np.cumsum(change)[:-1] == 0)]
        yield own, b" ".join(words)


def _search(batches: Iterator[pd.DataFrame], least: int) -> Iterator[pd.DataFrame]:
    for batch in batches:
        split = [(text or "").encode("utf-8", "surrogatepass").split() for text in batch["text"]]
        begin = 0
        while begin < len(split):
            end, size = begin + 1, len(split[begin])
            while end < len(split) and size + len(split[end]) <= TOGETHER:
                size, end = size + len(split[end]), end + 1
            runs, rest = zip(*_runs_of(split[begin:end], least))
            yield pd.DataFrame({
                "doc_id": batch["doc_id"].iloc[begin:end].astype("Int64").to_numpy(), "n_words": [len(words) for words in split[begin:end]],
                "starts": [own[:, 0] for own in runs], "lengths": [own[:, 1] for own in runs], "periods": [own[:, 2] for own in runs],
                "collapsed": [text.decode("utf-8", "surrogatepass") for text in rest]})
            begin = end


def periodic_runs(docs: DataFrame, least: int = 12) -> DataFrame:
    """The periodic runs of each document, and its text with repetitions taken out.

    Needs ``doc_id`` and ``text``; words end at ASCII white space. A run is a stretch of words of at least ``least``
    words and twice its period, the smallest distance at which its words are equal, and can't be made longer.
    Returns a row for each input row: ``doc_id``, ``n_words``, ``runs`` (an array of ``start``, ``length`` and
    ``period`` by start, then period; words count from 0) and ``collapsed``, the words that no run holds after its
    first period, joined by single spaces. Missing and empty texts have no words and no runs.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInPandas(
        lambda batches: _search(batches, least),
        "doc_id long, n_words long, starts array<long>, lengths array<long>, periods array<long>, collapsed string")
    return rows.select("doc_id", "n_words", F.arrays_zip(F.col("starts").alias("start"), F.col("lengths").alias("length"),
                                                         F.col("periods").alias("period")).alias("runs"), "collapsed")
