"""Shingle sets of texts and their fast similarity sketches, computed a batch at a time with numpy.

A sketch has a fixed number of coordinates. Each round hashes every shingle into one coordinate and
keeps, per coordinate, the smallest value; values of an earlier round are always smaller. Rounds go on
until every coordinate is filled. After as many hashed rounds as there are coordinates, the remaining
ones are filled directly, so that filling always ends. Two sets agree in a coordinate with probability
equal to their Jaccard similarity, with concentration as good as that of independent samples, while a
set much larger than the sketch needs only a few rounds.
"""

from __future__ import annotations

import numpy as np

# A-Z become a-z; every other byte stays. Words end at the six white-space characters of ASCII.
LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))

GOLDEN = np.uint64(0x9E3779B97F4A7C15)
MIX_A = np.uint64(0xBF58476D1CE4E5B9)
MIX_B = np.uint64(0x94D049BB133111EB)


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective 64-bit finaliser (splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * MIX_A
    x = (x ^ (x >> np.uint64(27))) * MIX_B
    return x ^ (x >> np.uint64(31))


# A random number for each byte value, and an odd one for each place in a word.
BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * GOLDEN)
PLACE_VALUES = mix(np.arange(1001, 1001 + (1 << 12), dtype=np.uint64) * GOLDEN) | np.uint64(1)
IS_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


def word_hashes(text: str | None) -> np.ndarray:
    """64-bit hashes of the words of a text, in order, with A-Z as a-z."""
    data = np.frombuffer((text or "").encode("utf-8", "surrogatepass").translate(LOWER), np.uint8)
    space = np.ones(len(data) + 2, bool)
    space[1:-1] = IS_SPACE[data]
    edges = np.flatnonzero(space[1:] != space[:-1])
    lengths = edges[1::2] - edges[::2]
    if not len(lengths):
        return np.empty(0, np.uint64)
    letters = data[~space[1:-1]]
    starts = np.cumsum(lengths) - lengths
    places = np.arange(len(letters)) - np.repeat(starts, lengths)
    return mix(np.add.reduceat(BYTE_VALUES[letters] * PLACE_VALUES.take(places, mode="wrap"), starts))


def shingle_set(text: str | None, width: int) -> np.ndarray:
    """Sorted distinct hashes of the runs of ``width`` words; a shorter text is one run."""
    ids = word_hashes(text)
    if not len(ids):
        return ids
    run = min(width, len(ids))
    rolled = ids[: len(ids) - run + 1].copy()
    for k in range(1, run):
        rolled = mix(rolled * GOLDEN + ids[k : len(ids) - run + 1 + k])
    rolled.sort()
    return rolled[np.concatenate([[True], rolled[1:] != rolled[:-1]])]


def sketch(sets: list[np.ndarray], size: int) -> np.ndarray:
    """One row of ``size`` coordinates for each non-empty set."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    items = np.concatenate(sets) if sets else np.empty(0, np.uint64)
    empty = np.uint64(0xFFFFFFFFFFFFFFFF)
    filled = np.full(len(sets) * size, empty, np.uint64)
    low = np.uint64(0xFFFFFFFF)
    seeds = np.arange(1, 2 * size + 1, dtype=np.uint64) * GOLDEN
    for turn in range(2 * size):
        hashed = mix(items + seeds[turn])
        if turn < size:
            place = ((hashed >> np.uint64(32)) * np.uint64(size) >> np.uint64(32)).astype(np.int64)
        else:
            place = turn - size
        value = (np.uint64(turn) << np.uint64(32)) | (hashed & low)
        np.minimum.at(filled, owner * size + place, value)
        open_rows = (filled.reshape(-1, size) == empty).any(axis=1)
        still = open_rows[owner]
        if not still.any():
            break
        if not still.all():
            owner, items = owner[still], items[still]
    return filled.reshape(-1, size)


def band_keys(coordinates: np.ndarray, rows: int) -> np.ndarray:
    """A signed 64-bit key for each run of ``rows`` coordinates, different for each band."""
    bands = coordinates.reshape(len(coordinates), coordinates.shape[1] // rows, rows)
    keys = np.broadcast_to(np.arange(1, bands.shape[1] + 1, dtype=np.uint64) * GOLDEN, bands.shape[:2]).copy()
    for k in range(rows):
        keys = mix(keys ^ mix(bands[:, :, k]))
    return keys.view(np.int64)
