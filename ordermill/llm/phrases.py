"""Phrases that stand together more often than chance, mined from whole corpora by fingerprints.

Texts are read as arrays of word hashes. Differences of their prefix polynomials give the fingerprint of every
run of words (Rabin and Karp), so counting moves four numbers for each distinct run instead of its text: the
fingerprint, a count and pointers to two texts that hold the run. Only frequent runs are followed back to these
texts. The two are chosen to hold different runs if any share the fingerprint; such runs are counted again by
their words.

A run is never more frequent than its parts. Longer runs are therefore counted only where all their words, and
then all their word pairs, are frequent. Bit maps of bounded size tell which are; their false alarms cost time only.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordermill.llm.common import staged
from ordermill.llm.sketches import BYTE_VALUES, GOLDEN, LOWER, PLACE_VALUES, mix

#: Phrases end at these characters, words at spaces and tabs.
STOPS = b".,;:!?\n\x0b\x0c\r"
BREAK, SPACE = b"\n ", 32
NORMAL = LOWER.translate(bytes.maketrans(STOPS + b"\t", b"\n" * len(STOPS) + b" "))
#: An odd number, so that its powers can be inverted modulo 2 to the 64.
BASE = 0xD1342543DE82EF95
#: Word runs that a task gathers before it counts them.
GATHER = 4_000_000
#: Most bits of a map of frequent fingerprints: 32 MB.
MAP_BITS = 28
PIECE = 15
WIDTH_SALTS = np.arange(1, 65, dtype=np.uint64) * GOLDEN


class Words:
    """The words of some texts, in order: their hashes, places and phrases, and fingerprints of their runs."""

    def __init__(self, texts: pd.Series, languages: pd.Series, bits: int):
        parts = [text.encode("utf-8", "surrogatepass").translate(NORMAL) for text in texts]
        self.data = np.frombuffer(b"\n".join(parts) + b"\n", np.uint8)
        ends = self.data == BREAK[0]
        outside = np.ones(len(self.data) + 1, bool)
        outside[1:] = ends | (self.data == SPACE)
        edges = np.flatnonzero(outside[1:] != outside[:-1])
        self.start, self.end = edges[::2], edges[1::2]
        self.text = np.searchsorted(np.cumsum([len(part) + 1 for part in parts]), self.start, side="right")
        self.phrase = np.cumsum(ends)[self.start]
        self.salts = np.array([xxhash.xxh64_intdigest(name.encode("utf-8", "surrogatepass")) for name in languages], np.uint64)
        self.bits = bits
        self._sum()

    def _sum(self) -> None:
        lengths = self.end - self.start
        begins = np.cumsum(lengths) - lengths
        places = np.arange(lengths.sum()) - np.repeat(begins, lengths)
        letters = self.data[np.repeat(self.start, lengths) + places]
        products = BYTE_VALUES[letters] * PLACE_VALUES.take(places, mode="wrap")
        hashes = mix(np.add.reduceat(products, begins)) if len(lengths) else np.empty(0, np.uint64)
        powers, inverse = (np.full(len(hashes) + 1, base, np.uint64) for base in (BASE, pow(BASE, -1, 1 << 64)))
        powers[0] = inverse[0] = 1
        powers, self.inverse = np.multiply.accumulate(powers)[:-1], np.multiply.accumulate(inverse)
        self.sums, self.marks = (np.concatenate([np.zeros(1, np.uint64), np.cumsum(x * powers)]) for x in (hashes, mix(hashes)))

    def runs(self, width: int) -> np.ndarray:
        """The first words of all runs of ``width`` words within a phrase; each word begins an empty run too."""
        last = np.arange(max(width, 1) - 1, len(self.phrase))
        first = last - max(width, 1) + 1
        return first[self.phrase[last] == self.phrase[first]]

    def fingerprints(self, first: np.ndarray, width: int) -> np.ndarray:
        """Fingerprints of runs; the same words in another language have another one."""
        polynomial = (self.sums[first + width] - self.sums[first]) * self.inverse[first]
        return mix((polynomial ^ self.salts[self.text[first]]) + WIDTH_SALTS[width]) >> np.uint64(64 - self.bits)

    def second_hashes(self, first: np.ndarray, width: int) -> np.ndarray:
        """Independent hashes of 15 bits."""
        return mix((self.marks[first + width] - self.marks[first]) * self.inverse[first]) >> np.uint64(49)

    def spelled(self, first: int, width: int) -> str:
        spans = zip(self.start[first : first + width], self.end[first : first + width])
        return b" ".join(self.data[a:b].tobytes() for a, b in spans).decode("utf-8", "surrogatepass")


class BitMap:
    """Tells which fingerprints may be in a set; it never denies one that is."""

    def __init__(self, members: DataFrame, bits: int):
        """Of the column ``fingerprint``, whose values have ``bits`` bits. The map has at least 16 bits for each
        value, up to ``MAP_BITS`` in all, which bounds what is collected and sent."""
        self.size = min(bits, MAP_BITS, max(PIECE, (members.count() * 16).bit_length()))
        self.shift = np.uint64(bits - self.size)
        place = F.shiftrightunsigned("fingerprint", bits - self.size)
        pieces = (members.select(place.alias("place")).distinct().groupBy(F.shiftright("place", PIECE))
                  .applyInPandas(_piece, "piece long, bits binary"))
        whole = np.zeros((1 << max(self.size, PIECE)) // 8, np.uint8)
        for piece, content in pieces.collect():
            whole[piece << PIECE - 3 : piece + 1 << PIECE - 3] = np.frombuffer(content, np.uint8)
        self.sent = members.sparkSession.sparkContext.broadcast(whole)

    def may_hold(self, fingerprints: np.ndarray) -> np.ndarray:
        place = fingerprints >> self.shift
        return self.sent.value[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8) & 1 == 1


def _piece(rows: pd.DataFrame) -> pd.DataFrame:
    places, bits = rows["place"].to_numpy(), np.zeros(1 << PIECE, bool)
    bits[places % len(bits)] = True
    return pd.DataFrame({"piece": [places[0] >> PIECE], "bits": [np.packbits(bits, bitorder="little").tobytes()]})


def _runs(words: Words, widths: list[int], part: int, frequent: BitMap | None) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Width, first words and fingerprints of the runs whose parts of ``part`` words may all be frequent."""
    if frequent:
        first = words.runs(part)
        known = np.zeros(len(words.text) + 1, np.int64)
        known[first + 1] = frequent.may_hold(words.fingerprints(first, part))
        known = np.cumsum(known)
    for width in widths:
        first = words.runs(width)
        if frequent:
            parts = width - part + 1
            first = first[known[first + parts] - known[first] == parts]
        yield width, first, words.fingerprints(first, width)


def _counted(gathered: list[tuple[np.ndarray, np.ndarray]]) -> pd.DataFrame:
    prints, pointers = (np.concatenate(column) for column in zip(*gathered))
    order = np.argsort(prints)
    prints, pointers = prints[order], pointers[order]
    begins = np.flatnonzero(np.concatenate([[True], prints[1:] != prints[:-1]])[: len(prints)])
    if not len(begins):
        return pd.DataFrame({name: np.empty(0, np.int64) for name in ("fingerprint", "n", "low", "high")})
    return pd.DataFrame({"fingerprint": prints[begins].view(np.int64), "n": np.diff(np.append(begins, len(prints))),
                         "low": np.minimum.reduceat(pointers, begins), "high": np.maximum.reduceat(pointers, begins)})


def _count(batches: Iterator[pd.DataFrame], bits: int, *choice) -> Iterator[pd.DataFrame]:
    """Counts of the chosen runs (see ``_runs``) with the lowest and the highest pointer.

    A pointer holds 15 bits of the run's second hash above 48 bits of its text's hash. So runs that share a
    fingerprint have different pointers, and texts with low hashes are pointed at from most runs.
    """
    gathered: list[tuple[np.ndarray, np.ndarray]] = []
    for batch in batches:
        words, texts = Words(batch["text"], batch["lang"], bits), batch["text_key"].to_numpy()
        for width, first, prints in _runs(words, *choice):
            gathered.append((prints, words.second_hashes(first, width).astype(np.int64) << 48 | texts[words.text[first]]))
        if sum(len(prints) for prints, _ in gathered) > GATHER:
            yield _counted(gathered)
            gathered = []
    if gathered:
        yield _counted(gathered)


def _texts(words: Words, languages: pd.Series, width: int, first: np.ndarray, prints: np.ndarray) -> pd.DataFrame:
    """Runs with their language and spelling, one row for each."""
    return pd.DataFrame({"fingerprint": prints.view(np.int64), "lang": languages.to_numpy()[words.text[first]], "width": width,
                         "phrase": [words.spelled(i, width) for i in first.tolist()]})


def _spell(batches: Iterator[pd.DataFrame], bits: int, widths: list[int]) -> Iterator[pd.DataFrame]:
    """The runs that have the fingerprints in the column ``wanted``, as text."""
    for batch in batches:
        words, wanted = Words(batch["text"], batch["lang"], bits), np.unique(np.concatenate(batch["wanted"].tolist())).view(np.uint64)
        for width, first, prints in _runs(words, widths, 0, None):
            hit = np.isin(prints, wanted)
            first, prints = first[hit], prints[hit]
            # Of equal runs in a batch one is enough; the second hash tells apart those that share a fingerprint.
            once = np.unique(np.rec.fromarrays([prints, words.second_hashes(first, width)]), return_index=True)[1]
            if len(once):
                yield _texts(words, batch["lang"], width, first[once], prints[once])


def _recount(batches: Iterator[pd.DataFrame], bits: int, widths: list[int], shared: BitMap) -> Iterator[pd.DataFrame]:
    """Counts by their words of the runs whose fingerprint may be in ``shared``."""
    for batch in batches:
        words = Words(batch["text"], batch["lang"], bits)
        for width, first, prints in _runs(words, widths, 0, None):
            hit = shared.may_hold(prints)
            if hit.any():
                rows = _texts(words, batch["lang"], width, first[hit], prints[hit])
                yield rows.groupby(list(rows.columns), as_index=False).size().rename(columns={"size": "n"})


def frequent_phrases(docs: DataFrame, longest: int = 5, least: int = 100, bits: int = 64) -> DataFrame:
    """Runs of up to ``longest`` words that occur at least ``least`` times in a language.

    ``docs`` needs ``lang`` (missing: ``und``) and ``text``. A-Z count as a-z. Returns ``lang``, ``width`` (words),
    ``phrase`` and ``n``; the phrase of width 0 has the number of all words as ``n``. Counts are exact whatever the
    number of ``bits`` of a fingerprint.
    """
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text")).withColumn(
        "text_key", F.shiftrightunsigned(F.xxhash64("text"), 16))

    def level(*choice) -> DataFrame:
        counts = texts.mapInPandas(lambda batches: _count(batches, bits, *choice), "fingerprint long, n long, low long, high long")
        return staged(counts.groupBy("fingerprint").agg(F.sum("n").alias("n"), F.min("low").alias("low"), F.max("high").alias("high"))
                      .where(F.col("n") >= least))

    found = level([0, 1], 0, None)
    part = 1
    for widths in ([2], list(range(3, longest + 1))):
        if widths and widths[0] <= longest:
            newest = level(widths, part, BitMap(found, bits))
            found, part = found.union(newest), widths[0]

    text_of = lambda pointer: F.col(pointer).bitwiseAND((1 << 48) - 1)
    pointed = staged(found.select("fingerprint", F.explode(F.array_distinct(F.array(text_of("low"), text_of("high")))).alias("text_key"))
                     .groupBy("text_key").agg(F.collect_list("fingerprint").alias("wanted")))
    widths = list(range(longest + 1))
    spelled = staged(texts.join(pointed, "text_key")
                     .mapInPandas(lambda batches: _spell(batches, bits, widths), "fingerprint long, lang string, width int, phrase string")
                     .distinct())
    shared = staged(spelled.groupBy("fingerprint").count().where("count > 1").select("fingerprint"))
    phrases = spelled.join(found.select("fingerprint", "n"), "fingerprint")
    if not shared.isEmpty():
        collided = BitMap(shared, bits)
        again = (texts.mapInPandas(lambda batches: _recount(batches, bits, widths, collided),
                                   "fingerprint long, lang string, width int, phrase string, n long")
                 .join(shared, "fingerprint", "left_semi").groupBy("fingerprint", "lang", "width", "phrase").agg(F.sum("n").alias("n"))
                 .where(F.col("n") >= least))
        phrases = phrases.join(shared, "fingerprint", "left_anti").unionByName(again)
    return staged(phrases.select("lang", "width", "phrase", "n"))


def collocations(docs: DataFrame, longest: int = 5, least: int = 100, top: int = 2000) -> DataFrame:
    """The phrases of each language that stand together most often, compared with their parts.

    A phrase of 2 to ``longest`` words that occurs ``a`` >= ``least`` times is cut after each of its words into
    parts that occur ``l`` and ``r`` times; of all ``n`` words, its score is the least ``1000 * a * n / (l * r)``,
    rounded down (ties: the earliest cut). Phrases that occur only within one longer phrase are left out. Returns
    the ``top`` phrases of each language (``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n``, ``score``) by
    score, then ``a``, then phrase. Missing and empty texts have no words; each repeated row counts; a table
    without frequent phrases gives none.
    """
    phrases = frequent_phrases(docs, longest, least)
    words = F.split("phrase", " ")
    long = phrases.where("width > 1").select("lang", "phrase", "width", F.col("n").alias("a"), words.alias("words"))
    joined = lambda start, count: F.array_join(F.slice("words", start, count), " ")
    cuts = long.select("*", F.explode(F.sequence(F.lit(1), F.col("width") - 1)).alias("k")).select(
        "lang", "phrase", "a", "k", joined(F.lit(1), F.col("k")).alias("left"), joined(F.col("k") + 1, F.col("width") - F.col("k")).alias("right"))
    count_of = lambda part, name: phrases.where("width > 0").select("lang", F.col("phrase").alias(part), F.col("n").alias(name))
    exact = lambda name: F.col(name).cast("decimal(18,0)")
    totals = phrases.where("width = 0").select("lang", "n")
    scored = (cuts.join(count_of("left", "l"), ["lang", "left"]).join(count_of("right", "r"), ["lang", "right"]).join(totals, "lang")
              .withColumn("above", (exact("a") * exact("n") * 1000).cast("decimal(38,0)"))
              .withColumn("below", (exact("l") * exact("r")).cast("decimal(38,0)"))
              .withColumn("score", F.expr("above div below")))
    best = scored.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))

    starts = F.sequence(F.lit(1), F.col("width") - F.col("inner") + 1)
    within = (long.where("width > 2").withColumn("inner", F.explode(F.sequence(F.lit(2), F.col("width") - 1)))
              .select("lang", F.explode(F.transform(starts, lambda i: F.array_join(F.slice("words", i, F.col("inner")), " "))).alias("phrase"), "a")
              .groupBy("lang", "phrase").agg(F.max("a").alias("longer")))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (best.join(within, ["lang", "phrase"], "left").where("longer is null or longer < a")
            .select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score"))
