"""Benchmark decontamination: find the words of documents that lie in passages of benchmark items.

An item is cut into windows of consecutive words. A window is a sequence of shingles, all of which an
occurrence must hold; so it is enough to look for its rarest shingle. Shingles are counted over the corpus,
each window is represented by the rarest one, and only documents with that shingle at a position that
leaves room for the window become candidates. They are verified shingle by shingle, against the hits in
their own stretch of the document, so that the work grows with a document's length and not with its square.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.llm.common import row_key, staged
from ordermill.llm.words import gram_hits, grams, word_count, words

SHINGLE_WORDS = 3
#: Shingles of the items are broadcast up to this many, some 100 bytes each; more are joined by a shuffle.
BROADCAST_SHINGLES = 500_000
#: Positions of a document whose hits are kept together, at least.
STRETCH = 64


def contamination(docs: DataFrame, benchmark: DataFrame, window_words: int = 13) -> DataFrame:
    """Overlap of each document with the items of a benchmark.

    ``docs`` needs ``doc_id`` and ``text``, ``benchmark`` needs ``item_id`` and ``text``. A window is
    ``window_words`` consecutive words of an item; an item of fewer words, but not none, is one window.
    Returns a row for each document: ``row_key``, ``n_words``, ``n_hit`` (words inside any occurrence of a
    window) and ``items`` (sorted texts of the ids of items with an occurring window; missing ids are left out).
    Missing and empty texts have no words. Repeated documents each get their row.
    """
    wide = F.least(F.lit(window_words), F.size("words"))
    cut = staged(benchmark.select(F.col("item_id").cast("string").alias("item_id"), words(F.col("text")).alias("words"))
                 .where(F.size("words") > 0)
                 .select("item_id", "words", F.explode(F.sequence(F.lit(1), F.size("words") - wide + 1)).alias("first"))
                 .select("item_id", F.slice("words", F.col("first"), wide).alias("words")).distinct())
    windows = staged(cut.select("words").distinct().withColumn("window", F.monotonically_increasing_id()))
    items = cut.join(windows, "words").select("window", "item_id")

    found = []
    widths = windows.select(F.least(F.lit(SHINGLE_WORDS), F.size("words")).alias("width")).distinct()
    for width in sorted(row.width for row in widths.collect()):  # at most SHINGLE_WORDS rows
        own = windows.where(F.least(F.lit(SHINGLE_WORDS), F.size("words")) == width)
        found.append(_occurrences(docs, own, width, max(STRETCH, window_words)))
    if found:
        spans = staged(reduce(DataFrame.union, found))
    else:
        spans = docs.sparkSession.createDataFrame(
            [], "row struct<doc_id: long, text_hash: long>, first int, size int, window long")

    covered = F.array_distinct(F.flatten(F.transform(
        F.collect_set(F.struct("first", "size")), lambda s: F.sequence(s["first"], s["first"] + s["size"] - 1))))
    hits = spans.groupBy("row").agg(F.size(covered).cast("long").alias("n_hit"))
    named = (spans.select("row", "window").distinct().join(items, "window")
             .groupBy("row").agg(F.sort_array(F.collect_set("item_id")).alias("items")))
    return (docs.select(row_key().alias("row"), word_count(F.col("text")).alias("n_words"))
            .join(staged(hits.join(named, "row", "left")), "row", "left")
            .select(F.col("row").alias("row_key"), "n_words", F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"),
                    F.coalesce("items", F.array().cast("array<string>")).alias("items")))


def _occurrences(docs: DataFrame, windows: DataFrame, width: int, stretch: int) -> DataFrame:
    """Where windows of ``width`` to ``stretch`` words stand in documents: ``row, first, size, window``."""
    names = [f"w{k}" for k in range(width)]
    parts = windows.select("window", F.posexplode(grams("words", width)).alias("offset", "gram")).select(
        "window", "offset", "gram.*")
    shingles = staged(parts.select(names).distinct().withColumn("shingle", F.monotonically_increasing_id()))
    parts = staged(parts.join(shingles, names).select("window", "offset", "shingle"))
    if shingles.count() <= BROADCAST_SHINGLES:
        shingles = F.broadcast(shingles)
    hits = staged(gram_hits(docs, shingles, width))

    counts = staged(hits.groupBy("shingle").count())
    # A window with a shingle that no document has can't occur; the left join leaves it without a count.
    rarest = (parts.join(counts, "shingle", "left").groupBy("window")
              .agg(F.min(F.struct("count", "shingle", "offset")).alias("rarest"), F.count("*").cast("int").alias("length"),
                   F.count("count").alias("present"),
                   F.transform(F.sort_array(F.collect_list(F.struct("offset", "shingle"))), lambda x: x["shingle"]).alias("shingles"))
              .where("present = length")
              .select("window", "length", "shingles", "rarest.shingle", "rarest.offset"))
    size = F.col("length") + width - 1
    candidates = (hits.join(staged(rarest), "shingle")
                  .select("row", "n_words", (F.col("pos") - F.col("offset")).alias("first"), size.alias("size"), "window", "length", "shingles")
                  .where("first >= 0 and first + size <= n_words"))
    # The hits in each stretch and in the one after it, in order and once for repeated rows. A window that
    # begins in a stretch ends there or in the next.
    at = F.floor(F.col("pos") / stretch)
    own = (hits.select("row", "pos", "shingle", F.explode(F.array(at, at - 1)).alias("stretch"))
           .groupBy("row", "stretch").agg(F.sort_array(F.collect_set(F.struct("pos", "shingle"))).alias("own")))
    at = F.array_position("places", F.col("first")).cast("int")
    return (candidates.withColumn("stretch", F.floor(F.col("first") / stretch))
            .join(own.select("row", "stretch", F.col("own.pos").alias("places"), F.col("own.shingle").alias("own")), ["row", "stretch"])
            .withColumn("at", at)
            .where("at > 0 and slice(own, at, length) = shingles and get(places, at + length - 2) = first + length - 1")
            .select("row", "first", "size", "window"))
