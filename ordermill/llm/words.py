"""Words of texts and their positions as DataFrame expressions."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.llm.common import row_key

# Words are runs of ASCII digits, letters and everything beyond ASCII; these characters end them.
BREAKS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def words(text: Column) -> Column:
    """The words of a text with A-Z as a-z; none for a missing text."""
    lower = F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    return F.array_remove(F.split(lower, BREAKS), "")


def word_count(text: Column) -> Column:
    """Number of words; splitting takes a fraction of the time that counting matches of a pattern does."""
    return F.size(F.array_remove(F.split(F.coalesce(text, F.lit("")), BREAKS), "")).cast("long")


def grams(words_column: str, width: int) -> Column:
    """Array of all runs of ``width`` words, each a struct ``w0, w1, ...``, in order of position."""
    column = F.col(words_column)
    count = F.greatest(F.size(column) - (width - 1), F.lit(0))
    shifted = [F.slice(column, F.lit(k + 1), count).alias(f"w{k}") for k in range(width)]
    return F.arrays_zip(*shifted)


def gram_hits(docs: DataFrame, wanted: DataFrame, width: int) -> DataFrame:
    """Positions in ``docs`` of the word runs in ``wanted`` (columns ``w0, w1, ...`` and others).

    Returns ``row`` (see ``common.row_key``), ``n_words``, ``pos`` and the other columns of ``wanted``.
    Runs are found by hash and compared word by word.
    """
    names = [f"w{k}" for k in range(width)]
    split = docs.select(row_key().alias("row"), words(F.col("text")).alias("words"))
    runs = (split.select("row", F.size("words").alias("n_words"), F.posexplode(grams("words", width)).alias("pos", "gram"))
            .select("row", "n_words", "pos", "gram.*"))
    left = runs.withColumn("hash", F.xxhash64(*names)).alias("l")
    right = wanted.withColumn("hash", F.xxhash64(*names)).alias("r")
    same = F.col("l.hash") == F.col("r.hash")
    for name in names:
        same = same & (F.col(f"l.{name}") == F.col(f"r.{name}"))
    others = [F.col(f"r.{c}") for c in wanted.columns if c not in names]
    return left.join(right, same).select("row", "n_words", "pos", *others)
