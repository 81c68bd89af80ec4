"""Prepare a text corpus for training: filter, deduplicate, decontaminate and pack the documents of a folder.

Each stage takes ``(spark, docs, folder)`` and returns the documents it keeps, with all their columns; the
last one returns their places in training sequences. ``run`` writes every stage's result to the shared
checkpoint folder before the next stage reads it, so a lost executor repeats one stage's work at most.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.llm.common import row_key, staged
from ordermill.llm.decontamination import contamination
from ordermill.llm.jobs import SOUND, TOXIC, graded, held_out, is_contaminated, table
from ordermill.llm.near_duplicates import near_duplicates
from ordermill.llm.packing import pack
from ordermill.llm.quality import fit_quality, quality
from ordermill.llm.toxicity import fit_toxicity, score_toxicity


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that aren't hostile, by a model learned from the folder's labels."""
    model = fit_toxicity(docs, table(spark, folder, "labels").where(~held_out()))
    return score_toxicity(docs, model).where(F.col("score") < TOXIC).select("doc.*")


def keep_sound(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that are more likely sound prose than not, by a model learned from the folder's labels."""
    model = fit_quality(docs, graded(table(spark, folder, "labels").where(~held_out())), levels=3)
    return (docs.select(F.struct("*").alias("doc"), quality(model).alias("quality"))
            .where(F.col("quality.at_least")[0] >= SOUND).select("doc.*"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates; repeated rows count as one document."""
    first = near_duplicates(docs).where("first_row").select(F.col("row_key").alias("row")).distinct()
    return (docs.select(F.struct("*").alias("doc"), row_key().alias("row")).join(first, "row")
            .dropDuplicates(["row"]).select("doc.*"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents of which less than a twentieth repeats passages of the folder's benchmark."""
    hit = contamination(docs, table(spark, folder, "benchmark")).where(is_contaminated()).select(F.col("row_key").alias("row")).distinct()
    return docs.select(F.struct("*").alias("doc"), row_key().alias("row")).join(hit, "row", "left_anti").select("doc.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Places of all documents in sequences of 1024 tokens."""
    return pack(docs)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", drop_toxic),
    ("quality", keep_sound),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` of a folder."""
    docs = table(spark, folder, "documents")
    for _, stage in STAGES:
        docs = staged(stage(spark, docs, folder))
    return docs
