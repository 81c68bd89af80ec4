"""Toxicity scores: gradient-boosted trees over dense text features, calibrated by isotonic regression.

The lexicon of hostile words is learned from labelled documents, as whole words and as word beginnings, so
that inflected forms count in any language. Each text is reduced to a few rates: lexicon density, hostile
words near a second-person pronoun, capitals, punctuation and disguised spellings. The same few numbers are
enough for the trees, whatever the length of the text.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.llm.common import staged
from ordermill.llm.words import words

FEATURES = ["terms", "term_rate", "distinct_terms", "strongest", "near_you", "capitals", "shouting", "punctuation", "disguised",
            "length"]

# Second-person pronouns in English, German, French and Spanish.
YOU = {"you", "your", "yours", "u", "ur", "du", "dich", "dir", "dein", "deine", "ihr", "euch", "sie", "tu", "te", "toi", "ton", "ta",
       "tes", "vous", "votre", "vos", "tú", "ti", "usted", "ustedes", "vosotros"}

# Digits and signs that stand in for letters in disguised spellings.
LOOKALIKES = str.maketrans({"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s", "!": "i"})

WORD = re.compile(r"[^\W_]+")
DISGUISED = re.compile(r"\b[^\W\d_]+[0-9@$!*]+[^\W\d_]+\b")


@dataclass(frozen=True)
class ToxicityModel:
    """A learned lexicon (term to weight) with the fitted trees and their calibration, if there was anything to learn from."""

    lexicon: dict[str, float]
    trees: PipelineModel | None = None
    calibration: IsotonicRegressionModel | None = None


def _terms(word: Column) -> Column:
    """A word and, for longer ones, its first four and five letters with a star."""
    return F.array(word, F.when(F.length(word) > 4, F.concat(F.substring(word, 1, 4), F.lit("*"))),
                   F.when(F.length(word) > 5, F.concat(F.substring(word, 1, 5), F.lit("*"))))


def learn_lexicon(texts: DataFrame, size: int = 5000, least: int = 6, ratio: float = 40.0) -> dict[str, float]:
    """Terms that are much more frequent in toxic texts; needs columns ``text`` and ``toxic``.

    A term counts once for each different word before it, so that copies of a text add nothing.
    """
    split = texts.select("toxic", words(F.col("text")).alias("words"))
    pairs = F.arrays_zip(F.col("words").alias("word"), F.concat(F.array(F.lit("")), F.col("words")).alias("before"))

    def terms(side: DataFrame) -> DataFrame:
        return (side.select(F.explode(pairs).alias("pair")).where("pair.word is not null")
                .select(F.explode(_terms(F.col("pair.word"))).alias("term"), F.xxhash64("pair.before").alias("before"))
                .where("term is not null"))

    hostile = (terms(split.where("toxic = 1")).distinct().groupBy("term").count().where(F.col("count") >= least)
               .orderBy(F.desc("count"), "term").limit(10 * size).withColumnRenamed("count", "toxic"))
    hostile = staged(hostile)
    # At most ten times the lexicon's size.
    clean = terms(split.where("toxic = 0")).join(F.broadcast(hostile.select("term")), "term").groupBy("term").count()
    share = split.agg(F.sum(F.when(F.col("toxic") == 1, F.size("words"))).alias("toxic"),
                      F.sum(F.when(F.col("toxic") == 0, F.size("words"))).alias("clean")).first()
    scale = (share.clean or 1) / (share.toxic or 1)
    weight = F.log(F.col("toxic") * F.lit(scale) / (F.coalesce("count", F.lit(0)) + 0.5))
    found = (hostile.join(clean, "term", "left").select("term", weight.alias("weight")).where(F.col("weight") >= float(np.log(ratio)))
             .orderBy(F.desc("weight"), "term").limit(size))
    return {row.term: row.weight for row in found.collect()}


class Weights(dict):
    """Lexicon weight of each word seen, from the word, its beginnings or its plain spelling."""

    LIMIT = 400_000

    def __init__(self, lexicon: dict[str, float]):
        super().__init__()
        self.lexicon = lexicon

    def __missing__(self, word: str) -> float:
        if len(self) >= self.LIMIT:
            self.clear()
        look = self.lexicon.get
        value = max(look(word, 0.0), look(word[:4] + "*", 0.0) if len(word) > 4 else 0.0,
                    look(word[:5] + "*", 0.0) if len(word) > 5 else 0.0)
        if not value and not word.isalpha():
            value = look(word.translate(LOOKALIKES), 0.0)
        self[word] = value
        return value


def describe(text: str | None, weights: Weights) -> tuple[float, ...]:
    """The values of ``FEATURES`` for one text; all zero for an empty one."""
    text = text or ""
    found = WORD.findall(text.lower())
    if not found:
        return (0.0,) * len(FEATURES)
    values = list(map(weights.__getitem__, found))
    places = [i for i, value in enumerate(values) if value]
    disguised = DISGUISED.findall(text)
    plain = [value for value in (weights[w.lower().translate(LOOKALIKES)] for w in disguised) if value]
    near = sum(any(w in YOU for w in found[max(0, i - 3) : i + 4]) for i in places)
    letters = sum(map(len, found))
    capitals = sum(map(str.isupper, text)) if not text.islower() else 0
    marks = text.count("!") + text.count("?")
    hits = len(places) + len(plain)
    return (float(hits), 1000.0 * hits / len(found), float(len({found[i] for i in places})), max([*values, *plain]),
            float(near), capitals / letters, marks / len(found), (len(text) - letters) / len(text),
            len(disguised) / len(found), float(np.log1p(len(found))))


def features(lexicon: dict[str, float]) -> Column:
    """Struct of ``FEATURES`` for the column ``text``."""
    @F.pandas_udf(", ".join(f"{name} double" for name in FEATURES))
    def compute(texts: pd.Series) -> pd.DataFrame:
        weights = Weights(lexicon)
        return pd.DataFrame([describe(text, weights) for text in texts], columns=FEATURES, dtype="float64")

    return compute(F.col("text"))


def fit_toxicity(docs: DataFrame, labels: DataFrame, max_rows: int = 20_000) -> ToxicityModel:
    """Learn from documents (``doc_id, text``) and labels (``doc_id, toxic`` 0 or 1).

    At most ``max_rows`` labelled ids are used, drawn by a hash. An id with both labels counts as toxic;
    missing values are left out. A quarter of the rows is held back from the trees and calibrates them; too few rows
    for that serve both ends. Without toxic texts and others to compare them with, nothing is learned.
    """
    sample = (labels.where("doc_id is not null and toxic in (0, 1)").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows))
    texts = staged(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").join(F.broadcast(sample), "doc_id"))
    held = F.pmod(F.hash("doc_id"), F.lit(4)) == 0
    sides = texts.agg(F.count_distinct("toxic").alias("labels"), F.count_distinct(held).alias("parts")).first()
    if sides.labels < 2:
        return ToxicityModel({})
    lexicon = learn_lexicon(texts.select("text", "toxic"))
    rows = staged(texts.select("doc_id", "toxic", features(lexicon).alias("f")).select("doc_id", F.col("toxic").cast("double").alias("toxic"), "f.*"))
    learned, calibrating = (rows.where(~held), rows.where(held)) if sides.parts == 2 else (rows, rows)
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
    trees = GBTClassifier(labelCol="toxic", maxIter=15, maxDepth=3, stepSize=0.3, seed=7).fit(
        assembler.transform(learned).select("features", "toxic"))
    trees = PipelineModel([assembler, trees])
    judged = trees.transform(calibrating).select("toxic", vector_to_array("probability")[1].alias("raw"))
    calibration = IsotonicRegression(featuresCol="raw", labelCol="toxic", predictionCol="score").fit(judged)
    return ToxicityModel(lexicon, trees, calibration)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc`` (a struct of all columns of ``docs``) and its ``score`` from 0 to 1, for every row.

    Missing and empty texts are scored like any other text without hostile words, repeated rows alike. A model
    that had nothing to learn from scores every text 0.
    """
    if model.trees is None:
        return docs.select(F.struct("*").alias("doc"), F.lit(0.0).alias("score"))
    rows = docs.select(F.struct("*").alias("doc"), features(model.lexicon).alias("f")).select("doc", "f.*")
    judged = model.trees.transform(rows).select("doc", vector_to_array("probability")[1].alias("raw"))
    return model.calibration.transform(judged).select("doc", F.least(F.greatest("score", F.lit(0.0)), F.lit(1.0)).alias("score"))
