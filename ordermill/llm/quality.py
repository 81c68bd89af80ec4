"""Text quality: ordinal regression on graded ratings.

A text gets one number, the sum of hashed-feature weights, and ordered thresholds cut the line of such
numbers into grades. All grades share the weights, so a rating between two others also teaches what
separates the rest. The model gives the expected grade and, for selection, the chance of at least a grade.
"""

from __future__ import annotations

import re
import zlib
from dataclasses import dataclass
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.llm.common import staged

BUCKETS = 1 << 16

# Capitals become A, other letters a, digits 0; runs of one sign are cut to one.
SHAPES = bytes(0x30 if 0x30 <= b <= 0x39 else 0x41 if 0x41 <= b <= 0x5A else 0x61 if 0x61 <= b <= 0x7A or b >= 0x80 else b
               for b in range(256))
RUN = re.compile(rb"(.)\1+")


class Buckets(dict):
    """Hash bucket of each word seen; remembered up to a bound."""

    LIMIT = 400_000

    def __missing__(self, word: bytes) -> int:
        if len(self) >= self.LIMIT:
            self.clear()
        value = self[word] = zlib.crc32(word) % BUCKETS
        return value


def hashed_features(text: str | None, buckets: Buckets) -> tuple[np.ndarray, np.ndarray]:
    """Buckets and values of a text: its words, their shapes, and how often a word follows itself.

    Words and shapes are two blocks, each of length one; an empty text has only the constant feature.
    """
    data = (text or "").encode("utf-8", "surrogatepass")
    words = data.split()
    if not words:
        return np.zeros(1, np.int32), np.ones(1, np.float32)
    own, counts = np.unique(np.fromiter(map(buckets.__getitem__, map(bytes.lower, words)), np.int32, len(words)), return_counts=True)
    shapes = RUN.sub(rb"\1", data.translate(SHAPES)).split()
    seen, times = np.unique(np.fromiter((buckets[b"\0" + s] for s in shapes), np.int32, len(shapes)), return_counts=True)
    repeats = sum(map(eq, words, words[1:])) / len(words)
    values = [counts / np.linalg.norm(counts), 3 * times / np.linalg.norm(times), [1.0, 3 * repeats]]
    return (np.concatenate([own, seen, np.array([0, buckets[b"\0repeated"]], np.int32)]),
            np.concatenate(values).astype(np.float32))


@dataclass(frozen=True)
class OrdinalModel:
    """Weights of hashed features and the thresholds between neighbouring grades, in ascending order."""

    weights: np.ndarray
    thresholds: np.ndarray


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit_ordinal(owner: np.ndarray, index: np.ndarray, value: np.ndarray, grades: np.ndarray, levels: int,
                steps: int = 250, penalty: float = 1e-4, rate: float = 0.05) -> OrdinalModel:
    """Maximum likelihood of ``P(grade <= k) = sigmoid(threshold[k] - score)`` by Adam on all rows.

    The entries ``(owner, index, value)`` are the rows' sparse features. Thresholds are the first one plus
    positive gaps, which keeps them in order, also when a grade has no rows.
    """
    parameters = np.zeros(BUCKETS + levels - 1)
    first, second = np.zeros_like(parameters), np.zeros_like(parameters)
    rows = len(grades)
    for step in range(1, steps + 1):
        gaps = np.exp(np.clip(parameters[BUCKETS + 1 :], -10, 10))
        thresholds = parameters[BUCKETS] + np.concatenate([[0.0], np.cumsum(gaps)])
        scores = np.bincount(owner, value * parameters[index], rows)
        edges = np.concatenate([[-np.inf], thresholds, [np.inf]])
        upper, lower = _sigmoid(edges[grades + 1] - scores), _sigmoid(edges[grades] - scores)
        slope_up, slope_low = upper * (1 - upper), lower * (1 - lower)
        slope_up[grades == levels - 1] = 0
        slope_low[grades == 0] = 0
        chance = np.maximum(upper - lower, 1e-9)
        by_threshold = (np.bincount(grades, slope_up / chance, levels)[: levels - 1]
                        - np.bincount(grades, slope_low / chance, levels)[1:])
        by_score = -(slope_up - slope_low) / chance
        gradient = np.zeros_like(parameters)
        gradient[:BUCKETS] = -np.bincount(index, value * by_score[owner], BUCKETS) / rows + penalty * parameters[:BUCKETS]
        gradient[BUCKETS] = -by_threshold.sum() / rows
        for k in range(levels - 2):
            gradient[BUCKETS + 1 + k] = -by_threshold[k + 1 :].sum() * gaps[k] / rows + 1e-3 * parameters[BUCKETS + 1 + k]
        first = 0.9 * first + 0.1 * gradient
        second = 0.999 * second + 0.001 * gradient**2
        parameters -= rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
    gaps = np.exp(np.clip(parameters[BUCKETS + 1 :], -10, 10))
    return OrdinalModel(parameters[:BUCKETS].astype(np.float32), parameters[BUCKETS] + np.concatenate([[0.0], np.cumsum(gaps)]))


def fit_quality(docs: DataFrame, ratings: DataFrame, levels: int, max_rows: int = 12_000) -> OrdinalModel:
    """Learn from documents (``doc_id, text``) and ratings (``doc_id, grade`` from 0 to ``levels - 1``).

    At most ``max_rows`` rated ids are used, drawn by a hash; their hashed features are fitted on the
    driver. An id with several ratings counts with its lowest; missing and other grades are left out.
    Without rated documents, every text is taken for sound.
    """
    sample = (ratings.where(F.col("doc_id").isNotNull() & F.col("grade").between(0, levels - 1))
              .groupBy("doc_id").agg(F.min("grade").cast("int").alias("grade")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows))

    def extract(batches):
        buckets = Buckets()
        for batch in batches:
            pairs = [hashed_features(text, buckets) for text in batch["text"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "text_hash": batch["text_hash"], "grade": batch["grade"], "index": [i.tobytes() for i, _ in pairs], "value": [v.tobytes() for _, v in pairs]})

    texts = (docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_hash"), "text")
             .join(F.broadcast(sample), "doc_id"))
    features = staged(texts.mapInPandas(extract, "doc_id long, text_hash long, grade int, index binary, value binary"))
    rows = features.orderBy("doc_id", "text_hash").limit(max_rows).toPandas()
    if rows.empty:
        return OrdinalModel(np.zeros(BUCKETS, np.float32), np.arange(levels - 1) - levels)
    index = [np.frombuffer(x, np.int32) for x in rows["index"]]
    return fit_ordinal(np.repeat(np.arange(len(rows)), [len(x) for x in index]), np.concatenate(index),
                       np.concatenate([np.frombuffer(x, np.float32) for x in rows["value"]]), rows["grade"].to_numpy(np.int64), levels)


def quality(model: OrdinalModel) -> Column:
    """For the column ``text``: struct of ``expected`` grade and ``at_least``, the chances of each grade from 1 up or better."""
    @F.pandas_udf("expected double, at_least array<double>")
    def compute(texts: pd.Series) -> pd.DataFrame:
        buckets = Buckets()
        scores = np.empty(len(texts))
        for row, text in enumerate(texts):
            index, value = hashed_features(text, buckets)
            scores[row] = float(np.dot(model.weights[index], value))
        tails = _sigmoid(scores[:, None] - model.thresholds[None, :])
        return pd.DataFrame({"expected": tails.sum(axis=1), "at_least": list(tails)})

    return compute(F.col("text"))
