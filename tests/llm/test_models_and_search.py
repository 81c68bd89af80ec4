"""Learned operators by accuracy on held-out ids; vector search by recall against brute force."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from ordermill.llm import jobs
from ordermill.llm.neighbours import Tree, nearest_neighbours
from ordermill.llm.toxicity import fit_toxicity, score_toxicity


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/sf0.01"


def ranking(rows, score, label):
    """Chance that a random positive row scores higher than a random negative one."""
    high, low = (np.array([r[score] for r in rows if r[label] == side]) for side in (1, 0))
    return ((high[:, None] > low).mean() + (high[:, None] == low).mean() / 2) if len(high) and len(low) else 0


def test_toxicity_on_held_out_ids(spark, folder):
    scores = jobs.toxicity_scores(spark, folder)
    rows = scores.where("held_out").join(jobs.table(spark, folder, "labels"), "doc_id").collect()
    assert ranking(rows, "score", "toxic") > 0.8 and all(0 <= r.score <= 1 for r in rows)


@pytest.mark.parametrize("labels, both", [([], False), ([(1, 1), (2, 1)], False), ([(1, 1), (2, 0)], True)])
def test_toxicity_with_few_labels_or_none(spark, labels, both):
    # Made-up texts.
    docs = spark.createDataFrame([(1, "you vile fool " * 9), (2, "a calm day"), (3, None), (3, None)], "doc_id long, text string")
    known = spark.createDataFrame(labels, "doc_id long, toxic int")
    for texts in (docs, docs.limit(0)):
        scores = [r.score for r in score_toxicity(texts, fit_toxicity(texts, known)).collect()]
        assert len(scores) == texts.count() and all(0 <= score <= 1 for score in scores) and (both or not any(scores))


def test_quality_on_held_out_ids(spark, folder):
    rows = jobs.quality_grades(spark, folder).where("held_out").join(jobs.table(spark, folder, "labels"), "doc_id").collect()
    assert ranking(rows, "p_sound", "quality") > 0.9 and all(r.p_sound >= r.p_good for r in rows)


def test_neighbour_search_opens_leaves_until_they_hold_enough():
    none = np.array([], np.int64)
    centres = np.array([[1.0, 0.0], [1.0, 0.0], [0.8, 0.6], [0.0, 1.0]])
    tree = Tree(centres, [np.array([1, 2, 3]), none, none, none], np.array([-1, 0, 1, 2]), visits=1)
    assert tree.search(centres[0], 1, np.array([2, 4, 9]), 6) == [0, 1]
    assert tree.search(centres[0], 1, np.array([7, 4, 9]), 6) == [0]


def test_neighbours_find_nine_in_ten(spark):
    random = np.random.default_rng(5)
    centres = random.normal(size=(20, 16))
    vectors = centres[random.integers(20, size=3000)] + random.normal(size=(3000, 16)) / 2
    vectors[100:130] = vectors[0]  # copies, more than are asked for
    odd = [(9001, None), (9002, [0.0] * 16), (9003, [float("nan")] * 16), (9004, [None] * 16), (None, [1.0] * 16)]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + odd
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = {}
    for r in nearest_neighbours(table, F.col("vec_id") % 50 == 0).collect():
        got.setdefault(r.query_id, {})[r.rank] = r.vec_id
    units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    found = 0
    for query in range(0, 3000, 50):
        scores = units @ units[query]
        scores[query] = -2
        found += len(set(np.lexsort((np.arange(3000), -scores.round(12)))[:5]) & set(got[query].values()))
    assert len(got) == 60 and found >= 0.9 * 300
    assert [got[0][rank] for rank in range(1, 6)] == [100, 101, 102, 103, 104]
    assert nearest_neighbours(table.limit(0), F.lit(True)).count() == 0
