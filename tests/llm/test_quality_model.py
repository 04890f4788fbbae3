"""The factorisation machine: pair terms against all pairs, and accuracy on held-out labels."""

import os

import numpy as np
from pyspark.sql import functions as F

from careledger.llm import quality_model as qm


def test_pair_terms():
    rng = np.random.default_rng(0)
    model = qm.Model(np.zeros((0, 0)), 0.1, rng.normal(size=9), rng.normal(size=(9, 3)))
    slots, values = np.array([1, 4, 7, 2, 2]), rng.normal(size=5)
    found, _ = qm._scores(model, slots, values, np.array([0, 3, 5]))
    for score, part in zip(found, (range(3), range(3, 5)), strict=True):
        total = 0.1 + sum(model.weights[slots[i]] * values[i] for i in part)
        total += sum(model.factors[slots[i]] @ model.factors[slots[j]] * values[i] * values[j] for i in part for j in part if i < j)
        assert np.isclose(score, 1 / (1 + np.exp(-total)))


def test_held_out_accuracy(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    rows = qm.quality_scores(spark, root).where("held_out").join(spark.read.parquet(f"{root}/labels.parquet"), "doc_id")
    right = {r.quality: r.right for r in rows.groupBy("quality").agg(F.avg((F.col("predicted") == F.col("quality")).cast("int")).alias("right")).collect()}
    assert right[1] > 0.98 and right[0] > 0.9, right


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, None, 1.0), (2, "", 3, None), (3, "Ä " * 60_000, 5, 0.0), (4, "good words here", 5, 0.0)],
                                 "doc_id long, text string, size int, score double")
    labels = spark.createDataFrame([(3, 0), (4, 1), (5, 1), (1, None)], "doc_id long, quality int")
    scores = {r.doc_id: r.score for r in qm.score_quality(docs, labels, ("size",)).collect()}
    assert set(scores) == {1, 2, 3, 4} and all(0 <= s <= 1 for s in scores.values()) and scores[4] > scores[3]
    assert {r.score for r in qm.score_quality(docs, labels.where("quality = 1")).collect()} == {1.0}
    assert qm.score_quality(docs.limit(0), labels).count() == 0
