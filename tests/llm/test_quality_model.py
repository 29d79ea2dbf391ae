"""The quality classifier: held-out accuracy, and its expression against the rules it was made from."""

import numpy as np
from pyspark.sql import functions as F

from fieldaudit.llm.quality_model import _first_by_hash, grow_rules, holds, lasso_logistic, quality_scores, score_expression


def test_held_out_accuracy(spark, data_dir):
    docs, labels = (spark.read.parquet(f"{data_dir}/sf0.1/{t}.parquet") for t in ("documents", "labels"))
    got = quality_scores(docs, labels)
    assert got.count() == docs.count()
    rows = got.filter("held_out").join(labels, "doc_id").collect()
    right = {k: np.mean([r.predicted == k for r in rows if r.quality == k]) for k in (0, 1)}
    assert right[1] > 0.97 and right[0] > 0.85, right


def test_expression_equals_the_ensemble(spark):
    x = np.random.default_rng(0).normal(size=(500, 3))
    y = ((x[:, 0] > 0) & (x[:, 1] < 0.5)).astype(float)
    rules = grow_rules(x, y)
    intercept, weights = lasso_logistic(np.column_stack([holds(r, x) for r in rules]).astype(float), y)
    expected = 1 / (1 + np.exp(-intercept - sum(w * holds(r, x) for r, w in zip(rules, weights))))
    frame = spark.createDataFrame(x.tolist(), "a double, b double, c double")
    got = [r[0] for r in frame.select(score_expression(intercept, rules, weights, ["a", "b", "c"])).collect()]
    assert np.allclose(got, expected) and ((expected > 0.5) == (y > 0)).mean() > 0.95


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, 2), (None, "a b", 3), (2, "", 3), (2, "", 3)], "doc_id long, text string, score int")
    labels = spark.createDataFrame([(1, None), (2, 1), (None, 0)], "doc_id long, quality int")
    rows = quality_scores(docs, labels).collect()
    assert len(rows) == 4 and all(0 < r.score < 1 and r.predicted in (0, 1) for r in rows)
    assert quality_scores(docs.limit(0), labels.filter(F.lit(False))).count() == 0


def test_sample_is_the_smallest_hashes(spark):
    rows = spark.range(50_000).withColumnRenamed("id", "doc_id")
    for n in (0, 300, 60_000):
        expected = [r.doc_id for r in rows.orderBy(F.xxhash64("doc_id")).limit(n).collect()]
        assert [r.doc_id for r in _first_by_hash(rows, n, ["doc_id"]).collect()] == expected
