"""Exact inner-product search against comparing every pair."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from fieldaudit.llm import vector_search
from fieldaudit.llm.queries import top_products as over_embeddings
from fieldaudit.llm.vector_search import best_matches, top_products

COLUMNS = "id bigint, v array<bigint>"


def every_pair(vectors, asked, k=5):
    """Rows (query, rank, id, score) from the scores of all pairs."""
    out = set()
    for q in filter(asked, vectors):
        scored = sorted((-sum(a * b for a, b in zip(vectors[q], v)), i) for i, v in vectors.items() if i != q)
        out |= {(q, rank, i, -score) for rank, (score, i) in enumerate(scored[:k], 1)}
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_embeddings(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    rows = spark.read.parquet(f"{root}/embeddings.parquet").collect()
    vectors = {r.vec_id: [math.floor(256 * x) for x in r.embedding] for r in rows if r.embedding and all(x is not None and math.isfinite(x) for x in r.embedding)}
    got = [tuple(r) for r in over_embeddings(spark, root).collect()]
    want = every_pair(vectors, lambda i: i % 50 == 0)
    assert len(got) == len(want) and set(got) == want


def test_odd_vectors(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "CELL_BYTES", 80)  # several cells and blocks
    vectors = {i: [i % 3, -i % 4, 1] for i in range(1, 40)} | {40: [], 41: [5], 42: [2**40, 1, 1], 43: [2**20, 7, -3]}
    rows = [*vectors.items(), (None, [1, 1, 1]), (44, None), (45, [1, None]), (7, vectors[7]), (8, [9, 9, 9])]
    frame = spark.createDataFrame(rows, COLUMNS).withColumns({"cell": F.lit("x"), "far": F.lit(0)})
    got = [tuple(r) for r in top_products(frame, F.col("id") % 2 == 1, 4).collect()]
    want = every_pair(vectors, lambda i: i % 2 == 1, 4)
    assert len(got) == len(want) and set(got) == want


def test_fewer_others_than_asked_for_and_none(spark):
    two = spark.createDataFrame([(1, [1]), (2, [3])], COLUMNS)
    assert {tuple(r) for r in top_products(two, F.lit(True)).collect()} == {(1, 1, 2, 3), (2, 1, 1, 3)}
    assert top_products(two.limit(0), F.lit(True)).count() == 0


def test_bounds_spare_most_products_of_clustered_vectors(monkeypatch):
    rng = np.random.default_rng(3)
    centres = rng.integers(-900, 900, (16, 8))
    x = centres[rng.integers(0, 16, 20_000)] + rng.integers(-9, 9, (20_000, 8))
    far = np.sqrt(((x[:, None] - centres) ** 2).sum(2)).astype(np.float32)
    ids, q = np.arange(20_000), slice(0, 50)
    done = []
    products = vector_search._products
    monkeypatch.setattr(vector_search, "_products", lambda a, b: done.append(len(a) * len(b)) or products(a, b))
    found, scores = best_matches(ids[q], x[q], far[q], ids, x, far, 5)
    assert sum(done) < 0.3 * 50 * 20_000
    whole = x[q] @ x.T
    whole[np.arange(50), np.arange(50)] = np.iinfo(np.int64).min
    assert (scores == np.sort(whole, 1)[:, :-6:-1]).all()
    assert (np.take_along_axis(whole, found, 1) == scores).all()
