"""Approximate neighbours compared with all pairs, on vectors made up for the test."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from givelens.llm import neighbours as N

SCHEMA = "vec_id long, embedding array<float>, score double, rank string"


def rows_of(vectors) -> list[tuple]:
    return [(i * 5, None if v is None else [None if x is None else float(x) for x in v], -1.0, "own") for i, v in enumerate(vectors)]


def plain(rows: list[tuple], count: int) -> dict[int, list[tuple]]:
    usable = [(i, np.array(v, dtype=np.float32).astype(float)) for i, v, *_ in rows
              if v and None not in v and np.isfinite(v).all() and any(v)]
    found = {}
    for q, left in usable:
        if q % 20 == 0:
            scores = sorted((-sum(a * b for a, b in zip(left, v)), i) for i, v in usable if i != q)
            found[q] = [(n + 1, i, -s) for n, (s, i) in enumerate(scores[:count])]
    return found


def search(spark, rows: list[tuple], count: int) -> dict[int, list[tuple]]:
    found: dict[int, list[tuple]] = {}
    vectors = spark.createDataFrame(rows, SCHEMA)
    for r in N.nearest_neighbours(vectors, F.col("vec_id") % 20 == 0, count=count).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.rank, r.vec_id, r.score))
    return found


def test_odd_vectors_equal_all_pairs(spark):
    random = np.random.default_rng(1)
    vectors = list(random.standard_normal((60, 5)) * random.random((60, 1)) * 9)
    vectors += [vectors[3]] * 40 + [None, [], [0, 0, 0, 0, 0], [1, None, 2, 3, 4], [float("nan")] * 5, [float("inf")] * 5, [2.0, 1.0]]
    rows = rows_of(vectors)
    found, expected = search(spark, rows, 7), plain(rows, 7)
    assert found.keys() == expected.keys()
    for query, hits in expected.items():
        assert [h[:2] for h in found[query]] == [h[:2] for h in hits]
        assert np.allclose([h[2] for h in found[query]], [h[2] for h in hits], rtol=1e-12, atol=1e-12)


@pytest.mark.parametrize("count", [0, 1, 3])
def test_few_vectors(spark, count):
    rows = rows_of(np.eye(3)[:count] + 1)
    assert {q: len(h) for q, h in search(spark, rows, 20).items()} == ({0: count - 1} if count > 1 else {})


@pytest.mark.parametrize("clusters", [40, 8000])
def test_recall_with_many_buckets(spark, monkeypatch, clusters):
    monkeypatch.setattr(N, "BUCKET_ROWS", 64)
    random = np.random.default_rng(2)
    centres = random.standard_normal((clusters, 24))
    vectors = centres[random.integers(0, clusters, 8000)] + 0.3 * random.standard_normal((8000, 24))
    rows = rows_of(vectors)
    found = search(spark, rows, 20)
    matrix = vectors.astype(np.float32).astype(float)
    scores = matrix[::4] @ matrix.T
    scores[np.arange(len(scores)), np.arange(0, 8000, 4)] = -np.inf
    nearest = np.argsort(-scores, axis=1)[:, :20] * 5
    hits = sum(len({h[1] for h in found.get(i * 20, [])} & set(row)) for i, row in enumerate(nearest.tolist()))
    assert hits / nearest.size >= 0.9
