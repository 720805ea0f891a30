"""Vector search against brute force."""

from __future__ import annotations

import numpy as np
import pytest

from loglens.llm import nearest as module
from loglens.llm.nearest import Best, nearest, quantised, search_block


@pytest.mark.parametrize("components", [2 ** 22, 120])
def test_exact_with_ties_and_odd_rows(spark, monkeypatch, components):
    monkeypatch.setattr(module, "COMPONENTS", components)
    rng = np.random.default_rng(3)
    rows = [(k, [float(x) for x in rng.integers(-3, 4, 6) / 64]) for k in range(700)]
    rows += [(1000, None), (1001, [None] * 6), (1002, [float("nan")] * 6), (1003, [float("inf")] * 6), (None, [1.0] * 6), (1005, []), (1006, [0.5])]
    vectors = quantised(spark.createDataFrame(rows, "vec_id bigint, embedding array<float>").repartition(3), "vec_id", "embedding", 64)
    usable = {k: np.floor(64 * np.array([*v, *[0] * (6 - len(v))])) for k, v in rows if k is not None and k not in range(1000, 1004)}
    got = {(r.query_id, r.rank): (r.vec_id, r.score) for r in nearest(vectors, vectors.where("id % 20 = 0"), 5).collect()}
    want = {}
    for q in (k for k in usable if k % 20 == 0):
        best = sorted((-int(usable[q] @ v), k) for k, v in usable.items() if k != q)[:5]
        want |= {(q, n + 1): (k, -s) for n, (s, k) in enumerate(best)}
    assert got == want
    few = vectors.where("id < 3")
    assert sorted((r.query_id, r.rank) for r in nearest(few, few, 5).collect()) == [(q, n) for q in range(3) for n in (1, 2)]
    assert nearest(vectors.limit(0), vectors.limit(0), 5).count() == 0
    assert nearest(vectors, vectors.limit(0), 5).count() == nearest(vectors.limit(0), few, 5).count() == 0


def test_repeated_rows(spark):
    rows = [(1, [1.0, 0.0]), (2, [3.0, 1.0]), (2, [3.0, 1.0]), (2, [2.0, 9.0]), (3, [1.0, 1.0]), (4, [3.0, 0.0])] + [(5, [0.5, 0.0])] * 9
    vectors = spark.createDataFrame(rows, "id bigint, vector array<double>")
    queries = vectors.where("id = 1").union(vectors.where("id = 1"))
    assert [(r.rank, r.vec_id, r.score) for r in nearest(vectors, queries, 7).orderBy("rank").collect()] == [
        (1, 2, 3), (2, 2, 3), (3, 4, 3), (4, 2, 2), (5, 3, 1), (6, 5, 0), (7, 5, 0)]


def test_threshold_saves_scores():
    rng = np.random.default_rng(4)
    values = rng.normal(size=(4000, 4)) * np.geomspace(1, 100, 4000)[:, None]
    best = Best(10, 3)
    scored = search_block(values, np.arange(4000), np.argsort(values, axis=0), rng.normal(size=(10, 4)), np.full(10, -1), best, np.arange(4000))
    assert scored < 4000 * 10 / 4 and len(best.id) == 30
