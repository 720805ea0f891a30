"""The queries over a folder of tables: their digests and totals against brute-force versions, odd and empty tables."""

from __future__ import annotations

import hashlib
from collections import defaultdict

import numpy as np
import pytest

import corpus_pipeline
from loglens.llm import queries
from loglens.sources.tables import read_table
from tests.llm.test_personal import plain

TABLES = ("documents", "labels", "benchmark", "embeddings")
ALL = [queries.near_duplicate_classes, queries.leaked_benchmark_items, queries.quality_scores, queries.toxicity_scores, queries.mixed_sources,
       queries.personal_data, queries.licensed_documents, queries.nearest_vectors, queries.domain_scores, queries.filter_interactions,
       queries.predicted_languages, queries.diverging_sources, corpus_pipeline.run]
PER_DOCUMENT = {queries.near_duplicate_classes, queries.quality_scores, queries.toxicity_scores, queries.mixed_sources, queries.personal_data,
                queries.domain_scores, queries.predicted_languages}


@pytest.mark.parametrize("query", ALL, ids=lambda q: q.__name__)
def test_empty_and_odd_tables(spark, data_root, tmp_dir, query):
    for name in TABLES:
        read_table(spark, f"{data_root}/odd", name).limit(0).write.parquet(f"{tmp_dir}/{name}.parquet")
    assert query(spark, tmp_dir).count() == 0
    rows = query(spark, f"{data_root}/odd").count()
    assert rows == read_table(spark, f"{data_root}/odd", "documents").count() if query in PER_DOCUMENT else rows > 0


def test_digest_of_personal_data(spark, sf0001):
    texts = dict(read_table(spark, sf0001, "documents").select("doc_id", "text").collect())
    for r in queries.personal_data(spark, sf0001).collect():
        spans = plain(texts[r.doc_id] or "")
        assert r.base_sha256 == hashlib.sha256(",".join(f"{k}:{a}:{b}" for a, b, k in spans).encode()).hexdigest()
        assert (r.n_email, r.n_ip, r.n_card, r.n_phone) == tuple(sum(s[2] == k for s in spans) for k in ("email", "ip", "card", "phone"))


def test_words_taken_by_the_mix(spark, sf0001):
    taken, target = defaultdict(int), {}
    sources = dict(read_table(spark, sf0001, "documents").select("doc_id", "source").collect())
    rows = queries.mixed_sources(spark, sf0001).collect()
    for r in rows:
        assert 0 <= r.taken <= 2 * r.size
        taken[sources[r.doc_id]] += r.taken
        target[sources[r.doc_id]] = r.target
    assert all(abs(taken[s] - target[s]) <= 1 for s in target) and sum(taken.values()) == pytest.approx(1.5 * sum(r.size for r in rows), rel=1e-3)


def test_nearest_vectors_equal_scoring_all(spark, sf0001):
    rows = [r for r in read_table(spark, sf0001, "embeddings").collect() if r.embedding is not None and all(x is not None and np.isfinite(x) for x in r.embedding)]
    ids, values = np.array([r.vec_id for r in rows]), np.floor(64 * np.array([r.embedding for r in rows], float)).astype(int)
    want = set()
    for k in np.flatnonzero(ids % 20 == 0):
        scores = values @ values[k]
        best = sorted((-int(s), int(i)) for s, i in zip(scores, ids) if i != ids[k])[:20]
        want |= {(int(ids[k]), rank, i, -s) for rank, (s, i) in enumerate(best, 1)}
    assert {tuple(r) for r in queries.nearest_vectors(spark, sf0001).collect()} == want
