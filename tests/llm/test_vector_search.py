"""Both vector searches against brute force, with odd vectors, ties and many copies."""

from __future__ import annotations

import math

import numpy as np
import pytest

from depthbook.llm import approx_search, exact_search, vectors


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(8)
    centres = rng.normal(size=(6, 12))
    made = [(i, (rng.normal(size=12) * rng.choice([0.05, 0.3, 1.0]) + centres[i % 6] * (i % 4 == 0)).astype(np.float32).tolist()) for i in range(700)]
    made += [(1000 + i, made[3][1]) for i in range(60)] + [made[5], made[20]]
    made += [(2000, None), (2020, [math.nan] * 12), (2040, [None] * 12), (2060, [math.inf] + [0.0] * 11), (2080, [0.0] * 12), (2100, [1.0, 2.0]), (None, made[1][1])]
    return made


def brute_force(rows, k, keep_zero, score):
    usable = {i: v for i, v in rows if i is not None and v and all(x is not None and math.isfinite(x) for x in v) and (keep_zero or any(v))}
    found = set()
    for q in (i for i in usable if i % 20 == 0):
        scored = sorted((-score(usable[q], v), i) for i, v in usable.items() if i != q and len(v) == len(usable[q]))
        found |= {(q, rank, i, -s) for rank, (s, i) in enumerate(scored[:k], 1)}
    return found


def test_exact_search(spark, rows, monkeypatch):
    monkeypatch.setattr(vectors, "CANDIDATES_PER_BLOCK", 300)
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>").selectExpr("*", "1 as score", "'x' as vector")
    expected = brute_force(rows, 20, True, lambda a, b: sum(math.floor(64 * x) * math.floor(64 * y) for x, y in zip(a, b)))
    assert {tuple(r) for r in exact_search.top_products(table).collect()} == expected
    assert exact_search.top_products(table.limit(0)).count() == 0


def test_buckets_prune_without_loss():
    rng = np.random.default_rng(4)
    lengths = rng.choice([3, 40, 400], 5000)
    candidates = np.floor(rng.normal(size=(5000, 3)) * lengths[:, None]).astype(np.int64)
    queries, ids = candidates[::50], np.arange(5000)
    at, found, scores = exact_search.largest_products(7, queries, ids[::50], candidates, ids)
    for q in range(len(queries)):
        product = candidates @ queries[q]
        product[50 * q] = -(2**60)
        expected = sorted(zip((-product).tolist(), ids.tolist()))[:7]
        assert sorted(zip((-scores[at == q]).tolist(), found[at == q].tolist())) == expected


@pytest.mark.parametrize("factor,recall", [(1.0, 1.0), (approx_search.PRUNING_FACTOR, 0.9)])
def test_tree_search(spark, rows, factor, recall):
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    expected = {(q, i) for q, _, i, _ in brute_force(rows, 20, False, lambda a, b: float((np.array(a) * np.array(b)).sum()))}
    found = approx_search.nearest_vectors(table, factor=factor).collect()
    pairs = {(r.query_id, r.vec_id) for r in found}
    assert len(pairs) == len(found) == len(expected)
    assert len(pairs & expected) >= recall * len(expected)
    by_id = dict(rows)
    for r in found:
        assert r.score == pytest.approx(float(np.dot(np.array(by_id[r.query_id]), np.array(by_id[r.vec_id]))), abs=1e-12)


def test_recall_over_stored_embeddings(spark):
    import os

    table = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1", "embeddings.parquet"))
    ids, stored = zip(*((r.vec_id, r.embedding) for r in table.collect()))
    ids, stored = np.array(ids), np.array(stored, dtype=float)
    found = approx_search.nearest_vectors(table).collect()
    hits = total = 0
    place = {int(v): i for i, v in enumerate(ids)}
    got = {}
    for r in found:
        got.setdefault(r.query_id, set()).add(r.vec_id)
    for q, near in got.items():
        product = stored @ stored[place[q]]
        product[place[q]] = -np.inf
        best = set(ids[np.argsort(-product, kind="stable")[:20]].tolist())
        hits, total = hits + len(best & near), total + len(best)
    assert total and hits >= 0.9 * total


def test_products_beyond_64_bits_raise(spark):
    table = spark.createDataFrame([(0, [1e9, 1e9]), (20, [1e9, 1.0])], "vec_id long, embedding array<double>")
    with pytest.raises(Exception, match="too large to rank"):
        exact_search.top_products(table).collect()
