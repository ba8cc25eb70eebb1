"""Hard negatives against all products of a small table."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from depthbook.llm import hard_negatives
from depthbook.llm.hard_negatives import cover_tree, mine_hard_negatives, negatives_report


def plain_negatives(rows: list[tuple[int, int, list[int]]], every: int) -> list[tuple]:
    """The same by sorting all candidates of every anchor, in Python's own integers."""
    found = []
    for anchor, own, vector in rows:
        if anchor % every:
            continue
        scores = [(-sum(a * b for a, b in zip(vector, other)), i, label) for i, label, other in rows if i != anchor and len(other) == len(vector)]
        for minus, positive, _ in sorted(s for s in scores if s[2] == own)[:5]:
            hard = sorted(s for s in scores if s[2] != own and -30 * minus <= -100 * s[0] <= -90 * minus)[:10]
            found += [(anchor, positive, rank, i, -minus, -score) for rank, (score, i, _) in enumerate(hard, 1)]
    return sorted(found)


def random_rows(rng: np.random.Generator, n: int, scale: int) -> list[tuple[int, int, list[int]]]:
    """Clusters, equal vectors and vectors of other lengths, with labels that follow neither."""
    centres = rng.normal(size=(6, 5))
    vectors = centres[rng.integers(0, 6, n)] * rng.choice([0.2, 1, 3], n)[:, None] + rng.normal(size=(n, 5)) * 0.2
    steps = np.floor(vectors * scale).astype(int)
    steps[n // 3 : n // 2] = steps[0]
    steps[-5:] = 0
    return [(i, int(rng.integers(0, 3)), v) for i, v in enumerate(steps.tolist())]


@pytest.mark.parametrize("scale", [4, 5 * 10**6])
def test_negatives_equal_a_plain_search(spark, monkeypatch, scale):
    """In small blocks and leaves, so that trees are deep and many blocks meet."""
    for name, value in (("CANDIDATES_PER_BLOCK", 150), ("WINDOWS_PER_BLOCK", 40), ("LEAF_ROWS", 4), ("CHILDREN", 3)):
        monkeypatch.setattr(hard_negatives, name, value)
    rows = random_rows(np.random.default_rng(scale), 420, scale)
    table = [(i, label, vector, "x") for i, label, vector in rows]
    table += [table[7], (None, 1, [1] * 5, "x"), (500, None, [1] * 5, "x"), (600, 1, None, "x"), (700, 1, [None] * 5, "x")]
    vectors = spark.createDataFrame(table, "vec_id long, label int, vector array<long>, low string")
    found = sorted(tuple(r) for r in mine_hard_negatives(vectors.drop("low"), F.col("vec_id") % 20 == 0).collect())
    expected = plain_negatives(rows, 20)
    assert found == expected and len(expected) > 300


def test_a_node_reaches_all_rows_below_it():
    points = np.random.default_rng(1).normal(size=(3000, 4))
    points /= np.linalg.norm(points, axis=1)[:, None]
    tree = cover_tree(points)
    assert sorted(np.concatenate(list(tree.leaves.values())).tolist()) == list(range(3000))
    for leaf, rows in tree.leaves.items():
        node = leaf
        while node >= 0:
            assert (np.arccos(np.clip(points[rows] @ points[tree.centre[node]], -1, 1)) <= tree.reach[node] + 1e-6).all()
            node = tree.parent[node]


def test_products_beyond_64_bits_raise(spark):
    table = spark.createDataFrame([(0, 1, [2**31]), (1, 1, [2**31])], "vec_id long, label int, vector array<long>")
    with pytest.raises(Exception, match="do not fit in 64 bits"):
        mine_hard_negatives(table, F.col("vec_id") == 0).collect()


def test_tables_without_usable_rows(spark):
    schema = "vec_id long, label int, embedding array<float>"
    assert negatives_report(spark.createDataFrame([], schema)).collect() == []
    odd = spark.createDataFrame([(0, 1, [float("nan"), 1.0]), (1, 1, None), (2, None, [1.0, 1.0])], schema)
    assert negatives_report(odd).collect() == []
