"""Approximate nearest neighbours by inner product with vantage-point trees.

A vector of length r gets one more coordinate, sqrt(R^2 - r^2) with R the greatest length
of its tree; a query gets 0 there. The nearest point then has the largest inner product,
and distances obey the triangle inequality that the tree prunes by.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depthbook.llm.vectors import finite, search_in_blocks

QUERY_EVERY = 20
NEIGHBOURS = 20
LEAF_ROWS = 512
#: 1 searches exactly; a branch is left out if it lies further than the k-th neighbour's distance divided by this.
PRUNING_FACTOR = 1.5


class VantagePointTree:
    """Each node splits its rows by their distance to one of them, at the median."""

    def __init__(self, points: np.ndarray, leaf_rows: int = LEAF_ROWS) -> None:
        squares = (points**2).sum(1)
        self.points, self.radius2 = points, squares.max(initial=0)
        raised = np.column_stack([points, np.sqrt(np.maximum(self.radius2 - squares, 0))])
        self.root = self._node(raised, np.arange(len(points)), leaf_rows)

    def _node(self, raised: np.ndarray, rows: np.ndarray, leaf_rows: int) -> tuple:
        if len(rows) > leaf_rows:
            vantage = rows[len(rows) // 2]
            distance = np.sqrt(((raised[rows] - raised[vantage]) ** 2).sum(1))
            middle = np.median(distance)
            inside = distance <= middle
            if not inside.all():
                return vantage, middle, self._node(raised, rows[inside], leaf_rows), self._node(raised, rows[~inside], leaf_rows)
        return (rows,)

    def search(self, queries: np.ndarray, k: int, factor: float) -> tuple[np.ndarray, np.ndarray]:
        """Products and rows of each query's k best; -inf where the tree has fewer points."""
        self.queries, self.lengths2, self.factor = queries, (queries**2).sum(1), factor
        self.scores, self.rows = np.full((len(queries), k), -np.inf), np.zeros((len(queries), k), int)
        self._visit(self.root, np.arange(len(queries)))
        return self.scores, self.rows

    def _visit(self, node: tuple, at: np.ndarray) -> None:
        if not len(at):
            return
        k = self.scores.shape[1]
        if len(node) == 1:
            scores = np.hstack([self.scores[at], self.queries[at] @ self.points[node[0]].T])
            rows = np.hstack([self.rows[at], np.broadcast_to(node[0], (len(at), len(node[0])))])
            top = np.argpartition(scores, scores.shape[1] - k, axis=1)[:, -k:]
            self.scores[at], self.rows[at] = np.take_along_axis(scores, top, 1), np.take_along_axis(rows, top, 1)
            return
        vantage, middle, near, far = node
        # The query's added coordinate is 0, and a raised point has length R.
        distance2 = self.lengths2[at] + self.radius2 - 2 * (self.queries[at] @ self.points[vantage])
        gap = np.sqrt(np.maximum(distance2, 0)) - middle
        for own, own_gap, first, second in ((at[gap <= 0], -gap[gap <= 0], near, far), (at[gap > 0], gap[gap > 0], far, near)):
            self._visit(first, own)
            reach2 = self.lengths2[own] + self.radius2 - 2 * self.scores[own].min(1)
            self._visit(second, own[own_gap * self.factor <= np.sqrt(np.maximum(reach2, 0)) + 1e-9])


def nearest_in_tree(k: int, factor: float, queries: np.ndarray, query_ids: np.ndarray, candidates: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(query position, id, score) of the nearest candidates that the tree finds.

    Matrix products round equal vectors differently, so more than k are fetched, scored
    again one by one and left to the final ranking: room for k + 1 equal vectors and the
    query itself.
    """
    queries, candidates = queries.astype(float), candidates.astype(float)
    scores, rows = VantagePointTree(candidates).search(queries, 2 * k + 2, factor)
    at, column = np.nonzero(np.isfinite(scores))
    found = rows[at, column]
    own = query_ids[at] != ids[found]
    at, found = at[own], found[own]
    return at, ids[found], (queries[at] * candidates[found]).sum(1)


def nearest_vectors(embeddings: DataFrame, k: int = NEIGHBOURS, query_every: int = QUERY_EVERY, factor: float = PRUNING_FACTOR) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id``, ``score``: the k largest inner products found.

    Every vector whose id is divisible by ``query_every`` is a query against all rows but
    its own id. Every row is in a tree; only branches may be left out. Ties go to the
    smaller id. Vectors that are null, zero or hold null or non-finite components take no
    part, nor do null ids; repeated rows count once; other columns are ignored.
    """
    vector = F.transform("embedding", lambda x: x.cast("double"))
    vectors = embeddings.filter(finite(F.col("embedding"))).filter(F.exists("embedding", lambda x: x != 0)).select("vec_id", vector.alias("vector"))
    return search_in_blocks(vectors, F.col("vec_id") % query_every == 0, k, "double", lambda *blocks: nearest_in_tree(k, factor, *blocks))
