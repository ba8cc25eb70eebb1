"""Exact top-k search by inner product over integer vectors, in buckets of similar length."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depthbook.llm.vectors import finite, search_in_blocks

BUCKET_ROWS = 1024
STEPS_PER_UNIT = 64
QUERY_EVERY = 20
NEIGHBOURS = 20
#: Above this cosine a single coordinate rules out most of a bucket.
COORDINATE_FROM = 0.7
NOTHING = np.iinfo(np.int64).min


def largest_product(queries: np.ndarray, candidates: np.ndarray) -> float:
    """No inner product of these vectors exceeds this size."""
    return float(np.abs(queries.astype(float)).max(initial=0)) * float(np.abs(candidates.astype(float)).max(initial=0)) * queries.shape[1]


def products(queries: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Exact inner products; in floating point where its 53 bits hold every sum."""
    if largest_product(queries, candidates) < 2**53:
        return (queries.astype(float) @ candidates.astype(float).T).astype(np.int64)
    return queries @ candidates.T


def largest_products(k: int, queries: np.ndarray, query_ids: np.ndarray, candidates: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(query position, id, score) of each query's k largest products, ties to smaller ids.

    Candidates lie in buckets by falling length. A query's k-th best product so far,
    divided by its length and the bucket's greatest, is the cosine that a candidate there
    must reach. Above 1 the bucket is skipped. If it is high, only candidates near the
    query in its largest coordinate are multiplied; else those that are long enough.
    ``ids`` must be sorted, and products times the number of candidates fit in 64 bits.
    """
    length = np.sqrt((candidates.astype(float) ** 2).sum(1))
    query_length = np.maximum(np.sqrt((queries.astype(float) ** 2).sum(1)), 1e-300)
    by_length = np.argsort(-length, kind="stable")
    n = len(ids)
    if largest_product(queries, candidates) * n >= 2**63:
        raise ValueError("inner products are too large to rank in 64 bits; scale the vectors down")
    # A product and the candidate's place in id order make one number, largest first.
    best = np.full((len(queries), k), NOTHING)

    def take(at: np.ndarray, rows: np.ndarray) -> None:
        keys = products(queries[at], candidates[rows]) * n + (n - 1 - rows)
        keys[query_ids[at][:, None] == ids[rows]] = NOTHING
        joined = np.hstack([best[at], keys])
        best[at] = np.partition(joined, joined.shape[1] - k, axis=1)[:, -k:]

    for first in range(0, n, BUCKET_ROWS):
        rows = by_length[first : first + BUCKET_ROWS]
        worst = best.min(1)
        needed = np.where(worst == NOTHING, -np.inf, worst // n)
        longest = max(length[rows[0]], 1e-300)
        # Roundoff must not rule out a candidate that just reaches the needed product.
        cosine = np.where(needed > 0, needed / (query_length * longest) - 1e-9, -1.0)
        by_coordinate = np.flatnonzero((cosine >= COORDINATE_FROM) & (cosine <= 1))
        by_size = np.flatnonzero(cosine < COORDINATE_FROM)
        if len(by_size):
            shortest = np.where(needed[by_size] > 0, needed[by_size] / query_length[by_size], 0).min()
            long_enough = rows[length[rows] >= shortest * (1 - 1e-9)]
            take(by_size, long_enough)
        if len(by_coordinate):
            unit = candidates[rows] / np.maximum(length[rows], 1e-300)[:, None]
        for q in by_coordinate:
            own = queries[q] / query_length[q]
            f = int(np.abs(own).argmax())
            spread = np.sqrt(max(0.0, (1 - cosine[q] ** 2) * (1 - own[f] ** 2))) + 1e-6
            near = np.abs(unit[:, f] - own[f] * cosine[q]) <= spread if abs(own[f]) < cosine[q] else np.sign(own[f]) * unit[:, f] >= abs(own[f]) * cosine[q] - spread
            if near.any():
                take(np.array([q]), rows[near])
    at, column = np.nonzero(best != NOTHING)
    keys = best[at, column]
    return at, ids[n - 1 - keys % n], keys // n


def top_products(embeddings: DataFrame, k: int = NEIGHBOURS, query_every: int = QUERY_EVERY) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id``, ``score``: the k largest integer inner products.

    Components are taken in steps of 1/64, rounded down. Every vector whose id is
    divisible by ``query_every`` is a query against all rows but its own id. Ties go to
    the smaller id. Vectors that are null or hold null or non-finite components take no
    part, nor do null ids; repeated rows count once; other columns are ignored. Components
    beyond about 50,000 (for 64 dimensions) raise an error, as their products do not fit
    in 64 bits together with the place of a candidate.
    """
    steps = F.transform("embedding", lambda x: F.floor(x.cast("double") * STEPS_PER_UNIT))
    vectors = embeddings.filter(finite(F.col("embedding"))).select("vec_id", steps.alias("vector"))
    return search_in_blocks(vectors, F.col("vec_id") % query_every == 0, k, "long", lambda *blocks: largest_products(k, *blocks))
