"""Mine hard negatives: vectors of other labels that score almost as high as an anchor's positives.

Candidates get one more coordinate, which makes all of them equally long. The angle to an
anchor then orders them by inner product, and a cover tree over angles bounds the products
below each of its nodes. Every block of candidates has a tree of its own and meets every
block of anchors in a task of its own.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from depthbook.llm.tables import written
from depthbook.llm.vectors import finite, matrix

STEPS_PER_UNIT = 256
ANCHOR_EVERY = 100
POSITIVES = 5
NEGATIVES = 10
#: A negative scores from 30 to 90 hundredths of its positive.
LEAST_SHARE, GREATEST_SHARE = 30, 90

CANDIDATES_PER_BLOCK = 8192
WINDOWS_PER_BLOCK = 4096
#: Windows searched at once within a block, which bounds the products in memory.
WINDOWS_AT_ONCE = 1024
LEAF_ROWS = 256
CHILDREN = 16
#: Largest product that 100 times itself still fits in 64 bits.
LARGEST_PRODUCT = (2**63 - 1) // 100


def exact_operands(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Both matrices of integers in a form in which their inner products come out exact.

    That is floating point where its 53 bits hold every sum, and integers beyond.
    """
    largest = np.abs(left.astype(float)).max(initial=0) * np.abs(right.astype(float)).max(initial=0) * left.shape[1]
    if largest > LARGEST_PRODUCT:
        raise ValueError(f"inner products of up to {largest:.3g} do not fit in 64 bits; scale the vectors down")
    return (left.astype(float), right.astype(float)) if largest < 2**53 else (left, right)


@dataclass
class CoverTree:
    """Nodes in level order: a centre row, the angle that covers all rows below, and the parent.

    Leaves hold their rows; inner nodes hold none.
    """

    centre: np.ndarray
    reach: np.ndarray
    parent: np.ndarray
    levels: list[slice]
    leaves: dict[int, np.ndarray]


def cover_tree(points: np.ndarray) -> CoverTree:
    """A tree over unit vectors, in which every level covers all rows with smaller angles than the one above.

    A node's children are chosen farthest first, so none lies within another's reach,
    until they halve the node's reach or there are CHILDREN of them. A node of at most
    LEAF_ROWS rows, or of equal ones, is a leaf.
    """
    centre, reach, parent, levels, leaves = [], [], [], [], {}
    level = [(-1, np.arange(len(points)), 0)]
    while level:
        first, following = len(centre), []
        for above, rows, own in level:
            node = len(centre)
            cosine = points[rows] @ points[own]
            widest = float(np.arccos(np.clip(cosine.min(), -1, 1)))
            centre.append(own), reach.append(widest), parent.append(above)
            if len(rows) <= LEAF_ROWS or widest < 1e-6:
                leaves[node] = rows
                continue
            nearest, child = cosine, np.zeros(len(rows), int)
            chosen = [own]
            while len(chosen) < CHILDREN and np.arccos(np.clip(nearest.min(), -1, 1)) > widest / 2:
                chosen.append(int(rows[nearest.argmin()]))
                cosine = points[rows] @ points[chosen[-1]]
                child[cosine > nearest] = len(chosen) - 1
                nearest = np.maximum(nearest, cosine)
            following += [(node, rows[child == n], row) for n, row in enumerate(chosen) if (child == n).any()]
        levels.append(slice(first, len(centre)))
        level = following
    return CoverTree(np.array(centre), np.array(reach), np.array(parent), levels, leaves)


def best_in_windows(windows: pa.Table, rows: pa.Table, k: int, same_label: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(window, row, score): the k largest products within each window, ties to smaller ids.

    Both tables have ``vec_id``, ``label`` and ``vector``; a window also has the ``low``est
    and ``high``est product that counts. A window meets rows of other ids, which must
    have its label if ``same_label``, and another one if not. ``rows`` must be sorted by id.
    """
    queries, vectors = exact_operands(matrix(windows), matrix(rows))
    ids, labels = rows.column("vec_id").to_numpy(), rows.column("label").to_numpy()
    own_ids, own_labels, low, high = (windows.column(name).to_numpy() for name in ("vec_id", "label", "low", "high"))
    length = np.sqrt((vectors.astype(float) ** 2).sum(1))
    longest = max(float(length.max()), 1e-300)
    # One more coordinate gives all rows the length of the longest.
    raised = np.column_stack([vectors, np.sqrt(np.maximum(longest**2 - length**2, 0))]) / longest
    tree = cover_tree(raised)
    leaves = np.array(list(tree.leaves))
    parts = []
    for first in range(0, len(queries), WINDOWS_AT_ONCE):
        own = np.arange(first, min(first + WINDOWS_AT_ONCE, len(queries)))
        greatest = np.maximum(np.sqrt((queries[own].astype(float) ** 2).sum(1)), 1e-300)[:, None] * longest
        angle = np.arccos(np.clip(queries[own] @ vectors[tree.centre].T / greatest, -1, 1))
        # Roundoff must not close a node that just reaches into the window.
        most = greatest * (np.cos(np.maximum(angle - tree.reach, 0)) + 1e-7)
        least = greatest * (np.cos(np.minimum(angle + tree.reach, np.pi)) - 1e-7)
        within = (most >= low[own, None]) & (least <= high[own, None])
        for level in tree.levels[1:]:
            within[:, level] &= within[:, tree.parent[level]]
        bound = np.where(within, most, -np.inf)[:, leaves]
        by_bound = np.argsort(-bound, axis=1, kind="stable")
        found = (np.zeros(0, int), np.zeros(0, int), np.zeros(0, np.int64))
        worst = np.full(len(own), -LARGEST_PRODUCT)
        done, step = 0, 1
        # Every window visits its most promising leaves first, twice as many each time.
        while done < len(leaves):
            turn = by_bound[:, done : done + step]
            promise = np.take_along_axis(bound, turn, 1)
            window, place = np.nonzero((promise > -np.inf) & (promise >= worst[:, None]))
            if not len(window):
                break
            leaf = turn[window, place]
            by_leaf = np.argsort(leaf, kind="stable")
            window, leaf = window[by_leaf], leaf[by_leaf]
            needed = np.maximum(worst, low[own])
            hits = [found]
            ends = [0, *(np.flatnonzero(np.diff(leaf)) + 1).tolist(), len(leaf)]
            for start, stop in zip(ends, ends[1:]):
                at, below = window[start:stop], tree.leaves[leaves[leaf[start]]]
                score = queries[own[at]] @ vectors[below].T
                a, b = np.nonzero(score >= needed[at, None])
                at, row, score = at[a], below[b], score[a, b].astype(np.int64)
                counts = ((labels[row] == own_labels[own[at]]) == same_label) & (ids[row] != own_ids[own[at]]) & (score <= high[own[at]])
                hits.append((at[counts], row[counts], score[counts]))
            at, row, score = (np.concatenate(column) for column in zip(*hits))
            best = np.lexsort((row, -score, at))
            at, row, score = at[best], row[best], score[best]
            rank = np.arange(len(at)) - np.searchsorted(at, at)
            worst[at[rank == k - 1]] = score[rank == k - 1]
            found = (at[rank < k], row[rank < k], score[rank < k])
            done, step = done + step, 2 * step
        parts.append((own[found[0]], found[1], found[2]))
    return tuple(np.concatenate(column) for column in zip(*parts))


def best_of_blocks(windows: DataFrame, rows: DataFrame, key: list[str], k: int, same_label: bool) -> DataFrame:
    """``key``, ``rank``, ``found_id`` and ``score``: the k best rows of every window, named by ``key``."""
    shards, blocks = math.ceil(rows.count() / CANDIDATES_PER_BLOCK) or 1, math.ceil(windows.count() / WINDOWS_PER_BLOCK) or 1

    def dealt(table: DataFrame, by: list[str], own: str, parts: int, other: str, others: int) -> DataFrame:
        own_part = F.pmod(F.xxhash64(*by, F.lit(own)), F.lit(parts)).cast("int")
        return table.withColumn(own, own_part).withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(others - 1))))

    def meet(left: pa.Table, right: pa.Table) -> pa.Table:
        if not left.num_rows or not right.num_rows:
            return pa.table([pa.array([], pa.int64())] * (len(key) + 2), [*key, "found_id", "score"])
        right = right.sort_by("vec_id")
        window, row, score = best_in_windows(left, right, k, same_label)
        named = [left.column(name).take(pa.array(window)) for name in key]
        return pa.table([*named, right.column("vec_id").take(pa.array(row)), pa.array(score)], [*key, "found_id", "score"])

    cell = ["dim", "shard", "block"]
    left = dealt(windows, key, "block", blocks, "shard", shards).groupBy(*cell)
    right = dealt(rows, ["vec_id"], "shard", shards, "block", blocks).groupBy(*cell)
    found = left.cogroup(right).applyInArrow(meet, ", ".join(f"{name} long" for name in [*key, "found_id", "score"]))
    order = Window.partitionBy(*key).orderBy(F.desc("score"), "found_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = POSITIVES, negatives: int = NEGATIVES) -> DataFrame:
    """``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score``, ``negative_score``.

    ``vectors`` has ``vec_id``, ``label`` and ``vector``, an array of integers; ``is_anchor``
    is a condition on ``vec_id``. An anchor's
    positives are the rows of its label with the largest inner products; for each of them,
    its negatives are the best rows of other labels that score from LEAST_SHARE to
    GREATEST_SHARE hundredths of it. Ties go to the smaller id. Rows with a null id,
    label, vector or component take no part. Of rows that share an id, the one with the
    smallest label, then vector, counts. Only vectors of one dimension meet. A product
    too large for 64 bits raises an error. An anchor without positives, or a positive
    without negatives, has no rows.
    """
    usable = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.coalesce(F.forall("vector", lambda x: x.isNotNull()), F.lit(False))
    one = F.min(F.struct(F.col("label").cast("long").alias("label"), F.col("vector").cast("array<bigint>").alias("vector")))
    rows = vectors.filter(usable).groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(one.alias("row"))
    rows = written(rows.select("vec_id", "row.*", F.size("row.vector").alias("dim")), "vectors")
    # Of equal rows only the smallest ids can be among the best, and one may be the anchor itself.
    equal = Window.partitionBy("dim", "label", "vector").orderBy("vec_id")
    most = max(positives, negatives) + 1
    candidates = rows.withColumn("copy", F.row_number().over(equal)).filter(F.col("copy") <= most).drop("copy")

    lowest, highest = F.lit(-LARGEST_PRODUCT).cast("long"), F.lit(LARGEST_PRODUCT).cast("long")
    anchors = rows.filter(is_anchor).withColumn("anchor_id", F.col("vec_id"))
    pairs = best_of_blocks(anchors.withColumns({"low": lowest, "high": highest}), candidates, ["anchor_id"], positives, True)
    pairs = pairs.select("anchor_id", F.col("found_id").alias("positive_id"), F.col("score").alias("positive_score"))
    low = F.ceil(F.expr(f"cast({LEAST_SHARE} * positive_score as decimal(20,0)) / 100")).cast("long")
    high = F.floor(F.expr(f"cast({GREATEST_SHARE} * positive_score as decimal(20,0)) / 100")).cast("long")
    windows = written(pairs.withColumns({"low": low, "high": high}).filter("low <= high").join(anchors, "anchor_id"), "windows")
    found = best_of_blocks(windows, candidates, ["anchor_id", "positive_id", "positive_score"], negatives, False)
    return found.select("anchor_id", "positive_id", "rank", F.col("found_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))


def in_steps(vector: Column) -> Column:
    """Components in steps of 1/STEPS_PER_UNIT, rounded down; null for a vector that is not finite throughout."""
    return F.when(finite(vector), F.transform(vector, lambda x: F.floor(x.cast("double") * STEPS_PER_UNIT)))


def negatives_report(embeddings: DataFrame) -> DataFrame:
    """Hard negatives for every row of ``embeddings`` whose id is divisible by ANCHOR_EVERY."""
    vectors = embeddings.select("vec_id", "label", in_steps(F.col("embedding")).alias("vector"))
    return mine_hard_negatives(vectors, F.col("vec_id") % ANCHOR_EVERY == 0)
