"""What both vector searches share: queries and candidates dealt out in blocks, and the best of all blocks."""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CANDIDATES_PER_BLOCK = 8192
QUERIES_PER_BLOCK = 4096


def finite(vector: Column) -> Column:
    """True for a vector without null, NaN or infinite components."""
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(vector.isNotNull() & usable, F.lit(False))


def matrix(rows: pa.Table) -> np.ndarray:
    """The ``vector`` column of an Arrow table as a matrix."""
    flat = rows.column("vector").combine_chunks()
    flat = flat.flatten() if isinstance(flat, pa.Array) else pa.concat_arrays([c.flatten() for c in flat.chunks])
    return flat.to_numpy(zero_copy_only=False).reshape(rows.num_rows, -1)


def search_in_blocks(
    vectors: DataFrame, is_query: Column, k: int, score_type: str, search: Callable[[np.ndarray, np.ndarray, np.ndarray, np.ndarray], tuple]
) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id``, ``score``: the k best candidates of every query.

    ``vectors`` has ``vec_id`` and ``vector``. Every block of candidates meets every block
    of queries in a task of its own, where ``search(queries, query_ids, candidates, ids)``
    gives (query position, id, score) of the best there. Only vectors of equal dimension
    meet. Of equal vectors, the k + 1 smallest ids are all that any result can hold
    (one may be the query itself), so the rest stay out. Repeated rows count once.
    """
    vectors = vectors.filter("vec_id is not null").distinct().withColumn("dim", F.size("vector"))
    same = Window.partitionBy("dim", "vector").orderBy("vec_id")
    candidates = vectors.withColumn("copy", F.row_number().over(same)).filter(F.col("copy") <= k + 1).drop("copy")
    queries = vectors.filter(is_query)
    counts = vectors.agg(F.count("*"), F.count_if(is_query)).first()
    shards, blocks = math.ceil(counts[0] / CANDIDATES_PER_BLOCK), math.ceil(counts[1] / QUERIES_PER_BLOCK)

    def dealt(rows: DataFrame, own: str, parts: int, other: str, others: int) -> DataFrame:
        dealt = rows.withColumn(own, F.pmod(F.xxhash64("vec_id", F.lit(own)), F.lit(max(parts, 1))).cast("int"))
        return dealt.withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(max(others, 1) - 1))))

    def best(left: pa.Table, right: pa.Table) -> pa.Table:
        names = ["query_id", "vec_id", "score"]
        if not left.num_rows or not right.num_rows:
            return pa.table([pa.array([], pa.int64()), pa.array([], pa.int64()), pa.array([], pa.int64() if score_type == "long" else pa.float64())], names)
        left, right = left.sort_by("vec_id"), right.sort_by("vec_id")
        query_ids, ids = left.column("vec_id").to_numpy(), right.column("vec_id").to_numpy()
        at, found, scores = search(matrix(left), query_ids, matrix(right), ids)
        return pa.table([pa.array(query_ids[at]), pa.array(found), pa.array(scores)], names)

    cell = ["dim", "shard", "block"]
    left = dealt(queries, "block", blocks, "shard", shards).groupBy(*cell)
    right = dealt(candidates, "shard", shards, "block", blocks).groupBy(*cell)
    found = left.cogroup(right).applyInArrow(best, f"query_id long, vec_id long, score {score_type}")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
