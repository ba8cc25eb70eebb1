"""Near-duplicate documents by SimHash fingerprints.

Fingerprints are compared through an embedding: the number of bits set in each pair of
neighbouring bits. The Manhattan distance between two such vectors never exceeds the
number of differing bits, so a grid over the vectors finds every close pair; the
fingerprints themselves then decide.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from depthbook.llm.components import connected_components
from depthbook.llm.tables import written

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42
LOW_BITS = np.uint64(0x5555555555555555)
PAIRS_HELD = 2_000_000
BITS_OF_BYTE = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """64-bit SimHash of the text's word shingles; 0 without words.

    Words are runs of anything but ASCII white space, with A-Z in lower case. A bit is
    set if more than half of the shingles' hashes have it. A text of fewer words than a
    shingle counts as one shingle.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), int, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    n = max(1, len(words) - shingle_words + 1)
    hash_of = xxhash.xxh64_intdigest
    hashes = [hash_of(joined[a:b], HASH_SEED) for a, b in zip(starts[:n].tolist(), ends[-n:].tolist())]
    columns = np.array(hashes, dtype="<u8").view(np.uint8).reshape(n, 8)
    cells = np.bincount((columns + np.arange(8) * 256).ravel(), minlength=2048).reshape(8, 256)
    ones = (cells @ BITS_OF_BYTE).ravel()
    return int(np.packbits(2 * ones > n, bitorder="little").view("<u8")[0])


def fingerprint_column(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """The fingerprint as a signed 64-bit number."""

    @F.pandas_udf("long")
    def fingerprints(texts: pd.Series) -> pd.Series:
        values = np.array([fingerprint(t, shingle_words) for t in texts], dtype=np.uint64)
        return pd.Series(values.view(np.int64))

    return fingerprints(text)


def grid_cells(fingerprints: np.ndarray, max_distance: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Grid cells that the fingerprints mark: (index of the fingerprint, cell, group of bits).

    The bits fall into groups, so many that two fingerprints within ``max_distance``
    differ by at most 2 in one of them. Within a group each vector marks its own cell and
    those one step away, so vectors up to 2 apart share a marked cell.
    """
    groups = max_distance // 3 + 1
    counts = fingerprints - ((fingerprints >> np.uint64(1)) & LOW_BITS)
    fields = np.array_split(np.arange(32), groups)
    indices, cells, numbers = [], [], []
    everything = np.arange(len(fingerprints))
    for g, group in enumerate(fields):
        mask = np.uint64(sum(3 << (2 * int(f)) for f in group))
        own = counts & mask
        found = [(everything, own)]
        for f in group:
            one = np.uint64(1 << (2 * int(f)))
            value = (counts >> np.uint64(2 * int(f))) & np.uint64(3)
            up, down = np.flatnonzero(value < 2), np.flatnonzero(value > 0)
            found += [(up, own[up] + one), (down, own[down] - one)]
        indices += [i for i, _ in found]
        cells += [c for _, c in found]
        numbers.append(np.full(sum(len(i) for i, _ in found), g, np.int32))
    return np.concatenate(indices), np.concatenate(cells), np.concatenate(numbers)


def star_links(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """As few links as connect the same values: each value to the smallest that it is linked with."""
    values, places = np.unique(np.concatenate([a, b]), return_inverse=True)
    x, y = places[: len(a)], places[len(a) :]
    root = np.arange(len(values))
    while True:
        low, high = np.minimum(root[x], root[y]), np.maximum(root[x], root[y])
        apart = low != high
        if not apart.any():
            break
        np.minimum.at(root, high[apart], low[apart])
        while (root[root] != root).any():
            root = root[root]
    moved = np.flatnonzero(root != np.arange(len(values)))
    return values[moved], values[root[moved]]


def close_in_cells(cell: np.ndarray, value: np.ndarray, max_distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect all values within ``max_distance`` in the same cell; ``cell`` is sorted.

    Each row is compared with the one k places further on, for growing k, as long as any
    cell reaches so far. Found pairs are reduced to stars whenever many have gathered, so
    a cell full of near copies needs no more memory than its rows.
    """
    a, b = [np.zeros(0, np.uint64)], [np.zeros(0, np.uint64)]
    held, k, at = 0, 1, np.arange(len(cell))
    while True:
        at = at[: np.searchsorted(at, len(cell) - k)]
        at = at[cell[at] == cell[at + k]]
        if not len(at):
            return star_links(np.concatenate(a), np.concatenate(b))
        near = at[np.bitwise_count(value[at] ^ value[at + k]) <= max_distance]
        a.append(value[near])
        b.append(value[near + k])
        held += len(near)
        if held > PAIRS_HELD:
            x, y = star_links(np.concatenate(a), np.concatenate(b))
            a, b, held = [x], [y], 0
        k += 1


def close_fingerprints(fingerprints: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Links ``a``, ``b`` that connect all fingerprints within ``max_distance`` bits of each other.

    ``fingerprints`` has one long column of distinct values. Pairs that other links
    connect already are left out, so a large group of near copies gives about as many
    links as it has members.
    """
    value = fingerprints.columns[0]

    def marks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = batch.column(0).to_numpy(zero_copy_only=False).view(np.uint64)
            index, cell, group = grid_cells(own, max_distance)
            yield pa.RecordBatch.from_arrays(
                [pa.array(group), pa.array(cell.view(np.int64)), pa.array(own[index].view(np.int64))], ["part", "cell", "value"]
            )

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []

        def compared(rows: list) -> pa.RecordBatch:
            part, cell, own = (np.concatenate(c) for c in zip(*rows))
            new_cell = np.cumsum(np.concatenate([[False], (cell[1:] != cell[:-1]) | (part[1:] != part[:-1])]))
            a, b = close_in_cells(new_cell, own, max_distance)
            return pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])

        for batch in batches:
            part, cell, own = (batch.column(i).to_numpy(zero_copy_only=False) for i in range(3))
            if not len(cell):
                continue
            last = np.flatnonzero((cell != cell[-1]) | (part != part[-1]))
            cut = last[-1] + 1 if len(last) else 0
            rows = (part, cell, own.view(np.uint64))
            if cut or (waiting and (waiting[-1][1][-1] != cell[0] or waiting[-1][0][-1] != part[0])):
                yield compared([*waiting, tuple(c[:cut] for c in rows)])
                waiting = []
            waiting.append(tuple(c[cut:] for c in rows))
        if waiting:
            yield compared(waiting)

    marked = fingerprints.select(value).mapInArrow(marks, "part int, cell long, value long")
    return marked.repartition("part", "cell").sortWithinPartitions("part", "cell").mapInArrow(links, "a long, b long")


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """``doc_id``, ``text_hash``, ``fingerprint`` (long), ``component_id`` and ``component`` for every row.

    Documents whose fingerprints differ in at most ``max_distance`` bits are linked;
    ``component_id`` is the smallest doc_id that links lead to, ``component`` the smallest
    fingerprint, which tells components apart even if doc_ids are null or repeated. Texts without words share
    fingerprint 0 and are linked like all others. Rows with a null doc_id take part, but
    name no component unless it has no other id. Only distinct fingerprints are compared,
    so exact copies cost nothing. Other columns are ignored.
    """
    prints = written(
        docs.select("doc_id", F.xxhash64("text").alias("text_hash"), fingerprint_column(F.col("text"), shingle_words).alias("fingerprint")),
        "fingerprints",
    )
    distinct = written(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "distinct_fingerprints")
    members = connected_components(close_fingerprints(distinct.select("fingerprint"), max_distance))
    member = members.select(F.col("node").alias("fingerprint"), F.col("component").alias("star"))
    linked = distinct.join(member, "fingerprint")
    lowest = linked.groupBy("star").agg(F.min("first_id").alias("lowest"))
    named = linked.join(lowest, "star").select("fingerprint", "star", "lowest")
    return (
        prints.join(distinct, "fingerprint")
        .join(named, "fingerprint", "left")
        .select("doc_id", "text_hash", "fingerprint", F.when(F.col("star").isNull(), F.col("first_id")).otherwise(F.col("lowest")).alias("component_id"), F.coalesce("star", "fingerprint").alias("component"))
    )


def duplicate_classes(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``fingerprint`` as 16 hexadecimal digits and ``component_id`` for every row."""
    return near_duplicates(docs).select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """One row of ``docs`` for each group of near duplicates: the smallest doc_id, all columns unchanged."""
    found = near_duplicates(docs, shingle_words, max_distance)
    first = F.min(F.struct(F.col("doc_id").isNull().alias("nameless"), "doc_id", "text_hash")).alias("first")
    kept = found.groupBy("component").agg(first).select(F.col("first.doc_id").alias("kept_id"), F.col("first.text_hash").alias("kept_hash"))
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").alias("own_id"), F.xxhash64("text").alias("own_hash"))
    same = F.col("own_hash").eqNullSafe(F.col("kept_hash")) & F.col("own_id").eqNullSafe(F.col("kept_id"))
    return rows.join(kept, same, "left_semi").dropDuplicates(["own_hash", "own_id"]).select("row.*")
