"""Pack tokenised documents into sequences of fixed length by repeated best fit.

Every task first packs the pieces that it holds and keeps the sequences that come out
nearly full. All others are opened again: their pieces meet those of other tasks in ever
fewer groups, until one group closes what is left.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from depthbook.llm.tables import written
from depthbook.llm.tokens import END_OF_TEXT, encoder, vocabulary_path

SEQUENCE_TOKENS = 1024
DOCUMENT_END = 2
NEARLY_FULL = 1 - 1 / 128
PIECES_PER_TASK = 100_000
DOCUMENTS_AT_ONCE = 100


def token_pieces(docs: DataFrame, capacity: int = SEQUENCE_TOKENS, path: str | None = None) -> DataFrame:
    """``doc_id``, ``piece``, ``start``, ``length`` and ``ids`` for the pieces of every row of ``docs``.

    ``ids`` holds little-endian unsigned 32-bit token ids; each document ends with
    DOCUMENT_END, so a null or empty text has one token. A document of more than
    ``capacity`` tokens is cut so that all pieces but the first are full. Other columns
    are ignored.
    """
    path = path or vocabulary_path()
    schema = T.StructType([docs.schema["doc_id"], *(T.StructField(n, T.LongType()) for n in ("piece", "start", "length")), T.StructField("ids", T.BinaryType())])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = encoder(path)
        for batch in batches:
            for first in range(0, batch.num_rows, DOCUMENTS_AT_ONCE):
                part = batch.slice(first, DOCUMENTS_AT_ONCE)
                rows = []
                for row, text in enumerate(part.column(1).to_pylist()):
                    text = text or ""
                    found = vocabulary.encode(text, allowed_special="all") if END_OF_TEXT in text else vocabulary.encode_ordinary(text)
                    ids = np.array([*found, DOCUMENT_END], "<u4")
                    head = (len(ids) - 1) % capacity + 1
                    starts = [0, *range(head, len(ids), capacity)]
                    rows += [(row, n, a, b - a, ids[a:b].tobytes()) for n, (a, b) in enumerate(zip(starts, [*starts[1:], len(ids)]))]
                row, *columns = zip(*rows)
                yield pa.RecordBatch.from_arrays([part.column(0).take(pa.array(row)), *map(pa.array, columns)], schema.names)

    return docs.select("doc_id", "text").mapInArrow(cut, schema)


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Place pieces, longest first, where the least room remains.

    Returns each piece's bin and place in it, and how full each bin is. Bit n of
    ``rooms`` tells whether any bin has room for exactly n more tokens.
    """
    bins, places, fill = np.zeros(len(lengths), int), np.zeros(len(lengths), int), []
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = 0
    order = np.argsort(-lengths, kind="stable")
    for piece, length in zip(order.tolist(), lengths[order].tolist()):
        fitting = rooms >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            chosen = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
        else:
            room, chosen = capacity, len(fill)
            fill.append(0)
        bins[piece], places[piece] = chosen, capacity - room
        fill[chosen] = capacity - room + length
        if room > length:
            by_room[room - length].append(chosen)
            rooms |= 1 << (room - length)
    return bins, places, np.array(fill, int)


def pack(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS, pieces_per_task: int = PIECES_PER_TASK) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: where each row lies in the packed sequences.

    ``length`` must be between 1 and ``capacity``; all columns are kept. A sequence has
    no gaps. An empty table gives an empty result.
    """
    rows = pieces.select(F.struct("*").alias("row"), F.col("length").cast("int").alias("size"))
    schema = T.StructType([*rows.schema.fields, T.StructField("row_no", T.LongType()), T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())])

    def within_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 32
        row_no = sequence = first
        for batch in batches:
            bins, places, fill = best_fit(batch.column(1).to_numpy(zero_copy_only=False), capacity)
            waits = fill[bins] < NEARLY_FULL * capacity if len(fill) else np.zeros(0, bool)
            added = [pa.array(row_no + np.arange(len(bins))), pa.array(sequence + bins, mask=waits), pa.array(places, mask=waits)]
            yield pa.RecordBatch.from_arrays([*batch.columns, *added], schema.names)
            row_no, sequence = row_no + len(bins), sequence + len(fill)

    placed = written(rows.mapInArrow(within_task, schema), "pieces")
    waiting = placed.filter("sequence_id is null").select("row_no", "size")
    settled = None
    left, level = waiting.count(), 1
    while left:
        groups = math.ceil(left / pieces_per_task)

        def together(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
            rows = rows.sort_values("row_no", ignore_index=True)
            bins, places, fill = best_fit(rows["size"].to_numpy(), capacity)
            sequence = (level << 57) + (int(key[0]) << 32) + bins
            return rows.assign(sequence_id=sequence, offset=places, full=fill[bins] >= NEARLY_FULL * capacity)

        group = F.pmod(F.xxhash64("row_no", F.lit(level)), F.lit(groups)).alias("part")
        packed = waiting.groupBy(group).applyInPandas(together, "row_no long, size int, sequence_id long, offset long, full boolean")
        packed = written(packed, "packed")
        open_now = packed.filter("not full").count()
        last = groups == 1 or open_now > 0.9 * left
        done = (packed if last else packed.filter("full")).select("row_no", "sequence_id", "offset")
        settled = done if settled is None else settled.union(done)
        waiting, left, level = packed.filter("not full").select("row_no", "size"), 0 if last else open_now, level + 1
    kept = placed.filter("sequence_id is not null").select("row", "sequence_id", "offset")
    if settled is not None:
        moved = placed.filter("sequence_id is null").select("row", "row_no").join(settled, "row_no")
        kept = kept.union(moved.select("row", "sequence_id", "offset"))
    return kept.select("row.*", "sequence_id", "offset")


def packed_report(docs: DataFrame) -> DataFrame:
    """Where every piece of every document lies, with the CRC-32 of its ids instead of the ids."""
    pieces = token_pieces(docs).select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return pack(pieces)
