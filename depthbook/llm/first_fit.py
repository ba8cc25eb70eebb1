"""Pack documents into sequences without padding: first fit in groups, then cuts where room is left.

Documents are dealt into random groups, each packed on its own. First-fit decreasing keeps
most documents whole. The room that it leaves is filled with cuts from the emptiest
sequences, and the rest of a group ends in sequences whose lengths are powers of two,
which need no padding either.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from depthbook.llm.word_tokens import vocabulary_path, word_encoder

SEQUENCE_TOKENS = 2048
DOCUMENT_END = 1
DOCUMENTS_PER_GROUP = 4096
#: A group of more tokens is packed in parts, so that it fits in memory.
TOKENS_AT_ONCE = 1 << 23
TEXTS_AT_ONCE = 256

#: A piece lies in a sequence: document, its first token there, and how many tokens.
Piece = tuple[int, int, int]


def first_fit(lengths: list[int], capacity: int) -> list[int]:
    """The bin of each item: items in the given order go into the first bin with room.

    The leaves of a tournament tree hold the room of each bin, every node above the
    greater of its two, so the first bin that fits is found from the top down.
    """
    leaves = 1 << max(len(lengths) - 1, 0).bit_length()
    room = [capacity] * (2 * leaves)
    bins = []
    for length in lengths:
        node = 1
        while node < leaves:
            node *= 2
            if room[node] < length:
                node += 1
        bins.append(node - leaves)
        room[node] -= length
        while node > 1:
            node //= 2
            left, right = room[2 * node], room[2 * node + 1]
            room[node] = left if left > right else right
    return bins


def fill_up(sequences: list[list[Piece]], capacity: int) -> list[list[Piece]]:
    """The same tokens in sequences that are all full, but for some whose lengths are powers of two.

    The emptiest sequences are taken apart from their end to fill the others, fullest
    first. At most one is left part full; it is cut by the binary digits of its length.
    """
    size = {n: sum(length for _, _, length in pieces) for n, pieces in enumerate(sequences)}
    full = [sequences[n] for n in size if size[n] == capacity]
    part = sorted((n for n in size if size[n] < capacity), key=lambda n: (-size[n], n))
    first, last = 0, len(part) - 1
    while first < last:
        pieces, gap = sequences[part[first]], capacity - size[part[first]]
        while gap and first < last:
            source = sequences[part[last]]
            document, start, length = source.pop()
            taken = min(length, gap)
            if taken < length:
                source.append((document, start, length - taken))
            pieces.append((document, start + length - taken, taken))
            gap, size[part[last]] = gap - taken, size[part[last]] - taken
            last -= not source
        size[part[first]] = capacity - gap
        if not gap:
            full.append(pieces)
            first += 1
    if first == last:
        rest, left = sequences[part[first]][::-1], size[part[first]]
        while left:
            wanted = 1 << (left.bit_length() - 1)
            left -= wanted
            full.append([])
            while wanted:
                document, start, length = rest.pop()
                taken = min(length, wanted)
                if taken < length:
                    rest.append((document, start + taken, length - taken))
                full[-1].append((document, start, taken))
                wanted -= taken
    return full


def pack_group(lengths: list[int], capacity: int) -> list[list[Piece]]:
    """Sequences of pieces for documents of these lengths; whole sequences of long ones come first."""
    sequences = [[(n, start, capacity)] for n, length in enumerate(lengths) for start in range(0, length - capacity + 1, capacity)]
    rests = sorted(((length % capacity, n) for n, length in enumerate(lengths) if length % capacity), key=lambda r: (-r[0], r[1]))
    bins = first_fit([length for length, _ in rests], capacity)
    opened: list[list[Piece]] = [[] for _ in range(max(bins, default=-1) + 1)]
    for (length, n), chosen in zip(rests, bins):
        opened[chosen].append((n, lengths[n] - length, length))
    return sequences + fill_up(opened, capacity)


def pack_documents(docs: DataFrame, capacity: int = SEQUENCE_TOKENS, per_group: int = DOCUMENTS_PER_GROUP, path: str | None = None) -> DataFrame:
    """``doc_id``, ``start``, ``length``, ``ids``, ``doc_tokens``, ``sequence_id`` and ``offset`` of every piece.

    ``ids`` holds little-endian unsigned 32-bit token ids. Each document ends with
    DOCUMENT_END, so a null or empty text has one token. ``capacity`` is a power of two;
    a sequence has no gaps, and its length is ``capacity`` or a smaller power of two.
    Repeated rows and null ids count as documents of their own; other columns are
    ignored. ``docs`` should be a stored table, whose rows keep their order when a lost
    task runs again. ``path`` names the vocabulary file on every machine.
    """
    path = path or vocabulary_path()
    longs = ("start", "length", "doc_tokens", "sequence_id", "offset")
    schema = T.StructType([docs.schema["doc_id"], *(T.StructField(n, T.LongType()) for n in longs), T.StructField("ids", T.BinaryType())])

    def packed(ids: list[pa.Array], tokens: list[bytes], first: int) -> tuple[pa.RecordBatch, int]:
        # In an order that does not depend on how rows arrived.
        names = pa.concat_arrays(ids)
        order = sorted(range(len(tokens)), key=lambda n: (len(tokens[n]), crc32(tokens[n]), str(names[n])))
        sequences = pack_group([len(tokens[n]) // 4 for n in order], capacity)
        rows = []
        for sequence, pieces in enumerate(sequences, first):
            offset = 0
            for n, start, length in pieces:
                document = order[n]
                rows.append((document, start, length, len(tokens[document]) // 4, sequence, offset, tokens[document][4 * start : 4 * (start + length)]))
                offset += length
        document, *columns = zip(*rows)
        return pa.RecordBatch.from_arrays([names.take(pa.array(document)), *map(pa.array, columns)], schema.names), first + len(sequences)

    def pack(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = word_encoder(path), np.array([DOCUMENT_END], "<u4").tobytes()
        ids: list[pa.Array] = []
        tokens: list[bytes] = []
        sequence, held = key[0].as_py() << 32, 0
        for batch in batches:
            for first in range(0, batch.num_rows, TEXTS_AT_ONCE):
                part = batch.slice(first, TEXTS_AT_ONCE)
                ids.append(part.column(0))
                tokens += [found + end for found in encoder.encode([text or "" for text in part.column(1).to_pylist()])]
                held += sum(map(len, tokens[-part.num_rows :])) // 4
                if held >= TOKENS_AT_ONCE:
                    rows, sequence = packed(ids, tokens, sequence)
                    yield rows
                    ids, tokens, held = [], [], 0
        if tokens:
            yield packed(ids, tokens, sequence)[0]

    groups = math.ceil(docs.count() / per_group) or 1
    group = F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(groups)).alias("part")
    return docs.select("doc_id", "text", group).groupBy("part").applyInArrow(pack, schema)


def packing_report(docs: DataFrame) -> DataFrame:
    """Where every piece of every document lies, with the CRC-32 of its ids instead of the ids."""
    pieces = pack_documents(docs)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
