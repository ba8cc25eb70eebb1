"""Find stretches of words that repeat with a fixed period, and collapse each to one copy.

Word ``i`` of a stretch equals word ``i + period``. Documents of ordinary length are solved
where they lie. A long one is cut into overlapping tiles, a set of tiles for every octave
of periods (from one power of two to the next), so that its work spreads over the cluster;
the fragments that the tiles find are then stitched together by document and period.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from depthbook.llm.tables import written

SHORTEST_RUN = 6
FEWEST_PERIODS = 4
#: Texts of more characters are solved in tiles.
LONG_TEXT = 1 << 16
#: Shorter periods share one set of tiles.
SMALL_PERIODS = 1024
#: A tile is so many times its longest period, and overlaps the next by three of them.
TILE_PERIODS = 8
WORDS_AT_ONCE = 1 << 16

RUNS = "array<struct<start:bigint,length:bigint,period:bigint>>"


@lru_cache(maxsize=4)
def smallest_factors(limit: int) -> np.ndarray:
    """The smallest prime factor of every number below ``limit``."""
    found = np.arange(limit)
    for n in range(2, int(limit**0.5) + 1):
        if found[n] == n:
            multiples = found[n * n :: n]
            multiples[multiples == np.arange(n * n, limit, n)] = n
    return found


def joined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """A hash for each block of words from the hashes of its halves."""
    mixed = (left * np.uint64(0x9E3779B97F4A7C15)) ^ (right + np.uint64(0x7F4A7C15F39CC060))
    mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return mixed ^ (mixed >> np.uint64(32))


def is_repeat(blocks: np.ndarray, size: int, at: np.ndarray, periods: np.ndarray) -> np.ndarray:
    """Whether the ``period`` words from each boundary repeat a shorter stretch a whole number of times."""
    repeats, left = np.zeros(len(at), bool), periods.copy()
    factors = smallest_factors(2 * size)
    while (open_now := np.flatnonzero((left > 1) & ~repeats)).size:
        prime = factors[left[open_now]]
        here, step = at[open_now], periods[open_now] // prime
        last = here + periods[open_now] - size
        repeats[open_now] = (blocks[here] == blocks[here + step]) & (blocks[last] == blocks[last + step])
        left[open_now] //= prime
    return repeats


def boundary_z(words: np.ndarray, period: int, boundaries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How far the words before and after each boundary agree with those ``period`` later.

    These are the values at ``period`` of the Z-functions that start at the boundary and
    run to either end of ``words``.
    """
    differ = np.concatenate([[-1], np.flatnonzero(words[:-period] != words[period:]), [len(words) - period]])
    after = np.searchsorted(differ, boundaries)
    return boundaries - differ[after - 1] - 1, differ[after] - boundaries


def fragments(words: np.ndarray, low: int, high: int) -> np.ndarray:
    """Rows (period, start, stop): stretches of ``words`` of three or more periods in ``low`` .. ``high`` - 1.

    ``low`` is a power of two. Each stretch extends as far as ``words`` does and has no
    shorter period. For the periods from S to 2S, boundaries lie S words apart: a stretch
    of three periods holds one after which S words recur a period later. Blocks of S words
    are compared by hash, and what agrees is measured exactly.
    """
    found = []
    blocks, size = joined(words.astype(np.uint64), words.astype(np.uint64)), 1
    while size < high and 3 * size <= len(words):
        if size >= low:
            rows = -(-len(blocks) // size)
            grid = np.zeros(rows * size, np.uint64)
            grid[: len(blocks)] = blocks
            grid = grid.reshape(rows, size)
            row, more = np.nonzero(grid[1:] == grid[:-1, :1])
            at, periods = row * size, size + more
            own = ~is_repeat(blocks, size, at, periods)
            at, periods = at[own], periods[own]
            for period in np.unique(periods).tolist():
                boundaries = at[periods == period]
                before, after = boundary_z(words, period, boundaries)
                spans = np.unique(np.stack([boundaries - before, boundaries + after + period], 1), axis=0)
                spans = spans[spans[:, 1] - spans[:, 0] >= 3 * period]
                found.append(np.column_stack([np.full(len(spans), period), spans]))
        blocks, size = joined(blocks[:-size], blocks[size:]), 2 * size
    return np.concatenate(found) if found else np.zeros((0, 3), int)


def is_run(period, length):
    """Long enough to report; for numbers, arrays and columns alike."""
    return (length >= SHORTEST_RUN) & (length >= FEWEST_PERIODS * period)


def numbered(words: list[bytes], seen: dict[bytes, int]) -> np.ndarray:
    """Equal words get equal numbers, from 0."""
    return np.fromiter((seen.setdefault(word, len(seen)) for word in words), np.int64, len(words))


def tiles(n: int) -> Iterator[tuple[int, int, int, int]]:
    """(start, stop, low, high) of tiles that together hold every run of ``n`` words.

    Neighbours overlap by three periods, so both hold enough of a run that crosses them.
    """
    low, high = 1, SMALL_PERIODS
    while FEWEST_PERIODS * low <= n:
        length, overlap = TILE_PERIODS * high, 3 * high
        for start in range(0, max(n - overlap, 1), length - overlap):
            yield start, min(start + length, n), low, high
        low, high = high, 2 * high


def collapsed(words: list[bytes], runs: list[dict]) -> bytes:
    """The words joined by spaces, without those that repeat the first period of a run."""
    if runs:
        change = np.zeros(len(words) + 1, int)
        for run in runs:
            change[run["start"] + run["period"]] += 1
            change[run["start"] + run["length"]] -= 1
        words = [word for word, dropped in zip(words, np.cumsum(change).tolist()) if not dropped]
    return b" ".join(words)


def _solve_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Find and collapse the runs of whole texts, many of them in one array of words."""
    run_type = pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")]))

    def solved(ids: pa.Array, texts: list[list[bytes]]) -> pa.RecordBatch:
        seen: dict[bytes, int] = {}
        # A number that no word has separates the texts, so no run crosses from one to the next.
        parts = [part for n, words in enumerate(texts) for part in (numbered(words, seen), [-1 - n])]
        first = np.concatenate([[0], np.cumsum([len(words) + 1 for words in texts])])
        rows = fragments(np.concatenate(parts).astype(np.int64), 1, max(map(len, texts)) // FEWEST_PERIODS + 1)
        runs: list[list[dict]] = [[] for _ in texts]
        for period, start, stop in rows[np.lexsort((rows[:, 0], rows[:, 1]))].tolist():
            if is_run(period, stop - start):
                text = int(np.searchsorted(first, start, "right")) - 1
                runs[text].append({"start": start - int(first[text]), "length": stop - start, "period": period})
        kept = pa.array([collapsed(words, own) for words, own in zip(texts, runs)], pa.binary()).cast(pa.string())
        return pa.RecordBatch.from_arrays([ids, pa.array(runs, run_type), kept], ["doc_id", "runs", "collapsed"])

    for batch in batches:
        texts: list[list[bytes]] = []
        first = held = 0
        for row, text in enumerate(batch.column(1).cast(pa.binary())):
            texts.append((text.as_py() or b"").split())
            held += len(texts[-1])
            if held >= WORDS_AT_ONCE or row == batch.num_rows - 1:
                yield solved(batch.column(0).slice(first, len(texts)), texts)
                first, held, texts = row + 1, 0, []


def _cut_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_no, text in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary())):
            words = numbered(text.as_py().split(), {}).astype("<i4")
            for start, stop, low, high in tiles(len(words)):
                yield pa.RecordBatch.from_pylist([{"row_no": row_no, "first": start, "low": low, "high": high, "words": words[start:stop].tobytes()}])


def _solve_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for tile in batch.to_pylist():
            rows = fragments(np.frombuffer(tile["words"], "<i4").astype(np.int64), tile["low"], tile["high"])
            columns = [np.full(len(rows), tile["row_no"]), rows[:, 0], rows[:, 1] + tile["first"], rows[:, 2] + tile["first"]]
            yield pa.RecordBatch.from_arrays([pa.array(c.astype(np.int64)) for c in columns], ["row_no", "period", "start", "stop"])


def stitched(found: DataFrame) -> DataFrame:
    """``row_no`` and its ``runs``, from fragments with ``row_no``, ``period``, ``start`` and ``stop``.

    Fragments of one period that share a whole period belong to the same run.
    """
    before = Window.partitionBy("row_no", "period").orderBy("start", "stop")
    reached = F.max("stop").over(before.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.coalesce(F.col("start") > reached - F.col("period"), F.lit(True)).cast("int")
    whole = (
        found.withColumn("begins", begins)
        .withColumn("run", F.sum("begins").over(before))
        .groupBy("row_no", "period", "run")
        .agg(F.min("start").alias("start"), (F.max("stop") - F.min("start")).alias("length"))
        .filter(is_run(F.col("period"), F.col("length")))
    )
    # Sorting by start, then period: no two runs share start and period.
    listed = F.array_sort(F.collect_list(F.struct("start", "period", "length")))
    return whole.groupBy("row_no").agg(F.transform(listed, lambda r: F.struct(r["start"], r["length"], r["period"])).cast(RUNS).alias("runs"))


def _collapse_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(batch.num_rows):
            part = batch.slice(row, 1)
            text = collapsed(part.column(1).cast(pa.binary())[0].as_py().split(), part.column(2)[0].as_py())
            yield pa.RecordBatch.from_arrays([part.column(0), part.column(2), pa.array([text], pa.binary()).cast(pa.string())], ["doc_id", "runs", "collapsed"])


def collapse_runs(docs: DataFrame, long_text: int = LONG_TEXT) -> DataFrame:
    """``doc_id``, ``runs`` and ``collapsed`` for every row of ``docs``.

    Words are separated by ASCII white space. A run is a stretch of at least
    SHORTEST_RUN words and FEWEST_PERIODS times its smallest period that no neighbouring
    word extends. ``runs`` lists start, length and period in words, by start and period;
    ``collapsed`` is the text without the words after each run's first period. A null or
    empty text has no runs and collapses to an empty one; repeated rows and null ids
    count as rows of their own; other columns are ignored.
    """
    schema = T.StructType([docs.schema["doc_id"], T.StructField("runs", T.DataType.fromDDL(RUNS)), T.StructField("collapsed", T.StringType())])
    is_long = F.coalesce(F.length("text") > long_text, F.lit(False))
    rows = docs.select("doc_id", "text")
    short = rows.filter(~is_long).mapInArrow(_solve_texts, schema)
    long = written(rows.filter(is_long).withColumn("row_no", F.monotonically_increasing_id()), "long_texts")
    cut = long.select("row_no", "text").mapInArrow(_cut_tiles, "row_no bigint, first bigint, low bigint, high bigint, words binary")
    found = cut.repartition("row_no", "first", "low").mapInArrow(_solve_tiles, "row_no bigint, period bigint, start bigint, stop bigint")
    with_runs = long.join(stitched(found), "row_no", "left").select("doc_id", "text", F.coalesce("runs", F.array().cast(RUNS)).alias("runs"))
    return short.union(with_runs.mapInArrow(_collapse_texts, schema))


def run_report(docs: DataFrame) -> DataFrame:
    """Each document's number of runs, its longest run, and SHA-256 digests of all runs and of the collapsed text.

    The longest run is the first of greatest length, then of smallest period.
    ``exponent_milli`` says how often it repeats, in thousandths.
    """
    best = F.array_max(F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    found = collapse_runs(docs).withColumn("best", best)
    return found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        (-F.col("best.start")).alias("start"),
        F.col("best.length").alias("length"),
        (-F.col("best.period")).alias("period"),
        F.expr("1000 * best.length div -best.period").alias("exponent_milli"),
        F.sha2(F.concat(F.array_join(lines, "\n"), F.when(F.size("runs") > 0, "\n").otherwise("")), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
