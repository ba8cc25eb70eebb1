"""The two stateful folds that Spark's built-in operators cannot express.

* :class:`Sequencer` decides every message's verdict. Whether a snapshot is
  accepted depends on what earlier snapshots did to the buffer, so no fixed stack
  of window functions can compute it. It sees ids only.
* :class:`Book` merges level writes and yields the best levels after every
  applied message. Prices and quantities are integers scaled by 10^8, which is
  exact for every decimal(18,8) value.

Both run inside ``applyInArrow`` tasks on executors, one instrument session or
one epoch per group, fed in ``arrival_seq`` order, for batch jobs and micro-batches alike.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

# Message kinds as small integers on the wire into Python.
RESET, DIFF, SNAPSHOT = 0, 1, 2
KIND_CODES = {"reset": RESET, "diff": DIFF, "snapshot": SNAPSHOT}
KIND_NAMES = {v: k for k, v in KIND_CODES.items()}

APPLIED = "APPLIED"
BUFFERED = "BUFFERED"
GAP_DETECTED = "GAP_DETECTED"
SNAPSHOT_STALE = "SNAPSHOT_STALE"
SNAPSHOT_WHILE_LIVE = "SNAPSHOT_WHILE_LIVE"
RESET_STATUS = "RESET"

NO_SURVIVORS = "NO_SURVIVORS"
STRADDLES = "STRADDLES"
STALE = "STALE"

SCALE = 100_000_000


# Columns of a buffered run: first diff's arrival_seq, prev_id and final_id, the last
# diff's final_id, and the number of diffs.
SEQ, PREV, FINAL, LAST, COUNT = range(5)


class RunBuffer:
    """Runs of diffs held while the book is not LIVE, in a growable array."""

    __slots__ = ("_rows", "n", "diffs")

    def __init__(self, runs: Iterable[tuple] = ()) -> None:
        self._rows = np.empty((64, 5), dtype=np.int64)
        self.n = 0
        self.diffs = 0
        for run in runs:
            self.append(run)

    @property
    def runs(self) -> np.ndarray:
        return self._rows[: self.n]

    def append(self, run: tuple) -> None:
        if self.n == len(self._rows):
            self._rows = np.concatenate([self._rows, np.empty_like(self._rows)])
        self._rows[self.n] = run
        self.n += 1
        self.diffs += int(run[COUNT])

    def extend(self, seq: np.ndarray, prev: np.ndarray, final: np.ndarray) -> None:
        """Append single diffs."""
        needed = self.n + len(seq)
        if needed > len(self._rows):
            self._rows = np.concatenate([self.runs, np.empty((needed, 5), dtype=np.int64)])
        self._rows[self.n : needed] = np.column_stack([seq, prev, final, final, np.ones_like(seq)])
        self.n = needed
        self.diffs += len(seq)


class Sequencer:
    """Verdicts for one instrument's messages in arrival order.

    Diffs may be handed over in runs: consecutive diffs that follow on from each
    other, with no snapshot id of the instrument falling inside. All diffs of a run
    share its fate, except that the first may break the chain. A run of one is a
    plain diff.

    State: whether the book is LIVE, the checkpoint (last applied id), the open epoch
    (arrival_seq of the snapshot that made the book LIVE), the runs held while not
    LIVE, and whether the book has ever been LIVE. Snapshots record the runs they
    replayed in :attr:`replays` as (run's seq, snapshot's seq, order, diffs, status, and the
    first diff's prev_id and final_id).
    """

    __slots__ = ("live", "checkpoint", "epoch", "live_seen", "buffer", "replays")

    def __init__(self) -> None:
        self.live = False
        self.checkpoint: int | None = None
        self.epoch: int | None = None
        self.live_seen = False
        self.buffer = RunBuffer()
        self.replays: list[tuple[int, int, int, int, str]] = []

    @property
    def book_state(self) -> str:
        return "LIVE" if self.live else "RESYNCING" if self.live_seen else "BUFFERING"

    def _close(self, *held: tuple) -> None:
        """The book is no longer valid; only ``held`` stays in the buffer."""
        self.live, self.checkpoint, self.epoch = False, None, None
        self.buffer = RunBuffer(held)

    def _open(self, seq: int, checkpoint: int) -> None:
        self.live, self.checkpoint, self.epoch, self.live_seen = True, checkpoint, seq, True
        self.buffer = RunBuffer()

    def step(self, seq: int, kind: int, prev: int, final: int, last: int | None = None, count: int = 1) -> tuple:
        """Apply one message, or a run of ``count`` diffs ending at id ``last``.

        Returns ``(status, expected_prev_id, align_buffered, align_discarded,
        align_first_survivor, align_outcome)`` of the first message; the state after
        the last one is on the instance.
        """
        if kind == SNAPSHOT:
            return self._snapshot(seq, final)
        if kind == RESET:
            self._close()
            return (RESET_STATUS, None, None, None, None, None)
        run = (seq, prev, final, final if last is None else last, count)
        if not self.live:
            self.buffer.append(run)
            return (BUFFERED, None, None, None, None, None)
        if prev == self.checkpoint:
            self.checkpoint = run[LAST]
            return (APPLIED, None, None, None, None, None)
        expected = self.checkpoint
        self._close(run)
        return (GAP_DETECTED, expected, None, None, None, None)

    def _snapshot(self, seq: int, snapshot_id: int) -> tuple:
        if self.live:
            return (SNAPSHOT_WHILE_LIVE, None, None, None, None, None)
        held = self.buffer.diffs
        newer = self.buffer.runs[self.buffer.runs[:, LAST] > snapshot_id]
        discarded = held - int(newer[:, COUNT].sum())
        if len(newer) == 0:
            self._open(seq, snapshot_id)
            return (APPLIED, None, held, discarded, None, NO_SURVIVORS)
        alignment = (held, discarded, int(newer[0, SEQ]))
        if not newer[0, PREV] <= snapshot_id < newer[0, FINAL]:
            return (SNAPSHOT_STALE, None, *alignment, STALE)

        breaks = np.flatnonzero(newer[1:, PREV] != newer[:-1, LAST])
        replayed = newer[: breaks[0] + 1] if len(breaks) else newer
        reached = int(replayed[-1, LAST])
        status, expected = (GAP_DETECTED, reached) if len(breaks) else (APPLIED, None)
        order = 1
        for run_seq, count, before, after in replayed[:, [SEQ, COUNT, PREV, FINAL]].tolist():
            self.replays.append((run_seq, seq, order, count, status, before, after))
            order += count
        if len(breaks):
            # Of the run that breaks the chain, only the first diff is kept.
            first = newer[breaks[0] + 1].tolist()
            self.live_seen = True
            self._close((first[SEQ], first[PREV], first[FINAL], first[FINAL], 1))
        else:
            self._open(seq, reached)
        return (status, expected, *alignment, STRADDLES)


#: One row per run, snapshot or reset ('verdict') and per replayed run ('replay').
SEQUENCE_OUTPUT = pa.schema(
    [
        ("row_type", pa.string()),
        ("run_seq", pa.int64()),
        ("diffs", pa.int64()),
        ("status", pa.string()),
        ("session", pa.int64()),
        ("book_state", pa.string()),
        ("checkpoint", pa.int64()),
        ("epoch", pa.int64()),
        ("buffer_size", pa.int64()),
        ("snapshot_seq", pa.int64()),
        ("replay_order", pa.int64()),
        ("expected_prev_id", pa.int64()),
        ("align_buffered", pa.int64()),
        ("align_discarded", pa.int64()),
        ("align_first_survivor", pa.int64()),
        ("align_outcome", pa.string()),
        ("kept_seq", pa.int64()),
    ]
)


def sequence_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Run a :class:`Sequencer` over an instrument's batches (columns run_seq, kind_code,
    prev_id, final_id, last_id, diffs, sorted by run_seq).

    ``kept_seq`` names the one diff that stays in the buffer after a gap.
    """
    sq = Sequencer()
    latest = session = None
    for batch in batches:
        columns = [batch.column(c).fill_null(0).to_pylist() for c in ("run_seq", "kind_code", "prev_id", "final_id", "last_id", "diffs")]
        latest = _check_order(np.array(columns[0]), latest)
        rows = []
        for message in zip(*columns):
            status, *details = sq.step(*message)
            if status == RESET_STATUS:
                session = message[0]
            kept = int(sq.buffer.runs[0, SEQ]) if status == GAP_DETECTED else None
            rows.append(
                ("verdict", message[0], message[-1], status, session, sq.book_state, sq.checkpoint, sq.epoch, sq.buffer.diffs, None, None, *details, kept)
            )
            for run_seq, snapshot_seq, order, count, outcome, *_ in sq.replays:
                epoch = snapshot_seq if outcome == APPLIED else None
                rows.append(("replay", run_seq, count, outcome, session, None, None, epoch, None, snapshot_seq, order, *[None] * 6))
            sq.replays = []
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), SEQUENCE_OUTPUT)], schema=SEQUENCE_OUTPUT)


#: Stands for null among integers.
NONE = np.iinfo(np.int64).min
STATUSES = (APPLIED, BUFFERED, GAP_DETECTED, SNAPSHOT_STALE, SNAPSHOT_WHILE_LIVE, RESET_STATUS)
BOOK_STATES = ("BUFFERING", "RESYNCING", "LIVE")
OUTCOMES = (NO_SURVIVORS, STRADDLES, STALE)
#: Numbers that the sequencer adds to a message, in the order in which they are kept.
NUMBERS = ("last_applied_id", "session", "epoch", "buffer_size", "expected_prev_id", "align_buffered", "align_discarded", "align_first_survivor", "kept_seq")
LAST_APPLIED, SESSION, EPOCH, BUFFER_SIZE, EXPECTED, KEPT = 0, 1, 2, 3, 4, 8

MESSAGE_FIELDS = ("arrival_seq", "kind", "ts_wall_ns", "prev_id", "final_id")
MESSAGE_OUTPUT = pa.schema(
    [("arrival_seq", pa.int64()), ("kind", pa.string()), ("ts_wall_ns", pa.int64()), ("prev_id", pa.int64()), ("final_id", pa.int64())]
    + [("row_type", pa.string()), ("status", pa.string()), ("book_state", pa.string()), ("align_outcome", pa.string())]
    + [("snapshot_seq", pa.int64()), ("replay_order", pa.int64())]
    + [(name, pa.int64()) for name in NUMBERS]
)


def _named(names: tuple[str, ...], codes: np.ndarray) -> pa.Array:
    return pa.array(names, pa.string()).take(pa.array(codes, mask=codes < 0))


def message_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Verdict and replay rows of an instrument's messages (``MESSAGE_FIELDS``, sorted by arrival_seq).

    Diffs that follow on from each other, or that are only buffered, are handled as one
    slice of the batch; a step in Python is taken for each snapshot, reset and gap.
    """
    sq = Sequencer()
    latest, session = None, NONE
    for batch in batches:
        seq, prev, final = (batch.column(c).fill_null(0).to_numpy(zero_copy_only=False) for c in ("arrival_seq", "prev_id", "final_id"))
        kinds = [KIND_CODES[kind] for kind in batch.column("kind").dictionary_encode().dictionary.to_pylist()]
        kind = np.array(kinds, int)[batch.column("kind").dictionary_encode().indices.to_numpy()]
        latest = _check_order(seq, latest)
        n = len(seq)
        others = np.append(np.flatnonzero(kind != DIFF), n)
        status, state, outcome = np.zeros(n, int), np.zeros(n, int), np.full(n, -1)
        numbers = np.full((len(NUMBERS), n), NONE)
        replays = []

        def note(rows: slice, code: int) -> None:
            """What holds after each of these messages."""
            status[rows], state[rows] = code, BOOK_STATES.index(sq.book_state)
            numbers[SESSION, rows], numbers[BUFFER_SIZE, rows] = session, sq.buffer.diffs
            if sq.live:
                numbers[EPOCH, rows], numbers[LAST_APPLIED, rows] = sq.epoch, sq.checkpoint

        at = 0
        while at < n:
            end = int(others[np.searchsorted(others, at)])
            if at < end and not sq.live:
                held = sq.buffer.diffs
                sq.buffer.extend(seq[at:end], prev[at:end], final[at:end])
                note(slice(at, end), STATUSES.index(BUFFERED))
                numbers[BUFFER_SIZE, at:end] = held + np.arange(1, end - at + 1)
                at = end
                continue
            if at < end:
                breaks = np.flatnonzero(prev[at:end] != np.append(sq.checkpoint, final[at : end - 1]))
                chained = at + int(breaks[0]) if len(breaks) else end
                if at < chained:
                    sq.checkpoint = int(final[chained - 1])
                    note(slice(at, chained), STATUSES.index(APPLIED))
                    numbers[LAST_APPLIED, at:chained] = final[at:chained]
                    at = chained
                    continue
            found, expected, *alignment, aligned = sq.step(int(seq[at]), int(kind[at]), int(prev[at]), int(final[at]))
            if found == RESET_STATUS:
                session = seq[at]
            note(slice(at, at + 1), STATUSES.index(found))
            kept = int(sq.buffer.runs[0, SEQ]) if found == GAP_DETECTED else None
            numbers[EXPECTED:, at] = [NONE if value is None else value for value in (expected, *alignment, kept)]
            outcome[at] = -1 if aligned is None else OUTCOMES.index(aligned)
            replays += [(*replay, session) for replay in sq.replays]
            sq.replays = []
            at += 1
        columns = {name: batch.column(name) for name in MESSAGE_FIELDS}
        columns |= {"row_type": pa.array(["verdict"] * n), "status": _named(STATUSES, status), "book_state": _named(BOOK_STATES, state), "align_outcome": _named(OUTCOMES, outcome)}
        columns |= {name: pa.array(values, mask=values == NONE) for name, values in zip(NUMBERS, numbers)}
        columns |= {name: pa.nulls(n, pa.int64()) for name in ("snapshot_seq", "replay_order")}
        yield pa.RecordBatch.from_arrays([columns[name] for name in MESSAGE_OUTPUT.names], schema=MESSAGE_OUTPUT)
        if replays:
            yield pa.RecordBatch.from_pylist(
                [
                    {"row_type": "replay", "kind": "diff", "arrival_seq": diff, "prev_id": before, "final_id": after, "snapshot_seq": snapshot, "replay_order": order}
                    | {"status": result, "epoch": snapshot if result == APPLIED else None, "session": None if own == NONE else int(own)}
                    for diff, snapshot, order, _, result, before, after, own in replays
                ],
                schema=MESSAGE_OUTPUT,
            )


def _check_order(seq: np.ndarray, last: int | None) -> int | None:
    if len(seq) == 0:
        return last
    if (last is not None and seq[0] <= last) or np.any(seq[1:] <= seq[:-1]):
        raise ValueError("messages of a group must reach the fold in strictly increasing arrival_seq order")
    return int(seq[-1])


# ---------------------------------------------------------------------------------------
# Book fold
# ---------------------------------------------------------------------------------------


class Book:
    """One side-pair order book keyed by scaled integer price.

    Diff writes are absolute: quantity 0 deletes (deleting an absent price does
    nothing), anything else overwrites. A snapshot replaces the book and keeps its
    zero quantities as levels. Within a message the last entry for a price wins.
    """

    __slots__ = ("bids", "asks", "bid_prices", "ask_prices")

    def __init__(self) -> None:
        self.bids: dict[int, int] = {}
        self.asks: dict[int, int] = {}
        self.bid_prices: list[int] = []  # ascending
        self.ask_prices: list[int] = []  # ascending

    def load_snapshot(self, bid_p: list[int], bid_q: list[int], ask_p: list[int], ask_q: list[int]) -> None:
        self.bids = dict(zip(bid_p, bid_q))
        self.asks = dict(zip(ask_p, ask_q))
        self.bid_prices = sorted(self.bids)
        self.ask_prices = sorted(self.asks)

    @staticmethod
    def _apply(side: dict[int, int], prices: list[int], ps: list[int], qs: list[int]) -> None:
        for p, q in zip(ps, qs):
            if q == 0:
                if p in side:
                    del side[p]
                    del prices[bisect_left(prices, p)]
            else:
                if p not in side:
                    insort(prices, p)
                side[p] = q

    def apply_diff(self, bid_p: list[int], bid_q: list[int], ask_p: list[int], ask_q: list[int]) -> None:
        self._apply(self.bids, self.bid_prices, bid_p, bid_q)
        self._apply(self.asks, self.ask_prices, ask_p, ask_q)

    def top(self, n: int) -> tuple[list[int], list[int], list[int], list[int]]:
        """Best ``n`` levels: bids by descending price, asks ascending."""
        bp = self.bid_prices[-n:][::-1] if n > 0 else []
        ap = self.ask_prices[:n]
        return bp, [self.bids[p] for p in bp], ap, [self.asks[p] for p in ap]


def decimal_from_scaled(values: list[int] | np.ndarray) -> pa.Array:
    """decimal128(18, 8) array from integers scaled by 10^8 (exact, no float)."""
    v = np.asarray(values, dtype=np.int64)
    two = np.empty((len(v), 2), dtype=np.int64)
    two[:, 0] = v
    two[:, 1] = np.where(v < 0, -1, 0)
    return pa.Array.from_buffers(pa.decimal128(18, 8), len(v), [None, pa.py_buffer(two.tobytes())])


def levels_array(offsets: list[int], prices: list[int], qtys: list[int]) -> pa.Array:
    """list<struct<price, qty>> from flat scaled columns and list offsets."""
    struct = pa.StructArray.from_arrays(
        [decimal_from_scaled(prices), decimal_from_scaled(qtys)], names=["price", "qty"]
    )
    return pa.ListArray.from_arrays(pa.array(offsets, type=pa.int32()), struct)


def _scaled_sides(batch: pa.RecordBatch, name: str) -> tuple[list[int], list[int], list[int]]:
    """Offsets and flat (p, q) python lists of a list<struct<p long, q long>> column."""
    col = batch.column(name)
    offsets = col.offsets.to_numpy(zero_copy_only=False).tolist()
    values = col.values
    ps = values.field("p").to_numpy(zero_copy_only=False).tolist()
    qs = values.field("q").to_numpy(zero_copy_only=False).tolist()
    return offsets, ps, qs


BOOK_ROW_ARROW_FIELDS = [
    ("arrival_seq", pa.int64()),
    ("ts_exchange_ms", pa.int64()),
    ("ts_local_ns", pa.int64()),
    ("ts_wall_ns", pa.int64()),
    ("last_applied_id", pa.int64()),
]


class _RowSink:
    """Collects emitted top-N rows and turns them into Arrow batches."""

    def __init__(self) -> None:
        self.reset()

    def reset(self) -> None:
        self.header: dict[str, list] = {f: [] for f, _ in BOOK_ROW_ARROW_FIELDS}
        self.b_off, self.b_p, self.b_q = [0], [], []
        self.a_off, self.a_p, self.a_q = [0], [], []

    def __len__(self) -> int:
        return len(self.header["arrival_seq"])

    def add(self, seq, tsx, tsl, tsw, checkpoint, top) -> None:
        bp, bq, ap, aq = top
        h = self.header
        h["arrival_seq"].append(seq)
        h["ts_exchange_ms"].append(tsx)
        h["ts_local_ns"].append(tsl)
        h["ts_wall_ns"].append(tsw)
        h["last_applied_id"].append(checkpoint)
        self.b_p += bp
        self.b_q += bq
        self.b_off.append(len(self.b_p))
        self.a_p += ap
        self.a_q += aq
        self.a_off.append(len(self.a_p))

    def batch(self) -> pa.RecordBatch:
        arrays = [pa.array(self.header[f], type=t) for f, t in BOOK_ROW_ARROW_FIELDS]
        arrays.append(levels_array(self.b_off, self.b_p, self.b_q))
        arrays.append(levels_array(self.a_off, self.a_p, self.a_q))
        names = [f for f, _ in BOOK_ROW_ARROW_FIELDS] + ["bids", "asks"]
        out = pa.RecordBatch.from_arrays(arrays, names=names)
        self.reset()
        return out


def book_batches(batches: Iterable[pa.RecordBatch], depth: int, rows_per_batch: int = 4096, whole_at_end: bool = False) -> Iterator[pa.RecordBatch]:
    """Fold one epoch's writes into top-``depth`` rows; with ``whole_at_end`` the last has every level.

    Input columns: eff_seq (arrival_seq of the message that owns the write, the
    snapshot for replayed diffs), sub (0 for the message itself, replay order for
    replayed diffs), is_snapshot, final_id, three clocks and ``bids_s``/``asks_s``
    as list<struct<p long, q long>> scaled by 10^8; rows sorted by (eff_seq, sub).
    One row is emitted per eff_seq, after its last write.
    """
    book = Book()
    sink = _RowSink()
    cur = None  # (eff_seq, tsx, tsl, tsw)
    checkpoint = None
    last_key = None
    for batch in batches:
        n = batch.num_rows
        if n == 0:
            continue
        eff = batch.column("eff_seq").to_numpy(zero_copy_only=False).tolist()
        sub = batch.column("sub").to_numpy(zero_copy_only=False).tolist()
        snap = batch.column("is_snapshot").to_pylist()
        final = batch.column("final_id").to_pylist()
        tsx = batch.column("ts_exchange_ms").to_pylist()
        tsl = batch.column("ts_local_ns").to_pylist()
        tsw = batch.column("ts_wall_ns").to_pylist()
        b_off, b_p, b_q = _scaled_sides(batch, "bids_s")
        a_off, a_p, a_q = _scaled_sides(batch, "asks_s")
        seed = batch.column("is_seed").to_pylist() if "is_seed" in batch.schema.names else [False] * n
        for i in range(n):
            key = (eff[i], sub[i])
            if last_key is not None and key <= last_key:
                raise ValueError("writes of an epoch must reach the fold sorted by (eff_seq, sub)")
            last_key = key
            if seed[i]:
                # The book as it stood when this slice of the epoch starts; no row of its own.
                bs, be = b_off[i], b_off[i + 1]
                as_, ae = a_off[i], a_off[i + 1]
                book.load_snapshot(b_p[bs:be], b_q[bs:be], a_p[as_:ae], a_q[as_:ae])
                continue
            if cur is None or eff[i] != cur[0]:
                if cur is not None:
                    sink.add(cur[0], cur[1], cur[2], cur[3], checkpoint, book.top(depth))
                    if len(sink) >= rows_per_batch:
                        yield sink.batch()
                cur = (eff[i], tsx[i], tsl[i], tsw[i])
            bs, be = b_off[i], b_off[i + 1]
            as_, ae = a_off[i], a_off[i + 1]
            if snap[i]:
                book.load_snapshot(b_p[bs:be], b_q[bs:be], a_p[as_:ae], a_q[as_:ae])
            else:
                book.apply_diff(b_p[bs:be], b_q[bs:be], a_p[as_:ae], a_q[as_:ae])
            checkpoint = final[i]
    if cur is not None:
        levels = max(depth, len(book.bids), len(book.asks)) if whole_at_end else depth
        sink.add(cur[0], cur[1], cur[2], cur[3], checkpoint, book.top(levels))
    if len(sink):
        yield sink.batch()


#: ``sub`` value that sorts a book request after every write of its message.
REQUEST_SUB = 1 << 62


def book_at_requests_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Fold one epoch's writes and emit the full-depth book at request rows.

    Input as for :func:`book_batches`, plus ``at_wall_ns``: null for writes, set
    on request rows (``sub`` = :data:`REQUEST_SUB`, ``eff_seq`` = the message the
    request sees). Output: at_wall_ns, side, price, qty for every level.
    """
    book = Book()
    out_at: list[int] = []
    out_side: list[str] = []
    out_p: list[int] = []
    out_q: list[int] = []

    def flush() -> pa.RecordBatch:
        rb = pa.RecordBatch.from_arrays(
            [pa.array(out_at, pa.int64()), pa.array(out_side, pa.string()), decimal_from_scaled(out_p), decimal_from_scaled(out_q)],
            names=["at_wall_ns", "side", "price", "qty"],
        )
        out_at.clear(), out_side.clear(), out_p.clear(), out_q.clear()
        return rb

    last_key = None
    for batch in batches:
        n = batch.num_rows
        if n == 0:
            continue
        eff = batch.column("eff_seq").to_numpy(zero_copy_only=False).tolist()
        sub = batch.column("sub").to_numpy(zero_copy_only=False).tolist()
        snap = batch.column("is_snapshot").to_pylist()
        at = batch.column("at_wall_ns").to_pylist()
        b_off, b_p, b_q = _scaled_sides(batch, "bids_s")
        a_off, a_p, a_q = _scaled_sides(batch, "asks_s")
        for i in range(n):
            key = (eff[i], sub[i])
            if last_key is not None and key < last_key:
                raise ValueError("writes of an epoch must reach the fold sorted by (eff_seq, sub)")
            last_key = key
            if at[i] is not None:
                for p in book.bid_prices:
                    out_at.append(at[i]), out_side.append("bid"), out_p.append(p), out_q.append(book.bids[p])
                for p in book.ask_prices:
                    out_at.append(at[i]), out_side.append("ask"), out_p.append(p), out_q.append(book.asks[p])
                if len(out_at) >= 65536:
                    yield flush()
                continue
            bs, be = b_off[i], b_off[i + 1]
            as_, ae = a_off[i], a_off[i + 1]
            if snap[i]:
                book.load_snapshot(b_p[bs:be], b_q[bs:be], a_p[as_:ae], a_q[as_:ae])
            else:
                book.apply_diff(b_p[bs:be], b_q[bs:be], a_p[as_:ae], a_q[as_:ae])
    if out_at:
        yield flush()
