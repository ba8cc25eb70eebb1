"""Sequencing: sessions, gaps, verdicts, snapshot alignment, replays and recoveries.

Every instrument is sequenced on its own, in ``arrival_seq`` order. A connect
(reset) starts an independent session. The verdict fold, an ``applyInArrow`` task per
instrument, handles diffs that follow on from each other as one slice. For very busy
instruments, window functions over slices of their messages join such diffs into runs
first, and the fold sees one row per run, snapshot or reset. Reports derived from the verdicts are window functions and aggregates.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from depthbook.operators import folds
from depthbook.sources.scratch import written

KEY = ["exchange", "symbol"]

#: Snapshot attempts (stale snapshots plus replay gaps) a recovery may spend.
SNAPSHOT_RETRY_LIMIT = 20


#: Span of arrival_seq, or of ids, that one task of a window handles.
SLICE_SPAN = 1 << 20


def running_max(rows: DataFrame, value: Column, by: str, name: str, before: int = 0, span: int = SLICE_SPAN) -> DataFrame:
    """Add ``name``: the largest ``value`` among the instrument's rows whose ``by`` is
    at most the row's own ``by`` less ``before`` (0 or 1).

    An instrument's rows are cut into slices of ``by``, each with the largest value of
    the slices before it, so that a busy instrument spreads over many tasks. ``rows``
    is read twice.
    """
    sliced = rows.withColumns({"_slice": F.expr(f"{by} div {span}"), "_value": value})
    earlier = Window.partitionBy(*KEY).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    carried = sliced.groupBy(*KEY, "_slice").agg(F.max("_value").alias("_top")).select(*KEY, "_slice", F.max("_top").over(earlier).alias("_carried"))
    within = Window.partitionBy(*KEY, "_slice").orderBy(by).rangeBetween(Window.unboundedPreceding, -before)
    largest = F.greatest("_carried", F.max("_value").over(within))
    return sliced.join(carried.hint("merge"), [*KEY, "_slice"]).withColumn(name, largest).drop("_slice", "_value", "_carried")


def split_sessions(messages: DataFrame, span: int = SLICE_SPAN) -> DataFrame:
    """Add ``session``: arrival_seq of the latest reset at or before each message
    of the same instrument (null before the first reset)."""
    reset_seq = F.when(F.col("kind") == "reset", F.col("arrival_seq"))
    return running_max(messages, reset_seq, "arrival_seq", "session", span=span)


def detect_gaps(messages: DataFrame, span: int = SLICE_SPAN) -> DataFrame:
    """Every break in the diff id chain within a session.

    Over diffs only (snapshots skipped), in arrival order, a diff breaks the chain
    when an earlier diff exists in the session and its ``prev_id`` differs from that
    diff's ``final_id``. Drops, resends and reorders all show up here; the verdicts
    of :func:`sequence_messages` report only the breaks that end a valid book.
    """
    narrow = messages.select(*KEY, "arrival_seq", "kind", "prev_id", "final_id")
    diffs = split_sessions(narrow, span).filter(F.col("kind") == "diff")
    earlier = running_max(diffs, F.struct("arrival_seq", "final_id", "session"), "arrival_seq", "earlier", before=1, span=span)
    return (
        earlier.filter(F.col("earlier").isNotNull() & F.col("earlier.session").eqNullSafe(F.col("session")))
        .withColumn("expected_prev_id", F.col("earlier.final_id"))
        .filter(F.col("prev_id") != F.col("expected_prev_id"))
        .select("exchange", "symbol", "arrival_seq", "session", "expected_prev_id", "prev_id", "final_id")
    )


def _kind_code() -> Column:
    return (
        F.when(F.col("kind") == "reset", F.lit(folds.RESET))
        .when(F.col("kind") == "diff", F.lit(folds.DIFF))
        .otherwise(F.lit(folds.SNAPSHOT))
        .cast("tinyint")
    )


def diff_runs(messages: DataFrame, span: int = SLICE_SPAN) -> DataFrame:
    """Id columns of every message with ``run_seq``, the arrival_seq that its run starts
    at, and ``position`` within the run (from 1).

    A run is a series of consecutive diffs, each following on from the one before, that
    no snapshot id of the instrument falls inside: a snapshot is then older or newer
    than all of it. Snapshots and resets stand alone. Runs end at slice boundaries.
    """
    ids = messages.select(*KEY, "arrival_seq", "kind", "prev_id", "final_id", "ts_wall_ns", F.coalesce("final_id", F.lit(0)).alias("point"))
    snapshot_id = F.when(F.col("kind") == "snapshot", F.col("final_id"))
    ids = running_max(ids, snapshot_id, "point", "snapshot_below", before=1, span=span)
    ids = ids.withColumn("slice", F.expr(f"arrival_seq div {span}"))
    w = Window.partitionBy(*KEY, "slice").orderBy("arrival_seq")
    follows = (
        (F.col("kind") == "diff")
        & (F.lag("kind").over(w) == "diff")
        & (F.col("prev_id") == F.lag("final_id").over(w))
        & (F.col("final_id") >= F.col("prev_id"))
        & (F.col("snapshot_below").isNull() | (F.col("snapshot_below") < F.col("prev_id")))
    )
    ids = ids.withColumns({"starts": ~F.coalesce(follows, F.lit(False)), "number": F.row_number().over(w)})
    so_far = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    start = F.max(F.when(F.col("starts"), F.struct("arrival_seq", "number"))).over(so_far)
    return ids.withColumn("start", start).select(
        *KEY, "arrival_seq", "kind", "prev_id", "final_id", "ts_wall_ns",
        F.col("start.arrival_seq").alias("run_seq"),
        (F.col("number") - F.col("start.number") + 1).alias("position"),
    )


RUN_COLUMNS = [
    "exchange", "symbol", "session", "row_type", "arrival_seq", "kind", "ts_wall_ns", "prev_id", "final_id", "book_state", "epoch", "snapshot_seq",
    "status", "last_applied_id", "buffer_size", "replay_order", "expected_prev_id",
    "align_buffered", "align_discarded", "align_first_survivor", "align_outcome", "kept_seq",
]

#: Instruments with more messages are sequenced in runs of diffs, which spreads their work.
MOST_IN_ONE_TASK = 20_000_000


def _fold_instruments(rows: DataFrame, by: str, fold_batches: Callable, output: pa.Schema, *parts: str) -> DataFrame:
    """Fold each instrument's rows, in the order of ``by``, in a task of its own, or each
    of its ``parts`` if such columns are named."""
    groups = [*KEY, *parts]

    def fold(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for out in fold_batches(batches):
            for name, value in zip(KEY, key):
                out = out.append_column(name, pa.array([value.as_py()] * out.num_rows, value.type))
            yield out

    schema = from_arrow_schema(output).add("exchange", "string").add("symbol", "string")
    return rows.repartition(*groups).sortWithinPartitions(*groups, by).groupBy(*groups).applyInArrow(fold, schema)


def run_sequencer(messages: DataFrame, most_in_one_task: int = MOST_IN_ONE_TASK) -> DataFrame:
    """Verdict rows (one per message) and replay rows (one per diff replayed onto a
    straddling snapshot), told apart by ``row_type``.

    A fold sees the ids of an instrument's messages. If any instrument has more than
    ``most_in_one_task``, all go through :func:`sequence_in_runs`, with the same result.
    ``messages`` is read twice: pass a stored table.
    """
    if not messages.groupBy(*KEY).count().filter(F.col("count") > most_in_one_task).isEmpty():
        return sequence_in_runs(messages)
    found = _fold_instruments(messages.select(*KEY, *folds.MESSAGE_FIELDS), "arrival_seq", folds.message_batches, folds.MESSAGE_OUTPUT)
    return found.select(*RUN_COLUMNS)


def _with_earlier_life(outcomes: DataFrame) -> DataFrame:
    """Outcomes of sessions folded alone, with RESYNCING for BUFFERING once an earlier
    session had a valid book."""
    seen = outcomes.filter(F.col("book_state").isin("LIVE", "RESYNCING")).groupBy(*KEY).agg(F.min("run_seq").alias("seen_seq"))
    waits_again = (F.col("book_state") == "BUFFERING") & (F.col("run_seq") > F.col("seen_seq"))
    return outcomes.join(seen, KEY, "left").withColumn("book_state", F.when(waits_again, "RESYNCING").otherwise(F.col("book_state"))).drop("seen_seq")


def sequence_in_runs(messages: DataFrame, span: int = SLICE_SPAN) -> DataFrame:
    """The same as :func:`run_sequencer`, for instruments of any size.

    Only runs of diffs, snapshots and resets go through the fold, a row for each; their
    outcomes are then spread over the messages. A reset empties the book and the buffer,
    so each session is folded by a task of its own. All that outlives a reset is whether
    the book was ever live, which tells RESYNCING from BUFFERING and is filled in after
    the fold. ``messages`` is read twice: pass a stored table.
    """
    ids = written(messages.sparkSession, diff_runs(messages, span), "runs")
    first = F.col("position") == 1
    runs = ids.groupBy(*KEY, "run_seq").agg(
        F.max(F.when(first, _kind_code())).alias("kind_code"),
        F.max(F.when(first, F.col("prev_id"))).alias("prev_id"),
        F.max(F.when(first, F.col("final_id"))).alias("final_id"),
        F.max("final_id").alias("last_id"),
        F.count(F.lit(1)).alias("diffs"),
    )
    runs = written(messages.sparkSession, runs, "run_ids")
    reset_seq = F.when(F.col("kind_code") == folds.RESET, F.col("run_seq"))
    sessions = running_max(runs, reset_seq, "run_seq", "own_session", span=span)
    outcomes = _fold_instruments(sessions, "run_seq", folds.sequence_batches, folds.SEQUENCE_OUTPUT, "own_session")
    outcomes = _with_earlier_life(written(messages.sparkSession, outcomes, "run_outcomes"))
    is_verdict = F.col("row_type") == "verdict"
    spread = ids.join(outcomes.hint("merge"), [*KEY, "run_seq"]).filter(F.col("position") <= F.col("diffs"))
    live = F.col("book_state") == "LIVE"
    later_status = F.when(live, F.lit(folds.APPLIED)).otherwise(F.lit(folds.BUFFERED))
    return spread.withColumns(
        {
            "ts_wall_ns": F.when(is_verdict, F.col("ts_wall_ns")),
            "status": F.when(~is_verdict | first, F.col("status")).otherwise(later_status),
            "last_applied_id": F.when(live & (F.col("kind") == "diff"), F.col("final_id")).otherwise(F.col("checkpoint")),
            "buffer_size": F.when(live, F.lit(0)).otherwise(F.col("buffer_size") - F.col("diffs") + F.col("position")),
            "replay_order": F.col("replay_order") + F.col("position") - 1,
            "expected_prev_id": F.when(first, F.col("expected_prev_id")),
            "kept_seq": F.when(first, F.col("kept_seq")),
        }
    ).select(*RUN_COLUMNS)


def verdicts_of(run: DataFrame) -> DataFrame:
    """The per-message verdict table from :func:`run_sequencer` output."""
    return run.filter(F.col("row_type") == "verdict").select(
        "exchange",
        "symbol",
        "arrival_seq",
        "kind",
        "status",
        "book_state",
        "last_applied_id",
        "session",
        "epoch",
        "buffer_size",
        "expected_prev_id",
        "ts_wall_ns",
    )


def sequence_messages(messages: DataFrame) -> DataFrame:
    """Verdict, book state, checkpoint, session and epoch of every message.

    Rules per instrument in arrival order, starting BUFFERING with an empty buffer:
    a reset clears everything (LIVE or RESYNCING becomes RESYNCING); a diff while
    not LIVE is BUFFERED; a LIVE diff is APPLIED when ``prev_id`` equals the
    checkpoint, else GAP_DETECTED; a snapshot while LIVE is SNAPSHOT_WHILE_LIVE; a
    snapshot while not LIVE is judged against the buffered diffs with a larger
    ``final_id`` (APPLIED, SNAPSHOT_STALE, or GAP_DETECTED when its replay breaks).
    """
    return verdicts_of(run_sequencer(messages)).select(
        "exchange", "symbol", "arrival_seq", "kind", "status", "book_state", "last_applied_id", "session", "epoch", "buffer_size"
    )


def align_snapshots(run: DataFrame) -> DataFrame:
    """For each snapshot that arrived while the book was not LIVE: how many diffs
    were buffered, how many it discarded (``final_id`` <= snapshot id), the first
    survivor and whether that survivor straddles the snapshot id."""
    return run.filter((F.col("row_type") == "verdict") & F.col("align_outcome").isNotNull()).select(
        "exchange",
        "symbol",
        "arrival_seq",
        F.col("final_id").alias("snapshot_id"),
        F.col("align_buffered").alias("buffered"),
        F.col("align_discarded").alias("discarded"),
        F.col("align_first_survivor").alias("first_survivor_seq"),
        F.col("align_outcome").alias("outcome"),
    )


def replay_buffer(run: DataFrame) -> DataFrame:
    """Buffered diffs replayed onto each straddling snapshot, in order, up to the
    first break in the chain (the breaking diff and those after it get no row)."""
    return run.filter(F.col("row_type") == "replay").select(
        "exchange",
        "symbol",
        "snapshot_seq",
        F.col("arrival_seq").alias("diff_seq"),
        "replay_order",
        "prev_id",
        "final_id",
    )


def recovery_episodes(verdicts: DataFrame, retry_limit: int = SNAPSHOT_RETRY_LIMIT, span: int = SLICE_SPAN) -> DataFrame:
    """One row per reset or live gap: cause, outcome, duration and effort.

    An episode starts at a RESET (cause COLD_START when the book was never LIVE
    before, else RESET) or at a diff GAP_DETECTED while LIVE (cause GAP). It ends
    at the next APPLIED snapshot, or unrecovered at the next start or the end.
    """
    is_start = (F.col("status") == "RESET") | ((F.col("kind") == "diff") & (F.col("status") == "GAP_DETECTED"))
    episodes = running_max(verdicts, F.when(is_start, F.col("arrival_seq")), "arrival_seq", "start_seq", span=span)
    first_live = verdicts.filter(F.col("book_state") == "LIVE").groupBy(*KEY).agg(F.min("arrival_seq").alias("live_seq"))
    starts = F.col("arrival_seq") == F.col("start_seq")
    snap = F.col("kind") == "snapshot"
    recovering = snap & (F.col("status") == "APPLIED")
    # Once recovered, an episode has only applied diffs and snapshots that meet a live book.
    agg = episodes.filter(F.col("start_seq").isNotNull()).groupBy(*KEY, "start_seq").agg(
        F.max(F.when(starts, F.col("status"))).alias("start_status"),
        F.max(F.when(starts, F.col("ts_wall_ns"))).alias("start_wall_ns"),
        F.max(F.when(recovering, F.col("arrival_seq"))).alias("recovered_seq"),
        F.max(F.when(recovering, F.col("ts_wall_ns"))).alias("recovered_wall_ns"),
        F.count_if(snap & (F.col("status") != "SNAPSHOT_WHILE_LIVE")).alias("snapshots"),
        F.count_if(F.col("status") == "SNAPSHOT_STALE").alias("stale"),
        F.count_if(snap & (F.col("status") == "GAP_DETECTED")).alias("replay_gaps"),
        F.count_if(F.col("status") == "BUFFERED").alias("diffs_buffered"),
    )
    was_live = F.coalesce(F.col("live_seq") < F.col("start_seq"), F.lit(False))
    cause = F.when(F.col("start_status") == "GAP_DETECTED", "GAP").when(was_live, "RESET").otherwise("COLD_START")
    agg = agg.join(first_live, KEY, "left").withColumn("cause", cause)
    return agg.select(
        "exchange",
        "symbol",
        "start_seq",
        "cause",
        F.col("recovered_seq").isNotNull().alias("recovered"),
        "recovered_seq",
        ((F.col("recovered_wall_ns") - F.col("start_wall_ns")).cast("double") / F.lit(1e9)).alias("duration_s"),
        "snapshots",
        "stale",
        "replay_gaps",
        "diffs_buffered",
        ((F.col("stale") + F.col("replay_gaps")) >= F.lit(retry_limit)).alias("budget_exhausted"),
    )


def gap_causes(run: DataFrame, rejects: DataFrame) -> DataFrame:
    """What broke the chain of a live book, for every diff that did.

    The first that applies: OLD, the diff ends at or before the checkpoint (a repeat or
    a late delivery); OVERLAP, it starts before the checkpoint; REORDERED, the diff that
    was due arrives later in the session; REJECTED, a frame of the instrument failed
    validation since the last applied message; LOST, none of these. ``run`` is the
    sequencer's stored output.
    """
    messages = run.filter(F.col("row_type") == "verdict").withColumn("rejected", F.lit(False))
    frames = messages.unionByName(rejects.select(*KEY, "arrival_seq", F.lit(True).alias("rejected")), allowMissingColumns=True)
    event = F.when(F.col("rejected") | (F.col("status") == folds.APPLIED), F.struct("arrival_seq", "rejected"))
    gaps = running_max(frames, event, "arrival_seq", "latest", before=1).filter((F.col("kind") == "diff") & (F.col("status") == folds.GAP_DETECTED))
    due = (
        messages.filter((F.col("kind") == "diff") & (F.col("final_id") > F.col("prev_id")))
        .groupBy(*KEY, F.coalesce("session", F.lit(-1)).alias("due_session"), F.col("prev_id").alias("expected_prev_id"))
        .agg(F.max("arrival_seq").alias("due_seq"))
    )
    gaps = gaps.withColumn("due_session", F.coalesce("session", F.lit(-1))).join(due, [*KEY, "due_session", "expected_prev_id"], "left")
    expected = F.col("expected_prev_id")
    cause = (
        F.when(F.col("final_id") <= expected, "OLD")
        .when(F.col("prev_id") < expected, "OVERLAP")
        .when(F.col("due_seq") > F.col("arrival_seq"), "REORDERED")
        .when(F.col("latest.rejected"), "REJECTED")
        .otherwise("LOST")
    )
    return gaps.select(*KEY, "arrival_seq", expected.alias("expected_id"), "prev_id", "final_id", cause.alias("cause"))


def epoch_spans(verdicts: DataFrame, span: int = SLICE_SPAN) -> DataFrame:
    """Each span in which an instrument's book was valid: opening snapshot, first
    and last checkpoint, the message that closed it (GAP, RESET, or END)."""
    narrow = verdicts.select(*KEY, "arrival_seq", "status", "epoch")
    closers = (
        running_max(narrow, F.struct("arrival_seq", "epoch"), "arrival_seq", "previous", before=1, span=span)
        .withColumn("prev_epoch", F.col("previous.epoch"))
        .filter(F.col("prev_epoch").isNotNull() & F.col("epoch").isNull())
        .select(
            "exchange",
            "symbol",
            F.col("prev_epoch").alias("epoch"),
            F.when(F.col("status") == "RESET", F.lit("RESET")).otherwise(F.lit("GAP")).alias("closed_by"),
            F.col("arrival_seq").alias("closed_seq"),
        )
    )
    applied = verdicts.filter(F.col("status") == "APPLIED")
    spans = applied.groupBy("exchange", "symbol", "epoch").agg(
        F.min_by("ts_wall_ns", "arrival_seq").alias("opened_wall_ns"),
        F.min_by("last_applied_id", "arrival_seq").alias("first_id"),
        F.max_by("last_applied_id", "arrival_seq").alias("last_id"),
        F.max("arrival_seq").alias("last_applied_seq"),
        F.count(F.lit(1)).alias("book_rows"),
    )
    return spans.join(closers, ["exchange", "symbol", "epoch"], "left").select(
        "exchange",
        "symbol",
        "epoch",
        "opened_wall_ns",
        "first_id",
        "last_id",
        "last_applied_seq",
        F.coalesce("closed_by", F.lit("END")).alias("closed_by"),
        "closed_seq",
        "book_rows",
    )


def session_summary(verdicts: DataFrame) -> DataFrame:
    """Per instrument and session: span, message counts by kind, applied messages,
    gaps and whether the book was LIVE after the session's last message."""
    return verdicts.groupBy("exchange", "symbol", "session").agg(
        F.min("ts_wall_ns").alias("first_wall_ns"),
        F.max("ts_wall_ns").alias("last_wall_ns"),
        F.count(F.lit(1)).alias("messages"),
        F.count_if(F.col("kind") == "diff").alias("diffs"),
        F.count_if(F.col("kind") == "snapshot").alias("snapshots"),
        F.count_if(F.col("status") == "APPLIED").alias("applied"),
        F.count_if(F.col("status") == "GAP_DETECTED").alias("gaps"),
        (F.max_by("book_state", "arrival_seq") == F.lit("LIVE")).alias("live_at_end"),
    )
