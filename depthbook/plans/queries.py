"""Reports and jobs over a folder of recorded tables, one function each.

Every function takes ``(spark, tables_dir)`` and returns a DataFrame. Functions
whose job is to leave a table behind (messages, verdicts, rejects, books, the
lake) write it under the session's shared scratch folder first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from depthbook.operators import book as B
from depthbook.operators import bars, checks, normalize, sequence
from depthbook.plans import common
from depthbook.schemas import DEFAULT_DEPTH
from depthbook.sources import frames as frames_io
from depthbook.sources import tables

# -- scans ------------------------------------------------------------------------------


def read_frames(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored frame (copies included) with its microsecond receive timestamp."""
    return frames_io.with_receive_timestamp(frames_io.read_frames_table(spark, tables_dir))


def dedupe_captures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per capture_id; the removed-copy counts per instrument are written beside."""
    frames = frames_io.read_frames_table(spark, tables_dir)
    common.written(spark, frames_io.removed_copy_counts(frames), "removed_copies")
    return frames_io.dedupe_captures(frames)


# -- normalizing the feeds ---------------------------------------------------------------


def route_frames(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kind of every distinct frame."""
    return normalize.route_frames(common.distinct_frames(spark, tables_dir))


def normalize_binance_diffs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return normalize.normalize_binance_diffs(common.distinct_frames(spark, tables_dir))


def normalize_binance_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    return normalize.normalize_binance_snapshots(common.distinct_frames(spark, tables_dir))


def normalize_okx_diffs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return normalize.normalize_okx_diffs(common.distinct_frames(spark, tables_dir))


def normalize_okx_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    return normalize.normalize_okx_snapshots(common.distinct_frames(spark, tables_dir))


def quarantine_frames(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected frames with reason and first 200 characters, written as the rejects table."""
    return common.written(spark, normalize.quarantine_frames(common.distinct_frames(spark, tables_dir)), "rejects")


def normalize_feeds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The merged message table of both venues, written as the messages table."""
    return common.written(spark, common.messages(spark, tables_dir), "messages")


# -- sequencing --------------------------------------------------------------------------


def split_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sequence.split_sessions(common.messages_table(spark, tables_dir)).select(
        "exchange", "symbol", "arrival_seq", "kind", "session"
    )


def detect_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sequence.detect_gaps(common.messages_table(spark, tables_dir))


def sequence_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdict of every message, written as the verdicts table."""
    return common.written(spark, sequence.sequence_messages(common.messages_table(spark, tables_dir)), "verdicts")


def align_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sequence.align_snapshots(common.sequencer_run(spark, tables_dir))


def replay_buffer(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sequence.replay_buffer(common.sequencer_run(spark, tables_dir))


def recovery_episodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sequence.recovery_episodes(common.verdicts(spark, tables_dir))


def epoch_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sequence.epoch_spans(common.verdicts(spark, tables_dir))


def session_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sequence.session_summary(common.verdicts(spark, tables_dir))


# -- books -------------------------------------------------------------------------------


def level_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return B.level_changes(*common.sequenced(spark, tables_dir))


def merge_levels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All level writes merged into a persisted book table (last write per price wins)."""
    changes = B.level_changes(*common.sequenced(spark, tables_dir))
    table = B.merge_book_table(spark, changes, common.scratch_dir(spark, "book_table"))
    return table.select("exchange", "symbol", "epoch", "side", "price", "qty")


def full_book(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full-depth book of every instrument LIVE at the end of the input."""
    msgs, run = common.sequenced(spark, tables_dir)
    verdicts = sequence.verdicts_of(run)
    open_epochs = B.final_live_epochs(verdicts)
    # Only the open epochs' writes are exploded and merged.
    scoped_run = run.join(open_epochs, ["exchange", "symbol", "epoch"], "left_semi")
    merged = B.merge_levels(B.level_changes(msgs, scoped_run))
    return B.full_book(merged, verdicts)


def top_levels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Best 20 levels per side of each epoch's final book (the epoch fold's last row;
    the same as ranking the merged level table, without exploding every write)."""
    return B.epoch_final_top(common.books(spark, tables_dir, DEFAULT_DEPTH), DEFAULT_DEPTH)


def book_as_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full-depth book at every whole UTC minute of each instrument's span."""
    msgs, run = common.sequenced(spark, tables_dir)
    return B.book_as_of(msgs, run, B.minute_requests(sequence.verdicts_of(run)))


def book_depth_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Levels and quantity near the best price of every instrument's book, minute by minute."""
    return B.depth_profile(book_as_of(spark, tables_dir))


def quote_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mid price, spread and quoted time of every instrument, minute by minute."""
    msgs, run = common.sequenced(spark, tables_dir)
    return bars.quote_bars(bars.quotes(B.reconstruct_books(msgs, run, 1), sequence.verdicts_of(run)))


def reconstruct_books(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top-20 book rows after every applied diff or snapshot, written as the books table."""
    return common.written(spark, common.books(spark, tables_dir), "books")


def flatten_book(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flat top-20 rows shown slot by slot (40 rows per book row)."""
    flat = B.flatten_book(common.books(spark, tables_dir))
    header = ["exchange", "symbol", "arrival_seq", "ts_exchange_ms", "ts_local_ns", "ts_wall_ns", "last_applied_id"]
    return B.flat_slots(flat, header)


def partition_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return B.partition_keys(common.books(spark, tables_dir))


def crossed_books(spark: SparkSession, tables_dir: str) -> DataFrame:
    return checks.crossed_books(B.flatten_book(common.books(spark, tables_dir)))


def reconcile_books(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Differences between rebuilt books and live snapshots; per-snapshot results are written beside."""
    msgs, run = common.sequenced(spark, tables_dir)
    diffs, results = checks.reconcile(msgs, run, DEFAULT_DEPTH)
    common.written(spark, results, "reconcile_results")
    return diffs


def reconcile_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live snapshots that matched the rebuilt book, differed or went unchecked, for regular and drill captures."""

    def hourly(source: str) -> DataFrame:
        msgs, run = common.sequenced(spark, tables_dir, source)
        results = checks.reconcile(msgs, run, DEFAULT_DEPTH)[1]
        return checks.hourly_results(results, sequence.verdicts_of(run)).select(F.lit(source).alias("source"), "*")

    return hourly("frames").union(hourly("drill_frames"))


def reconcile_full_depth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole rebuilt books against live snapshots, for regular and drill captures."""
    venues = tables.read_venues(spark, tables_dir)

    def compared(source: str) -> DataFrame:
        return checks.reconcile_full_depth(*common.sequenced(spark, tables_dir, source), venues).select(F.lit(source).alias("source"), "*")

    return compared("frames").union(compared("drill_frames"))


# -- the lake ----------------------------------------------------------------------------
