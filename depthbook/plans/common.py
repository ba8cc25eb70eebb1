"""Shared steps of the jobs: load frames once, sequence once, rebuild books."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from depthbook.operators import normalize, sequence
from depthbook.operators.book import reconstruct_books as _reconstruct
from depthbook.schemas import DEFAULT_DEPTH
from depthbook.sources.frames import dedupe_captures, read_frames, read_frames_table
from depthbook.sources.scratch import scratch_dir as scratch_dir
from depthbook.sources.scratch import written
from depthbook.sources.tables import table_path


def distinct_frames(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frames with re-shipped copies removed (one row per capture_id)."""
    return dedupe_captures(read_frames_table(spark, tables_dir))



def messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The merged message table of both venues (diffs, snapshots, resets), one row per capture.

    Frames are shuffled once on (exchange, symbol, arrival_seq), copies dropped and
    payloads parsed after the shuffle, so parsing is spread over all partitions.
    """
    frames = dedupe_captures(read_frames_table(spark, tables_dir))
    return normalize.distinct_messages(normalize.classify_frames(frames))


def sequencer_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sequencer output (verdict and replay rows) for all instruments."""
    return sequenced(spark, tables_dir)[1]


def verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdict rows with clocks, for the reports built on sequencing."""
    return sequence.verdicts_of(sequencer_run(spark, tables_dir))


def messages_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The message table written once to shared scratch storage and read back.

    Both the sequencer and the book rebuild read the messages; reading a written
    table parses every payload once (instead of once per consumer) and cuts the
    lineage, so a lost executor never forces a re-parse of the raw frames.
    """
    return written(spark, messages(spark, tables_dir), "messages")


def sequenced(spark: SparkSession, tables_dir: str, table: str = "frames") -> tuple[DataFrame, DataFrame]:
    """The messages of a frames table and their sequencer output, each written once and read back.

    Books, reports and reconciliation read both several times over.
    """
    frames = dedupe_captures(read_frames(spark, table_path(tables_dir, table)))
    msgs = written(spark, normalize.distinct_messages(normalize.classify_frames(frames)), "messages")
    return msgs, written(spark, sequence.run_sequencer(msgs), "sequenced")


def books(spark: SparkSession, tables_dir: str, depth: int = DEFAULT_DEPTH) -> DataFrame:
    """Top-N book rows after every applied message."""
    msgs, run = sequenced(spark, tables_dir)
    return _reconstruct(msgs, run, depth)
