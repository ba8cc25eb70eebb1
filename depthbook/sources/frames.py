"""Captured websocket frames and REST bodies, read with a fixed schema.

A recorder may ship the same capture twice; such copies share ``capture_id`` and
every column. A venue that sends a diff twice produces two captures with their own
``arrival_seq``; those are real input and are never removed here.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from depthbook import schemas
from depthbook.functions.clocks import ns_to_timestamp
from depthbook.sources.tables import read_parquet_stream, table_path


def with_receive_timestamp(frames: DataFrame) -> DataFrame:
    """Add ``ts_wall``: the wall receive time at microsecond precision (UTC instant).

    ``ts_local_ns`` is a monotonic clock and is never turned into a time.
    """
    return frames.withColumn("ts_wall", ns_to_timestamp("ts_wall_ns"))


def read_frames(spark: SparkSession, path: str) -> DataFrame:
    """Batch scan of a frames table (file or folder of Parquet), schema fixed."""
    return spark.read.schema(schemas.FRAMES).parquet(path)


def read_frames_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming scan of a frames table: one Parquet file, or a folder in which files land.

    ``max_files_per_trigger`` limits intake per micro-batch so load is spread over
    triggers instead of being dropped.
    """
    return read_parquet_stream(spark, path, schemas.FRAMES, max_files_per_trigger)


def read_frames_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ``frames`` table of a folder of Parquet tables."""
    return read_frames(spark, table_path(tables_dir, "frames"))


def dedupe_captures(frames: DataFrame) -> DataFrame:
    """One row per ``capture_id``; copies are identical in every column, so any one stands.

    Frames are hash-partitioned by (exchange, symbol, arrival_seq): copies share
    that key, so the duplicate check stays inside each partition, the work after it
    (parsing) runs spread over all partitions, and a later join of the messages on
    the same key reuses the partitioning. The check compares only the four key
    columns, never the payload.
    """
    n = int(frames.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keys = ["exchange", "symbol", "arrival_seq", "capture_id"]
    return frames.repartition(n, "exchange", "symbol", "arrival_seq").dropDuplicates(keys)


def removed_copy_counts(frames: DataFrame) -> DataFrame:
    """Per instrument: stored rows minus distinct captures (re-shipped copies removed)."""
    return frames.groupBy("exchange", "symbol").agg(
        (F.count(F.lit(1)) - F.count_distinct("capture_id")).alias("removed_copies")
    )


#: Reference SQL (DuckDB, tables as views): every stored frame with its receive timestamp.
FRAMES_WITH_WALL_TIME_SQL = """
SELECT capture_id, exchange, symbol, arrival_seq, channel, ts_local_ns, ts_wall_ns, ingested_at, payload,
       make_timestamp(ts_wall_ns // 1000) AS ts_wall
FROM frames
"""

#: Reference SQL: one row per capture_id (copies are identical rows).
DISTINCT_FRAMES_SQL = """
SELECT DISTINCT capture_id, exchange, symbol, arrival_seq, channel, ts_local_ns, ts_wall_ns, ingested_at, payload
FROM frames
"""
