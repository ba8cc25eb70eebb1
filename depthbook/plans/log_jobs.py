"""Daily job: shipped log lines to incident, heartbeat and crash tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from depthbook.operators import feedlog
from depthbook.operators.health import utc_day
from depthbook.plans import common
from depthbook.sources import logs as logs_io
from depthbook.sources import tables

INCIDENT_COLUMNS = ["line_id", "host", "ts", "exchange", "symbol", "incident", "level", "message"]


def merge_by_line(spark: SparkSession, rows: DataFrame, table_path: str, key: list[str]) -> None:
    """Merge ``rows`` into a day-partitioned table so that each ``key`` appears once.

    Only the days present in ``rows`` are rewritten (their old rows plus the new
    ones, old rows winning); other days are untouched. A line shipped late lands in
    its own day. The merged days are checkpointed before they replace the old
    files, so the overwrite never reads what it is replacing.
    """
    rows = rows.withColumn("day", utc_day("ts"))
    existing, merged = tables.existing_table(spark, table_path), rows
    if existing is not None:
        days = rows.select("day").distinct()
        old = existing.join(days, "day", "left_semi").select(*rows.columns)
        fresh = rows.join(old.select(*key), key, "left_anti")
        merged = old.unionByName(fresh)
    merged = merged.dropDuplicates(key).checkpoint(eager=True)
    (
        merged.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("compression", "zstd")
        .partitionBy("day")
        .parquet(table_path)
    )


def feed_log_tables(spark: SparkSession, tables_dir: str, out_dir: str) -> dict[str, str]:
    """Parse the shipped log lines and merge them into the log tables under ``out_dir``.

    Tables: incidents, feed_heartbeats, recorder_heartbeats (one row per feed entry),
    crashes and rejects. Re-shipped copies and reruns over overlapping input add no
    second row. Returns the table paths.
    """
    lines = tables.read_log_lines(spark, tables_dir)
    parsed = logs_io.parse_log_lines(lines)
    log = parsed.filter(F.col("reject_reason").isNull()).select(*logs_io.LOG_COLUMNS)
    paths = {name: os.path.join(out_dir, name) for name in ("incidents", "feed_heartbeats", "recorder_heartbeats", "crashes", "rejects")}
    merge_by_line(spark, log.filter(F.col("kind") == "incident").select(*INCIDENT_COLUMNS), paths["incidents"], ["line_id"])
    merge_by_line(
        spark,
        log.filter(F.col("kind") == "feed_heartbeat").select(
            "line_id", "host", "ts", "exchange", "symbol", "messages_received", "connection_state", "book_state"
        ),
        paths["feed_heartbeats"],
        ["line_id"],
    )
    merge_by_line(spark, feedlog.recorder_heartbeats(log), paths["recorder_heartbeats"], ["line_id", "feed"])
    merge_by_line(
        spark, log.filter(F.col("kind") == "crash").select("line_id", "host", "ts", "feed", "message", "exc_info"), paths["crashes"], ["line_id"]
    )
    rejects = parsed.filter(F.col("reject_reason").isNotNull()).select(
        "line_id", "host", F.col("reject_reason").alias("reason"), F.col("shipped_at").alias("ts")
    )
    merge_by_line(spark, rejects, paths["rejects"], ["line_id"])
    return paths


def feed_log_tables_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the log job into a scratch folder and return the incidents table."""
    out = common.scratch_dir(spark, "feed_log_tables")
    paths = feed_log_tables(spark, tables_dir, out)
    return spark.read.parquet(paths["incidents"]).select(*INCIDENT_COLUMNS)
