"""Import recorders' JSON-lines files into the frames table, in batches or as files land."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from depthbook import schemas
from depthbook.sources import captures
from depthbook.sources.scratch import written
from depthbook.sources.tables import existing_table, table_path

DAMAGED = "file string, line_hash bigint, damage string, line string"


def _append_new(rows: DataFrame, path: str, stored: DataFrame | None, keys: list[str], partition: list[str]) -> None:
    """Append a row for each key that neither the table nor an earlier row has."""
    rows = rows.dropDuplicates(keys)
    if stored is not None:
        rows = rows.join(stored.select(*keys), keys, "left_anti")
    if partition:
        # Last, so that the writer may split a busy day; copies are found by their whole key.
        rows = rows.hint("rebalance", *partition)
    rows.write.mode("append").option("compression", "zstd").partitionBy(*partition).parquet(path)


def import_lines(lines: DataFrame, out_dir: str) -> None:
    """Add the frames of capture lines to the ``frames`` table in ``out_dir``, and damaged lines to ``damaged_lines``.

    The frames table lies in a folder per UTC date of receipt. Copies of a frame agree in
    all columns, so only the dates that the lines have are searched for frames already
    there. Importing the same lines again, also after a stop midway, adds nothing.
    """
    spark = lines.sparkSession
    parsed = written(spark, captures.parse_capture_lines(lines), "capture_lines")
    frames = parsed.filter("damage is null")
    path = table_path(out_dir, "frames")
    stored = existing_table(spark, path, ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schemas.FRAMES) + ", date string")
    _append_new(frames.select(*schemas.FRAMES.names, "date"), path, stored, ["date", "capture_id"], ["date"])
    damaged = parsed.filter("damage is not null").select("file", F.xxhash64("line").alias("line_hash"), "damage", F.substring("line", 1, captures.LONGEST_KEPT).alias("line"))
    path = table_path(out_dir, "damaged_lines")
    _append_new(damaged, path, existing_table(spark, path, DAMAGED), ["file", "line_hash"], [])


def import_captures(spark: SparkSession, folder: str, out_dir: str) -> DataFrame:
    """Import all files of a folder; returns the frames table."""
    import_lines(captures.read_capture_lines(spark, folder), out_dir)
    return imported_frames(spark, out_dir)


def start_import(spark: SparkSession, folder: str, out_dir: str, trigger: dict | None = None) -> StreamingQuery:
    """Import files as they land in a folder; may be stopped and started again at any time."""
    writer = captures.read_capture_lines_stream(spark, folder).writeStream.option("checkpointLocation", os.path.join(out_dir, "_import"))
    return writer.foreachBatch(lambda batch, _: import_lines(batch, out_dir)).trigger(**(trigger or {"processingTime": "30 seconds"})).start()


def imported_frames(spark: SparkSession, out_dir: str) -> DataFrame:
    """The frames table that imports have filled, without its partition column."""
    return spark.read.schema(schemas.FRAMES).parquet(table_path(out_dir, "frames")).select(*schemas.FRAMES.names)
