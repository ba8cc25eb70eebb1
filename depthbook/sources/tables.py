"""Read the recorded tables with their fixed schemas (never inferred)."""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from depthbook import schemas


def table_path(tables_dir: str, name: str) -> str:
    """Location of one table inside a folder of Parquet tables."""
    return os.path.join(tables_dir, f"{name}.parquet")


def _read(spark: SparkSession, tables_dir: str, name: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(table_path(tables_dir, name))


def read_parquet_stream(spark: SparkSession, path: str, schema: T.StructType, max_files_per_trigger: int | None = None) -> DataFrame:
    """A table as a stream: one Parquet file, or a folder in which files land."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    # A stream takes a single file only as a pattern; this one matches just the path itself.
    return reader.parquet(f"{path[:-1]}[{path[-1]}]")


def read_apply_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When the live recorder finished applying each parsed frame.

    Copies of a row (equal key) are dropped, so each handled frame has at most one time.
    """
    return _read(spark, tables_dir, "apply_times", schemas.APPLY_TIMES).dropDuplicates(
        ["exchange", "symbol", "arrival_seq"]
    )


def read_apply_times_stream(spark: SparkSession, tables_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The same as a stream, copies included."""
    return read_parquet_stream(spark, table_path(tables_dir, "apply_times"), schemas.APPLY_TIMES, max_files_per_trigger)


def read_log_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shipped recorder log lines, one row per line as shipped (copies included)."""
    return _read(spark, tables_dir, "log_lines", schemas.LOG_LINES)


def read_log_lines_stream(spark: SparkSession, tables_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The same as a stream."""
    return read_parquet_stream(spark, table_path(tables_dir, "log_lines"), schemas.LOG_LINES, max_files_per_trigger)


def read_metric_samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scraped metric samples, one per series and scrape (a sample stored twice counts once)."""
    return _read(spark, tables_dir, "metric_samples", schemas.METRIC_SAMPLES).distinct()


def read_instruments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The feed registry."""
    return _read(spark, tables_dir, "instruments", schemas.INSTRUMENTS)


def read_venues(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fixed per-venue settings (one row per exchange)."""
    return _read(spark, tables_dir, "venues", schemas.VENUES)


def existing_table(spark: SparkSession, path: str, schema: str | T.StructType | None = None) -> DataFrame | None:
    """The table at ``path``, or None if nothing has been written there yet."""
    try:
        return (spark.read if schema is None else spark.read.schema(schema)).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
