"""Captures as recorders write them: text files with a JSON object per line, one for each frame."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from depthbook import schemas
from depthbook.functions import parsing as P
from depthbook.functions.clocks import utc_date_key

LONGEST_KEPT = 1000


def read_capture_lines(spark: SparkSession, path: str) -> DataFrame:
    """``line`` and ``file`` of every line in a file or folder."""
    return spark.read.text(path).select(F.col("value").alias("line"), F.col("_metadata.file_path").alias("file"))


def read_capture_lines_stream(spark: SparkSession, folder: str, max_files_per_trigger: int = 64) -> DataFrame:
    """The same as a stream, as files land in the folder."""
    lines = spark.readStream.option("maxFilesPerTrigger", max_files_per_trigger).text(folder)
    return lines.select(F.col("value").alias("line"), F.col("_metadata.file_path").alias("file"))


def _time(text: Column) -> Column:
    """ISO 8601 text as a time; UTC if it names no zone."""
    zoned = F.when(text.rlike(r"(Z|[+-]\d\d:?\d\d)\z"), text).otherwise(F.concat(text, F.lit("Z")))
    return zoned.try_cast("timestamp")


def parse_capture_lines(lines: DataFrame) -> DataFrame:
    """The columns of a frames table, ``date`` (UTC, of receipt), ``line``, ``file`` and ``damage``.

    ``damage`` says why a line gives no frame, and is null for intact ones. Numbers must be
    whole JSON numbers, everything else text. Only ``payload`` may be absent. Lines without
    any character but white space are left out.
    """
    parsed = lines.filter(F.col("line").rlike(r"\S")).select("line", "file", F.inline(F.array(F.struct(P.parse_json(F.col("line")).alias("v")))))
    v = F.col("v")

    def value(field: T.StructField) -> Column:
        found = P.at(v, f"$.{field.name}")
        if isinstance(field.dataType, T.LongType):
            return F.when(P.json_type(found) == "BIGINT", F.try_variant_get(v, f"$.{field.name}", "bigint"))
        text = P.as_string(found)
        return _time(text) if isinstance(field.dataType, T.TimestampType) else text

    rows = parsed.select("*", *(value(field).alias(field.name) for field in schemas.FRAMES))
    damage = F.when(v.isNull(), "not json").when(~P.is_object(v), "not a json object")
    for field in schemas.FRAMES:
        if field.name != "payload":
            damage = damage.when(F.col(field.name).isNull(), f"no usable {field.name}")
    other = F.coalesce(~P.json_type(P.at(v, "$.payload")).isin("STRING", "VOID"), F.lit(False))
    return rows.select(*schemas.FRAMES.names, utc_date_key().alias("date"), "line", "file", damage.when(other, "payload is not text").alias("damage"))
