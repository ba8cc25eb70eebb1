"""Reading the corpus tables and keeping intermediate ones on shared storage."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from depthbook.sources.files import remove_folder

#: Folders that the job at hand has written, while :func:`result_of` runs one.
_made: ContextVar[list[str] | None] = ContextVar("made", default=None)


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table of a folder of Parquet tables; the path may be on any store that Spark reads."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` under the shared checkpoint folder and read it back.

    Later steps start from the written files, so a lost executor costs no more than
    the tasks that it ran. ``spark.checkpoint.dir`` must name storage that all
    executors share; only a local master falls back to a temporary folder.
    """
    spark = df.sparkSession
    context = spark.sparkContext
    base = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not base:
        if not context.master.startswith("local[") and context.master != "local":
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        base = tempfile.mkdtemp(prefix="corpus-")
        context.setCheckpointDir(base)
    path = f"{base.rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"
    made = _made.get()
    if made is not None:
        made.append(path)
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def result_of(spark: SparkSession, job: Callable[[], DataFrame], name: str) -> DataFrame:
    """Write the result of ``job`` and remove the tables that it wrote on the way.

    Only folders made by this very call go; if the job fails, all of them do.
    """
    made: list[str] = []
    outer = _made.set(made)
    kept = None
    try:
        result = written(job(), name)
        kept = made[-1]
        return result
    finally:
        _made.reset(outer)
        for path in made:
            if path != kept:
                remove_folder(spark, path)
