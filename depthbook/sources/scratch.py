"""Intermediate tables in the session's shared checkpoint folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def scratch_dir(spark: SparkSession, purpose: str) -> str:
    """A new folder for intermediate output, under the session's shared checkpoint folder.

    On a cluster ``spark.checkpoint.dir`` must name shared storage; a local master
    without one gets a fresh temporary folder (and the session is pointed at it).
    """
    base = spark.sparkContext.getCheckpointDir()
    if not base:
        base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a shared folder before running this job")
        base = tempfile.mkdtemp(prefix="depthbook-")
        spark.sparkContext.setCheckpointDir(base)
        base = spark.sparkContext.getCheckpointDir() or base
    path = os.path.join(base.replace("file:", "", 1) if base.startswith("file:") else base, f"{purpose}-{uuid.uuid4().hex[:12]}")
    return path


def written(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a zstd Parquet table in a new scratch folder and read it back.

    Used for the tables a job must leave behind (messages, verdicts, rejects, ...);
    the write also cuts the lineage of everything downstream.
    """
    path = scratch_dir(spark, name)
    df.write.mode("overwrite").option("compression", "zstd").parquet(path)
    return spark.read.parquet(path)
