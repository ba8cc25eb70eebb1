"""Latency quantiles over any range of hours, from small stored sketches.

A KLL sketch per feed and UTC hour takes a few kilobytes however many samples it holds, and
sketches merge. Quantiles of a week, a venue or a single feed then come from the stored
sketches, without reading frames or samples again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from depthbook.operators.metrics import KEY, hour_start_of_ns

#: Size parameter of the sketches: ranks are off by at most 0.6 % in 99 of 100 cases.
SKETCH_SIZE = 800


def hourly_sketches(samples: DataFrame, size: int = SKETCH_SIZE) -> DataFrame:
    """A sketch of ``latency_s`` for every feed and UTC hour with samples; null latencies don't count."""
    hours = samples.filter(F.col("latency_s").isNotNull()).groupBy(*KEY, hour_start_of_ns().alias("hour_start"))
    return hours.agg(F.kll_sketch_agg_double("latency_s", size).alias("sketch"))


def store_sketches(sketches: DataFrame, path: str) -> None:
    """Write hourly sketches, partitioned by hour; hours stored before are replaced, others stay."""
    hour = F.floor(F.unix_micros("hour_start") / 3_600_000_000).cast("bigint").alias("hours_since_epoch")
    writer = sketches.select("*", hour).repartition("hours_since_epoch").write.mode("overwrite")
    writer.option("partitionOverwriteMode", "dynamic").partitionBy("hours_since_epoch").parquet(path)


def stored_sketches(spark: SparkSession, path: str, start: dt.datetime | None = None, end: dt.datetime | None = None) -> DataFrame:
    """Stored sketches of the hours from ``start`` up to, not including, ``end``; only their partitions are read.

    Both are times with a time zone, and are taken down to the full hour.
    """
    found = spark.read.parquet(path)
    if start is not None:
        found = found.filter(F.col("hours_since_epoch") >= int(start.timestamp() // 3600))
    if end is not None:
        found = found.filter(F.col("hours_since_epoch") < int(end.timestamp() // 3600))
    return found.drop("hours_since_epoch")


def merged_quantiles(sketches: DataFrame) -> DataFrame:
    """Samples, p50, p95, p99 and p99.9 over all hours given: for each feed, for each venue
    (symbol null) and for all together (exchange null too)."""
    merged = sketches.rollup(*KEY).agg(F.kll_merge_agg_double("sketch").alias("sketch"), F.count("*").alias("hours")).filter("hours > 0")
    quantiles = [F.kll_sketch_get_quantile_double("sketch", F.lit(q)).alias(name) for name, q in (("p50_s", 0.5), ("p95_s", 0.95), ("p99_s", 0.99), ("p999_s", 0.999))]
    return merged.select(*KEY, F.kll_sketch_get_n_double("sketch").alias("count"), *quantiles)
