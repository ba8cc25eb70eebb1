"""Feed-health, log and metric reports over a folder of recorded tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from depthbook.operators import feedlog, health, latency_sketches, metrics, sequence
from depthbook.plans import common
from depthbook.sources import logs as logs_io
from depthbook.sources import tables
from depthbook.sources.frames import read_frames_table


def _log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return logs_io.read_feed_log(tables.read_log_lines(spark, tables_dir), extra=True)


def _latency(spark: SparkSession, tables_dir: str) -> DataFrame:
    verdicts, msgs = _verdicts_and_messages(spark, tables_dir)
    return metrics.latency_samples(verdicts, msgs, tables.read_apply_times(spark, tables_dir))


def _verdicts_and_messages(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    msgs, run = common.sequenced(spark, tables_dir)
    return sequence.verdicts_of(run), msgs


# -- logs -----------------------------------------------------------------------------------


def read_feed_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed log table; rejected lines are written beside with their reason."""
    lines = tables.read_log_lines(spark, tables_dir)
    common.written(spark, logs_io.log_rejects(lines), "log_rejects")
    return logs_io.read_feed_log(lines)


def incident_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feedlog.incident_counts(_log(spark, tables_dir))


def outage_episodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feedlog.outage_episodes(_log(spark, tables_dir))


def crash_loops(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feedlog.crash_loops(_log(spark, tables_dir))


def recorder_heartbeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feedlog.recorder_heartbeats(_log(spark, tables_dir))


def rate_limit_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feedlog.rate_limit_usage(_log(spark, tables_dir))


def resync_log_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feedlog.resync_log_summary(_log(spark, tables_dir))


def incident_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feedlog.incident_rates(_log(spark, tables_dir))


def sink_stalls(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feedlog.sink_stalls(_log(spark, tables_dir))


# -- frames ---------------------------------------------------------------------------------


def feed_silences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silences longer than the watchdogs allow; copies of a frame make no difference to them."""
    return health.feed_silences(read_frames_table(spark, tables_dir), tables.read_venues(spark, tables_dir))


def reconnect_streaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return health.reconnect_streaks(common.distinct_frames(spark, tables_dir))


def feed_uptime(spark: SparkSession, tables_dir: str) -> DataFrame:
    return health.feed_uptime(common.distinct_frames(spark, tables_dir))


def registry_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return health.registry_coverage(common.distinct_frames(spark, tables_dir), tables.read_instruments(spark, tables_dir))


def message_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.message_rate(common.distinct_frames(spark, tables_dir))


def feed_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    verdicts, _ = _verdicts_and_messages(spark, tables_dir)
    return metrics.feed_status(common.distinct_frames(spark, tables_dir), verdicts)


def feed_heartbeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    verdicts, _ = _verdicts_and_messages(spark, tables_dir)
    return metrics.feed_heartbeats(common.distinct_frames(spark, tables_dir), verdicts)


def feed_counters(spark: SparkSession, tables_dir: str) -> DataFrame:
    verdicts, _ = _verdicts_and_messages(spark, tables_dir)
    return health.feed_counters(
        common.distinct_frames(spark, tables_dir), verdicts, _log(spark, tables_dir), tables.read_instruments(spark, tables_dir)
    )


# -- latency and lag ------------------------------------------------------------------------


def latency_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.latency_histogram(_latency(spark, tables_dir))


def histogram_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.histogram_quantiles(_latency(spark, tables_dir))


def rolling_latency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.rolling_latency(_latency(spark, tables_dir))


def latency_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.latency_report(_latency(spark, tables_dir))


def latency_quantiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.latency_quantiles_approx(_latency(spark, tables_dir))


def latency_from_sketches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store hourly latency sketches, then take the quantiles of feeds and venues from them."""
    path = common.scratch_dir(spark, "latency_sketches")
    latency_sketches.store_sketches(latency_sketches.hourly_sketches(_latency(spark, tables_dir)), path)
    return latency_sketches.merged_quantiles(latency_sketches.stored_sketches(spark, path))


def feed_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    verdicts, msgs = _verdicts_and_messages(spark, tables_dir)
    return metrics.feed_lag(verdicts, msgs)


def feed_lag_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    verdicts, msgs = _verdicts_and_messages(spark, tables_dir)
    return metrics.feed_lag_timeline(verdicts, msgs)


# -- scraped metrics ------------------------------------------------------------------------


def counter_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.counter_rates(tables.read_metric_samples(spark, tables_dir))


def sink_health(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.sink_health(tables.read_metric_samples(spark, tables_dir))


def state_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.state_timeline(tables.read_metric_samples(spark, tables_dir))


def health_breaches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return health.health_breaches(tables.read_metric_samples(spark, tables_dir), _latency(spark, tables_dir))


def feed_health_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per feed and UTC day health figures, upserted into a daily table."""
    verdicts, msgs = _verdicts_and_messages(spark, tables_dir)
    latency = metrics.latency_samples(verdicts, msgs, tables.read_apply_times(spark, tables_dir))
    daily = health.feed_health_daily(
        common.distinct_frames(spark, tables_dir), verdicts, latency, _log(spark, tables_dir), tables.read_venues(spark, tables_dir)
    )
    return health.upsert_daily(spark, daily, common.scratch_dir(spark, "feed_health_daily"))
