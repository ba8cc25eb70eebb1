"""Feed metrics: latency histograms and quantiles, lag, rates, counters and states.

Latency is an input, not something Spark measures: the recorder logs when it
finished applying each frame (``apply_times``), on the same monotonic clock as the
frame's receive time. Quantiles follow the histogram rule a dashboard applies:
find the first bucket whose cumulative count reaches q x total and interpolate
linearly inside it.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Upper bounds of the latency buckets in seconds (50 us to 100 ms, then +Inf).
LATENCY_BOUNDS = [0.00005, 0.0001, 0.0002, 0.0005, 0.001, 0.002, 0.005, 0.01, 0.02, 0.05, 0.1, math.inf]
#: Quantiles reported for latency.
QUANTILES = [0.5, 0.95, 0.99, 0.999]

KEY = ["exchange", "symbol"]


# -- latency samples and histograms -------------------------------------------------------


def latency_samples(verdicts: DataFrame, messages: DataFrame, apply_times: DataFrame) -> DataFrame:
    """Receipt-to-applied latency of live APPLIED diffs that have an apply time.

    Replayed diffs are BUFFERED at arrival, so they are not samples.
    """
    live = verdicts.filter((F.col("kind") == "diff") & (F.col("status") == "APPLIED")).select(*KEY, "arrival_seq")
    clocks = messages.select(*KEY, "arrival_seq", "ts_local_ns", "ts_wall_ns")
    return (
        live.join(clocks, [*KEY, "arrival_seq"])
        .join(apply_times, [*KEY, "arrival_seq"])
        .select(
            *KEY,
            "arrival_seq",
            "ts_wall_ns",
            ((F.col("ts_applied_ns") - F.col("ts_local_ns")).cast("double") / 1e9).alias("latency_s"),
        )
    )


def bucket_counts(samples: DataFrame, keys: list[str]) -> DataFrame:
    """Per group: cumulative counts for every bound, total and sum (one row)."""
    aggs = [F.count_if(F.col("latency_s") <= F.lit(b)).alias(f"c{i}") for i, b in enumerate(LATENCY_BOUNDS[:-1])]
    aggs += [F.count(F.lit(1)).alias("count"), F.sum("latency_s").alias("sum_s")]
    return samples.groupBy(*keys).agg(*aggs)


def merged_counts(counts: DataFrame, keys: list[str]) -> DataFrame:
    """Add up bucket counts of the same group that were taken over parts of its samples."""
    return counts.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in counts.columns if c not in keys])


def histogram_rows(counts: DataFrame, keys: list[str]) -> DataFrame:
    """Unpivot bucket counts to one row per bound ``le`` (the +Inf bucket holds the total)."""
    entries = [
        F.struct(F.lit(b).alias("le"), F.col(f"c{i}").alias("cumulative")) for i, b in enumerate(LATENCY_BOUNDS[:-1])
    ]
    entries.append(F.struct(F.lit(math.inf).alias("le"), F.col("count").alias("cumulative")))
    return counts.select(*keys, "sum_s", "count", F.explode(F.array(*entries)).alias("b")).select(
        *keys, F.col("b.le").alias("le"), F.col("b.cumulative").cast("bigint").alias("cumulative"), "sum_s", "count"
    )


def latency_histogram(samples: DataFrame) -> DataFrame:
    """Cumulative histogram, sum and count of latency per feed."""
    return histogram_rows(bucket_counts(samples, KEY), KEY).select(*KEY, "le", "cumulative", "sum_s", "count")


def quantile_from_buckets(q: float, counts_prefix: str = "c", total: str = "count") -> Column:
    """Histogram quantile of one row of bucket counts (columns c0..c10 and total).

    First bucket whose cumulative count reaches q x total, interpolated from the
    previous bound (0 for the first); a bucket adding nothing gives its own bound,
    the +Inf bucket gives +Inf and no samples give NaN.
    """
    tot = F.col(total)
    target = F.lit(q) * tot
    cums = [F.col(f"{counts_prefix}{i}") for i in range(len(LATENCY_BOUNDS) - 1)] + [tot]
    expr = F.lit(math.inf)
    # Build from the last bucket backwards so the first match wins.
    for i in range(len(LATENCY_BOUNDS) - 2, -1, -1):
        prev_bound = F.lit(0.0) if i == 0 else F.lit(LATENCY_BOUNDS[i - 1])
        prev_cum = F.lit(0) if i == 0 else cums[i - 1]
        bound = F.lit(LATENCY_BOUNDS[i])
        added = cums[i] - prev_cum
        value = F.when(added == 0, bound).otherwise(
            prev_bound + (bound - prev_bound) * (target - prev_cum) / added
        )
        expr = F.when(cums[i] >= target, value).otherwise(expr)
    return F.when(tot == 0, F.lit(math.nan)).otherwise(expr)


def histogram_quantiles(samples: DataFrame) -> DataFrame:
    """p50, p95, p99 and p99.9 per feed by interpolating inside histogram buckets."""
    counts = bucket_counts(samples, KEY)
    entries = [F.struct(F.lit(q).alias("quantile"), quantile_from_buckets(q).alias("value_s")) for q in QUANTILES]
    return counts.select(*KEY, F.explode(F.array(*entries)).alias("e")).select(*KEY, "e.quantile", "e.value_s")


def rolling_latency(samples: DataFrame, window_s: int = 60, step_s: int = 15) -> DataFrame:
    """p50, p95 and p99 per exchange over sliding windows [t - window_s, t) ending at
    every multiple of step_s, merging buckets across symbols."""
    ts = F.timestamp_micros(F.expr("(ts_wall_ns - pmod(ts_wall_ns, 1000)) div 1000"))
    w = samples.withColumn("ts", ts).withColumn("w", F.window("ts", f"{window_s} seconds", f"{step_s} seconds"))
    counts = bucket_counts(w.withColumn("window_end", F.col("w.end")), ["exchange", "window_end"])
    return counts.select(
        "exchange",
        "window_end",
        quantile_from_buckets(0.5).alias("p50_s"),
        quantile_from_buckets(0.95).alias("p95_s"),
        quantile_from_buckets(0.99).alias("p99_s"),
    )


def hour_start_of_ns(name: str = "ts_wall_ns") -> Column:
    """UTC hour start of an epoch-nanosecond column, as a timestamp."""
    return F.timestamp_micros(F.expr(f"((`{name}` - pmod(`{name}`, 3600000000000)) div 1000)"))


def latency_report(samples: DataFrame) -> DataFrame:
    """Hourly per-exchange latency: count, total and p50, p95, p99, p99.9."""
    counts = bucket_counts(samples.withColumn("hour_start", hour_start_of_ns()), ["exchange", "hour_start"])
    return counts.select(
        "exchange",
        "hour_start",
        F.col("count").cast("bigint"),
        "sum_s",
        quantile_from_buckets(0.5).alias("p50_s"),
        quantile_from_buckets(0.95).alias("p95_s"),
        quantile_from_buckets(0.99).alias("p99_s"),
        quantile_from_buckets(0.999).alias("p999_s"),
    )


def latency_quantiles_approx(samples: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p95 and p99 of raw latency per exchange and UTC hour.

    ``percentile_approx`` keeps a mergeable sketch per group (partial aggregation on
    the map side); its rank error is at most 1 / accuracy of the sample count.
    """
    g = samples.withColumn("hour_start", hour_start_of_ns()).groupBy("exchange", "hour_start")
    out = g.agg(
        F.count(F.lit(1)).alias("count"),
        F.percentile_approx("latency_s", [0.5, 0.95, 0.99], accuracy).alias("p"),
    )
    return out.select(
        "exchange", "hour_start", "count", F.col("p")[0].alias("p50_s"), F.col("p")[1].alias("p95_s"), F.col("p")[2].alias("p99_s")
    )


# -- lag -------------------------------------------------------------------------------------


def _lag_candidates(verdicts: DataFrame, messages: DataFrame) -> DataFrame:
    applied = verdicts.filter((F.col("kind") == "diff") & (F.col("status") == "APPLIED")).select(*KEY, "arrival_seq")
    m = messages.filter(F.col("ts_exchange_ms").isNotNull()).select(*KEY, "arrival_seq", "ts_wall_ns", "ts_exchange_ms")
    return applied.join(m, [*KEY, "arrival_seq"]).withColumn(
        "lag_s", (F.col("ts_wall_ns") - F.col("ts_exchange_ms") * F.lit(1_000_000)).cast("double") / 1e9
    )


def feed_lag(verdicts: DataFrame, messages: DataFrame) -> DataFrame:
    """Per feed, receipt time minus venue time of the latest live applied diff with a venue time."""
    c = _lag_candidates(verdicts, messages)
    return c.groupBy(*KEY).agg(F.max_by(F.struct("arrival_seq", "lag_s"), "arrival_seq").alias("l")).select(
        *KEY, "l.arrival_seq", "l.lag_s"
    )


def feed_lag_timeline(verdicts: DataFrame, messages: DataFrame) -> DataFrame:
    """Per feed and UTC minute, the lag of the minute's latest live applied diff."""
    c = _lag_candidates(verdicts, messages).withColumn(
        "minute", F.timestamp_micros(F.expr("((ts_wall_ns - pmod(ts_wall_ns, 60000000000)) div 1000)"))
    )
    return c.groupBy(*KEY, "minute").agg(F.max_by(F.struct("arrival_seq", "lag_s"), "arrival_seq").alias("l")).select(
        *KEY, "minute", "l.arrival_seq", "l.lag_s"
    )


# -- frame counts and rates ------------------------------------------------------------------


def message_rate(frames: DataFrame, window_s: int = 60, step_s: int = 15) -> DataFrame:
    """Websocket frames per second per exchange over sliding windows [t - window_s, t)."""
    ws = frames.filter(F.col("channel") == "ws").withColumn(
        "ts", F.timestamp_micros(F.expr("(ts_wall_ns - pmod(ts_wall_ns, 1000)) div 1000"))
    )
    win = F.window("ts", f"{window_s} seconds", f"{step_s} seconds")
    return ws.groupBy("exchange", win.alias("w")).agg(F.count(F.lit(1)).alias("count")).select(
        "exchange", F.col("w.end").alias("window_end"), "count", (F.col("count") / float(window_s)).alias("rate")
    )


def feed_status(frames: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Latest connection state, connect count, book state and checkpoint per feed."""
    marks = frames.groupBy(*KEY).agg(
        F.max_by(F.when(F.col("channel").isin("connect", "disconnect"), F.col("channel")), F.when(F.col("channel").isin("connect", "disconnect"), F.col("arrival_seq"))).alias("last_mark"),
        F.count_if(F.col("channel") == "connect").alias("connects"),
    )
    last = verdicts.groupBy(*KEY).agg(
        F.max_by(F.struct("book_state", "last_applied_id", "arrival_seq"), "arrival_seq").alias("v")
    )
    return marks.join(last, KEY, "left").select(
        *KEY,
        F.when(F.col("last_mark") == "connect", F.lit("connected"))
        .when(F.col("last_mark") == "disconnect", F.lit("disconnected"))
        .alias("connection_state"),
        F.col("connects").cast("bigint"),
        F.col("v.book_state").alias("book_state"),
        F.col("v.last_applied_id").alias("last_applied_id"),
        F.col("v.arrival_seq").alias("last_seq"),
    )


def feed_heartbeats(frames: DataFrame, verdicts: DataFrame, interval_s: int = 30) -> DataFrame:
    """Beats every ``interval_s`` from each feed's first frame while not past its last:
    websocket frames received so far and the book state then (BUFFERING before any
    message). Silent stretches still get their beats."""
    step = interval_s * 1_000_000_000
    spans = frames.groupBy(*KEY).agg(F.min("ts_wall_ns").alias("first_ns"), F.expr(f"(max(ts_wall_ns) - min(ts_wall_ns)) div {step}").alias("n_beats"))
    numbers = F.when(F.col("n_beats") > 0, F.sequence(F.lit(1).cast("bigint"), "n_beats"))
    beats = spans.select(*KEY, "first_ns", F.explode(numbers).alias("beat")).select(*KEY, "beat", (F.col("first_ns") + F.col("beat") * step).alias("beat_ns"))
    ws = frames.filter(F.col("channel") == "ws").select(*KEY, "ts_wall_ns", F.lit(1).alias("ws"))
    states = verdicts.select(*KEY, "ts_wall_ns", F.struct("arrival_seq", "book_state").alias("state"))
    # Each event counts from the first beat at or after it; only the beats themselves are then summed up in order.
    first_beat = F.greatest(F.expr(f"(ts_wall_ns - first_ns + {step - 1}) div {step}"), F.lit(1).cast("bigint"))
    news = (
        ws.unionByName(states, allowMissingColumns=True)
        .join(spans, KEY)
        .groupBy(*KEY, first_beat.alias("beat"))
        .agg(F.sum("ws").alias("ws"), F.max("state").alias("state"))
    )
    so_far = Window.partitionBy(*KEY).orderBy("beat").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return beats.join(news, [*KEY, "beat"], "left").select(
        *KEY,
        "beat_ns",
        F.coalesce(F.sum("ws").over(so_far), F.lit(0)).cast("bigint").alias("messages_received"),
        F.coalesce(F.max("state").over(so_far)["book_state"], F.lit("BUFFERING")).alias("book_state"),
    )


# -- scraped metric samples ------------------------------------------------------------------

SERIES = ["metric", "exchange", "symbol", "host"]


def counter_steps(samples: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Per counter series (name ends in _total), the increase at each step: the
    difference from the previous sample, or the new value when it fell (restart).
    ``by`` splits series further (for example by hour)."""
    c = samples.filter(F.col("metric").endswith("_total"))
    # Two different values scraped at the same instant are taken smaller first.
    w = Window.partitionBy(*SERIES, *(by or [])).orderBy("ts", "value")
    prev = F.lag("value").over(w)
    return c.withColumn("delta", F.when(prev.isNull(), F.lit(None)).when(F.col("value") < prev, F.col("value")).otherwise(F.col("value") - prev))


def series_increase(samples: DataFrame) -> DataFrame:
    """Per counter series: increase, seconds from first to last sample and rate."""
    steps = counter_steps(samples)
    per = steps.groupBy(*SERIES).agg(
        F.coalesce(F.sum("delta"), F.lit(0.0)).alias("increase"),
        ((F.unix_micros(F.max("ts")) - F.unix_micros(F.min("ts"))).cast("double") / 1e6).alias("seconds"),
    )
    return per.withColumn("rate", F.when(F.col("seconds") > 0, F.col("increase") / F.col("seconds")))


def counter_rates(samples: DataFrame) -> DataFrame:
    """Increase and rate of every counter series, plus one combined row per metric
    (exchange, symbol and host null) summing the series' increases and rates."""
    per = series_increase(samples)
    combined = per.groupBy("metric").agg(
        F.sum("increase").alias("increase"), F.lit(None).cast("double").alias("seconds"), F.sum("rate").alias("rate")
    )
    return per.select(*SERIES, "increase", "seconds", "rate").unionByName(
        combined.select(
            "metric",
            F.lit(None).cast("string").alias("exchange"),
            F.lit(None).cast("string").alias("symbol"),
            F.lit(None).cast("string").alias("host"),
            "increase",
            "seconds",
            "rate",
        )
    )


def sink_health(samples: DataFrame) -> DataFrame:
    """Per host: rows written and dropped (totals and per second), batches flushed and
    the latest queue depth, from the sink series."""
    per = series_increase(samples.filter(F.col("metric").startswith("sink_")))
    pivot = per.groupBy("host").agg(
        F.max(F.when(F.col("metric") == "sink_rows_written_total", F.col("increase"))).alias("rows_written"),
        F.max(F.when(F.col("metric") == "sink_rows_written_total", F.col("rate"))).alias("written_rate"),
        F.max(F.when(F.col("metric") == "sink_rows_dropped_total", F.col("increase"))).alias("rows_dropped"),
        F.max(F.when(F.col("metric") == "sink_rows_dropped_total", F.col("rate"))).alias("dropped_rate"),
        F.max(F.when(F.col("metric") == "sink_batches_flushed_total", F.col("increase"))).alias("batches_flushed"),
    )
    depth = (
        samples.filter(F.col("metric") == "sink_queue_depth")
        .groupBy("host")
        .agg(F.max_by("value", F.struct("ts", "value")).alias("queue_depth"))
    )
    return pivot.join(depth, "host", "full_outer").select(
        "host", "rows_written", "written_rate", "rows_dropped", "dropped_rate", "batches_flushed", "queue_depth"
    )


FEED_STATES = ["running", "restarting", "permanently_failed", "stopped"]


def state_timeline(samples: DataFrame) -> DataFrame:
    """Intervals each feed spent in each supervisor state, from the scraped state set.

    At a scrape the state is the one series at 1; none or several give null.
    Consecutive scrapes in the same state form one interval ending at the first
    scrape in another state (or the feed's last scrape).
    """
    st = samples.filter(F.col("metric").startswith("feed_state_")).withColumn(
        "state", F.expr("substring(metric, length('feed_state_') + 1)")
    )
    per_scrape = st.groupBy("exchange", "symbol", "ts").agg(
        F.count_if(F.col("value") == 1).alias("ones"),
        F.max(F.when(F.col("value") == 1, F.col("state"))).alias("one_state"),
    ).withColumn("state", F.when(F.col("ones") == 1, F.col("one_state")))
    w = Window.partitionBy("exchange", "symbol").orderBy("ts")
    changed = ~F.lag("state").over(w).eqNullSafe(F.col("state")) | F.lag("ts").over(w).isNull()
    marked = per_scrape.withColumn("start", changed).withColumn(
        "run", F.sum(F.col("start").cast("int")).over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    runs = marked.groupBy("exchange", "symbol", "run").agg(
        F.first("state").alias("state"), F.min("ts").alias("start_ts"), F.max("ts").alias("last_ts")
    )
    wr = Window.partitionBy("exchange", "symbol").orderBy("run")
    return runs.select(
        "exchange", "symbol", "state", "start_ts", F.coalesce(F.lead("start_ts").over(wr), F.col("last_ts")).alias("end_ts")
    )


#: Reference SQL (DuckDB): websocket frames per exchange in [t - 60 s, t) for t on 15 s steps.
MESSAGE_RATE_SQL = """
WITH f AS (SELECT DISTINCT capture_id, exchange, ts_wall_ns FROM frames WHERE channel = 'ws'),
     w AS (SELECT exchange, (ts_wall_ns // 15000000000 + 1 + k.range) * 15000000000 AS end_ns
           FROM f CROSS JOIN range(4) AS k)
SELECT exchange, make_timestamp(end_ns // 1000) AS window_end, count(*) AS count, count(*) / 60.0 AS rate
FROM w GROUP BY exchange, end_ns
"""

#: Reference SQL: increase and rate of every counter series, plus combined rows.
COUNTER_RATES_SQL = """
WITH d AS (SELECT DISTINCT * FROM metric_samples),
     c AS (SELECT *, lag(value) OVER (PARTITION BY metric, exchange, symbol, host ORDER BY ts, value) AS prev
           FROM d WHERE suffix(metric, '_total')),
     s AS (SELECT metric, exchange, symbol, host,
                  coalesce(sum(CASE WHEN prev IS NULL THEN NULL WHEN value < prev THEN value ELSE value - prev END), 0.0) AS increase,
                  (epoch_us(max(ts)) - epoch_us(min(ts))) / 1e6 AS seconds
           FROM c GROUP BY metric, exchange, symbol, host),
     r AS (SELECT *, CASE WHEN seconds > 0 THEN increase / seconds END AS rate FROM s)
SELECT metric, exchange, symbol, host, increase, seconds, rate FROM r
UNION ALL
SELECT metric, NULL, NULL, NULL, sum(increase), CAST(NULL AS DOUBLE), sum(rate) FROM r GROUP BY metric
"""

#: Reference SQL: per-host sink totals, rates and latest queue depth.
SINK_HEALTH_SQL = """
WITH d AS (SELECT DISTINCT * FROM metric_samples),
     c AS (SELECT *, lag(value) OVER (PARTITION BY metric, exchange, symbol, host ORDER BY ts, value) AS prev
           FROM d WHERE starts_with(metric, 'sink_') AND suffix(metric, '_total')),
     s AS (SELECT metric, host,
                  coalesce(sum(CASE WHEN prev IS NULL THEN NULL WHEN value < prev THEN value ELSE value - prev END), 0.0) AS increase,
                  (epoch_us(max(ts)) - epoch_us(min(ts))) / 1e6 AS seconds
           FROM c GROUP BY metric, exchange, symbol, host),
     r AS (SELECT *, CASE WHEN seconds > 0 THEN increase / seconds END AS rate FROM s),
     p AS (SELECT host,
                  max(CASE WHEN metric = 'sink_rows_written_total' THEN increase END) AS rows_written,
                  max(CASE WHEN metric = 'sink_rows_written_total' THEN rate END) AS written_rate,
                  max(CASE WHEN metric = 'sink_rows_dropped_total' THEN increase END) AS rows_dropped,
                  max(CASE WHEN metric = 'sink_rows_dropped_total' THEN rate END) AS dropped_rate,
                  max(CASE WHEN metric = 'sink_batches_flushed_total' THEN increase END) AS batches_flushed
           FROM r GROUP BY host),
     z AS (SELECT * FROM d WHERE metric = 'sink_queue_depth'),
     q AS (SELECT z.host, max(z.value) AS queue_depth FROM z
           JOIN (SELECT host, max(ts) AS mts FROM z GROUP BY host) m ON z.host = m.host AND z.ts = m.mts GROUP BY z.host)
SELECT coalesce(p.host, q.host) AS host, rows_written, written_rate, rows_dropped, dropped_rate, batches_flushed, queue_depth
FROM p FULL OUTER JOIN q ON p.host = q.host
"""

#: Reference SQL: intervals each feed spent in each supervisor state.
STATE_TIMELINE_SQL = """
WITH d AS (SELECT DISTINCT * FROM metric_samples),
     st AS (SELECT exchange, symbol, ts,
                   count(*) FILTER (WHERE value = 1) AS ones,
                   max(CASE WHEN value = 1 THEN substr(metric, 12) END) AS one_state
            FROM d WHERE starts_with(metric, 'feed_state_') GROUP BY exchange, symbol, ts),
     s AS (SELECT exchange, symbol, ts, CASE WHEN ones = 1 THEN one_state END AS state FROM st),
     c AS (SELECT *, CASE WHEN lag(ts) OVER w IS NULL OR (lag(state) OVER w IS DISTINCT FROM state) THEN 1 ELSE 0 END AS chg
           FROM s WINDOW w AS (PARTITION BY exchange, symbol ORDER BY ts)),
     r AS (SELECT *, sum(chg) OVER (PARTITION BY exchange, symbol ORDER BY ts ROWS UNBOUNDED PRECEDING) AS run FROM c),
     g AS (SELECT exchange, symbol, run, any_value(state) AS state, min(ts) AS start_ts, max(ts) AS last_ts
           FROM r GROUP BY exchange, symbol, run)
SELECT exchange, symbol, state, start_ts,
       coalesce(lead(start_ts) OVER (PARTITION BY exchange, symbol ORDER BY run), last_ts) AS end_ts
FROM g
"""
