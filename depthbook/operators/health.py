"""Feed health rules as reports over captured frames, logs and metric samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from depthbook.operators import feedlog, metrics
from depthbook.operators.sequence import running_max
from depthbook.sources.logs import split_feed
from depthbook.sources.tables import existing_table

KEY = ["exchange", "symbol"]

#: Disconnects in a row (with no message between) that spend the reconnect budget.
RECONNECT_BUDGET = 10


def silence_thresholds(venues: DataFrame) -> DataFrame:
    """Allowed silence per venue in nanoseconds: the watchdog timeout, or ping
    interval plus pong timeout where the venue pings."""
    secs = F.coalesce(F.col("watchdog_timeout_s"), F.col("ping_interval_s") + F.col("pong_timeout_s"))
    return venues.select("exchange", (secs * F.lit(1e9)).cast("bigint").alias("limit_ns"))


def signs_of_life(frames: DataFrame) -> DataFrame:
    """Websocket frames (pongs and control frames included) and REST bodies."""
    return frames.filter(F.col("channel").isin("ws", "rest"))


def moments_of_life(frames: DataFrame) -> DataFrame:
    """Every sign of life as a span that starts and ends at the frame."""
    at = F.col("ts_wall_ns")
    return signs_of_life(frames).select(*KEY, at.alias("first_ns"), at.alias("last_ns"))


def _with_reach(spans: DataFrame, venues: DataFrame) -> DataFrame:
    """Spans with ``reach_ns``, the latest sign of life in any span that starts earlier.

    Spans that start within one stretch as long as the allowed silence belong together, so
    they are merged before any row moves: a busy feed reaches the window as one row per stretch.
    """
    # venues has one row per exchange (a fixed, tiny table), so it is broadcast.
    limited = spans.join(F.broadcast(silence_thresholds(venues)), "exchange")
    stretches = limited.groupBy(*KEY, "limit_ns", F.expr("first_ns div greatest(limit_ns, 1)").alias("stretch")).agg(
        F.min("first_ns").alias("first_ns"), F.max("last_ns").alias("last_ns")
    )
    earlier = Window.partitionBy(*KEY).orderBy("first_ns").rowsBetween(Window.unboundedPreceding, -1)
    return stretches.withColumn("reach_ns", F.max("last_ns").over(earlier))


def spans_of_life(spans: DataFrame, venues: DataFrame) -> DataFrame:
    """Join spans (``first_ns``, ``last_ns``) that are no further apart than the venue allows.

    Joining the result with later or late signs of life gives the same spans as joining
    all of them at once, in any order.
    """
    begins = F.coalesce(F.col("first_ns") - F.col("reach_ns") > F.col("limit_ns"), F.lit(True))
    running = Window.partitionBy(*KEY).orderBy("first_ns").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    numbered = _with_reach(spans, venues).withColumn("number", F.sum(begins.cast("int")).over(running))
    return numbered.groupBy(*KEY, "number").agg(F.min("first_ns").alias("first_ns"), F.max("last_ns").alias("last_ns")).drop("number")


def silences_between(spans: DataFrame, venues: DataFrame) -> DataFrame:
    """The silences between spans of life that are longer (strictly) than the venue allows."""
    silence = F.col("first_ns") - F.col("reach_ns")
    return _with_reach(spans, venues).filter(silence > F.col("limit_ns")).select(
        *KEY, F.col("reach_ns").alias("start_ns"), F.col("first_ns").alias("end_ns"), (silence.cast("double") / 1e9).alias("silence_s")
    )


def feed_silences(frames: DataFrame, venues: DataFrame) -> DataFrame:
    """Pairs of consecutive signs of life further apart than the venue allows
    (strictly). Silence after the last frame is not reported here."""
    return silences_between(moments_of_life(frames), venues)


def open_silences(spans: DataFrame, venues: DataFrame, now_ns: int) -> DataFrame:
    """Feeds whose last sign of life is longer before ``now_ns`` than the venue allows; the end is null."""
    last = spans.groupBy(*KEY).agg(F.max("last_ns").alias("start_ns")).join(F.broadcast(silence_thresholds(venues)), "exchange")
    return last.filter(F.lit(now_ns) - F.col("start_ns") > F.col("limit_ns")).select(
        *KEY, "start_ns", F.lit(None).cast("bigint").alias("end_ns"), F.lit(None).cast("double").alias("silence_s")
    )


def reconnect_streaks(frames: DataFrame, budget: int = RECONNECT_BUDGET) -> DataFrame:
    """Disconnects in a row per feed: only a received message (ws or rest frame)
    resets the count, connecting does not. The ``budget``-th spends the budget."""
    is_msg = F.col("channel").isin("ws", "rest")
    events = frames.filter(is_msg | (F.col("channel") == "disconnect")).select(*KEY, "arrival_seq", "channel")
    marked = running_max(events, F.when(is_msg, F.col("arrival_seq")), "arrival_seq", "since_msg")
    d = marked.filter(F.col("channel") == "disconnect")
    ws = Window.partitionBy(*KEY, "since_msg").orderBy("arrival_seq")
    return d.select(
        *KEY,
        "arrival_seq",
        F.row_number().over(ws).cast("bigint").alias("streak"),
    ).withColumn("budget_exhausted", F.col("streak") >= budget)


def feed_uptime(frames: DataFrame) -> DataFrame:
    """Share of each feed's observed time with the connection up.

    A connect starts a connected stretch that lasts until the next disconnect (or
    the feed's last frame); a disconnect while down changes nothing.
    """
    span = frames.groupBy(*KEY).agg(
        F.min_by("ts_wall_ns", "arrival_seq").alias("first_ns"), F.max_by("ts_wall_ns", "arrival_seq").alias("last_ns")
    )
    marks = frames.filter(F.col("channel").isin("connect", "disconnect")).select(*KEY, "arrival_seq", "channel", "ts_wall_ns")
    w = Window.partitionBy(*KEY).orderBy("arrival_seq")
    up = (
        marks.withColumn("next_ns", F.lead("ts_wall_ns").over(w))
        .join(span, KEY)
        .filter(F.col("channel") == "connect")
        .select(*KEY, (F.coalesce(F.col("next_ns"), F.col("last_ns")) - F.col("ts_wall_ns")).alias("up_ns"))
        .groupBy(*KEY)
        .agg(F.sum("up_ns").alias("up_ns"))
    )
    out = span.join(up, KEY, "left")
    observed = (F.col("last_ns") - F.col("first_ns")).cast("double") / 1e9
    connected = F.coalesce(F.col("up_ns"), F.lit(0)).cast("double") / 1e9
    return out.select(
        *KEY,
        observed.alias("observed_s"),
        connected.alias("connected_s"),
        F.when(observed > 0, connected / observed).alias("uptime"),
    )


def registry_coverage(frames: DataFrame, instruments: DataFrame) -> DataFrame:
    """Registry against captures: UNREGISTERED (frames, no registration), IDLE
    (enabled, no frames), DISABLED_ACTIVE (registered, none enabled, frames)."""
    reg = instruments.groupBy(*KEY).agg(F.count(F.lit(1)).alias("registrations"), F.max("enabled").alias("enabled"))
    seen = frames.groupBy(*KEY).agg(F.count(F.lit(1)).alias("frames"))
    out = reg.join(seen, KEY, "full_outer")
    regs = F.coalesce(F.col("registrations"), F.lit(0))
    n = F.coalesce(F.col("frames"), F.lit(0))
    problem = (
        F.when((regs == 0) & (n > 0), F.lit("UNREGISTERED"))
        .when(F.coalesce(F.col("enabled"), F.lit(False)) & (n == 0), F.lit("IDLE"))
        .when((regs > 0) & ~F.coalesce(F.col("enabled"), F.lit(False)) & (n > 0), F.lit("DISABLED_ACTIVE"))
    )
    return out.select(
        *KEY, regs.cast("bigint").alias("registrations"), "enabled", n.cast("bigint").alias("frames"), problem.alias("problem")
    )


def feed_counters(frames: DataFrame, verdicts: DataFrame, log: DataFrame, instruments: DataFrame) -> DataFrame:
    """Per feed: websocket messages, gaps, connects, watchdog trips, resyncs and
    restarts; every feed in the registry, the frames or the incident lines appears,
    with zeros where nothing happened."""
    f = frames.groupBy(*KEY).agg(
        F.count_if(F.col("channel") == "ws").alias("messages"), F.count_if(F.col("channel") == "connect").alias("connects")
    )
    v = verdicts.groupBy(*KEY).agg(
        F.count_if(F.col("status") == "GAP_DETECTED").alias("gaps"),
        F.count_if((F.col("kind") == "snapshot") & (F.col("status") == "APPLIED")).alias("resyncs"),
    )
    inc = log.filter(F.col("kind") == "incident")
    wd = inc.groupBy(*KEY).agg(F.count_if(F.col("incident") == "WATCHDOG_TRIPPED").alias("watchdog_trips"))
    rs = feedlog.crash_loops(log).select(*KEY, "restarts")
    feeds = (
        instruments.select(*KEY)
        .unionByName(frames.select(*KEY))
        .unionByName(inc.select(*KEY))
        .distinct()
    )
    out = feeds
    for part in (f, v, wd, rs):
        out = out.join(part, KEY, "left")
    cols = ["messages", "gaps", "connects", "watchdog_trips", "resyncs", "restarts"]
    return out.select(*KEY, *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in cols])


def feed_hosts(samples: DataFrame) -> DataFrame:
    """Which host scraped which feed (from the feed-labelled series)."""
    return samples.filter(F.col("exchange").isNotNull()).select(*KEY, "host").distinct()


def health_breaches(samples: DataFrame, latency: DataFrame, p99_limit_s: float = 0.1) -> DataFrame:
    """Per host and UTC hour with samples: write rate, dropped rows, peak queue
    depth, p99 latency of the host's feeds and a verdict (rows_dropped, p99_latency
    or clean; a NaN p99 counts as clean)."""
    hour = F.timestamp_micros(F.unix_micros("ts") - F.pmod(F.unix_micros("ts"), F.lit(3_600_000_000)))
    sink = samples.filter(F.col("metric").startswith("sink_")).withColumn("hour_start", hour)
    steps = metrics.counter_steps(sink, by=["hour_start"])
    per_series = steps.groupBy(*metrics.SERIES, "hour_start").agg(
        F.coalesce(F.sum("delta"), F.lit(0.0)).alias("increase"),
        ((F.unix_micros(F.max("ts")) - F.unix_micros(F.min("ts"))).cast("double") / 1e6).alias("seconds"),
    )
    rates = per_series.groupBy("host", "hour_start").agg(
        F.max(
            F.when(
                (F.col("metric") == "sink_rows_written_total") & (F.col("seconds") > 0), F.col("increase") / F.col("seconds")
            )
        ).alias("written_rate"),
        F.max(F.when(F.col("metric") == "sink_rows_dropped_total", F.col("increase"))).alias("dropped"),
    )
    peak = sink.filter(F.col("metric") == "sink_queue_depth").groupBy("host", "hour_start").agg(
        F.max("value").alias("peak_queue_depth")
    )
    hours = samples.select("host", hour.alias("hour_start")).distinct()
    lat = (
        latency.join(feed_hosts(samples), KEY)
        .withColumn("hour_start", metrics.hour_start_of_ns())
        .groupBy("host", "hour_start")
        .agg(
            *[F.count_if(F.col("latency_s") <= F.lit(b)).alias(f"c{i}") for i, b in enumerate(metrics.LATENCY_BOUNDS[:-1])],
            F.count(F.lit(1)).alias("count"),
        )
        .select("host", "hour_start", metrics.quantile_from_buckets(0.99).alias("p99_s"))
    )
    out = hours.join(rates, ["host", "hour_start"], "left").join(peak, ["host", "hour_start"], "left").join(
        lat, ["host", "hour_start"], "left"
    )
    p99 = F.coalesce(F.col("p99_s"), F.lit(float("nan")))
    verdict = (
        F.when(F.coalesce(F.col("dropped"), F.lit(0.0)) > 0, F.lit("rows_dropped"))
        .when(~F.isnan(p99) & (p99 > p99_limit_s), F.lit("p99_latency"))
        .otherwise(F.lit("clean"))
    )
    return out.select("host", "hour_start", "written_rate", "dropped", "peak_queue_depth", p99.alias("p99_s"), verdict.alias("verdict"))


def utc_day(ts: str) -> F.Column:
    """UTC calendar day of a timestamp column, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def feed_health_daily(
    frames: DataFrame,
    verdicts: DataFrame,
    latency: DataFrame,
    log: DataFrame,
    venues: DataFrame,
) -> DataFrame:
    """Per feed and UTC day: frames, book rows, gaps, resyncs, outages, silences,
    crashes and p99 latency (counts default to 0)."""
    day_ns = F.expr("date_from_unix_date(cast((ts_wall_ns - pmod(ts_wall_ns, 86400000000000)) div 86400000000000 as int))")
    fr = frames.filter(F.col("channel") == "ws").groupBy(*KEY, day_ns.alias("day")).agg(F.count(F.lit(1)).alias("frames"))
    vd = verdicts.groupBy(*KEY, day_ns.alias("day")).agg(
        F.count_if(F.col("status") == "APPLIED").alias("book_rows"),
        F.count_if(F.col("status") == "GAP_DETECTED").alias("gaps"),
        F.count_if((F.col("kind") == "snapshot") & (F.col("status") == "APPLIED")).alias("resyncs"),
    )
    outages = feedlog.outage_episodes(log).groupBy(*KEY, utc_day("connect_ts").alias("day")).agg(
        F.count(F.lit(1)).alias("outages"), F.coalesce(F.sum("duration_s"), F.lit(0.0)).alias("outage_s")
    )
    silences = feed_silences(frames, venues).select(*KEY, F.col("start_ns").alias("ts_wall_ns")).groupBy(
        *KEY, day_ns.alias("day")
    ).agg(F.count(F.lit(1)).alias("silences"))
    ex, sym = split_feed("feed")
    crashes = log.filter(F.col("kind") == "crash").select(ex.alias("exchange"), sym.alias("symbol"), "ts")
    cr = crashes.groupBy(*KEY, utc_day("ts").alias("day")).agg(F.count(F.lit(1)).alias("crashes"))
    lat = (
        latency.groupBy(*KEY, day_ns.alias("day"))
        .agg(
            *[F.count_if(F.col("latency_s") <= F.lit(b)).alias(f"c{i}") for i, b in enumerate(metrics.LATENCY_BOUNDS[:-1])],
            F.count(F.lit(1)).alias("count"),
        )
        .select(*KEY, "day", metrics.quantile_from_buckets(0.99).alias("p99_s"))
    )
    keys = [*KEY, "day"]
    days = (
        frames.select(*KEY, day_ns.alias("day"))
        .unionByName(log.filter(F.col("kind") == "incident").select(*KEY, utc_day("ts").alias("day")))
        .distinct()
    )
    out = days
    for part in (fr, vd, outages, silences, cr, lat):
        out = out.join(part, keys, "left")
    counts = ["frames", "book_rows", "gaps", "resyncs", "outages", "silences", "crashes"]
    return out.select(
        *keys,
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in counts[:5]],
        F.coalesce(F.col("outage_s"), F.lit(0.0)).alias("outage_s"),
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in counts[5:]],
        F.coalesce(F.col("p99_s"), F.lit(float("nan"))).alias("p99_s"),
    )


def upsert_daily(spark, daily: DataFrame, table_path: str) -> DataFrame:
    """Upsert daily rows into a table partitioned by day: a rerun replaces its own feeds
    on the days that it produces. Other feeds of those days, and other days, stay."""
    existing, merged = existing_table(spark, table_path), daily
    if existing is not None:
        touched = existing.join(daily.select("day").distinct(), "day", "left_semi")
        others = touched.join(daily.select(*KEY, "day"), [*KEY, "day"], "left_anti")
        # Written elsewhere first, so that the overwrite never reads what it replaces.
        merged = daily.unionByName(others.select(*daily.columns)).checkpoint(eager=True)
    (
        merged.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("compression", "zstd")
        .partitionBy("day")
        .parquet(table_path)
    )
    cols = daily.columns
    return spark.read.schema(daily.schema).parquet(table_path).select(*cols)


#: Reference SQL (DuckDB): registry against captures.
REGISTRY_COVERAGE_SQL = """
WITH f AS (SELECT exchange, symbol, count(*) AS frames FROM (SELECT DISTINCT * FROM frames) GROUP BY exchange, symbol),
     r AS (SELECT exchange, symbol, count(*) AS registrations, bool_or(enabled) AS enabled FROM instruments GROUP BY exchange, symbol)
SELECT coalesce(r.exchange, f.exchange) AS exchange,
       coalesce(r.symbol, f.symbol) AS symbol,
       coalesce(r.registrations, 0) AS registrations,
       r.enabled AS enabled,
       coalesce(f.frames, 0) AS frames,
       CASE WHEN coalesce(r.registrations, 0) = 0 AND coalesce(f.frames, 0) > 0 THEN 'UNREGISTERED'
            WHEN coalesce(r.enabled, false) AND coalesce(f.frames, 0) = 0 THEN 'IDLE'
            WHEN coalesce(r.registrations, 0) > 0 AND NOT coalesce(r.enabled, false) AND coalesce(f.frames, 0) > 0
                 THEN 'DISABLED_ACTIVE' END AS problem
FROM r FULL OUTER JOIN f ON r.exchange = f.exchange AND r.symbol = f.symbol
"""

#: Reference SQL: share of observed time with the connection up.
FEED_UPTIME_SQL = """
WITH f AS (SELECT DISTINCT capture_id, exchange, symbol, arrival_seq, channel, ts_wall_ns FROM frames),
     span AS (SELECT exchange, symbol, arg_min(ts_wall_ns, arrival_seq) AS first_ns, arg_max(ts_wall_ns, arrival_seq) AS last_ns
              FROM f GROUP BY exchange, symbol),
     m AS (SELECT exchange, symbol, channel, ts_wall_ns,
                  lead(ts_wall_ns) OVER (PARTITION BY exchange, symbol ORDER BY arrival_seq) AS next_ns
           FROM f WHERE channel IN ('connect', 'disconnect')),
     up AS (SELECT m.exchange, m.symbol, sum(coalesce(m.next_ns, span.last_ns) - m.ts_wall_ns) AS up_ns
            FROM m JOIN span ON m.exchange = span.exchange AND m.symbol = span.symbol
            WHERE m.channel = 'connect' GROUP BY m.exchange, m.symbol)
SELECT span.exchange, span.symbol,
       (last_ns - first_ns) / 1e9 AS observed_s,
       coalesce(up_ns, 0) / 1e9 AS connected_s,
       CASE WHEN last_ns - first_ns > 0 THEN (coalesce(up_ns, 0) / 1e9) / ((last_ns - first_ns) / 1e9) END AS uptime
FROM span LEFT JOIN up ON span.exchange = up.exchange AND span.symbol = up.symbol
"""

#: Reference SQL: disconnects in a row since the last received message.
RECONNECT_STREAKS_SQL = """
WITH f AS (SELECT DISTINCT capture_id, exchange, symbol, arrival_seq, channel FROM frames
           WHERE channel IN ('ws', 'rest', 'disconnect')),
     m AS (SELECT *, sum(CASE WHEN channel IN ('ws', 'rest') THEN 1 ELSE 0 END)
                       OVER (PARTITION BY exchange, symbol ORDER BY arrival_seq ROWS UNBOUNDED PRECEDING) AS since_msg
           FROM f),
     d AS (SELECT exchange, symbol, arrival_seq,
                  row_number() OVER (PARTITION BY exchange, symbol, since_msg ORDER BY arrival_seq) AS streak
           FROM m WHERE channel = 'disconnect')
SELECT exchange, symbol, arrival_seq, streak, streak >= 10 AS budget_exhausted FROM d
"""

#: Reference SQL: gaps between signs of life longer than the venue allows.
FEED_SILENCES_SQL = """
WITH f AS (SELECT DISTINCT capture_id, exchange, symbol, ts_wall_ns FROM frames WHERE channel IN ('ws', 'rest')),
     l AS (SELECT exchange, symbol, ts_wall_ns AS start_ns,
                  lead(ts_wall_ns) OVER (PARTITION BY exchange, symbol ORDER BY ts_wall_ns) AS end_ns FROM f),
     v AS (SELECT exchange, CAST(coalesce(watchdog_timeout_s, ping_interval_s + pong_timeout_s) * 1e9 AS BIGINT) AS limit_ns
           FROM venues)
SELECT l.exchange, l.symbol, l.start_ns, l.end_ns, (l.end_ns - l.start_ns) / 1e9 AS silence_s
FROM l JOIN v ON l.exchange = v.exchange
WHERE l.end_ns - l.start_ns > v.limit_ns
"""
