"""Latency histograms and quantiles, counter rates, and the feed-health rules."""

from __future__ import annotations

import datetime as dt
import json
import math

import pytest

from depthbook.operators import health, metrics
from depthbook.schemas import FRAMES, LOG_LINES, METRIC_SAMPLES

T0 = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)


def _samples(spark, latencies_s, exchange="binance", symbol="AAA"):
    rows = [(exchange, symbol, i, 1_772_409_600_000_000_000 + i, float(x)) for i, x in enumerate(latencies_s)]
    return spark.createDataFrame(rows, "exchange string, symbol string, arrival_seq bigint, ts_wall_ns bigint, latency_s double")


def test_histogram_cumulative_counts(spark):
    h = metrics.latency_histogram(_samples(spark, [30e-6, 70e-6, 300e-6, 3e-3, 30e-3, 200e-3])).collect()
    by_le = {r.le: r.cumulative for r in h}
    assert by_le[0.0001] == 2 and by_le[0.001] == 3 and by_le[0.1] == 5 and by_le[math.inf] == 6
    assert {r["count"] for r in h} == {6}
    assert h[0].sum_s == pytest.approx(0.23340)


def test_histogram_quantiles_interpolate(spark):
    q = {r.quantile: r.value_s for r in metrics.histogram_quantiles(_samples(spark, [30e-6, 70e-6, 300e-6, 3e-3, 30e-3, 200e-3])).collect()}
    assert q[0.5] == pytest.approx(0.0005)
    assert q[0.99] == math.inf


def test_quantile_within_first_bucket(spark):
    q = {r.quantile: r.value_s for r in metrics.histogram_quantiles(_samples(spark, [10e-6] * 4)).collect()}
    assert q[0.5] == pytest.approx(0.000025)


def _metric_rows(spark, rows):
    return spark.createDataFrame(rows, METRIC_SAMPLES)


def test_counter_rate_and_restart(spark):
    t1 = T0 + dt.timedelta(seconds=29.991223)
    rows = [
        ("feed_messages_received_total", "binance", "AAA", "h1", T0, 44404.0),
        ("feed_messages_received_total", "binance", "AAA", "h1", t1, 44705.0),
        ("feed_messages_received_total", "okx", "B-B", "h1", T0, 40417.0),
        ("feed_messages_received_total", "okx", "B-B", "h1", t1, 40659.0),
        ("feed_gaps_detected_total", "okx", "B-B", "h1", T0, 5.0),
        ("feed_gaps_detected_total", "okx", "B-B", "h1", T0 + dt.timedelta(seconds=10), 2.0),
        ("feed_lag_seconds", "okx", "B-B", "h1", T0, 0.5),
    ]
    r = {(x.metric, x.exchange): x for x in metrics.counter_rates(_metric_rows(spark, rows)).collect()}
    assert r[("feed_messages_received_total", "binance")].rate == pytest.approx(10.036, abs=1e-3)
    assert r[("feed_messages_received_total", "okx")].rate == pytest.approx(8.069, abs=1e-3)
    assert r[("feed_messages_received_total", None)].rate == pytest.approx(18.105, abs=1e-3)
    assert r[("feed_gaps_detected_total", "okx")].increase == 2.0  # restarted at zero
    assert ("feed_lag_seconds", "okx") not in r


def _inc(seconds, incident, symbol="AAA", logger="feeds.binance", **extra):
    ts = (T0 + dt.timedelta(seconds=seconds)).isoformat().replace("+00:00", "Z")
    return {"ts": ts, "level": "WARNING", "logger": logger, "message": "m", "incident": incident, "symbol": symbol, **extra}


def _frames(spark, rows):
    data = []
    for i, (channel, wall_s) in enumerate(rows, start=1):
        data.append((i, "binance", "AAA", i, channel, i, 1_772_409_600_000_000_000 + int(wall_s * 1e9), T0, None if channel == "connect" else "{}"))
    return spark.createDataFrame(data, FRAMES)


def test_reconnect_streak_counts_from_last_message(spark):
    f = _frames(spark, [("ws", 0), ("connect", 1), ("disconnect", 2), ("disconnect", 3), ("ws", 4), ("disconnect", 5)])
    r = sorted((x.arrival_seq, x.streak) for x in health.reconnect_streaks(f).collect())
    assert r == [(3, 1), (4, 2), (6, 1)]


def test_silence_is_strictly_longer_than_the_limit(spark):
    venues = spark.createDataFrame([("binance", 10.0, None, None)], "exchange string, watchdog_timeout_s double, ping_interval_s double, pong_timeout_s double")
    f = _frames(spark, [("ws", 0), ("ws", 10), ("ws", 20.5), ("connect", 40), ("ws", 41)])
    s = sorted((r.start_ns, r.end_ns) for r in health.feed_silences(f, venues).collect())
    base = 1_772_409_600_000_000_000
    # 0 -> 10 is exactly the limit (not a silence); connects are not signs of life.
    assert s == [(base + int(10e9), base + int(20.5e9)), (base + int(20.5e9), base + int(41e9))]


def test_uptime(spark):
    f = _frames(spark, [("ws", 0), ("connect", 10), ("ws", 20), ("disconnect", 30), ("disconnect", 35), ("connect", 40), ("ws", 100)])
    r = health.feed_uptime(f).collect()[0]
    assert r.observed_s == pytest.approx(100) and r.connected_s == pytest.approx(80) and r.uptime == pytest.approx(0.8)


def test_daily_upsert_replaces_only_its_own_feeds(spark, scratch):
    import datetime as dt

    from depthbook.operators.health import upsert_daily

    def rows(*items):
        return spark.createDataFrame([("binance", s, dt.date(2026, 3, d), n) for s, d, n in items], "exchange string, symbol string, day date, frames bigint")

    path = f"{scratch}/daily"
    upsert_daily(spark, rows(("A", 1, 5), ("B", 1, 6), ("A", 2, 7)), path)
    found = upsert_daily(spark, rows(("A", 1, 50), ("C", 1, 8)), path)
    assert sorted((r.symbol, r.day.day, r.frames) for r in found.collect()) == [("A", 1, 50), ("A", 2, 7), ("B", 1, 6), ("C", 1, 8)]


MIDNIGHT_NS = 1_772_409_600_000_000_000


def _timed_samples(spark, rows):
    """Latencies as (symbol, seconds after midnight, latency in microseconds)."""
    data = [("binance", symbol, i, MIDNIGHT_NS + int(at * 1e9), us / 1e6) for i, (symbol, at, us) in enumerate(rows)]
    return spark.createDataFrame(data, "exchange string, symbol string, arrival_seq bigint, ts_wall_ns bigint, latency_s double")


def _seconds(ts):
    return (ts.replace(tzinfo=dt.timezone.utc) - T0).total_seconds()


def test_rolling_latency_merges_symbols_and_includes_only_the_window_start(spark):
    samples = _timed_samples(spark, [("AAA", 20, 30), ("BBB", 20, 70), ("AAA", 60, 3000)])
    got = {_seconds(r.window_end): (r.p50_s * 1e6, r.p95_s * 1e6, r.p99_s * 1e6) for r in metrics.rolling_latency(samples).collect()}
    # 30 and 70 us: the target falls on the first bucket's end, then 90 and 98 % into the second.
    two, three, one = (50, 95, 99), (75, 4550, 4910), (3500, 4850, 4970)
    want = {30: two, 45: two, 60: two, 75: three, 90: one, 105: one, 120: one}
    assert got.keys() == want.keys()
    for end, values in want.items():
        assert got[end] == pytest.approx(values)


def test_latency_report_per_hour(spark):
    samples = _timed_samples(spark, [("AAA", 0, 30), ("BBB", 3599, 70), ("AAA", 3600, 200_000)])
    first, second = sorted(metrics.latency_report(samples).collect(), key=lambda r: r.hour_start)
    assert (_seconds(first.hour_start), first["count"], _seconds(second.hour_start), second["count"]) == (0, 2, 3600, 1)
    assert [first.sum_s, first.p50_s, first.p95_s, first.p99_s, first.p999_s] == pytest.approx([100e-6, 50e-6, 95e-6, 99e-6, 99.9e-6])
    assert second.sum_s == pytest.approx(0.2) and second.p50_s == second.p999_s == math.inf


def test_approximate_quantiles_of_few_samples_are_exact(spark):
    r = metrics.latency_quantiles_approx(_timed_samples(spark, [("AAA", i, i) for i in range(1, 101)])).collect()[0]
    assert r["count"] == 100
    assert [r.p50_s, r.p95_s, r.p99_s] == pytest.approx([50e-6, 95e-6, 99e-6])


def test_lag_timeline_takes_the_latest_live_diff_of_a_minute(spark):
    # seconds received, seconds at the venue, kind, status
    rows = [
        (10, 9.5, "diff", "APPLIED"),
        (50, 50.25, "diff", "APPLIED"),
        (55, None, "diff", "APPLIED"),
        (57, 50.0, "snapshot", "APPLIED"),
        (61, 60.0, "diff", "GAP_DETECTED"),
        (120, 119.0, "diff", "APPLIED"),
    ]
    wall = [MIDNIGHT_NS + int(at * 1e9) for at, *_ in rows]
    verdicts = spark.createDataFrame([("binance", "AAA", i, r[2], r[3]) for i, r in enumerate(rows, 1)], "exchange string, symbol string, arrival_seq bigint, kind string, status string")
    venue = [None if r[1] is None else MIDNIGHT_NS // 10**6 + int(r[1] * 1000) for r in rows]
    messages = spark.createDataFrame([("binance", "AAA", i, w, v) for i, (w, v) in enumerate(zip(wall, venue), 1)], "exchange string, symbol string, arrival_seq bigint, ts_wall_ns bigint, ts_exchange_ms bigint")
    got = sorted((_seconds(r.minute), r.arrival_seq, r.lag_s) for r in metrics.feed_lag_timeline(verdicts, messages).collect())
    assert got == [(0, 2, -0.25), (120, 6, 1.0)]


def _verdicts(spark, rows):
    data = [("binance", "AAA", i, kind, status, MIDNIGHT_NS + int(at * 1e9)) for i, (at, kind, status) in enumerate(rows, 1)]
    return spark.createDataFrame(data, "exchange string, symbol string, arrival_seq bigint, kind string, status string, ts_wall_ns bigint")


def _crash(seconds, feed):
    return {"ts": (T0 + dt.timedelta(seconds=seconds)).isoformat(), "level": "ERROR", "logger": "app", "message": "feed crashed", "feed": feed}


def test_health_breaches_name_the_worst_cause(spark):
    def at(seconds):
        return T0 + dt.timedelta(seconds=seconds)

    rows = [("feed_messages_received_total", "binance", "AAA", "slow", at(0), 1.0), ("sink_queue_depth", None, None, "calm", at(5), 1.0)]
    rows += [("sink_rows_written_total", None, None, "slow", at(t), v) for t, v in [(0, 100.0), (60, 700.0), (3600, 1000.0), (3630, 1600.0)]]
    rows += [("sink_rows_dropped_total", None, None, "slow", at(t), v) for t, v in [(0, 4.0), (60, 4.0), (3600, 5.0), (3630, 7.0)]]
    rows += [("sink_queue_depth", None, None, "slow", at(t), v) for t, v in [(0, 3.0), (15, 9.0), (30, 2.0)]]
    latency = _timed_samples(spark, [("AAA", 100, 200_000), ("ZZZ", 100, 10)])
    got = {}
    for r in health.health_breaches(_metric_rows(spark, rows), latency).collect():
        got[(r.host, _seconds(r.hour_start))] = (r.written_rate, r.dropped, r.peak_queue_depth, None if math.isnan(r.p99_s) else r.p99_s, r.verdict)
    assert got == {
        ("slow", 0): (10.0, 0.0, 9.0, math.inf, "p99_latency"),
        ("slow", 3600): (20.0, 2.0, None, None, "rows_dropped"),
        ("calm", 0): (None, None, 1.0, None, "clean"),
    }
