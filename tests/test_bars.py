"""Minute bars against hand-made quotes and a plain calculation over all quotes."""

from __future__ import annotations

from collections import defaultdict
from decimal import Decimal

import pytest
from helpers import D, R, S, data_dir, messages_df
from pyspark.sql import functions as F

from depthbook.operators import bars, sequence
from depthbook.operators.book import reconstruct_books
from depthbook.plans import common, queries

SECOND = 1_000_000_000


def _bars(spark, items, step_s):
    """Bars of messages that arrive every ``step_s`` seconds from a whole minute on."""
    messages = messages_df(spark, items).withColumn("ts_wall_ns", F.col("arrival_seq") * step_s * SECOND - step_s * SECOND)
    run = sequence.run_sequencer(messages)
    found = bars.quote_bars(bars.quotes(reconstruct_books(messages, run, 1), sequence.verdicts_of(run), span=2))
    return [(int(r.minute.timestamp()) // 60, r.open, r.high, r.low, r.close, r.avg_spread, r.quoted_s) for r in found.orderBy("minute").collect()]


def test_quotes_stand_until_the_next_change(spark):
    items = [S(10, "b99=1", "a101=1"), D(10, 11, "b100=1"), S(5, "b1=1", "a2=1"), D(11, 12, "a101=0"), D(12, 13, "a102=1"), D(20, 21, "b3=1"), D(21, 22)]
    d = Decimal
    # Mids by time: 100 (0-25 s), 100.5 (25-75 s, a stale snapshot changes nothing), none, 101 (100-125 s), then a gap.
    assert _bars(spark, items, 25) == [
        (0, d("100"), d("100.5"), d("100"), d("100.5"), pytest.approx((2 * 25 + 1 * 35) / 60), 60.0),
        (1, d("100.5"), d("101"), d("100.5"), d("101"), pytest.approx((1 * 15 + 2 * 20) / 35), 35.0),
        (2, d("101"), d("101"), d("101"), d("101"), pytest.approx(2.0), 5.0),
    ]


def test_a_quote_spans_quiet_minutes_and_ends_with_the_last_message(spark):
    found = _bars(spark, [S(10, "b99=1", "a101=1"), S(9, "b1=1", "a2=1")], 150)
    assert [(r[0], r[6]) for r in found] == [(0, 60.0), (1, 60.0), (2, 30.0)]
    assert _bars(spark, [S(10, "b99=1", "a101=1")], 150) == []
    assert [(r[0], r[6]) for r in _bars(spark, [S(10, "b99=1", "a101=1"), R, S(9, "b1=1")], 10)] == [(0, 10.0)]


def test_bars_of_recorded_frames(spark):
    folder = data_dir("sf0.001")
    messages, run = common.sequenced(spark, folder)
    changes, last = defaultdict(list), {}
    for v in sequence.verdicts_of(run).orderBy("arrival_seq").collect():
        last[v.exchange, v.symbol] = v.ts_wall_ns
        if v.status in ("APPLIED", "GAP_DETECTED", "RESET"):
            changes[v.exchange, v.symbol].append((v.arrival_seq, v.ts_wall_ns))
    mids = defaultdict(list)
    for r in reconstruct_books(messages, run, 1).orderBy("arrival_seq").collect():
        feed = (r.exchange, r.symbol)
        end = next((t for s, t in changes[feed] if s > r.arrival_seq), last[feed])
        if r.bids and r.asks and end > r.ts_wall_ns:
            for minute in range(r.ts_wall_ns // (60 * SECOND), (end - 1) // (60 * SECOND) + 1):
                stood = min(end, (minute + 1) * 60 * SECOND) - max(r.ts_wall_ns, minute * 60 * SECOND)
                mids[(*feed, minute)].append(((r.bids[0].price + r.asks[0].price) / 2, stood))
    got = {(r.exchange, r.symbol, int(r.minute.timestamp()) // 60): r for r in queries.quote_bars(spark, folder).collect()}
    assert got.keys() == mids.keys() and len(got) > 5
    for key, found in mids.items():
        r, prices = got[key], [m for m, _ in found]
        assert (r.open, r.high, r.low, r.close) == (prices[0], max(prices), min(prices), prices[-1])
        assert r.quoted_s == pytest.approx(sum(t for _, t in found) / SECOND)
