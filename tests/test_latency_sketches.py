"""Stored latency sketches: ranks, ranges of hours, replaced hours."""

from __future__ import annotations

import bisect
import datetime as dt
import random

from depthbook.operators import latency_sketches as sketches

START = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
SAMPLES = "exchange string, symbol string, ts_wall_ns bigint, latency_s double"


def _at(hour: float) -> int:
    return int((START.timestamp() + 3600 * hour) * 10**9)


def test_quantiles_of_merged_hours_have_nearly_the_right_rank(spark, scratch):
    rng = random.Random(3)
    rows = [("okx" if n % 3 else "binance", f"F{n % 5}", _at(rng.random() * 24), rng.lognormvariate(-10, 1.5)) for n in range(60_000)]
    path = f"{scratch}/sketches"
    sketches.store_sketches(sketches.hourly_sketches(spark.createDataFrame(rows, SAMPLES)), path)
    found = sketches.merged_quantiles(sketches.stored_sketches(spark, path)).collect()
    assert len(found) == 10 + 2 + 1
    for r in found:
        own = sorted(x[3] for x in rows if r.exchange in (None, x[0]) and r.symbol in (None, x[1]))
        assert r["count"] == len(own)
        for value, q in ((r.p50_s, 0.5), (r.p95_s, 0.95), (r.p99_s, 0.99), (r.p999_s, 0.999)):
            assert abs(bisect.bisect_right(own, value) / len(own) - q) < 0.015


def test_ranges_and_replaced_hours(spark, scratch):
    path = f"{scratch}/sketches"

    def store(*rows):
        sketches.store_sketches(sketches.hourly_sketches(spark.createDataFrame([("okx", "A-B", _at(h), x) for h, x in rows], SAMPLES)), path)

    def medians(start=None, end=None):
        hours = [None if h is None else START + dt.timedelta(hours=h) for h in (start, end)]
        found = sketches.merged_quantiles(sketches.stored_sketches(spark, path, *hours)).filter("symbol is not null").collect()
        return [(r["count"], r.p50_s) for r in found]

    store((0, 1.0), (0.99, 1.0), (1, 2.0), (1.5, None), (2, 3.0), (2, 3.0), (2, 3.0))
    assert medians(0, 1) == [(2, 1.0)] and medians(1, 2) == [(1, 2.0)]
    assert medians() == [(6, 2.0)]
    store((1, 9.0), (1.2, 9.0))
    assert medians(1, 2) == [(2, 9.0)] and medians(0, 1) == [(2, 1.0)] and medians(2) == [(3, 3.0)]
    assert medians(5) == []
