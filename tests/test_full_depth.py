"""Whole books against snapshots: hand-worked cases for prices that a snapshot tells nothing about."""

from __future__ import annotations

from decimal import Decimal

from helpers import D, S, messages_df

from depthbook.operators.checks import reconcile_full_depth
from depthbook.operators.sequence import run_sequencer


def test_prices_beyond_a_full_snapshot_are_left_out(spark):
    items = [
        S(1, "b10=1", "b9=1", "b8=1", "a11=1"),
        D(1, 2, "b7=1", "b9=2", "a12=5", "a13=0"),
        # Checked: three bids fill a side, so 8 and above count; the asks are shown whole.
        S(2, "b10=1", "b9=3", "b9.5=1", "a11=1", "a14=0"),
        D(2, 3, "a12=0"),
        # Another id than the book's: not checked.
        S(2, "b1=1"),
        S(3, "b10.0=4", "b10=1", "a11=1"),
    ]
    messages = messages_df(spark, items)
    venues = spark.createDataFrame([("binance", 3)], "exchange string, snapshot_levels int")
    rows = {(r.snapshot_seq, r.side): tuple(r)[4:] for r in reconcile_full_depth(messages, run_sequencer(messages), venues).collect()}
    assert rows == {
        # The checked snapshot reaches down to 9: 10, 9.5 and 9 are compared.
        (3, "bid"): (3, 1, 0, 1, Decimal("9.5")),
        (3, "ask"): (3, 1, 1, 0, Decimal("12")),
        # Two bids are all there are; the opening snapshot reaches down to 8.
        (6, "bid"): (3, 0, 2, 0, Decimal("9")),
        (6, "ask"): (1, 0, 0, 0, None),
    }
