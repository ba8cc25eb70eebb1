"""The book lake: layout, exact round trip, hour keys, unfinished files, partition overwrite."""

from __future__ import annotations

import datetime as dt
import glob
import os
from decimal import Decimal

import pyarrow.parquet as pq

from depthbook.operators.book import flatten_book

LEVELS = "array<struct<price:decimal(18,8),qty:decimal(18,8)>>"
BOOKS = (
    f"exchange string, symbol string, arrival_seq bigint, epoch bigint, ts_exchange_ms bigint, ts_local_ns bigint, "
    f"ts_wall_ns bigint, last_applied_id bigint, bids {LEVELS}, asks {LEVELS}"
)


def _ns(*args) -> int:
    return int(dt.datetime(*args, tzinfo=dt.timezone.utc).timestamp()) * 1_000_000_000


def _books(spark, rows):
    return spark.createDataFrame(rows, BOOKS)


def test_partition_keys_truncate_to_the_hour(spark):
    from depthbook.operators.book import partition_keys

    rows = [
        ("okx", "A-B", 1, 1, 1, 123_000_000_000, _ns(2026, 7, 13, 10, 59, 59) + 999_999_999, 1, [], []),
        ("okx", "A-B", 2, 1, 1, 1, _ns(2026, 12, 31, 23, 59, 59), 2, [], []),
    ]
    got = sorted((r.arrival_seq, r.date, r.hour) for r in partition_keys(_books(spark, rows)).collect())
    assert got == [(1, "2026-07-13", "10"), (2, "2026-12-31", "23")]


def test_crossed_and_empty_books_are_reported(spark):
    from depthbook.operators.checks import crossed_books

    d = Decimal
    rows = [
        ("okx", "A-B", 1, 1, 1, 1, _ns(2026, 3, 2, 6), 1, [(d("100"), d("1"))], [(d("101"), d("1"))]),
        ("okx", "A-B", 2, 1, 1, 1, _ns(2026, 3, 2, 6), 2, [(d("100"), d("1"))], [(d("100"), d("0"))]),
        ("okx", "A-B", 3, 1, 1, 1, _ns(2026, 3, 2, 6), 3, [(d("100"), d("1"))], []),
        ("okx", "A-B", 4, 1, 1, 1, _ns(2026, 3, 2, 6), 4, [], []),
    ]
    got = sorted((r.arrival_seq, r.problem) for r in crossed_books(flatten_book(_books(spark, rows), 2)).collect())
    assert got == [(2, "CROSSED"), (3, "EMPTY_SIDE"), (4, "EMPTY_SIDE")]


COLUMNS = ["exchange", "symbol", "date", "hour", "ts_wall_ns", "last_applied_id", "bid_price_0", "ask_qty_19"]


def _rows(lake):
    return sorted(map(repr, lake.select(COLUMNS).collect()))


def _files(lake):
    found = glob.glob(os.path.join(lake, "exchange=*", "*", "*", "*", "*.parquet"))
    return {f: os.path.getmtime(f) for f in found}
