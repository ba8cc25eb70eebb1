"""Builders for small message tables used by the tests, and the place of the test data.

The folder holding sf0.001, sf0.01 and sf0.1 comes from TEST_DATA_DIR.
"""

from __future__ import annotations

import os
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

MESSAGE_DDL = (
    "exchange string, symbol string, arrival_seq bigint, kind string, prev_id bigint, final_id bigint, "
    "bids array<struct<price:decimal(18,8),qty:decimal(18,8)>>, "
    "asks array<struct<price:decimal(18,8),qty:decimal(18,8)>>, "
    "ts_exchange_ms bigint, ts_local_ns bigint, ts_wall_ns bigint"
)


def data_dir(scale: str = "sf0.001") -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def lv(spec: str) -> tuple[str, list[tuple[Decimal, Decimal]]]:
    """'b100=2' -> ('b', [(100, 2)])."""
    side = spec[0]
    price, qty = spec[1:].split("=")
    return side, [(Decimal(price), Decimal(qty))]


def _levels(specs: tuple[str, ...]):
    bids, asks = [], []
    for s in specs:
        side, lvls = lv(s)
        (bids if side == "b" else asks).extend(lvls)
    return bids, asks


def S(final: int, *levels: str):
    b, a = _levels(levels)
    return ("snapshot", None, final, b, a)


def D(prev: int, final: int, *levels: str):
    b, a = _levels(levels)
    return ("diff", prev, final, b, a)


R = ("reset", None, None, None, None)


def messages_df(spark: SparkSession, items, exchange: str = "binance", symbol: str = "TESTUSDT") -> DataFrame:
    rows = []
    for i, (kind, prev, final, bids, asks) in enumerate(items, start=1):
        rows.append((exchange, symbol, i, kind, prev, final, bids, asks, None, 1000 + i, 1_700_000_000_000_000_000 + i * 1_000_000_000))
    return spark.createDataFrame(rows, MESSAGE_DDL)
