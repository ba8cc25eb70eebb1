"""Fixed schemas shared by every job.

Prices and quantities are exact decimals, never floats. Sequence ids are longs.
``ts_local_ns`` is a monotonic receive clock (durations only) and ``ts_wall_ns``
is the epoch-nanosecond receive time that drives partitioning.
"""

from __future__ import annotations

from pyspark.sql import types as T

#: Exact decimal used for every price and quantity, in memory and on disk.
DEC = T.DecimalType(18, 8)
#: One price level.
LEVEL = T.StructType([T.StructField("price", DEC), T.StructField("qty", DEC)])
#: A list of price levels, best first when it describes a book.
LEVELS = T.ArrayType(LEVEL)

#: Instrument key: symbols keep their venue spelling and are never merged.
KEY = ["exchange", "symbol"]

#: Default number of levels per side written after every applied message.
DEFAULT_DEPTH = 20

#: Value recorded in the lake's column metadata under ``schema_version``.
LAKE_SCHEMA_VERSION = "3"

FRAMES = T.StructType(
    [
        T.StructField("capture_id", T.LongType(), False),
        T.StructField("exchange", T.StringType(), False),
        T.StructField("symbol", T.StringType(), False),
        T.StructField("arrival_seq", T.LongType(), False),
        T.StructField("channel", T.StringType(), False),
        T.StructField("ts_local_ns", T.LongType(), False),
        T.StructField("ts_wall_ns", T.LongType(), False),
        T.StructField("ingested_at", T.TimestampType(), False),
        T.StructField("payload", T.StringType(), True),
    ]
)

APPLY_TIMES = T.StructType(
    [
        T.StructField("exchange", T.StringType(), False),
        T.StructField("symbol", T.StringType(), False),
        T.StructField("arrival_seq", T.LongType(), False),
        T.StructField("ts_applied_ns", T.LongType(), False),
    ]
)

LOG_LINES = T.StructType(
    [
        T.StructField("line_id", T.LongType(), False),
        T.StructField("host", T.StringType(), False),
        T.StructField("shipped_at", T.TimestampType(), False),
        T.StructField("line", T.StringType(), False),
    ]
)

METRIC_SAMPLES = T.StructType(
    [
        T.StructField("metric", T.StringType(), False),
        T.StructField("exchange", T.StringType(), True),
        T.StructField("symbol", T.StringType(), True),
        T.StructField("host", T.StringType(), False),
        T.StructField("ts", T.TimestampType(), False),
        T.StructField("value", T.DoubleType(), False),
    ]
)

INSTRUMENTS = T.StructType(
    [
        T.StructField("instrument_id", T.LongType(), False),
        T.StructField("exchange", T.StringType(), False),
        T.StructField("symbol", T.StringType(), False),
        T.StructField("base_asset", T.StringType(), True),
        T.StructField("quote_asset", T.StringType(), False),
        T.StructField("depth_levels", T.IntegerType(), False),
        T.StructField("enabled", T.BooleanType(), False),
    ]
)

VENUES = T.StructType(
    [
        T.StructField("exchange", T.StringType(), False),
        T.StructField("ws_url", T.StringType(), False),
        T.StructField("rest_snapshot_url", T.StringType(), True),
        T.StructField("watchdog_timeout_s", T.DoubleType(), True),
        T.StructField("ping_interval_s", T.DoubleType(), True),
        T.StructField("pong_timeout_s", T.DoubleType(), True),
        T.StructField("snapshot_levels", T.IntegerType(), False),
        T.StructField("heartbeat_interval_s", T.DoubleType(), False),
        T.StructField("snapshot_retry_limit", T.IntegerType(), False),
        T.StructField("reconnect_budget", T.IntegerType(), False),
    ]
)

_LEVELS_DDL = "array<struct<price:decimal(18,8),qty:decimal(18,8)>>"
#: Tables written beside the lake, in folders per instrument. Symbols such as 007 stay text.
MESSAGES = (
    "exchange string, symbol string, arrival_seq bigint, kind string, prev_id bigint, final_id bigint, "
    f"bids {_LEVELS_DDL}, asks {_LEVELS_DDL}, ts_exchange_ms bigint, ts_local_ns bigint, ts_wall_ns bigint"
)
VERDICTS = (
    "exchange string, symbol string, arrival_seq bigint, kind string, status string, book_state string, last_applied_id bigint, "
    "session bigint, epoch bigint, buffer_size bigint, expected_prev_id bigint, ts_wall_ns bigint"
)
#: Where an instrument's sequencer and book stood after a message.
STATES = (
    "exchange string, symbol string, last_seq bigint, book_state string, last_applied_id bigint, session bigint, epoch bigint, "
    f"bids {_LEVELS_DDL}, asks {_LEVELS_DDL}"
)
REJECTS = "exchange string, symbol string, arrival_seq bigint, ts_wall_ns bigint, reason string, raw_truncated string"

#: Header columns of a lake file, in file order, before the level pairs.
LAKE_HEADER = ["ts_exchange_ms", "ts_local_ns", "ts_wall_ns", "last_applied_id"]
#: Folder keys of the lake, outermost first.
LAKE_KEYS = ["exchange", "symbol", "date", "hour"]


def lake_level_columns(depth: int = DEFAULT_DEPTH) -> list[str]:
    """Flat level columns in file order: ask pairs, then bid pairs, zero-based."""
    if depth <= 0:
        raise ValueError("depth must be positive")
    cols: list[str] = []
    for side in ("ask", "bid"):
        for i in range(depth):
            cols += [f"{side}_price_{i}", f"{side}_qty_{i}"]
    return cols


def lake_file_schema(depth: int = DEFAULT_DEPTH) -> T.StructType:
    """Columns stored inside each lake file (the keys live only in the path)."""
    fields = [
        T.StructField("ts_exchange_ms", T.LongType(), True),
        T.StructField("ts_local_ns", T.LongType(), True),
        T.StructField("ts_wall_ns", T.LongType(), True),
        T.StructField("last_applied_id", T.LongType(), True),
    ]
    fields += [T.StructField(c, DEC, True) for c in lake_level_columns(depth)]
    return T.StructType(fields)


def lake_read_schema(depth: int = DEFAULT_DEPTH) -> T.StructType:
    """File columns plus the four path keys, all keys read as text."""
    return T.StructType(
        lake_file_schema(depth).fields
        + [T.StructField(k, T.StringType(), True) for k in LAKE_KEYS]
    )
