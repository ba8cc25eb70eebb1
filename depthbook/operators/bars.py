"""Minute bars of the mid price, from the books' best bid and ask."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depthbook.functions.clocks import NS_PER_S, floor_div
from depthbook.operators.sequence import KEY, SLICE_SPAN, running_max

NS_PER_MINUTE = 60 * NS_PER_S


def quotes(books: DataFrame, verdicts: DataFrame, span: int = SLICE_SPAN) -> DataFrame:
    """Mid price and spread after every applied message, with the time for which they stood.

    A quote stands from its message's receipt until the instrument's next message that
    changes or ends the book, or else until its last message. Books with an empty side give
    no quote. A quote whose end is not after its start never stood, and is left out.
    """
    changes = verdicts.filter(F.col("status").isin("APPLIED", "GAP_DETECTED", "RESET"))
    # Seen backwards, the next change is the latest one before.
    backwards = changes.select(*KEY, "arrival_seq", "ts_wall_ns", (-F.col("arrival_seq")).alias("back"))
    ends = running_max(backwards, F.struct("back", "ts_wall_ns"), "back", "next", before=1, span=span)
    last = verdicts.groupBy(*KEY).agg(F.max_by("ts_wall_ns", "arrival_seq").alias("last_ns"))
    ends = ends.join(last, KEY).select(*KEY, "arrival_seq", F.coalesce("next.ts_wall_ns", "last_ns").alias("end_ns"))
    bid, ask = F.get("bids", F.lit(0))["price"], F.get("asks", F.lit(0))["price"]
    best = books.select(
        *KEY, "arrival_seq", F.col("ts_wall_ns").alias("start_ns"),
        ((bid + ask) * F.expr("0.5BD")).cast("decimal(19,9)").alias("mid"), (ask - bid).alias("spread"),
    )
    return best.filter(F.col("mid").isNotNull()).join(ends, [*KEY, "arrival_seq"]).filter("end_ns > start_ns")


def quote_bars(quotes: DataFrame) -> DataFrame:
    """Open, high, low and close of the mid price in every UTC minute in which a quote
    stood, the seconds for which one did, and the spread averaged over that time."""
    last_minute = F.expr(f"(end_ns - 1) div {NS_PER_MINUTE}")
    minutes = quotes.withColumn("m", F.explode(F.sequence(floor_div("start_ns", NS_PER_MINUTE), last_minute)))
    begins = F.col("m") * NS_PER_MINUTE
    stood = F.least("end_ns", begins + NS_PER_MINUTE) - F.greatest("start_ns", begins)
    bars = minutes.withColumn("stood_ns", stood).groupBy(*KEY, "m").agg(
        F.min_by("mid", "arrival_seq").alias("open"),
        F.max("mid").alias("high"),
        F.min("mid").alias("low"),
        F.max_by("mid", "arrival_seq").alias("close"),
        F.sum(F.col("spread") * F.col("stood_ns").cast("decimal(11,0)")).cast("double").alias("spread_ns"),
        F.sum("stood_ns").alias("stood_ns"),
    )
    return bars.select(
        *KEY, F.timestamp_seconds(F.col("m") * 60).alias("minute"), "open", "high", "low", "close",
        (F.col("spread_ns") / F.col("stood_ns")).alias("avg_spread"), (F.col("stood_ns") / NS_PER_S).alias("quoted_s"),
    )
