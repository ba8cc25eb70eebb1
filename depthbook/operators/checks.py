"""Data checks over rebuilt books and the lake: invariants, reconciliation, audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from depthbook.functions.clocks import NS_PER_HOUR
from depthbook.operators.book import book_at_markers
from depthbook.schemas import DEFAULT_DEPTH
from depthbook.sources.scratch import written


def crossed_books(flat: DataFrame) -> DataFrame:
    """Book rows whose best ask is not above the best bid (CROSSED, equal prices
    fail) or that lack a best level on one or both sides (EMPTY_SIDE)."""
    bid, ask = F.col("bid_price_0"), F.col("ask_price_0")
    problem = F.when(bid.isNull() | ask.isNull(), F.lit("EMPTY_SIDE")).when(ask <= bid, F.lit("CROSSED"))
    return flat.select("exchange", "symbol", "arrival_seq", "bid_price_0", "ask_price_0", problem.alias("problem")).filter(
        F.col("problem").isNotNull()
    )


def _snapshot_levels(snapshots: DataFrame) -> DataFrame:
    """Every price of each snapshot's sides; a repeated price keeps its last entry."""
    sides = F.array(
        F.struct(F.lit("bid").alias("side"), F.col("bids").alias("levels")),
        F.struct(F.lit("ask").alias("side"), F.col("asks").alias("levels")),
    )
    lv = snapshots.select("exchange", "symbol", "snapshot_seq", F.explode(sides).alias("s")).select(
        "exchange", "symbol", "snapshot_seq", "s.side", F.posexplode("s.levels").alias("pos", "l")
    )
    return lv.groupBy("exchange", "symbol", "snapshot_seq", "side", F.col("l.price").alias("price")).agg(
        F.max_by("l.qty", "pos").alias("snapshot_qty")
    )


def _snapshot_top(snapshots: DataFrame, n: int) -> DataFrame:
    """Best ``n`` levels per side of each snapshot."""
    order = F.when(F.col("side") == "bid", -F.col("price")).otherwise(F.col("price"))
    w = Window.partitionBy("exchange", "symbol", "snapshot_seq", "side").orderBy(order)
    return _snapshot_levels(snapshots).withColumn("r", F.row_number().over(w)).filter(F.col("r") <= n).drop("r")


def _live_snapshots(run: DataFrame) -> DataFrame:
    """Snapshots that arrived while the book was LIVE; those with the checkpoint's id can be checked."""
    return run.filter((F.col("row_type") == "verdict") & (F.col("status") == "SNAPSHOT_WHILE_LIVE")).select(
        "exchange", "symbol", "epoch", F.col("arrival_seq").alias("snapshot_seq"), F.col("final_id").alias("snapshot_id"), "last_applied_id"
    )


def _books_before(messages: DataFrame, run: DataFrame, checked: DataFrame) -> DataFrame:
    """The rebuilt book just before each checked snapshot, price by price.

    The fold emits it at a marker placed at the snapshot, which itself writes nothing while LIVE.
    """
    markers = checked.select("exchange", "symbol", "epoch", F.col("snapshot_seq").alias("eff_seq"), F.col("snapshot_seq").alias("tag"))
    return book_at_markers(messages, run, markers).select(
        "exchange", "symbol", F.col("tag").alias("snapshot_seq"), "side", "price", F.col("qty").alias("book_qty")
    )


def reconcile_full_depth(messages: DataFrame, run: DataFrame, venues: DataFrame) -> DataFrame:
    """Compare whole rebuilt books with the snapshots that :func:`reconcile` checks, a row per snapshot and side.

    A venue sends at most ``snapshot_levels`` levels a side. A snapshot that has so many
    tells nothing of prices beyond its last one, and a book that such a snapshot opened
    lacks them; these prices are left out. Of the rest, ``compared`` counts all,
    ``missing`` those that only the snapshot has, ``extra`` those that only the book has,
    and ``differing`` those with unequal quantities; ``first_price`` is the best of these.
    """
    checked = _live_snapshots(run).filter(F.col("snapshot_id") == F.col("last_applied_id"))
    key = ["exchange", "symbol", "snapshot_seq"]
    snapshots = messages.filter(F.col("kind") == "snapshot").select("exchange", "symbol", F.col("arrival_seq").alias("snapshot_seq"), "bids", "asks")
    shown = snapshots.join(venues.select("exchange", "snapshot_levels"), "exchange")
    # How far each side reaches: null if it is shown whole.
    last_bid = F.when(F.size("bids") >= F.col("snapshot_levels"), F.array_min("bids.price"))
    last_ask = F.when(F.size("asks") >= F.col("snapshot_levels"), F.array_max("asks.price"))
    reach = shown.select(*key, last_bid.alias("last_bid"), last_ask.alias("last_ask"))
    opened = reach.select("exchange", "symbol", F.col("snapshot_seq").alias("epoch"), F.col("last_bid").alias("opening_bid"), F.col("last_ask").alias("opening_ask"))
    sides = F.array(
        F.struct(F.lit("bid").alias("side"), F.greatest("last_bid", "opening_bid").alias("last_price")),
        F.struct(F.lit("ask").alias("side"), F.least("last_ask", "opening_ask").alias("last_price")),
    )
    rows = checked.join(reach, key).join(opened, ["exchange", "symbol", "epoch"]).select(*key, F.inline(sides))

    levels = _snapshot_levels(snapshots.join(checked.select(*key), key, "left_semi"))
    both = _books_before(messages, run, checked).withColumn("in_book", F.lit(True)).join(levels.withColumn("in_snapshot", F.lit(True)), [*key, "side", "price"], "full_outer")
    is_bid = F.col("side") == "bid"
    told = F.col("last_price").isNull() | F.when(is_bid, F.col("price") >= F.col("last_price")).otherwise(F.col("price") <= F.col("last_price"))
    missing, extra = told & F.col("in_book").isNull() & F.col("in_snapshot"), told & F.col("in_snapshot").isNull() & F.col("in_book")
    differing = told & (F.col("book_qty") != F.col("snapshot_qty"))
    wrong = F.when(F.coalesce(missing, F.lit(False)) | F.coalesce(extra, F.lit(False)) | F.coalesce(differing, F.lit(False)), F.col("price"))
    return (
        rows.join(both, [*key, "side"], "left")
        .groupBy(*key, "side")
        .agg(
            F.count_if(told & F.col("price").isNotNull()).alias("compared"),
            F.count_if(missing).alias("missing"),
            F.count_if(extra).alias("extra"),
            F.count_if(differing).alias("differing"),
            F.when(is_bid, F.max(wrong)).otherwise(F.min(wrong)).alias("first_price"),
        )
    )


def reconcile(messages: DataFrame, run: DataFrame, n: int = DEFAULT_DEPTH) -> tuple[DataFrame, DataFrame]:
    """Compare rebuilt books with snapshots that arrived while the book was LIVE.

    A snapshot is checked when its id equals the checkpoint at its arrival; its top
    ``n`` per side is compared with the top ``n`` of the rebuilt book just before it.
    Returns ``(differences, results)``: one difference row per price in either top
    ``n`` whose quantities differ (null where a side lacks the price), and one result
    per snapshot: matched, differs or unchecked. Differences are stored, as the results are
    counted from them: books are rebuilt once for both.
    """
    live_snaps = _live_snapshots(run)
    checked = live_snaps.filter(F.col("snapshot_id") == F.col("last_applied_id"))
    book = _books_before(messages, run, checked)
    order = F.when(F.col("side") == "bid", -F.col("price")).otherwise(F.col("price"))
    ranked = Window.partitionBy("exchange", "symbol", "snapshot_seq", "side").orderBy(order)
    book_levels = book.withColumn("r", F.row_number().over(ranked)).filter(F.col("r") <= n).drop("r")
    snap_msgs = messages.filter(F.col("kind") == "snapshot").join(
        checked.select("exchange", "symbol", F.col("snapshot_seq").alias("arrival_seq")), ["exchange", "symbol", "arrival_seq"], "left_semi"
    ).select("exchange", "symbol", F.col("arrival_seq").alias("snapshot_seq"), "bids", "asks")
    snap_levels = _snapshot_top(snap_msgs, n)
    keys = ["exchange", "symbol", "snapshot_seq", "side", "price"]
    diffs = (
        book_levels.join(snap_levels, keys, "full_outer")
        .filter(~F.col("book_qty").eqNullSafe(F.col("snapshot_qty")))
        .select(*keys, "book_qty", "snapshot_qty")
    )
    diffs = written(messages.sparkSession, diffs, "book_differences")
    n_diff = diffs.groupBy("exchange", "symbol", "snapshot_seq").agg(F.count(F.lit(1)).alias("differences"))
    results = (
        live_snaps.join(n_diff, ["exchange", "symbol", "snapshot_seq"], "left")
        .select(
            "exchange",
            "symbol",
            "snapshot_seq",
            "snapshot_id",
            "last_applied_id",
            F.when(F.col("snapshot_id") != F.col("last_applied_id"), F.lit("unchecked"))
            .when(F.coalesce("differences", F.lit(0)) > 0, F.lit("differs"))
            .otherwise(F.lit("matched"))
            .alias("result"),
            F.coalesce("differences", F.lit(0)).alias("differences"),
        )
    )
    return diffs, results


def hourly_results(results: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Per feed and UTC hour of receipt: how many live snapshots matched, differed or went unchecked."""
    received = verdicts.select("exchange", "symbol", F.col("arrival_seq").alias("snapshot_seq"), "ts_wall_ns")
    hour_start = F.timestamp_seconds(F.expr(f"ts_wall_ns div {NS_PER_HOUR}") * 3600).alias("hour_start")
    return (
        results.join(received, ["exchange", "symbol", "snapshot_seq"])
        .groupBy("exchange", "symbol", hour_start)
        .agg(*(F.count_if(F.col("result") == kind).alias(name) for kind, name in (("matched", "matched"), ("differs", "differing"), ("unchecked", "unchecked"))))
    )
