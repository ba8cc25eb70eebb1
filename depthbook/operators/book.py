"""Books: level writes, merged books, top levels and the top-N row per applied message.

Two ways to the same book:

* **Declarative** (:func:`level_changes`, :func:`merge_levels`, :func:`full_book`,
  :func:`top_levels`, :func:`book_as_of`): explode the accepted messages into
  level writes and keep the last write per price with ``max_by``. Good for
  full-depth books at a few points in time.
* **Fold** (:func:`reconstruct_books`): one top-N row after *every* applied
  message. Each epoch (an accepted snapshot up to the gap or reset that ends it) is
  an independent group folded in an ``applyInArrow`` task, so a busy instrument's
  history spreads over as many tasks as it has epochs.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from depthbook.functions.clocks import utc_date_key, utc_hour_key
from depthbook.operators import folds
from depthbook.operators.sequence import running_max
from depthbook.schemas import DEC, DEFAULT_DEPTH
from depthbook.sources.scratch import written
from depthbook.sources.tables import existing_table

KEY = ["exchange", "symbol"]

BOOK_ROW_COLUMNS = [
    "exchange",
    "symbol",
    "arrival_seq",
    "epoch",
    "ts_exchange_ms",
    "ts_local_ns",
    "ts_wall_ns",
    "last_applied_id",
    "bids",
    "asks",
]


def _check_depth(depth: int) -> int:
    if int(depth) <= 0:
        raise ValueError("depth must be positive")
    return int(depth)


def apply_plan(run: DataFrame) -> DataFrame:
    """Which messages write into which epoch's book, and in what order.

    One row per write-carrying message: ``eff_seq`` is the arrival_seq of the book
    row it contributes to (the snapshot's, for diffs replayed onto it) and ``sub``
    orders writes within it (0 for the message itself, then replay order). Writes
    of snapshots whose replay broke are left out.
    """
    # Verdict rows of APPLIED messages and replay rows of APPLIED snapshots, read
    # in one pass over the sequencer output.
    return run.filter(F.col("status") == "APPLIED").select(
        "exchange",
        "symbol",
        "arrival_seq",
        "epoch",
        F.coalesce(F.col("snapshot_seq"), F.col("arrival_seq")).alias("eff_seq"),
        F.coalesce(F.col("replay_order"), F.lit(0).cast("bigint")).alias("sub"),
    )


def _scaled(levels: Column) -> Column:
    """Levels as integers scaled by 10^8 (exact for decimal(18,8)), computed in the JVM."""
    scale = F.lit(folds.SCALE).cast("decimal(9,0)")
    return F.transform(
        levels,
        lambda x: F.struct((x["price"] * scale).cast("bigint").alias("p"), (x["qty"] * scale).cast("bigint").alias("q")),
    )


def epoch_writes(messages: DataFrame, run: DataFrame) -> DataFrame:
    """Messages joined to their place in an epoch's apply order, levels scaled.

    Both sides grow with the input, so the join is a sort-merge join on
    (instrument, arrival_seq): no side is broadcast on an estimate.
    """
    plan = apply_plan(run).hint("merge")
    return messages.join(plan, ["exchange", "symbol", "arrival_seq"]).select(
        "exchange",
        "symbol",
        "epoch",
        "eff_seq",
        "sub",
        (F.col("kind") == "snapshot").alias("is_snapshot"),
        "final_id",
        "ts_exchange_ms",
        "ts_local_ns",
        "ts_wall_ns",
        _scaled(F.col("bids")).alias("bids_s"),
        _scaled(F.col("asks")).alias("asks_s"),
    )


#: Span of arrival_seq folded by one task within an epoch. A longer epoch is cut
#: into slices of this span, each seeded with the book as it stood at its start.
SLICE_SPAN = 1 << 20


def _slice_of(col: str, span: int) -> Column:
    if not span:
        return F.lit(0).cast("bigint")
    return F.expr(f"(`{col}` - pmod(`{col}`, {int(span)})) div {int(span)}")


def slice_seeds(writes: DataFrame, span: int) -> DataFrame:
    """The full book at the start of every slice after the first of each epoch that
    spans several slices, as one seed row per (instrument, epoch, slice).

    A level write is the latest for its price at the start of slice s when it was
    written in an earlier slice and the next write of that price comes in slice s or
    later. Each write therefore lands in the seeds of the slices it spans; writes
    overwritten within their own slice land in none. Deletes seed nothing.
    """
    keys = ["exchange", "symbol", "epoch"]
    # Extents come from the id columns only; when no epoch spans two slices the
    # join below is empty and adaptive execution drops the whole seed branch.
    extents = (
        writes.select(*keys, _slice_of("eff_seq", span).alias("slice"))
        .groupBy(*keys)
        .agg(F.min("slice").alias("lo"), F.max("slice").alias("hi"))
        .filter(F.col("hi") > F.col("lo"))
    )
    long_epochs = writes.join(extents, keys).withColumn("slice", _slice_of("eff_seq", span))
    sides = F.array(
        F.struct(F.lit("bid").alias("side"), F.col("bids_s").alias("levels")),
        F.struct(F.lit("ask").alias("side"), F.col("asks_s").alias("levels")),
    )
    lv = long_epochs.select(*keys, "hi", "slice", "eff_seq", "sub", "is_snapshot", F.explode(sides).alias("s")).select(
        *keys, "hi", "slice", "eff_seq", "sub", "is_snapshot", "s.side", F.posexplode("s.levels").alias("pos", "l")
    )
    w = Window.partitionBy(*keys, "side", "l.p").orderBy("eff_seq", "sub", "pos")
    spans = lv.withColumn("next_slice", F.lead("slice").over(w)).filter(F.col("is_snapshot") | (F.col("l.q") != 0))
    last = F.coalesce(F.col("next_slice"), F.col("hi"))
    seeds = spans.filter(last > F.col("slice")).select(
        *keys,
        F.explode(F.sequence(F.col("slice") + 1, last)).alias("slice"),
        "side",
        F.col("l.p").alias("p"),
        F.col("l.q").alias("q"),
    )
    level = F.struct(F.col("p").alias("p"), F.col("q").alias("q"))
    books = seeds.groupBy(*keys, "slice").agg(
        F.collect_list(F.when(F.col("side") == "bid", level)).alias("bids_s"),
        F.collect_list(F.when(F.col("side") == "ask", level)).alias("asks_s"),
    )
    return books.select(
        *keys,
        "slice",
        (F.col("slice") * F.lit(span) - F.lit(1)).alias("eff_seq"),
        F.lit(-1).cast("bigint").alias("sub"),
        F.lit(True).alias("is_snapshot"),
        F.lit(True).alias("is_seed"),
        "bids_s",
        "asks_s",
    )


def spans_slices(run: DataFrame, span: int) -> bool:
    """Whether any epoch's applied messages cross a slice boundary.

    One small aggregate over the sequencer's id columns; when it is false the book
    fold needs no seeds and each epoch is one group.
    """
    if not span:
        return False
    keys = ["exchange", "symbol", "epoch"]
    plan = apply_plan(run).select(*keys, _slice_of("eff_seq", span).alias("slice"))
    crossing = plan.groupBy(*keys).agg((F.max("slice") > F.min("slice")).alias("x")).filter("x")
    return bool(crossing.limit(1).count())


def _fold_epochs(rows: DataFrame, fold_fn, schema: str, span: int = SLICE_SPAN) -> DataFrame:
    """Group rows by epoch slice and run ``fold_fn`` over each group in apply order.

    Slices of long epochs start from a seed row holding the book at their start,
    so a busy instrument's epoch spreads over many tasks.
    """
    rows = rows.withColumn("slice", _slice_of("eff_seq", span)).withColumn("is_seed", F.lit(False))
    if span:
        rows = rows.unionByName(slice_seeds(rows.drop("slice", "is_seed"), span), allowMissingColumns=True)
    n = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Partition by epoch slice, then sort within partitions so every group reaches
    # the fold in apply order; the grouping below reuses this partitioning.
    rows = rows.repartition(n, "exchange", "symbol", "epoch", "slice").sortWithinPartitions(
        "exchange", "symbol", "epoch", "slice", "eff_seq", "sub"
    )

    def fold(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        exchange, symbol, epoch, _ = (k.as_py() for k in key)
        for out in fold_fn(batches):
            n = out.num_rows
            yield (
                out.append_column("exchange", pa.array([exchange] * n, pa.string()))
                .append_column("symbol", pa.array([symbol] * n, pa.string()))
                .append_column("epoch", pa.array([epoch] * n, pa.int64()))
            )

    return rows.groupBy("exchange", "symbol", "epoch", "slice").applyInArrow(
        fold, schema + ", exchange string, symbol string, epoch bigint"
    )


def reconstruct_books(
    messages: DataFrame, run: DataFrame, depth: int = DEFAULT_DEPTH, slice_span: int = SLICE_SPAN, whole_at_end: bool = False
) -> DataFrame:
    """One top-``depth`` book row per APPLIED message of every instrument.

    ``bids`` holds the highest-priced levels and ``asks`` the lowest, best first.
    A snapshot with replayed diffs yields one row, for the book after the replay,
    with the snapshot's own clocks. ``last_applied_id`` is the checkpoint after the
    message. The full book is kept in the fold; depth applies only on output.

    Epochs longer than ``slice_span`` arrival_seq values are folded in seeded
    slices (checked first with :func:`spans_slices`). With ``whole_at_end`` the last row
    of each epoch, or slice of one, has every level.
    """
    depth = _check_depth(depth)
    if not spans_slices(run, slice_span):
        slice_span = 0
    schema = (
        "arrival_seq bigint, ts_exchange_ms bigint, ts_local_ns bigint, ts_wall_ns bigint, "
        "last_applied_id bigint, bids array<struct<price:decimal(18,8),qty:decimal(18,8)>>, "
        "asks array<struct<price:decimal(18,8),qty:decimal(18,8)>>"
    )
    return _fold_epochs(
        epoch_writes(messages, run), lambda batches: folds.book_batches(batches, depth, whole_at_end=whole_at_end), schema, slice_span
    ).select(*BOOK_ROW_COLUMNS)


def minute_requests(verdicts: DataFrame) -> DataFrame:
    """Every whole UTC minute from each instrument's first to last message wall time."""
    minute = 60 * 1_000_000_000
    span = verdicts.groupBy("exchange", "symbol").agg(F.min("ts_wall_ns").alias("lo"), F.max("ts_wall_ns").alias("hi"))
    first = F.expr(f"(lo + pmod(-lo, {minute}))")
    return span.select(
        "exchange",
        "symbol",
        F.explode(
            F.when(first <= F.col("hi"), F.sequence(first, F.col("hi"), F.lit(minute).cast("bigint"))).otherwise(
                F.array().cast("array<bigint>")
            )
        ).alias("at_wall_ns"),
    )


def book_as_of(
    messages: DataFrame, run: DataFrame, requests: DataFrame, slice_span: int = SLICE_SPAN, time_span_ns: int = 3_600_000_000_000
) -> DataFrame:
    """Full-depth book each instrument showed at requested wall times.

    A request at ``at_wall_ns`` sees the last message (by arrival_seq) received at or
    before it. When the book is LIVE after that message the request gets every level
    of the book after it; otherwise (or with no earlier message) no rows. The
    requests ride through the same per-epoch fold as the writes, so each book is
    built once however many requests fall in it. Messages and requests are matched in
    slices of ``time_span_ns``, each a task of its own.
    """
    v = run.filter(F.col("row_type") == "verdict").select(
        "exchange", "symbol", "arrival_seq", "ts_wall_ns", "book_state", "epoch"
    )
    events = v.select(
        "exchange", "symbol", F.col("ts_wall_ns").alias("t"), "arrival_seq", F.lit(None).cast("bigint").alias("at_wall_ns")
    ).unionByName(
        requests.select(
            "exchange", "symbol", F.col("at_wall_ns").alias("t"), F.lit(None).cast("bigint").alias("arrival_seq"), "at_wall_ns"
        )
    )
    # A request sees every message whose wall time is at most its own.
    seen = (
        running_max(events, F.col("arrival_seq"), "t", "seen_seq", span=time_span_ns)
        .filter(F.col("at_wall_ns").isNotNull() & F.col("seen_seq").isNotNull())
        .select("exchange", "symbol", "at_wall_ns", F.col("seen_seq").alias("arrival_seq"))
    )
    live = seen.join(v, ["exchange", "symbol", "arrival_seq"]).filter(F.col("book_state") == "LIVE")
    markers = live.select("exchange", "symbol", "epoch", F.col("arrival_seq").alias("eff_seq"), F.col("at_wall_ns").alias("tag"))
    return book_at_markers(messages, run, markers, slice_span).select(
        "exchange", "symbol", F.col("tag").alias("at_wall_ns"), "side", "price", "qty"
    )


def book_at_markers(messages: DataFrame, run: DataFrame, markers: DataFrame, slice_span: int = SLICE_SPAN) -> DataFrame:
    """Full-depth books at marked points of their epochs.

    ``markers`` has exchange, symbol, epoch, eff_seq and a long ``tag``: the book
    after every write of the epoch up to message ``eff_seq`` is returned as rows
    (exchange, symbol, tag, side, price, qty). Markers ride through the same fold
    as the writes, so each epoch's book is built once however many markers it has.
    """
    if not spans_slices(run, slice_span):
        slice_span = 0
    marker_rows = markers.select(
        "exchange",
        "symbol",
        "epoch",
        "eff_seq",
        F.lit(folds.REQUEST_SUB).cast("bigint").alias("sub"),
        F.lit(False).alias("is_snapshot"),
        F.lit(None).cast("array<struct<p:bigint,q:bigint>>").alias("bids_s"),
        F.lit(None).cast("array<struct<p:bigint,q:bigint>>").alias("asks_s"),
        F.col("tag").alias("at_wall_ns"),
    )
    # Epochs are picked among the ids, so that the levels are not moved once more for it.
    marked = run.join(markers.select("exchange", "symbol", "epoch").distinct(), ["exchange", "symbol", "epoch"], "left_semi")
    writes = epoch_writes(messages, marked).select(
        "exchange", "symbol", "epoch", "eff_seq", "sub", "is_snapshot", "bids_s", "asks_s", F.lit(None).cast("bigint").alias("at_wall_ns")
    )
    out = _fold_epochs(
        writes.unionByName(marker_rows),
        folds.book_at_requests_batches,
        "at_wall_ns bigint, side string, price decimal(18,8), qty decimal(18,8)",
        slice_span,
    )
    return out.select("exchange", "symbol", F.col("at_wall_ns").alias("tag"), "side", "price", "qty")


def flatten_book(books: DataFrame, depth: int = DEFAULT_DEPTH) -> DataFrame:
    """Spread top levels into fixed columns: header, ``ask_price_i``, ``ask_qty_i``
    for i = 0..depth-1, then the bid pairs. Missing levels are null, never zero."""
    depth = _check_depth(depth)
    cols = [
        F.col(c)
        for c in ["exchange", "symbol", "arrival_seq", "ts_exchange_ms", "ts_local_ns", "ts_wall_ns", "last_applied_id"]
    ]
    for side, src in (("ask", "asks"), ("bid", "bids")):
        for i in range(depth):
            lvl = F.get(F.col(src), i)
            cols.append(lvl["price"].cast(DEC).alias(f"{side}_price_{i}"))
            cols.append(lvl["qty"].cast(DEC).alias(f"{side}_qty_{i}"))
    return books.select(*cols)


def flat_slots(flat: DataFrame, header: list[str], depth: int = DEFAULT_DEPTH) -> DataFrame:
    """Show a flat book row slot by slot: one row per side (ask, bid) and level."""
    depth = _check_depth(depth)
    slots = []
    for side in ("ask", "bid"):
        for i in range(depth):
            slots.append(
                F.struct(
                    F.lit(side).alias("side"),
                    F.lit(i).alias("level"),
                    F.col(f"{side}_price_{i}").alias("price"),
                    F.col(f"{side}_qty_{i}").alias("qty"),
                )
            )
    return flat.select(*header, F.explode(F.array(*slots)).alias("slot")).select(
        *header, "slot.side", "slot.level", "slot.price", "slot.qty"
    )


def partition_keys(books: DataFrame) -> DataFrame:
    """UTC date (YYYY-MM-DD) and two-digit hour of each book row's wall receive time,
    by integer division (10:59:59.999999999 is hour 10)."""
    return books.select(
        "exchange", "symbol", "arrival_seq", utc_date_key("ts_wall_ns").alias("date"), utc_hour_key("ts_wall_ns").alias("hour")
    )


# ---------------------------------------------------------------------------------------
# Declarative book: level writes and last-write-wins merges
# ---------------------------------------------------------------------------------------


def level_changes(messages: DataFrame, run: DataFrame, slice_span: int = SLICE_SPAN) -> DataFrame:
    """Level writes of accepted messages in apply order, per epoch.

    For each epoch: the APPLIED snapshot's bids then asks in message order, then each
    replayed diff's, all with ``effective_seq`` the snapshot's arrival_seq; then each
    APPLIED diff's bids then asks with its own arrival_seq. ``is_delete`` marks a
    diff level of quantity 0 (a snapshot's zero is a write of a level).

    ``apply_order`` is a running count of levels over the epoch's messages (one
    narrow row per message) plus each level's position, so no window ever sorts the
    exploded levels themselves, and the levels are moved only once, to their counts. Epochs longer than ``slice_span`` arrival_seq values are
    counted slice by slice.
    """
    n_bids = F.coalesce(F.size("bids"), F.lit(0))
    n_levels = n_bids + F.coalesce(F.size("asks"), F.lit(0))
    message, epoch = [*KEY, "arrival_seq"], [*KEY, "epoch"]
    sliced = spans_slices(run, slice_span)
    sizes = messages.select(*message, n_levels.alias("n")).join(apply_plan(run).hint("merge"), message)
    counts = sizes.select(*epoch, "eff_seq", "sub", "arrival_seq", "n", _slice_of("eff_seq", slice_span if sliced else 0).alias("slice"))
    if sliced:
        counts = written(messages.sparkSession, counts, "level_counts")
    w = Window.partitionBy(*epoch, "slice").orderBy("eff_seq", "sub").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    offsets = counts.withColumn("offset", F.sum("n").over(w) - F.col("n"))
    if sliced:
        earlier = Window.partitionBy(*epoch).orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
        carried = counts.groupBy(*epoch, "slice").agg(F.sum("n").alias("n")).select(*epoch, "slice", F.sum("n").over(earlier).alias("carried"))
        offsets = offsets.join(carried, [*epoch, "slice"]).withColumn("offset", F.col("offset") + F.coalesce("carried", F.lit(0)))
    offsets = offsets.drop("n", "slice", "carried")
    sides = F.array(
        F.struct(F.lit("bid").alias("side"), F.lit(0).alias("base"), F.col("bids").alias("levels")),
        F.struct(F.lit("ask").alias("side"), n_bids.alias("base"), F.col("asks").alias("levels")),
    )
    exploded = (
        messages.join(offsets.hint("merge"), message)
        .select("exchange", "symbol", "epoch", "eff_seq", "kind", "offset", F.explode(sides).alias("s"))
        .select("exchange", "symbol", "epoch", "eff_seq", "kind", "offset", "s.side", "s.base", F.posexplode("s.levels").alias("pos", "lvl"))
    )
    return exploded.select(
        "exchange",
        "symbol",
        "epoch",
        F.col("eff_seq").alias("effective_seq"),
        (F.col("offset") + F.col("base") + F.col("pos") + 1).cast("bigint").alias("apply_order"),
        "side",
        F.col("lvl.price").alias("price"),
        F.col("lvl.qty").alias("qty"),
        ((F.col("kind") == "diff") & (F.col("lvl.qty") == 0)).alias("is_delete"),
    )


def merge_levels(changes: DataFrame, extra_keys: list[str] | None = None) -> DataFrame:
    """Upsert writes into a book: the last write per (epoch, side, price) wins and a
    diff's zero deletes. Idempotent: merging the same writes again changes nothing.

    ``extra_keys`` adds grouping columns (for example a request time). The order of
    writes is ``apply_order``.
    """
    keys = ["exchange", "symbol", "epoch", *(extra_keys or []), "side", "price"]
    last = F.max_by(F.struct("qty", "is_delete"), "apply_order")
    return (
        changes.groupBy(*keys)
        .agg(last.alias("w"))
        .filter(~F.col("w.is_delete"))
        .select(*keys, F.col("w.qty").alias("qty"))
    )


def epoch_final_top(books: DataFrame, n: int = DEFAULT_DEPTH) -> DataFrame:
    """Best ``n`` levels per side of each epoch's final book, from the top-N book rows.

    The book after an epoch's last APPLIED message is its final book, so the last
    row per epoch (``max_by`` with map-side partial aggregation) carries the answer;
    ``books`` must hold at least ``n`` levels a side.
    """
    n = _check_depth(n)
    last = books.groupBy("exchange", "symbol", "epoch").agg(
        F.max_by(F.struct("bids", "asks"), "arrival_seq").alias("b")
    )
    sides = F.array(
        F.struct(F.lit("bid").alias("side"), F.col("b.bids").alias("levels")),
        F.struct(F.lit("ask").alias("side"), F.col("b.asks").alias("levels")),
    )
    return (
        last.select("exchange", "symbol", "epoch", F.explode(sides).alias("s"))
        .select("exchange", "symbol", "epoch", "s.side", F.posexplode("s.levels").alias("pos", "l"))
        .filter(F.col("pos") < n)
        .select(
            "exchange",
            "symbol",
            "epoch",
            "side",
            (F.col("pos") + 1).cast("int").alias("rank"),
            F.col("l.price").alias("price"),
            F.col("l.qty").alias("qty"),
        )
    )


def final_live_epochs(verdicts: DataFrame) -> DataFrame:
    """(exchange, symbol, epoch) of instruments whose last message leaves them LIVE."""
    last = verdicts.groupBy("exchange", "symbol").agg(F.max_by(F.struct("book_state", "epoch"), "arrival_seq").alias("l"))
    return last.filter(F.col("l.book_state") == "LIVE").select("exchange", "symbol", F.col("l.epoch").alias("epoch"))


def full_book(merged: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Full-depth book of every instrument that is LIVE at the end of the input."""
    return merged.join(final_live_epochs(verdicts), ["exchange", "symbol", "epoch"], "left_semi").select(
        "exchange", "symbol", "side", "price", "qty"
    )


def top_levels(merged: DataFrame, n: int = DEFAULT_DEPTH) -> DataFrame:
    """Best ``n`` levels per side of each epoch's final book (bids highest first,
    asks lowest first). Spark plans this as a window group limit."""
    n = _check_depth(n)
    order = F.when(F.col("side") == "bid", -F.col("price")).otherwise(F.col("price"))
    w = Window.partitionBy("exchange", "symbol", "epoch", "side").orderBy(order)
    return (
        merged.withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= n)
        .select("exchange", "symbol", "epoch", "side", F.col("rank").cast("int"), "price", "qty")
    )



def merge_book_table(spark, changes: DataFrame, table_path: str) -> DataFrame:
    """Merge level writes into the persisted book table at ``table_path``.

    The table holds one row per (exchange, symbol, epoch, side, price). Existing
    levels count as writes older than any new one, so the last new write per price
    wins and a new delete removes a level. Merging the same writes twice changes
    nothing. A merged result that replaces a table is checkpointed first, so the
    overwrite never reads the files it is replacing.
    """
    keys = ["exchange", "symbol", "epoch", "side", "price"]
    new = changes.select(*keys, "qty", "is_delete", "apply_order")
    existing = existing_table(spark, table_path)
    if existing is not None:
        held = existing.select(*keys, "qty", F.lit(False).alias("is_delete"), F.lit(0).cast("bigint").alias("apply_order"))
        new = held.unionByName(new)
    merged = merge_levels(new)
    if existing is not None:
        merged = merged.checkpoint(eager=True)
    merged.write.mode("overwrite").option("compression", "zstd").parquet(table_path)
    return spark.read.parquet(table_path)


#: Distances from the best price, in hundredths of a percent.
PROFILE_DISTANCES = (1, 5, 10, 50, 100)


def depth_profile(books: DataFrame, distances: tuple[int, ...] = PROFILE_DISTANCES) -> DataFrame:
    """Levels and quantity within fixed distances of each side's best price.

    ``books`` is the output of :func:`book_as_of`. Distances are compared as exact
    decimals, and the limit itself counts as near. One row per book, side and distance.
    """
    key = ["exchange", "symbol", "at_wall_ns", "side"]
    side = Window.partitionBy(*key)
    best = F.when(F.col("side") == "bid", F.max("price").over(side)).otherwise(F.min("price").over(side))
    gap = F.abs(F.col("price") - F.col("best_price")) * F.lit(10_000)
    near = {d: gap <= F.col("best_price") * F.lit(d) for d in distances}
    rows = books.withColumn("best_price", best).groupBy(*key, "best_price").agg(
        F.count("*").alias("side_levels"),
        *(F.struct(F.count_if(near[d]).alias("levels"), F.sum(F.when(near[d], F.col("qty"))).alias("qty")).alias(f"within_{d}") for d in distances),
    )
    listed = F.array(*(F.struct(F.lit(d).alias("distance_bps"), F.col(f"within_{d}.levels").alias("levels"), F.col(f"within_{d}.qty").alias("qty")) for d in distances))
    found = rows.select(*key, "best_price", "side_levels", F.inline(listed))
    return found.select(*key, "distance_bps", "best_price", "side_levels", "levels", F.coalesce("qty", F.lit(0)).cast("decimal(28,8)").alias("qty"))
