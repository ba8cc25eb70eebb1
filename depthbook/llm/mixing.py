"""Mix sources to target weights along a low-discrepancy schedule.

Golden-ratio points fall into the sources' shares of the unit interval, so any stretch
of the schedule holds the sources in their proportions. Each source's documents form one
shuffled stream of words, cut into equal blocks; its n-th slot takes the n-th block, and
the stream starts over when it is used up.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from depthbook.llm.tables import written

WEIGHTS = (5, 2, 1)
TOTAL_SHARE = 1.5
MOST_REPEATS = 2
BLOCK_WORDS = 2048
GOLDEN_RATIO = 0.6180339887498949
GRID = 1024
SHUFFLE_SEED = 17


def word_count(text: Column) -> Column:
    """Number of runs of anything but ASCII white space; 0 for null."""
    parts = F.split(text, r"[\x20\x09-\x0D]+")
    ends = (F.element_at(parts, 1) == "").cast("int") + ((F.element_at(parts, -1) == "") & (F.size(parts) > 1)).cast("int")
    return F.coalesce(F.size(parts) - ends, F.lit(0)).cast("long")


def running_start(rows: DataFrame, group: str, bucket: str, order: list[str], amount: str) -> DataFrame:
    """``rows`` with ``start`` (sum of ``amount`` over all earlier rows of the group) and ``rank`` in the bucket.

    Buckets are ordered parts of a group. Their totals are summed up first and the rows
    within each bucket afterwards, so a group of any size spreads over many tasks.
    """
    earlier = Window.partitionBy(group).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    totals = rows.groupBy(group, bucket).agg(F.sum(amount).alias("total"))
    totals = totals.select(group, bucket, F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("before"))
    inside = Window.partitionBy(group, bucket).orderBy(*order)
    sums = F.coalesce(F.sum(amount).over(inside.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    numbered = rows.join(totals, [group, bucket]).withColumn("rank", F.row_number().over(inside))
    return numbered.withColumn("start", F.col("before") + sums).drop("before")


def source_targets(sizes: DataFrame) -> DataFrame:
    """Words that each source gives to the mix: ``source_no``, ``source``, ``source_size``, ``target``, ``low``, ``high``.

    Sources in code point order, null last, weigh 5, 2, 1 and so on again. They share
    TOTAL_SHARE of all words by weight; none gives more than MOST_REPEATS times its own,
    and what it can't give is shared among the others. ``low`` and ``high`` bound its
    part of the unit interval. The table has one row per source, so its windows run in
    one task.
    """
    by_name = Window.orderBy(F.col("source").isNull(), "source")
    everything = Window.partitionBy(F.lit(0))
    weight = F.element_at(F.array(*map(F.lit, WEIGHTS)), F.col("source_no") % len(WEIGHTS) + 1)
    sources = sizes.withColumn("source_no", F.row_number().over(by_name) - 1).withColumn("weight", weight)
    sources = sources.withColumn("most", F.lit(float(MOST_REPEATS)) * F.col("source_size"))
    # Sources reach their limit in the order of limit by weight. The level is what a unit
    # of weight gets once all sources before have reached theirs; the highest one holds.
    by_limit = Window.orderBy(F.col("most") / F.col("weight"), "source_no")
    before = F.coalesce(F.sum("most").over(by_limit.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    # From the sum of all, since a window up to the last row would add up anew at every row.
    weights_left = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(by_limit.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    wanted = F.lit(TOTAL_SHARE) * F.sum("source_size").over(everything)
    sources = sources.withColumn("level", (wanted - before) / weights_left)
    sources = sources.withColumn("target", F.least("most", F.max("level").over(everything) * F.col("weight")))
    total = F.greatest(F.sum("target").over(everything), F.lit(1.0))
    high = F.sum("target").over(by_name.rowsBetween(Window.unboundedPreceding, Window.currentRow)) / total
    sources = sources.withColumn("high", high)
    low = F.coalesce(F.lag("high").over(by_name), F.lit(0.0))
    return sources.select("source_no", "source", "source_size", "target", low.alias("low"), "high")


def schedule(sources: DataFrame) -> DataFrame:
    """``slot``, ``source_no``, ``block``: which block of which source comes when.

    Every source gets exactly the slots that its target needs. The points give each
    nearly that many; the few slots too many of some sources go to the others.
    """
    needed = sources.select("source_no", "low", "high", F.ceil(F.round("target") / BLOCK_WORDS).alias("blocks"))
    slots, parts = needed.agg(F.coalesce(F.sum("blocks"), F.lit(0)), F.count("*")).first()
    # With as many cells as sources, a cell meets few of them on average.
    grid = max(GRID, parts)
    point = (F.col("slot") + 1) * GOLDEN_RATIO
    points = sources.sparkSession.range(slots).withColumnRenamed("id", "slot").withColumn("point", point - F.floor(point))
    points = points.withColumn("cell", F.floor(F.col("point") * grid))
    cells = F.sequence(F.floor(F.col("low") * grid), F.least(F.floor(F.col("high") * grid), F.lit(grid - 1)))
    shares = needed.filter("high > low").withColumn("cell", F.explode(cells))
    inside = (F.col("point") >= F.col("low")) & (F.col("point") < F.col("high"))
    drawn = points.join(shares, "cell").filter(inside).select("slot", "source_no", "blocks", F.lit(1).alias("one"), F.shiftright("slot", 16).alias("stretch"))
    ranked = running_start(drawn, "source_no", "stretch", ["slot"], "one").withColumnRenamed("start", "block")
    fitting = ranked.filter("block < blocks").select("slot", "source_no", "block")

    given = drawn.groupBy("source_no").agg(F.count("*").alias("given"))
    short = needed.join(given, "source_no", "left").withColumn("given", F.coalesce("given", F.lit(0))).filter("given < blocks")
    missing = short.select("source_no", F.explode(F.sequence(F.col("given"), F.col("blocks") - 1)).alias("block"))
    missing = missing.withColumn("turn", F.row_number().over(Window.orderBy("block", "source_no")))
    over = ranked.filter("block >= blocks").select("slot")
    rounding = points.join(drawn, "slot", "left_anti").select("slot")
    spare = over.union(rounding).withColumn("turn", F.row_number().over(Window.orderBy("slot")))
    return fitting.union(spare.join(missing, "turn").select("slot", "source_no", "block"))


def mixed_parts(sized: DataFrame) -> DataFrame:
    """``sized`` (``source``, ``size``, ``order``, other columns) with the schedule's use of each row.

    One row for every block that takes words of a document: ``slot``, and ``from_word``
    and ``to_word`` within the document. A row that no block takes appears once, with
    nulls there. ``source_no``, ``bucket`` and ``rank`` name a row; ``source_size`` and
    ``target`` are those of its source.
    """
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = written(source_targets(totals), "sources")
    placed = sized.join(sources.withColumnRenamed("source", "name"), F.col("source").eqNullSafe(F.col("name"))).drop("name", "low", "high")
    placed = placed.withColumn("bucket", F.shiftright("order", 52))
    placed = running_start(placed, "source_no", "bucket", ["order"], "size")
    limit = F.round("target").cast("long")
    rounds = F.filter(F.sequence(F.lit(0), F.lit(MOST_REPEATS - 1)), lambda r: r * F.col("source_size") + F.col("start") < limit)
    used = placed.withColumn("round", F.explode_outer(F.when(F.col("size") > 0, rounds)))
    used = used.withColumn("begin", F.col("round") * F.col("source_size") + F.col("start"))
    used = used.withColumn("finish", F.least(F.col("begin") + F.col("size"), limit))
    blocks = F.sequence(F.floor(F.col("begin") / BLOCK_WORDS), F.floor((F.col("finish") - 1) / BLOCK_WORDS))
    used = used.withColumn("block", F.explode_outer(blocks))
    from_word = F.greatest("begin", F.col("block") * BLOCK_WORDS) - F.col("begin")
    to_word = F.least("finish", (F.col("block") + 1) * BLOCK_WORDS) - F.col("begin")
    used = used.withColumn("from_word", from_word).withColumn("to_word", to_word)
    return used.join(schedule(sources), ["source_no", "block"], "left").drop("begin", "finish", "round", "start", "block")


def _sized(docs: DataFrame) -> DataFrame:
    """The narrow columns that mixing needs, with a shuffled order of documents."""
    text_hash = F.xxhash64("text")
    return written(
        docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), text_hash.alias("text_hash"), F.xxhash64(F.lit(SHUFFLE_SEED), "doc_id", text_hash).alias("order")),
        "sizes",
    )


def words_taken(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``size``, ``source_size``, ``target`` and ``taken`` (words in the mix) for every row.

    Repeats count. A null text has no words, a null source is a source of its own, and
    repeated rows count each. Other columns are ignored.
    """
    parts = mixed_parts(_sized(docs))
    row = ["source_no", "bucket", "rank", "doc_id", "size", "source_size", "target"]
    taken = F.coalesce(F.sum(F.when(F.col("slot").isNotNull(), F.col("to_word") - F.col("from_word"))), F.lit(0))
    return parts.groupBy(*row).agg(taken.alias("taken")).select("doc_id", "size", "source_size", "target", "taken")


def mix(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` as often as the mix takes them, all columns unchanged.

    Documents stay whole: one comes along wherever a block takes its first word, so a
    source may exceed its target by part of one document. Documents without words are
    never drawn.
    """
    key = ["doc_id", "text_hash", "source"]
    draws = mixed_parts(_sized(docs)).filter("slot is not null and from_word = 0").groupBy(*key).agg(F.count("*").cast("int").alias("times"))
    draws = draws.select(*(F.col(k).alias(f"drawn_{k}") for k in key), "times")
    rows = docs.select(F.struct("*").alias("row"), "doc_id", F.xxhash64("text").alias("text_hash"), "source")
    same = [F.col(k).eqNullSafe(F.col(f"drawn_{k}")) for k in ("text_hash", "doc_id", "source")]
    drawn = rows.dropDuplicates(key).join(draws, same)
    return drawn.withColumn("copy", F.explode(F.sequence(F.lit(1), "times"))).select("row.*")
