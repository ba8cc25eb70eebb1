"""Which documents a classifier may learn from, and which are held out to measure it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HELD_OUT_ONE_IN = 5


def held_out(doc_id: Column) -> Column:
    """True for the fifth of all documents that no model learns from; a null id counts as held out."""
    remainder = F.crc32(doc_id.cast("string").cast("binary")) % HELD_OUT_ONE_IN
    return F.coalesce(remainder == 0, F.lit(True))


def training_texts(docs: DataFrame, labels: DataFrame, target: str, max_rows: int) -> DataFrame:
    """``doc_id``, ``text`` and ``label`` (0 or 1) of at most ``max_rows`` labelled ids.

    The ids are drawn by a hash, so reruns agree. Held-out ids and null labels never
    take part. At most ``max_rows`` narrow rows are broadcast to find their texts.
    """
    usable = labels.filter(F.col("doc_id").isNotNull() & F.col(target).isNotNull() & ~held_out(F.col("doc_id")))
    drawn = (
        usable.groupBy("doc_id")
        .agg(F.max(target).cast("int").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_rows)
    )
    return docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id")
