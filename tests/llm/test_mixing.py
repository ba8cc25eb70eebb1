"""Mixing: targets by plain resharing, words taken, and the order of the schedule."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest

from depthbook.llm import mixing
from depthbook.llm.tables import written


def plain_targets(sizes):
    names = sorted((s for s in sizes if s is not None), key=lambda s: s.encode()) + [None] * (None in sizes)
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(names)}
    left, target = 1.5 * sum(sizes.values()), {}
    while True:
        free = [s for s in names if s not in target]
        share = left / max(1, sum(weight[s] for s in free))
        full = [s for s in free if weight[s] * share > 2 * sizes[s]]
        if not full:
            return target | {s: weight[s] * share for s in free}
        for s in full:
            target[s] = 2 * sizes[s]
            left -= target[s]


def test_every_stretch_of_the_schedule_keeps_the_proportions(spark):
    sizes = spark.createDataFrame([("a", 900_000), ("b", 2_000_000), ("c", 5_000_000), ("d", 10)], "source string, source_size long")
    sources = mixing.source_targets(sizes)
    share = {r.source_no: r.high - r.low for r in sources.collect()}
    rows = sorted(mixing.schedule(sources).collect())
    assert [r.slot for r in rows] == list(range(len(rows)))
    blocks = defaultdict(list)
    for r in rows:
        blocks[r.source_no].append(r.block)
    for r in sources.collect():
        assert sorted(blocks[r.source_no]) == list(range(-(-round(r.target) // mixing.BLOCK_WORDS)))
    for first in range(0, len(rows) - 500, 500):
        seen = Counter(r.source_no for r in rows[first : first + 500])
        assert all(abs(seen[s] - 500 * share[s]) <= 5 for s in share)


def test_a_hundred_thousand_sources(spark):
    """Every web domain may be a source."""
    sizes = spark.range(100_000).selectExpr("cast(id as string) as source", "1500 + id % 7 as source_size")
    sources = written(mixing.source_targets(sizes), "sources")
    rows = written(mixing.schedule(sources), "schedule")
    needed = sources.selectExpr("sum(ceil(round(target) / %d))" % mixing.BLOCK_WORDS).first()[0]
    assert rows.count() == rows.select("slot").distinct().count() == needed
