"""Physical plan checks: Python only in the folds, no cross joins, no global windows,
growing joins never broadcast, filters reach the scan."""

from __future__ import annotations

import re

import pytest
from helpers import data_dir

from depthbook.plans import common, queries, reports
from depthbook.sources.frames import read_frames_table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


PLANS = {
    "books": lambda s, d: common.books(s, d),
    "verdicts": lambda s, d: common.verdicts(s, d),
    "level_changes": queries.level_changes,
    "book_as_of": queries.book_as_of,
    "reconcile_books": queries.reconcile_books,
    "feed_heartbeats": reports.feed_heartbeats,
    "latency_report": reports.latency_report,
    "feed_counters": reports.feed_counters,
}


@pytest.mark.parametrize("name", sorted(PLANS))
def test_plan_shape(spark, name):
    plan = _plan(PLANS[name](spark, data_dir("sf0.001")))
    # Python runs only inside the grouped Arrow folds, never row by row.
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    # Every window is partitioned (no single-task global window).
    for spec in re.findall(r"Window \[.*?\], \[(.*?)\], \[", plan):
        assert spec.strip(), f"window without a partition key in {name}"


def test_message_join_is_not_broadcast(spark):
    plan = _plan(common.books(spark, data_dir("sf0.001")))
    assert "SortMergeJoin" in plan
    assert "BroadcastHashJoin" not in plan


def test_instrument_filter_reaches_the_scan(spark):
    from pyspark.sql import functions as F

    df = read_frames_table(spark, data_dir("sf0.001")).filter(F.col("exchange").isin("okx"))
    plan = _plan(df.select("arrival_seq"))
    assert re.search(r"PushedFilters: \[[^\]]*exchange", plan)
    assert "ReadSchema: struct<exchange:string,arrival_seq:bigint>" in plan


def test_books_are_rebuilt_once_for_differences_and_results(spark):
    assert "FlatMapGroupsInArrow" not in _plan(queries.reconcile_books(spark, data_dir("sf0.001")))


def test_level_changes_move_the_levels_for_one_join_only(spark):
    # The other join is that of the ids, which gives each message its place.
    assert _plan(queries.level_changes(spark, data_dir("sf0.001"))).count("SortMergeJoin") == 2
