"""Periodic runs against a plain search over all starts and periods."""

from __future__ import annotations

import random

import numpy as np
import pytest

from depthbook.llm.runs import collapse_runs, fragments, run_report


def plain_runs(words: list[str]) -> list[tuple[int, int, int]]:
    """(start, length, period) of every run, by looking at each period in turn."""
    found: dict[tuple[int, int], int] = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            stop = start + period
            while stop < len(words) and words[stop] == words[stop - period]:
                stop += 1
            if stop - start >= max(6, 4 * period):
                found.setdefault((start, stop), period)
            start = stop - period + 1
    return sorted((start, stop - start, period) for (start, stop), period in found.items())


def plain_collapse(words: list[str], runs: list[tuple[int, int, int]]) -> str:
    dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(word for i, word in enumerate(words) if i not in dropped)


def made_up_texts() -> list[str | None]:
    """Invented texts: few different words, planted repeats within repeats, and odd cases."""
    rng = random.Random(5)
    texts: list[str | None] = [None, "", " \t\n", "a", "a " * 5, "a " * 6, "a b " * 400, "x " + "a a b " * 9 + "a", "a\x1cb a b " * 8]
    for n in (30, 60, 200, 700):
        for alphabet in (2, 3, 40):
            words = [rng.choice("abcdefghijklmnopqrstuvwxyzäßABCDEFGHIJKLMN"[:alphabet]) for _ in range(n)]
            for _ in range(3):
                at, period = rng.randrange(n), rng.randrange(1, n // 5)
                words[at:at] = (words[at : at + period] or ["z"]) * rng.randrange(3, 7)
            texts.append(rng.choice([" ", "\n", "\t \r"]).join(words))
    return texts


@pytest.mark.parametrize("long_text", [1 << 16, 20])
def test_runs_equal_a_plain_search(spark, monkeypatch, long_text):
    rows = [(i if i != 3 else None, text, "clash") for i, text in enumerate(made_up_texts())] + [(1, "a " * 6, "twice"), (1, "a " * 6, "twice")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string")
    found = [(r.doc_id, [tuple(x) for x in r.runs], r.collapsed) for r in collapse_runs(docs, long_text).collect()]
    expected = []
    for doc_id, text, _ in rows:
        words = [w.decode() for w in (text or "").encode().split()]
        runs = plain_runs(words)
        expected.append((doc_id, runs, plain_collapse(words, runs)))
    assert sorted(found, key=str) == sorted(expected, key=str)
    assert sum(len(runs) for _, runs, _ in expected) > 30


def test_a_long_text_is_stitched_from_tiles(spark):
    """Runs that cross many tiles, of short and of long periods, come out whole."""
    rng = random.Random(3)
    word = lambda: str(rng.randrange(10**6))
    line, page = [word() for _ in range(7)], [word() for _ in range(1500)]
    words = [word() for _ in range(5000)] + line * 3000 + [word() for _ in range(100)] + page * 9 + ["same"] * 20_000
    docs = spark.createDataFrame([(1, " ".join(words))], "doc_id long, text string")
    row = collapse_runs(docs).first()
    assert [tuple(r) for r in row.runs] == [(5000, 21_000, 7), (26_100, 13_500, 1500), (39_600, 20_000, 1)]
    assert row.collapsed.split() == words[:5007] + words[26_000:27_600] + ["same"]


def test_one_repeated_word_takes_time_in_proportion():
    """Every multiple of a period repeats too; only the smallest is measured."""
    assert fragments(np.zeros(1 << 20, np.int64), 1, 1 << 18).tolist() == [[1, 0, 1 << 20]]


def test_report_names_the_longest_run(spark):
    docs = spark.createDataFrame([(1, "a b a b a b a b q c c c c c c c c"), (2, "none here"), (3, None)], "doc_id long, text string")
    rows = {r.doc_id: r for r in run_report(docs).collect()}
    assert rows[1][1:6] == (2, 0, 8, 2, 4000)
    assert rows[2][1:6] == rows[3][1:6] == (0, None, None, None, None)
    assert rows[3].runs_sha256 == rows[3].collapsed_sha256 == "e3b0c44298fc1c149afbf4c8996fb92427ae41e4649b934ca495991b7852b855"


def test_an_empty_table_gives_no_rows(spark):
    assert collapse_runs(spark.createDataFrame([], "doc_id string, text string")).collect() == []
