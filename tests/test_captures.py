"""Capture files come into the frames table whole, once, and without their damaged lines."""

from __future__ import annotations

import json
import os

from pyspark.sql import functions as F

from depthbook.plans import captures
from depthbook.schemas import FRAMES

FRAME = {
    "capture_id": 9007199254740993, "exchange": "okx", "symbol": "007", "arrival_seq": 1, "channel": "ws",
    "ts_local_ns": 1772409602614182627, "ts_wall_ns": 1772409602614182627, "ingested_at": "2026-03-02T00:00:02.614182Z", "payload": 'é "x"\n\\u0041  {"U":1,"u":2}',
}


def write_lines(folder: str, name: str, lines: list[str]) -> None:
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8") as file:
        file.write("\n".join(lines))


def test_import_is_exact_and_repeatable(spark, scratch):
    source, out = os.path.join(scratch, "lines"), os.path.join(scratch, "tables")
    connect = {k: v for k, v in FRAME.items() if k != "payload"} | {"capture_id": 2, "channel": "connect", "ingested_at": "2026-03-02T01:00:00+01:00"}
    damaged = [json.dumps(FRAME)[:40], "[1]", '"text"', json.dumps({**FRAME, "capture_id": None}), json.dumps({**FRAME, "arrival_seq": 1.5}), json.dumps({**FRAME, "payload": {"a": 1}})]
    write_lines(source, "a.jsonl", [json.dumps(FRAME), "", "  ", json.dumps(FRAME, ensure_ascii=False), *damaged])
    rows = captures.import_captures(spark, source, out).collect()
    assert [r.asDict() | {"ingested_at": None} for r in rows] == [FRAME | {"ingested_at": None}]
    assert captures.imported_frames(spark, out).schema.names == FRAMES.names
    assert captures.imported_frames(spark, out).select(F.unix_micros("ingested_at")).first()[0] == 1772409602614182
    write_lines(source, "b.jsonl", [json.dumps(connect), json.dumps(FRAME)])
    for _ in range(2):
        found = captures.import_captures(spark, source, out)
        assert sorted((r.capture_id, r.payload) for r in found.collect()) == [(2, None), (FRAME["capture_id"], FRAME["payload"])]
    set_aside = spark.read.parquet(os.path.join(out, "damaged_lines.parquet")).collect()
    assert sorted(r.line for r in set_aside) == sorted(damaged) and all(r.file.endswith("a.jsonl") for r in set_aside)


def test_files_are_imported_as_they_land(spark, scratch):
    source, out = os.path.join(scratch, "lines"), os.path.join(scratch, "tables")
    for n in range(3):
        write_lines(source, f"{n}.jsonl", [json.dumps({**FRAME, "capture_id": c}) for c in (n, n + 1)])
        captures.start_import(spark, source, out, {"availableNow": True}).awaitTermination()
    assert sorted(r.capture_id for r in captures.imported_frames(spark, out).collect()) == [0, 1, 2, 3]


def test_a_busy_day_is_written_by_several_tasks(spark, scratch):
    """Made-up connects of one day."""
    line = '{{"capture_id":{0},"exchange":"okx","symbol":"A-B","arrival_seq":{0},"channel":"connect","ts_local_ns":1,"ts_wall_ns":1,"ingested_at":"2026-03-02T00:00:00Z"}}'
    lines = spark.createDataFrame([(line.format(n), "f") for n in range(4000)], "line string, file string")
    small = {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    for name, value in small.items():
        spark.conf.set(name, value)
    try:
        captures.import_lines(lines, scratch)
    finally:
        for name in small:
            spark.conf.unset(name)
    frames = captures.imported_frames(spark, scratch)
    assert frames.count() == 4000 and len(frames.inputFiles()) > 1
