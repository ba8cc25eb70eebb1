"""Reports built on the verdicts, against brute-force loops over the plain model."""

from __future__ import annotations

import math
from collections import defaultdict

import duckdb
import pytest
from helpers import data_dir
from plain_model import parse_frame, run_frames

from depthbook.plans import queries, reports

SCALE = "sf0.01"


@pytest.fixture(scope="module")
def model():
    folder = data_dir(SCALE)
    rows = duckdb.sql(f"select distinct * from '{folder}/frames.parquet'").df().to_dict("records")
    full: dict = {}
    verdicts, books = run_frames(rows, full=full)
    frames = {(r["exchange"], r["symbol"], r["arrival_seq"]): r for r in rows}
    return rows, verdicts, books, full, frames


def test_feed_heartbeats(spark, model):
    rows, verdicts, _, full, _ = model
    by_feed = defaultdict(list)
    for r in rows:
        by_feed[(r["exchange"], r["symbol"])].append(r)
    msgs = defaultdict(list)
    for (ex, sym, seq), (ts, state, _) in full.items():
        msgs[(ex, sym)].append((seq, ts, state))
    want = set()
    step = 30_000_000_000
    for key, fr in by_feed.items():
        lo, hi = min(r["ts_wall_ns"] for r in fr), max(r["ts_wall_ns"] for r in fr)
        t = lo + step
        while t <= hi:
            received = sum(1 for r in fr if r["channel"] == "ws" and r["ts_wall_ns"] <= t)
            seen = [m for m in msgs[key] if m[1] <= t]
            state = max(seen)[2] if seen else "BUFFERING"
            want.add(key + (t, received, state))
            t += step
    got = {tuple(r) for r in reports.feed_heartbeats(spark, data_dir(SCALE)).collect()}
    assert got == want


def test_feed_lag(spark, model):
    _, verdicts, _, _, frames = model
    latest = {}
    for (ex, sym, seq), (kind, status, _, _, _) in verdicts.items():
        r = frames[(ex, sym, seq)]
        msg = parse_frame(r["exchange"], r["channel"], r["payload"])[1]
        if kind == "diff" and status == "APPLIED" and msg[5] is not None:
            if seq > latest.get((ex, sym), (-1,))[0]:
                latest[(ex, sym)] = (seq, (r["ts_wall_ns"] - msg[5] * 1_000_000) / 1e9)
    got = {(r.exchange, r.symbol): (r.arrival_seq, r.lag_s) for r in reports.feed_lag(spark, data_dir(SCALE)).collect()}
    assert got.keys() == latest.keys()
    for k, (seq, lag) in latest.items():
        assert got[k][0] == seq and got[k][1] == pytest.approx(lag)


def test_latency_histogram(spark, model):
    _, verdicts, _, _, frames = model
    folder = data_dir(SCALE)
    applied = {
        (r[0], r[1], r[2]): r[3]
        for r in duckdb.sql(f"select distinct exchange, symbol, arrival_seq, ts_applied_ns from '{folder}/apply_times.parquet'").fetchall()
    }
    samples = defaultdict(list)
    for key, (kind, status, _, _, _) in verdicts.items():
        if kind == "diff" and status == "APPLIED" and key in applied:
            samples[key[:2]].append((applied[key] - frames[key]["ts_local_ns"]) / 1e9)
    bounds = [0.00005, 0.0001, 0.0002, 0.0005, 0.001, 0.002, 0.005, 0.01, 0.02, 0.05, 0.1, math.inf]
    got = {(r.exchange, r.symbol, r.le): (r.cumulative, r["count"], r.sum_s) for r in reports.latency_histogram(spark, folder).collect()}
    assert len(got) == len(samples) * len(bounds)
    for feed, xs in samples.items():
        for b in bounds:
            cum, n, total = got[feed + (b,)]
            assert cum == sum(1 for x in xs if x <= b) and n == len(xs)
            assert total == pytest.approx(sum(xs))


def test_epoch_spans(spark, model):
    _, verdicts, books, _, frames = model
    by_feed = defaultdict(list)
    for key, v in verdicts.items():
        by_feed[key[:2]].append((key[2], v))
    want = set()
    for feed, vs in by_feed.items():
        vs.sort()
        open_epoch = None
        for seq, (kind, status, state, checkpoint, epoch) in vs:
            if open_epoch is not None and epoch != open_epoch["epoch"]:
                closed_by = "RESET" if status == "RESET" else "GAP"
                want.add(feed + (open_epoch["epoch"], open_epoch["wall"], open_epoch["first"], open_epoch["last"], open_epoch["last_seq"], closed_by, seq, open_epoch["rows"]))
                open_epoch = None
            if status == "APPLIED":
                if open_epoch is None:
                    open_epoch = {"epoch": epoch, "wall": frames[feed + (seq,)]["ts_wall_ns"], "first": checkpoint, "rows": 0}
                open_epoch["last"], open_epoch["last_seq"] = checkpoint, seq
                open_epoch["rows"] += 1
        if open_epoch is not None:
            want.add(feed + (open_epoch["epoch"], open_epoch["wall"], open_epoch["first"], open_epoch["last"], open_epoch["last_seq"], "END", None, open_epoch["rows"]))
    got = {tuple(r) for r in queries.epoch_spans(spark, data_dir(SCALE)).collect()}
    assert got == want


def _sessions(verdicts):
    by_feed = defaultdict(list)
    for key, v in verdicts.items():
        by_feed[key[:2]].append((key[2], v))
    for vs in by_feed.values():
        vs.sort()
    return by_feed


def test_session_summary_and_feed_status(spark, model):
    rows, verdicts, _, _, frames = model
    want = set()
    for feed, vs in _sessions(verdicts).items():
        groups = defaultdict(list)
        session = None
        for seq, v in vs:
            if v[1] == "RESET":
                session = seq
            groups[session].append((seq, v))
        for session, items in groups.items():
            walls = [frames[feed + (s,)]["ts_wall_ns"] for s, _ in items]
            want.add(
                feed
                + (
                    session,
                    min(walls),
                    max(walls),
                    len(items),
                    sum(1 for _, v in items if v[0] == "diff"),
                    sum(1 for _, v in items if v[0] == "snapshot"),
                    sum(1 for _, v in items if v[1] == "APPLIED"),
                    sum(1 for _, v in items if v[1] == "GAP_DETECTED"),
                    items[-1][1][2] == "LIVE",
                )
            )
    assert {tuple(r) for r in queries.session_summary(spark, data_dir(SCALE)).collect()} == want

    status = {}
    marks = defaultdict(list)
    for r in rows:
        if r["channel"] in ("connect", "disconnect"):
            marks[(r["exchange"], r["symbol"])].append((r["arrival_seq"], r["channel"]))
    feeds = {(r["exchange"], r["symbol"]) for r in rows}
    sessions = _sessions(verdicts)
    for feed in feeds:
        m = sorted(marks.get(feed, []))
        conn = {"connect": "connected", "disconnect": "disconnected"}[m[-1][1]] if m else None
        connects = sum(1 for _, c in m if c == "connect")
        vs = sessions.get(feed)
        last = vs[-1] if vs else None
        status[feed] = (conn, connects, last[1][2] if last else None, last[1][3] if last else None, last[0] if last else None)
    got = {(r.exchange, r.symbol): tuple(r)[2:] for r in reports.feed_status(spark, data_dir(SCALE)).collect()}
    assert got == status


def test_recovery_episodes(spark, model):
    _, verdicts, _, _, frames = model
    want = set()
    for feed, vs in _sessions(verdicts).items():
        ever_live = False
        episodes = []
        for seq, (kind, status, state, _, _) in vs:
            starts = status == "RESET" or (kind == "diff" and status == "GAP_DETECTED")
            if starts:
                cause = "GAP" if status == "GAP_DETECTED" else ("RESET" if ever_live else "COLD_START")
                episodes.append({"start": seq, "cause": cause, "items": [], "rec": None})
            elif episodes and episodes[-1]["rec"] is None:
                episodes[-1]["items"].append((seq, kind, status))
                if kind == "snapshot" and status == "APPLIED":
                    episodes[-1]["rec"] = seq
            if state in ("LIVE", "RESYNCING"):
                ever_live = True
        for e in episodes:
            items = e["items"]
            stale = sum(1 for _, _, s in items if s == "SNAPSHOT_STALE")
            gaps = sum(1 for _, k, s in items if k == "snapshot" and s == "GAP_DETECTED")
            dur = None
            if e["rec"] is not None:
                dur = (frames[feed + (e["rec"],)]["ts_wall_ns"] - frames[feed + (e["start"],)]["ts_wall_ns"]) / 1e9
            want.add(
                feed
                + (
                    e["start"],
                    e["cause"],
                    e["rec"] is not None,
                    e["rec"],
                    dur,
                    sum(1 for _, k, _ in items if k == "snapshot"),
                    stale,
                    gaps,
                    sum(1 for _, _, s in items if s == "BUFFERED"),
                    stale + gaps >= 20,
                )
            )
    got = {tuple(r) for r in queries.recovery_episodes(spark, data_dir(SCALE)).collect()}
    assert got == want
