"""Routing, validation and typing of captured frames (payloads made up for the tests)."""

from __future__ import annotations

import json
import re
from decimal import Decimal

import pytest

from depthbook.operators import normalize
from depthbook.schemas import FRAMES
from depthbook.sources.frames import read_frames

WALL = 1_772_409_600_000_000_000


def _frames(spark, rows):
    data = []
    for i, (exchange, channel, payload) in enumerate(rows, start=1):
        data.append((i, exchange, "TESTSYM", i, channel, 1000 + i, WALL + i, None, payload))
    import datetime as dt

    data = [r[:7] + (dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc),) + r[8:] for r in data]
    return spark.createDataFrame(data, FRAMES)


def bdiff(U=101, u=110, b=None, a=None, E=1772409600123, extra=None):
    data = {"e": "depthUpdate", "s": "TESTSYM", "U": U, "u": u, "b": b if b is not None else [["100.50000000", "1.00000000"]], "a": a if a is not None else []}
    if E is not None:
        data["E"] = E
    data.update(extra or {})
    return json.dumps({"stream": "testsym@depth@100ms", "data": data})


def okx(action="update", seq=50, prev=49, bids=None, asks=None, ts="1772409600123", drop=()):
    d = {"asks": asks if asks is not None else [["101.5", "2", "0", "3"]], "bids": bids if bids is not None else [], "ts": ts, "checksum": 1, "seqId": seq, "prevSeqId": prev}
    for k in drop:
        d.pop(k, None)
    return json.dumps({"arg": {"channel": "books", "instId": "TEST-SYM"}, "action": action, "data": [d]})


def _classified(spark, rows):
    return sorted(normalize.classify_frames(_frames(spark, rows)).collect(), key=lambda r: r.arrival_seq)


def test_binance_diff_ids_and_levels(spark):
    (r,) = _classified(spark, [("binance", "ws", bdiff(U=97274742110, u=97274742146, b=[["1.0", "0"], ["2.00000000", "3"]]))])
    assert (r.route, r.kind, r.prev_id, r.final_id, r.ts_exchange_ms) == ("diff", "diff", 97274742109, 97274742146, 1772409600123)
    assert [(x.price, x.qty) for x in r.bids] == [(Decimal("1"), Decimal("0")), (Decimal("2"), Decimal("3"))]
    assert r.asks == []


def test_binance_missing_event_time_is_null(spark):
    (r,) = _classified(spark, [("binance", "ws", bdiff(E=None))])
    assert r.kind == "diff" and r.ts_exchange_ms is None


@pytest.mark.parametrize(
    "payload",
    [
        bdiff(extra={"u": None}),  # u is null
        json.dumps({"stream": "x", "data": {"U": 1, "b": [], "a": []}}),  # no u
        bdiff(b=[["100.5"]]),  # one-element level
        bdiff(b=[["abc", "1"]]),  # non-numeric price
        bdiff(b=[["0.000000004", "1"]]),  # nine decimals would round to zero
        bdiff(b=[["10000000000", "1"]]),  # beyond 10^10
        bdiff(b=[[100.5, "1"]]),  # a JSON number, not a string
        bdiff(E="soon"),  # non-integer venue time
        json.dumps({"stream": "x", "payload": {}}),  # no data
        '{"stream": "x", "data": {"U": 1,',  # truncated
    ],
)
def test_binance_rejects(spark, payload):
    (r,) = _classified(spark, [("binance", "ws", payload)])
    assert r.kind is None and r.reject_reason is not None


def test_exact_decimals_accept_trailing_zeros(spark):
    (r,) = _classified(spark, [("binance", "ws", bdiff(b=[["0.026400000000", "9999999999.99999999"]]))])
    assert r.kind == "diff"
    assert (r.bids[0].price, r.bids[0].qty) == (Decimal("0.0264"), Decimal("9999999999.99999999"))


def test_binance_rest_snapshot_and_error_body(spark):
    snap = json.dumps({"lastUpdateId": 97274744811, "bids": [["1.0", "2.0"]], "asks": [["1.1", "0"]]})
    err = json.dumps({"code": -1003, "msg": "Too much request weight used"})
    s, e = _classified(spark, [("binance", "rest", snap), ("binance", "rest", err)])
    assert (s.route, s.kind, s.final_id, s.prev_id, s.ts_exchange_ms) == ("snapshot", "snapshot", 97274744811, None, None)
    assert (e.route, e.kind) == ("malformed", None) and e.reject_reason


def test_okx_routes(spark):
    rows = [
        ("okx", "ws", "pong"),
        ("okx", "ws", " pong"),
        ("okx", "ws", json.dumps({"event": "subscribe", "arg": {}, "connId": "a"})),
        ("okx", "ws", json.dumps({"event": "notice", "code": "64008", "msg": "restart"})),
        ("okx", "ws", json.dumps({"event": "notice", "code": 64008})),
        ("okx", "ws", json.dumps({"event": "error", "code": "60012"})),
        ("okx", "ws", okx()),
        ("okx", "ws", okx(action="snapshot", prev=-1)),
        ("okx", "ws", okx(action="partial")),
        ("okx", "ws", None),
        ("okx", "connect", None),
        ("okx", "disconnect", json.dumps({"reason": "closed"})),
    ]
    routes = [r.route for r in _classified(spark, rows)]
    assert routes == [
        "pong",
        "malformed",
        "ack",
        "service_notice",
        "malformed",
        "subscribe_error",
        "diff",
        "snapshot",
        "malformed",
        "malformed",
        "connect",
        "disconnect",
    ]


def test_okx_diff_and_snapshot_fields(spark):
    d, s = _classified(spark, [("okx", "ws", okx(seq=78677952687, prev=78677952608)), ("okx", "ws", okx(action="snapshot", seq=7, prev=-1))])
    assert (d.prev_id, d.final_id, d.ts_exchange_ms) == (78677952608, 78677952687, 1772409600123)
    assert [(x.price, x.qty) for x in d.asks] == [(Decimal("101.5"), Decimal("2"))]
    assert (s.kind, s.prev_id, s.final_id) == ("snapshot", None, 7)


@pytest.mark.parametrize(
    "payload",
    [okx(drop=("seqId",)), okx(asks=[["101.5"]]), okx(asks=[["N/A", "1", "0", "1"]]), okx(ts="x1772409600123"), okx(drop=("bids",))],
)
def test_okx_rejects(spark, payload):
    (r,) = _classified(spark, [("okx", "ws", payload)])
    assert r.kind is None and r.reject_reason is not None


def test_okx_equal_ids_and_empty_sides_are_valid(spark):
    (r,) = _classified(spark, [("okx", "ws", okx(seq=5, prev=5, asks=[], bids=[]))])
    assert (r.kind, r.prev_id, r.final_id, r.bids, r.asks) == ("diff", 5, 5, [], [])


def test_quarantine_keeps_first_200_characters(spark):
    long_bad = '{"stream": "x", "data": {"U": 1, "pad": "' + "z" * 400
    q = normalize.quarantine_frames(_frames(spark, [("binance", "ws", long_bad), ("okx", "ws", "pong")])).collect()
    assert len(q) == 1 and q[0].raw_truncated == long_bad[:200] and q[0].reason


def test_connect_becomes_reset(spark):
    m = normalize.normalize_feeds(_frames(spark, [("binance", "connect", None), ("binance", "disconnect", None)])).collect()
    assert [(r.kind, r.prev_id, r.final_id) for r in m] == [("reset", None, None)]


def test_parsing_compiles_to_methods_that_the_jvm_compiles(spark, scratch, capsys):
    # The JVM only interprets methods of more than 8000 bytes. Stored columns may hold nulls, which takes more code.
    _frames(spark, [("binance", "ws", bdiff())]).write.parquet(f"{scratch}/frames")
    normalize.classify_frames(read_frames(spark, f"{scratch}/frames")).explain("codegen")
    sizes = [int(size) for size in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert sizes and max(sizes) < 8000
