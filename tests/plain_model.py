"""A second way to every verdict and book, for comparison with the Spark jobs.

Frames are parsed with the standard json module and Decimal. Verdicts come from a
recursive query, books from the lifetimes of price levels. Meant for small inputs only.
"""

from __future__ import annotations

import json
import re
from collections import defaultdict
from collections.abc import Mapping
from decimal import Decimal
from functools import cached_property

import duckdb
import pyarrow as pa

DEC_TEXT = re.compile(r"^[+-]?0*[0-9]{1,10}(\.[0-9]{0,8}0*)?\Z")
INT_TEXT = re.compile(r"^[+-]?[0-9]{1,18}\Z")


def _int(v):
    if isinstance(v, bool):
        return None
    if isinstance(v, int):
        return v
    if isinstance(v, str) and INT_TEXT.match(v):
        return int(v)
    return None


def _levels(raw, exact_two):
    if not isinstance(raw, list):
        return None
    out = []
    for lv in raw:
        if not isinstance(lv, list):
            return None
        if (len(lv) != 2) if exact_two else (len(lv) < 2):
            return None
        p, q = lv[0], lv[1]
        if not (isinstance(p, str) and isinstance(q, str) and DEC_TEXT.match(p) and DEC_TEXT.match(q)):
            return None
        out.append((Decimal(p), Decimal(q)))
    return out


def parse_frame(exchange, channel, payload):
    """(route, message or None); message = (kind, prev, final, bids, asks, ts_exchange_ms)."""
    if channel == "connect":
        return "connect", ("reset", None, None, None, None, None)
    if channel == "disconnect":
        return "disconnect", None
    try:
        v = json.loads(payload) if payload is not None else None
        ok_json = payload is not None
    except ValueError:
        v, ok_json = None, False
    if exchange == "binance" and channel == "ws":
        if not (ok_json and isinstance(v, dict) and isinstance(v.get("data"), dict)):
            return "malformed", None
        d = v["data"]
        U, u = _int(d.get("U")), _int(d.get("u"))
        b = _levels(d.get("b"), True) if "b" in d else None
        a = _levels(d.get("a"), True) if "a" in d else None
        E = d.get("E")
        if U is None or u is None or b is None or a is None or (E is not None and _int(E) is None):
            return "diff", None
        return "diff", ("diff", U - 1, u, b, a, _int(E) if E is not None else None)
    if exchange == "binance" and channel == "rest":
        if not (ok_json and isinstance(v, dict) and "lastUpdateId" in v):
            return "malformed", None
        lu = _int(v.get("lastUpdateId"))
        b = _levels(v.get("bids"), True)
        a = _levels(v.get("asks"), True)
        if lu is None or b is None or a is None:
            return "snapshot", None
        return "snapshot", ("snapshot", None, lu, b, a, None)
    if exchange == "okx" and channel == "ws":
        if payload == "pong":
            return "pong", None
        if not ok_json:
            return "malformed", None
        if isinstance(v, dict) and "event" in v:
            ev = v["event"]
            if ev in ("subscribe", "unsubscribe"):
                return "ack", None
            if ev == "notice" and v.get("code") == "64008":
                return "service_notice", None
            if ev == "error":
                return "subscribe_error", None
            return "malformed", None
        data = v.get("data") if isinstance(v, dict) else None
        d0 = data[0] if isinstance(data, list) and data else None
        action = v.get("action") if isinstance(v, dict) else None
        if not isinstance(d0, dict) or action not in ("snapshot", "update"):
            return "malformed", None
        route = "snapshot" if action == "snapshot" else "diff"
        seq = _int(d0.get("seqId"))
        prev = _int(d0.get("prevSeqId"))
        b = _levels(d0.get("bids"), False)
        a = _levels(d0.get("asks"), False)
        ts = d0.get("ts")
        if seq is None or b is None or a is None or (ts is not None and _int(ts) is None):
            return route, None
        if route == "diff" and prev is None:
            return route, None
        tsx = _int(ts) if ts is not None else None
        if route == "diff":
            return route, ("diff", prev, seq, b, a, tsx)
        return route, ("snapshot", None, seq, b, a, tsx)
    return "malformed", None


#: Verdicts, one message of every feed at a time. ``waiting`` holds the buffered diffs.
#: Within a replay, ``broken`` is the place of the first diff that does not follow on.
VERDICTS_SQL = """
WITH RECURSIVE walk AS (
  SELECT DISTINCT feed, 0 AS n, 0::BIGINT AS seq, NULL::TEXT AS kind, NULL::TEXT AS status, 'BUFFERING' AS state, NULL::BIGINT AS at_id,
         NULL::BIGINT AS epoch, []::STRUCT(seq BIGINT, prev BIGINT, final BIGINT)[] AS waiting,
         []::STRUCT(seq BIGINT, prev BIGINT, final BIGINT)[] AS replayed
  FROM messages
  UNION ALL
  SELECT feed, n, seq, kind, status,
         CASE WHEN status IN ('BUFFERED', 'SNAPSHOT_STALE', 'SNAPSHOT_WHILE_LIVE') THEN state
              WHEN status = 'APPLIED' THEN 'LIVE'
              WHEN status = 'RESET' AND state = 'BUFFERING' THEN 'BUFFERING' ELSE 'RESYNCING' END,
         CASE WHEN status IN ('SNAPSHOT_STALE', 'SNAPSHOT_WHILE_LIVE', 'BUFFERED') THEN at_id
              WHEN status = 'APPLIED' THEN coalesce(fresh[-1].final, final) END,
         CASE WHEN status IN ('SNAPSHOT_STALE', 'SNAPSHOT_WHILE_LIVE', 'BUFFERED') THEN epoch
              WHEN status = 'APPLIED' THEN CASE kind WHEN 'diff' THEN epoch ELSE seq END END,
         CASE status WHEN 'BUFFERED' THEN list_append(waiting, own) WHEN 'SNAPSHOT_STALE' THEN waiting
                     WHEN 'GAP_DETECTED' THEN CASE kind WHEN 'diff' THEN [own] ELSE [fresh[broken]] END ELSE [] END,
         CASE WHEN kind = 'snapshot' AND status = 'APPLIED' THEN fresh ELSE [] END
  FROM (
    SELECT *, CASE
        WHEN kind = 'reset' THEN 'RESET'
        WHEN kind = 'diff' AND state != 'LIVE' THEN 'BUFFERED'
        WHEN kind = 'diff' THEN CASE WHEN prev = at_id THEN 'APPLIED' ELSE 'GAP_DETECTED' END
        WHEN state = 'LIVE' THEN 'SNAPSHOT_WHILE_LIVE'
        WHEN len(fresh) > 0 AND fresh[1].prev > final THEN 'SNAPSHOT_STALE'
        WHEN broken IS NOT NULL THEN 'GAP_DETECTED' ELSE 'APPLIED' END AS status
    FROM (
      SELECT *, list_filter(range(2, len(fresh) + 1), lambda i: fresh[i].prev != fresh[i - 1].final)[1] AS broken
      FROM (
        SELECT m.*, w.state, w.at_id, w.epoch, w.waiting, {'seq': m.seq, 'prev': m.prev, 'final': m.final} AS own,
               CASE WHEN m.kind = 'snapshot' THEN list_filter(w.waiting, lambda d: d.final > m.final) ELSE [] END AS fresh
        FROM walk w JOIN messages m ON m.feed = w.feed AND m.n = w.n + 1)))
)
SELECT feed, seq, kind, status, state, at_id, epoch, replayed FROM walk WHERE n > 0
"""

#: How long each price level holds a quantity: from the message that takes effect until the next write of that price.
LIFETIMES_SQL = """
WITH applied AS (
  SELECT feed, epoch, seq AS source, seq AS start FROM verdicts WHERE status = 'APPLIED'
  UNION ALL
  SELECT feed, epoch, unnest(replayed).seq, seq FROM verdicts WHERE kind = 'snapshot' AND status = 'APPLIED'),
writes AS (
  SELECT a.feed, a.epoch, a.start, l.side, l.price, l.qty, l.kind,
         row_number() OVER (PARTITION BY a.feed, a.epoch, a.start, l.side, l.price ORDER BY l.kind = 'snapshot', a.source DESC, l.place DESC) AS age
  FROM applied a JOIN levels l ON l.feed = a.feed AND l.seq = a.source),
lives AS (
  SELECT *, lead(start) OVER (PARTITION BY feed, epoch, side, price ORDER BY start) AS stop FROM writes WHERE age = 1)
SELECT feed, epoch, side, price, qty, start, coalesce(stop, 9223372036854775807) AS stop FROM lives WHERE qty != 0 OR kind = 'snapshot'
"""

TOP_LEVELS_SQL = """
SELECT feed, seq, side, list((price, qty) ORDER BY place) FROM (
  SELECT v.feed, v.seq, l.side, l.price, l.qty,
         row_number() OVER (PARTITION BY v.feed, v.seq, l.side ORDER BY CASE l.side WHEN 'bid' THEN -l.price ELSE l.price END) AS place
  FROM verdicts v JOIN lives l ON l.feed = v.feed AND l.epoch = v.epoch AND l.start <= v.seq AND v.seq < l.stop
  WHERE v.status = 'APPLIED')
WHERE place <= ? GROUP BY ALL
"""


class Levels(Mapping):
    """The whole book at one message, looked up when first asked for."""

    def __init__(self, lives, seq):
        self.lives, self.seq = lives, seq

    @cached_property
    def found(self):
        return {(side, price): qty for side, price, qty, start, stop in self.lives if start <= self.seq < stop}

    def __getitem__(self, key):
        return self.found[key]

    def __iter__(self):
        return iter(self.found)

    def __len__(self):
        return len(self.found)


def judge(messages, depth=20):
    """Verdicts, lifetimes of levels and top levels of {feed: [(seq, message), ...]}, by SQL."""
    db = duckdb.connect()
    db.execute("SET threads = 4")
    ids = [(str(feed), n, seq, m[0], m[1], m[2]) for feed, listed in messages.items() for n, (seq, m) in enumerate(sorted(listed, key=lambda x: x[0]), 1)]
    levels = [
        (str(feed), seq, m[0], side, place, p, q)
        for feed, listed in messages.items()
        for seq, m in listed
        for side, pairs in (("bid", m[3]), ("ask", m[4]))
        for place, (p, q) in enumerate(pairs or [])
    ]

    def table(name, columns, rows):
        fields = [(c.split()[0], pa.decimal128(20, 8) if "DECIMAL" in c else pa.string() if "TEXT" in c else pa.int64()) for c in columns]
        arrays = [pa.array(list(values), t) for (_, t), values in zip(fields, zip(*rows))] if rows else [pa.array([], t) for _, t in fields]
        db.register(name, pa.table(arrays, names=[f for f, _ in fields]))

    table("messages", ["feed TEXT", "n", "seq", "kind TEXT", "prev", "final"], ids)
    table("levels", ["feed TEXT", "seq", "kind TEXT", "side TEXT", "place", "price DECIMAL", "qty DECIMAL"], levels)
    db.execute(f"CREATE TABLE verdicts AS {VERDICTS_SQL}")
    db.execute(f"CREATE TABLE lives AS {LIFETIMES_SQL}")
    names = {str(feed): feed for feed in messages}
    verdicts = {(names[f], seq): rest for f, seq, *rest in db.execute("SELECT feed, seq, kind, status, state, at_id, epoch FROM verdicts").fetchall()}
    lives = defaultdict(list)
    for f, epoch, *life in db.execute("SELECT * FROM lives").fetchall():
        lives[names[f], epoch].append(life)
    tops = {(names[f], seq, side): found for f, seq, side, found in db.execute(TOP_LEVELS_SQL, [depth]).fetchall()}
    return verdicts, lives, tops


def run_frames(rows, depth=20, full=None):
    """Verdicts and top levels after every applied message of ``frames`` rows, keyed by (exchange, symbol, arrival_seq).

    When ``full`` is a dict, it gets (ts_wall_ns, book_state, whole book as {(side, price): qty}) for every message.
    """
    frames = {r["capture_id"]: r for r in rows}
    messages, by_key = defaultdict(list), {}
    for r in frames.values():
        message = parse_frame(r["exchange"], r["channel"], r["payload"])[1]
        if message is not None:
            messages[r["exchange"], r["symbol"]].append((r["arrival_seq"], message))
            by_key[r["exchange"], r["symbol"], r["arrival_seq"]] = r, message
    judged, lives, tops = judge(messages, depth)
    verdicts, books = {}, {}
    for (feed, seq), (kind, status, state, at_id, epoch) in judged.items():
        key = (*feed, seq)
        frame, message = by_key[key]
        verdicts[key] = (kind, status, state, at_id, epoch)
        if full is not None:
            full[key] = (frame["ts_wall_ns"], state, Levels(lives.get((feed, epoch), []), seq))
        if status == "APPLIED":
            bids, asks = (tops.get((feed, seq, side), []) for side in ("bid", "ask"))
            books[key] = (epoch, message[5], frame["ts_local_ns"], frame["ts_wall_ns"], at_id, bids, asks)
    return verdicts, books
