"""Normalize captured frames of both venues into one typed message table.

Each frame is routed (diff, snapshot, control frame or malformed), validated by
its venue's rules and turned into a ``messages`` row: ``kind`` diff, snapshot or
reset, ``prev_id``/``final_id``, exact-decimal ``bids``/``asks`` and three clocks.
All of it is row-local column expressions over one VARIANT parse per frame, so it
runs inside whole-stage code generation with no Python.

A frame that fails validation is dropped whole and kept in the rejects table with
a reason and its first 200 characters; the gap it leaves is found by sequencing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from depthbook.functions import parsing as P
from depthbook.schemas import LEVELS

BINANCE = "binance"
OKX = "okx"

#: okx notice code announcing a service restart (the feed reconnects).
OKX_SERVICE_NOTICE_CODE = "64008"

#: Routes a frame can take.
ROUTES = (
    "diff",
    "snapshot",
    "pong",
    "ack",
    "service_notice",
    "subscribe_error",
    "connect",
    "disconnect",
    "malformed",
)

MESSAGE_COLUMNS = [
    "exchange",
    "symbol",
    "arrival_seq",
    "kind",
    "prev_id",
    "final_id",
    "bids",
    "asks",
    "ts_exchange_ms",
    "ts_local_ns",
    "ts_wall_ns",
]


def _absent(v: Column) -> Column:
    """True for a missing key or a JSON null, which the venues treat alike."""
    return v.isNull() | F.coalesce(F.is_variant_null(v), F.lit(False))


def _side_reason(raw_any: Column, raw: Column, name: Column, exact_two: Column) -> Column:
    """Why a side is unusable, or null when it is valid (``raw`` holds the levels as text)."""
    return (
        F.when(_absent(raw_any), F.concat(F.lit("missing "), name))
        .when(raw.isNull(), F.concat(name, F.lit(" not a list of levels")))
        .when(~P.text_shape_ok(raw, exact_two), F.concat(F.lit("bad level shape in "), name))
        .when(~P.side_is_text(raw_any, exact_two) | ~P.text_numbers_ok(raw), F.concat(F.lit("bad number in "), name))
    )


def _id_reason(v: Column, name: str) -> Column:
    return F.when(_absent(v), F.lit(f"missing {name}")).when(~P.is_integer(v), F.lit(f"non-integer {name}"))


def classify_frames(frames: DataFrame) -> DataFrame:
    """Route, validate and type every frame.

    Returns one row per input row with the frame's columns plus ``route``,
    ``reject_reason`` (null unless the frame is malformed or fails validation),
    ``kind`` (diff, snapshot or reset for frames that become messages, else null),
    ``prev_id``, ``final_id``, ``bids``, ``asks`` and ``ts_exchange_ms``.

    The work is split into successive projections that refer to the previous
    one's columns, so the payload is parsed once and each sub-object is looked up
    once per row (Spark keeps a projection apart when inlining it would repeat an
    expensive expression).
    """
    base = frames.columns
    exch, chan = F.col("exchange"), F.col("channel")
    # Where a frame comes from is asked dozens of times below, so it is worked out once.
    origin = (
        F.when((exch == BINANCE) & (chan == "ws"), F.lit(1)).when((exch == BINANCE) & (chan == "rest"), F.lit(2)).when((exch == OKX) & (chan == "ws"), F.lit(3)).otherwise(F.lit(0))
    )
    is_bws, is_brest, is_ows = (F.col("_origin") == code for code in (1, 2, 3))

    # 1. parse once. The value comes out of a one-row generator: Spark never pushes
    # a predicate on a generator's output below it, so later filters cannot copy
    # the parse into every place the parsed value is used.
    a = _fenced(frames.select(*base, origin.alias("_origin"), P.parse_json(F.col("payload")).alias("_v")), base, ["_origin", "_v"])
    v = F.col("_v")

    # 2. route; pick the object that holds ids and levels
    b_data = P.at(v, "$.data")
    o_data0 = P.at(v, "$.data[0]")
    o_event = F.try_variant_get(v, "$.event", "string")
    o_action = P.as_string(P.at(v, "$.action"))
    obj = v.isNotNull() & P.looks_like_object(F.col("payload"))
    b = a.select(
        *base,
        "_origin",
        "_v",
        F.when(is_bws, b_data).when(is_brest, v).when(is_ows, o_data0).alias("_body"),
        P.has_key(v, "$.event").alias("_has_event"),
        o_event.alias("_event"),
        o_action.alias("_action"),
        obj.alias("_obj"),
    )
    body = F.col("_body")
    body_is_obj = P.is_object(body)
    route = (
        F.when(chan == "connect", F.lit("connect"))
        .when(chan == "disconnect", F.lit("disconnect"))
        .when(is_bws, F.when(F.col("_obj") & body_is_obj, F.lit("diff")).otherwise(F.lit("malformed")))
        .when(
            is_brest,
            F.when(F.col("_obj") & P.has_key(v, "$.lastUpdateId"), F.lit("snapshot")).otherwise(F.lit("malformed")),
        )
        .when(
            is_ows,
            F.when(F.col("payload") == F.lit("pong"), F.lit("pong"))
            .when(v.isNull(), F.lit("malformed"))
            .when(
                F.col("_has_event"),
                F.when(F.col("_event").isin("subscribe", "unsubscribe"), F.lit("ack"))
                .when(
                    (F.col("_event") == "notice")
                    & F.coalesce(P.as_string(P.at(v, "$.code")) == OKX_SERVICE_NOTICE_CODE, F.lit(False)),
                    F.lit("service_notice"),
                )
                .when(F.col("_event") == "error", F.lit("subscribe_error"))
                .otherwise(F.lit("malformed")),
            )
            .when(body_is_obj & (F.col("_action") == "snapshot"), F.lit("snapshot"))
            .when(body_is_obj & (F.col("_action") == "update"), F.lit("diff"))
            .otherwise(F.lit("malformed")),
        )
        .otherwise(F.lit("malformed"))
    )
    malformed_reason = (
        F.when(F.col("payload").isNull(), F.lit("no payload"))
        .when(v.isNull(), F.lit("invalid json"))
        .when(is_bws, F.lit("no data object"))
        .when(is_brest, F.lit("no lastUpdateId"))
        .when(is_ows & F.col("_has_event"), F.lit("unrecognized event"))
        .when(is_ows & ~body_is_obj, F.lit("no data[0] object"))
        .when(is_ows, F.lit("unrecognized action"))
        .otherwise(F.lit("unknown venue or channel"))
    )
    c = b.select(*base, "_origin", "_body", route.alias("route"), malformed_reason.alias("_malformed"))

    # 3. the raw fields of a diff or snapshot, by venue
    r = F.col("route")
    typed_route = r.isin("diff", "snapshot")
    d = c.select(
        *base,
        "_origin",
        "route",
        "_malformed",
        F.when(typed_route & is_bws, P.at(body, "$.U")).when(typed_route & is_ows, P.at(body, "$.prevSeqId")).alias("_first"),
        F.when(typed_route & is_bws, P.at(body, "$.u"))
        .when(typed_route & is_brest, P.at(body, "$.lastUpdateId"))
        .when(typed_route & is_ows, P.at(body, "$.seqId"))
        .alias("_last"),
        F.when(typed_route & is_bws, P.at(body, "$.E")).when(typed_route & is_ows, P.at(body, "$.ts")).alias("_time"),
        F.when(typed_route & is_bws, P.at(body, "$.b")).when(typed_route, P.at(body, "$.bids")).alias("_bids_any"),
        F.when(typed_route & is_bws, P.at(body, "$.a")).when(typed_route, P.at(body, "$.asks")).alias("_asks_any"),
        F.when(typed_route & is_bws, P.side_text(body, "$.b")).when(typed_route, P.side_text(body, "$.bids")).alias("_bids_raw"),
        F.when(typed_route & is_bws, P.side_text(body, "$.a")).when(typed_route, P.side_text(body, "$.asks")).alias("_asks_raw"),
    )

    # 4. validate and type
    first, last, time = F.col("_first"), F.col("_last"), F.col("_time")
    exact_two = exch == BINANCE
    bids_name = F.when(is_bws, F.lit("b")).otherwise(F.lit("bids"))
    asks_name = F.when(is_bws, F.lit("a")).otherwise(F.lit("asks"))
    bids_reason = _side_reason(F.col("_bids_any"), F.col("_bids_raw"), bids_name, exact_two)
    asks_reason = _side_reason(F.col("_asks_any"), F.col("_asks_raw"), asks_name, exact_two)
    time_reason = F.when(~_absent(time) & ~P.is_integer(time), F.when(is_bws, F.lit("non-integer E")).otherwise(F.lit("non-integer ts")))
    id_reason = (
        F.when(is_bws, F.coalesce(_id_reason(first, "U"), _id_reason(last, "u")))
        .when(is_brest, _id_reason(last, "lastUpdateId"))
        .when(r == "diff", F.coalesce(_id_reason(last, "seqId"), _id_reason(first, "prevSeqId")))
        .otherwise(_id_reason(last, "seqId"))
    )
    # The rules for sides stand here once for all venues: a projection with several copies of
    # them compiles to a method so long that the JVM only ever interprets it.
    reject = F.when(r == "malformed", F.col("_malformed")).when(typed_route, F.coalesce(id_reason, bids_reason, asks_reason, time_reason))
    e = d.select(*base, "_origin", "route", "_first", "_last", "_time", "_bids_raw", "_asks_raw", reject.alias("reject_reason"))
    valid = F.col("reject_reason").isNull()
    kind = (
        F.when(r == "connect", F.lit("reset"))
        .when(valid & (r == "diff"), F.lit("diff"))
        .when(valid & (r == "snapshot"), F.lit("snapshot"))
    )
    is_msg = valid & typed_route
    out = e.select(
        *base,
        "route",
        "reject_reason",
        kind.alias("kind"),
        F.when(is_msg & (r == "diff") & is_bws, P.integer_value(first) - 1)
        .when(is_msg & (r == "diff"), P.integer_value(first))
        .alias("prev_id"),
        F.when(is_msg, P.integer_value(last)).alias("final_id"),
        F.when(is_msg, P.typed_text_levels(F.col("_bids_raw"))).cast(LEVELS).alias("bids"),
        F.when(is_msg, P.typed_text_levels(F.col("_asks_raw"))).cast(LEVELS).alias("asks"),
        F.when(is_msg, P.integer_value(time)).alias("ts_exchange_ms"),
    )
    # Filters downstream (on kind, route or reject_reason) stop at this fence and
    # test the computed values instead of re-deriving them from the payload.
    return _fenced(out, base, [c for c in out.columns if c not in base])


def _fenced(df: DataFrame, keep: list[str], fenced: list[str]) -> DataFrame:
    """Pass ``fenced`` columns through a one-row ``inline`` generator.

    The rows are unchanged; the generator only stops the optimizer from pushing
    predicates on those columns below this point.
    """
    packed = F.array(F.struct(*[F.col(c) for c in fenced]))
    return df.select(*keep, F.inline(packed))


def route_frames(frames: DataFrame) -> DataFrame:
    """Label each distinct frame: diff, snapshot, pong, ack, service_notice,
    subscribe_error, connect, disconnect or malformed. Routing does not validate fields."""
    return classify_frames(frames).select("exchange", "symbol", "arrival_seq", "channel", "route")


def _typed(frames: DataFrame, exchange: str, route: str) -> DataFrame:
    c = classify_frames(frames)
    return c.filter((F.col("exchange") == exchange) & (F.col("route") == route) & F.col("reject_reason").isNull())


def normalize_binance_diffs(frames: DataFrame) -> DataFrame:
    """Valid binance diffs: prev_id = U - 1, final_id = u, exact levels, venue time E."""
    return _typed(frames, BINANCE, "diff").select(
        "exchange", "symbol", "arrival_seq", "prev_id", "final_id", "bids", "asks", "ts_exchange_ms"
    )


def normalize_binance_snapshots(frames: DataFrame) -> DataFrame:
    """Valid binance REST snapshots: final_id = lastUpdateId, exact levels in body order."""
    return _typed(frames, BINANCE, "snapshot").select("exchange", "symbol", "arrival_seq", "final_id", "bids", "asks")


def normalize_okx_diffs(frames: DataFrame) -> DataFrame:
    """Valid okx updates from data[0]: prev_id = prevSeqId, final_id = seqId, first two
    elements of each level, venue time ts."""
    return _typed(frames, OKX, "diff").select(
        "exchange", "symbol", "arrival_seq", "prev_id", "final_id", "bids", "asks", "ts_exchange_ms"
    )


def normalize_okx_snapshots(frames: DataFrame) -> DataFrame:
    """Valid okx snapshot pushes: final_id = seqId (prevSeqId ignored)."""
    return _typed(frames, OKX, "snapshot").select(
        "exchange", "symbol", "arrival_seq", "final_id", "bids", "asks", "ts_exchange_ms"
    )


def quarantine_frames(frames: DataFrame) -> DataFrame:
    """Frames routed malformed or rejected by their venue's rules, with a reason
    and the first 200 characters of the payload."""
    return (
        classify_frames(frames)
        .filter(F.col("reject_reason").isNotNull())
        .select(
            "exchange",
            "symbol",
            "arrival_seq",
            "ts_wall_ns",
            F.col("reject_reason").alias("reason"),
            F.substring("payload", 1, 200).alias("raw_truncated"),
        )
    )


def messages_from_classified(classified: DataFrame) -> DataFrame:
    """The message table from classified frames: diffs, snapshots and one reset per connect."""
    return classified.filter(F.col("kind").isNotNull()).select(*MESSAGE_COLUMNS)


def distinct_messages(classified: DataFrame) -> DataFrame:
    """Messages of classified frames (pass frames through
    :func:`depthbook.sources.frames.dedupe_captures` first to drop re-shipped copies)."""
    return classified.filter(F.col("kind").isNotNull()).select(*MESSAGE_COLUMNS)


def normalize_feeds(frames: DataFrame) -> DataFrame:
    """Merge both venues into one message table of diffs, snapshots and resets.

    Nothing is deduplicated or reordered here: a diff the venue sent twice stays
    twice. Pass frames through :func:`depthbook.sources.frames.dedupe_captures`
    first to drop re-shipped copies of the same capture.
    """
    return messages_from_classified(classify_frames(frames))
