"""Tests for decoding raw frames. All messages, valid or malformed, are synthetic."""

import json

import pytest

from tests.builders import START_MS, table
from tests.compare import assert_rows
from tickloom.feeds import AGG_TRADE, BOOK_TICKER, DEPTH, KLINES3, TICKER, TRADE
from tickloom.plans.audit import audit_frame_outcomes
from tickloom.sources.frames import (
    FRAME_SCHEMA,
    decode,
    decode_klines,
    read_frames,
    with_outcome,
)

RECEIVE_TIMESTAMPS = (1704067200.0, "2024-01-01T00:00:00.000000Z")
EXPECTED_OUTCOMES = {
    "": "not_json_object",
    "5": "not_json_object",
    "null": "not_json_object",
    '[{"stream":"a@trade","data":{}}]': "not_json_object",
    "{'stream':'a@trade','data':{}}": "not_json_object",
    '{"stream":"a@trade","data":{"t":1': "not_json_object",
    '{"stream":"a@trade","data":{"t":1,,"p":2}}': "not_json_object",
    '{"stream":"a@trade","data":{}} and more': "not_json_object",
    '{"stream":"a@trade","data":{}}]]}}': "not_json_object",
    '{"stream":"a@trade","data":{}},{"stream":"a@trade","data":{}}': "not_json_object",
    '{"stream":"a@trade","data":{"t":1,"p":NaN}}': "not_json_object",
    '{"stream":"a@trade","data":{"t":1,"p":+INF}}': "not_json_object",
    '{"stream":"a@trade","data":{"t":3}}],"x":[1': "not_json_object",
    '{"stream":"a@trade","data":{"t":3}},{}]}': "not_json_object",
    '{"stream":"a@trade","data":{"t":4,"b":{"x":1,"x":2}}}': "trade",
    '{"stream":{"x":1,"x":2},"data":{}}': "bad_envelope",
    "{}": "bad_envelope",
    '{"stream":"a@trade"}': "bad_envelope",
    '{"stream":"a@trade","data":null}': "bad_envelope",
    '{"stream":"a@trade","data":[]}': "bad_envelope",
    '{"stream":"a@trade","data":[{"t":1}]}': "bad_envelope",
    '{"stream":"a@trade","data":"{}"}': "bad_envelope",
    '{"stream":["a@trade"],"data":{}}': "bad_envelope",
    '{"stream":7,"data":{}}': "bad_envelope",
    '{"Stream":"a@trade","data":{}}': "bad_envelope",
    '{"stream":"a@TRADE","data":{}}': "unknown_stream",
    '{"stream":"","data":{}}': "unknown_stream",
    '{"stream":"a@kline_15m","data":{"k":3}}': "klines1",
    '{"stream":"a@depth@trade","data":{}}': "trade",
    ' { "data" : {"x": {"y": [1]}}, "damaged": "no", "stream" : "a\\u0040trade" }\n': "trade",
}


def frames(spark, *messages):
    payloads = (
        message if isinstance(message, str) else json.dumps(message)
        for message in messages
    )
    return table(
        spark, FRAME_SCHEMA, [(payload, START_MS * 1000) for payload in payloads]
    )


def test_assigns_one_outcome_per_frame(spark):
    assert_rows(
        with_outcome(frames(spark, *EXPECTED_OUTCOMES)).select("value", "outcome"),
        EXPECTED_OUTCOMES.items(),
    )
    assert decode(frames(spark, *EXPECTED_OUTCOMES), TRADE).count() == 3


def test_audit_stores_dropped_frames_unchanged(spark, tmp_path):
    summary_df = audit_frame_outcomes(
        frames(spark, "{Ω", '{"stream":"a@trade","data":{}}'), str(tmp_path)
    )
    assert_rows(
        summary_df,
        [(START_MS, "not_json_object", 1, 3, 3), (START_MS, "trade", 1, 30, 30)],
    )
    dropped_df = spark.read.parquet(f"{tmp_path}/frame_outcomes/dropped=true")
    assert_rows(dropped_df.select("value", "outcome"), [("{Ω", "not_json_object")])


@pytest.mark.parametrize(
    "feed, keys",
    [
        (TRADE, "e E s t p q b a T"),
        (AGG_TRADE, "e E s a p q f l T"),
        (BOOK_TICKER, "u s b B a A"),
        (TICKER, "e E s p P w x c Q b B a A o h l v q O C F L n"),
    ],
    ids=lambda value: getattr(value, "name", ""),
)
def test_json_keys_map_to_columns_case_sensitively(spark, feed, keys):
    data = {key: position for position, key in enumerate(keys.split())}
    decoded_row = decode(
        frames(spark, {"stream": f"a{feed.stream_tag}", "data": data}), feed
    ).first()
    assert [float(value) for value in decoded_row[: len(data)]] == list(data.values())


def test_flattens_candles_and_keeps_rows_with_missing_candle(spark):
    candle = {
        key: position
        for position, key in enumerate("t T s i f L o c h l v n x q V Q".split())
    } | {"x": "TRUE"}
    header = {"e": "kline", "E": 7, "s": "AAA"}
    messages = [
        {"stream": "a@kline_3m", "data": {**header, **extra}}
        for extra in ({"k": candle}, {}, {"k": None})
    ]
    full_row = (
        "kline",
        7,
        "AAA",
        0,
        1,
        "2",
        "3",
        4,
        5,
        6,
        7,
        8,
        9,
        10,
        11,
        True,
        13,
        14,
        15,
        *RECEIVE_TIMESTAMPS,
    )
    null_candle_row = ("kline", 7, "AAA", *[None] * 16, *RECEIVE_TIMESTAMPS)
    assert_rows(
        decode(frames(spark, *messages), KLINES3),
        [full_row, null_candle_row, null_candle_row],
    )
    assert_rows(decode_klines(frames(spark, messages[0])), [("klines3", *full_row)])


def test_invalid_values_become_null(spark):
    prices = {
        "1.5": 1.5,
        2: 2.0,
        "-3e-2": -0.03,
        0.25: 0.25,
        "": None,
        "NaN": None,
        "-inf": None,
        "1,5": None,
    }
    prices |= {"5d": None, "0x1p3": None, "1e999": None, None: None}
    messages = [
        {"stream": "a@trade", "data": {"t": str(n), "p": price}}
        for n, price in enumerate(prices)
    ]
    assert_rows(
        decode(frames(spark, *messages), TRADE).select("trade_id", "price"),
        enumerate(prices.values()),
    )

    edge_case = {
        "stream": "a@trade",
        "data": {"e": "", "s": " Ω ", "t": "1.5", "b": 2**63, "a": "12", "m": "yes"},
    }
    expected = (
        None,
        None,
        " Ω ",
        None,
        None,
        None,
        None,
        12,
        None,
        None,
        *RECEIVE_TIMESTAMPS,
    )
    assert_rows(decode(frames(spark, edge_case), TRADE), [expected])


def test_values_parse_consistently_across_keys(spark):
    values = {
        "5": 5,
        '"5"': 5,
        "5.0": None,
        "5e0": None,
        "true": None,
        '{"x":1,"x":2}': None,
    }
    messages = [
        f'{{"stream":"a@trade","data":{{"t":{text},"a":{text},"b":7}}}}'
        for text in values
    ]
    decoded_df = decode(frames(spark, *messages), TRADE).select(
        "trade_id", "seller_order_id", "buyer_order_id"
    )
    assert_rows(decoded_df, [(value, value, 7) for value in values.values()])


def test_object_with_duplicate_key_does_not_drop_valid_levels(spark):
    message = '{"stream":"a@depth","data":{"b":[["1","2"],{"x":1,"x":2}],"a":[[3,4]]}}'
    assert_rows(
        decode(frames(spark, message), DEPTH).select("side", "price", "qty"),
        [("bid", 1, 2), ("ask", 3, 4)],
    )


def test_drops_only_malformed_levels(spark):
    bids = [
        ["100", "2"],
        ["99"],
        ["98", "1", "x"],
        7,
        None,
        "[1,2]",
        [97.5, 0],
        ["n/a", None],
    ]
    sides = [{"b": bids, "a": []}, {"a": [["101", "3"]]}, {"b": None, "a": "[[1,2]]"}]
    levels_df = decode(
        frames(
            spark,
            *({"stream": "a@depth@100ms", "data": {"u": 9, **side}} for side in sides),
        ),
        DEPTH,
    )
    assert_rows(
        levels_df.select("final_update_id", "side", "price", "qty"),
        [
            (9, "bid", 100, 2),
            (9, "bid", 97.5, 0),
            (9, "bid", None, None),
            (9, "ask", 101, 3),
        ],
    )


def test_timestamps_round_half_up_and_ignore_session_time_zone(spark):
    # The last timestamp is a wall-clock time that falls in the session time zone's daylight saving gap.
    expected_by_micros = {
        1_704_067_259_999_499: (1704067259.999, "2024-01-01T00:00:59.999499Z"),
        1_704_067_259_999_500: (1704067260.0, "2024-01-01T00:00:59.999500Z"),
        1_710_037_800_000_001: (1710037800.0, "2024-03-10T02:30:00.000001Z"),
    }
    frames_df = table(
        spark,
        FRAME_SCHEMA,
        [('{"stream":"a@trade","data":{}}', micros) for micros in expected_by_micros],
    )
    assert sorted(
        decode(frames_df, TRADE).select("recv_unix", "recv_iso").collect()
    ) == list(expected_by_micros.values())


def test_reads_frames_from_json_and_plain_text(spark, tmp_path):
    message = '{"stream":"a@trade","data":{"t":4}}'
    (tmp_path / "bare.txt").write_text(message + "\n")
    (tmp_path / "stamped.json").write_text(
        json.dumps({"value": message, "recv_ts": RECEIVE_TIMESTAMPS[1]})
    )
    text_row = decode(read_frames(spark, f"{tmp_path}/bare.txt", "text"), TRADE).first()
    json_row = decode(
        read_frames(spark, f"{tmp_path}/stamped.json", "json"), TRADE
    ).first()
    assert text_row.trade_id == json_row.trade_id == 4
    assert text_row.recv_unix > json_row.recv_unix == RECEIVE_TIMESTAMPS[0]
