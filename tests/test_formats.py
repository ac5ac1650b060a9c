"""Hand-written test cases for message and response formats. All inputs are synthetic."""

import json
import math

from pyspark.sql.functions import col

from spreadline import schemas
from spreadline.operators import cache, collectors, detection, messages, payloads
from spreadline.sources.literal import create_literal_df
from tests.support import (
    START_TIME,
    assert_same_rows,
    timestamp_at,
    build_message,
    to_tuples,
)


def _create_messages_df(spark, raw_messages):
    return create_literal_df(
        spark,
        schemas.MESSAGES_SCHEMA,
        [(n, START_TIME, raw) for n, raw in enumerate(raw_messages)],
    )


def test_detects_best_trade_per_message(spark):
    cases = [
        ({"y": 1, "x": 1, "z": 2, "w": 2}, ("x", "w", 100.0)),
        ({"x": 1, "y": 2, "z": None}, ("x", "y", 100.0)),
        ({"x": 0, "y": 2, "z": 3}, ("y", "z", 50.0)),
        ({"x": "NaN", "y": 2, "z": 3, "w": math.inf, "v": -1}, ("y", "z", 50.0)),
        ({"x": 1, "y": 1}, None),
        ({"x": 1}, None),
        ({}, None),
        ({"x": "1.5", "y": 2, "z": 3}, None),
    ]
    result_df = detection.per_message(
        _create_messages_df(spark, [build_message(0, prices) for prices, _ in cases])
    )
    assert_same_rows(
        result_df.select("message_id", "buy_exchange", "sell_exchange", "profit_pct"),
        [(message_id, *trade) for message_id, (_, trade) in enumerate(cases) if trade],
    )


def test_detection_threshold_is_exclusive_and_cache_threshold_is_inclusive(spark):
    messages_df = _create_messages_df(spark, [build_message(0, {"x": 2, "y": 3})])
    assert detection.per_message(messages_df, threshold=50).isEmpty()
    assert (
        detection.per_message(messages_df, threshold=49)
        .filter(cache.meets_cache_threshold(50))
        .count()
        == 1
    )


def test_groups_messages_regardless_of_timestamp_format(spark):
    message_with_millis = build_message(0, {"x": 3}).replace(
        b"22:00:00", b"22:00:00.000"
    )
    result_df = detection.detect_per_pool(
        _create_messages_df(spark, [build_message(0, {"x": 2}), message_with_millis])
    )
    assert to_tuples(result_df) == [
        (START_TIME, "BTC/USDT", "x", "x", 2.0, 3.0, 50.0, 0.0)
    ]


def test_rejected_messages_report_first_validation_failure(spark):
    valid_message = build_message(0, {"x": 1})
    cases = [
        (valid_message, None),
        (build_message(0, {"x": 1}, pair="1INCH/USDT"), None),
        (None, "not_json"),
        (valid_message[:-1], "not_json"),
        (valid_message + b"x", "not_json"),
        (b"[" + valid_message + b"]", "not_json"),
        (valid_message.replace(b"BTC", b"\xff"), "not_json"),
        (b"{}", "bad_time"),
        (build_message(0, {"x": "oops"}, pair=7), "no_pair"),
        (build_message(0, {"x": "1.5"}), "bad_prices"),
        (build_message(0, {"x": "+INF"}), "bad_prices"),
        (build_message(0, {"x": True}), "bad_prices"),
        (build_message(0, {"x": [1]}), "bad_prices"),
        (build_message(0, {"x": 1, "y": "-Infinity"}), "unusable_price"),
        (build_message(0, {}), "no_prices"),
    ]
    rejected_df = messages.get_rejected_messages(
        _create_messages_df(spark, [raw for raw, _ in cases])
    )
    assert_same_rows(
        rejected_df,
        [
            (n, START_TIME, reason, raw)
            for n, (raw, reason) in enumerate(cases)
            if reason
        ],
    )


def test_invalid_entries_do_not_affect_valid_quotes(spark):
    venues_df = create_literal_df(
        spark, schemas.VENUES_SCHEMA, [(s, s, "", 0.0) for s in payloads.BODY_SCHEMAS]
    )
    list_entries = [{"symbol": "AUSDT", "price": p} for p in ("1", "2", "oops")] + [
        5,
        {"symbol": "B"},
    ]
    bodies = [
        ("list", json.dumps([*list_entries, {"symbol": "UNASKED", "price": 3}])),
        ("list", json.dumps(list_entries[0])),
        ("nested", '{"data": {"amount": " 4e0 "}}'),
        (
            "map",
            '{"result": {"XBTUSDT": {"c": ["5"]}, "XBTEUR": {"c": [6]}, "C": {"c": []}}}',
        ),
        ("map", '{"result": {"XBTUSDT": {"c": ["5"]}'),
        ("unlisted", "[]"),
        ("nested", ""),
    ]
    rows = [
        (n, 1, exchange, "A-USD", START_TIME, body)
        for n, (exchange, body) in enumerate(bodies)
    ]
    entries_df = payloads.validate_entries(
        create_literal_df(spark, schemas.PAYLOADS_SCHEMA, rows * 2), venues_df
    )
    requested_symbols_df = create_literal_df(
        spark, schemas.VENUE_SYMBOLS_SCHEMA, [(1, "list", "AUSDT")] * 2
    )

    assert_same_rows(
        payloads.extract_quotes(entries_df, requested_symbols_df).select(
            "payload_id", "trading_pair", "price"
        ),
        [(0, "A/USDT", 2.0), (2, "A/USDT", 4.0), (3, "BTC/USDT", 6.0)],
    )
    assert sorted(
        to_tuples(
            payloads.get_rejected_entries(entries_df).select(
                "payload_id", "entry_no", "reason"
            )
        )
    ) == [
        (0, 3, "bad_price"),
        (0, 4, "no_symbol"),
        (0, 5, "no_price"),
        (1, 0, "wrong_shape"),
        (3, 3, "no_price"),
        (4, 0, "not_json"),
        (5, 0, "unknown_exchange"),
        (6, 0, "no_body"),
    ]


def test_body_with_multiple_invalid_entries_is_quarantined_once(spark):
    body = json.dumps(
        [{"symbol": "A", "price": "1"}] + [{"symbol": "B", "price": "?"}] * 800
    )
    rows = [
        (1, 1, "list", None, START_TIME, body),
        (2, 1, "list", None, START_TIME, "<html>"),
    ]
    entries_df = payloads.validate_entries(
        create_literal_df(spark, schemas.PAYLOADS_SCHEMA, rows * 2),
        create_literal_df(spark, schemas.VENUES_SCHEMA, [("list", "list", "", 0.0)]),
    )
    rejected_rows = to_tuples(
        payloads.get_rejected_entries(entries_df).select(
            "payload_id", "entry_no", "body"
        )
    )
    assert len(rejected_rows) == 801
    assert sorted(row for row in rejected_rows if row[2]) == [
        (1, 2, body),
        (2, 0, "<html>"),
    ]


def test_poll_requests_deduplicate_symbols_and_use_exchange_url_format(spark):
    shapes = [*payloads.BODY_SCHEMAS, "csv"]
    urls = ["https://l.example", "https://n.example/{}/spot", "https://m.example", ""]
    venues = [(shape, shape, url, None) for shape, url in zip(shapes, urls)]
    symbols = [
        (1, exchange, name) for exchange in [*shapes, "unlisted"] for name in "CABA"
    ]
    special_char_symbols = [
        (2, "list", 'é "'),
        (2, "map", "A&B"),
        (2, "map", "C, D"),
        (2, "nested", "A/B# +"),
    ]
    requests_df = collectors.build_poll_requests(
        create_literal_df(
            spark, schemas.VENUE_SYMBOLS_SCHEMA, [*symbols, *special_char_symbols]
        ),
        create_literal_df(spark, schemas.VENUES_SCHEMA, venues),
        per_request=2,
    )
    assert sorted(to_tuples(requests_df)) == [
        (1, "list", 1, 2, "https://l.example?symbols=%5B%22A%22%2C%22B%22%5D"),
        (1, "list", 2, 1, "https://l.example?symbols=%5B%22C%22%5D"),
        (1, "map", 1, 2, "https://m.example?pair=A,B"),
        (1, "map", 2, 1, "https://m.example?pair=C"),
        (1, "nested", 1, 1, "https://n.example/A/spot"),
        (1, "nested", 2, 1, "https://n.example/B/spot"),
        (1, "nested", 3, 1, "https://n.example/C/spot"),
        (2, "list", 1, 1, "https://l.example?symbols=%5B%22%C3%A9%20%5C%22%22%5D"),
        (2, "map", 1, 2, "https://m.example?pair=A%26B,C%2C%20D"),
        (2, "nested", 1, 1, "https://n.example/A%2FB%23%20%2B/spot"),
    ]


def test_cache_records_round_trip(spark):
    rows = [
        (timestamp_at(0), 'A:"B"/Ω', None, "y", math.nan, math.inf, 1e-7, None),
        (timestamp_at(0.5), "1/USDT", "x", "true", 0.1, 1e22, 2.675, 0.0),
    ]
    records_df = cache.build_cache_records(
        create_literal_df(spark, schemas.OPPORTUNITIES_SCHEMA, rows), col("ts")
    )
    (first_key, first_payload, _), (second_key, *_) = to_tuples(records_df)

    assert first_key == 'arbitrage:A:"B"/Ω:2025-03-12 22:00:00'
    assert second_key == "arbitrage:1/USDT:2025-03-12 22:00:00.500000"
    assert list(json.loads(first_payload)) == [
        "timestamp",
        *schemas.OPPORTUNITY_FIELDS[1:],
    ]
    assert_same_rows(cache.decode(records_df).select(*schemas.OPPORTUNITY_FIELDS), rows)
