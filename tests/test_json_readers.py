"""Fuzz the three JSON readers and compare their output with Python's JSON parser.

All documents and their random mutations are synthetic.
"""

import json
import math
import random
import re
from datetime import datetime

from pyspark.sql.functions import col, map_values, when

from spreadline import schemas
from spreadline.operators import cache, messages, payloads
from spreadline.sources.literal import create_literal_df
from tests.support import START_TIME, assert_same_rows

NUM_CASES = 4000
TIME = "2025-03-12T22:00:00.25"
EDGE_CASE_VALUES = [
    None,
    True,
    0,
    -1,
    7,
    2.5,
    1e300,
    math.nan,
    -math.inf,
    "",
    "7",
    "NaN",
    "-Infinity",
]
EDGE_CASE_VALUES += ["INF", "true", "null", '"', "é\n", TIME]
EDGE_CASE_VALUES += [[], [1], [[]], [None], {}, {"a": {"b": [1]}}]
INVALID_JSON = object()


def _mutate_json_value(rng: random.Random, value):
    """Return a copy with values randomly replaced and object members dropped, added or shuffled."""
    if rng.random() < 0.08:
        return rng.choice(EDGE_CASE_VALUES)
    if isinstance(value, list):
        return [_mutate_json_value(rng, item) for item in value]
    if not isinstance(value, dict):
        return value
    members = [
        (key, _mutate_json_value(rng, item))
        for key, item in value.items()
        if rng.random() > 0.03
    ]
    if rng.random() < 0.1:
        members.append(("extra", rng.choice(EDGE_CASE_VALUES)))
    return dict(rng.sample(members, len(members)))


def _generate_corrupted_json(document) -> list[str]:
    rng, texts = random.Random(0), []
    for _ in range(NUM_CASES):
        text = json.dumps(
            _mutate_json_value(rng, document), ensure_ascii=rng.random() < 0.5
        )
        if rng.random() < 0.3:
            position = rng.randint(0, len(text))
            inserted_char = rng.choice(["", *"{}[]\",:\\ \t\n0.e-+/'"])
            text = (
                text[:position]
                + inserted_char
                + text[position + rng.choice([0, 0, 1, 1, 999]) :]
            )
        texts.append(text)
    return texts


def _parse_json(text: str):
    try:
        return json.loads(text, parse_int=float)
    except ValueError:
        return INVALID_JSON


def _get_typed_field(document, name: str, expected_type: type = object):
    value = document.get(name) if isinstance(document, dict) else None
    return value if isinstance(value, expected_type) else None


def _parse_timestamp(document) -> datetime | None:
    text = _get_typed_field(document, "timestamp", str) or ""
    try:
        return re.fullmatch(
            r"\d{4}-\d\d-\d\dT[\d:]{8}(\.\d{1,6})?", text
        ) and datetime.strptime(
            text if "." in text else f"{text}.0", "%Y-%m-%dT%H:%M:%S.%f"
        )
    except ValueError:
        return None


def _read_message(text: str) -> tuple:
    document = _parse_json(text)
    pair = _get_typed_field(document, "trading_pair", str)
    prices = _get_typed_field(document, "prices", dict)
    special_values = (None, "NaN", "Infinity", "-Infinity")
    error_flags = {
        "not_json": not isinstance(document, dict),
        "bad_time": _parse_timestamp(document) is None,
        "no_pair": pair is None,
        "bad_prices": prices is None
        or not all(
            isinstance(price, float) or price in special_values
            for price in prices.values()
        ),
    }
    if any(error_flags.values()):
        return max(error_flags, key=error_flags.get), None
    return None, [price if price is None else float(price) for price in prices.values()]


def test_message_decoding_matches_python_parser(spark):
    prices = {"x": 100.5, "y": 101, "z": 1e-7}
    texts = _generate_corrupted_json(
        {"timestamp": TIME, "trading_pair": "A/B", "prices": prices, "max_diff": 0.5}
    )
    rows = [
        (message_id, START_TIME, text.encode()) for message_id, text in enumerate(texts)
    ]
    result_df = messages.decode(
        create_literal_df(spark, schemas.MESSAGES_SCHEMA, rows)
    ).select(
        col("message").cast("string"),
        messages.malformed_reason(),
        when(messages.is_well_formed(), map_values("prices")),
    )
    assert_same_rows(result_df, [(text, *_read_message(text)) for text in texts])


def test_cache_payload_decoding_matches_python_parser(spark):
    fields = dict(
        zip(schemas.OPPORTUNITY_FIELDS[1:], ["A/B", "x", "y", 1.5, 2.0, 0.25, 0.0])
    )
    texts = _generate_corrupted_json({"timestamp": TIME, **fields})
    result_df = cache.decode(create_literal_df(spark, "payload string", zip(texts)))
    expected = [
        (
            text,
            _parse_timestamp(document),
            *(_get_typed_field(document, name, type(v)) for name, v in fields.items()),
        )
        for text, document in zip(texts, map(_parse_json, texts))
    ]
    assert_same_rows(result_df, expected)


def _extract_entries(shape: str, document) -> list[tuple] | None:
    if shape == "list" and isinstance(document, list):
        return [
            (_get_typed_field(item, "symbol"), _get_typed_field(item, "price"))
            for item in document
        ]
    if shape == "nested" and _get_typed_field(document, "data", dict) is not None:
        return [("A-USD", document["data"].get("amount"))]
    if shape == "map" and _get_typed_field(document, "result", dict) is not None:
        members = document["result"].items()
        return [
            (symbol, (_get_typed_field(item, "c", list) or [None])[0])
            for symbol, item in members
        ]
    return None


def _validate_entry(symbol, price) -> tuple:
    if isinstance(price, str) and re.fullmatch(
        r" *[+-]?(\d+\.?\d*|\.\d+)(e[+-]?\d+)? *", price
    ):
        price = float(price)
    if symbol is None or price is None:
        return None, "no_symbol" if symbol is None else "no_price"
    is_valid_price = isinstance(price, float) and 0 < price < math.inf
    return (price, None) if is_valid_price else (None, "bad_price")


def test_response_validation_matches_python_parser(spark):
    documents = {
        "list": [
            {"symbol": "AUSDT", "price": "1.5"},
            {"symbol": "BUSDT", "price": 20.25},
        ],
        "nested": {"data": {"amount": "1.5", "base": "A"}},
        "map": {
            "error": [],
            "result": {"AUSDT": {"c": ["1.5", "2"]}, "XBT": {"c": [3e-9]}},
        },
    }
    bodies = [
        (shape, text)
        for shape, document in documents.items()
        for text in _generate_corrupted_json(document)
    ]
    expected = []
    for shape, text in bodies:
        entries = _extract_entries(shape, _parse_json(text))
        if entries is None:
            reason = "not_json" if _parse_json(text) is INVALID_JSON else "wrong_shape"
            expected.append((text, 0, None, reason if text else "no_body"))
        expected += [
            (text, n, *_validate_entry(*entry))
            for n, entry in enumerate(entries or [], 1)
        ]

    rows = [
        (payload_id, 1, shape, "A-USD", START_TIME, text)
        for payload_id, (shape, text) in enumerate(bodies)
    ]
    venues_df = create_literal_df(
        spark, schemas.VENUES_SCHEMA, [(shape, shape, "", 0.0) for shape in documents]
    )
    validated_rows = payloads.validate_entries(
        create_literal_df(spark, schemas.PAYLOADS_SCHEMA, rows), venues_df
    ).collect()
    actual = [
        (bodies[row.payload_id][1], row.entry_no, row.price, row.reason)
        for row in validated_rows
    ]
    assert_same_rows(actual, expected)
