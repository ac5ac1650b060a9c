"""Compare column expressions with their plain Python equivalents."""

import math
import random
import sys
from datetime import datetime
from fnmatch import fnmatchcase

import pytest
from pyspark.sql.functions import col, explode, lit

from spreadline.functions import dyadic, json_text, numbers, symbols, times
from spreadline.sources.literal import create_literal_df
from tests.support import to_tuples


@pytest.fixture
def evaluate(spark):
    def evaluate_expression(column_fn, data_type: str, values) -> list:
        df = create_literal_df(spark, f"value {data_type}", zip(values))
        return [result for (result,) in to_tuples(df.select(column_fn(col("value"))))]

    return evaluate_expression


def test_two_decimals_text_matches_python_rounding(evaluate):
    rng = random.Random(0)
    near_ties = [
        rng.randrange(10 ** rng.randint(1, 13)) / 100 + 0.005 for _ in range(1500)
    ]
    values = [
        2.675,
        1.005,
        0.125,
        0.375,
        0.995,
        99.999,
        -0.001,
        -0.0,
        0.0,
        5e-324,
        1e18,
    ]
    values += [2.0**63, 1e23, -1e300, sys.float_info.max, math.nextafter(1e18, 0)]
    values += [rng.random() * 10.0**exponent for exponent in range(15, 309, 3)]
    values += near_ties + [math.nextafter(-value, 0) for value in near_ties]
    assert evaluate(numbers.two_decimals_text, "double", values) == [
        f"{v:.2f}" for v in values
    ]


def test_two_decimals_text_returns_null_for_null_or_non_finite_input(evaluate):
    assert (
        evaluate(numbers.two_decimals_text, "double", [None, math.nan, math.inf])
        == [None] * 3
    )


def test_parse_price_accepts_only_positive_finite_decimals(evaluate):
    valid = {"1.5": 1.5, " +1.5e2 ": 150.0, ".5": 0.5, "5.": 5.0, "1E-3": 0.001}
    invalid = [
        "",
        "0",
        "-1",
        "1e999",
        "NaN",
        "inf",
        "1d",
        "0x1p3",
        "1_000",
        "1,5",
        "1\n",
        "١",
        None,
    ]
    actual = evaluate(numbers.parse_price, "string", [*valid, *invalid])
    assert actual == [*valid.values()] + [None] * len(invalid)


def test_timestamp_conversions_round_trip(evaluate):
    timestamps = [
        datetime(2025, 3, 9, 2, 30, 0, micros)
        for micros in (0, 1, 120, 500_000, 999_999)
    ]
    timestamps += [
        datetime(1969, 12, 31, 23, 59, 59, 5),
        datetime(9999, 12, 31),
        datetime(1, 1, 1),
    ]
    texts = evaluate(times.time_text, "timestamp_ntz", timestamps)
    assert texts == [timestamp.isoformat() for timestamp in timestamps]
    assert evaluate(times.parse_time_text, "string", texts) == timestamps
    round_tripped = evaluate(
        lambda t: times.without_zone(times.with_zone(t)), "timestamp_ntz", timestamps
    )
    assert round_tripped == timestamps


def test_parse_time_text_rejects_unsupported_formats_and_invalid_dates(evaluate):
    texts = [
        "2025-03-10 00:00:00",
        "2025-03-10T00:00:00Z",
        "2025-03-10T00:00:00.",
        "2025-03-10T00:00:00.1234567",
        "2025-03-10T24:00:00",
        "2025-03-10T23:59:60",
        "2025-02-29T00:00:00",
        "2025-3-10T00:00:00",
        "2025-03-10",
    ]
    assert evaluate(times.parse_time_text, "string", texts) == [None] * len(texts)


def test_is_json_requires_exactly_one_valid_value(evaluate):
    # The malformed inputs are synthetic.
    valid = ["{}", " [1, NaN, -Infinity] ", '"+INF"', "null", "1", '{"a": {"b": "}"}}']
    malformed = [
        "",
        " ",
        "{",
        "{}x",
        "{}{}",
        "{'a': 1}",
        "[1,]",
        "[+INF]",
        "01",
        '1,"b":2',
        "{}}}",
    ]
    actual = evaluate(json_text.is_json, "string", valid + malformed)
    assert actual == [True] * len(valid) + [False] * len(malformed)


@pytest.mark.parametrize(
    ("shape", "names"),
    [
        (
            "list",
            {"BTCUSDT": "BTC/USDT", "USDTUSDT": "/USDT/USDT", "XBTUSDT": "XBT/USDT"},
        ),
        ("nested", {"ETH-USD": "ETH/USDT", "X-USDT": "X/USDTT", "eth-usd": "eth-usd"}),
        ("map", {"XXBTZEUR": "BTC/USDT", "ETHUSDT": "ETH/USDT", "xbtusdt": "xbtusdt"}),
        ("csv", {"BTCUSDT": None}),
    ],
)
def test_normalizes_symbols_by_response_shape(evaluate, shape, names):
    actual = evaluate(
        lambda symbol: symbols.normalize_symbol(lit(shape), symbol), "string", names
    )
    assert actual == list(names.values())


@pytest.mark.parametrize("pattern", ["B*/USD?", "*", "?", "A%_", "A\\*", "*.*"])
def test_wildcard_matching_agrees_with_fnmatch(evaluate, pattern):
    texts = [
        "BTC/USDT",
        "B/USD😀",
        "B\n/USDC",
        "btc/usdt",
        "B/USD",
        "A%_",
        "Abc",
        "A\\b",
        "",
        "😀",
    ]
    actual = evaluate(
        lambda text: symbols.matches_wildcards(text, pattern), "string", texts
    )
    assert actual == [fnmatchcase(text, pattern) for text in texts]


def test_dyadic_join_matches_only_points_in_range_exactly_once(spark):
    endpoints = range(-9, 10)
    level = col("level")
    ranges_df = (
        create_literal_df(
            spark,
            "start long, stop long",
            [(a, b) for a in endpoints for b in endpoints],
        )
        .withColumn("level", dyadic.explode_levels(len(endpoints)))
        .withColumn(
            "cell", explode(dyadic.covering_cells(col("start"), col("stop"), level))
        )
    )
    points_df = (
        create_literal_df(spark, "point long", zip(endpoints))
        .withColumn("level", dyadic.explode_levels(len(endpoints)))
        .withColumn("cell", dyadic.cell_index(col("point"), level))
    )
    joined_df = ranges_df.join(points_df, ["level", "cell"]).select(
        "start", "stop", "point"
    )
    assert sorted(to_tuples(joined_df)) == [
        (a, b, p) for a in endpoints for b in endpoints for p in range(a, b)
    ]
