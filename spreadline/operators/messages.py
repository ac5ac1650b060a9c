"""The snapshot message format: UTF-8 JSON with a timestamp, a pair and each exchange's price.

All transformations here are stateless, so they support both batch and streaming DataFrames.
"""

import math
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_overlap,
    coalesce,
    col,
    explode,
    from_json,
    inline,
    is_valid_utf8,
    lit,
    map_from_arrays,
    map_keys,
    map_values,
    size,
    when,
    xxhash64,
)

from spreadline.defaults import ALLOWED_LATENESS
from spreadline.functions import json_text
from spreadline.functions.numbers import is_usable_price
from spreadline.functions.times import parse_time_text, time_text
from spreadline.operators.evaluation import with_pushdown_barrier

# The five fields of a message.
MESSAGE_SCHEMA = (
    "struct<timestamp: string, trading_pair: string, prices: map<string, double>, "
    "max_diff: double, max_diff_pct: double>"
)


def encode_snapshots(snapshots: DataFrame) -> DataFrame:
    """Serialize tick snapshots to topic rows with their source keys, using `ts` as arrival time."""
    text = json_text.to_json_object(
        {
            "timestamp": time_text(col("ts")),
            "trading_pair": col("trading_pair"),
            "prices": map_from_arrays("exchanges", "prices"),
        },
        {"max_diff": col("max_diff"), "max_diff_pct": col("max_diff_pct")},
    )
    return snapshots.select(
        xxhash64("tick_id", "trading_pair").alias("message_id"),
        col("ts").alias("arrived_at"),
        text.cast("binary").alias("message"),
        "tick_id",
        "collector_id",
        "trading_pair",
    )


def decode_snapshots(messages: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Deserialize `encode_snapshots` rows into snapshots, with `passthrough_cols` first."""
    document = from_json(col("message").cast("string"), MESSAGE_SCHEMA)
    return messages.select(*passthrough_cols, inline(array(document))).select(
        *passthrough_cols,
        parse_time_text(col("timestamp")).alias("ts"),
        "trading_pair",
        map_keys("prices").alias("exchanges"),
        map_values("prices").alias("prices"),
        "max_diff",
        "max_diff_pct",
    )


def decode(messages: DataFrame) -> DataFrame:
    """Add `ts`, `trading_pair`, `prices`, `max_diff` and `max_diff_pct`; null if unparseable."""
    text = col("message").cast("string")
    document = col("document")
    envelope = when(
        is_valid_utf8(text), json_text.parse_json_envelope(text, MESSAGE_SCHEMA)
    )
    parsed = messages.withColumn("document", envelope).withColumn(
        "document", json_text.unwrap_json_envelope(document, text)
    )
    decoded = with_pushdown_barrier(
        parsed,
        ts=parse_time_text(document["timestamp"]),
        trading_pair=json_text.get_string_field(document, "trading_pair", text),
        prices=when(
            ~_has_nonstandard_infinity(document["prices"], text), document["prices"]
        ),
        max_diff=document["max_diff"],
        max_diff_pct=document["max_diff_pct"],
    )
    return decoded.drop("document")


def _has_nonstandard_infinity(prices: Column, text: Column) -> Column:
    """Check whether an infinite value in `prices` came from a string like "+INF" in `text`."""
    has_infinity = arrays_overlap(map_values(prices), lit([math.inf, -math.inf]))
    raw_prices = map_values(from_json(text, "prices map<string, string>")["prices"])
    is_nonstandard = arrays_overlap(
        raw_prices, lit(list(json_text.NONSTANDARD_INFINITIES))
    )
    return has_infinity.eqNullSafe(True) & is_nonstandard.eqNullSafe(True)


def is_well_formed() -> Column:
    """Check whether a decoded message has a timestamp, a pair and a map of prices."""
    return (
        col("ts").isNotNull()
        & col("trading_pair").isNotNull()
        & col("prices").isNotNull()
    )


def is_on_time(allowed_lateness: timedelta = ALLOWED_LATENESS) -> Column:
    """Check whether a decoded message arrived at most `allowed_lateness` after its event time."""
    return col("arrived_at") <= col("ts") + allowed_lateness


def malformed_reason() -> Column:
    """Return the reason a decoded message is malformed, or null if it is well-formed."""
    text = col("message").cast("string")
    is_object = is_valid_utf8(text) & text.rlike(r"\A\s*\{") & json_text.is_json(text)
    return (
        when(is_well_formed(), None)
        .when(~is_object, "not_json")
        .when(col("ts").isNull(), "bad_time")
        .when(col("trading_pair").isNull(), "no_pair")
        .otherwise("bad_prices")
    )


def valid_prices() -> Column:
    """Return an array of a decoded message's finite, positive prices."""
    return F.filter(map_values("prices"), is_usable_price)


def decode_well_formed(messages: DataFrame) -> DataFrame:
    """Decode messages and drop the malformed ones."""
    return decode(messages).filter(is_well_formed())


def explode_prices(messages: DataFrame) -> DataFrame:
    """Explode well-formed messages into one row per raw price, with an `is_usable` flag."""
    entries = decode_well_formed(messages).select(
        "*", explode("prices").alias("exchange", "price")
    )
    is_usable = is_usable_price(col("price")).eqNullSafe(True)
    return entries.select(
        "message_id",
        "exchange",
        "ts",
        "trading_pair",
        "price",
        is_usable.alias("is_usable"),
    )


def get_rejected_messages(messages: DataFrame) -> DataFrame:
    """Return messages that detection fully or partly rejects, with the reason and raw bytes."""
    price_count = size("prices")
    price_error = when(size(valid_prices()) < price_count, "unusable_price").when(
        price_count == 0, "no_prices"
    )
    validated = decode(messages).withColumn(
        "reason", coalesce(malformed_reason(), price_error)
    )
    return validated.filter(col("reason").isNotNull()).select(
        "message_id", "arrived_at", "reason", "message"
    )
