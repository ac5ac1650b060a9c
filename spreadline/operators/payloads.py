"""Parse raw exchange responses into quotes with normalized pair names.

Each exchange responds in one of three shapes, specified in the venue table:

    list    [{"symbol": "BTCUSDT", "price": "1.5"}, ...]
    nested  {"data": {"amount": "1.5"}}, for the one symbol that was requested
    map     {"result": {"XBTUSDT": {"c": ["1.5", ...]}, ...}}

Entries are validated independently, so an invalid entry or payload never affects other quotes.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_position,
    coalesce,
    col,
    from_json,
    get,
    lit,
    max_by,
    posexplode_outer,
    size,
    struct,
    transform,
    when,
)

from spreadline.functions import json_text
from spreadline.functions.numbers import parse_price
from spreadline.functions.symbols import LIST, MAP, NESTED, normalize_symbol
from spreadline.operators.evaluation import with_pushdown_barrier
from spreadline.operators.lookups import join_lookup

# Response body schema for each payload shape.
BODY_SCHEMAS = {
    LIST: "array<struct<symbol: string, price: string>>",
    NESTED: "struct<data: struct<amount: string>>",
    MAP: "struct<result: map<string, struct<c: array<string>>>>",
}

_PAYLOAD_COLUMNS = ("payload_id", "collector_id", "exchange", "fetched_at")
_SYMBOL_KEY = ["collector_id", "exchange", "raw_symbol"]


def _entry_struct(symbol: Column, price_text: Column) -> Column:
    return struct(symbol.alias("raw_symbol"), price_text.alias("price_text"))


def _extract_entries(shape: str, document: Column) -> Column:
    """Extract the entries from a parsed body, preserving their order."""
    if shape == LIST:
        return document.cast("array<struct<raw_symbol: string, price_text: string>>")
    if shape == NESTED:
        data = document["data"]
        return when(
            data.isNotNull(),
            array(_entry_struct(col("request_symbol"), data["amount"])),
        )
    map_entries = F.map_entries(document["result"])
    return transform(
        map_entries, lambda item: _entry_struct(item["key"], get(item["value"]["c"], 0))
    )


def _parse_entries_leniently() -> Column:
    """Parse entries from a body whose only schema violation is a non-object entry."""
    body = col("body")
    shape = col("payload_shape")

    def reparse(target_shape: str, lenient_schema: str) -> Column:
        document = from_json(body, lenient_schema).try_cast(BODY_SCHEMAS[target_shape])
        return when(json_text.is_json(body), _extract_entries(target_shape, document))

    is_list = (shape == LIST) & body.rlike(r"\A\s*\[")
    return when(is_list, reparse(LIST, "array<variant>")).when(
        shape == MAP, reparse(MAP, "result map<string, variant>")
    )


def with_entries(payloads: DataFrame, venues: DataFrame) -> DataFrame:
    """Add each payload's `payload_shape` and its `entries`, which are null if parsing fails."""
    body = col("body")
    with_shape = payloads.join(
        venues.select("exchange", "payload_shape"), "exchange", "left"
    )
    envelopes = {
        shape: when(
            col("payload_shape") == shape, json_text.parse_json_envelope(body, schema)
        )
        for shape, schema in BODY_SCHEMAS.items()
    }
    documents = {
        shape: json_text.unwrap_json_envelope(col(shape), body)
        for shape in BODY_SCHEMAS
    }
    parsed = with_shape.withColumns(envelopes).withColumns(documents)
    entries = coalesce(
        *(_extract_entries(s, col(s)) for s in BODY_SCHEMAS), _parse_entries_leniently()
    )
    return with_pushdown_barrier(parsed, entries=entries).drop(*BODY_SCHEMAS)


def get_parse_status(payloads: DataFrame, venues: DataFrame) -> DataFrame:
    """Return each payload's metadata with an `is_readable` flag."""
    is_readable = col("entries").isNotNull()
    return with_entries(payloads, venues).select(
        *_PAYLOAD_COLUMNS, is_readable.alias("is_readable")
    )


def validate_entries(payloads: DataFrame, venues: DataFrame) -> DataFrame:
    """Return one row per entry, with its pair and price or a rejection `reason`.

    An unparseable payload produces a single row with `entry_no` 0. Only a payload's first rejected
    row retains the `body`, so it is stored once regardless of how many entries are invalid.
    """

    def is_invalid(entry: Column) -> Column:
        return entry["raw_symbol"].isNull() | parse_price(entry["price_text"]).isNull()

    entries = (
        with_entries(payloads, venues)
        .filter(col("entries").isNull() | (size("entries") > 0))
        .withColumn(
            "first_bad", array_position(transform("entries", is_invalid), True) - 1
        )
        .select("*", posexplode_outer("entries").alias("position", "entry"))
    )
    with_price = with_pushdown_barrier(
        entries, price=parse_price(col("entry.price_text"))
    )
    shape = col("payload_shape")
    body = col("body")
    symbol = col("entry.raw_symbol")
    payload_error = (
        when(shape.isNull() | ~shape.isin(*BODY_SCHEMAS), "unknown_exchange")
        .when(body.isNull() | (body == ""), "no_body")
        .when(json_text.is_json(body), "wrong_shape")
        .otherwise("not_json")
    )
    reason = (
        when(col("position").isNull(), payload_error)
        .when(symbol.isNull(), "no_symbol")
        .when(col("entry.price_text").isNull(), "no_price")
        .when(col("price").isNull(), "bad_price")
    )
    price = when(symbol.isNotNull(), col("price"))
    return with_price.select(
        *_PAYLOAD_COLUMNS,
        "payload_shape",
        coalesce(col("position") + 1, lit(0)).alias("entry_no"),
        symbol.alias("raw_symbol"),
        normalize_symbol(shape, symbol).alias("trading_pair"),
        price.alias("price"),
        reason.alias("reason"),
        when(col("position").eqNullSafe(col("first_bad")), body).alias("body"),
    )


def get_rejected_entries(entries: DataFrame) -> DataFrame:
    """Return the distinct unparseable payloads and invalid entries from `validate_entries`."""
    fields = ("payload_id", "entry_no", "exchange", "reason", "fetched_at", "body")
    return entries.filter(col("price").isNull()).select(*fields).distinct()


def filter_valid_entries(
    entries: DataFrame, symbols: DataFrame | None = None
) -> DataFrame:
    """Keep the `validate_entries` rows that have a price.

    A list response includes every symbol the exchange trades, so if the `symbols` catalogue is
    provided, list entries are limited to those the collector requested.
    """
    valid_entries = entries.filter(col("price").isNotNull()).drop("reason", "body")
    if symbols is None:
        return valid_entries
    requested_symbols = symbols.select(*_SYMBOL_KEY, lit(True).alias("is_asked"))
    joined = join_lookup(
        valid_entries, requested_symbols, _SYMBOL_KEY, "left", salt_by="payload_id"
    )
    return joined.filter((col("payload_shape") != LIST) | col("is_asked")).drop(
        "is_asked"
    )


def extract_quotes(
    entries: DataFrame, symbols: DataFrame | None = None, *, per: str = "trading_pair"
) -> DataFrame:
    """Deduplicate to the last valid entry for each payload and `per` key (pair or raw symbol)."""
    fields = ("raw_symbol", "trading_pair", "price")
    agg_exprs = (max_by(name, "entry_no").alias(name) for name in fields if name != per)
    last_entries = (
        filter_valid_entries(entries, symbols)
        .groupBy(*_PAYLOAD_COLUMNS, per)
        .agg(*agg_exprs)
    )
    observed_at = col("fetched_at").alias("observed_at")
    return last_entries.select(
        "payload_id", "collector_id", observed_at, "exchange", *fields
    )


def filter_by_shape(payloads: DataFrame, venues: DataFrame, shape: str) -> DataFrame:
    """Keep payloads from exchanges whose payload shape is `shape`."""
    return payloads.join(
        venues.filter(col("payload_shape") == shape), "exchange", "left_semi"
    )


def find_missing_symbols(
    payloads: DataFrame, venues: DataFrame, symbols: DataFrame
) -> DataFrame:
    """Return one row per parsed list response and requested symbol that has no valid price."""
    parsed = with_entries(filter_by_shape(payloads, venues, LIST), venues).filter(
        col("entries").isNotNull()
    )
    priced_entries = F.filter(
        "entries", lambda entry: parse_price(entry["price_text"]).isNotNull()
    )
    responses = parsed.select(
        *_PAYLOAD_COLUMNS, array_compact(priced_entries["raw_symbol"]).alias("priced")
    )
    return (
        join_lookup(
            responses, symbols, ["collector_id", "exchange"], salt_by="payload_id"
        )
        .filter(~array_contains("priced", col("raw_symbol")))
        .select("payload_id", "raw_symbol", "collector_id", "exchange", "fetched_at")
        .distinct()
    )
