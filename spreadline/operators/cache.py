"""Cache of recent opportunities: record encoding, TTL expiry and reconciliation with history."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    least,
    lit,
    max_by,
    regexp_extract,
    struct,
    when,
)

from spreadline.defaults import CACHE_KEY_PREFIX, CACHE_THRESHOLD_PCT, CACHE_TTL
from spreadline.functions import json_text
from spreadline.functions.numbers import is_finite
from spreadline.functions.times import (
    timestamp_literal,
    parse_time_text,
    time_text,
    within_last,
)
from spreadline.operators.evaluation import with_pushdown_barrier

# A payload contains `timestamp` followed by these opportunity fields.
_STRING_FIELDS = ("trading_pair", "buy_exchange", "sell_exchange")
_NUMERIC_FIELDS = ("buy_price", "sell_price", "profit_pct", "volume_limit")

_FIELD_DEFINITIONS = [f"{name}: string" for name in _STRING_FIELDS] + [
    f"{name}: double" for name in _NUMERIC_FIELDS
]
_PAYLOAD_SCHEMA = f"struct<timestamp: string, {', '.join(_FIELD_DEFINITIONS)}>"


def cache_key() -> Column:
    """Build an opportunity's key, `arbitrage:PAIR:TIME`. Keys for the same pair sort by time."""
    parts = lit(CACHE_KEY_PREFIX), "trading_pair", time_text(col("ts"), separator=" ")
    return concat_ws(":", *parts).alias("cache_key")


def meets_cache_threshold(threshold: float = CACHE_THRESHOLD_PCT) -> Column:
    """Check whether an opportunity's profit is finite and at least `threshold`."""
    return is_finite(col("profit_pct")) & (col("profit_pct") >= threshold)


def build_cache_records(opportunities: DataFrame, cached_at: Column) -> DataFrame:
    """Build a cache record with a JSON payload for each opportunity."""
    payload = json_text.to_json_object(
        {"timestamp": time_text(col("ts"))}
        | {name: col(name) for name in _STRING_FIELDS},
        {name: col(name) for name in _NUMERIC_FIELDS},
    )
    return opportunities.select(
        cache_key(), payload.alias("payload"), cached_at.alias("cached_at")
    )


def decode(entries: DataFrame) -> DataFrame:
    """Parse each payload into opportunity columns. Missing or mistyped fields become null."""
    payload = col("payload")
    document = col("document")
    parsed = entries.withColumn(
        "document", json_text.parse_json_envelope(payload, _PAYLOAD_SCHEMA)
    ).withColumn("document", json_text.unwrap_json_envelope(document, payload))
    decoded = with_pushdown_barrier(
        parsed,
        ts=parse_time_text(document["timestamp"]),
        **{
            name: json_text.get_string_field(document, name, payload)
            for name in _STRING_FIELDS
        },
        **{
            name: json_text.get_double_field(document, name, payload)
            for name in _NUMERIC_FIELDS
        },
    )
    return decoded.drop("document")


def is_well_formed() -> Column:
    """Check whether a decoded entry has a timestamp, a trading pair and a finite profit."""
    has_profit = is_finite(col("profit_pct")).eqNullSafe(True)
    return col("ts").isNotNull() & col("trading_pair").isNotNull() & has_profit


def with_entry_metadata(entries: DataFrame, ttl: timedelta = CACHE_TTL) -> DataFrame:
    """Return each entry with its payload's timestamp and profit, and its expiry time."""
    return decode(entries).select(
        "cache_key",
        "payload",
        time_text(col("ts")).alias("payload_time"),
        "profit_pct",
        (col("cached_at") + ttl).alias("expires_at"),
    )


def _latest_payload() -> Column:
    return max_by("payload", struct("cached_at", "cache_write_id")).alias("payload")


def get_live_entries(
    cache: DataFrame, now: datetime, ttl: timedelta = CACHE_TTL
) -> DataFrame:
    """Return the latest `payload` of each unexpired key in the write log, as of `now`."""
    live_writes = cache.filter(within_last(col("cached_at"), ttl, now))
    return live_writes.groupBy("cache_key").agg(_latest_payload())


def get_live_opportunities(cache: DataFrame, now: datetime) -> DataFrame:
    """Return the `cache_key` and opportunity fields of each well-formed live entry."""
    return decode(get_live_entries(cache, now)).filter(is_well_formed()).drop("payload")


def expire_entries(
    writes: DataFrame, now: datetime, ttl: timedelta = CACHE_TTL
) -> DataFrame:
    """Return every key written up to `now` with its expiry time, nulling out expired payloads."""
    cached_at = col("cached_at")
    is_live = within_last(cached_at, ttl, now)
    return (
        writes.filter(cached_at <= timestamp_literal(now))
        .withColumn("payload", when(is_live, col("payload")))
        .groupBy("cache_key")
        .agg(
            count("*").alias("write_count"),
            F.max(cached_at).alias("cached_at"),
            _latest_payload(),
        )
        .select(
            "cache_key",
            "write_count",
            "cached_at",
            (cached_at + ttl).alias("expires_at"),
            is_live.alias("is_live"),
            "payload",
        )
    )


def _should_be_cached(now: datetime) -> Column:
    return meets_cache_threshold() & within_last(col("ts"), CACHE_TTL, now)


def find_missing_records(
    cache: DataFrame, history: DataFrame, now: datetime
) -> DataFrame:
    """Build records, cached at `now`, for history rows that should be in the cache but are not."""
    live_keys = cache.filter(within_last(col("cached_at"), CACHE_TTL, now)).select(
        "cache_key"
    )
    expected = history.filter(_should_be_cached(now)).withColumn(
        "cache_key", cache_key()
    )
    return build_cache_records(
        expected.join(live_keys.distinct(), "cache_key", "left_anti"),
        timestamp_literal(now),
    )


def find_inconsistencies(
    cache: DataFrame, history: DataFrame, now: datetime
) -> DataFrame:
    """Reconcile the live cache with history and return each mismatched key with a `finding`.

    An entry can refer to a row of any age, but its key contains the date. The history scan is
    therefore pruned to start at the earliest date that is, or should be, in the cache.
    """
    trade = struct(
        "buy_exchange", "sell_exchange", "buy_price", "sell_price", "profit_pct"
    )
    live_entries = get_live_entries(cache, now)
    cached = decode(live_entries).select(
        "cache_key", trade.alias("cached"), is_well_formed().alias("is_readable")
    )
    key_date = regexp_extract("cache_key", r":([-+\d]+) [\d:.]+\z", 1).try_cast("date")
    live_writes = cache.filter(within_last(col("cached_at"), CACHE_TTL, now))
    earliest_date = least(
        F.min(key_date), (timestamp_literal(now) - CACHE_TTL).cast("date")
    )
    (start_date,) = live_writes.agg(earliest_date.cast("string")).first()
    stored = history.filter(col("ts") >= lit(start_date).cast("timestamp_ntz")).select(
        cache_key(), trade.alias("stored"), _should_be_cached(now).alias("is_expected")
    )
    finding = (
        when(col("cached").isNull(), when(col("is_expected"), "not_cached"))
        .when(col("stored").isNull(), "not_stored")
        .when(~col("is_readable"), "unreadable")
        .when(col("cached") != col("stored"), "differs")
    )
    joined = cached.join(stored, "cache_key", "full")
    return joined.select("cache_key", finding.alias("finding")).dropna()
