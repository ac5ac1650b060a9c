"""Shared preprocessing steps for quotes.

These reduce the archive with a map-side aggregation, after which even the hottest pair has at most
one row per exchange and time bucket.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    col,
    collect_list,
    size,
    sort_array,
    struct,
)

from spreadline.defaults import MIN_EXCHANGES
from spreadline.functions.numbers import is_usable_price
from spreadline.functions.spreads import spread_pct_of
from spreadline.functions.times import MINUTE, bucket_start

FEED_KEY = ("trading_pair", "exchange")


def is_valid_quote() -> Column:
    """Check whether a quote has all required fields and a finite, positive price."""
    return (
        col("observed_at").isNotNull()
        & col("exchange").isNotNull()
        & col("trading_pair").isNotNull()
        & col("price").isNotNull()
        & is_usable_price(col("price"))
    )


def filter_valid_quotes(quotes: DataFrame) -> DataFrame:
    """Keep valid quotes, without removing duplicates."""
    return quotes.filter(is_valid_quote())


def latest(quotes: DataFrame, *keys: str, **extra_aggs: Column) -> DataFrame:
    """Return the `observed_at`, `seq` and `price` of each key's latest quote.

    Duplicates do not affect which quote is selected. `extra_aggs` are additional aggregates over
    the key's quotes.
    """
    aggregates = {"newest": F.max(struct("observed_at", "seq", "price")), **extra_aggs}
    grouped = quotes.groupBy(*keys).agg(
        *(expr.alias(name) for name, expr in aggregates.items())
    )
    return grouped.select(*keys, "newest.*", *extra_aggs)


def get_closing_quotes(
    quotes: DataFrame, width: timedelta = MINUTE, bucket_col: str = "minute_start"
) -> DataFrame:
    """Return each feed's latest valid quote per time bucket, omitting empty buckets."""
    bucketed = filter_valid_quotes(quotes).withColumn(
        bucket_col, bucket_start("observed_at", width)
    )
    return latest(bucketed, bucket_col, *FEED_KEY)


def build_snapshots(prices: DataFrame, *keys: str) -> DataFrame:
    """Group one price per exchange into a snapshot per key, with its oldest price's timestamp."""
    grouped = prices.groupBy(*keys).agg(
        sort_array(collect_list(struct("exchange", "price"))).alias("board"),
        F.min("observed_at").alias("oldest_observed_at"),
    )
    return grouped.filter(has_enough_exchanges()).select(
        *keys, *snapshot_fields(), "oldest_observed_at"
    )


def has_enough_exchanges() -> Column:
    """Check whether the `board` array has prices from enough exchanges to compute a spread."""
    return size("board") >= MIN_EXCHANGES


def snapshot_fields() -> list[Column]:
    """Derive `exchanges`, `prices` and the absolute and percentage spreads from `board`."""
    prices = col("board.price")
    return [
        col("board.exchange").alias("exchanges"),
        prices.alias("prices"),
        (array_max(prices) - array_min(prices)).alias("max_diff"),
        spread_pct_of(prices).alias("max_diff_pct"),
    ]


def build_minute_snapshots(quotes: DataFrame) -> DataFrame:
    """Build a snapshot per pair and clock minute, using only prices observed in that minute."""
    return build_snapshots(
        get_closing_quotes(quotes), "minute_start", "trading_pair"
    ).drop("oldest_observed_at")
