"""Point-in-time queries over the cache and the history, for traders and the monitor."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    concat,
    count,
    desc,
    lit,
    max_by,
    struct,
    when,
)

from spreadline import defaults
from spreadline.functions.numbers import is_finite, round_to_cents, two_decimals_text
from spreadline.functions.symbols import matches_wildcards
from spreadline.functions.times import (
    HOUR,
    format_time_of_day,
    timestamp_literal,
    time_text,
    within_last,
)
from spreadline.operators.cache import get_live_opportunities
from spreadline.operators.ordering import with_list_positions
from spreadline.schemas import OPPORTUNITY_FIELDS


def current(
    cache: DataFrame,
    now: datetime,
    min_profit: float = defaults.STRONG_PROFIT_PCT,
    trading_pair: str | None = None,
) -> DataFrame:
    """Return the live cached opportunities with at least `min_profit`, ranked by key descending."""
    predicate = col("profit_pct") >= min_profit
    if trading_pair:
        # The key prefix avoids reading other pairs. A pair may contain a colon, so the payload
        # still has to be checked for an exact match.
        prefix = f"{defaults.CACHE_KEY_PREFIX}:{trading_pair}:"
        cache = cache.filter(col("cache_key").startswith(prefix))
        predicate &= col("trading_pair") == trading_pair
    return with_list_positions(
        get_live_opportunities(cache, now).filter(predicate), desc("cache_key")
    )


def get_current_by_pattern(
    cache: DataFrame,
    now: datetime,
    pattern: str,
    min_profit: float = defaults.STRONG_PROFIT_PCT,
) -> DataFrame:
    """Return `current` for the keys whose pair matches a pattern with `*` and `?` wildcards."""
    matches_pattern = matches_wildcards(
        col("cache_key"), f"{defaults.CACHE_KEY_PREFIX}:{pattern}:*"
    )
    return current(cache.filter(matches_pattern), now, min_profit)


def get_pair_history(
    history: DataFrame,
    trading_pair: str,
    now: datetime,
    hours: int = defaults.HISTORY_HOURS,
    min_profit: float = defaults.HISTORY_MIN_PROFIT_PCT,
) -> DataFrame:
    """Return one pair's opportunities from the last `hours`, ranked newest first."""
    ts, profit = col("ts"), col("profit_pct")
    filtered = history.filter(
        (col("trading_pair") == trading_pair)
        & within_last(ts, hours * HOUR, now)
        & is_finite(profit)
        & (profit >= min_profit)
    )
    formatted = filtered.select(*OPPORTUNITY_FIELDS, time_text(ts).alias("time_text"))
    return with_list_positions(formatted, ts.desc())


def get_latest_per_pair(
    cache: DataFrame, history: DataFrame, now: datetime
) -> DataFrame:
    """Return each stored pair's latest opportunity and its `origin`, preferring the cache."""
    row = struct(*OPPORTUNITY_FIELDS)
    stored = (
        history.filter(
            (col("ts") <= timestamp_literal(now)) & is_finite(col("profit_pct"))
        )
        .groupBy("trading_pair")
        .agg(max_by(row, "ts").alias("stored"))
    )
    cached = (
        get_live_opportunities(cache, now)
        .groupBy("trading_pair")
        .agg(max_by(row, "cache_key").alias("cached"))
    )
    origin = when(col("cached").isNull(), "store").otherwise("cache")
    return (
        stored.join(cached, "trading_pair", "left")
        .select(coalesce("cached", "stored").alias("latest"), origin.alias("origin"))
        .select("latest.*", "origin")
    )


def format_display_rows(latest: DataFrame) -> DataFrame:
    """Format opportunities as the monitor's seven text columns."""

    def format_dollars(col_name: str) -> Column:
        return concat(lit("$"), two_decimals_text(col(col_name))).alias(
            f"{col_name}_text"
        )

    return latest.select(
        "trading_pair",
        col("buy_exchange").alias("buy_at"),
        col("sell_exchange").alias("sell_at"),
        format_dollars("buy_price"),
        format_dollars("sell_price"),
        concat(two_decimals_text(col("profit_pct")), lit("%")).alias("profit_text"),
        format_time_of_day(col("ts")).alias("clock_text"),
    )


def summary(latest: DataFrame) -> DataFrame:
    """Return the monitor's row count and the mean of its displayed (rounded) profits."""
    return latest.agg(
        count("*").alias("total_opportunities"),
        avg(round_to_cents(col("profit_pct"))).alias("avg_profit"),
    )


def overview(
    latest: DataFrame, history: DataFrame, current_opportunities: DataFrame
) -> DataFrame:
    """Return each pair's `latest` opportunity with its stored and current opportunity counts."""

    def count_by_pair(df: DataFrame, count_col: str) -> DataFrame:
        return df.groupBy("trading_pair").agg(count("*").alias(count_col))

    return (
        latest.select(
            "trading_pair",
            "ts",
            "buy_exchange",
            "sell_exchange",
            "profit_pct",
            "origin",
        )
        .join(count_by_pair(history, "stored_count"), "trading_pair")
        .join(
            count_by_pair(current_opportunities, "current_count"),
            "trading_pair",
            "left",
        )
        .fillna({"current_count": 0})
    )
