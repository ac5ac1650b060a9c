"""Serving layer: queries against the cache and the history table as of `now`."""

import logging
from collections.abc import Callable
from datetime import datetime, timedelta

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from spreadline import defaults
from spreadline.functions.times import DAY, HOUR, as_utc, within_last
from spreadline.operators import performance as exchange_report
from spreadline.operators import serving
from spreadline.sources.literal import create_literal_df
from spreadline.sources.scratch import materialize
from spreadline.sources.stores import read_cache, read_history

log = logging.getLogger(__name__)

_HEALTH_SCHEMA = (
    "store string, rows_last_hour bigint, newest_at timestamp_ntz, age_seconds double, "
    "is_healthy boolean, problem string"
)


def current(
    spark: SparkSession,
    cache: str,
    now: datetime,
    min_profit: float = defaults.STRONG_PROFIT_PCT,
    pair: str | None = None,
) -> DataFrame:
    """List live cached opportunities, optionally filtered by `pair` (supports `*` and `?`)."""
    entries = read_cache(spark, cache, now)
    if pair and {"*", "?"} & set(pair):
        return serving.get_current_by_pattern(entries, now, pair, min_profit)
    return serving.current(entries, now, min_profit, pair)


def pair_history(
    spark: SparkSession,
    history: str,
    pair: str,
    now: datetime,
    hours: int = defaults.HISTORY_HOURS,
    min_profit: float = defaults.HISTORY_MIN_PROFIT_PCT,
) -> DataFrame:
    """List a pair's stored opportunities from the last `hours`, newest first."""
    recent = read_history(spark, history, hours * HOUR, now)
    return serving.get_pair_history(recent, pair, now, hours, min_profit)


def performance(
    spark: SparkSession,
    history: str,
    now: datetime,
    hours: int = defaults.PERFORMANCE_HOURS,
) -> DataFrame:
    """Report each exchange's buy-side and sell-side performance over the last `hours`."""
    return exchange_report.build_overall_report(
        read_history(spark, history, hours * HOUR, now)
    )


def latest(spark: SparkSession, cache: str, history: str, now: datetime) -> DataFrame:
    """Return the latest opportunity for each stored pair, checking the cache first."""
    return serving.get_latest_per_pair(
        read_cache(spark, cache, now), read_history(spark, history), now
    )


def monitor(spark: SparkSession, cache: str, history: str, now: datetime) -> DataFrame:
    """Format each pair's latest opportunity for display."""
    return serving.format_display_rows(latest(spark, cache, history, now))


def summary(spark: SparkSession, cache: str, history: str, now: datetime) -> DataFrame:
    """Count the monitor's rows and average their displayed profit."""
    return serving.summary(latest(spark, cache, history, now))


def overview(spark: SparkSession, cache: str, history: str, now: datetime) -> DataFrame:
    """Return each pair's latest opportunity with stored and current counts, and log a summary."""
    latest_df = materialize(latest(spark, cache, history, now), "latest")
    log.info("monitor %s", serving.summary(latest_df).first().asDict())
    return serving.overview(
        latest_df, read_history(spark, history), current(spark, cache, now)
    )


def health(
    spark: SparkSession,
    cache: str,
    history: str,
    now: datetime,
    max_age: timedelta = defaults.ALLOWED_LATENESS,
) -> DataFrame:
    """Check that each store is readable and was updated within `max_age`; report any `problem`."""
    now = as_utc(now)

    def read_cache_times(lookback: timedelta) -> DataFrame:
        times = read_cache(spark, cache).select("cached_at")
        return times.filter(within_last(col("cached_at"), lookback, now))

    def read_history_times(lookback: timedelta) -> DataFrame:
        return read_history(spark, history, lookback, now).select("ts")

    readers = {"cache": read_cache_times, "history": read_history_times}
    rows = [
        (store, *_check_freshness(reader, now, max_age))
        for store, reader in readers.items()
    ]
    return create_literal_df(spark, _HEALTH_SCHEMA, rows)


def _check_freshness(
    read_times: Callable[[timedelta], DataFrame], now: datetime, max_age: timedelta
) -> tuple:
    """Check the age of a store's latest write, widening the one-hour lookback only if empty."""
    for lookback in (HOUR, DAY, 32 * DAY, now - datetime.min):
        try:
            count, latest_ts = (
                read_times(lookback).toDF("at").agg(F.count("*"), F.max("at")).first()
            )
        except (PySparkException, Py4JJavaError, ValueError) as error:
            return (
                None,
                None,
                None,
                False,
                f"unreadable: {str(error).strip().splitlines()[0]}",
            )
        if latest_ts is not None:
            age = now - latest_ts
            rows_last_hour = count if lookback == HOUR else 0
            problem = None if age < max_age else "stale"
            return (
                rows_last_hour,
                latest_ts,
                age.total_seconds(),
                problem is None,
                problem,
            )
    return 0, None, None, False, "empty"
