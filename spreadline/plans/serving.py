"""Read service and monitor queries, for a single request or a whole request log."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from spreadline import defaults
from spreadline.jobs import serve
from spreadline.operators import requests, serving
from spreadline.plans.settings import AS_OF
from spreadline.sources.archive import load, load_tables, table_path

_CACHE = "cache_writes"
_HISTORY = "stored_opportunities"


def _get_store_paths(data_dir: str) -> tuple[str, str]:
    return table_path(data_dir, _CACHE), table_path(data_dir, _HISTORY)


def current_opportunities(
    spark: SparkSession,
    data_dir: str,
    now: datetime = AS_OF,
    min_profit: float = defaults.STRONG_PROFIT_PCT,
    pair: str | None = None,
) -> DataFrame:
    """Return unexpired cached opportunities that meet the profit threshold."""
    return serve.current(spark, table_path(data_dir, _CACHE), now, min_profit, pair)


def current_opportunities_by_pattern(
    spark: SparkSession,
    data_dir: str,
    now: datetime = AS_OF,
    pattern: str = "B*/USD?",
    min_profit: float = defaults.CACHE_THRESHOLD_PCT,
) -> DataFrame:
    """Return unexpired cached opportunities for pairs that match a wildcard pattern."""
    cache_df = load(spark, data_dir, _CACHE)
    return serving.get_current_by_pattern(cache_df, now, pattern, min_profit).drop(
        "total_count"
    )


def opportunity_history(
    spark: SparkSession,
    data_dir: str,
    pair: str = "BTC/USDT",
    now: datetime = AS_OF,
    hours: int = defaults.HISTORY_HOURS,
    min_profit: float = defaults.HISTORY_MIN_PROFIT_PCT,
) -> DataFrame:
    """Return a pair's recent opportunities, newest first."""
    return serve.pair_history(
        spark, table_path(data_dir, _HISTORY), pair, now, hours, min_profit
    )


def exchange_performance(
    spark: SparkSession,
    data_dir: str,
    now: datetime = AS_OF,
    hours: int = defaults.PERFORMANCE_HOURS,
) -> DataFrame:
    """Report recent buy-side and sell-side opportunity counts and profit per exchange."""
    return serve.performance(spark, table_path(data_dir, _HISTORY), now, hours)


def monitor_latest_per_pair(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Return each known pair's latest opportunity from the cache, falling back to the history."""
    return serve.latest(spark, *_get_store_paths(data_dir), now)


def monitor_display_rows(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Format each pair's latest opportunity as the monitor's seven text columns."""
    return serve.monitor(spark, *_get_store_paths(data_dir), now)


def monitor_summary(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Return the monitor's pair count and average displayed profit."""
    return serve.summary(spark, *_get_store_paths(data_dir), now)


def store_health(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Check whether the cache and the history are still receiving writes."""
    return serve.health(spark, *_get_store_paths(data_dir), now)


def answer_history_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the match count and the latest and best matches for each logged history request."""
    return requests.compute_history_responses(
        *load_tables(spark, data_dir, "api_requests", _HISTORY)
    )


def answer_current_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count cached opportunities as of each logged request for current opportunities."""
    return requests.compute_current_responses(
        *load_tables(spark, data_dir, "api_requests", _CACHE)
    )


def answer_performance_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the exchange report for the period of each logged performance request."""
    return requests.compute_performance_responses(
        *load_tables(spark, data_dir, "api_requests", _HISTORY)
    )
