"""Reports and models over the opportunity history."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from spreadline.models import pair_clusters, survival
from spreadline.operators import opportunity_stats, performance, sketches, what_if
from spreadline.plans.settings import TRAIN_BEFORE, resolve_output_paths
from spreadline.sources.archive import load, load_tables

_HISTORY_TABLE = "stored_opportunities"


def opportunity_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize consecutive opportunities by route to measure how long spreads stay open."""
    return opportunity_stats.sessionize_routes(load(spark, data_dir, _HISTORY_TABLE))


def route_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three buy-to-sell routes per pair by opportunity count."""
    return opportunity_stats.get_top_routes(load(spark, data_dir, _HISTORY_TABLE))


def top_opportunities_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most profitable opportunities per pair and day."""
    return opportunity_stats.get_daily_top_opportunities(
        load(spark, data_dir, _HISTORY_TABLE)
    )


def opportunity_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the dashboard summary by pair, day and hour, with subtotals."""
    return opportunity_stats.rollup(load(spark, data_dir, _HISTORY_TABLE))


def rolling_exchange_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the rolling 24-hour exchange report for each hour to track buy and sell roles."""
    return performance.build_rolling_report(load(spark, data_dir, _HISTORY_TABLE))


def net_profit_after_fees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return opportunities that remain profitable after both exchanges' trading fees."""
    return opportunity_stats.filter_profitable_after_fees(
        *load_tables(spark, data_dir, _HISTORY_TABLE, "venues")
    )


def backtest_exchange_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest high-profit opportunities for each exchange's cash flows and required funding."""
    return what_if.compute_balances(
        what_if.simulate_cash_flows(
            *load_tables(spark, data_dir, _HISTORY_TABLE, "venues")
        )
    )


def rolling_profit_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare profit to the pair's last five minutes to separate spikes from persistent spreads."""
    return opportunity_stats.compare_to_baseline(load(spark, data_dir, _HISTORY_TABLE))


def approx_profit_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of profit for each pair."""
    return sketches.estimate_profit_quantiles(load(spark, data_dir, _HISTORY_TABLE))


def predict_opportunity_survival(
    spark: SparkSession,
    data_dir: str,
    train_before: datetime = TRAIN_BEFORE,
    out_dir: str | None = None,
) -> DataFrame:
    """Predict the probability that each held-out opportunity is open 5 to 10 seconds later."""
    (model_dir,) = resolve_output_paths(spark, out_dir, "survival")
    return survival.predict_survival(
        load(spark, data_dir, _HISTORY_TABLE), train_before, model_dir
    )


def cluster_pairs(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Group pairs into four clusters by behaviour to help decide which to watch."""
    (centroids_path,) = resolve_output_paths(spark, out_dir, "centres")
    return pair_clusters.cluster(load(spark, data_dir, _HISTORY_TABLE), centroids_path)
