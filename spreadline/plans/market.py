"""Snapshots, statistics, conversions and models over the quote archive."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from spreadline.functions.times import HOUR, SECOND
from spreadline.models import price_offsets, quote_errors, spread_dynamics
from spreadline.operators import (
    conversions,
    detection,
    market_stats,
    quotes,
    sketches,
    snapshots,
)
from spreadline.plans.settings import (
    FIRST_TICK,
    LAST_TICK,
    TRAIN_BEFORE,
    resolve_output_paths,
)
from spreadline.sources.archive import load, load_tables
from spreadline.sources.keyed_table import KeyedTable

_QUOTES_TABLE = "venue_quotes"


def snapshots_fresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build per-minute snapshots of each pair using only prices observed in that minute."""
    return quotes.build_minute_snapshots(load(spark, data_dir, _QUOTES_TABLE))


def snapshots_carry_forward(
    spark: SparkSession,
    data_dir: str,
    first_tick: datetime = FIRST_TICK,
    last_tick: datetime = LAST_TICK,
) -> DataFrame:
    """Build hourly snapshots of each pair, forward-filling exchange prices without expiry."""
    quotes_df = load(spark, data_dir, _QUOTES_TABLE)
    return snapshots.snapshot_at_intervals(
        quotes_df, HOUR, first_tick=first_tick, last_tick=last_tick
    )


def snapshots_max_staleness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build snapshots of each pair every 30 seconds from prices at most one minute old."""
    quotes_df = load(spark, data_dir, _QUOTES_TABLE)
    return snapshots.snapshot_at_intervals(
        quotes_df, 30 * SECOND, max_age=60 * SECOND
    ).drop("oldest_observed_at")


def detect_on_every_quote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect opportunities after each price update rather than at polling ticks."""
    return detection.detect_per_quote(load(spark, data_dir, _QUOTES_TABLE))


def phantom_spreads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find wide spreads caused solely by forward-filling a stale exchange price."""
    return snapshots.find_stale_price_spreads(load(spark, data_dir, _QUOTES_TABLE))


def price_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one-minute OHLC bars per pair and exchange."""
    return market_stats.build_ohlc_bars(load(spark, data_dir, _QUOTES_TABLE))


def time_weighted_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each exchange's hourly time-weighted average price (TWAP)."""
    return market_stats.compute_time_weighted_prices(
        load(spark, data_dir, _QUOTES_TABLE)
    )


def consensus_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find quotes over 2% from the consensus price, which would cause false opportunities."""
    return market_stats.find_outliers(load(spark, data_dir, _QUOTES_TABLE))


def volatility_and_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly volatility and spread per pair to show when spreads widen."""
    return market_stats.compute_hourly_volatility(load(spark, data_dir, _QUOTES_TABLE))


def exchange_lead_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate price changes between exchanges at lags of 0, 10 and 20 seconds."""
    return market_stats.compute_lead_lag(load(spark, data_dir, _QUOTES_TABLE))


def triangular_opportunities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find spreads between an asset's direct and cross-rate USDT prices on the same exchange."""
    return conversions.find_triangular_arbitrage(load(spark, data_dir, _QUOTES_TABLE))


def implied_usdt_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price each asset in USDT along the shortest path of quoted pairs, if one exists."""
    asset_prices_df = conversions.compute_asset_prices(
        load(spark, data_dir, _QUOTES_TABLE)
    )
    return asset_prices_df.withColumnRenamed("price", "usdt_price")


def best_conversion_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the best hourly rate from USDT to each asset in up to four trades, after fees."""
    rates_df = conversions.get_best_hourly_rates(
        *load_tables(spark, data_dir, _QUOTES_TABLE, "venues")
    )
    return conversions.find_best_conversions(rates_df)


def profitable_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find, for each hour, the assets that can reach a trade cycle that is profitable after fees.

    Cycles may have any length. There can be exponentially many, so only one is listed per row.
    """
    rates_df = conversions.get_best_hourly_rates(
        *load_tables(spark, data_dir, _QUOTES_TABLE, "venues")
    )
    return conversions.find_assets_reaching_cycles(rates_df)


def exchange_price_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each exchange's typical price premium or discount in basis points."""
    return price_offsets.estimate_exchange_offsets(load(spark, data_dir, _QUOTES_TABLE))


def approx_active_pairs(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Estimate daily and cumulative distinct pair counts per exchange from saved sketches.

    Sketches accumulate in `out_dir`, so later runs need only new quotes, including late arrivals.
    """
    (sketches_path,) = resolve_output_paths(spark, out_dir, "sketches")
    table = KeyedTable(
        spark,
        sketches_path,
        sketches.DAILY_PAIR_SKETCHES_SCHEMA,
        ["exchange", "quote_date"],
    )
    new_sketches_df = sketches.build_daily_pair_sketches(
        load(spark, data_dir, _QUOTES_TABLE)
    )
    table.replace(
        sketches.merge_pair_sketches(new_sketches_df.unionByName(table.read())),
        cluster=False,
    )
    return sketches.estimate_active_pairs(table.read())


def approx_busiest_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find feeds that account for roughly 0.2% or more of all quotes, using constant memory."""
    return sketches.find_frequent_feeds(load(spark, data_dir, _QUOTES_TABLE))


def spread_half_life(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the mean-reversion half-life of each pair's spread."""
    return spread_dynamics.estimate_half_lives(load(spark, data_dir, _QUOTES_TABLE))


def forecast_next_spread(
    spark: SparkSession,
    data_dir: str,
    train_before: datetime = TRAIN_BEFORE,
    out_dir: str | None = None,
) -> DataFrame:
    """Forecast the spread one minute ahead for each held-out pair and minute."""
    (model_dir,) = resolve_output_paths(spark, out_dir, "forecast")
    return spread_dynamics.forecast_spreads(
        load(spark, data_dir, _QUOTES_TABLE), train_before, model_dir
    )


def learn_bad_quote_scores(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Score each quote by the relative likelihood of a feed error versus a real price gap."""
    (profiles_path,) = resolve_output_paths(spark, out_dir, "profiles")
    return quote_errors.fit_and_score(
        load(spark, data_dir, _QUOTES_TABLE), profiles_path
    )
