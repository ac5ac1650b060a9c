"""Queries that normalize raw exchange responses into quotes and snapshots and audit collectors."""

from pyspark.sql import DataFrame, SparkSession

from spreadline.functions.symbols import LIST, MAP, NESTED
from spreadline.jobs import chain, collect
from spreadline.operators import collectors, messages, payloads
from spreadline.plans.settings import resolve_output_paths
from spreadline.sources.archive import load, load_tables


def _load_entries_by_shape(spark: SparkSession, data_dir: str, shape: str) -> DataFrame:
    payloads_df, venues_df = load_tables(spark, data_dir, "venue_payloads", "venues")
    return payloads.validate_entries(
        payloads.filter_by_shape(payloads_df, venues_df, shape), venues_df
    )


def normalize_list_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract one quote per requested symbol from list-shaped responses."""
    entries_df = _load_entries_by_shape(spark, data_dir, LIST)
    symbols_df = load(spark, data_dir, "venue_symbols")
    return payloads.extract_quotes(entries_df, symbols_df, per="raw_symbol").drop(
        "collector_id"
    )


def normalize_nested_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract quotes from nested single-price responses, mapping USD to USDT."""
    return payloads.extract_quotes(
        _load_entries_by_shape(spark, data_dir, NESTED)
    ).drop("collector_id")


def normalize_map_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract quotes from map-shaped responses, mapping XBT to BTC."""
    return payloads.extract_quotes(_load_entries_by_shape(spark, data_dir, MAP)).drop(
        "collector_id"
    )


def normalize_payloads(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load all exchange responses into the quote table and quarantine rejected records."""
    return collect.normalize(
        spark, data_dir, *resolve_output_paths(spark, out_dir, "quotes", "quarantine")
    )


def payload_rejects(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return quarantined responses (entry 0) and entries with their rejection reasons."""
    (quarantine_path,) = resolve_output_paths(spark, out_dir, "quarantine")
    return collect.quarantine_payloads(spark, data_dir, quarantine_path).drop(
        "fetched_at", "body"
    )


def missing_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find requested symbols that have no price in a list-shaped response."""
    tables = load_tables(spark, data_dir, "venue_payloads", "venues", "venue_symbols")
    return payloads.find_missing_symbols(*tables)


def symbol_pair_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map configured symbols to trading pairs, flagging collisions and unwatched pairs."""
    tables = load_tables(spark, data_dir, "venue_symbols", "venues", "watched_pairs")
    return collectors.symbol_mapping(*tables)


def collector_poll_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the URLs each collector polls per tick from its symbol catalogue."""
    return collectors.build_poll_requests(
        *load_tables(spark, data_dir, "venue_symbols", "venues")
    )


def watched_pair_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which exchanges have quoted each watched pair and whether it can be published."""
    tables = load_tables(
        spark, data_dir, "venue_payloads", "venues", "venue_symbols", "watched_pairs"
    )
    return collectors.pair_coverage(*tables)


def exchange_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods of consecutive exchange failures, when stale prices were published as new."""
    return collectors.find_outages(
        *load_tables(spark, data_dir, "venue_payloads", "venues")
    )


def tick_cadence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each collector's adherence to its one-second poll interval and its error backoffs."""
    return collectors.tick_interval_stats(load(spark, data_dir, "poll_ticks"))


def publish_price_snapshots(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish one snapshot per tick and watched pair, and return the decoded messages."""
    published_df = collect.publish(
        spark, data_dir, *resolve_output_paths(spark, out_dir, "topic")
    )
    return messages.decode_snapshots(published_df, "tick_id", "collector_id")


def payloads_to_exchange_performance(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run the end-to-end pipeline from raw responses to the exchange performance report."""
    return chain.run_all(
        spark, data_dir, *resolve_output_paths(spark, out_dir, "chain")
    )
