"""Batch collector jobs that convert raw exchange responses into quotes and snapshot messages."""

from pyspark.sql import DataFrame, SparkSession

from spreadline.operators import messages, payloads, snapshots
from spreadline.sources.archive import load, load_tables
from spreadline.sources.folders import append_new
from spreadline.sources.scratch import materialize


def _load_validated_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    return payloads.validate_entries(
        *load_tables(spark, data_dir, "venue_payloads", "venues")
    )


def _quarantine_rejects(entries: DataFrame, quarantine: str) -> DataFrame:
    rejects = payloads.get_rejected_entries(entries)
    return append_new(rejects, quarantine, ["payload_id", "entry_no"], "fetched_at")


def quarantine_payloads(
    spark: SparkSession, data_dir: str, quarantine: str
) -> DataFrame:
    """Append unparseable responses and invalid entries, with reasons, to a quarantine folder.

    The response body is stored on the first row for each response.
    """
    return _quarantine_rejects(_load_validated_entries(spark, data_dir), quarantine)


def normalize(
    spark: SparkSession, data_dir: str, quotes: str, quarantine: str
) -> DataFrame:
    """Append the quotes from all responses to one table and quarantine invalid records."""
    entries = materialize(_load_validated_entries(spark, data_dir), "entries")
    _quarantine_rejects(entries, quarantine)
    quotes_df = payloads.extract_quotes(
        entries, load(spark, data_dir, "venue_symbols")
    ).drop("raw_symbol")
    return append_new(quotes_df, quotes, ["payload_id", "trading_pair"], "observed_at")


def publish(spark: SparkSession, data_dir: str, topic: str) -> DataFrame:
    """Append a snapshot message per tick and watched pair to a topic folder, in time order."""
    lookup_tables = load_tables(spark, data_dir, "venue_symbols", "watched_pairs")
    watched = snapshots.extract_watched_quotes(
        _load_validated_entries(spark, data_dir), *lookup_tables
    )
    quotes = materialize(watched, "quotes")
    tick_snapshots = snapshots.snapshot_at_ticks(
        quotes, load(spark, data_dir, "poll_ticks")
    )
    encoded = messages.encode_snapshots(tick_snapshots)
    return append_new(
        encoded, topic, ["tick_id", "trading_pair"], "arrived_at", in_order=True
    )
