"""Maintenance and audits of the history table, its write log and the cache."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from spreadline.jobs import maintain
from spreadline.operators import cache, opportunity_stats, write_log
from spreadline.plans.settings import AS_OF, resolve_output_paths
from spreadline.sources.archive import load, load_tables, table_path
from spreadline.sources.stores import STAND_IN_SCHEME, read_history

_HISTORY = "stored_opportunities"
_WRITES = "opportunity_writes"
_CACHE = "cache_writes"


def rebuild_opportunity_store(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Drop, recreate and reload the history table, then summarize it by pair."""
    (history_path,) = resolve_output_paths(spark, out_dir, "history")
    maintain.rebuild_history(spark, table_path(data_dir, _HISTORY), history_path)
    return opportunity_stats.summarize_pairs(read_history(spark, history_path))


def upsert_opportunity_store(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert pending writes into a copy of the history; last write wins per pair and timestamp."""
    history_path, quarantine_path = resolve_output_paths(
        spark, out_dir, "history", "quarantine"
    )
    maintain.copy_history(spark, table_path(data_dir, _HISTORY), history_path)
    return maintain.apply_writes(
        spark, table_path(data_dir, _WRITES), history_path, quarantine_path
    )


def maintain_external_history(
    spark: SparkSession,
    data_dir: str,
    address: str | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Rebuild an external history table, apply pending writes and return the changes they made.

    This drops the table at `address`. If no address is given, a stand-in table is used.
    """
    stand_in_path, quarantine_path = resolve_output_paths(
        spark, out_dir, "external", "quarantine"
    )
    source_paths = table_path(data_dir, _HISTORY), table_path(data_dir, _WRITES)
    return maintain.refresh_history(
        spark,
        *source_paths,
        address or STAND_IN_SCHEME + stand_in_path,
        quarantine_path
    )


def write_batch_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count written, replayed, lost and cache-eligible rows per micro-batch."""
    return write_log.compute_batch_metrics(load(spark, data_dir, _WRITES))


def opportunity_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the revision history of each opportunity across batches."""
    return write_log.build_revision_history(load(spark, data_dir, _WRITES))


def cache_expiry_sweep(
    spark: SparkSession,
    data_dir: str,
    now: datetime = AS_OF,
    out_dir: str | None = None,
) -> DataFrame:
    """Write unexpired entries to a compacted cache table and return every key with its expiry."""
    (compacted_path,) = resolve_output_paths(spark, out_dir, "cache")
    return maintain.sweep_cache(
        spark, table_path(data_dir, _CACHE), compacted_path, now
    )


def cache_store_reconciliation(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Find inconsistent keys between the cache and history, which are not written atomically."""
    return cache.find_inconsistencies(
        *load_tables(spark, data_dir, _CACHE, _HISTORY), now
    )


def repair_cache_from_store(
    spark: SparkSession,
    data_dir: str,
    now: datetime = AS_OF,
    out_dir: str | None = None,
) -> DataFrame:
    """Repair a copy of the cache from the history and return the restored records."""
    (cache_copy_path,) = resolve_output_paths(spark, out_dir, "cache")
    maintain.sweep_cache(spark, table_path(data_dir, _CACHE), cache_copy_path, now)
    return maintain.repair_cache(
        spark, cache_copy_path, table_path(data_dir, _HISTORY), now
    )
