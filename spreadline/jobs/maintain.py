"""Maintenance jobs for the history table and the cache."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from spreadline import schemas
from spreadline.defaults import CACHE_TTL
from spreadline.operators import cache as cache_format
from spreadline.operators import write_log
from spreadline.operators.lookups import build_key_filter
from spreadline.sources.archive import read_table
from spreadline.sources.connectors import ExternalHistory
from spreadline.sources.folders import append_new
from spreadline.sources.keyed_table import list_superseded_folders
from spreadline.sources.literal import create_literal_df
from spreadline.sources.scratch import materialize
from spreadline.sources.stores import (
    CacheTable,
    open_cache,
    open_history,
    read_cache,
    read_history,
)


def rebuild_history(spark: SparkSession, source: str, history: str) -> None:
    """Drop the history table and recreate it from `source`, clustered by pair and time.

    Raises ValueError and leaves the existing table unchanged if a key is missing or duplicated.
    """
    table = open_history(spark, history)
    source_df = _read_source(spark, source)
    key_counts = source_df.groupBy(*schemas.OPPORTUNITY_KEY).count()
    invalid_key = key_counts.filter(~write_log.has_key() | (col("count") > 1)).first()
    if invalid_key is not None:
        raise ValueError(
            f"pair and time must be filled and unique together, but found {invalid_key}"
        )
    table.replace(source_df)


def copy_history(spark: SparkSession, source: str, history: str) -> None:
    """Initialize a history table by copying a known-valid one, without validation or a shuffle."""
    open_history(spark, history).replace(_read_source(spark, source), cluster=False)


def _read_source(spark: SparkSession, source: str) -> DataFrame:
    """Read `source`, materializing it if external because it may be the table being replaced."""
    source_df = read_history(spark, source)
    is_external = isinstance(open_history(spark, source), ExternalHistory)
    return materialize(source_df, "source") if is_external else source_df


def compact_history(spark: SparkSession, history: str) -> None:
    """Compact all upserts into a single snapshot, clustered by day and pair for fast reads."""
    table = open_history(spark, history)
    if isinstance(table, ExternalHistory):
        raise ValueError(f"only a history folder needs compacting, not {history}")
    table.compact()


def list_superseded(spark: SparkSession, table: str) -> DataFrame:
    """List superseded subfolders of a history, cache or streaming table that are safe to delete."""
    return create_literal_df(
        spark, "folder string", zip(list_superseded_folders(spark, table))
    )


def apply_writes(
    spark: SparkSession, source: str, history: str, quarantine: str
) -> DataFrame:
    """Apply a batch write log to the history table and return the updated table.

    For each key, the write with the highest `(batch_id, write_id)` is kept. A history folder stores
    these ids, so replaying any part of the log is idempotent. An external table does not, so its
    logs must be applied in order. Writes with a missing key are quarantined.
    """
    table = open_history(spark, history)
    key_cols = list(schemas.OPPORTUNITY_KEY)
    writes = _load_keyed_writes(spark, source, quarantine)
    if isinstance(table, ExternalHistory):
        table.upsert(write_log.get_latest_writes(writes))
        return table.opportunities().withColumn("last_batch_id", lit(None).cast("long"))

    version = struct("batch_id", "write_id")
    # Only rows from the log's earliest batch onward can supersede a write in the log.
    (min_batch_id,) = writes.agg(F.min("batch_id")).first()
    existing = table.read().filter(col("batch_id") >= min_batch_id)
    applied_versions = existing.select(*key_cols, version.alias("applied"))
    latest_writes = write_log.get_latest_writes(writes).join(
        applied_versions, key_cols, "left"
    )
    table.upsert(
        latest_writes.filter(col("applied").isNull() | (version > col("applied")))
    )
    last_batch_id = col("batch_id").alias("last_batch_id")
    return table.read().select(*schemas.OPPORTUNITY_FIELDS, last_batch_id)


def refresh_history(
    spark: SparkSession, source: str, writes: str, history: str, quarantine: str
) -> DataFrame:
    """Rebuild the history table from `source`, apply the `writes` log and return the changed rows.

    Changes are found by reading the log's keys from the table before and after the upsert.
    """
    table = open_history(spark, history)
    latest_writes = write_log.get_latest_writes(
        _load_keyed_writes(spark, writes, quarantine)
    )
    latest_writes = materialize(latest_writes, "winners")
    rebuild_history(spark, source, history)

    filter_by_keys = build_key_filter(latest_writes.select(*schemas.OPPORTUNITY_KEY))
    before = materialize(filter_by_keys(table.opportunities()), "before")
    table.upsert(latest_writes)
    return write_log.find_changed_rows(before, filter_by_keys(table.opportunities()))


def _load_keyed_writes(spark: SparkSession, source: str, quarantine: str) -> DataFrame:
    writes = read_table(spark, source, "opportunity_writes")
    append_new(
        writes.filter(~write_log.has_key()).distinct(), quarantine, ["write_id"], "ts"
    )
    return writes.filter(write_log.has_key())


def sweep_cache(
    spark: SparkSession, source: str, cache: str, now: datetime
) -> DataFrame:
    """Overwrite `cache` with the entries of `source` that are live at `now`.

    `source` may be `cache` itself. Returns every key written so far, including expired ones.
    """
    table = open_cache(spark, cache)
    if not isinstance(table, CacheTable):
        raise ValueError(
            f"only a cache folder needs sweeping; {cache} expires entries by itself"
        )
    entries = materialize(
        cache_format.expire_entries(read_cache(spark, source), now), "swept"
    )
    table.replace(entries.filter("is_live"), cluster=False)
    return entries


def repair_cache(
    spark: SparkSession, cache: str, history: str, now: datetime
) -> DataFrame:
    """Backfill missing cache entries from the last hour of history and return the new records."""
    store = open_cache(spark, cache)
    recent = read_history(spark, history, CACHE_TTL, now)
    missing = materialize(
        cache_format.find_missing_records(store.writes(now), recent, now), "missing"
    )
    store.upsert(missing)
    return cache_format.with_entry_metadata(missing)
