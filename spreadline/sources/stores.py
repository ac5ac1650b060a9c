"""The two stores that detection writes to: the persistent history and the one-hour cache."""

from datetime import datetime, timedelta

from py4j.protocol import Py4JJavaError
from pyspark.errors import IllegalArgumentException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from spreadline import schemas
from spreadline.defaults import CACHE_TTL
from spreadline.functions.times import (
    MICROSECOND,
    as_utc,
    timestamp_literal,
    within_last,
)
from spreadline.sources.connectors import (
    CassandraHistory,
    ExternalHistory,
    RedisCache,
    FileBackedHistory,
)
from spreadline.sources.files import Location
from spreadline.sources.keyed_table import ExpiringTable, KeyedTable

STAND_IN_SCHEME = "standin://"

_WRITE_ORDER_COLUMNS = ("batch_id", "write_id")


class HistoryTable(KeyedTable):
    """Opportunities keyed by trading pair and timestamp.

    The table is partitioned by day, so time-range reads can prune partitions. Within a day, rows
    are sorted by pair and descending timestamp, so Parquet statistics let single-pair reads skip
    other pairs. Rows loaded from a write log also retain their `batch_id` and `write_id`.
    """

    partition_columns = ("day",)

    def __init__(self, spark: SparkSession, path: str):
        schema = f"{schemas.OPPORTUNITIES_SCHEMA}, batch_id bigint, write_id bigint, day date"
        super().__init__(spark, path, schema, ["day", *schemas.OPPORTUNITY_KEY])

    def opportunities(self) -> DataFrame:
        """Return all stored opportunities."""
        return self.read().select(*schemas.OPPORTUNITY_FIELDS)

    def recent(self, period: timedelta, now: datetime) -> DataFrame:
        """Return opportunities in the `period` ending at `now`, pruning other day partitions."""
        first_day = (timestamp_literal(now) - period).cast("date")
        last_day = timestamp_literal(now).cast("date")
        df = self.read().filter(col("day").between(first_day, last_day))
        return df.filter(within_last(col("ts"), period, now)).select(
            *schemas.OPPORTUNITY_FIELDS
        )

    def _conform(self, df: DataFrame) -> DataFrame:
        missing_cols = {
            name: lit(None) for name in _WRITE_ORDER_COLUMNS if name not in df.columns
        }
        return super()._conform(
            df.withColumns({"day": col("ts").cast("date"), **missing_cols})
        )

    def _order(self) -> list[Column]:
        return [col("day"), col("trading_pair"), col("ts").desc()]


class CacheTable(ExpiringTable):
    """A table with one JSON record per cache key.

    Entries are evicted relative to the latest write's timestamp, unless `keep_expired` is set.
    In either case, readers determine expiry from `cached_at`.
    """

    def __init__(self, spark: SparkSession, path: str, *, keep_expired: bool = False):
        super().__init__(
            spark, path, schemas.CACHE_ENTRIES_SCHEMA, ["cache_key"], "cached_at"
        )
        self.keep_expired = keep_expired

    def upsert(self, df: DataFrame, newest: datetime | None = None, **metadata) -> None:
        """Insert or update entries. `newest` is their maximum `cached_at`, if already known."""
        newest = newest or df.agg(F.max("cached_at")).first()[0]
        self.advance(
            df, _ttl_cutoff(None if self.keep_expired else newest), newest, **metadata
        )

    def writes(self, now: datetime | None = None) -> DataFrame:
        """Return the entries as a write log. If `now` is given, skip data expired by then."""
        writes_df = self.writes_since(_ttl_cutoff(now))
        return writes_df.withColumnRenamed("write_number", "cache_write_id")


def _ttl_cutoff(now: datetime | None) -> datetime:
    return datetime.min if now is None else as_utc(now) - CACHE_TTL + MICROSECOND


def open_history(spark: SparkSession, address: str) -> HistoryTable | ExternalHistory:
    """The history in a folder, or at a `cassandra://` or `standin://` address."""
    if address.startswith("cassandra://"):
        return CassandraHistory(spark, address)
    path = _folder(
        spark, address, "a history: give a folder, cassandra:// or standin://"
    )
    return (FileBackedHistory if address.startswith(STAND_IN_SCHEME) else HistoryTable)(
        spark, path
    )


def open_cache(
    spark: SparkSession, address: str, *, keep_expired: bool = False
) -> CacheTable | RedisCache:
    """Open the cache in a folder, or at a `redis://` or `standin://` address."""
    if address.startswith(("redis://", "rediss://")):
        return RedisCache(spark, address)
    path = _folder(spark, address, "a cache: give a folder, redis:// or standin://")
    return CacheTable(spark, path, keep_expired=keep_expired)


def _folder(spark: SparkSession, address: str, error_hint: str) -> str:
    """Resolve an address to a folder path, validating that Spark supports its file system."""
    path = address.removeprefix(STAND_IN_SCHEME)
    try:
        Location(spark, path).exists()
    except (Py4JJavaError, IllegalArgumentException) as error:
        raise ValueError(f"cannot use {address} as {error_hint}") from error
    return path


def read_history(
    spark: SparkSession,
    address: str,
    period: timedelta | None = None,
    now: datetime | None = None,
) -> DataFrame:
    """Read a history store or Parquet export, optionally only the `period` ending at `now`."""
    store = open_history(spark, address)
    if isinstance(store, ExternalHistory) or store.exists():
        return store.opportunities() if period is None else store.recent(period, now)
    export_df = spark.read.schema(schemas.OPPORTUNITIES_SCHEMA).parquet(address)
    return (
        export_df
        if period is None
        else export_df.filter(within_last(col("ts"), period, now))
    )


def read_cache(
    spark: SparkSession, address: str, now: datetime | None = None
) -> DataFrame:
    """Read a cache or plain Parquet log as a write log. Entries expired by `now` may be omitted."""
    store = open_cache(spark, address)
    if isinstance(store, RedisCache) or store.exists():
        return store.writes(now)
    return spark.read.schema(schemas.CACHE_WRITES_SCHEMA).parquet(store.folder.path)
