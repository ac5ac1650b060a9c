"""Connectors to external stores, for deployments whose read service expects them.

    cassandra://host:port/keyspace/table   requires the Spark Cassandra connector on the classpath
    redis://host:port/db                   requires Redis 7 and the `redis` package on executors
    standin://folder                       file-backed substitute for either, for serverless tests

All writes are upserts by key, so retrying a batch is idempotent.
"""

import re
from abc import ABC, abstractmethod
from collections.abc import Iterable, Iterator
from datetime import datetime, timedelta
from itertools import islice
from urllib.parse import parse_qsl, urlsplit
from zlib import crc32

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col, lit, timestamp_millis, unix_millis

from spreadline.defaults import CACHE_KEY_PREFIX, CACHE_TTL
from spreadline.functions.times import timestamp_literal, with_zone, without_zone
from spreadline.schemas import OPPORTUNITIES_SCHEMA, OPPORTUNITY_FIELDS
from spreadline.sources.keyed_table import KeyedTable

CASSANDRA_FORMAT = "org.apache.spark.sql.cassandra"
CASSANDRA_CATALOG = "com.datastax.spark.connector.datasource.CassandraCatalog"
CASSANDRA_PORT = 9042
REDIS_PIPELINE_SIZE = 1000

# Schema and primary key of an external history table.
EXTERNAL_SCHEMA = OPPORTUNITIES_SCHEMA.replace(
    "ts timestamp_ntz", "timestamp timestamp_ltz"
)
EXTERNAL_KEY = ("trading_pair", "timestamp")


class ExternalHistory(ABC):
    """A history table of just the eight opportunity fields, with a timezone-aware `timestamp`."""

    @abstractmethod
    def reset(self) -> None:
        """Drop and recreate the table with its schema and primary key."""

    def replace(self, df: DataFrame, *, cluster: bool = True) -> None:
        """Recreate the table and load `df`. `cluster` is ignored: the store always clusters."""
        self.reset()
        self.upsert(df)

    def upsert(self, df: DataFrame) -> None:
        """Insert or update opportunities."""
        external_df = df.select(*OPPORTUNITY_FIELDS).withColumn(
            "ts", with_zone(col("ts"))
        )
        self._save(external_df.withColumnRenamed("ts", "timestamp"))

    def opportunities(self) -> DataFrame:
        """Return all stored opportunities."""
        return self._as_opportunities(self._scan())

    def recent(self, period: timedelta, now: datetime) -> DataFrame:
        """Return opportunities in the `period` ending at `now`, allowing predicate pushdown."""
        timestamp = col("timestamp")
        end = timestamp_literal(now)
        in_period = (timestamp > with_zone(end - period)) & (
            timestamp <= with_zone(end)
        )
        return self._as_opportunities(self._scan().filter(in_period))

    @abstractmethod
    def _save(self, external_df: DataFrame) -> None: ...

    @abstractmethod
    def _scan(self) -> DataFrame: ...

    @staticmethod
    def _as_opportunities(external_df: DataFrame) -> DataFrame:
        return external_df.withColumn("ts", without_zone(col("timestamp"))).select(
            *OPPORTUNITY_FIELDS
        )


class CassandraHistory(ExternalHistory):
    """A Cassandra history table with the primary key `((trading_pair), timestamp)`.

    Cassandra timestamps have millisecond precision, so a pair's opportunities within the same
    millisecond collapse into one row. The keyspace must exist. Additional connector options can be
    passed in the address's query string.
    """

    def __init__(self, spark: SparkSession, address: str):
        url = urlsplit(address)
        if not (
            url.hostname and (path_match := re.fullmatch(r"/(\w+)/(\w+)/?", url.path))
        ):
            raise ValueError(
                f"not a cassandra://host:port/keyspace/table address: {address}"
            )
        self.spark = spark
        self.connection = {
            "spark.cassandra.connection.host": url.hostname,
            "spark.cassandra.connection.port": url.port or CASSANDRA_PORT,
            **dict(parse_qsl(url.query)),
        }
        self.options = self.connection | {
            "keyspace": path_match[1],
            "table": path_match[2],
        }

    def reset(self) -> None:
        """Drop and recreate the table, clustered by descending timestamp within each pair."""
        catalog = f"cassandra_{crc32(repr(self.connection).encode())}"
        self.spark.conf.set(f"spark.sql.catalog.{catalog}", CASSANDRA_CATALOG)
        for name, value in self.connection.items():
            self.spark.conf.set(f"spark.sql.catalog.{catalog}.{name}", value)
        table = "{}.`{keyspace}`.`{table}`".format(catalog, **self.options)
        self.spark.sql(f"DROP TABLE IF EXISTS {table}")
        self.spark.sql(
            f"CREATE TABLE {table} ({EXTERNAL_SCHEMA}) USING cassandra "
            "PARTITIONED BY (trading_pair) TBLPROPERTIES (clustering_key = 'timestamp.desc')"
        )

    def _save(self, external_df: DataFrame) -> None:
        external_df.write.format(CASSANDRA_FORMAT).options(**self.options).mode(
            "append"
        ).save()

    def _scan(self) -> DataFrame:
        return self.spark.read.format(CASSANDRA_FORMAT).options(**self.options).load()


class FileBackedHistory(ExternalHistory):
    """An external history backed by a shared folder. Like a real one, it must be created first."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = KeyedTable(spark, path, EXTERNAL_SCHEMA, EXTERNAL_KEY)

    def reset(self) -> None:
        """Drop and recreate the table with its schema and primary key."""
        self._table.reset(columns=EXTERNAL_SCHEMA, key=EXTERNAL_KEY)

    def _save(self, external_df: DataFrame) -> None:
        self._table.upsert(external_df, **self._definition())

    def _scan(self) -> DataFrame:
        self._definition()
        return self._table.read()

    def _definition(self) -> dict:
        if (definition := self._table.note()).get("columns") != EXTERNAL_SCHEMA:
            raise ValueError(
                f"no history table has been created at {self._table.folder.path}"
            )
        return definition


class RedisCache:
    """A Redis-backed cache, written and read from the executors. Redis handles expiration."""

    def __init__(self, spark: SparkSession, address: str):
        self.spark, self.address = spark, address

    def upsert(self, entries: DataFrame, newest: datetime | None = None) -> None:
        """Insert or update entries, each expiring `CACHE_TTL` after its `cached_at`."""
        expires_ms = unix_millis(with_zone(col("cached_at") + CACHE_TTL))
        self._send(entries.select("cache_key", "payload", expires_ms))

    def reset(self) -> None:
        """Expire all cached opportunities immediately, leaving other keys untouched."""
        self._send(self._keys().select("cache_key", lit(""), lit(1)))

    def writes(self, now: datetime | None = None) -> DataFrame:
        """Return the unexpired Redis entries as a write log."""
        address = self.address

        def fetch_entries(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            import redis

            with redis.from_url(address) as client:
                pipeline = client.pipeline(transaction=False)
                for batch in batches:
                    for key in batch["cache_key"].to_pylist():
                        pipeline.get(key).pexpiretime(key)
                    results = pipeline.execute()
                    entries = batch.append_column(
                        "payload", pa.array(results[::2], pa.binary())
                    )
                    yield entries.append_column(
                        "expires_ms", pa.array(results[1::2], pa.int64())
                    )

        entries_df = self._keys().mapInArrow(
            fetch_entries, "cache_key string, payload binary, expires_ms long"
        )
        return entries_df.dropna().select(
            lit(0).cast("long").alias("cache_write_id"),
            "cache_key",
            col("payload").cast("string"),
            (without_zone(timestamp_millis("expires_ms")) - CACHE_TTL).alias(
                "cached_at"
            ),
        )

    def _keys(self) -> DataFrame:
        """Return all cache keys, shuffled across tasks. Redis SCAN is limited to one cursor."""
        address = self.address
        pattern = f"{CACHE_KEY_PREFIX}:*"

        def scan_keys(_: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            import redis

            with redis.from_url(address) as client:
                keys = client.scan_iter(match=pattern, count=REDIS_PIPELINE_SIZE)
                while key_batch := list(islice(keys, REDIS_PIPELINE_SIZE)):
                    yield pa.record_batch(
                        {"cache_key": pa.array(key_batch, pa.string())}
                    )

        keys_df = self.spark.range(1, numPartitions=1).mapInArrow(
            scan_keys, "cache_key string"
        )
        return keys_df.distinct()

    def _send(self, entries_df: DataFrame) -> None:
        address = self.address

        def write_partition(rows: Iterable[Row]) -> None:
            import redis

            with redis.from_url(address) as client:
                pipeline = client.pipeline(transaction=False)
                for row_count, (key, payload, expires_ms) in enumerate(rows, 1):
                    pipeline.set(key, payload, pxat=expires_ms)
                    if row_count % REDIS_PIPELINE_SIZE == 0:
                        pipeline.execute()
                pipeline.execute()

        entries_df.foreachPartition(write_partition)
