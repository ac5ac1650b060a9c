"""Readers for archived tables, each a Parquet file or directory named `<table>.parquet`."""

from pyspark.sql import DataFrame, SparkSession

from spreadline import schemas
from spreadline.sources.files import Location

TABLE_SCHEMAS = {
    "venues": schemas.VENUES_SCHEMA,
    "venue_symbols": schemas.VENUE_SYMBOLS_SCHEMA,
    "watched_pairs": schemas.WATCHED_PAIRS_SCHEMA,
    "poll_ticks": schemas.TICKS_SCHEMA,
    "venue_payloads": schemas.PAYLOADS_SCHEMA,
    "venue_quotes": schemas.QUOTES_SCHEMA,
    "price_messages": schemas.MESSAGES_SCHEMA,
    "stored_opportunities": schemas.OPPORTUNITIES_SCHEMA,
    "opportunity_writes": schemas.OPPORTUNITY_WRITES_SCHEMA,
    "cache_writes": schemas.CACHE_WRITES_SCHEMA,
    "api_requests": schemas.REQUESTS_SCHEMA,
}

_MAX_BROADCAST_BYTES = 1 << 20


def table_path(data_dir: str, table: str) -> str:
    """Return the path of a table in the archive."""
    return f"{str(data_dir).rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Recursively read the Parquet files at `path` with the declared schema of `table`.

    The venues table gets a broadcast hint if its files are small: it has only one row per
    exchange, and a shuffle by exchange would be skewed.
    """
    df = spark.read.schema(TABLE_SCHEMAS[table]).parquet(path, recursiveFileLookup=True)
    if table == "venues" and Location(spark, path).size() <= _MAX_BROADCAST_BYTES:
        return df.hint("broadcast")
    return df


def load(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a full table from the archive."""
    return read_table(spark, table_path(data_dir, table), table)


def load_tables(spark: SparkSession, data_dir: str, *tables: str) -> list[DataFrame]:
    """Read multiple tables from the archive, in the order given."""
    return [load(spark, data_dir, table) for table in tables]
