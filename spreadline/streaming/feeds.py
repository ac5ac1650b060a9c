"""Track each feed's last known price and detect gaps in the quote stream."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lead, struct

from spreadline import schemas
from spreadline.functions.times import MINUTE, bucket_start, timestamp_literal
from spreadline.operators.quotes import FEED_KEY, latest, filter_valid_quotes
from spreadline.sources.keyed_table import KeyedTable
from spreadline.sources.scratch import persisted
from spreadline.streaming.runtime import StreamRun, create_upsert_writer


def price_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the output table of `last_known_prices`."""
    schema = "trading_pair string, exchange string, price double, observed_at timestamp_ntz, seq bigint"
    return KeyedTable(spark, path, schema, FEED_KEY)


def last_known_prices(
    spark: SparkSession, source: str, output: str, run: StreamRun
) -> None:
    """Maintain a table of each feed's latest valid quote. Quotes may arrive in any order."""
    quotes_df = filter_valid_quotes(
        run.open_folder(spark, source, schemas.QUOTES_SCHEMA)
    )
    run.execute(
        spark,
        create_upsert_writer(latest(quotes_df, *FEED_KEY), price_table(spark, output)),
    )


def silence_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the output table of `silent_feeds`."""
    schema = (
        "trading_pair string, exchange string, last_seen_at timestamp_ntz, "
        "resumed_at timestamp_ntz, last_price double"
    )
    return KeyedTable(spark, path, schema, [*FEED_KEY, "last_seen_at"])


def silent_feeds(
    spark: SparkSession,
    source: str,
    output: str,
    run: StreamRun,
    patience: timedelta = 2 * MINUTE,
) -> None:
    """Record a gap as soon as a feed lags the latest quote of any feed by more than `patience`.

    `resumed_at` is set when the feed's next quote arrives. Batches must be in `observed_at` order.
    Each batch updates state only for feeds that sent a quote or newly timed out.
    """
    output_table = silence_table(spark, output)
    state_table = KeyedTable(
        spark,
        f"{run.checkpoint}/feeds",
        f"{schemas.QUOTES_SCHEMA}, is_reported boolean",
        FEED_KEY,
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        if state_table.has_batch(batch_id):
            return
        # `is_reported` is non-null only for quotes read from state.
        quotes_df = batch_df.unionByName(state_table.read(), allowMissingColumns=True)
        with persisted(_find_gap_candidates(quotes_df, patience)) as candidates_df:
            latest_ts = candidates_df.agg(F.max("observed_at")).first()[0]
            if latest_ts is None:
                return
            is_open = col("resumed_at").isNull()
            is_gap = (
                coalesce("resumed_at", timestamp_literal(latest_ts))
                > col("observed_at") + patience
            )
            is_unchanged = is_open & col("is_reported").eqNullSafe(is_gap)
            gap_updates_df = candidates_df.filter(is_gap & ~is_unchanged)
            output_table.upsert(
                gap_updates_df.withColumnsRenamed(
                    {"observed_at": "last_seen_at", "price": "last_price"}
                )
            )
            state_updates_df = candidates_df.filter(is_open & ~is_unchanged).withColumn(
                "is_reported", is_gap
            )
            state_table.upsert(state_updates_df, batch=batch_id)

    quotes_df = filter_valid_quotes(
        run.open_folder(spark, source, schemas.QUOTES_SCHEMA)
    )
    run.execute(spark, quotes_df.writeStream.foreachBatch(write_batch))


def _find_gap_candidates(quotes_df: DataFrame, gap_threshold: timedelta) -> DataFrame:
    """Return the quotes that may start a gap, each with the time of its feed's next quote.

    A gap longer than `gap_threshold` cannot fit inside a bucket of that length, so only each
    bucket's first timestamp and last quote are shuffled.
    """
    last_quote = F.max(struct("observed_at", "seq", "price", "is_reported"))
    bucket_bounds_df = (
        quotes_df.withColumn("bucket", bucket_start("observed_at", gap_threshold))
        .groupBy(*FEED_KEY, "bucket")
        .agg(F.min("observed_at").alias("first_at"), last_quote.alias("last"))
    )
    resumed_at = lead("first_at").over(Window.partitionBy(*FEED_KEY).orderBy("bucket"))
    return bucket_bounds_df.select(*FEED_KEY, "last.*", resumed_at.alias("resumed_at"))
