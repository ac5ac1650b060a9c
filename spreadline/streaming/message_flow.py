"""Other consumers of the snapshot topic: deduplication, windowed statistics and forwarding."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, sha2, size, when

from spreadline.defaults import DETECTION_THRESHOLD_PCT, MIN_EXCHANGES
from spreadline.functions.spreads import spread_pct_of
from spreadline.functions.times import MICROSECOND, MINUTE, interval_text
from spreadline.operators import messages
from spreadline.operators.evaluation import with_pushdown_barrier
from spreadline.operators.ordering import build_agg_exprs
from spreadline.sources import topics
from spreadline.sources.folders import write_once
from spreadline.sources.keyed_table import KeyedTable
from spreadline.streaming.arrivals import (
    MessageBatch,
    process_message_batches,
    open_state_table,
)
from spreadline.streaming.runtime import StreamRun

CLEAN_MESSAGES_SCHEMA = "message_text string, ts timestamp_ntz, trading_pair string"


def dedupe_messages(
    spark: SparkSession, source: str, output: str, run: StreamRun
) -> None:
    """Deduplicate well-formed, on-time messages and append them to a folder.

    A message's digest stays in state for as long as an on-time duplicate can arrive. Duplicates
    within a batch are merged before the shuffle, so a retry storm does not create a hot key.
    """
    state_table = open_state_table(
        spark, run, "digest string, ts timestamp_ntz", ["digest"]
    )

    def with_text(decoded_df: DataFrame) -> DataFrame:
        return decoded_df.withColumn("message_text", col("message").cast("string"))

    def write_new_messages(batch: MessageBatch) -> DataFrame:
        distinct_df = batch.kept.select("message_text", "ts", "trading_pair").distinct()
        hashed_df = distinct_df.withColumn("digest", sha2("message_text", 256))
        new_df = batch.hold(hashed_df.join(batch.open_rows, "digest", "left_anti"))
        write_once(
            new_df.drop("digest"), output, run.batch_folder(spark, batch.batch_id)
        )
        return new_df

    process_message_batches(source, run, state_table, with_text, write_new_messages)


def spread_window_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the output table of `spread_windows`."""
    schema = (
        "window_start timestamp_ntz, trading_pair string, message_count bigint, "
        "opportunity_count bigint, avg_spread_pct double, max_spread_pct double"
    )
    return KeyedTable(spark, path, schema, ["trading_pair", "window_start"])


def spread_windows(
    spark: SparkSession,
    source: str,
    output: str,
    run: StreamRun,
    length: timedelta = 5 * MINUTE,
    slide: timedelta = MINUTE,
    threshold: float = DETECTION_THRESHOLD_PCT,
) -> None:
    """Maintain a table of spread statistics per pair and sliding window, including open windows."""
    output_table = spread_window_table(spark, output)
    key_columns = ["trading_pair", "window_start", "last_at"]
    sum_aggs = dict.fromkeys(["message_count", "opportunity_count", "total_pct"], F.sum)
    state_schema = (
        "trading_pair string, window_start timestamp_ntz, last_at timestamp_ntz, "
        "message_count bigint, opportunity_count bigint, total_pct double, max_spread_pct double"
    )
    spread = col("spread")
    valid_prices = col("usable")

    def with_spread(decoded_df: DataFrame) -> DataFrame:
        prices_df = with_pushdown_barrier(decoded_df, usable=messages.valid_prices())
        spread_expr = when(
            size(valid_prices) >= MIN_EXCHANGES, spread_pct_of(valid_prices)
        )
        return prices_df.withColumn("spread", spread_expr).drop("usable")

    def update_windows(batch: MessageBatch) -> DataFrame:
        window = F.window("ts", interval_text(length), interval_text(slide))
        increments_df = batch.kept.filter(spread.isNotNull()).select(
            "trading_pair",
            window["start"].alias("window_start"),
            (window["end"] - MICROSECOND).alias("last_at"),
            lit(1).alias("message_count"),
            (spread > threshold).cast("int").alias("opportunity_count"),
            spread.alias("total_pct"),
            spread.alias("max_spread_pct"),
            lit(True).alias("is_changed"),
        )
        windows_df = batch.hold(
            increments_df.unionByName(batch.open_rows, allowMissingColumns=True)
            .groupBy(*key_columns)
            .agg(
                *build_agg_exprs(
                    sum_aggs | {"max_spread_pct": F.max, "is_changed": F.max}
                )
            )
            .filter("is_changed")
        )
        if not windows_df.isEmpty():
            output_table.upsert(
                windows_df.withColumn(
                    "avg_spread_pct", expr("total_pct / message_count")
                )
            )
        return windows_df

    state_table = open_state_table(spark, run, state_schema, key_columns, "last_at")
    process_message_batches(source, run, state_table, with_spread, update_windows)


def forward_to_kafka(
    spark: SparkSession, source: str, target: str, run: StreamRun
) -> None:
    """Forward messages from a topic folder to Kafka with at-least-once delivery."""
    run.execute(spark, topics.to_kafka(run.open_messages(spark, source), target))
