"""Detect opportunities in the snapshot message stream, with three strategies for late data."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit

from spreadline.defaults import (
    ALLOWED_LATENESS,
    CACHE_THRESHOLD_PCT,
    DETECTION_THRESHOLD_PCT,
)
from spreadline.functions.times import timestamp_literal, interval_text, with_zone
from spreadline.operators import cache as cache_format
from spreadline.operators import detection, messages
from spreadline.schemas import OPPORTUNITY_FIELDS, OPPORTUNITY_KEY
from spreadline.sources.folders import write_once
from spreadline.sources.keyed_table import ExpiringTable
from spreadline.sources.stores import open_cache, open_history
from spreadline.streaming.arrivals import (
    MessageBatch,
    process_message_batches,
    open_state_table,
)
from spreadline.streaming.progress import ProgressLog
from spreadline.streaming.runtime import StreamRun, create_upsert_writer

# Spark's watermark starts at the Unix epoch, so event times are shifted to fall after it.
_WATERMARK_SHIFT = datetime(2001, 1, 1) - datetime.min


def pool_state_table(spark: SparkSession, run: StreamRun) -> ExpiringTable:
    """Return the state table of pools open to on-time messages; `fed_at` is the last arrival."""
    schema = (
        "ts timestamp_ntz, trading_pair string, buy struct<price: double, exchange: string>, "
        "sell struct<negated_price: double, exchange: string>, fed_at timestamp_ntz"
    )
    return open_state_table(spark, run, schema, OPPORTUNITY_KEY)


def _merge_batch_into_pools(batch: MessageBatch) -> DataFrame:
    """Merge the batch into the open pools, flagging those that received messages with `is_fed`."""
    incoming_df = batch.kept.dropna(subset="buy").withColumnRenamed(
        "arrived_at", "fed_at"
    )
    sides_df = incoming_df.select(
        *batch.open_rows.columns, lit(True).alias("is_fed")
    ).unionByName(batch.open_rows.withColumn("is_fed", lit(False)))
    return detection.pool(
        sides_df, extras=[F.max(name).alias(name) for name in ("fed_at", "is_fed")]
    )


def detect(
    spark: SparkSession,
    source: str,
    history: str,
    cache: str,
    quarantine: str,
    progress: str,
    run: StreamRun,
    threshold: float = DETECTION_THRESHOLD_PCT,
    cache_threshold: float = CACHE_THRESHOLD_PCT,
    preview_rows: int = 0,
    keep_expired: bool = False,
) -> None:
    """Run the main job: upsert every spread above `threshold` into the history, then cache it.

    Messages with the same timestamp and pair are pooled during the one minute of allowed lateness,
    and a pool is rewritten whenever it receives a message. Malformed, late and out-of-order
    messages go to the quarantine folder, and each micro-batch adds a row to the `progress` table.
    Expired cache entries are evicted, unless `keep_expired` retains them in a cache folder for
    auditing. All writes are keyed, so a partially failed batch is safely retried on the next start.
    """
    history_table = open_history(spark, history)
    progress_log = ProgressLog(spark, progress)
    cache_table = open_cache(spark, cache, keep_expired=keep_expired)
    should_cache = col("profit_pct") >= cache_threshold

    def write_opportunities(batch: MessageBatch) -> DataFrame:
        pools_df = batch.hold(_merge_batch_into_pools(batch).filter("is_fed"))
        opportunities_df = detection.opportunities(pools_df, threshold, "fed_at")
        stored_count, cached_count, last_arrival = opportunities_df.agg(
            count("*"), count_if(should_cache), F.max("fed_at")
        ).first()
        if stored_count and preview_rows:
            opportunities_df.select(*OPPORTUNITY_FIELDS).show(
                preview_rows, truncate=False
            )
        if stored_count:
            history_table.upsert(opportunities_df)
        if cached_count:
            cache_records_df = cache_format.build_cache_records(
                opportunities_df.filter(should_cache), col("fed_at")
            )
            cache_table.upsert(cache_records_df, last_arrival)
        counts = batch.counts | {
            "rows_stored": stored_count,
            "rows_cached": cached_count,
        }
        progress_log.record(
            run.writer_id(spark), batch.batch_id, batch.started_at, counts
        )
        return pools_df

    process_message_batches(
        source,
        run,
        pool_state_table(spark, run),
        detection.with_sides,
        write_opportunities,
        quarantine,
    )


def detect_with_watermark(
    spark: SparkSession,
    source: str,
    history: str,
    progress: str,
    run: StreamRun,
    threshold: float = DETECTION_THRESHOLD_PCT,
) -> None:
    """Run detection with a one-minute event-time watermark, for topics lacking usable arrival times.

    Messages a minute or more behind the latest event time may be dropped; the `progress` table
    records the number of dropped rows.
    """
    decoded_df = messages.decode(run.open_messages(spark, source)).observe(
        "messages",
        count("*").alias("messages_read"),
        count_if(~messages.is_well_formed()).alias("malformed_messages"),
    )
    sides_df = (
        detection.with_sides(decoded_df.filter(messages.is_well_formed()))
        .dropna(subset="buy")
        .withColumn("event_time", with_zone(col("ts") + _WATERMARK_SHIFT))
        .withWatermark("event_time", interval_text(ALLOWED_LATENESS))
    )
    updates_df = detection.opportunities(
        detection.pool(sides_df, "event_time"), threshold
    ).observe("writes", count("*").alias("rows_stored"))
    writer = create_upsert_writer(updates_df, open_history(spark, history))
    run.execute(spark, writer, ProgressLog(spark, progress).record_reports)


def emit_final(
    spark: SparkSession,
    source: str,
    output: str,
    run: StreamRun,
    threshold: float = DETECTION_THRESHOLD_PCT,
) -> None:
    """Append each opportunity to a folder exactly once, when no on-time message can change it."""

    def write_finalized(batch: MessageBatch) -> DataFrame:
        pools_df = batch.hold(_merge_batch_into_pools(batch))
        closed_df = pools_df.filter(col("ts") < timestamp_literal(batch.horizon))
        folder = run.batch_folder(spark, batch.batch_id)
        write_once(detection.opportunities(closed_df, threshold), output, folder)
        return pools_df.filter("is_fed")

    process_message_batches(
        source, run, pool_state_table(spark, run), detection.with_sides, write_finalized
    )
