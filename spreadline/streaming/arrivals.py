"""Process the snapshot topic using an arrival-time watermark.

With an event-time watermark, one producer with a fast clock makes all other messages late, and
Spark drops those rows before a job can quarantine them. These jobs use arrival time instead: an
event time is *closed* once a message has arrived more than the allowed lateness after it. State for
open event times is a small table in the checkpoint, into which each micro-batch merges its changes.
"""

import logging
from collections.abc import Callable, Sequence
from contextlib import ExitStack
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, when

from spreadline.defaults import ALLOWED_LATENESS
from spreadline.functions.times import timestamp_literal
from spreadline.operators import messages
from spreadline.sources.folders import write_once
from spreadline.sources.keyed_table import ExpiringTable
from spreadline.sources.scratch import persisted
from spreadline.streaming.runtime import StreamRun

log = logging.getLogger(__name__)

_REJECT_COLUMNS = ("message_id", "arrived_at", "reason", "message")


@dataclass(frozen=True)
class MessageBatch:
    """One micro-batch of messages.

    Attributes:
        kept: Valid messages, with `arrived_at` and the columns added by the job's `prepare` step.
        open_rows: State from earlier batches for event times still open at the start of this batch.
        horizon: The watermark. Earlier event times are closed once the batch completes.
        counts: The number of messages read, and the number rejected for each reason.
        hold: Persists a DataFrame until the batch completes.
    """

    batch_id: int
    started_at: datetime
    kept: DataFrame
    open_rows: DataFrame
    horizon: datetime
    counts: dict[str, int]
    hold: Callable[[DataFrame], DataFrame]


def open_state_table(
    spark: SparkSession,
    run: StreamRun,
    schema: str,
    key_columns: Sequence[str],
    time_column: str = "ts",
) -> ExpiringTable:
    """Return a job's state table, whose rows expire once the watermark passes `time_column`."""
    return ExpiringTable(
        spark, f"{run.checkpoint}/open", schema, key_columns, time_column
    )


def process_message_batches(
    source: str,
    run: StreamRun,
    state_table: ExpiringTable,
    prepare: Callable[[DataFrame], DataFrame],
    batch_handler: Callable[[MessageBatch], DataFrame],
    quarantine: str | None = None,
) -> None:
    """Pass each micro-batch to `batch_handler`, which writes its outputs and returns state updates.

    Each message is parsed once; `prepare` derives the columns the job needs from its prices or raw
    bytes. Every message is either accepted or quarantined (by default in the checkpoint) as
    malformed, `late`, or `out_of_order` if it arrived on time but was read after its event time had
    closed. State is committed last, so a batch is reprocessed only until that write succeeds.
    """
    spark, quarantine = state_table.spark, quarantine or f"{run.checkpoint}/quarantine"

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        if state_table.has_batch(batch_id):
            return
        metadata = state_table.note()
        started_at = datetime.now(UTC)
        previous_watermark = (
            datetime.fromisoformat(metadata["closed_before"])
            if metadata
            else datetime.min
        )
        with ExitStack() as stack:

            def persist_for_batch(df: DataFrame) -> DataFrame:
                return stack.enter_context(persisted(df))

            validated_df = persist_for_batch(
                _with_reject_reason(
                    prepare(messages.decode(batch_df)), previous_watermark
                )
            )
            last_arrival, rejected_count, counts = _compute_batch_stats(validated_df)
            if last_arrival is None:
                return
            if rejected_count:
                rejected_df = validated_df.dropna(subset="reason").select(
                    *_REJECT_COLUMNS
                )
                write_once(rejected_df, quarantine, run.batch_folder(spark, batch_id))
            if counts["out_of_order_messages"]:
                log.warning(
                    "batch %d was read out of order; see %s", batch_id, quarantine
                )

            watermark = max(
                previous_watermark, last_arrival - ALLOWED_LATENESS - run.disorder
            )
            valid_df = validated_df.filter("reason IS NULL")
            state_df = state_table.read_since(previous_watermark)
            batch = MessageBatch(
                batch_id,
                started_at,
                valid_df,
                state_df,
                watermark,
                counts,
                persist_for_batch,
            )
            metadata = {"batch": batch_id, "closed_before": watermark.isoformat()}
            state_table.advance(batch_handler(batch), watermark, **metadata)

    run.execute(
        spark, run.open_messages(spark, source).writeStream.foreachBatch(write_batch)
    )


def _with_reject_reason(decoded_df: DataFrame, watermark: datetime) -> DataFrame:
    """Add the rejection `reason` column. Only rejected messages retain their raw bytes."""
    reason = coalesce(
        messages.malformed_reason(),
        when(~messages.is_on_time(), "late"),
        when(col("ts") < timestamp_literal(watermark), "out_of_order"),
    )
    return (
        decoded_df.withColumn("reason", reason)
        .withColumn("message", when(col("reason").isNotNull(), col("message")))
        .drop("prices", "max_diff", "max_diff_pct")
    )


def _compute_batch_stats(
    validated_df: DataFrame,
) -> tuple[datetime | None, int, dict[str, int]]:
    reason = col("reason")
    last_arrival, read_count, rejected_count, late_count, out_of_order_count = (
        validated_df.agg(
            F.max("arrived_at"),
            count("*"),
            count(reason),
            count_if(reason == "late"),
            count_if(reason == "out_of_order"),
        ).first()
    )
    counts = {
        "messages_read": read_count,
        "malformed_messages": rejected_count - late_count - out_of_order_count,
        "late_messages": late_count,
        "out_of_order_messages": out_of_order_count,
    }
    return last_arrival, rejected_count, counts
