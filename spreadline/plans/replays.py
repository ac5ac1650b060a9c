"""Queries that replay an archive through the streaming jobs in micro-batches.

Each query runs its job to the end of the archive and returns the contents of the job's sink.
"""

from collections.abc import Callable, Sequence
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from spreadline import schemas
from spreadline.functions.times import DAY, HOUR, timestamp_literal, time_text
from spreadline.jobs import serve
from spreadline.jobs.maintain import copy_history
from spreadline.operators import cache, messages
from spreadline.plans.settings import (
    AS_OF,
    FIRST_START,
    PLANNED_STOP,
    resolve_output_paths,
)
from spreadline.sources.archive import table_path
from spreadline.sources.folders import read_folder
from spreadline.sources.replay import (
    ARRIVAL_ORDER,
    estimate_batch_count,
    files_per_batch,
    replay,
    replay_by_span,
)
from spreadline.sources.scratch import scratch_folder, temporary_folder
from spreadline.sources.stores import STAND_IN_SCHEME, CacheTable, HistoryTable
from spreadline.streaming import (
    collector,
    detector,
    feeds,
    message_flow,
    opportunities,
    system,
)
from spreadline.streaming.progress import ProgressLog
from spreadline.streaming.runtime import StreamRun

_MESSAGES_TABLE = "price_messages"
_COLLECTOR_TABLES = ("venue_payloads", "poll_ticks")
_DETECTOR_SINKS = ("history", "cache", "quarantine", "progress")


def _create_stream_run(spark: SparkSession, **options) -> StreamRun:
    checkpoint_path = scratch_folder(spark, "checkpoint")
    parallelism = files_per_batch(spark)
    return StreamRun(
        checkpoint_path,
        files_per_batch=parallelism,
        state_partitions=parallelism,
        **options,
    )


def _run_replay(
    spark: SparkSession,
    data_dir: str,
    tables: Sequence[str],
    job: Callable,
    *paths: str,
    until: datetime | None = None,
) -> None:
    """Replay each table to a topic, then run `job` with the topic paths followed by `paths`.

    If `until` is set, only rows that arrived by then are replayed. All tables use the first
    table's batch count so that none runs far ahead of another.
    """
    num_batches = estimate_batch_count(spark, data_dir, tables[0])
    with temporary_folder(spark, "topics") as topics_dir:
        topic_paths = [f"{topics_dir}/{table}" for table in tables]
        for table, topic_path in zip(tables, topic_paths):
            arrival_filter = (
                None
                if until is None
                else col(ARRIVAL_ORDER[table][0]) <= timestamp_literal(until)
            )
            replay(spark, data_dir, table, topic_path, num_batches, only=arrival_filter)
        job(spark, *topic_paths, *paths, _create_stream_run(spark, end_of_input=True))


def _run_replay_by_span(
    spark: SparkSession, data_dir: str, span: timedelta, job: Callable, *paths: str
) -> None:
    """Run a job that is sensitive to batch boundaries, with one `span` of messages per batch."""
    with temporary_folder(spark, "topic") as topic_path:
        replay_by_span(spark, data_dir, _MESSAGES_TABLE, topic_path, span)
        job(spark, topic_path, *paths, _create_stream_run(spark))


def stream_detect_opportunities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the history table that the streaming detector builds from on-time messages."""
    history_path, *other_sinks = resolve_output_paths(spark, None, *_DETECTOR_SINKS)
    _run_replay(
        spark, data_dir, [_MESSAGES_TABLE], detector.detect, history_path, *other_sinks
    )
    return HistoryTable(spark, history_path).opportunities()


def stream_cache_opportunities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the streaming detector's cache records with expiry times, including expired ones."""
    history_path, cache_path, *other_sinks = resolve_output_paths(
        spark, None, *_DETECTOR_SINKS
    )
    job = partial(detector.detect, keep_expired=True)
    _run_replay(
        spark, data_dir, [_MESSAGES_TABLE], job, history_path, cache_path, *other_sinks
    )
    return cache.with_entry_metadata(CacheTable(spark, cache_path).read())


def stream_batch_progress(
    spark: SparkSession, data_dir: str, batch_span: timedelta = DAY
) -> DataFrame:
    """Count messages read and rejected, and rows stored and cached, per detector micro-batch.

    Each micro-batch contains the messages that arrived within one `batch_span`.
    """
    *other_sinks, progress_path = resolve_output_paths(spark, None, *_DETECTOR_SINKS)
    _run_replay_by_span(
        spark, data_dir, batch_span, detector.detect, *other_sinks, progress_path
    )
    progress_df = ProgressLog(spark, progress_path).read()
    return progress_df.drop(
        "query_id", "started_at", "duration_ms", "rows_dropped_by_watermark"
    )


def stream_payloads_to_monitor(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Run the collector and detector up to `now` and return the monitor's per-pair overview.

    The history is stored in a directory, and a stand-in replaces the key-value cache.
    """
    history_path, cache_path, out_dir = resolve_output_paths(
        spark, None, "history", "cache", "system"
    )
    cache_address = STAND_IN_SCHEME + cache_path
    paths = data_dir, history_path, cache_address, out_dir
    _run_replay(
        spark, data_dir, _COLLECTOR_TABLES, system.run_system, *paths, until=now
    )
    return serve.overview(spark, cache_address, history_path, now)


def stream_resume_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a detector stop and restart against a copy of the history, and return that copy.

    On its first start, the detector skips the topic's existing backlog. It processes the next
    day's messages and stops. The remaining messages arrive before it resumes from its checkpoint.
    """
    history_path, *other_sinks = resolve_output_paths(spark, None, *_DETECTOR_SINKS)
    copy_history(spark, table_path(data_dir, "stored_opportunities"), history_path)

    run = _create_stream_run(spark, skip_backlog=True)
    num_batches = estimate_batch_count(spark, data_dir, _MESSAGES_TABLE) // 2
    after_start, after_stop = (
        col("arrived_at") >= timestamp_literal(cutoff)
        for cutoff in (FIRST_START, PLANNED_STOP)
    )
    with temporary_folder(spark, "topic") as topic_path:
        for arrival_filter in (~after_start, after_start & ~after_stop, after_stop):
            replay(
                spark,
                data_dir,
                _MESSAGES_TABLE,
                topic_path,
                num_batches,
                only=arrival_filter,
            )
            detector.detect(spark, topic_path, history_path, *other_sinks, run)
    return HistoryTable(spark, history_path).opportunities()


def stream_detect_with_watermark(
    spark: SparkSession,
    data_dir: str,
    batch_span: timedelta = 2 * HOUR,
    out_dir: str | None = None,
) -> DataFrame:
    """Detect opportunities with a one-minute event-time watermark.

    The watermark advances only between micro-batches, each of which covers one `batch_span` of
    arrivals. The `progress` table in `out_dir` records the number of dropped rows.
    """
    history_path, progress_path = resolve_output_paths(
        spark, out_dir, "history", "progress"
    )
    _run_replay_by_span(
        spark,
        data_dir,
        batch_span,
        detector.detect_with_watermark,
        history_path,
        progress_path,
    )
    return HistoryTable(spark, history_path).opportunities()


def stream_final_opportunities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit each opportunity once, when on-time messages can no longer change it."""
    output_path = scratch_folder(spark, "final")
    _run_replay(spark, data_dir, [_MESSAGES_TABLE], detector.emit_final, output_path)
    return read_folder(spark, output_path, schemas.OPPORTUNITIES_SCHEMA)


def stream_dedupe_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return on-time snapshot messages, removing duplicates caused by retries."""
    output_path = scratch_folder(spark, "clean")
    _run_replay(
        spark, data_dir, [_MESSAGES_TABLE], message_flow.dedupe_messages, output_path
    )
    return read_folder(spark, output_path, message_flow.CLEAN_MESSAGES_SCHEMA)


def stream_spread_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute spread statistics per pair over five-minute windows that slide every minute."""
    output_path = scratch_folder(spark, "windows")
    _run_replay(
        spark, data_dir, [_MESSAGES_TABLE], message_flow.spread_windows, output_path
    )
    return message_flow.spread_window_table(spark, output_path).read()


def stream_publish_price_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the decoded snapshot messages published by the streaming collector."""
    topic_path = scratch_folder(spark, "published")
    _run_replay(
        spark,
        data_dir,
        _COLLECTOR_TABLES,
        collector.publish_snapshots,
        data_dir,
        topic_path,
    )
    published_df = messages.decode_snapshots(
        read_folder(spark, topic_path, schemas.MESSAGES_SCHEMA)
    )
    return published_df.withColumn("ts", time_text(col("ts"))).withColumnRenamed(
        "ts", "time_text"
    )


def stream_tick_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the responses and responding exchanges in the second before each tick."""
    output_path = scratch_folder(spark, "completeness")
    _run_replay(
        spark,
        data_dir,
        _COLLECTOR_TABLES,
        collector.tick_completeness,
        data_dir,
        output_path,
    )
    return collector.completeness_table(spark, output_path).read()


def stream_last_known_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last known price per pair and exchange.

    Quote order does not matter, so the job streams directly from the archive files.
    """
    output_path = scratch_folder(spark, "prices")
    feeds.last_known_prices(
        spark,
        table_path(data_dir, "venue_quotes"),
        output_path,
        _create_stream_run(spark),
    )
    return feeds.price_table(spark, output_path).read()


def stream_silent_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of more than two minutes in an exchange's quotes for a pair."""
    output_path = scratch_folder(spark, "silences")
    _run_replay(spark, data_dir, ["venue_quotes"], feeds.silent_feeds, output_path)
    return feeds.silence_table(spark, output_path).read()


def stream_alerts_with_cooldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit alerts for high-profit opportunities, at most one every 30 seconds per pair."""
    output_path = scratch_folder(spark, "alerts")
    _run_replay(
        spark,
        data_dir,
        ["stored_opportunities"],
        opportunities.alert_with_cooldown,
        output_path,
    )
    return read_folder(spark, output_path, opportunities.ALERTS_SCHEMA)


def stream_exchange_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the exchange performance report from the latest write for each key.

    Write order does not matter, so the job streams directly from the archive files.
    """
    source_path = table_path(data_dir, "opportunity_writes")
    output_path = scratch_folder(spark, "report")
    opportunities.exchange_report(
        spark, source_path, output_path, _create_stream_run(spark)
    )
    return opportunities.report_table(spark, output_path).read()
