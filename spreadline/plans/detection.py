"""Opportunity detection and audits over archived snapshot messages."""

from pyspark.sql import DataFrame, SparkSession

from spreadline.jobs import detect, maintain
from spreadline.operators import detection, message_audits, what_if
from spreadline.plans.settings import resolve_output_paths
from spreadline.sources.archive import load, table_path

_MESSAGES_TABLE = "price_messages"


def backfill_opportunities(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge opportunities from all messages, including late ones, into a copy of the history."""
    history_path, quarantine_path = resolve_output_paths(
        spark, out_dir, "history", "quarantine"
    )
    maintain.copy_history(
        spark, table_path(data_dir, "stored_opportunities"), history_path
    )
    return detect.backfill(
        spark, table_path(data_dir, _MESSAGES_TABLE), history_path, quarantine_path
    )


def detect_pooled_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect opportunities in messages grouped by pair and timestamp, without writing output."""
    return detection.detect_per_pool(load(spark, data_dir, _MESSAGES_TABLE))


def detect_per_message(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the best buy and sell exchanges within each message."""
    return detection.per_message(load(spark, data_dir, _MESSAGES_TABLE))


def message_price_entries(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Flatten the snapshot topic into a typed table with one row per exchange price."""
    (entries_path,) = resolve_output_paths(spark, out_dir, "entries")
    return detect.unpack_prices(
        spark, table_path(data_dir, _MESSAGES_TABLE), entries_path
    )


def message_rejects(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return messages quarantined as fully or partly unusable, with their rejection reasons."""
    source_path, (quarantine_path,) = table_path(
        data_dir, _MESSAGES_TABLE
    ), resolve_output_paths(spark, out_dir, "quarantine")
    return detect.quarantine_messages(spark, source_path, quarantine_path).drop(
        "message"
    )


def claimed_spread_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find messages whose reported spread values are missing or inconsistent with their prices."""
    return message_audits.find_spread_mismatches(load(spark, data_dir, _MESSAGES_TABLE))


def watermark_lateness_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find messages that a one-minute event-time watermark could drop, with their lateness."""
    return message_audits.find_late_messages(load(spark, data_dir, _MESSAGES_TABLE))


def frozen_price_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of ten or more snapshots with an unchanged price, which indicate a stale feed."""
    return message_audits.find_stale_price_runs(load(spark, data_dir, _MESSAGES_TABLE))


def profit_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare detection results at profit thresholds from 0% to 2% to help choose one."""
    return message_audits.sweep_thresholds(load(spark, data_dir, _MESSAGES_TABLE))


def exchange_removal_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the opportunities and profit that would be lost by removing each exchange."""
    return what_if.compute_removal_impact(load(spark, data_dir, _MESSAGES_TABLE))


def execution_delay_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reprice each opportunity after a two-second order execution delay."""
    return message_audits.simulate_delayed_execution(
        load(spark, data_dir, _MESSAGES_TABLE)
    )
