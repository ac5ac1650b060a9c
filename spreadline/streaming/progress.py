"""A metrics table with one row per detector micro-batch."""

import logging
from collections.abc import Mapping, Sequence
from datetime import UTC, datetime

from pyspark.sql import SparkSession
from pyspark.sql.streaming.listener import StreamingQueryProgress

from spreadline.functions.times import MILLISECOND
from spreadline.sources.keyed_table import KeyedTable
from spreadline.sources.literal import create_literal_df

log = logging.getLogger(__name__)

# Metrics a job can report for a batch. Omitted metrics default to 0.
METRIC_COLUMNS = (
    "messages_read",
    "malformed_messages",
    "late_messages",
    "out_of_order_messages",
    "rows_dropped_by_watermark",
    "rows_stored",
    "rows_cached",
    "duration_ms",
)
_SCHEMA = "query_id string, batch_id bigint, started_at timestamp_ntz, " + ", ".join(
    f"{name} bigint" for name in METRIC_COLUMNS
)


class ProgressLog(KeyedTable):
    """Stores and logs the metrics of each micro-batch. A retried batch overwrites its row."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, _SCHEMA, ["query_id", "batch_id"])

    def record(
        self,
        query_id: str,
        batch_id: int,
        started_at: datetime,
        metrics: Mapping[str, int],
    ) -> None:
        """Store a batch's metrics from within the batch, so that a crash cannot lose them."""
        duration = {"duration_ms": (datetime.now(UTC) - started_at) // MILLISECOND}
        self._store(
            [
                _build_metrics_row(
                    query_id, batch_id, started_at, {**metrics, **duration}
                )
            ]
        )

    def record_reports(self, reports: Sequence[StreamingQueryProgress]) -> None:
        """Store Spark's reports for completed batches, the only source of watermark drop counts."""
        self._store([_progress_to_row(report) for report in reports])

    def _store(self, rows: list[tuple]) -> None:
        for row in rows:
            log.info("micro-batch %s", dict(zip(self.schema.names, row)))
        self.upsert(create_literal_df(self.spark, self.schema, rows))


def _build_metrics_row(
    query_id: str, batch_id: int, started_at: datetime, metrics: Mapping[str, int]
) -> tuple:
    values = (metrics.get(name, 0) for name in METRIC_COLUMNS)
    return query_id, batch_id, started_at.replace(tzinfo=None), *values


def _progress_to_row(report: StreamingQueryProgress) -> tuple:
    dropped_count = sum(
        operator.numRowsDroppedByWatermark for operator in report.stateOperators
    )
    metrics = {
        "rows_dropped_by_watermark": dropped_count,
        "duration_ms": report.batchDuration,
    }
    for observed in report.observedMetrics.values():
        metrics |= observed.asDict()
    return _build_metrics_row(
        str(report.id),
        report.batchId,
        datetime.fromisoformat(report.timestamp),
        metrics,
    )
