"""Start and monitor a streaming job, and stop it gracefully between micro-batches."""

import logging
import threading
import time
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field, replace
from datetime import timedelta

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.streaming.listener import StreamingQueryProgress

from spreadline.defaults import ERROR_BACKOFF
from spreadline.functions.times import ZERO_DURATION, interval_text
from spreadline.session import SHUFFLE_PARTITIONS_KEY
from spreadline.sources import topics
from spreadline.sources.files import Location
from spreadline.sources.keyed_table import KeyedTable
from spreadline.sources.scratch import persisted

log = logging.getLogger(__name__)

POLL_INTERVAL_SECONDS = 1
STOP_GRACE_SECONDS = 30

_NO_DATA_BATCHES_KEY = "spark.sql.streaming.noDataMicroBatches.enabled"
_QUERY_START_LOCK = threading.Lock()

ProgressHandler = Callable[[Sequence[StreamingQueryProgress]], None]


@dataclass(frozen=True)
class StreamRun:
    """Run configuration for a streaming job.

    Attributes:
        checkpoint: Shared folder for the job's offsets and state; reuse it to resume.
        every: Trigger interval. If unset, the job processes the available data and exits.
        files_per_batch: Maximum number of files per micro-batch from each folder source.
        state_partitions: Number of shuffle and state partitions; defaults to the session setting.
            The checkpoint retains the value from the first start.
        skip_backlog: On the first start, ignore the snapshot messages already in the topic.
        disorder: Tolerance for reading snapshot messages out of arrival order, e.g. across the
            partitions of a Kafka topic. Extends state retention by the same amount; messages
            further out of order are quarantined.
        end_of_input: Declares that no more data will arrive, so a job may flush pending output.
        restarts: Maximum number of automatic restarts, each five seconds after a failed batch.
        stop: Set this event from any thread to stop the job gracefully.
    """

    checkpoint: str
    every: timedelta | None = None
    files_per_batch: int | None = None
    state_partitions: int | None = None
    skip_backlog: bool = False
    disorder: timedelta = ZERO_DURATION
    end_of_input: bool = False
    restarts: int = 0
    stop: threading.Event = field(default_factory=threading.Event)

    def stage(self, name: str, stop: threading.Event | None = None) -> "StreamRun":
        """Copy this configuration for one stage of a job, with its own checkpoint and `stop`."""
        return replace(
            self, checkpoint=f"{self.checkpoint}/{name}", stop=stop or threading.Event()
        )

    def open_folder(self, spark: SparkSession, path: str, schema: str) -> DataFrame:
        """Stream the Parquet files that arrive in a folder."""
        return topics.open_folder(spark, path, schema, self.files_per_batch)

    def open_messages(self, spark: SparkSession, address: str) -> DataFrame:
        """Stream snapshot messages. The first call for a checkpoint sets the starting position."""
        return topics.open_messages(
            spark,
            address,
            self.checkpoint,
            skip_backlog=self.skip_backlog,
            files_per_batch=self.files_per_batch,
        )

    def writer_id(self, spark: SparkSession) -> str:
        """Return an ID unique to this checkpoint, creating it on first use."""
        checkpoint = Location(spark, self.checkpoint)
        if not checkpoint.names("writer-*"):
            (checkpoint / f"writer-{uuid.uuid4().hex[:12]}").make_folder()
        return checkpoint.names("writer-*")[0]

    def batch_folder(self, spark: SparkSession, batch_id: int | str) -> str:
        """Return a batch folder name that is stable across retries and unique to this checkpoint."""
        return f"batch={self.writer_id(spark)}-{batch_id}"

    def execute(
        self,
        spark: SparkSession,
        writer: DataStreamWriter,
        on_progress: ProgressHandler | None = None,
    ) -> None:
        """Run the job until its input ends or `stop` is set. Raise once restarts are exhausted.

        By default, Spark runs a no-data batch after each watermark advance. No job here produces
        output in those batches, so they are disabled and state expires in the next batch with data.
        """
        trigger = {"availableNow": True}
        if self.every is not None:
            trigger = {"processingTime": interval_text(self.every)}
        settings = {_NO_DATA_BATCHES_KEY: False}
        if self.state_partitions is not None:
            settings[SHUFFLE_PARTITIONS_KEY] = self.state_partitions
        writer = writer.trigger(**trigger).option(
            "checkpointLocation", f"{self.checkpoint}/query"
        )
        for restarts_left in range(self.restarts, -1, -1):
            with _override_startup_conf(spark, settings):
                query = writer.start()
            try:
                return self._watch(query, on_progress)
            except StreamingQueryException:
                log.warning(
                    "a micro-batch failed; %d restarts left",
                    restarts_left,
                    exc_info=True,
                )
                if not restarts_left or self.stop.wait(ERROR_BACKOFF.total_seconds()):
                    raise

    def _watch(
        self, query: StreamingQuery, on_progress: ProgressHandler | None
    ) -> None:
        report_progress = _progress_reporter(query, on_progress)
        try:
            while (
                not query.awaitTermination(POLL_INTERVAL_SECONDS)
                and not self.stop.is_set()
            ):
                report_progress()
        finally:
            _stop_between_batches(query)
            report_progress()


@contextmanager
def _override_startup_conf(
    spark: SparkSession, settings: Mapping[str, int | bool]
) -> Iterator[None]:
    """Temporarily override session settings while a query starts and copies them."""
    with _QUERY_START_LOCK:
        original_settings = {name: spark.conf.get(name) for name in settings}
        for name, value in settings.items():
            spark.conf.set(name, value)
        try:
            yield
        finally:
            for name, value in original_settings.items():
                spark.conf.set(name, value)


def _progress_reporter(
    query: StreamingQuery, handler: ProgressHandler | None
) -> Callable[[], None]:
    """Return a function that reports micro-batches completed since its last call to `handler`."""
    last_reported_id = -1

    def report_progress() -> None:
        nonlocal last_reported_id
        if handler is None:
            return
        completed_batches = [
            progress
            for progress in query.recentProgress
            if progress.batchId > last_reported_id and "addBatch" in progress.durationMs
        ]
        if completed_batches:
            handler(completed_batches)
            last_reported_id = completed_batches[-1].batchId

    return report_progress


def _stop_between_batches(query: StreamingQuery) -> None:
    """Stop after the running batch or the grace period; an interrupted batch reruns on restart."""
    deadline = time.monotonic() + STOP_GRACE_SECONDS

    def get_last_batch_id() -> int | None:
        progress = query.lastProgress
        return None if progress is None else progress.batchId

    initial_batch_id = get_last_batch_id()
    while (
        query.isActive
        and query.status["isTriggerActive"]
        and get_last_batch_id() == initial_batch_id
    ):
        if time.monotonic() > deadline:
            break
        time.sleep(0.05)
    query.stop()


def create_upsert_writer(updates_df: DataFrame, table: KeyedTable) -> DataStreamWriter:
    """Create a writer that upserts a stream of changed rows into `table`."""

    def write_batch(batch_df: DataFrame, _: int) -> None:
        # Spark fails to cache a batch that inherits its aggregation's ordering, so re-sort it.
        with persisted(batch_df.sortWithinPartitions(1)) as sorted_df:
            if sorted_df.count():
                table.upsert(sorted_df)

    return updates_df.writeStream.outputMode("update").foreachBatch(write_batch)
