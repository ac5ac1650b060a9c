"""Replay a recorded table as a stream, so that streaming jobs can be rerun on historical data."""

import math
import uuid
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod

from spreadline.functions.times import bucket_index, bucket_start
from spreadline.sources.archive import load, table_path
from spreadline.sources.files import Location
from spreadline.sources.folders import list_part_files, set_increasing_mtimes

# Sort columns that reproduce each table's original arrival order.
ARRIVAL_ORDER = {
    "price_messages": ("arrived_at", "message_id"),
    "poll_ticks": ("tick_at", "tick_id"),
    "venue_payloads": ("fetched_at", "payload_id"),
    "venue_quotes": ("observed_at", "seq"),
    "stored_opportunities": ("ts", "trading_pair"),
}

# A file of this size holds under a million messages, so their state fits in one core's memory.
FILE_BYTES = 16 << 20
MIN_BATCHES = 2


def files_per_batch(spark: SparkSession) -> int:
    """Return the number of replay files per micro-batch: one per core."""
    return spark.sparkContext.defaultParallelism


def estimate_batch_count(spark: SparkSession, data_dir: str, table: str) -> int:
    """Estimate the number of micro-batches needed to keep each task's input within `FILE_BYTES`.

    Suitable for jobs whose results do not depend on batch boundaries.
    """
    size_bytes = Location(spark, table_path(data_dir, table)).size()
    return max(
        MIN_BATCHES, math.ceil(size_bytes / (FILE_BYTES * files_per_batch(spark)))
    )


def replay(
    spark: SparkSession,
    data_dir: str,
    table: str,
    topic: str,
    num_batches: int,
    *,
    only: Column | None = None,
) -> None:
    """Write a table to a topic folder in arrival order, optionally filtered by `only`.

    All files are written with a single range shuffle, then given increasing modification times
    so that a file source reads them in order. Start the consuming job after this returns.
    """
    df = _load_with_row_index(spark, data_dir, table)
    filtered_df = df if only is None else df.filter(only)
    sort_columns = (*ARRIVAL_ORDER[table], "place")
    ordered_df = filtered_df.repartitionByRange(
        num_batches * files_per_batch(spark), *sort_columns
    )
    output_dir = _new_delivery_location(spark, topic)
    ordered_df.drop("place").write.parquet(output_dir.path)
    _enforce_file_order(list_part_files(output_dir))


def replay_by_span(
    spark: SparkSession, data_dir: str, table: str, topic: str, interval: timedelta
) -> None:
    """Replay a table with one micro-batch per clock-aligned `interval` of arrival time.

    Batch boundaries are then independent of core count and data volume. Each interval produces
    `files_per_batch` files, padded with empty files if it has too few rows.
    """
    num_buckets = files_per_batch(spark)
    partition_cols = {
        "span": bucket_index(bucket_start(ARRIVAL_ORDER[table][0], interval), interval),
        "lane": pmod(F.hash("place"), lit(num_buckets)),
    }
    df = (
        _load_with_row_index(spark, data_dir, table)
        .withColumns(partition_cols)
        .repartition(*partition_cols)
    )
    output_dir = _new_delivery_location(spark, topic)
    df.drop("place").write.partitionBy(*partition_cols).option(
        "maxRecordsPerFile", 0
    ).parquet(output_dir.path)

    files = []
    for name in sorted(
        output_dir.names("span=*"), key=lambda name: int(name.partition("=")[2])
    ):
        for bucket_dir in (
            output_dir / name / f"lane={bucket}" for bucket in range(num_buckets)
        ):
            if not bucket_dir.exists():
                (bucket_dir / "part-0-empty").write_text("")
            files += list_part_files(bucket_dir)
    _enforce_file_order(files)


def _load_with_row_index(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Load a table with its per-file row index as `place`, to spread duplicates across files."""
    return load(spark, data_dir, table).withColumn("place", col("_metadata.row_index"))


def _new_delivery_location(spark: SparkSession, topic: str) -> Location:
    return Location(spark, topic) / f"delivery-{uuid.uuid4().hex}"


def _enforce_file_order(files: list[Location]) -> None:
    if not set_increasing_mtimes(files):
        raise OSError(
            f"a replay needs to set modification times, as of {files[0].path}"
        )
