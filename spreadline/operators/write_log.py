"""The log of micro-batch writes to the history table, with last-write-wins semantics per key."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    count_distinct,
    count_if,
    lag,
    lead,
    max_by,
    row_number,
    size,
    struct,
    when,
)

from spreadline.defaults import CACHE_THRESHOLD_PCT
from spreadline.functions.numbers import is_finite
from spreadline.schemas import OPPORTUNITY_FIELDS, OPPORTUNITY_KEY

_VALUE_COLUMNS = tuple(
    name for name in OPPORTUNITY_FIELDS if name not in OPPORTUNITY_KEY
)


def has_key() -> Column:
    """Return whether both key columns, `trading_pair` and `ts`, are non-null."""
    return col("trading_pair").isNotNull() & col("ts").isNotNull()


def get_latest_writes(writes: DataFrame) -> DataFrame:
    """Return the latest write for each key, by `batch_id` and then `write_id`."""
    write = struct("batch_id", "write_id", *_VALUE_COLUMNS)
    latest_writes = (
        writes.filter(has_key())
        .groupBy(*OPPORTUNITY_KEY)
        .agg(F.max(write).alias("winner"))
    )
    return latest_writes.select(*OPPORTUNITY_KEY, "winner.*")


def find_changed_rows(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the rows of `after` that were `inserted` or `updated`, with their changed fields."""
    old_values = before.select(*OPPORTUNITY_KEY, struct(*_VALUE_COLUMNS).alias("old"))
    is_new = col("old").isNull()
    changed_fields = (
        when(~is_new & ~col(name).eqNullSafe(col("old")[name]), name)
        for name in sorted(_VALUE_COLUMNS)
    )
    diff = after.join(old_values, list(OPPORTUNITY_KEY), "left").select(
        *OPPORTUNITY_FIELDS,
        when(is_new, "inserted").otherwise("updated").alias("change_kind"),
        array_compact(array(*changed_fields)).alias("changed_fields"),
    )
    return diff.filter(
        (col("change_kind") == "inserted") | (size("changed_fields") > 0)
    )


def build_revision_history(writes: DataFrame) -> DataFrame:
    """Return every version of each key with the batches that created and replaced it (SCD Type 2).

    Writes are first deduplicated to one per key and batch, so a window partition holds at most one
    row per batch, however often the key was written.
    """
    per_batch = (
        writes.filter(has_key())
        .groupBy(*OPPORTUNITY_KEY, "batch_id")
        .agg(max_by(struct(*_VALUE_COLUMNS), "write_id").alias("values"))
    )
    key_window = Window.partitionBy(*OPPORTUNITY_KEY).orderBy("batch_id")
    is_change = ~col("values").eqNullSafe(lag("values").over(key_window))
    return (
        per_batch.withColumn("is_change", is_change)
        .filter("is_change")
        .select(
            "ts",
            "trading_pair",
            "values.*",
            row_number().over(key_window).alias("version_no"),
            col("batch_id").alias("from_batch_id"),
            lead("batch_id").over(key_window).alias("to_batch_id"),
        )
    )


def compute_batch_metrics(
    writes: DataFrame, cache_threshold: float = CACHE_THRESHOLD_PCT
) -> DataFrame:
    """Count written, replayed, rejected and cacheable rows and distinct keys per micro-batch."""
    profit = col("profit_pct")
    is_profitable = has_key() & is_finite(profit) & (profit >= cache_threshold)
    per_write = writes.groupBy(
        "batch_id", "write_id", *OPPORTUNITY_KEY, is_profitable.alias("is_profitable")
    ).agg(count("*").alias("copies"))
    keyed_ts = when(has_key(), col("ts"))
    return per_write.groupBy("batch_id").agg(
        count("*").alias("row_count"),
        F.sum(col("copies") - 1).alias("replayed_count"),
        count_if(~has_key()).alias("rejected_count"),
        count_distinct(*OPPORTUNITY_KEY).alias("key_count"),
        count_if("is_profitable").alias("profitable_count"),
        F.min(keyed_ts).alias("oldest_ts"),
        F.max(keyed_ts).alias("newest_ts"),
    )
