"""DataFrame utilities shared by several operators."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    inline,
    lit,
    pmod,
    spark_partition_id,
    struct,
    xxhash64,
)

from spreadline.sources.scratch import materialize

# Maximum number of (word index, bits) rows in the Bloom filter that `bloom_join_by_id` broadcasts.
BLOOM_FILTER_WORDS = 1 << 21

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_HASH_BUCKETS = 1 << 48


def settle(df: DataFrame, label: str) -> DataFrame:
    """Materialize `df` to shared scratch storage, clean up its shuffle files, and read it back."""
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize(df, label)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def deduplicate_by_id(df: DataFrame, key: str, *columns: str) -> DataFrame:
    """Select `key` (cast to long) and `columns`, keeping one row per id.

    Rows with a null id are dropped. Among duplicates, the row that sorts last by `columns` is
    kept. Only the ids are shuffled unless there are duplicates.
    """
    keyed_df = df.select(col(key).cast("long"), *columns).filter(col(key).isNotNull())
    if not keyed_df.groupBy(key).count().filter("count > 1").count():
        return keyed_df
    return (
        keyed_df.groupBy(key)
        .agg(F.max(struct(*columns)).alias("row"))
        .select(key, "row.*")
    )


def prepare_for_skew_join(agg_df: DataFrame) -> DataFrame:
    """Prepare an aggregate to be joined back to its source rows on a possibly skewed key.

    AQE splits a skewed partition only if both sides of the join come directly from a shuffle.
    A generator hides the aggregate's partitioning, which forces another shuffle of its few rows.
    """
    return agg_df.select(inline(array(struct("*"))))


def bloom_join_by_id(
    df: DataFrame, lookup_df: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join a wide `df` to a selective `lookup_df`, shuffling only the rows that may match.

    A bounded-size Bloom filter lets rows that cannot match bypass the join. The join itself is
    exact, so a saturated filter only affects performance. Both sides may be scanned twice.
    """
    word_index = pmod(xxhash64(key), lit(BLOOM_FILTER_WORDS))
    one = lit(1).cast("long")
    first_bit, second_bit = (
        call_function("shiftleft", one, F.hash(key, lit(n))) for n in (1, 2)
    )
    mask = first_bit.bitwiseOR(second_bit)
    bloom_df = lookup_df.groupBy(word_index.alias("bloom_word")).agg(
        bit_or(mask).alias("bloom_bits")
    )
    may_match = (word_index == bloom_df["bloom_word"]) & (
        mask.bitwiseAND(bloom_df["bloom_bits"]) == mask
    )

    joined_df = df.join(broadcast(bloom_df), may_match, "left_semi").join(
        lookup_df, key, how
    )
    if how in ("inner", "left_semi"):
        return joined_df
    unmatched_df = df.join(broadcast(bloom_df), may_match, "left_anti")
    return joined_df.unionByName(unmatched_df, allowMissingColumns=True)


def text_bytes() -> Column:
    """Return the `text` column as UTF-8 bytes, treating null as empty."""
    return coalesce(col("text").cast("binary"), lit(b"")).alias("text")


def hash_fraction(key: str) -> Column:
    """Hash the `key` column to a deterministic pseudorandom number in [0, 1)."""
    return pmod(xxhash64(key, lit("lot")), lit(_HASH_BUCKETS)) / _HASH_BUCKETS


def oversampling_fraction(sample_size: int, total_rows: int) -> float:
    """Return a `hash_fraction` threshold almost certain to select at least `sample_size` rows."""
    return (2 * sample_size + 64) / max(total_rows, 1)


def collect_sample(
    df: DataFrame, key: str, sample_size: int, total_rows: int
) -> pa.Table:
    """Collect up to `sample_size` rows, sampled and ordered by the `hash_fraction` of `key`."""
    candidates_df = df.filter(
        hash_fraction(key) < oversampling_fraction(sample_size, total_rows)
    )
    return candidates_df.orderBy(hash_fraction(key), key).limit(sample_size).toArrow()


def with_exclusive_prefix_sum(
    df: DataFrame, output_col: str, key: str, order_cols: Sequence[str], value: Column
) -> DataFrame:
    """Add `output_col`, the sum of `value` over preceding rows with the same non-null `key`.

    Range partitioning spreads a large key across partitions, which exchange only their subtotals.
    `order_cols` must have no ties within a key.
    """
    ranged_df = df.repartitionByRange(key, *order_cols).withColumn(
        "slab", spark_partition_id()
    )
    partitioned_df = settle(ranged_df, "slabs")
    preceding = (Window.unboundedPreceding, -1)
    partition_window = Window.partitionBy(key).orderBy("slab").rowsBetween(*preceding)
    row_window = (
        Window.partitionBy(key, "slab").orderBy(*order_cols).rowsBetween(*preceding)
    )
    offsets_df = (
        partitioned_df.groupBy(key, "slab")
        .agg(F.sum(value).alias("carried"))
        .withColumn(
            "carried", coalesce(F.sum("carried").over(partition_window), lit(0))
        )
    )
    return (
        partitioned_df.join(offsets_df, [key, "slab"])
        .withColumn(
            output_col, col("carried") + coalesce(F.sum(value).over(row_window), lit(0))
        )
        .select(*df.columns, output_col)
    )
