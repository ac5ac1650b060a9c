"""Order-dependent computations that avoid skew by splitting each key across tasks.

A window partitioned by pair sorts a hot pair's entire history in a single task. These operators
also partition by time block and share only the necessary state between blocks.
"""

from collections.abc import Callable, Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    count,
    desc,
    from_json,
    get,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    window,
)

from spreadline.functions.times import (
    MINUTE,
    ZERO_DURATION,
    bucket_start,
    interval_text,
)
from spreadline.sources.scratch import materialize

BLOCK_DURATION = 5 * MINUTE

Aggregator = Callable[[str], Column]
"""An aggregate that gives the same result when applied to its own partial results, like `F.max`."""


def build_agg_exprs(aggregators: Mapping[str, Aggregator]) -> list[Column]:
    """Build one aggregate expression per column, aliased to the column's name."""
    return [agg_func(name).alias(name) for name, agg_func in aggregators.items()]


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    aggregators: Mapping[str, Aggregator],
    *,
    block: Column | None = None,
    backward: bool = False,
    include_own: bool = True,
) -> DataFrame:
    """Replace each column in `aggregators` with its running aggregate per key.

    Each block is reduced to one row, those rows are accumulated per key, and the result is
    prepended to the next block as a seed. `df` is read twice, so materialize it if it is expensive.

    `block` must be non-decreasing along `order_cols`. It defaults to five-minute buckets of the
    first order column, which must then be a timestamp.
    """
    direction = desc if backward else asc
    bucketed = df.withColumn(
        "block", bucket_start(order_cols[0], BLOCK_DURATION) if block is None else block
    )
    block_totals = bucketed.groupBy(*keys, "block").agg(*build_agg_exprs(aggregators))

    prior_blocks_window = (
        Window.partitionBy(*keys)
        .orderBy(direction("block"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    seeds = block_totals.withColumns(
        {
            name: agg_func(name).over(prior_blocks_window)
            for name, agg_func in aggregators.items()
        }
    )
    running_window = (
        Window.partitionBy(*keys, "block")
        .orderBy(desc("is_seed"), *map(direction, order_cols))
        .rowsBetween(Window.unboundedPreceding, 0 if include_own else -1)
    )
    return (
        bucketed.withColumn("is_seed", lit(False))
        .unionByName(seeds.withColumn("is_seed", lit(True)), allowMissingColumns=True)
        .withColumns(
            {
                name: agg_func(name).over(running_window)
                for name, agg_func in aggregators.items()
            }
        )
        .filter(~col("is_seed"))
        .drop("block", "is_seed")
    )


def with_overlapping_blocks(
    df: DataFrame,
    time_col: str,
    *,
    behind: timedelta = ZERO_DURATION,
    ahead: timedelta = ZERO_DURATION,
    width: timedelta = BLOCK_DURATION,
) -> DataFrame:
    """Add each row's `block` start time, and copy rows near a boundary into adjacent blocks.

    A window partitioned by key and `block` then includes all rows from `behind` before to `ahead`
    after each row marked `is_home`. The copies are only context: filter them out afterwards.
    """
    window_args = (behind + width + ahead, width, -behind % width)
    sliding_window = window(time_col, *map(interval_text, window_args))
    is_in_block = (col(time_col) >= col("block")) & (
        col(time_col) < col("block") + width
    )
    return df.withColumn("block", sliding_window["start"] + behind).withColumn(
        "is_home", is_in_block
    )


def with_list_positions(df: DataFrame, *order_cols: Column) -> DataFrame:
    """Add a 1-based global row number, `list_position`, and the `total_count` of rows.

    `order_cols` must define a total order. Rows are range-sorted and numbered within each
    partition; only one summary row per partition is collected to compute the global offsets.
    """
    sorted_df = df.orderBy(*order_cols).withColumns(
        {"part": spark_partition_id(), "serial": monotonically_increasing_id()}
    )
    numbered = materialize(sorted_df, "sorted")
    partition_stats = (
        numbered.groupBy("part").agg(F.min("serial"), count("*")).collect()
    )

    offsets = [0] * (max((row.part for row in partition_stats), default=0) + 1)
    total = 0
    for partition_id, first_serial, row_count in sorted(partition_stats):
        offsets[partition_id] = total + 1 - first_serial
        total += row_count
    offset = get(from_json(lit(str(offsets)), "array<bigint>"), "part")
    return numbered.select(
        *df.columns,
        (col("serial") + offset).alias("list_position"),
        lit(total).cast("long").alias("total_count"),
    )
