"""Collapse consecutive rows per key into runs (gaps and islands), even for heavily skewed keys."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lag, lead, lit, max_by, struct, when

from spreadline.functions.times import bucket_start
from spreadline.operators.ordering import BLOCK_DURATION, Aggregator, build_agg_exprs

ContinuationPredicate = Callable[[Column, Column], Column]
"""Takes two consecutive rows as structs and returns whether they belong to the same run."""


def collapse_runs(
    df: DataFrame,
    keys: Sequence[str],
    fields: Sequence[str],
    is_continuation: ContinuationPredicate,
    *,
    folds: Mapping[str, Aggregator] | None = None,
    min_length: int = 1,
) -> DataFrame:
    """Return one row per maximal run of at least `min_length` rows.

    `fields` must start with a timestamp and define a total order within each key. The result has
    `keys`, the structs `first`, `last` and `following` (the row after the run, if any) of those
    fields, `row_count`, and the columns in `folds` aggregated over the run.

    Runs are first computed within time blocks. Only the two at a block's boundaries can be
    incomplete, so only those are shuffled to a single partition per key and merged.
    """
    folds = {"first": F.min, "last": F.max, "row_count": F.sum, **(folds or {})}
    row = struct(*fields)
    single_row_runs = df.withColumns(
        {
            "block": bucket_start(fields[0], BLOCK_DURATION),
            "first": row,
            "last": row,
            "following": lit(None),
            "row_count": lit(1),
        }
    )
    meets_min_length = col("row_count") >= min_length
    is_first_in_block = col("run") == 1
    is_boundary_run = is_first_in_block | col("following").isNull()
    block_runs = (
        _merge_partial_runs(single_row_runs, keys, is_continuation, folds)
        .filter(is_boundary_run | meets_min_length)
        .withColumn("block", when(~is_boundary_run, col("block")))
    )

    def continues_across_blocks(previous_row: Column, next_row: Column) -> Column:
        return is_first_in_block & is_continuation(previous_row, next_row)

    merged_runs = _merge_partial_runs(block_runs, keys, continues_across_blocks, folds)
    return merged_runs.filter(meets_min_length).drop("block", "run")


def _merge_partial_runs(
    partial_runs: DataFrame,
    keys: Sequence[str],
    is_continuation: ContinuationPredicate,
    folds: Mapping[str, Aggregator],
) -> DataFrame:
    block_window = Window.partitionBy(*keys, "block").orderBy("first")
    with_neighbors = partial_runs.withColumns(
        {
            "previous": lag("last").over(block_window),
            "following": coalesce("following", lead("first").over(block_window)),
        }
    )
    run_start_flag = when(is_continuation(col("previous"), col("first")), 0).otherwise(
        1
    )
    run_id = F.sum(run_start_flag).over(
        block_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        with_neighbors.withColumn("run", run_id)
        .groupBy(*keys, "block", "run")
        .agg(*build_agg_exprs(folds), max_by("following", "last").alias("following"))
    )
