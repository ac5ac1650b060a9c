"""Evaluate many range queries over many events without a range join.

Joining a hot pair's requests to its rows is quadratic. Instead, every event and every query goes
through a constant or logarithmic number of sorts and equi-joins.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asinh,
    call_function,
    col,
    create_map,
    desc,
    explode,
    lit,
    pmod,
    rint,
    when,
)

from spreadline.functions.dyadic import (
    cell_index,
    explode_levels,
    is_odd,
    covering_cells,
)
from spreadline.functions.times import HOUR, bucket_index, bucket_start
from spreadline.operators.ordering import (
    BLOCK_DURATION,
    Aggregator,
    build_agg_exprs,
    with_running_aggregates,
)
from spreadline.sources.scratch import materialize

MAX_INLINE_THRESHOLDS = 64
"""Maximum number of distinct thresholds inlined in the plan; above it, ranking uses a shuffle."""


def assign_threshold_bands(
    events: DataFrame, value_col: str, queries: DataFrame, threshold_col: str
) -> tuple[DataFrame, DataFrame]:
    """Explode both inputs over a `band` join key that replaces `value_col >= threshold_col`.

    An event and a query share exactly one band if the event's value meets the query's threshold,
    and none otherwise. With m distinct thresholds a row gets at most log2(m) + 1 bands.
    Neither column may be null or NaN.
    """
    thresholds = queries.select(col(threshold_col).alias("number")).distinct()
    inline_thresholds = sorted(
        row.number for row in thresholds.limit(MAX_INLINE_THRESHOLDS + 1).collect()
    )
    if len(inline_thresholds) <= MAX_INLINE_THRESHOLDS:
        threshold_count = len(inline_thresholds)

        def with_rank(df: DataFrame, col_name: str) -> DataFrame:
            indicators = [
                (col(col_name) >= threshold).cast("int")
                for threshold in inline_thresholds
            ]
            return df.withColumn("rank", sum(indicators, lit(0)))

    else:
        threshold_count = thresholds.count()
        ranks = _rank_by_thresholds(
            events.select(col(value_col).alias("number")), thresholds
        )

        def with_rank(df: DataFrame, col_name: str) -> DataFrame:
            return df.join(ranks.withColumnRenamed("number", col_name), col_name)

    def explode_bands(df: DataFrame, cell: Column) -> DataFrame:
        exploded = df.withColumn("level", explode_levels(threshold_count)).filter(
            ~is_odd(cell)
        )
        cell_end = call_function("shiftleft", cell + 1, col("level"))
        return exploded.withColumn("band", cell_end).drop("rank", "level")

    # An event covers threshold indices 0 to rank - 1, and such prefixes use only even cells.
    # No two even cells end at the same index, so the end index uniquely identifies the band.
    rank, level = col("rank"), col("level")
    return (
        explode_bands(with_rank(events, value_col), cell_index(rank, level) - 1),
        explode_bands(with_rank(queries, threshold_col), cell_index(rank - 1, level)),
    )


def _rank_by_thresholds(values: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Rank each distinct `number` in either input by the count of thresholds at or below it."""
    flagged = values.withColumn("rank", lit(0)).unionByName(
        thresholds.withColumn("rank", lit(1))
    )
    distinct = flagged.groupBy("number").agg(F.max("rank").alias("rank"))
    # asinh preserves order and maps the full range of doubles to a bounded number of blocks.
    block = rint(asinh("number") * 4096)
    return materialize(
        with_running_aggregates(distinct, [], ["number"], {"rank": F.sum}, block=block),
        "ranks",
    )


def _union_timeline(
    events: DataFrame,
    queries: DataFrame,
    keys: Sequence[str],
    aggregators: Mapping[str, Aggregator],
) -> DataFrame:
    """Union events and queries. Events have a null `id`, so they sort first on timestamp ties."""
    return events.select(*keys, "at", *aggregators).unionByName(
        queries, allowMissingColumns=True
    )


def aggregate_as_of(
    events: DataFrame,
    queries: DataFrame,
    keys: Sequence[str],
    aggregators: Mapping[str, Aggregator],
) -> DataFrame:
    """For each query row, aggregate the events with the same key up to its timestamp.

    Both inputs need `keys` and the timestamp `at`. Queries also need an `id`, and events need the
    columns in `aggregators`.
    """
    timeline = _union_timeline(
        events, queries.select(*keys, "at", "id"), keys, aggregators
    )
    cumulative = with_running_aggregates(timeline, keys, ["at", "id"], aggregators)
    return cumulative.filter(col("id").isNotNull()).select("id", *keys, *aggregators)


def compute_trailing_partials(
    events: DataFrame,
    queries: DataFrame,
    keys: Sequence[str],
    aggregators: Mapping[str, Aggregator],
    shards: int = 1,
) -> DataFrame:
    """Compute partial aggregates that together cover each query's trailing window of `hours`.

    Inputs are as for `aggregate_as_of`, and `hours` must be positive. Aggregate the result by `id`
    to get the final values. A window consists of the tail of one time block, full blocks, and the
    head of another. If even a single block of a key is large, its events can be split across
    `shards`, with each query replicated to every shard.
    """
    sharded_events = events.withColumn(
        "shard", pmod(F.hash("at", *aggregators), lit(shards))
    )
    replicated_queries = queries.withColumn("shard", explode(lit(list(range(shards)))))
    partials = _aggregate_partial_blocks(
        sharded_events, replicated_queries, [*keys, "shard"], aggregators
    ).drop("shard")
    return partials.unionByName(
        _aggregate_full_blocks(events, queries, keys, aggregators)
    )


def _aggregate_partial_blocks(
    events: DataFrame,
    queries: DataFrame,
    keys: Sequence[str],
    aggregators: Mapping[str, Aggregator],
) -> DataFrame:
    """Aggregate each window's two boundary blocks using forward and backward running aggregates."""
    start = col("at") - lit(HOUR) * col("hours")
    bounds = create_map(lit(True), start, lit(False), "at")
    query_bounds = queries.select(*keys, "id", explode(bounds).alias("is_start", "at"))
    running_window = Window.partitionBy("block", *keys).rowsBetween(
        Window.unboundedPreceding, 0
    )
    forward = running_window.orderBy("at", "id")
    backward = running_window.orderBy(desc("at"), desc("id"))
    partial_exprs = {
        name: when(col("is_start"), agg(name).over(backward)).otherwise(
            agg(name).over(forward)
        )
        for name, agg in aggregators.items()
    }
    return (
        _union_timeline(events, query_bounds, keys, aggregators)
        .withColumn("block", bucket_start("at", BLOCK_DURATION))
        .withColumns(partial_exprs)
        .filter(col("id").isNotNull())
        .select("id", *keys, *aggregators)
    )


def _aggregate_full_blocks(
    events: DataFrame,
    queries: DataFrame,
    keys: Sequence[str],
    aggregators: Mapping[str, Aggregator],
) -> DataFrame:
    """Cover each window's full blocks with pre-aggregated spans of 1, 2, 4, ... blocks."""
    block_count = col("hours").cast("long") * (HOUR // BLOCK_DURATION)
    max_block_count = queries.agg(F.max(block_count)).first()[0] or 1
    block, level = col("block"), col("level")

    def with_block_index(df: DataFrame) -> DataFrame:
        return df.withColumn(
            "block", bucket_index(bucket_start("at", BLOCK_DURATION), BLOCK_DURATION)
        )

    span_aggregates = (
        with_block_index(events)
        .groupBy(*keys, "block")
        .agg(*build_agg_exprs(aggregators))
        .withColumn("level", explode_levels(max_block_count))
        .groupBy(*keys, "level", cell_index(block, level).alias("span"))
        .agg(*build_agg_exprs(aggregators))
    )
    return (
        with_block_index(queries)
        .withColumn("level", explode_levels(max_block_count))
        .withColumn(
            "span", explode(covering_cells(block - block_count + 1, block, level))
        )
        .join(span_aggregates, [*keys, "level", "span"])
        .select("id", *keys, *aggregators)
    )
