"""As-of joins that look up each exchange's latest quote at a timestamp, regardless of its age.

Quotes have `QUOTE_COLUMNS` plus the join `keys`, such as the pair. Queries have the same keys and
a `ts`; they match earlier quotes, and quotes at exactly `ts` whose `seq` is at most `up_to_seq`.
The result is a `board` column: an array of `(exchange, price, observed_at)` sorted by exchange.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    first,
    inline,
    lead,
    lit,
    sequence,
    sort_array,
    struct,
    when,
)

from spreadline.functions.times import MICROSECOND, bucket_start
from spreadline.operators.evaluation import repartition_by_keys
from spreadline.operators.ordering import BLOCK_DURATION
from spreadline.operators.quotes import latest

QUOTE_COLUMNS = ("exchange", "observed_at", "seq", "price")

MAX_SEQ = 2**63 - 1
"""The `up_to_seq` value that includes every quote at the query's timestamp."""


def with_time_block(
    df: DataFrame, time_col: str, width: timedelta = BLOCK_DURATION
) -> DataFrame:
    """Add a `block` column with the start of each row's time block."""
    return df.withColumn("block", bucket_start(time_col, width))


def join_snapshots_as_of(
    quotes: DataFrame,
    queries: DataFrame,
    keys: Sequence[str],
    *,
    width: timedelta = BLOCK_DURATION,
    blocks: DataFrame | None = None,
) -> DataFrame:
    """Add the `board` snapshot to each query row, partitioning by key and time block.

    `blocks` may supply the distinct `keys` and `block` of the queries. `quotes` is read twice.
    """
    queries = with_time_block(queries, "ts", width)
    if blocks is None:
        blocks = queries.select(*keys, "block").distinct()
    block_quotes = with_time_block(quotes, "observed_at", width).select(
        *keys, "block", *QUOTE_COLUMNS
    )
    forward_filled = forward_fill_blocks(
        blocks, latest(block_quotes, "block", *keys, "exchange"), keys
    )
    return _join_as_of(
        block_quotes.unionByName(forward_filled), queries, [*keys, "block"]
    ).drop("block")


def forward_fill_blocks(
    blocks: DataFrame, closing_quotes: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """For each key and `block` in `blocks`, return every exchange's last quote before that block.

    `closing_quotes` holds each exchange's last quote per block. With the few forward-filled quotes
    added, a block can be processed independently of earlier blocks.
    """
    block_cutoffs = blocks.withColumns(
        {"ts": col("block") - MICROSECOND, "up_to_seq": lit(MAX_SEQ)}
    )
    snapshots = _join_as_of(closing_quotes, block_cutoffs, keys)
    return snapshots.select(*keys, "block", inline("board"), lit(MAX_SEQ).alias("seq"))


def _join_as_of(
    quotes: DataFrame, queries: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add the `board` snapshot to each query row, with a single shuffle on `keys`.

    All rows for a key go to one task, so either the keys must include a time block or the quotes
    must be reduced to one per exchange and block. Queries are indexed in time order, and each quote
    is replicated to every index until its exchange's next quote, so cost scales with output size.
    """
    query_rows = queries.select(
        *keys,
        col("ts").alias("observed_at"),
        col("up_to_seq").alias("seq"),
        struct(*(name for name in queries.columns if name not in keys)).alias(
            "instant"
        ),
    )
    timeline = quotes.select(*keys, *QUOTE_COLUMNS).unionByName(
        query_rows, allowMissingColumns=True
    )

    is_quote = col("exchange").isNotNull()
    key_window = Window.partitionBy(*keys).orderBy(
        "observed_at", "seq", asc_nulls_last("exchange")
    )
    preceding_window = key_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = key_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    query_count = count_if(~is_quote)
    # Queries have a null exchange, so `lead` finds the next query and each keeps only its own index.
    exchange_window = Window.partitionBy(*keys, "exchange").orderBy(
        "start", "observed_at", "seq"
    )
    indexed = (
        repartition_by_keys(timeline, *keys)
        .withColumn("start", query_count.over(preceding_window))
        .withColumn("end", query_count.over(full_window))
        .withColumn("stop", coalesce(lead("start").over(exchange_window), "end"))
        .filter(col("start") < col("stop"))
        .withColumn("number", explode(sequence("start", col("stop") - 1)))
    )
    quote_struct = when(is_quote, struct("exchange", "price", "observed_at"))
    return (
        indexed.groupBy(*keys, "number")
        .agg(
            first("instant", ignorenulls=True).alias("instant"),
            sort_array(collect_list(quote_struct)).alias("board"),
        )
        .select(*keys, "instant.*", "board")
    )
