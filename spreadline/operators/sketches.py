"""Estimates from fixed-size, mergeable sketches, for tables too large to sort or count exactly."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    concat,
    concat_ws,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    left,
    length,
    lit,
    percentile_approx,
    spark_partition_id,
    split,
    substr,
    xxhash64,
)

from spreadline.operators.opportunity_stats import filter_finite_profit
from spreadline.operators.quotes import FEED_KEY, filter_valid_quotes

QUANTILES = {"p50_pct": 0.5, "p90_pct": 0.9, "p99_pct": 0.99}
DAILY_PAIR_SKETCHES_SCHEMA = (
    "exchange string, quote_date date, pairs binary, last_observed_at timestamp_ntz"
)
_MERGE_GROUPS = 512


def estimate_profit_quantiles(history: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Estimate each pair's p50, p90 and p99 profit, with a rank error of at most `1 / accuracy`."""
    estimates = percentile_approx("profit_pct", list(QUANTILES.values()), accuracy)
    return (
        filter_finite_profit(history)
        .groupBy("trading_pair")
        .agg(
            count("*").alias("row_count"),
            *(estimates[index].alias(name) for index, name in enumerate(QUANTILES)),
        )
    )


def build_daily_pair_sketches(quotes: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Build a HyperLogLog sketch of pairs per exchange and day, with about 0.8% error by default."""
    # Hash first because the sketch ignores empty strings.
    sketch = hll_sketch_agg(xxhash64("trading_pair"), lg_config_k)
    return (
        filter_valid_quotes(quotes)
        .groupBy("exchange", col("observed_at").cast("date").alias("quote_date"))
        .agg(sketch.alias("pairs"), F.max("observed_at").alias("last_observed_at"))
    )


def merge_pair_sketches(sketches: DataFrame) -> DataFrame:
    """Merge sketches into one per exchange and day. Duplicate quotes are not double-counted."""
    return sketches.groupBy("exchange", "quote_date").agg(
        hll_union_agg("pairs").alias("pairs"),
        F.max("last_observed_at").alias("last_observed_at"),
    )


def estimate_active_pairs(sketches: DataFrame) -> DataFrame:
    """Estimate daily and cumulative distinct pairs per exchange from the daily sketches alone."""
    cumulative_window = Window.partitionBy("exchange").orderBy("quote_date")
    return sketches.select(
        "exchange",
        "quote_date",
        hll_sketch_estimate("pairs").alias("day_pairs"),
        hll_sketch_estimate(hll_union_agg("pairs").over(cumulative_window)).alias(
            "pairs_to_date"
        ),
        "last_observed_at",
    )


def find_frequent_feeds(quotes: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Return every feed with at least `min_share` of all rows, and none with under half of that.

    A frequent-items sketch with 20 / min_share counters has an error below a quarter of
    `min_share`, so a cutoff at three quarters of it meets both guarantees in one pass. Per-task
    sketches are merged in two stages so that no single task has to merge them all.
    """
    cutoff = 0.75 * min_share
    max_items_tracked = lit(int(20 / min_share))
    encoded_feed = concat_ws(":", length("trading_pair"), concat(*FEED_KEY))
    sketch = call_function("approx_top_k_accumulate", encoded_feed, max_items_tracked)
    merged = call_function("approx_top_k_combine", col("sketch"), max_items_tracked)
    top_k = call_function("approx_top_k_estimate", merged, lit(int(2 / min_share) + 1))
    frequent_feeds = (
        quotes.dropna(subset=list(FEED_KEY))
        .withColumn("group", spark_partition_id() % _MERGE_GROUPS)
        .groupBy("group")
        .agg(sketch.alias("sketch"), count("*").alias("rows"))
        # Without a grouping key, an empty partition yields an empty sketch, which cannot be merged.
        .groupBy(lit("all"))
        .agg(top_k.alias("heaviest"), F.sum("rows").alias("total_rows"))
        .select(inline("heaviest"), "total_rows")
        .filter(col("count") >= cutoff * col("total_rows"))
    )
    parts = split("item", ":", 2)
    pair_length = parts[0].cast("int")
    pair_and_exchange = parts[1]
    return frequent_feeds.select(
        left(pair_and_exchange, pair_length).alias("trading_pair"),
        substr(pair_and_exchange, pair_length + 1).alias("exchange"),
        col("count").alias("estimated_rows"),
        "total_rows",
    )
