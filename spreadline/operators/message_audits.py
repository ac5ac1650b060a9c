"""Audit archived snapshot messages for feed quality and the reliability of detection results."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    coalesce,
    col,
    count,
    count_if,
    desc,
    inline,
    last,
    lit,
    max_by,
    size,
    spark_partition_id,
    struct,
    try_divide,
    when,
)

from spreadline.defaults import ALLOWED_LATENESS, DETECTION_THRESHOLD_PCT, MIN_EXCHANGES
from spreadline.functions.numbers import is_finite
from spreadline.functions.spreads import spread_pct, spread_pct_of
from spreadline.functions.times import (
    MICROSECOND,
    SECOND,
    epoch_micros,
    seconds_between,
)
from spreadline.operators import detection
from spreadline.operators.evaluation import with_pushdown_barrier
from spreadline.operators.messages import (
    explode_prices,
    valid_prices,
    decode_well_formed,
)
from spreadline.operators.ordering import (
    with_running_aggregates,
    with_overlapping_blocks,
)
from spreadline.operators.quotes import FEED_KEY
from spreadline.operators.runs import collapse_runs
from spreadline.sources.scratch import materialize

SWEEP_THRESHOLDS_PCT = (0.0, 0.01, 0.05, 0.1, 0.25, 0.5, 1.0, 2.0)


def find_spread_mismatches(messages: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """Find messages whose reported spread is missing or has a relative error above `tolerance`."""
    decoded = with_pushdown_barrier(decode_well_formed(messages), usable=valid_prices())
    prices = col("usable")

    def finite_or_null(name: str) -> Column:
        return when(is_finite(col(name)), col(name))

    def is_mismatch(metric: str) -> Column:
        actual = col(f"actual_{metric}")
        return F.abs(col(f"claimed_{metric}") - actual) > tolerance * actual

    is_missing = col("claimed_diff").isNull() | col("claimed_pct").isNull()
    finding = when(is_missing, "missing").when(
        is_mismatch("diff") | is_mismatch("pct"), "wrong"
    )
    return (
        decoded.filter(size(prices) >= MIN_EXCHANGES)
        .select(
            "message_id",
            "trading_pair",
            finite_or_null("max_diff").alias("claimed_diff"),
            (array_max(prices) - array_min(prices)).alias("actual_diff"),
            finite_or_null("max_diff_pct").alias("claimed_pct"),
            spread_pct_of(prices).alias("actual_pct"),
        )
        .withColumn("finding", finding)
        .filter(col("finding").isNotNull())
    )


def find_late_messages(
    messages: DataFrame, allowed_lateness: timedelta = ALLOWED_LATENESS
) -> DataFrame:
    """Find messages whose event time is more than `allowed_lateness` behind an earlier arrival's.

    All pairs share one watermark, so the data can only be partitioned by arrival order. Range
    partitioning keeps partitions balanced even if many messages arrive at the same instant.
    """
    order_cols = ["arrived_at", "message_id"]
    partitioned = messages.repartitionByRange(*order_cols).withColumn(
        "part", spark_partition_id()
    )
    arrivals = decode_well_formed(partitioned).select(
        "part", *order_cols, "trading_pair", "ts"
    )
    with_max_event_time = with_running_aggregates(
        materialize(arrivals, "arrivals").withColumn("newest_seen", col("ts")),
        [],
        order_cols,
        {"newest_seen": F.max},
        block=col("part"),
    )
    ts = col("ts")
    return with_max_event_time.filter(
        ts + allowed_lateness < col("newest_seen")
    ).select(
        "message_id",
        "trading_pair",
        "ts",
        "newest_seen",
        seconds_between(ts, col("newest_seen")).alias("behind_seconds"),
        seconds_between(ts, col("arrived_at")).alias("delay_seconds"),
    )


def find_stale_price_runs(messages: DataFrame, min_length: int = 10) -> DataFrame:
    """Find runs of at least `min_length` snapshots in which a feed's price did not change."""
    observations = (
        explode_prices(messages)
        .filter("is_usable")
        .groupBy(*FEED_KEY, "ts")
        .agg(max_by("price", "message_id").alias("price"))
    )
    runs = collapse_runs(
        observations,
        FEED_KEY,
        ["ts", "price"],
        lambda prev, curr: prev["price"] == curr["price"],
        min_length=min_length,
    )
    return runs.select(
        *FEED_KEY,
        col("first.ts").alias("first_ts"),
        col("last.ts").alias("last_ts"),
        col("row_count").alias("observation_count"),
        "first.price",
    )


def sweep_thresholds(
    messages: DataFrame, thresholds: Sequence[float] = SWEEP_THRESHOLDS_PCT
) -> DataFrame:
    """Count the opportunities and distinct pairs detected at each threshold, in a single pass."""
    candidates = detection.with_trade_fields(
        detection.pool(detection.decode_priced_messages(messages))
    )
    profit = col("profit_pct")
    pair_stats = candidates.groupBy("trading_pair").agg(
        count("*").alias("pools"),
        array(*(count_if(profit > threshold) for threshold in thresholds)).alias(
            "kept"
        ),
        array(
            *(F.sum(when(profit > threshold, profit)) for threshold in thresholds)
        ).alias("profit"),
    )

    def build_metrics(index: int, threshold: float) -> Column:
        opportunity_count = coalesce(F.sum(col("kept")[index]), lit(0))
        return struct(
            lit(float(threshold)).alias("threshold_pct"),
            opportunity_count.alias("opportunity_count"),
            count_if(col("kept")[index] > 0).alias("pair_count"),
            try_divide(opportunity_count, F.sum("pools")).alias("kept_share"),
            try_divide(F.sum(col("profit")[index]), opportunity_count).alias(
                "avg_profit_pct"
            ),
        )

    metrics = array(
        *(build_metrics(index, threshold) for index, threshold in enumerate(thresholds))
    )
    return pair_stats.agg(metrics.alias("outcomes")).select(inline("outcomes"))


def simulate_delayed_execution(
    messages: DataFrame,
    delay: timedelta = 2 * SECOND,
    fill_timeout: timedelta = 10 * SECOND,
    threshold: float = DETECTION_THRESHOLD_PCT,
) -> DataFrame:
    """Compute each opportunity's profit at the first prices available after an execution delay.

    Each price's fill is its feed's first quote at least `delay` later, within `fill_timeout`. Fills
    are attached before aggregating, so selecting a pool's lowest and highest prices also selects
    their fills. If several quotes share a timestamp, the worst fill price is used.
    """
    price_ranges = (
        explode_prices(messages)
        .filter("is_usable")
        .groupBy(*FEED_KEY, "ts")
        .agg(F.min("price").alias("low"), F.max("price").alias("high"))
        .withColumn("micros", epoch_micros(col("ts")))
    )
    partition_keys = ("block", "trading_pair")
    partitioned = with_overlapping_blocks(
        price_ranges, "ts", ahead=fill_timeout
    ).repartition(*partition_keys)
    fill_window = (
        Window.partitionBy(*partition_keys, "exchange")
        .orderBy(desc("micros"))
        .rangeBetween(Window.unboundedPreceding, -(delay // MICROSECOND))
    )
    is_filled = last("ts").over(fill_window) <= col("ts") + fill_timeout
    fills = {
        "buy_fill": when(is_filled, last("high").over(fill_window)),
        "sell_fill": when(is_filled, last("low").over(fill_window)),
    }
    buy, sell = col("buy"), col("sell")
    return (
        partitioned.withColumns(fills)
        .filter("is_home")
        .groupBy("ts", *partition_keys)
        .agg(
            F.min(struct("low", "exchange", "buy_fill")).alias("buy"),
            F.min(struct(-col("high"), "exchange", "sell_fill")).alias("sell"),
            spread_pct(F.min("low"), F.max("high")).alias("profit_pct"),
        )
        .filter(col("profit_pct") > threshold)
        .select(
            "ts",
            "trading_pair",
            buy["exchange"].alias("buy_exchange"),
            sell["exchange"].alias("sell_exchange"),
            "profit_pct",
            "buy.buy_fill",
            "sell.sell_fill",
            spread_pct(buy["buy_fill"], sell["sell_fill"]).alias("delayed_profit_pct"),
        )
    )
