"""Quote archive statistics: OHLC bars, averages, outliers, volatility and lead-lag correlation."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    collect_list,
    collect_set,
    count,
    covar_pop,
    explode,
    greatest,
    lag,
    lead,
    least,
    lit,
    log,
    max_by,
    size,
    sort_array,
    sqrt,
    struct,
    try_divide,
    var_pop,
    when,
)

from spreadline.functions.numbers import median_of_sorted
from spreadline.functions.spreads import spread_pct
from spreadline.functions.times import (
    HOUR,
    MICROSECOND,
    MINUTE,
    SECOND,
    bucket_start,
    epoch_micros,
)
from spreadline.operators.lookups import can_broadcast
from spreadline.operators.ordering import with_overlapping_blocks
from spreadline.operators.quotes import (
    FEED_KEY,
    get_closing_quotes,
    build_minute_snapshots,
    filter_valid_quotes,
)
from spreadline.sources.scratch import materialize


def _bucket_by_minute(quotes: DataFrame) -> DataFrame:
    return filter_valid_quotes(quotes).withColumn(
        "minute_start", bucket_start("observed_at", MINUTE)
    )


def _price_by_time(agg_func) -> Column:
    """Return the price of the earliest (`F.min`) or latest (`F.max`) quote."""
    return agg_func(struct("observed_at", "seq", "price"))["price"]


def build_ohlc_bars(quotes: DataFrame) -> DataFrame:
    """Build one-minute OHLC bars per feed. Duplicate quotes are counted once."""
    return (
        _bucket_by_minute(quotes)
        .groupBy("minute_start", *FEED_KEY)
        .agg(
            _price_by_time(F.min).alias("open_price"),
            F.max("price").alias("high_price"),
            F.min("price").alias("low_price"),
            _price_by_time(F.max).alias("close_price"),
            size(collect_set("seq")).cast("long").alias("quote_count"),
        )
    )


def compute_time_weighted_prices(
    quotes: DataFrame, max_quote_age: timedelta = MINUTE
) -> DataFrame:
    """Compute the hourly time-weighted average price (TWAP) of each feed.

    A quote is weighted by the time until the next one, capped at `max_quote_age`. Durations are
    clipped to each time block, which also splits them at hour boundaries.
    """
    block_width = 15 * MINUTE
    deduplicated = (
        filter_valid_quotes(quotes)
        .groupBy(*FEED_KEY, "observed_at")
        .agg(max_by("price", "seq").alias("price"))
    )
    bucketed = with_overlapping_blocks(
        deduplicated, "observed_at", behind=max_quote_age, width=block_width
    )
    with_offsets = bucketed.withColumn(
        "since", epoch_micros(col("observed_at")) - epoch_micros(col("block"))
    )
    start = col("since")
    next_start = lead(start).over(Window.partitionBy(*FEED_KEY, "block").orderBy(start))
    end = least(
        next_start,
        start + max_quote_age // MICROSECOND,
        lit(block_width // MICROSECOND),
    )
    return (
        with_offsets.withColumn("micros", end - greatest(start, lit(0)))
        .filter(col("micros") > 0)
        .withColumn("hour_start", bucket_start("block", HOUR))
        .groupBy("hour_start", *FEED_KEY)
        .agg(
            (F.sum("micros") / 1e6).alias("covered_seconds"),
            (F.sum(col("price") * col("micros")) / F.sum("micros")).alias(
                "weighted_price"
            ),
        )
    )


def find_outliers(
    quotes: DataFrame, limit_pct: float = 2.0, min_exchanges: int = 3
) -> DataFrame:
    """Find quotes more than `limit_pct` from their minute's median close across exchanges.

    A minute's high and low show whether it has an outlier, so only those minutes are joined back.
    If there are too many to broadcast, quotes are deduplicated before the join.
    """

    def deviation_pct(price_col: str) -> Column:
        return spread_pct(col("consensus_price"), col(price_col))

    join_keys = ["trading_pair", "minute_start"]
    outlier_minutes = (
        _bucket_by_minute(quotes)
        .groupBy("minute_start", *FEED_KEY)
        .agg(
            _price_by_time(F.max).alias("close"),
            F.min("price").alias("low"),
            F.max("price").alias("high"),
        )
        .groupBy(*join_keys)
        .agg(
            median_of_sorted(sort_array(collect_list("close"))).alias(
                "consensus_price"
            ),
            count("*").alias("exchange_count"),
            F.min("low").alias("low"),
            F.max("high").alias("high"),
        )
        .filter(col("exchange_count") >= min_exchanges)
        .filter(
            (deviation_pct("high") > limit_pct) | (deviation_pct("low") < -limit_pct)
        )
    )
    materialized_minutes = materialize(outlier_minutes, "suspects")
    if can_broadcast(materialized_minutes):
        candidates = _bucket_by_minute(quotes).join(
            broadcast(materialized_minutes), join_keys
        )
    else:
        candidates = _bucket_by_minute(quotes.distinct()).join(
            materialized_minutes, join_keys
        )
    return (
        candidates.withColumn("deviation_pct", deviation_pct("price"))
        .filter(F.abs("deviation_pct") > limit_pct)
        .select(*quotes.columns, "consensus_price", "exchange_count", "deviation_pct")
        .distinct()
    )


def compute_hourly_volatility(quotes: DataFrame) -> DataFrame:
    """Compute each pair's hourly realised volatility and mean cross-exchange spread."""
    median_prices = build_minute_snapshots(quotes).select(
        "minute_start",
        "trading_pair",
        "max_diff_pct",
        median_of_sorted(sort_array("prices")).alias("level"),
    )
    window = Window.partitionBy("trading_pair", "block").orderBy("minute_start")
    is_consecutive = lag("minute_start").over(window) == col("minute_start") - MINUTE
    log_return = when(is_consecutive, log(col("level") / lag("level").over(window)))
    return (
        with_overlapping_blocks(
            median_prices, "minute_start", behind=MINUTE, width=HOUR
        )
        .withColumn("change", log_return)
        .filter("is_home")
        .groupBy(col("block").alias("hour_start"), "trading_pair")
        .agg(
            count("*").alias("minute_count"),
            avg("max_diff_pct").alias("avg_spread_pct"),
            count("change").alias("return_count"),
            (100 * sqrt(F.sum(col("change") * col("change")))).alias("volatility_pct"),
        )
    )


def compute_lead_lag(
    quotes: DataFrame,
    step: timedelta = 10 * SECOND,
    lags: Sequence[int] = (0, 1, 2),
    max_return: float = 0.05,
    min_samples: int = 10,
) -> DataFrame:
    """Correlate each exchange's log returns with every other exchange's, `lags` steps later.

    Quotes are reduced to one return per feed and step before matching, so each join key has one
    row per exchange, and the matches are partially aggregated without being shuffled.
    """
    window = Window.partitionBy(*FEED_KEY, "block").orderBy("bucket")
    is_consecutive = lag("bucket").over(window) == col("bucket") - step
    log_return = when(is_consecutive, log(col("price") / lag("price").over(window)))
    returns = (
        with_overlapping_blocks(
            get_closing_quotes(quotes, step, "bucket"),
            "bucket",
            behind=step,
            width=HOUR,
        )
        .withColumn("change", log_return)
        .filter(col("is_home") & (F.abs("change") <= max_return))
    )
    # Shift each return back by every lag to group it with the candidate leaders' returns.
    grouped_returns = (
        returns.withColumn("lag", explode(lit(sorted({0, *lags}))))
        .groupBy("trading_pair", col("bucket") - lit(step) * col("lag"))
        .agg(collect_list(struct("exchange", "lag", "change")).alias("moves"))
    )
    matches = (
        grouped_returns.withColumn(
            "first", explode(F.filter("moves", lambda move: move["lag"] == 0))
        )
        .select("first", explode("moves").alias("then"))
        .filter(
            (col("first.exchange") != col("then.exchange"))
            & col("then.lag").isin(*lags)
        )
    )
    x, y = col("first.change"), col("then.change")
    is_defined = (
        (count("*") >= min_samples) & (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    )
    # `corr` raises if either series is constant, even in a branch that is not taken.
    pearson = try_divide(covar_pop(x, y), sqrt(var_pop(x) * var_pop(y)))
    return matches.groupBy(
        col("first.exchange").alias("leader"),
        col("then.exchange").alias("follower"),
        (col("then.lag") * (step // SECOND)).alias("lag_seconds"),
    ).agg(
        count("*").alias("sample_count"), when(is_defined, pearson).alias("correlation")
    )
