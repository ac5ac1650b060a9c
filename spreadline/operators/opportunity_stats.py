"""Reports over the history of opportunities."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_count,
    coalesce,
    col,
    count_distinct,
    count_if,
    desc,
    explode,
    get,
    greatest,
    grouping_id,
    lit,
    max_by,
    row_number,
    struct,
    try_divide,
    when,
)

from spreadline.defaults import DETECTION_THRESHOLD_PCT, STRONG_PROFIT_PCT
from spreadline.functions.numbers import is_finite, is_usable_price
from spreadline.functions.spreads import spread_pct
from spreadline.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    SECOND,
    bucket_start,
    seconds_between,
)
from spreadline.operators.performance import has_valid_route
from spreadline.operators.runs import collapse_runs
from spreadline.schemas import OPPORTUNITY_FIELDS

ROUTE_KEY = ("trading_pair", "buy_exchange", "sell_exchange")


def filter_finite_profit(history: DataFrame) -> DataFrame:
    """Keep opportunities with a finite profit."""
    return history.filter(is_finite(col("profit_pct")))


def summarize_pairs(history: DataFrame) -> DataFrame:
    """Return the row count, time range and latest profit of each pair."""
    return history.groupBy("trading_pair").agg(
        F.count("*").alias("row_count"),
        F.min("ts").alias("oldest_ts"),
        F.max("ts").alias("newest_ts"),
        max_by("profit_pct", "ts").alias("newest_profit_pct"),
    )


def sessionize_routes(
    history: DataFrame, max_gap: timedelta = 10 * SECOND
) -> DataFrame:
    """Group each route's opportunities into sessions with gaps of at most `max_gap`."""
    profit = col("profit_pct")
    opportunities = history.filter(has_valid_route()).select(
        *ROUTE_KEY,
        "ts",
        "profit_pct",
        struct((-profit).alias("negated_profit"), "ts").alias("peak"),
    )
    sessions = collapse_runs(
        opportunities,
        ROUTE_KEY,
        ["ts"],
        lambda prev, curr: curr["ts"] <= prev["ts"] + max_gap,
        folds={"profit_pct": F.sum, "peak": F.min},
    )
    return sessions.select(
        *ROUTE_KEY,
        col("first.ts").alias("started_at"),
        col("last.ts").alias("ended_at"),
        seconds_between(col("first.ts"), col("last.ts")).alias("duration_seconds"),
        "row_count",
        (profit / col("row_count")).alias("avg_profit_pct"),
        (-col("peak.negated_profit")).alias("peak_profit_pct"),
        col("peak.ts").alias("peak_at"),
    )


def get_top_routes(history: DataFrame, limit: int = 3) -> DataFrame:
    """Return each pair's top routes by opportunity count, with their share of the pair's total."""
    routes = (
        history.filter(has_valid_route())
        .groupBy(*ROUTE_KEY)
        .agg(
            F.count("*").alias("opportunity_count"),
            avg("profit_pct").alias("avg_profit_pct"),
            F.max("profit_pct").alias("max_profit_pct"),
        )
    )
    count = col("opportunity_count")
    pair_window = Window.partitionBy("trading_pair")
    rank = row_number().over(
        pair_window.orderBy(count.desc(), "buy_exchange", "sell_exchange")
    )
    return routes.select(
        "trading_pair",
        rank.alias("route_rank"),
        "buy_exchange",
        "sell_exchange",
        "opportunity_count",
        (count / F.sum(count).over(pair_window)).alias("pair_share"),
        "avg_profit_pct",
        "max_profit_pct",
    ).filter(col("route_rank") <= limit)


def get_daily_top_opportunities(history: DataFrame, limit: int = 5) -> DataFrame:
    """Return the most profitable opportunities per pair and day, breaking ties by latest `ts`.

    Spark also applies the rank limit before the shuffle, so a hot pair shuffles few rows per task.
    """
    rank_window = Window.partitionBy("trading_pair", "trade_date").orderBy(
        desc("profit_pct"), desc("ts")
    )
    return (
        filter_finite_profit(history)
        .withColumn("trade_date", col("ts").cast("date"))
        .withColumn("profit_rank", row_number().over(rank_window))
        .filter(col("profit_rank") <= limit)
        .select("trade_date", "profit_rank", *OPPORTUNITY_FIELDS)
    )


def rollup(history: DataFrame, strong_pct: float = STRONG_PROFIT_PCT) -> DataFrame:
    """Aggregate counts and profits by pair and hour, with day, pair and grand totals."""
    # Pre-aggregate to the finest grain so the rollup does not expand every input row four times.
    pre_aggregated = (
        filter_finite_profit(history)
        .withColumn("hour", bucket_start("ts", HOUR))
        .groupBy("trading_pair", "hour", "buy_exchange")
        .agg(
            F.count("*").alias("rows"),
            count_if(col("profit_pct") >= strong_pct).alias("strong"),
            F.sum("profit_pct").alias("total"),
            F.max("profit_pct").alias("best"),
        )
        .withColumn("day", bucket_start("hour", DAY))
    )
    grain = get(lit(["hour", "day", "pair", "all"]), bit_count("rolled_up"))
    metrics = {
        "opportunity_count": F.sum("rows"),
        "strong_count": F.sum("strong"),
        "avg_profit_pct": F.sum("total") / F.sum("rows"),
        "max_profit_pct": F.max("best"),
        "buy_exchange_count": count_distinct("buy_exchange"),
    }
    return (
        pre_aggregated.rollup("trading_pair", "day", "hour")
        .agg(
            grouping_id().alias("rolled_up"),
            *(expr.alias(name) for name, expr in metrics.items()),
        )
        .select(
            grain.alias("grain"),
            "trading_pair",
            coalesce("hour", "day").alias("period_start"),
            *metrics,
        )
    )


def filter_profitable_after_fees(
    history: DataFrame, venues: DataFrame, threshold: float = DETECTION_THRESHOLD_PCT
) -> DataFrame:
    """Keep opportunities above `threshold` net of both fees, dropping rows with an unknown fee."""
    fees = venues.filter(col("fee_pct").between(0, 100))

    def get_fees(side: str) -> DataFrame:
        return fees.select(
            col("exchange").alias(f"{side}_exchange"),
            (fees.fee_pct / 100).alias(f"{side}_fee"),
        )

    cost = col("buy_price") * (1 + col("buy_fee"))
    proceeds = col("sell_price") * (1 - col("sell_fee"))
    return (
        history.filter(
            is_usable_price(col("buy_price")) & is_usable_price(col("sell_price"))
        )
        .join(get_fees("buy"), "buy_exchange")
        .join(get_fees("sell"), "sell_exchange")
        .select(
            "ts",
            *ROUTE_KEY,
            cost.alias("unit_cost"),
            proceeds.alias("unit_proceeds"),
            spread_pct(cost, proceeds).alias("net_profit_pct"),
        )
        .filter(col("net_profit_pct") > threshold)
    )


def compare_to_baseline(
    history: DataFrame,
    period: timedelta = 5 * MINUTE,
    min_rows: int = 10,
    spike_pct: float = STRONG_PROFIT_PCT,
) -> DataFrame:
    """Compare each opportunity with its pair's trailing `period` and flag profit spikes.

    A sliding frame would re-aggregate a whole period for every row. With blocks one period long, a
    baseline is the suffix of the previous block plus the prefix of the current one. Each row is
    therefore copied one period later, and two running aggregates, one in each direction, compute
    the two parts.
    """
    profit = col("profit_pct")
    is_shifted = col("is_echo")
    with_shifted_copies = (
        filter_finite_profit(history)
        .select(
            "ts", "trading_pair", profit, explode(lit([False, True])).alias("is_echo")
        )
        .withColumn("ts", when(is_shifted, col("ts") + period).otherwise(col("ts")))
        .withColumn("block", bucket_start("ts", period))
    )
    base_window = Window.partitionBy("trading_pair", "block").rowsBetween(
        Window.unboundedPreceding, -1
    )
    prefix = base_window.orderBy("ts")
    suffix = base_window.orderBy(desc("ts"), desc("is_echo"))

    def partial_aggs(agg_func) -> tuple[Column, Column]:
        return agg_func(when(~is_shifted, profit)).over(prefix), agg_func(
            when(is_shifted, profit)
        ).over(suffix)

    count = sum(partial_aggs(F.count))
    total = sum(coalesce(partial_sum, lit(0.0)) for partial_sum in partial_aggs(F.sum))
    with_baseline = with_shifted_copies.withColumns(
        {
            "prior_count": count,
            "total": total,
            "prior_max_pct": greatest(*partial_aggs(F.max)),
        }
    )
    is_spike = (col("prior_count") >= min_rows) & (
        profit > greatest("prior_max_pct", lit(spike_pct))
    )
    return with_baseline.filter(~is_shifted).select(
        "ts",
        "trading_pair",
        "profit_pct",
        "prior_count",
        try_divide("total", "prior_count").alias("prior_avg_pct"),
        "prior_max_pct",
        is_spike.alias("is_spike"),
    )
