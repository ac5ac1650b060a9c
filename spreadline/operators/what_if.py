"""What-if analyses: trading every strong opportunity, or removing an exchange from polling."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    count_if,
    get,
    greatest,
    inline,
    lit,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from spreadline.defaults import DETECTION_THRESHOLD_PCT, HOME_ASSET, STRONG_PROFIT_PCT
from spreadline.functions.numbers import is_usable_price
from spreadline.functions.spreads import spread_pct
from spreadline.functions.symbols import base_asset, is_valid_pair, quote_asset
from spreadline.functions.times import MINUTE, bucket_start
from spreadline.operators.messages import explode_prices
from spreadline.operators.opportunity_stats import filter_finite_profit

_ACCOUNT_KEY = ("exchange", "asset")


def simulate_cash_flows(
    history: DataFrame,
    venues: DataFrame,
    notional: float = 1000.0,
    min_profit: float = STRONG_PROFIT_PCT,
    home_asset: str = HOME_ASSET,
) -> DataFrame:
    """Simulate the amounts `received` and `paid` per account if every strong opportunity is traded.

    A trade spends `notional` units of the home asset at one exchange and sells the quantity bought
    at the other, with each exchange charging its own fee. Pairs quoted in another asset and
    exchanges with an unknown fee are excluded.
    """
    pair = col("trading_pair")
    fee = col("fee_pct")
    trades = filter_finite_profit(history).filter(
        (col("profit_pct") >= min_profit)
        & is_usable_price(col("buy_price"))
        & is_usable_price(col("sell_price"))
        & is_valid_pair(pair)
        & (quote_asset(pair) == home_asset)
    )
    fees = venues.filter((fee >= 0) & (fee < 100)).select("exchange", fee / 100)
    for side in ("buy", "sell"):
        trades = trades.join(
            fees.toDF(f"{side}_exchange", f"{side}_fee"), f"{side}_exchange"
        )

    def build_cash_flow(side: str, asset: Column, received=0.0, paid=0.0) -> Column:
        account = col(f"{side}_exchange").alias("exchange"), asset.alias("asset")
        return struct(
            *account, lit(received).alias("received"), lit(paid).alias("paid")
        )

    quantity = notional / col("buy_price")
    proceeds = quantity * col("sell_price") * (1 - col("sell_fee"))
    cash_flows = array(
        build_cash_flow("buy", base_asset(pair), received=quantity),
        build_cash_flow("buy", lit(home_asset), paid=notional * (1 + col("buy_fee"))),
        build_cash_flow("sell", base_asset(pair), paid=quantity),
        build_cash_flow("sell", lit(home_asset), received=proceeds),
    )
    return trades.select("ts", inline(cash_flows))


def compute_balances(cash_flows: DataFrame) -> DataFrame:
    """Compute cash flow totals and the required opening balance per exchange and asset.

    `funding_needed` is the peak cumulative shortfall after any timestamp. The peak is first
    computed within each minute, so the account-level window holds only one row per minute.
    """
    net_outflow = col("paid") - col("received")
    minute_window = Window.partitionBy(*_ACCOUNT_KEY, "minute").orderBy("ts")
    per_minute = (
        cash_flows.withColumn("minute", bucket_start("ts", MINUTE))
        .withColumn("shortfall", F.sum(net_outflow).over(minute_window))
        .groupBy(*_ACCOUNT_KEY, "minute")
        .agg(
            count("*").alias("movements"),
            F.sum("received").alias("received"),
            F.sum("paid").alias("paid"),
            F.max("shortfall").alias("deepest"),
        )
    )
    preceding_window = (
        Window.partitionBy(*_ACCOUNT_KEY)
        .orderBy("minute")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        per_minute.withColumn("carried", F.sum(net_outflow).over(preceding_window))
        .withColumn("deepest", col("deepest") + zeroifnull("carried"))
        .groupBy(*_ACCOUNT_KEY)
        .agg(
            F.sum("movements").alias("movement_count"),
            F.sum("received").alias("total_received"),
            F.sum("paid").alias("total_paid"),
            greatest(F.max("deepest"), lit(0.0)).alias("funding_needed"),
        )
    )


def compute_removal_impact(
    messages: DataFrame, threshold: float = DETECTION_THRESHOLD_PCT
) -> DataFrame:
    """For each exchange, count the opportunities it quotes in and measure the loss if it is removed.

    Removing an exchange either leaves the lowest price for a timestamp and pair unchanged or
    replaces it with the runner-up's, and likewise for the highest. Prices are therefore ranked once
    rather than re-aggregated for every exchange.
    """

    def compute_profit(low: Column, high: Column) -> Column:
        spread = spread_pct(low, high)
        return when(spread > threshold, spread).otherwise(0.0)

    def get_best_remaining_price(price_col: str) -> Column:
        best, runner_up = (get(f"{price_col}s", rank) for rank in (0, 1))
        return when(col(price_col) == best, runner_up).otherwise(best)

    before = col("before")
    after = compute_profit(
        get_best_remaining_price("low"), get_best_remaining_price("high")
    )
    return (
        explode_prices(messages)
        .filter("is_usable")
        .groupBy("ts", "trading_pair", "exchange")
        .agg(F.min("price").alias("low"), F.max("price").alias("high"))
        .groupBy("ts", "trading_pair")
        .agg(collect_list(struct("exchange", "low", "high")).alias("board"))
        .withColumn("lows", F.slice(sort_array("board.low"), 1, 2))
        .withColumn("highs", F.slice(sort_array("board.high", asc=False), 1, 2))
        .withColumn("before", compute_profit(get("lows", 0), get("highs", 0)))
        .filter(before > 0)
        .select("before", "lows", "highs", inline("board"))
        .groupBy("exchange")
        .agg(
            count("*").alias("opportunity_count"),
            F.sum(before).alias("total_profit_pct"),
            count_if(after == 0).alias("lost_count"),
            count_if((after > 0) & (after < before)).alias("narrowed_count"),
            F.sum(before - after).alias("lost_profit_pct"),
        )
    )
