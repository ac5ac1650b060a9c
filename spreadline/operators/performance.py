"""Buy-side and sell-side opportunity counts and profits per exchange.

Reports are built from *subtotals*, additive counts and sums that can be re-aggregated, so the
daily, rolling and streaming reports share one definition.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    inline,
    lit,
    sequence,
    struct,
    try_divide,
)

from spreadline.defaults import PERFORMANCE_HOURS
from spreadline.functions.numbers import decompose_double, is_finite
from spreadline.functions.times import HOUR, next_tick

SIDES = ("buy", "sell")
SUBTOTAL_COLUMNS = ("buy_count", "sell_count", "total_profit_buy", "total_profit_sell")
# Subtotals with profits stored as integers, in units of 2 ** `scale`.
EXACT_TOTALS_SCHEMA = (
    "exchange string, scale int, buy_count bigint, sell_count bigint, "
    "total_profit_buy decimal(38, 0), total_profit_sell decimal(38, 0)"
)


def has_valid_route() -> Column:
    """Check whether an opportunity has both exchanges and a finite profit."""
    has_exchanges = col("buy_exchange").isNotNull() & col("sell_exchange").isNotNull()
    return has_exchanges & is_finite(col("profit_pct"))


def compute_contributions(opportunities: DataFrame, *keys: str) -> DataFrame:
    """Expand each valid opportunity into subtotal contributions for its buy and sell exchanges."""

    def build_contribution(side: str) -> Column:
        weights = {other: int(other == side) for other in SIDES}
        return struct(
            col(f"{side}_exchange").alias("exchange"),
            *(lit(weights[other]).alias(f"{other}_count") for other in SIDES),
            *(
                (col("profit_pct") * weights[s]).alias(f"total_profit_{s}")
                for s in SIDES
            ),
        )

    return opportunities.filter(has_valid_route()).select(
        *keys, inline(array(*map(build_contribution, SIDES)))
    )


def aggregate_subtotals(subtotals: DataFrame, *keys: str) -> DataFrame:
    """Sum contributions or finer-grained subtotals by `keys` and exchange."""
    return subtotals.groupBy(*keys, "exchange").agg(
        *(F.sum(name).alias(name) for name in SUBTOTAL_COLUMNS)
    )


def build_report(subtotals: DataFrame, *keys: str) -> DataFrame:
    """Aggregate subtotals and add each side's average profit, or 0 for a side with no rows."""
    averages = {
        f"avg_profit_{side}": coalesce(
            try_divide(f"total_profit_{side}", f"{side}_count"), lit(0.0)
        )
        for side in SIDES
    }
    return aggregate_subtotals(subtotals, *keys).withColumns(averages)


def build_overall_report(opportunities: DataFrame) -> DataFrame:
    """Build the report over all the given opportunities."""
    return build_report(compute_contributions(opportunities))


def update_exact_totals(
    totals: DataFrame, added: DataFrame, retracted: DataFrame
) -> DataFrame:
    """Apply added and retracted opportunities to `totals`, which follows `EXACT_TOTALS_SCHEMA`."""
    mantissa, scale = decompose_double(col("profit_pct"))

    def compute_deltas(df: DataFrame, sign: int) -> DataFrame:
        scaled = df.filter(has_valid_route()).withColumns(
            {"profit_pct": mantissa, "scale": scale}
        )
        signed_cols = {name: col(name) * sign for name in SUBTOTAL_COLUMNS}
        return compute_contributions(scaled, "scale").withColumns(signed_cols)

    combined = totals.unionByName(compute_deltas(added, 1)).unionByName(
        compute_deltas(retracted, -1)
    )
    return aggregate_subtotals(combined, "scale").filter("buy_count + sell_count > 0")


def build_exact_report(totals: DataFrame) -> DataFrame:
    """Build the report from `totals`, which follows `EXACT_TOTALS_SCHEMA`."""
    profit_cols = (f"total_profit_{side}" for side in SIDES)
    return build_report(
        totals.withColumns(
            {name: col(name) * F.pow(2, "scale") for name in profit_cols}
        )
    )


def build_rolling_report(
    opportunities: DataFrame, hours: int = PERFORMANCE_HOURS
) -> DataFrame:
    """Build a rolling report `as_of` every full hour, from hourly subtotals instead of raw rows."""
    hourly = opportunities.withColumn("hour_end", next_tick(col("ts"), HOUR))
    report_times = sequence("hour_end", col("hour_end") + (hours - 1) * HOUR, lit(HOUR))
    exploded = aggregate_subtotals(
        compute_contributions(hourly, "hour_end"), "hour_end"
    ).withColumn("as_of", explode(report_times))
    return build_report(exploded, "as_of")
