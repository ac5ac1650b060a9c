"""Spread calculation and selection of the best buy and sell exchanges.

Both sides of a trade are structs whose *smallest* value is the best, with ties broken by ascending
exchange name. This lets `min` and `array_min` select them, and partial results merge in any order.
"""

from pyspark.sql import Column
from pyspark.sql.functions import array_max, array_min, lit, struct, try_divide


def spread_pct(low: Column, high: Column) -> Column:
    """Compute the profit from buying at `low` and selling at `high`, as a percentage of `low`."""
    return try_divide(high - low, low) * 100


def spread_pct_of(prices: Column) -> Column:
    """Compute the percentage spread between the lowest and highest prices in an array."""
    return spread_pct(array_min(prices), array_max(prices))


def buy_side(price: Column, exchange: Column) -> Column:
    """Build a buy-side struct that sorts the lowest price first."""
    return struct(price.alias("price"), exchange.alias("exchange"))


def sell_side(price: Column, exchange: Column) -> Column:
    """Build a sell-side struct that sorts the highest price first."""
    return struct((-price).alias("negated_price"), exchange.alias("exchange"))


def opportunity_fields(buy: Column, sell: Column) -> dict[str, Column]:
    """Return the opportunity columns other than timestamp and trading pair.

    Feeds do not include order sizes, so `volume_limit` is always 0.
    """
    buy_price = buy["price"]
    sell_price = -sell["negated_price"]
    return {
        "buy_exchange": buy["exchange"],
        "sell_exchange": sell["exchange"],
        "buy_price": buy_price,
        "sell_price": sell_price,
        "profit_pct": spread_pct(buy_price, sell_price),
        "volume_limit": lit(0.0),
    }
