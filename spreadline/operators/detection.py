"""Detect arbitrage opportunities between a pair's lowest-priced and highest-priced exchanges.

Each message is first reduced to its best `buy` and `sell` sides, so only two prices are shuffled or
kept as streaming state, regardless of how many exchanges it lists. A *pool* is the set of prices
with the same timestamp and pair, across all messages.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    array_position,
    coalesce,
    col,
    count,
    get,
    greatest,
    lag,
    last,
    least,
    lit,
    map_entries,
    size,
    sort_array,
    struct,
    when,
)

from spreadline.defaults import DETECTION_THRESHOLD_PCT
from spreadline.functions.numbers import is_usable_price
from spreadline.functions.spreads import buy_side, sell_side, opportunity_fields
from spreadline.functions.times import timestamp_literal
from spreadline.operators import messages as message_format
from spreadline.operators.evaluation import with_pushdown_barrier
from spreadline.operators.ordering import BLOCK_DURATION
from spreadline.operators.quotes import FEED_KEY, latest, filter_valid_quotes
from spreadline.operators.standing import (
    join_snapshots_as_of,
    forward_fill_blocks,
    with_time_block,
)
from spreadline.schemas import OPPORTUNITY_FIELDS
from spreadline.sources.scratch import materialize

MAX_PRICE_COLUMNS = 48
"""Maximum number of exchanges for which `detect_per_quote` uses one price column per exchange."""

SKEWED_BLOCK_QUOTES = 100_000
"""A feed with more quotes than this in one time block may contain many duplicates."""


def with_sides(decoded: DataFrame) -> DataFrame:
    """Add each decoded message's best `buy` and `sell` sides; null if it has no usable price."""
    entries = map_entries("prices").cast(
        "array<struct<exchange: string, price: double>>"
    )
    usable_entries = F.filter(entries, lambda entry: is_usable_price(entry["price"]))
    return _with_best_sides(decoded.withColumn("board", sort_array(usable_entries)))


def _with_best_sides(df: DataFrame) -> DataFrame:
    """Replace `board`, a price snapshot sorted by exchange, with its best `buy` and `sell` sides."""
    prices = col("board.price")

    def get_side_at_price(
        build_side: Callable[[Column, Column], Column], price: Column
    ) -> Column:
        first_match = get("board", array_position(prices, price).cast("int") - 1)
        return when(size("board") > 0, build_side(price, first_match["exchange"]))

    buy = get_side_at_price(buy_side, array_min(prices))
    sell = get_side_at_price(sell_side, array_max(prices))
    return with_pushdown_barrier(df, buy=buy, sell=sell).drop("board")


def decode_priced_messages(messages: DataFrame) -> DataFrame:
    """Decode well-formed messages, add their best sides and drop those with no usable price."""
    return with_sides(message_format.decode_well_formed(messages)).filter(
        col("buy").isNotNull()
    )


def pool(
    sides: DataFrame, *extra_keys: str, extras: Sequence[Column] = ()
) -> DataFrame:
    """Aggregate the best sides per timestamp and pair, along with any aggregations in `extras`."""
    grouped = sides.groupBy("ts", "trading_pair", *extra_keys)
    return grouped.agg(F.min("buy").alias("buy"), F.min("sell").alias("sell"), *extras)


def with_trade_fields(sides: DataFrame) -> DataFrame:
    """Replace the `buy` and `sell` sides with the trade fields derived from them."""
    return sides.withColumns(opportunity_fields(col("buy"), col("sell"))).drop(
        "buy", "sell"
    )


def opportunities(
    sides: DataFrame, threshold: float, *passthrough_cols: str
) -> DataFrame:
    """Return trades with a profit strictly above `threshold`, with `passthrough_cols` first."""
    profitable = with_trade_fields(sides).filter(col("profit_pct") > threshold)
    return profitable.select(*passthrough_cols, *OPPORTUNITY_FIELDS)


def per_message(
    messages: DataFrame, threshold: float = DETECTION_THRESHOLD_PCT
) -> DataFrame:
    """Detect opportunities within individual messages. Requires no shuffle."""
    return opportunities(decode_priced_messages(messages), threshold, "message_id")


def detect_per_pool(
    messages: DataFrame, threshold: float = DETECTION_THRESHOLD_PCT
) -> DataFrame:
    """Detect opportunities per timestamp and pair across messages, regardless of arrival time."""
    return opportunities(pool(decode_priced_messages(messages)), threshold)


def detect_per_quote(
    quotes: DataFrame, threshold: float = DETECTION_THRESHOLD_PCT
) -> DataFrame:
    """Detect opportunities as of each quote, using every exchange's last known price."""
    quotes = filter_valid_quotes(quotes)
    closes_with_counts = latest(
        with_time_block(quotes, "observed_at"),
        "block",
        *FEED_KEY,
        quote_count=count("*"),
    )
    block_closes = materialize(closes_with_counts, "closes")
    skewed_block = when(col("quote_count") > SKEWED_BLOCK_QUOTES, col("block"))
    by_exchange = block_closes.groupBy("exchange").agg(
        F.min(skewed_block), F.max(skewed_block)
    )
    exchange_rows = by_exchange.limit(MAX_PRICE_COLUMNS + 1).collect()
    if not 2 <= len(exchange_rows) <= MAX_PRICE_COLUMNS:
        return opportunities(_sides_from_snapshots(quotes.distinct()), threshold, "seq")

    # Duplicates are dropped after the shuffle by block. Deduplicate early only in the skewed range.
    if skewed_blocks := [
        block for _, *bounds in exchange_rows for block in bounds if block
    ]:
        in_skewed_range = col("observed_at").between(
            timestamp_literal(min(skewed_blocks)),
            timestamp_literal(max(skewed_blocks)) + BLOCK_DURATION,
        )
        quotes = quotes.filter(~in_skewed_range).union(
            quotes.filter(in_skewed_range).distinct()
        )
    sides = _sides_from_price_columns(
        quotes, block_closes, sorted(row.exchange for row in exchange_rows)
    )
    return opportunities(sides, threshold, "seq")


def _sides_from_price_columns(
    quotes: DataFrame, block_closes: DataFrame, exchanges: Sequence[str]
) -> DataFrame:
    """Compute best sides by forward-filling one column per exchange, keeping one row per quote."""
    partition_cols = ["block", "trading_pair"]
    order_cols = ["observed_at", "seq"]
    seed_quotes = forward_fill_blocks(
        block_closes.select(*partition_cols).distinct(), block_closes, ["trading_pair"]
    )
    # Repartition and sort explicitly so the shuffle happens before the price columns widen the rows.
    timeline = (
        with_time_block(quotes, "observed_at")
        .unionByName(seed_quotes)
        .withColumn("slot", array_position(lit(list(exchanges)), col("exchange")))
        .repartition(*partition_cols)
        .sortWithinPartitions(*partition_cols, *order_cols)
    )
    running_window = (
        Window.partitionBy(*partition_cols)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    prices = {
        f"price_{position}": last(
            when(col("slot") == position, col("price")), ignorenulls=True
        )
        for position in range(1, len(exchanges) + 1)
    }
    quote_key = struct(*order_cols)
    is_duplicate = quote_key.eqNullSafe(
        lag(quote_key).over(Window.partitionBy(*partition_cols).orderBy(*order_cols))
    )
    filled_prices = {name: price.over(running_window) for name, price in prices.items()}
    filled = timeline.withColumns(filled_prices | {"is_copy": is_duplicate})
    snapshots = filled.filter((col("observed_at") >= col("block")) & ~col("is_copy"))

    def get_first_exchange_at(price: Column) -> Column:
        return coalesce(
            *(when(col(c) == price, name) for c, name in zip(prices, exchanges))
        )

    low, high = col("low"), col("high")
    return with_pushdown_barrier(
        snapshots, low=least(*prices), high=greatest(*prices)
    ).select(
        "seq",
        col("observed_at").alias("ts"),
        "trading_pair",
        buy_side(low, get_first_exchange_at(low)).alias("buy"),
        sell_side(high, get_first_exchange_at(high)).alias("sell"),
    )


def _sides_from_snapshots(quotes: DataFrame) -> DataFrame:
    """Compute best sides from the snapshot as of each quote. Supports any number of exchanges."""
    quotes = materialize(quotes, "quotes")
    as_of_points = quotes.select(
        "trading_pair", col("observed_at").alias("ts"), col("seq").alias("up_to_seq")
    )
    snapshots = join_snapshots_as_of(quotes, as_of_points, ["trading_pair"])
    return _with_best_sides(snapshots).withColumnRenamed("up_to_seq", "seq")
