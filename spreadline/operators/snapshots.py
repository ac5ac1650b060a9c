"""Snapshots of each exchange's last known price, at fixed intervals or at given timestamps."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    col,
    collect_list,
    explode,
    get,
    greatest,
    lead,
    least,
    lit,
    sequence,
    sort_array,
)

from spreadline.defaults import MIN_EXCHANGES, STRONG_PROFIT_PCT
from spreadline.functions.spreads import spread_pct_of
from spreadline.functions.times import (
    HOUR,
    MICROSECOND,
    MINUTE,
    timestamp_literal,
    next_tick,
)
from spreadline.operators import payloads
from spreadline.operators.evaluation import repartition_by_keys
from spreadline.operators.lookups import join_lookup, salted_grid_join
from spreadline.operators.ordering import BLOCK_DURATION
from spreadline.operators.quotes import (
    FEED_KEY,
    build_snapshots,
    get_closing_quotes,
    has_enough_exchanges,
    latest,
    snapshot_fields,
    filter_valid_quotes,
)
from spreadline.operators.standing import MAX_SEQ, join_snapshots_as_of, with_time_block
from spreadline.sources.scratch import materialize

_WATCHED_PAIR_KEY = ["collector_id", "trading_pair"]


def snapshot_at_intervals(
    quotes: DataFrame,
    interval: timedelta,
    *,
    first_tick: datetime | None = None,
    last_tick: datetime | None = None,
    max_age: timedelta | None = None,
) -> DataFrame:
    """Snapshot every pair at clock-aligned ticks, forward-filling prices for up to `max_age`.

    A feed's latest quote before a tick is replicated to each tick until its next quote, so the cost
    scales with the output size and no cross join of pairs and ticks is needed.
    """
    if last_tick is None and max_age is None:
        raise ValueError(
            "give last_tick or max_age, or prices would be carried forward for ever"
        )
    aligned_quotes = filter_valid_quotes(quotes).withColumn(
        "from_tick", next_tick(col("observed_at"), interval)
    )
    if first_tick is not None:
        aligned_quotes = aligned_quotes.withColumn(
            "from_tick", greatest("from_tick", timestamp_literal(first_tick))
        )

    upper_bounds = [
        lead("from_tick").over(Window.partitionBy(*FEED_KEY).orderBy("from_tick"))
        - interval
    ]
    if last_tick is not None:
        upper_bounds.append(timestamp_literal(last_tick))
    if max_age is not None:
        upper_bounds.append(col("observed_at") + max_age)
    forward_filled = (
        repartition_by_keys(latest(aligned_quotes, "from_tick", *FEED_KEY), *FEED_KEY)
        .withColumn("until", least(*upper_bounds))
        .filter(col("from_tick") <= col("until"))
        .withColumn("ts", explode(sequence("from_tick", "until", lit(interval))))
    )
    return build_snapshots(forward_filled, "ts", "trading_pair")


def extract_watched_quotes(
    entries: DataFrame, symbols: DataFrame, watched_pairs: DataFrame
) -> DataFrame:
    """Extract each collector's watched quotes from `validate_entries` rows; `seq` is the payload ID."""
    watched_entries = join_lookup(
        entries, watched_pairs, _WATCHED_PAIR_KEY, "left_semi", salt_by="payload_id"
    )
    return payloads.extract_quotes(watched_entries, symbols).select(
        "collector_id",
        *FEED_KEY,
        "observed_at",
        col("payload_id").alias("seq"),
        "price",
    )


def snapshot_at_ticks(quotes: DataFrame, ticks: DataFrame) -> DataFrame:
    """Return one snapshot per tick and pair where the collector has quotes from enough exchanges.

    Both inputs are read several times.
    """
    ticks = with_time_block(ticks.withColumnRenamed("tick_at", "ts"), "ts")
    # Include a pair only once it has enough exchanges, so nearly every as-of query yields a row.
    first_quote_times = sort_array(collect_list("first_at"))
    comparable_pairs = (
        quotes.groupBy(*_WATCHED_PAIR_KEY, "exchange")
        .agg(F.min("observed_at").alias("first_at"))
        .groupBy(*_WATCHED_PAIR_KEY)
        .agg(get(first_quote_times, MIN_EXCHANGES - 1).alias("comparable_since"))
        .dropna()
    )
    blocks = ticks.select("collector_id", "block").distinct()
    pair_blocks = (
        salted_grid_join(
            comparable_pairs, blocks, "collector_id", by=("trading_pair", "block")
        )
        .filter(col("comparable_since") < col("block") + BLOCK_DURATION)
        .drop("comparable_since")
    )
    queries = ticks.join(pair_blocks, ["collector_id", "block"]).withColumn(
        "up_to_seq", lit(MAX_SEQ)
    )
    return (
        join_snapshots_as_of(quotes, queries, _WATCHED_PAIR_KEY, blocks=pair_blocks)
        .filter(has_enough_exchanges())
        .select("tick_id", "collector_id", "ts", "trading_pair", *snapshot_fields())
    )


def find_stale_price_spreads(
    quotes: DataFrame, min_spread_pct: float = STRONG_PROFIT_PCT
) -> DataFrame:
    """Find the minutes in which a pair's spread reaches `min_spread_pct` only due to stale prices."""
    closing_quotes = materialize(get_closing_quotes(quotes), "closes")
    minute_start = col("minute_start")
    minute_ends = (
        closing_quotes.select("minute_start", "trading_pair")
        .distinct()
        .withColumns(
            {"ts": minute_start + (MINUTE - MICROSECOND), "up_to_seq": lit(MAX_SEQ)}
        )
    )
    fresh = F.filter("board", lambda quote: quote["observed_at"] >= minute_start)
    stale = F.filter("board", lambda quote: quote["observed_at"] < minute_start)
    return (
        join_snapshots_as_of(closing_quotes, minute_ends, ["trading_pair"], width=HOUR)
        .select(
            "minute_start",
            "trading_pair",
            spread_pct_of(col("board.price")).alias("carried_pct"),
            spread_pct_of(fresh["price"]).alias("fresh_pct"),
            stale["exchange"].alias("stale_exchanges"),
            array_min("board.observed_at").alias("oldest_observed_at"),
        )
        .filter(
            (col("carried_pct") >= min_spread_pct) & (col("fresh_pct") < min_spread_pct)
        )
    )
