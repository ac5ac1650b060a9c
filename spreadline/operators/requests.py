"""Compute responses for a log of read requests in one batch, each as of its request time."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_set,
    create_map,
    explode,
    greatest,
    isnan,
    least,
    lit,
    pmod,
    sequence,
    when,
)

from spreadline import defaults
from spreadline.functions.numbers import is_finite
from spreadline.functions.times import HOUR, timestamp_literal
from spreadline.operators import cache, performance
from spreadline.operators.lookups import build_key_filter
from spreadline.operators.ordering import build_agg_exprs, with_running_aggregates
from spreadline.operators.ranges import (
    assign_threshold_bands,
    aggregate_as_of,
    compute_trailing_partials,
)
from spreadline.sources.scratch import materialize

_ALL_PAIRS = ""
_ALL_PAIRS_SHARDS = 16


def _get_endpoint_requests(
    endpoint: str, requests: DataFrame, **default_values: object
) -> DataFrame:
    endpoint_requests = requests.filter(col("endpoint") == endpoint).withColumnsRenamed(
        {"request_id": "id", "requested_at": "at", "period_hours": "hours"}
    )
    return endpoint_requests.withColumns(
        {name: coalesce(name, lit(value)) for name, value in default_values.items()}
    )


def _filter_to_request_range(history: DataFrame, requests: DataFrame) -> DataFrame:
    """Filter the history to the overall time range spanned by the requests' windows."""
    start = greatest(
        col("at") - lit(HOUR) * col("hours"), timestamp_literal(datetime.min)
    )
    min_ts, max_ts = requests.agg(F.min(start), F.max("at")).first()
    return history.filter(
        col("ts").between(timestamp_literal(min_ts), timestamp_literal(max_ts))
        if max_ts
        else "false"
    )


def _aggregate_per_request(
    requests: DataFrame, partials: DataFrame, aggregators: dict
) -> DataFrame:
    """Merge partial aggregates per request; a request with none gets a `match_count` of 0."""
    zero_counts = requests.select("id", lit(0).alias("match_count"))
    all_partials = partials.unionByName(zero_counts, allowMissingColumns=True)
    return all_partials.groupBy(col("id").alias("request_id")).agg(
        *build_agg_exprs(aggregators)
    )


def compute_history_responses(requests: DataFrame, history: DataFrame) -> DataFrame:
    """Return the match count, latest timestamp and highest profit for each history request."""
    history_requests = _get_endpoint_requests(
        "history",
        requests,
        hours=defaults.HISTORY_HOURS,
        min_profit=defaults.HISTORY_MIN_PROFIT_PCT,
    )
    valid_requests = history_requests.filter(
        col("trading_pair").isNotNull() & (col("hours") > 0) & ~isnan("min_profit")
    )
    filter_requested_pairs = build_key_filter(
        valid_requests.select("trading_pair").distinct()
    )
    requested_history = filter_requested_pairs(
        _filter_to_request_range(history, valid_requests)
    )
    candidates = requested_history.filter(is_finite(col("profit_pct"))).select(
        "trading_pair",
        col("ts").alias("at"),
        lit(1).alias("match_count"),
        col("ts").alias("newest_ts"),
        col("profit_pct").alias("best_profit_pct"),
    )
    events, queries = assign_threshold_bands(
        candidates, "best_profit_pct", valid_requests, "min_profit"
    )
    aggregators = {"match_count": F.sum, "newest_ts": F.max, "best_profit_pct": F.max}
    partials = compute_trailing_partials(
        events, queries, ["trading_pair", "band"], aggregators
    )
    return _aggregate_per_request(history_requests, partials, aggregators)


def compute_current_responses(
    requests: DataFrame, cache_writes: DataFrame
) -> DataFrame:
    """Count the live cache entries that match each request for current opportunities.

    An entry increments a running count when it is written and decrements it when it is overwritten
    or expires. A request reads the count for its pair, or for all pairs. Every entry contributes
    to the all-pairs count, so that count is sharded to avoid skew and summed per request.
    """
    current_requests = _get_endpoint_requests(
        "current",
        requests,
        trading_pair=_ALL_PAIRS,
        min_profit=defaults.STRONG_PROFIT_PCT,
    )
    scopes = array_distinct(array("trading_pair", lit(_ALL_PAIRS)))
    count_deltas = create_map(lit(1), "cached_at", lit(-1), "gone_at")
    intervals, queries = assign_threshold_bands(
        materialize(_get_cache_validity_intervals(cache_writes), "lives"),
        "profit_pct",
        current_requests.filter(~isnan("min_profit")),
        "min_profit",
    )
    shard_count = when(col("trading_pair") == _ALL_PAIRS, _ALL_PAIRS_SHARDS).otherwise(
        1
    )
    events = (
        intervals.withColumn("trading_pair", explode(scopes))
        .withColumn("shard", pmod("cache_write_id", shard_count))
        .select(
            "trading_pair",
            "band",
            "shard",
            explode(count_deltas).alias("match_count", "at"),
        )
    )
    queries = queries.withColumn("shard", explode(sequence(lit(0), shard_count - 1)))
    aggregators = {"match_count": F.sum}
    partials = aggregate_as_of(
        events, queries, ["trading_pair", "band", "shard"], aggregators
    )
    return _aggregate_per_request(current_requests, partials, aggregators)


def _get_cache_validity_intervals(cache_writes: DataFrame) -> DataFrame:
    """Return the interval during which each well-formed write was the live entry for its key."""
    with_next_write = with_running_aggregates(
        cache_writes.withColumn("rewritten_at", col("cached_at")),
        ["cache_key"],
        ["cached_at", "cache_write_id"],
        {"rewritten_at": F.min},
        backward=True,
        include_own=False,
    )
    valid_until = least("rewritten_at", col("cached_at") + defaults.CACHE_TTL)
    return (
        cache.decode(with_next_write)
        .filter(cache.is_well_formed())
        .withColumn("gone_at", valid_until)
        .select("cache_write_id", "trading_pair", "profit_pct", "cached_at", "gone_at")
    )


def compute_performance_responses(requests: DataFrame, history: DataFrame) -> DataFrame:
    """Build the exchange report over each performance request's time window."""
    performance_requests = _get_endpoint_requests(
        "performance", requests, hours=defaults.PERFORMANCE_HOURS
    )
    performance_requests = performance_requests.filter(col("hours") > 0)
    requested_history = _filter_to_request_range(
        history, performance_requests
    ).withColumnRenamed("ts", "at")
    events = performance.compute_contributions(requested_history, "at")
    # Every report lists every exchange, so the collected set is no larger than one response.
    exchanges = events.agg(collect_set("exchange")).scalar()
    queries = performance_requests.withColumn("exchanges", exchanges).select(
        "id", "at", "hours", explode("exchanges").alias("exchange")
    )
    aggregators = dict.fromkeys(performance.SUBTOTAL_COLUMNS, F.sum)
    partials = compute_trailing_partials(
        events, queries, ["exchange"], aggregators, shards=_ALL_PAIRS_SHARDS
    )
    return performance.build_report(
        partials.dropna().withColumnRenamed("id", "request_id"), "request_id"
    )
