"""Collector checks: symbol configuration, polling intervals and exchange availability."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    asinh,
    avg,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    floor,
    inline,
    lead,
    least,
    lit,
    replace,
    rint,
    size,
    sort_array,
    struct,
    substring,
    to_json,
    transform,
    url_encode,
    when,
)

from spreadline.defaults import ERROR_BACKOFF, MIN_EXCHANGES, POLL_INTERVAL
from spreadline.functions.symbols import LIST, MAP, NESTED, normalize_symbol
from spreadline.functions.times import (
    MICROSECOND,
    MINUTE,
    epoch_micros,
    seconds_between,
)
from spreadline.operators import payloads
from spreadline.operators.lookups import join_lookup
from spreadline.operators.ordering import (
    with_running_aggregates,
    with_overlapping_blocks,
)
from spreadline.operators.runs import collapse_runs
from spreadline.sources.scratch import materialize

_WATCHLIST_KEYS = ["collector_id", "trading_pair"]


def symbol_mapping(
    symbols: DataFrame, venues: DataFrame, watchlist: DataFrame
) -> DataFrame:
    """Map each configured symbol to its pair, flagging watched pairs and symbol collisions."""
    normalized = (
        symbols.distinct()
        .join(venues, "exchange", "left")
        .withColumn(
            "trading_pair", normalize_symbol(col("payload_shape"), col("raw_symbol"))
        )
    )
    feed_keys = ["collector_id", "exchange", "trading_pair"]
    collisions = (
        normalized.groupBy(*feed_keys)
        .agg((F.count("*") > 1).alias("collides"))
        .filter("collides")
    )
    watched_pairs = watchlist.distinct().withColumn("is_watched", lit(True))
    return (
        normalized.join(collisions, feed_keys, "left")
        .join(watched_pairs, _WATCHLIST_KEYS, "left")
        .select(
            "collector_id",
            "exchange",
            "raw_symbol",
            "trading_pair",
            "is_watched",
            "collides",
        )
        .fillna(False)
    )


def _url_encode(text: Column) -> Column:
    """Percent-encode `text`. Spaces become `%20`, as `+` only means a space in a query string."""
    return replace(url_encode(text), lit("+"), lit("%20"))


def build_poll_requests(
    symbols: DataFrame, venues: DataFrame, per_request: int = 100
) -> DataFrame:
    """Build the URLs each collector fetches on every tick, with the symbol count per request.

    Exchanges with the nested payload shape take one symbol per request, substituted for `{}` in the
    URL. The other shapes take sorted batches of up to `per_request` symbols, one batch per request,
    as a JSON array (list) or a comma-separated string (map). Symbols are percent-encoded.
    """
    shape = col("payload_shape")
    api_url = col("api_url")
    symbol_batch = col("asked")
    symbols_csv = array_join(transform(symbol_batch, _url_encode), ",")
    url_prefix = concat(api_url, when(api_url.contains("?"), "&").otherwise("?"))
    url = (
        when(
            shape == LIST,
            concat(url_prefix, lit("symbols="), _url_encode(to_json(symbol_batch))),
        )
        .when(shape == MAP, concat(url_prefix, lit("pair="), symbols_csv))
        .when(shape == NESTED, replace(api_url, lit("{}"), symbols_csv))
    )
    ranked = with_running_aggregates(
        symbols.distinct().withColumn("place", lit(1)),
        ["collector_id", "exchange"],
        ["raw_symbol"],
        {"place": F.sum},
        block=substring("raw_symbol", 1, 2),
    )
    request_no = ceil(col("place") / when(shape == NESTED, 1).otherwise(per_request))
    return (
        ranked.join(venues.filter(shape.isin(LIST, NESTED, MAP)), "exchange")
        .groupBy(
            "collector_id", "exchange", request_no.alias("request_no"), shape, api_url
        )
        .agg(sort_array(collect_list("raw_symbol")).alias("asked"))
        .withColumns({"symbol_count": size(symbol_batch), "url": url})
        .select("collector_id", "exchange", "request_no", "symbol_count", "url")
    )


def pair_coverage(
    raw_payloads: DataFrame, venues: DataFrame, symbols: DataFrame, watchlist: DataFrame
) -> DataFrame:
    """For each watched pair, list which of its collector's exchanges have and have not quoted it."""
    exchanges = sort_array(collect_set("exchange"))
    quoting = (
        payloads.filter_valid_entries(
            payloads.validate_entries(raw_payloads, venues), symbols
        )
        .groupBy(*_WATCHLIST_KEYS)
        .agg(exchanges.alias("quoting"))
    )
    polled = symbols.groupBy("collector_id").agg(exchanges.alias("polled"))
    empty_array = array().cast("array<string>")
    quoting_exchanges = coalesce("quoting", empty_array)
    return (
        join_lookup(
            watchlist.distinct(),
            polled,
            ["collector_id"],
            "left",
            salt_by="trading_pair",
        )
        .join(quoting, _WATCHLIST_KEYS, "left")
        .select(
            *_WATCHLIST_KEYS,
            quoting_exchanges.alias("quoting_exchanges"),
            array_except(coalesce("polled", empty_array), quoting_exchanges).alias(
                "silent_exchanges"
            ),
            (size(quoting_exchanges) >= MIN_EXCHANGES).alias("publishable"),
        )
    )


def find_outages(
    raw_payloads: DataFrame, venues: DataFrame, min_failures: int = 3
) -> DataFrame:
    """Find runs of at least `min_failures` unparseable responses per collector and exchange."""
    runs = collapse_runs(
        payloads.get_parse_status(raw_payloads, venues).distinct(),
        ["collector_id", "exchange"],
        ["fetched_at", "payload_id", "is_readable"],
        lambda previous, current: previous["is_readable"] == current["is_readable"],
        min_length=min_failures,
    )
    return runs.filter(~col("first.is_readable")).select(
        col("first.payload_id").alias("first_payload_id"),
        "collector_id",
        "exchange",
        col("first.fetched_at").alias("started_at"),
        col("last.fetched_at").alias("last_failed_at"),
        col("row_count").alias("failure_count"),
        col("following.fetched_at").alias("recovered_at"),
    )


def tick_interval_stats(
    ticks: DataFrame, backoff: timedelta = ERROR_BACKOFF
) -> DataFrame:
    """Compute each collector's tick count, median and max gap, and count of gaps >= `backoff`.

    The exact median is derived from cumulative counts over the distinct gaps, so no single task
    holds all of a collector's gaps.
    """
    with_previous = with_running_aggregates(
        ticks.withColumn("previous_at", col("tick_at")),
        ["collector_id"],
        ["tick_at"],
        {"previous_at": F.max},
        include_own=False,
    )
    gap, count = col("gap"), col("count")
    time_bounds = F.min("tick_at").alias("first_at"), F.max("tick_at").alias("last_at")
    gaps = (
        with_previous.withColumn(
            "gap", seconds_between(col("previous_at"), col("tick_at"))
        )
        .groupBy("collector_id", "gap")
        .agg(F.count("*").alias("count"), *time_bounds)
    )
    gaps = materialize(gaps, "gaps")
    totals = gaps.groupBy("collector_id").agg(
        F.sum(count).alias("tick_count"),
        F.min("first_at").alias("first_tick_at"),
        F.max("last_at").alias("last_tick_at"),
        F.max(gap).alias("max_gap_seconds"),
        F.sum(when(gap >= backoff.total_seconds(), count).otherwise(0)).alias(
            "backoff_count"
        ),
    )
    ranked = with_running_aggregates(
        gaps.select("collector_id", gap, count, count.alias("last_rank")).dropna(),
        ["collector_id"],
        ["gap"],
        {"last_rank": F.sum},
        block=rint(asinh(gap) * 4096),
    )
    # n ticks have n - 1 gaps, so the middle gaps have ranks floor(n / 2) and ceil(n / 2).
    median_rank = col("tick_count") / 2
    last_rank = col("last_rank")
    medians = (
        join_lookup(
            ranked,
            totals[["collector_id", "tick_count"]],
            ["collector_id"],
            salt_by="gap",
        )
        .filter(
            (last_rank >= floor(median_rank)) & (last_rank - count < ceil(median_rank))
        )
        .groupBy("collector_id")
        .agg(avg(gap).alias("median_gap_seconds"))
    )
    return totals.join(medians, "collector_id", "left").select(
        "collector_id",
        "tick_count",
        "first_tick_at",
        "last_tick_at",
        "median_gap_seconds",
        "max_gap_seconds",
        "backoff_count",
    )


def tick_completeness(
    ticks: DataFrame, parse_status: DataFrame, period: timedelta = POLL_INTERVAL
) -> DataFrame:
    """Count responses, failures and responding exchanges in the `period` ending at each tick.

    `parse_status` has one row per payload. Each payload increments running counts when fetched and
    decrements them one period later. Sampling those counts at each tick avoids a range join. An
    exchange is counted from each readable response until its next one, for at most one period.
    """
    period_micros = period // MICROSECOND
    responses = with_overlapping_blocks(
        parse_status, "fetched_at", behind=period, width=MINUTE
    ).withColumn("start", epoch_micros(col("fetched_at")))
    status_window = Window.partitionBy(
        "collector_id", "block", "exchange", "is_readable"
    ).orderBy("start")
    start = col("start")
    is_readable = col("is_readable").cast("int")

    def build_delta(event_time, sign: int, payload_flag, exchange_flag):
        return struct(
            event_time.alias("at"),
            (sign * payload_flag).alias("payload_count"),
            (sign * payload_flag * (1 - is_readable)).alias("failed_count"),
            (sign * exchange_flag * is_readable).alias("answering_exchanges"),
        )

    one, zero = lit(1), lit(0)
    deltas = (
        responses.withColumn(
            "answer_end",
            least(lead("start").over(status_window), start + period_micros),
        )
        .withColumn(
            "changes",
            array(
                build_delta(start, 1, one, one),
                build_delta(start + period_micros, -1, one, zero),
                build_delta(col("answer_end"), -1, zero, one),
            ),
        )
        .select("collector_id", "block", inline("changes"))
    )
    sample_points = (
        with_overlapping_blocks(ticks, "tick_at", behind=period, width=MINUTE)
        .filter("is_home")
        .withColumn("at", epoch_micros(col("tick_at")))
    )
    running_window = Window.partitionBy("collector_id", "block").orderBy("at")
    count_cols = ("payload_count", "failed_count", "answering_exchanges")
    return (
        deltas.unionByName(sample_points, allowMissingColumns=True)
        .withColumns(
            {
                name: coalesce(F.sum(name).over(running_window), zero)
                for name in count_cols
            }
        )
        .filter(col("tick_id").isNotNull())
        .select("tick_id", "collector_id", "tick_at", *count_cols)
    )
