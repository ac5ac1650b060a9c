"""Asset graph algorithms: triangular arbitrage, valuation, best conversions and cycle detection.

Traversals are iterative joins. Those without a fixed depth materialize each iteration to shared
scratch storage, which keeps query plans small and limits the cost of a lost executor to one step.
"""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_contains,
    array_min,
    array_position,
    broadcast,
    col,
    collect_list,
    concat,
    element_at,
    explode,
    expm1,
    greatest,
    inline,
    least,
    lit,
    log,
    min_by,
    size,
    sort_array,
    struct,
    when,
)

from spreadline.defaults import DETECTION_THRESHOLD_PCT, HOME_ASSET
from spreadline.functions.numbers import median_of_sorted
from spreadline.functions.spreads import spread_pct
from spreadline.functions.symbols import base_asset, is_valid_pair, quote_asset
from spreadline.functions.times import HOUR
from spreadline.operators.quotes import (
    FEED_KEY,
    get_closing_quotes,
    latest,
    filter_valid_quotes,
)
from spreadline.sources.scratch import IterationResults, materialize


def _with_assets(df: DataFrame) -> DataFrame:
    pair = col("trading_pair")
    valid_pairs = df.filter(is_valid_pair(pair))
    return valid_pairs.withColumns(
        {"base": base_asset(pair), "quote": quote_asset(pair)}
    )


def _explode_trade_directions(
    sell_fields: dict[str, Column], buy_fields: dict[str, Column]
) -> Column:
    """Explode a pair into two `source` to `target` edges: selling and buying its base asset."""

    def build_edge(source: str, target: str, fields: dict[str, Column]) -> Column:
        edge_fields = {"source": col(source), "target": col(target), **fields}
        return struct(*(value.alias(name) for name, value in edge_fields.items()))

    return inline(
        array(
            build_edge("base", "quote", sell_fields),
            build_edge("quote", "base", buy_fields),
        )
    )


def find_triangular_arbitrage(
    quotes: DataFrame,
    home_asset: str = HOME_ASSET,
    threshold: float = DETECTION_THRESHOLD_PCT,
) -> DataFrame:
    """Find spreads above `threshold` between direct and cross-rate prices per exchange and minute."""
    prices = _with_assets(get_closing_quotes(quotes)).select(
        "minute_start", "exchange", "base", "quote", "price"
    )
    prices = materialize(prices, "closes")
    home_prices = prices.filter(col("quote") == home_asset).drop("quote")
    cross_prices = prices.filter(
        (col("base") != home_asset) & (col("quote") != home_asset)
    )
    direct = col("direct_price")
    implied = col("price") * col("via_price")
    return (
        cross_prices.withColumnsRenamed({"base": "asset", "quote": "via_asset"})
        .join(
            home_prices.withColumnsRenamed({"base": "via_asset", "price": "via_price"}),
            ["minute_start", "exchange", "via_asset"],
        )
        .join(
            home_prices.withColumnsRenamed({"base": "asset", "price": "direct_price"}),
            ["minute_start", "exchange", "asset"],
        )
        .select(
            "minute_start",
            "exchange",
            "asset",
            "via_asset",
            "direct_price",
            implied.alias("implied_price"),
            spread_pct(least(direct, implied), greatest(direct, implied)).alias(
                "profit_pct"
            ),
            when(direct < implied, "direct").otherwise("implied").alias("cheaper_side"),
        )
        .filter(col("profit_pct") > threshold)
    )


def compute_asset_prices(quotes: DataFrame, home_asset: str = HOME_ASSET) -> DataFrame:
    """Compute each asset's `price` in `home_asset` via the shortest path; null if unreachable.

    Uses breadth-first search. Edges are bidirectional, so only the last two levels need to be
    checked for visited assets. Most edges touch the home asset; these are traversed once by
    broadcasting its single row, which avoids shuffling them.
    """
    rates = (
        latest(filter_valid_quotes(quotes), *FEED_KEY)
        .groupBy("trading_pair")
        .agg(median_of_sorted(sort_array(collect_list("price"))).alias("rate"))
    )
    directions = _explode_trade_directions(
        {"to_base": lit(False)}, {"to_base": lit(True)}
    )
    edges = materialize(
        _with_assets(rates).select("trading_pair", "rate", directions), "links"
    )
    assets = edges.select(col("source").alias("asset")).distinct()

    price, rate = col("price"), col("rate")
    target_price = when(col("to_base"), price * rate).otherwise(price / rate)
    root_fields = {
        "hops": lit(0),
        "via_pair": lit(None).cast("string"),
        "price": lit(1.0),
    }
    levels = IterationResults(quotes.sparkSession, "levels")
    recent_levels = level = levels.add(
        assets.filter(col("asset") == home_asset).withColumns(root_fields)
    )
    cross_edges = edges.filter(
        (col("source") != home_asset) & (col("target") != home_asset)
    )
    for hops in count(1):
        frontier = level.select(col("asset").alias("source"), "price")
        if hops == 1:
            outgoing_edges = edges.join(broadcast(frontier), "source")
        else:
            outgoing_edges = cross_edges.join(frontier, "source")
        next_level = (
            outgoing_edges.groupBy(
                col("target").alias("asset"), lit(hops).alias("hops")
            )
            .agg(
                F.min("trading_pair").alias("via_pair"),
                min_by(target_price, "trading_pair").alias("price"),
            )
            .join(recent_levels.select("asset"), "asset", "left_anti")
        )
        previous_level = level
        level = levels.add(next_level)
        if level.isEmpty():
            return assets.join(levels.all(), "asset", "left")
        recent_levels = previous_level.unionByName(level)


def get_best_hourly_rates(quotes: DataFrame, venues: DataFrame) -> DataFrame:
    """Return the best `rate` net of fees, and its exchange, per hour, `source` and `target`."""
    fee = col("fee_pct")
    quotes_with_fees = get_closing_quotes(quotes, HOUR, "hour_start").join(
        venues.filter((fee >= 0) & (fee < 100)), "exchange"
    )
    price, net_factor = col("price"), 1 - fee / 100
    directions = _explode_trade_directions(
        {"rate": price * net_factor}, {"rate": 1 / price * net_factor}
    )
    return (
        _with_assets(quotes_with_fees)
        .select("hour_start", "exchange", directions)
        .groupBy("hour_start", "source", "target")
        .agg(
            F.max("rate").alias("rate"),
            min_by("exchange", struct(-col("rate"), "exchange")).alias("exchange"),
        )
    )


def find_best_conversions(
    trades: DataFrame, home_asset: str = HOME_ASSET, max_trades: int = 4
) -> DataFrame:
    """Find the maximum amount of each asset that one unit of `home_asset` buys, per hour.

    Paths have at most `max_trades` trades. Only the best amount of one asset can yield the best
    amount of the next, so each iteration keeps one row per asset instead of enumerating paths.
    """
    trades = materialize(trades.drop("exchange"), "trades")
    direct_amounts = trades.filter(col("source") == home_asset).select(
        "hour_start", col("target").alias("asset"), col("rate").alias("best_amount")
    )
    best_amounts = direct_amounts
    for _ in range(max_trades - 1):
        source_amounts = best_amounts.withColumnRenamed("asset", "source")
        candidates = source_amounts.join(trades, ["hour_start", "source"]).select(
            "hour_start",
            col("target").alias("asset"),
            (col("best_amount") * col("rate")).alias("best_amount"),
        )
        best_amounts = (
            candidates.unionByName(direct_amounts)
            .groupBy("hour_start", "asset")
            .agg(F.max("best_amount").alias("best_amount"))
        )
    return best_amounts


def find_arbitrage_cycles(trades: DataFrame, min_gain: float = 1e-9) -> DataFrame:
    """Find profitable trade cycles of any length, per hour.

    There can be exponentially many, so this returns a covering set: every returned cycle is
    profitable, and every profitable cycle shares a trade with a returned one.

    Uses Bellman-Ford. Each asset keeps the highest-gain simple path that ends at it, and improved
    paths are extended by one trade until none improves. A trade to an asset already on the path
    closes a cycle. At convergence, every trade that closes no profitable cycle is consistent with
    the gains at its endpoints, so such trades alone cannot yield a profit. Converged hours are
    excluded from later iterations. `trades` is read in every iteration and should be materialized.
    """
    trades = trades.withColumn("step", log("rate")).drop("rate")
    paths = trades.select("hour_start", col("source").alias("asset")).distinct()
    start_node = _path_node(col("asset"), lit(None).cast("string"), lit(0.0))
    paths = paths.withColumns({"stops": array(start_node), "is_new": lit(True)})

    iterations = IterationResults(trades.sparkSession, "chains")
    while True:
        extended_paths = _extend_paths(paths.filter("is_new"), trades, min_gain)
        best_paths = iterations.add(_select_best_paths(paths, extended_paths, min_gain))
        paths = best_paths.filter(col("closed_from").isNull()).drop("closed_from")
        active_hours = paths.filter("is_new").select("hour_start")
        if active_hours.isEmpty():
            return _extract_distinct_cycles(
                iterations.all().dropna(subset="closed_from"), min_gain
            )
        paths = paths.join(active_hours.distinct(), "hour_start", "left_semi")


def find_assets_reaching_cycles(trades: DataFrame, min_gain: float = 1e-9) -> DataFrame:
    """Find the assets that can reach a profitable cycle in each hour, with one such cycle each.

    Pairs trade in both directions and `find_arbitrage_cycles` returns a covering set, so searching
    outward from its cycles visits exactly the assets that can reach any profitable cycle. Each
    asset is assigned the nearest of them, at distance `trades_to_loop`; highest profit breaks ties.
    """
    trades = materialize(trades, "trades")
    node_keys = ["hour_start", "asset"]
    cycle = struct("profit_pct", "trade_count", "assets", "exchanges").alias("loop")
    candidates = find_arbitrage_cycles(trades, min_gain).select(
        "hour_start", explode("assets").alias("asset"), cycle
    )
    levels = IterationResults(trades.sparkSession, "levels")
    for distance in count():
        best_cycles = candidates.groupBy(*node_keys).agg(F.max("loop").alias("loop"))
        level = levels.add(best_cycles.withColumn("trades_to_loop", lit(distance)))
        if level.isEmpty():
            return levels.all().select(*node_keys, "trades_to_loop", "loop.*")
        candidates = (
            level.join(trades.withColumnRenamed("target", "asset"), node_keys)
            .select("hour_start", col("source").alias("asset"), "loop")
            .join(levels.all(), node_keys, "left_anti")
        )


def _path_node(asset: Column, exchange: Column, gain: Column) -> Column:
    """Build a path node: an asset, the exchange it was bought on and the cumulative log gain."""
    return struct(asset.alias("asset"), exchange.alias("exchange"), gain.alias("gain"))


def _path_log_gain() -> Column:
    return element_at("stops", -1)["gain"]


def _extend_paths(paths: DataFrame, trades: DataFrame, min_gain: float) -> DataFrame:
    """Extend each path by one trade. If it closes a cycle, `closed_from` is the trade's source."""
    gain = _path_log_gain() + col("step")
    target = col("target")
    return (
        paths.withColumnRenamed("asset", "source")
        .join(trades, ["hour_start", "source"])
        .filter(gain > min_gain)
        .select(
            "hour_start",
            target.alias("asset"),
            array_append("stops", _path_node(target, col("exchange"), gain)).alias(
                "stops"
            ),
            when(array_contains("stops.asset", target), col("source")).alias(
                "closed_from"
            ),
            "is_new",
        )
    )


def _select_best_paths(
    paths: DataFrame, extended_paths: DataFrame, min_gain: float
) -> DataFrame:
    """Keep each asset's best open path, flagged `is_new` if improved, and all newly closed paths."""
    existing_paths = paths.withColumn("is_new", lit(False))
    keys = ("hour_start", "asset", "closed_from")
    # Replace a path only if the improvement exceeds floating-point error.
    score = _path_log_gain() - when(col("is_new"), min_gain).otherwise(0.0)
    return (
        extended_paths.unionByName(existing_paths, allowMissingColumns=True)
        .groupBy(*keys)
        .agg(F.max(struct(score, "stops", "is_new")).alias("best"))
        .select(*keys, "best.stops", "best.is_new")
    )


def _extract_distinct_cycles(closed_paths: DataFrame, min_gain: float) -> DataFrame:
    """Extract and deduplicate profitable cycles, rotating each to start at its smallest asset.

    `exchanges[i]` is the exchange on which `assets[i]` is traded for the next asset.
    """
    start = array_position("stops.asset", col("asset")).cast("int")
    length = size("stops") - start
    cycles = closed_paths.select(
        "hour_start",
        F.slice("stops.asset", start, length).alias("assets"),
        F.slice("stops.exchange", start + 1, length).alias("exchanges"),
        (_path_log_gain() - element_at("stops.gain", start)).alias("gain"),
    )
    min_asset_position = array_position("assets", array_min("assets")).cast("int")
    rotated = {
        name: F.slice(concat(name, name), min_asset_position, size(name))
        for name in ("assets", "exchanges")
    }
    return (
        cycles.filter(col("gain") > min_gain)
        .withColumns(rotated)
        .groupBy(
            "hour_start", "assets", "exchanges", size("assets").alias("trade_count")
        )
        .agg((expm1(F.max("gain")) * 100).alias("profit_pct"))
    )
