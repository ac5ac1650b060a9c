"""Distinguish feed errors from real price gaps.

A real gap deviates from other exchanges but persists in its own feed, while a real move is a jump
that also appears on other exchanges. An error is confirmed by neither. Each quote is therefore
compared with two references, peer exchanges and its own feed, using scales fitted per exchange.
The smaller scaled deviation determines its anomaly score.

To stop consecutive errors from confirming each other, the scale of real gaps is also fitted. A
single neighbouring quote can confirm only a narrow gap, and wider gaps need a larger share of the
neighbours. A price that deviates from all peers by far more than that scale cannot be confirmed.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_min,
    arrays_zip,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    get,
    greatest,
    least,
    lit,
    log,
    percentile_approx,
    posexplode,
    shiftright,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from spreadline.functions.numbers import median_of_sorted
from spreadline.functions.times import MINUTE, bucket_start
from spreadline.operators.lookups import join_lookup
from spreadline.operators.ordering import with_overlapping_blocks
from spreadline.operators.quotes import (
    FEED_KEY,
    is_valid_quote,
    build_minute_snapshots,
    filter_valid_quotes,
)
from spreadline.sources.keyed_table import KeyedTable
from spreadline.sources.scratch import materialize

NEIGHBOURHOOD = 2 * MINUTE
# Maximum same-feed quotes compared on each side. A third of those compared must agree.
NEIGHBOURS = 9
PRICE_REFERENCES = ("peer", "own")

# An exchange's deviation scale is this quantile of its distances, capped at a multiple of the upper
# quartile so that frequent errors cannot inflate it. It is floored at one basis point and, to
# stabilise sparse exchanges, shrunk towards the global scale with a prior weight of PRIOR_QUOTES.
NORMAL_QUANTILE = 0.95
MAX_QUARTILES = 20
MIN_DEVIATION_SCALE = 1e-4
PRIOR_QUOTES = 100

# The gap scale is this quantile of the gaps confirmed by their own feed, floored at 1%.
GAP_QUANTILE = 0.99
MIN_GAP_SCALE = 0.01
# Width multiplier for a gap that only a few quotes confirm.
BRIEF_GAP_PENALTY = 5

# Scaled deviation from the closer reference at which the error score is 0.5.
EVEN_ODDS_SURPRISAL = 30.0


def profile_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table of fitted per-exchange profiles."""
    scale_fields = "peer_reach double, own_reach double, gap_reach double"
    return KeyedTable(
        spark,
        path,
        f"exchange string, quote_count bigint, {scale_fields}",
        ["exchange"],
    )


def _peer_prices(quotes: DataFrame) -> DataFrame:
    """Return the peer count (`peers`) and the two `middle` peer prices per feed and minute."""
    peer_count = size("board") - 1

    def get_peer_price(rank: Column) -> Column:
        return get("board", rank + (rank >= col("own_rank")).cast("int"))["prices"]

    middle_prices = array(
        *(get_peer_price(shiftright(n, 1)) for n in (peer_count - 1, peer_count))
    )
    return (
        build_minute_snapshots(quotes)
        .withColumn("board", sort_array(arrays_zip("prices", "exchanges")))
        .select("*", posexplode("board.exchanges").alias("own_rank", "exchange"))
        .select(
            "minute_start",
            *FEED_KEY,
            peer_count.alias("peers"),
            middle_prices.alias("middle"),
        )
    )


def with_reference_distances(quotes: DataFrame) -> DataFrame:
    """Return distinct valid quotes with their log distance to each reference (null if missing).

    `peer_distance` is the distance to the median of the other exchanges in that minute. `isolation`
    is the distance to the closer of their middle prices, and requires at least two peers.
    `echo_distance` is the minimum distance to the same-feed `neighbours`, and `own_distance` is the
    1/3 quantile of those distances.
    """
    feed_window = Window.partitionBy(*FEED_KEY, "block").orderBy("observed_at", "seq")

    def log_distance(price: Column) -> Column:
        return F.abs(log("price") - log(price))

    def distance_to_neighbour(other: Column) -> Column:
        is_in_range = F.abs(other["observed_at"] - col("observed_at")) <= NEIGHBOURHOOD
        return when(
            is_in_range & (other["seq"] != col("seq")), log_distance(other["price"])
        )

    window_quotes = collect_list(struct("observed_at", "seq", "price"))
    neighbour_distances = sort_array(
        array_compact(transform("around", distance_to_neighbour))
    )
    own_feed_cols = {
        "own_distance": get("heard", ceil(size("heard") / 3).cast("int") - 1),
        "echo_distance": get("heard", 0),
        "neighbours": size("heard"),
    }
    min_middle_distance = array_min(transform("middle", log_distance))
    block_options = {
        "behind": NEIGHBOURHOOD,
        "ahead": NEIGHBOURHOOD,
        "width": 30 * MINUTE,
    }
    return (
        with_overlapping_blocks(
            filter_valid_quotes(quotes).distinct(), "observed_at", **block_options
        )
        .withColumn(
            "around",
            window_quotes.over(feed_window.rowsBetween(-NEIGHBOURS, NEIGHBOURS)),
        )
        .filter("is_home")
        .withColumn("heard", neighbour_distances)
        .withColumns(own_feed_cols)
        .drop("around", "heard")
        .withColumn("minute_start", bucket_start("observed_at", MINUTE))
        .join(_peer_prices(quotes), ["minute_start", *FEED_KEY], "left")
        .withColumn("peer_distance", log_distance(median_of_sorted(col("middle"))))
        .withColumn("isolation", when(col("peers") > 1, min_middle_distance))
        .select(*quotes.columns, "peer_distance", "isolation", *own_feed_cols)
    )


def fit_profiles(distances_df: DataFrame) -> DataFrame:
    """Fit each exchange's deviation scale for both references, and the global gap scale."""

    def deviation_scale(reference: str) -> Column:
        quantiles = percentile_approx(
            f"{reference}_distance", [NORMAL_QUANTILE, 0.75], 1000
        )
        return greatest(
            least(quantiles[0], MAX_QUARTILES * quantiles[1]), lit(MIN_DEVIATION_SCALE)
        )

    def smoothed_scale(reference: str, global_scale: float) -> Column:
        sample_count = count(f"{reference}_distance")
        weight = sample_count / (sample_count + PRIOR_QUOTES)
        return (
            global_scale * F.pow(deviation_scale(reference) / global_scale, weight)
        ).alias(f"{reference}_reach")

    is_confirmed = (col("neighbours") == 2 * NEIGHBOURS) & (
        col("own_distance") < MIN_GAP_SCALE
    )
    gap_quantile = percentile_approx(
        when(is_confirmed, col("isolation")), GAP_QUANTILE, 1000
    )
    *global_scales, gap_scale = distances_df.agg(
        *map(deviation_scale, PRICE_REFERENCES), gap_quantile
    ).first()
    return distances_df.groupBy("exchange").agg(
        count("*").alias("quote_count"),
        *map(smoothed_scale, PRICE_REFERENCES, global_scales),
        lit(max(gap_scale or 0.0, MIN_GAP_SCALE)).alias("gap_reach"),
    )


def score(distances_df: DataFrame, profiles: DataFrame) -> DataFrame:
    """Add an `error_score` from 0 to 1 and a `verdict` to the output of `with_reference_distances`.

    The verdict is `feed_error`, `price_gap` (deviates from peers but is confirmed by its own feed),
    `normal`, or `unverified` (no reference available, scored 0).
    """
    peer_dev, own_dev = (
        col(f"{name}_distance") / col(f"{name}_reach") for name in PRICE_REFERENCES
    )
    nearest_dev = col("echo_distance") / col("own_reach")
    gap_scale = col("gap_reach")
    brief_gap_dev = greatest(
        nearest_dev, BRIEF_GAP_PENALTY * col("own_distance") / gap_scale
    )
    gap_dev = greatest(least(own_dev, brief_gap_dev), col("isolation") / gap_scale)
    deviation = least(peer_dev, when(own_dev.isNotNull(), gap_dev))
    odds = F.pow(coalesce(deviation, lit(0.0)) / EVEN_ODDS_SURPRISAL, 3)
    verdict = (
        when(deviation.isNull(), "unverified")
        .when(odds >= 1, "feed_error")
        .when((peer_dev > 1) & (own_dev < peer_dev), "price_gap")
        .otherwise("normal")
    )
    return join_lookup(
        distances_df, profiles, ["exchange"], "left", salt_by="seq"
    ).select(
        *distances_df.columns,
        (odds / (1 + odds)).alias("error_score"),
        verdict.alias("verdict"),
    )


def fit_and_score(quotes: DataFrame, profiles_path: str) -> DataFrame:
    """Fit and save each exchange's profile, then score every quote using the saved profiles.

    Quotes with a missing field or an invalid price score 1, with the verdict `invalid`.
    """
    distances_df = materialize(with_reference_distances(quotes), "distances")
    table = profile_table(quotes.sparkSession, profiles_path)
    table.replace(fit_profiles(distances_df), cluster=False)
    invalid_score_cols = {"error_score": lit(1.0), "verdict": lit("invalid")}
    invalid_df = (
        quotes.filter(~is_valid_quote()).distinct().withColumns(invalid_score_cols)
    )
    return score(distances_df, table.read()).unionByName(
        invalid_df, allowMissingColumns=True
    )
