"""Model the minute-to-minute dynamics of each pair's cross-exchange spread."""

import math
import sys
from datetime import datetime

from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    exp,
    greatest,
    least,
    lit,
    log,
    percentile_approx,
    regr_intercept,
    regr_slope,
    size,
    sort_array,
    when,
)

from spreadline.functions.numbers import is_finite, median_of_sorted
from spreadline.functions.times import DAY, MINUTE, bucket_index, timestamp_literal
from spreadline.models.linear import LinearModel, report_error_metrics
from spreadline.operators.ordering import with_overlapping_blocks
from spreadline.operators.quotes import build_minute_snapshots
from spreadline.sources.scratch import materialize

# Added to the spread before the log transform to avoid log(0).
SPREAD_FLOOR_PCT = 0.01

FEATURES = ("level", "level_5m", "level_60m", "log_exchanges")
REWEIGHTING_ITERATIONS = 3


def _log_spread(spread: Column) -> Column:
    return log(least(spread, lit(sys.float_info.max)) + SPREAD_FLOOR_PCT)


def minute_spreads(quotes: DataFrame) -> DataFrame:
    """Compute `spread_pct`, `next_spread_pct` and trailing `FEATURES` per pair and minute."""
    spreads = build_minute_snapshots(quotes).select(
        "minute_start",
        "trading_pair",
        col("max_diff_pct").alias("spread_pct"),
        bucket_index(col("minute_start"), MINUTE).alias("minute"),
        _log_spread(col("max_diff_pct")).alias("level"),
        log(size("exchanges")).alias("log_exchanges"),
    )
    pair_window = Window.partitionBy("trading_pair", "block").orderBy("minute")

    def collect_trailing_levels(minutes: int) -> Column:
        return sort_array(
            collect_list("level").over(pair_window.rangeBetween(-minutes, 0))
        )

    return (
        with_overlapping_blocks(
            spreads, "minute_start", behind=60 * MINUTE, ahead=MINUTE, width=DAY
        )
        .withColumn(
            "next_spread_pct", F.max("spread_pct").over(pair_window.rangeBetween(1, 1))
        )
        .withColumns(
            {
                "level_5m": collect_trailing_levels(5),
                "level_60m": collect_trailing_levels(60),
            }
        )
        .filter("is_home")
        .withColumns(
            {name: median_of_sorted(col(name)) for name in ("level_5m", "level_60m")}
        )
        .select(
            "minute_start", "trading_pair", "spread_pct", "next_spread_pct", *FEATURES
        )
    )


def estimate_half_lives(
    quotes: DataFrame,
    min_samples: int = 5,
    min_span_pct: float = 0.001,
    max_pct: float = 5.0,
) -> DataFrame:
    """Estimate each pair's spread half-life from a least-squares AR(1) fit.

    The slope is the fraction of a deviation remaining after one minute, which gives the half-life.
    Spreads above `max_pct` are excluded as feed errors, since they would distort the fit.
    """
    x = col("spread_pct")
    y = col("next_spread_pct")
    samples = minute_spreads(quotes).filter((x <= max_pct) & (y <= max_pct))
    fits = samples.groupBy("trading_pair").agg(
        count("*").alias("sample_count"),
        regr_slope(y, x).alias("slope"),
        regr_intercept(y, x).alias("intercept"),
        least(F.max(x) - F.min(x), F.max(y) - F.min(y)).alias("span"),
    )
    slope = col("slope")
    half_life = when((slope > 0.01) & (slope < 0.99), math.log(0.5) / log(slope))
    return (
        fits.filter((col("sample_count") >= min_samples) & (col("span") > min_span_pct))
        .drop("span")
        .withColumn("half_life_minutes", half_life)
    )


def train(train_df: DataFrame) -> LinearModel:
    """Fit a robust regression of the next log spread, or return a no-change model for empty input.

    Uses iteratively reweighted least squares (IRLS) with Cauchy weights on the previous iteration's
    residuals. This downweights feed errors without penalising real spreads of any width.
    """
    model = LinearModel(0.0, {"level": 1.0})
    label = _log_spread(col("next_spread_pct"))
    for _ in range(REWEIGHTING_ITERATIONS):
        abs_error = F.abs(label - model.score())
        (median_error,) = train_df.agg(percentile_approx(abs_error, 0.5)).first()
        if not median_error:
            break
        estimator = LinearRegression(regParam=1e-6, solver="normal")
        sample_weight = 1 / (1 + (abs_error / (2 * median_error)) ** 2)
        model = LinearModel.fit(estimator, train_df, FEATURES, label, sample_weight)
    return model


def forecast_spreads(
    quotes: DataFrame, train_before: datetime, model_dir: str
) -> DataFrame:
    """Train on the minutes before `train_before` and forecast one step ahead for the rest.

    Saves the `weights` and held-out median absolute `errors` to `model_dir`. Errors are reported
    for the model and two baselines: the training median and a no-change forecast.
    """
    spark = quotes.sparkSession
    spreads = materialize(minute_spreads(quotes), "spreads")
    minute = col("minute_start")
    label = col("next_spread_pct")
    train_df = spreads.filter(
        is_finite(label) & (minute + 2 * MINUTE <= timestamp_literal(train_before))
    )
    model = train(train_df)
    model.save(spark, f"{model_dir}/weights")

    forecast = least(exp(model.score()) - SPREAD_FLOOR_PCT, lit(sys.float_info.max))
    scored_df = spreads.filter(minute >= timestamp_literal(train_before)).select(
        "minute_start",
        "trading_pair",
        "spread_pct",
        "next_spread_pct",
        greatest(forecast, lit(0.0)).alias("forecast_pct"),
    )

    def median_absolute_error(prediction: Column) -> Column:
        return percentile_approx(F.abs(label - prediction), 0.5)

    training_median = train_df.agg(percentile_approx(label, 0.5)).first()[0]
    report_error_metrics(
        scored_df,
        f"{model_dir}/errors",
        model=median_absolute_error(col("forecast_pct")),
        training_median=median_absolute_error(lit(training_median)),
        unchanged_spread=median_absolute_error(col("spread_pct")),
    )
    return scored_df
