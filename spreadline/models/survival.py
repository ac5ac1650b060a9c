"""Predict whether an opportunity will still be open by the time it could be traded."""

from datetime import datetime, timedelta

from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asinh,
    avg,
    col,
    count,
    exp,
    greatest,
    lag,
    least,
    lit,
    log,
    log1p,
    when,
)

from spreadline.functions.times import (
    MICROSECOND,
    MINUTE,
    ZERO_DURATION,
    SECOND,
    epoch_micros,
    timestamp_literal,
)
from spreadline.models.linear import (
    LinearModel,
    load_metrics,
    report_error_metrics,
    save_metrics,
)
from spreadline.operators.opportunity_stats import ROUTE_KEY
from spreadline.operators.ordering import with_overlapping_blocks
from spreadline.operators.performance import has_valid_route
from spreadline.sources.scratch import materialize

# An opportunity is labelled as survived if its route reappears within this delay range.
EARLIEST, LATEST = 5 * SECOND, 10 * SECOND
LOOKBACK = MINUTE

FEATURES = (
    "profit_level",
    "previous_profit_level",
    "log_pause",
    "log_rows_5s",
    "log_rows_15s",
    "log_rows_60s",
    "route_share_15s",
    "route_share_60s",
)
# Features that are unbounded during bursts, and the model weight's decay rate above their training
# range.
_DENSITY_FEATURES = ("log_rows_5s", "log_rows_15s", "log_rows_60s")
_EXTRAPOLATION_PENALTY = 4.0


def _count_rows_between(window: WindowSpec, start: timedelta, end: timedelta) -> Column:
    """Count rows from `start` to `end` relative to the current row by subtracting running counts.

    A sliding frame would be recomputed for every row, which is quadratic where rows are dense.
    """

    def running_count(offset: int) -> Column:
        return count("*").over(window.rangeBetween(Window.unboundedPreceding, offset))

    return running_count(end // MICROSECOND) - running_count(start // MICROSECOND - 1)


def examples(history: DataFrame) -> DataFrame:
    """Build the `survived` label and lookahead-free `FEATURES` for opportunities with valid routes."""
    opportunities = history.filter(has_valid_route()).select(
        *ROUTE_KEY,
        "ts",
        epoch_micros(col("ts")).alias("micros"),
        asinh(col("profit_pct") * 100).alias("profit_level"),
    )
    pair_window = Window.partitionBy("trading_pair", "block").orderBy("micros")
    route_window = Window.partitionBy(*ROUTE_KEY, "block").orderBy("micros")

    def trailing_count(window: WindowSpec, seconds: int) -> Column:
        return _count_rows_between(window, -seconds * SECOND, ZERO_DURATION)

    gap_seconds = (col("micros") - lag("micros").over(route_window)) / 1e6
    max_gap_seconds = LOOKBACK.total_seconds()
    previous_level = when(
        gap_seconds <= max_gap_seconds, lag("profit_level").over(route_window)
    )
    return (
        with_overlapping_blocks(
            opportunities, "ts", behind=LOOKBACK, ahead=LATEST, width=15 * MINUTE
        )
        .withColumns(
            {f"pair_rows_{n}s": trailing_count(pair_window, n) for n in (15, 60)}
        )
        .withColumns(
            {
                "survived": _count_rows_between(route_window, EARLIEST, LATEST) > 0,
                "previous_profit_level": previous_level.otherwise(0.0),
                "log_pause": log1p(least(gap_seconds, lit(max_gap_seconds))),
                **{
                    f"log_rows_{n}s": log(trailing_count(route_window, n))
                    for n in (5, 15, 60)
                },
                **{
                    f"route_share_{n}s": trailing_count(route_window, n)
                    / col(f"pair_rows_{n}s")
                    for n in (15, 60)
                },
            }
        )
        .filter("is_home")
        .select("ts", "trading_pair", "survived", *FEATURES)
    )


def train(train_df: DataFrame) -> LinearModel:
    """Fit a logistic regression, or return a model that always predicts 0.5 for empty input."""
    if train_df.isEmpty():
        return LinearModel(0.0, {})
    # With so few features, IRLS needs about five passes versus twenty for a gradient-based solver.
    estimator = GeneralizedLinearRegression(family="binomial", regParam=1e-3, tol=1e-2)
    return LinearModel.fit(
        estimator, train_df, FEATURES, col("survived").cast("double")
    )


def survival_probability(spark: SparkSession, model_dir: str) -> Column:
    """Return the saved model's survival probability for rows produced by `examples`.

    The regression is overconfident when extrapolating to routes busier than any in the training
    data, so those predictions are shrunk towards the training survival rate.
    """
    probability = 1 / (
        1 + exp(-LinearModel.load(spark, f"{model_dir}/weights").score())
    )
    train_stats = load_metrics(spark, f"{model_dir}/experience")
    if train_stats["share"] is None:
        return probability
    excess_density = greatest(
        lit(0.0), *(col(name) - train_stats[name] for name in _DENSITY_FEATURES)
    )
    model_weight = exp(-_EXTRAPOLATION_PENALTY * excess_density)
    return model_weight * probability + (1 - model_weight) * train_stats["share"]


def predict_survival(
    history: DataFrame, train_before: datetime, model_dir: str
) -> DataFrame:
    """Train on the rows before `train_before` and score the rest with the saved model.

    Saves the `weights`, training statistics (`experience`) and held-out `errors` to `model_dir`.
    Errors are reported for the model and a baseline that predicts the training survival rate.
    """
    spark = history.sparkSession
    labelled_df = materialize(examples(history), "examples")
    is_training = col("ts") < timestamp_literal(train_before)
    is_label_known = col("ts") + LATEST < timestamp_literal(train_before)
    train(labelled_df.filter(is_label_known)).save(spark, f"{model_dir}/weights")
    label = col("survived").cast("double")
    train_rate, test_rate = (
        avg(when(in_split, label)) for in_split in (is_training, ~is_training)
    )
    max_densities = (F.max(name).alias(name) for name in _DENSITY_FEATURES)
    train_stats = (
        labelled_df.filter(is_training)
        .agg(train_rate.alias("share"), *max_densities)
        .first()
    )
    save_metrics(spark, f"{model_dir}/experience", train_stats.asDict())

    scored_df = labelled_df.withColumn(
        "probability", survival_probability(spark, model_dir)
    )
    report_error_metrics(
        scored_df,
        f"{model_dir}/errors",
        model_mean_squared_error=avg(
            when(~is_training, (col("probability") - label) ** 2)
        ),
        baseline_mean_squared_error=train_rate * train_rate
        + test_rate * (1 - 2 * train_rate),
    )
    return scored_df.filter(~is_training).select(
        "ts", "trading_pair", "survived", "probability"
    )
