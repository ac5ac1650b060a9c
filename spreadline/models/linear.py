"""Linear models stored as a small table of weights, so that scoring is a plain column expression."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml import Estimator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, lit

from spreadline.sources.keyed_table import KeyedTable
from spreadline.sources.literal import create_literal_df

log = logging.getLogger(__name__)

_INTERCEPT = "(intercept)"


def _metrics_table(spark: SparkSession, path: str) -> KeyedTable:
    return KeyedTable(spark, path, "name string, value double", ["name"])


def save_metrics(
    spark: SparkSession, path: str, metrics: Mapping[str, float | None]
) -> None:
    """Save named numeric values, overwriting the table at `path`."""
    table = _metrics_table(spark, path)
    table.replace(
        create_literal_df(spark, table.schema, metrics.items()), cluster=False
    )


def load_metrics(spark: SparkSession, path: str) -> dict[str, float | None]:
    """Load the values written by `save_metrics`."""
    return dict(_metrics_table(spark, path).read().collect())


def report_error_metrics(
    scored_df: DataFrame, path: str, **metric_exprs: Column
) -> None:
    """Aggregate `metric_exprs` over the scored rows, log the results and save them to `path`."""
    metrics = (
        scored_df.agg(*(expr.alias(name) for name, expr in metric_exprs.items()))
        .first()
        .asDict()
    )
    log.info("held-out errors at %s: %s", path, metrics)
    save_metrics(scored_df.sparkSession, path, metrics)


@dataclass(frozen=True)
class LinearModel:
    """An intercept and one weight per feature column."""

    intercept: float
    weights: Mapping[str, float]

    @classmethod
    def fit(
        cls,
        estimator: Estimator,
        train_df: DataFrame,
        feature_cols: Sequence[str],
        label: Column,
        sample_weight: Column | float = 1.0,
    ) -> "LinearModel":
        """Fit an MLlib linear estimator. `train_df` must not be empty."""
        vector = array_to_vector(
            array(*(col(name).cast("double") for name in feature_cols))
        )
        weighted_df = train_df.select(vector, label, lit(sample_weight)).toDF(
            "features", "label", "weight"
        )
        model = estimator.setWeightCol("weight").fit(weighted_df)
        return cls(
            float(model.intercept),
            dict(zip(feature_cols, map(float, model.coefficients))),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LinearModel":
        """Load a model written by `save`."""
        weights = load_metrics(spark, path)
        return cls(weights.pop(_INTERCEPT), weights)

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the intercept and weights, overwriting any model at `path`."""
        save_metrics(spark, path, {_INTERCEPT: self.intercept, **self.weights})

    def score(self) -> Column:
        """Return the intercept plus the weighted sum of the feature columns."""
        terms = (col(name) * weight for name, weight in sorted(self.weights.items()))
        return sum(terms, lit(self.intercept))
