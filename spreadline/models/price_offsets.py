"""Estimate each exchange's price premium or discount, controlling for the pairs that it lists.

Log prices are modelled as a fixed effect per pair and minute (a *cell*) plus an offset per
exchange, with a unit ridge penalty on the offsets. A cell's optimal fixed effect is its mean
residual, so the fixed effects can be eliminated, leaving one linear equation per exchange:

    offset[e] + sum over e's cells of (offset[e] - mean offset in the cell)
              = sum over e's cells of (observation[e] - mean observation in the cell)

Cells with the same exchange set (`line_up`) have the same coefficients, so they are aggregated.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_min,
    avg,
    col,
    count,
    explode,
    lit,
    log,
    map_from_arrays,
    size,
)

from spreadline.operators.quotes import build_minute_snapshots
from spreadline.sources.literal import create_literal_df
from spreadline.sources.scratch import materialize

MAX_DIRECT_EXCHANGES = 500
"""Maximum system size to solve on the driver. Larger systems are solved iteratively on Spark."""


def estimate_exchange_offsets(quotes: DataFrame, max_ratio: float = 1.05) -> DataFrame:
    """Estimate exchange offsets in basis points from cells with max/min price at most `max_ratio`."""
    set_stats = materialize(_aggregate_by_exchange_set(quotes, max_ratio), "line-ups")
    equations = set_stats.groupBy("exchange").agg(
        F.sum("excess").alias("excess"), F.sum("cells").alias("observation_count")
    )
    equation_rows = equations.limit(MAX_DIRECT_EXCHANGES + 1).collect()
    if len(equation_rows) <= MAX_DIRECT_EXCHANGES:
        return _solve_directly(set_stats, equation_rows)
    offsets = _solve_by_conjugate_gradients(set_stats, equations)
    return offsets.join(equations, "exchange").select(
        "exchange", "offset_bps", "observation_count"
    )


def _aggregate_by_exchange_set(quotes: DataFrame, max_ratio: float) -> DataFrame:
    """Count `cells` and sum demeaned log prices (`excess`, in bps) per exchange set and exchange."""
    cells = build_minute_snapshots(quotes).filter(
        array_max("prices") <= max_ratio * array_min("prices")
    )
    log_price_sum = aggregate("prices", lit(0.0), lambda acc, price: acc + log(price))
    observations = cells.withColumn("mean", log_price_sum / size("prices")).select(
        col("exchanges").alias("line_up"),
        "mean",
        explode(map_from_arrays("exchanges", "prices")).alias("exchange", "price"),
    )
    return observations.groupBy("line_up", "exchange").agg(
        count("*").alias("cells"),
        F.sum(10_000 * (log("price") - col("mean"))).alias("excess"),
    )


def _solve_directly(set_stats: DataFrame, equations: list) -> DataFrame:
    exchange_index = {row.exchange: i for i, row in enumerate(equations)}
    cooccurrence_weights = (
        set_stats.withColumn("other", explode("line_up"))
        .groupBy("exchange", "other")
        .agg(F.sum(col("cells") / size("line_up")))
    )
    matrix = np.diag([1.0 + row.observation_count for row in equations])
    for exchange, other_exchange, weight in cooccurrence_weights.collect():
        matrix[exchange_index[exchange], exchange_index[other_exchange]] -= weight
    offsets = np.linalg.solve(matrix, [row.excess for row in equations]).tolist()
    return create_literal_df(
        set_stats.sparkSession,
        "exchange string, offset_bps double, observation_count bigint",
        [
            (row.exchange, offset, row.observation_count)
            for row, offset in zip(equations, offsets)
        ],
    )


def _solve_by_conjugate_gradients(
    set_stats: DataFrame, equations: DataFrame, tolerance: float = 1e-11
) -> DataFrame:
    """Solve with vectors stored as columns, one row per exchange, collecting only dot products."""

    def dot(df: DataFrame, left: Column, right: Column) -> float:
        return df.agg(F.sum(left * right)).first()[0]

    offset = col("offset_bps")
    residual = col("residual")
    direction = col("direction")
    preconditioned_residual = residual / (col("observation_count") + 1)
    state = materialize(
        equations.withColumns({"offset_bps": lit(0.0), "residual": col("excess")}),
        "offsets",
    ).withColumn("direction", preconditioned_residual)
    initial_error = error = dot(state, residual, preconditioned_residual)
    while error > initial_error * tolerance**2:
        joined_df = set_stats.join(state.select("exchange", "direction"), "exchange")
        set_means = joined_df.groupBy("line_up").agg(
            avg(direction * col("cells")).alias("pull")
        )
        coupling_terms = (
            set_means.withColumn("exchange", explode("line_up"))
            .groupBy("exchange")
            .agg(F.sum("pull").alias("pull"))
        )
        state = materialize(state.join(coupling_terms, "exchange"), "offsets")
        matvec = direction * (col("observation_count") + 1) - col("pull")
        step_size = error / dot(state, direction, matvec)
        state = state.withColumns(
            {
                "offset_bps": offset + step_size * direction,
                "residual": residual - step_size * matvec,
            }
        ).drop("pull")
        previous_error = error
        error = dot(state, residual, preconditioned_residual)
        state = state.withColumn(
            "direction", preconditioned_residual + error / previous_error * direction
        )
    return state.select("exchange", "offset_bps")
