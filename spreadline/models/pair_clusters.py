"""Cluster trading pairs by opportunity frequency, profit margin and route concentration."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, lit, log, stddev_pop

from spreadline.operators.opportunity_stats import ROUTE_KEY
from spreadline.operators.performance import has_valid_route
from spreadline.sources.keyed_table import KeyedTable
from spreadline.sources.scratch import materialize

FEATURES = ("log_count", "log_profit", "top_route_share")
_CENTROID_SCHEMA = "cluster_id int, pair_count bigint, " + ", ".join(
    f"{prefix}{name} double" for prefix in ("", "standardised_") for name in FEATURES
)


def pair_features(history: DataFrame) -> DataFrame:
    """Compute each pair's log row count, mean log profit and share of rows on its top route."""
    route_stats = (
        history.filter(has_valid_route() & (col("profit_pct") > 0))
        .groupBy(*ROUTE_KEY)
        .agg(count("*").alias("rows"), F.sum(log("profit_pct")).alias("log_total"))
    )
    return route_stats.groupBy("trading_pair").agg(
        log(F.sum("rows")).alias("log_count"),
        (F.sum("log_total") / F.sum("rows")).alias("log_profit"),
        (F.max("rows") / F.sum("rows")).alias("top_route_share"),
    )


def _standardise_features(features_df: DataFrame) -> dict[str, Column]:
    """Return a z-score expression per feature, skipping those constant up to rounding error."""
    moments = features_df.agg(
        *(array(avg(name), stddev_pop(name)) for name in FEATURES)
    ).first()
    return {
        name: (col(name) - mean) / stddev
        for name, (mean, stddev) in zip(FEATURES, moments)
        if (stddev or 0) > 1e-12
    }


def cluster(
    history: DataFrame, centroids_path: str, num_clusters: int = 4, seed: int = 7
) -> DataFrame:
    """Assign each pair a `cluster_id` by k-means on standardised features and save the centroids."""
    features_df = materialize(pair_features(history), "pairs")
    z_scores = _standardise_features(features_df)
    if not z_scores:
        clustered_df = features_df.withColumn("cluster_id", lit(0))
    else:
        vectors_df = features_df.withColumn(
            "features", array_to_vector(array(*z_scores.values()))
        )
        model = KMeans(
            k=num_clusters, seed=seed, tol=1e-2, predictionCol="cluster_id"
        ).fit(vectors_df)
        clustered_df = model.transform(vectors_df)

    centroids = clustered_df.groupBy("cluster_id").agg(
        count("*").alias("pair_count"),
        *(avg(name).alias(name) for name in FEATURES),
        *(
            avg(z_scores.get(name, lit(0))).alias(f"standardised_{name}")
            for name in FEATURES
        ),
    )
    table = KeyedTable(
        history.sparkSession, centroids_path, _CENTROID_SCHEMA, ["cluster_id"]
    )
    table.replace(centroids, cluster=False)
    return clustered_df.select("trading_pair", *FEATURES, "cluster_id")
