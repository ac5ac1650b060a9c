"""Spark session setup and default configuration for the jobs."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"

SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Split skewed join partitions even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Quotes are highly compressible, so even 1 MB is worth splitting across idle cores.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # Cache all generated classes of a micro-batch to avoid recompiling them in the next one.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Capturing the Python call site of every expression slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Store streaming state in RocksDB so that it does not have to fit in the executor heap.
ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(
    master: str | None = None, overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. `master` defaults to the one passed to `spark-submit`."""
    conf = SPARK_CONF | dict(overrides or {})
    builder = SparkSession.builder.appName("spreadline").config(map=conf)
    spark = (builder.master(master) if master else builder).getOrCreate()
    for key, value in _get_environment_defaults(spark).items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def is_single_machine(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.startswith("local")


def _get_environment_defaults(spark: SparkSession) -> Mapping[str, str]:
    """Return local or cluster defaults, which apply only to settings not already configured."""
    if is_single_machine(spark):
        # Streaming does not coalesce small partitions, and the default of 200 is slow locally.
        return {SHUFFLE_PARTITIONS_KEY: str(spark.sparkContext.defaultParallelism)}
    return ROCKSDB_STATE_CONF
