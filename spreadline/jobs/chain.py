"""End-to-end batch pipeline from raw responses to the exchange report."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from spreadline.defaults import DETECTION_THRESHOLD_PCT
from spreadline.jobs import collect
from spreadline.operators import cache, detection, performance
from spreadline.sources.stores import CacheTable, HistoryTable


def run_all(
    spark: SparkSession,
    data_dir: str,
    out_dir: str,
    threshold: float = DETECTION_THRESHOLD_PCT,
) -> DataFrame:
    """Reset the stores, publish snapshots, detect opportunities and build the exchange report.

    Writes the `topic`, `history` and `cache` folders under `out_dir`. Each stage reads the previous
    stage's output, and a failure in any stage aborts the run.
    """
    history = HistoryTable(spark, f"{out_dir}/history")
    cache_table = CacheTable(spark, f"{out_dir}/cache")
    history.reset()
    cache_table.reset()

    published = collect.publish(spark, data_dir, f"{out_dir}/topic")
    messages = published.select("message_id", "arrived_at", "message")
    history.replace(detection.detect_per_pool(messages, threshold), cluster=False)
    stored = history.opportunities()
    entries = cache.build_cache_records(
        stored.filter(cache.meets_cache_threshold()), col("ts")
    )
    cache_table.replace(entries, cluster=False)
    return performance.build_overall_report(stored)
