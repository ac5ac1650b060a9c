"""End-to-end streaming job: the collector feeds the detector, which writes history and cache."""

from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace

from pyspark.sql import SparkSession

from spreadline.sources.files import Location
from spreadline.sources.stores import open_cache, open_history
from spreadline.streaming import collector, detector
from spreadline.streaming.runtime import StreamRun


def run_system(
    spark: SparkSession,
    payloads: str,
    ticks: str,
    catalogue_dir: str,
    history: str,
    cache: str,
    out_dir: str,
    run: StreamRun,
) -> None:
    """Publish snapshots from responses and ticks, and write opportunities to history and cache.

    The first run with a checkpoint resets both stores; later runs resume. The `topic`, `quarantine`
    and `progress` folders go under `out_dir`. With a trigger interval, both stages run concurrently
    and a failure in one stops the other. On shutdown the collector stops first, and the detector
    then drains the remaining published messages.
    """
    stores = open_history(spark, history), open_cache(spark, cache)
    topic = f"{out_dir}/topic"
    setup_marker = Location(spark, run.checkpoint) / "stores-set-up"
    if not setup_marker.exists():
        for store in stores:
            store.reset()
        Location(spark, topic).make_folder()
        setup_marker.make_folder()

    run = replace(run, skip_backlog=False)
    collector_run = run.stage("collector", stop=run.stop)
    sinks = history, cache, f"{out_dir}/quarantine", f"{out_dir}/progress"

    def run_collector() -> None:
        collector.publish_snapshots(
            spark, payloads, ticks, catalogue_dir, topic, collector_run
        )

    if run.every is None:
        run_collector()
    else:
        detector_run = run.stage("detector")
        with ThreadPoolExecutor(1) as pool:
            detector_future = pool.submit(
                detector.detect, spark, topic, *sinks, detector_run
            )
            detector_future.add_done_callback(lambda _: collector_run.stop.set())
            try:
                run_collector()
            finally:
                detector_run.stop.set()
            detector_future.result()
    detector.detect(spark, topic, *sinks, replace(run.stage("detector"), every=None))
