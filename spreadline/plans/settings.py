"""Default dates and output paths for the predefined queries."""

from datetime import datetime

from pyspark.sql import SparkSession

from spreadline.sources.scratch import scratch_folder

# In order: the as-of time for reads, the hourly tick range of the archived period, the train/test
# cutoff for models, and the start and stop times of the restart simulation.
AS_OF = datetime(2025, 3, 12, 23)
FIRST_TICK = datetime(2025, 3, 10, 1)
LAST_TICK = datetime(2025, 3, 13)
TRAIN_BEFORE = datetime(2025, 3, 12)
FIRST_START = datetime(2025, 3, 11)
PLANNED_STOP = datetime(2025, 3, 12)


def resolve_output_paths(
    spark: SparkSession, out_dir: str | None, *names: str
) -> list[str]:
    """Return a path per named output under `out_dir`, defaulting to a new scratch directory."""
    base_dir = out_dir or scratch_folder(spark, "output")
    return [f"{base_dir}/{name}" for name in names]
