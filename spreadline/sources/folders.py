"""Append-only Parquet folders with idempotent writes."""

import logging
import time
import uuid
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from spreadline.sources.files import Location
from spreadline.sources.literal import create_literal_df
from spreadline.sources.scratch import staged

log = logging.getLogger(__name__)


def read_folder(spark: SparkSession, path: str, schema: str | StructType) -> DataFrame:
    """Read an output folder recursively, or return an empty DataFrame if it does not exist."""
    if not Location(spark, path).exists():
        return create_literal_df(spark, schema)
    return spark.read.schema(schema).option("recursiveFileLookup", True).parquet(path)


def append_new(
    df: DataFrame,
    path: str,
    key: Sequence[str],
    time_column: str,
    *,
    in_order: bool = False,
) -> DataFrame:
    """Append rows whose key is not already in the folder, and return the full dataset.

    Each run is atomic, idempotent and partitioned by the date of `time_column`. Only the day
    partitions being written are checked for existing keys. `in_order` writes the files in time
    order for streaming readers.
    """
    spark = df.sparkSession
    is_first_run = not Location(spark, path).names("run=*")

    def write_run(new_df: DataFrame) -> None:
        output_df = new_df.select(
            *df.columns, col(time_column).cast("date").alias("day")
        )
        output_df = (
            output_df.repartitionByRange(time_column, *key) if in_order else output_df
        )
        write_once(
            output_df, path, f"run={uuid.uuid4().hex}", by="day", in_order=in_order
        )

    if is_first_run and not in_order:
        write_run(df)
    else:
        with staged(df, "appended") as staged_df:
            write_run(
                staged_df
                if is_first_run
                else filter_new_rows(staged_df, path, key, time_column)
            )
    return read_folder(spark, path, df.schema)


def filter_new_rows(
    df: DataFrame, path: str, key: Sequence[str], time_column: str
) -> DataFrame:
    """Return the rows of `df` whose key `append_new` has not yet written to `path`."""
    day = col(time_column).cast("date")
    first_day, last_day = df.agg(F.min(day), F.max(day)).first()
    schema = StructType(list(df.schema)).add("run", "string").add("day", "date")
    existing_df = df.sparkSession.read.load(
        f"{path}/run=*", "parquet", schema, basePath=path
    )
    overlap_df = existing_df.filter(
        col("day").between(first_day, last_day) | col("day").isNull()
    )
    return df.join(overlap_df, list(key), "left_anti")


def write_once(
    df: DataFrame,
    path: str,
    name: str,
    *,
    by: str | None = None,
    in_order: bool = False,
) -> bool:
    """Atomically write `df` to the subfolder `name`. Return False if it already exists.

    Files are written to a staging folder that readers ignore, then renamed into place. `by` is an
    optional partition column. With `in_order`, streams read the files in partition order.
    """
    folder = Location(df.sparkSession, path)
    if (folder / name).exists():
        return False
    staging = folder / f"_draft-{uuid.uuid4().hex}"
    df.write.parquet(staging.path, partitionBy=by)
    if in_order:
        partitions = (
            [staging / part for part in staging.names(f"{by}=*")] if by else [staging]
        )
        if not set_increasing_mtimes(
            file for part in partitions for file in list_part_files(part)
        ):
            log.warning(
                "%s cannot keep files in order; give its readers some disorder", path
            )
    staging.move_to(folder / name)
    return True


def list_part_files(folder: Location) -> list[Location]:
    """List the Spark part files in a folder, sorted by partition index."""
    names = sorted(folder.names("part-*"), key=lambda name: int(name.split("-")[1]))
    return [folder / name for name in names]


def set_increasing_mtimes(files: Iterable[Location]) -> bool:
    """Set increasing mtimes so that streams read the files in order. Return False on failure."""
    mtime_file_pairs = enumerate(files, int(time.time() * 1000))
    return all(file.set_modified_at_ms(mtime_ms) for mtime_ms, file in mtime_file_pairs)
