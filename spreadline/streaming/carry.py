"""State passed from one micro-batch to the next.

Spark's custom-state operators pass all rows for a key to one Python call, which a hot pair or
collector would overwhelm. Jobs whose state is not a simple aggregate therefore run the batch
operators on each micro-batch plus a few state rows, stored as Parquet in the checkpoint. Every
batch rewrites these rows, so long-lived state belongs in a keyed table instead.
"""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from spreadline.sources.files import Location
from spreadline.sources.folders import read_folder, write_once


class BatchStateStore:
    """A job's state, versioned by batch so that a retried batch starts from the same rows."""

    def __init__(self, spark: SparkSession, checkpoint: str, schema: str):
        self.spark = spark
        self.schema = StructType.fromDDL(schema)
        self.folder = Location(spark, checkpoint) / "carried"
        self._own_saves: list[Location] = []

    def last_batch(self, before: int | None = None) -> int | None:
        """Return the latest batch ID with saved state, optionally limited to IDs below `before`."""
        batch_ids = [
            int(name.removeprefix("after=")) for name in self.folder.names("after=*")
        ]
        return max(
            (batch_id for batch_id in batch_ids if before is None or batch_id < before),
            default=None,
        )

    def after(self, batch_id: int | None) -> DataFrame:
        """Return the state saved by a batch, or an empty DataFrame if `batch_id` is None."""
        return read_folder(
            self.spark, (self.folder / f"after={batch_id}").path, self.schema
        )

    def into(self, batch_id: int) -> DataFrame:
        """Return the state that a batch starts from."""
        return self.after(self.last_batch(before=batch_id))

    def save(self, batch_id: int, *dfs: DataFrame) -> None:
        """Save state for the next batch, and delete this run's versions that no retry can need.

        Each DataFrame in `dfs` may contain a subset of the schema's columns.
        """
        name = f"after={batch_id}"
        if (self.folder / name).exists():
            return
        state_df = reduce(
            lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
        )
        write_once(state_df.to(self.schema), self.folder.path, name)
        self._own_saves.append(self.folder / name)
        if len(self._own_saves) > 2:
            self._own_saves.pop(0).discard()
