"""Merge-on-read Parquet upserts: writes add subfolders, and reads take the latest row per key."""

import time
import uuid
from collections import deque
from collections.abc import Callable, Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by, struct, substring_index
from pyspark.sql.types import StructType

from spreadline.functions.times import timestamp_literal
from spreadline.sources.files import Location
from spreadline.sources.literal import create_literal_df
from spreadline.sources.versions import (
    Commit,
    Version,
    get_latest_version,
    publish_version,
)

# Number of same-level commits that are compacted into one commit of the next level. This keeps the
# number of folders a read must open logarithmic in the number of writes.
FOLD_EVERY = 16
# How long a writer retains its own superseded folders, since readers may still be using them.
RETENTION = timedelta(minutes=30)

RowFilter = Callable[[DataFrame], DataFrame]


def list_superseded_folders(spark: SparkSession, path: str) -> list[str]:
    """List commit folders that new reads no longer use, such as those left by earlier runs."""
    folder = Location(spark, path)
    version = get_latest_version(folder)
    stale = set(folder.names("commit=*")) - {commit.name for commit in version.commits}
    return [
        (folder / name).path
        for name in sorted(stale)
        if name < _commit_prefix(version.number + 1)
    ]


def _commit_prefix(version_num: int) -> str:
    return f"commit={version_num:012d}"


class KeyedTable:
    """A table with one row per key, supporting a single writer and concurrent readers.

    Data files are immutable, so `read` returns a stable snapshot, upsert cost scales with the
    batch size rather than the table size, and failed writes are never visible.
    """

    partition_columns: tuple[str, ...] = ()

    def __init__(self, spark: SparkSession, path: str, schema: str, key: Sequence[str]):
        self.spark = spark
        self.folder = Location(spark, path)
        self.schema = StructType.fromDDL(schema)
        self.key = list(key)
        self._own: set[Location] = set()
        self._retired: deque[tuple[float, Location]] = deque()

    def exists(self) -> bool:
        """Return whether the table has a published version."""
        return get_latest_version(self.folder).number > 0

    def note(self) -> dict:
        """Return the metadata recorded with the latest write."""
        return get_latest_version(self.folder).note

    def has_batch(self, batch_id: int) -> bool:
        """Return whether the `batch` metadata shows this or a later micro-batch as committed."""
        return self.note().get("batch", -1) >= batch_id

    def read(self, row_filter: RowFilter = lambda df: df) -> DataFrame:
        """Return the latest row per key. `row_filter` may drop entire keys before the merge."""
        return self._merged(get_latest_version(self.folder).commits, row_filter)

    def upsert(self, df: DataFrame, **metadata) -> None:
        """Insert or replace whole rows. Keys in `df` must be non-null and unique."""
        version_num, commits, _ = get_latest_version(self.folder)
        commits.append(self._write(self._conform(df), version_num + 1))
        self._publish(
            Version(version_num + 1, self._folded(commits, version_num + 1), metadata)
        )

    def replace(self, df: DataFrame, *, cluster: bool = True, **metadata) -> None:
        """Atomically overwrite the table with `df`.

        `cluster` range-partitions the rows by key first, which lets reads skip whole files.
        """
        version_num = get_latest_version(self.folder).number + 1
        df = self._conform(df)
        commit = self._write(self._clustered(df) if cluster else df, version_num)
        self._publish(Version(version_num, [commit._replace(level=None)], metadata))

    def reset(self, **metadata) -> None:
        """Truncate the table by publishing an empty version."""
        self._publish(Version(get_latest_version(self.folder).number + 1, [], metadata))

    def compact(self) -> None:
        """Rewrite the table as a single clustered commit, so that reads need no merge."""
        self.replace(self.read(), **self.note())

    def _conform(self, df: DataFrame) -> DataFrame:
        return df.select(
            *(col(field.name).cast(field.dataType) for field in self.schema)
        )

    def _order(self) -> list[Column]:
        return [col(name) for name in self.key]

    def _clustered(self, df: DataFrame) -> DataFrame:
        return df.repartitionByRange(*self._order())

    def _write(self, df: DataFrame, version_num: int) -> Commit:
        name = f"{_commit_prefix(version_num)}-{uuid.uuid4().hex[:8]}"
        writer = df.sortWithinPartitions(*self._order()).write
        writer.partitionBy(*self.partition_columns).parquet((self.folder / name).path)
        self._own.add(self.folder / name)
        return Commit(name, 0, None)

    def _folded(
        self,
        commits: list[Commit],
        version_num: int,
        row_filter: RowFilter = lambda df: df,
    ) -> list[Commit]:
        while (
            len(commits) >= FOLD_EVERY
            and commits[-FOLD_EVERY].level == commits[-1].level
        ):
            commits, to_merge = commits[:-FOLD_EVERY], commits[-FOLD_EVERY:]
            name, *_ = self._write(
                self._clustered(row_filter(self._merged(to_merge))), version_num
            )
            max_timestamp = max(commit.newest or "" for commit in to_merge) or None
            commits.append(Commit(name, to_merge[0].level + 1, max_timestamp))
        return commits

    def _publish(self, version: Version) -> None:
        """Publish a version, and delete this writer's superseded files once past `RETENTION`."""
        manifest = publish_version(self.folder, version)
        active = {self.folder / commit.name for commit in version.commits}
        now = time.monotonic()
        self._retired.extend((now, location) for location in self._own - active)
        self._own = self._own & active | {manifest}
        while self._retired and self._retired[0][0] + RETENTION.total_seconds() <= now:
            self._retired.popleft()[1].discard()

    def _scan(self, commits: Sequence[Commit]) -> DataFrame:
        schema = StructType(list(self.schema)).add("commit", "string")
        if not commits:
            return create_literal_df(self.spark, schema)
        reader = self.spark.read.schema(schema).option("basePath", self.folder.path)
        return reader.parquet(*((self.folder / commit.name).path for commit in commits))

    def _merged(
        self, commits: list[Commit], row_filter: RowFilter = lambda df: df
    ) -> DataFrame:
        """Return the latest row per key. The base commit is large, so it is only anti-joined."""
        columns = self.schema.names
        base_df = row_filter(self._scan(commits[:1])).select(*columns)
        if len(commits) <= 1:
            return base_df
        delta_df = row_filter(self._scan(commits[1:]))
        if len(commits) > 2:
            values = struct(*(name for name in columns if name not in self.key))
            latest_df = delta_df.groupBy(*self.key).agg(
                max_by(values, "commit").alias("newest")
            )
            delta_df = latest_df.select(*self.key, "newest.*")
        return delta_df.select(*columns).unionByName(
            base_df.join(delta_df, self.key, "left_anti")
        )


class ExpiringTable(KeyedTable):
    """A keyed table that evicts expired rows on write.

    A key's timestamp must not decrease between writes. Expired rows are only removed when their
    whole commit expires or is compacted, so reads must still filter by time.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str],
        time_column: str,
    ):
        super().__init__(spark, path, schema, key)
        self.time_column = time_column

    def advance(
        self,
        df: DataFrame,
        cutoff: datetime,
        newest: datetime | None = None,
        **metadata,
    ) -> None:
        """Upsert `df` and expire rows older than `cutoff`.

        `newest` is the maximum timestamp in `df`, if the caller already knows it.
        """
        newest = newest or df.agg(F.max(self.time_column)).first()[0]
        version_num, commits, _ = get_latest_version(self.folder)
        commits = _filter_unexpired_commits(commits, cutoff)
        drop_expired = self._from(cutoff)
        if newest is not None and newest >= cutoff:
            commit = self._write(drop_expired(self._conform(df)), version_num + 1)
            commits.append(commit._replace(newest=newest.isoformat()))
        self._publish(
            Version(
                version_num + 1,
                self._folded(commits, version_num + 1, drop_expired),
                metadata,
            )
        )

    def read_since(self, cutoff: datetime) -> DataFrame:
        """Return the current rows at or after `cutoff`, skipping commits that end before it."""
        commits = _filter_unexpired_commits(
            get_latest_version(self.folder).commits, cutoff
        )
        return self._merged(commits, self._from(cutoff))

    def writes_since(self, cutoff: datetime) -> DataFrame:
        """Like `read_since`, but skip the merge and its shuffle, and add `write_number`."""
        df = self._scan(
            _filter_unexpired_commits(get_latest_version(self.folder).commits, cutoff)
        )
        write_number = substring_index("commit", "-", 1).cast("long")
        return (
            self._from(cutoff)(df)
            .withColumn("write_number", write_number)
            .drop("commit")
        )

    def _from(self, cutoff: datetime) -> RowFilter:
        return lambda df: df.filter(col(self.time_column) >= timestamp_literal(cutoff))


def _filter_unexpired_commits(commits: list[Commit], cutoff: datetime) -> list[Commit]:
    return [
        commit
        for commit in commits
        if commit.newest is None or commit.newest >= cutoff.isoformat()
    ]
