"""Scratch storage that is shared by all executors and survives executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from spreadline.session import is_single_machine
from spreadline.sources.files import Location

SHARED_FOLDER_KEY = "spark.checkpoint.dir"

_SCOPE: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the configured shared folder, defaulting to the temp dir only on a single machine."""
    shared_dir = (
        spark.conf.get(SHARED_FOLDER_KEY, None) or spark.sparkContext.getCheckpointDir()
    )
    if shared_dir:
        return shared_dir
    if is_single_machine(spark):
        return f"file://{tempfile.gettempdir()}"
    raise RuntimeError(
        f"set {SHARED_FOLDER_KEY} to a folder that all executors can reach"
    )


@cache
def _generate_run_name() -> str:
    return f"spreadline-{uuid.uuid4().hex}"


def scratch_folder(spark: SparkSession, label: str) -> str:
    """Return a unique path under this run's scratch folder, which is deleted on exit."""
    name = f"{label}-{uuid.uuid4().hex}"
    if scope := _SCOPE.get():
        return f"{scope}/{name}"
    run_folder = Location(spark, get_shared_folder(spark)) / _generate_run_name()
    if not run_folder.exists():
        run_folder.make_folder()
        run_folder.discard_at_exit()
    return (run_folder / name).path


@contextmanager
def temporary_folder(spark: SparkSession, label: str) -> Iterator[str]:
    """Create a scratch folder and delete it when the context exits."""
    folder = Location(spark, scratch_folder(spark, label))
    folder.make_folder()
    try:
        yield folder.path
    finally:
        folder.discard()


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete scratch tables created in this context when it exits, for long-lived sessions.

    Write or collect any results before leaving the context.
    """
    with temporary_folder(spark, "scope") as folder:
        token = _SCOPE.set(folder)
        try:
            yield
        finally:
            _SCOPE.reset(token)


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write `rows` to a scratch table and read it back, truncating the lineage."""
    return _write_and_reload(rows, scratch_folder(rows.sparkSession, label))


class IterationResults:
    """Per-iteration results, stored as scratch tables that can also be read as a single table."""

    def __init__(self, spark: SparkSession, label: str):
        self._spark = spark
        self._folder = scratch_folder(spark, label)
        self._count = 0

    def add(self, rows: DataFrame) -> DataFrame:
        """Materialize and return the next iteration's result."""
        self._count += 1
        return _write_and_reload(rows, f"{self._folder}/{self._count}")

    def all(self) -> DataFrame:
        """Return the union of all results so far. At least one must have been added."""
        return self._spark.read.parquet(self._folder, recursiveFileLookup=True)


@contextmanager
def staged(rows: DataFrame, label: str) -> Iterator[DataFrame]:
    """Materialize `rows` temporarily, e.g. for one micro-batch, and delete the table on exit."""
    with temporary_folder(rows.sparkSession, label) as folder:
        yield _write_and_reload(rows, f"{folder}/rows")


@contextmanager
def persisted(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` for reuse within a micro-batch, and unpersist on exit."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def _write_and_reload(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
