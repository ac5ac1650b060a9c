"""Utilities for processing Arrow batches inside Spark tasks."""

import pickle
from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import SparkSession

SLICE_BYTES = 2 << 20


class BroadcastValue:
    """A bounded-size broadcast value, unpickled once per Python worker and cached across tasks."""

    def __init__(self, spark: SparkSession, value):
        self._box = spark.sparkContext.broadcast({"pickled": cloudpickle.dumps(value)})

    def get(self):
        """Return this worker's copy of the value, unpickling it on first access."""
        cache = self._box.value
        if "value" not in cache:
            cache["value"] = pickle.loads(cache.pop("pickled"))
        return cache["value"]


def run_starts(*keys: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive rows with equal `keys`."""
    is_run_start = np.zeros(len(keys[0]), bool)
    is_run_start[:1] = True
    for key in keys:
        is_run_start[1:] |= key[1:] != key[:-1]
    return np.flatnonzero(is_run_start)


def iter_run_bounds(*keys: np.ndarray) -> Iterator[tuple[int, int]]:
    """Iterate over the [start, end) bounds of each run of consecutive rows with equal `keys`."""
    return pairwise([*run_starts(*keys).tolist(), len(keys[0])])


def expand_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand group sizes into each item's group index and its position within that group."""
    group_ids = np.repeat(np.arange(len(counts)), counts)
    return group_ids, np.arange(len(group_ids)) - np.repeat(
        np.cumsum(counts) - counts, counts
    )


def counts_to_offsets(counts: np.ndarray | list[int]) -> np.ndarray:
    """Convert lengths to start offsets, with the total length as the last element."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def split_buffer(
    data: bytes | bytearray | np.ndarray, offsets: np.ndarray
) -> pa.LargeBinaryArray:
    """Split a buffer at ascending `offsets` into a binary array, without copying the data."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def columns(batch: pa.RecordBatch | pa.Table, *names: str) -> list[np.ndarray]:
    """Return the named columns as NumPy arrays."""
    return [batch[name].to_numpy(zero_copy_only=False) for name in names]


def iter_text_slices(batches: Iterable, max_bytes: int = SLICE_BYTES) -> Iterator:
    """Split batches at row boundaries into slices with about `max_bytes` of `text` each."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).to_numpy(zero_copy_only=False)
        for start, end in iter_run_bounds(counts_to_offsets(sizes)[:-1] // max_bytes):
            yield batch.slice(start, end - start)


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], min_rows: int
) -> Iterator[pa.RecordBatch]:
    """Concatenate consecutive batches so that all but the last have at least `min_rows` rows."""
    pending, num_rows = [], 0
    for batch in batches:
        pending.append(batch)
        if (num_rows := num_rows + len(batch)) >= min_rows:
            yield pa.concat_batches(pending)
            pending, num_rows = [], 0
    if pending:
        yield pa.concat_batches(pending)


def iter_groups(
    batches: Iterable[pa.RecordBatch], *keys: str
) -> Iterator[pa.RecordBatch]:
    """Yield one batch per group. The input must be sorted by the integer `keys`."""
    pending, current_key = [], None
    for batch in batches:
        key_columns = columns(batch, *keys)
        for start, end in iter_run_bounds(*key_columns):
            key = [column[start] for column in key_columns]
            if pending and key != current_key:
                yield pa.concat_batches(pending)
                pending = []
            current_key = key
            pending.append(batch.slice(start, end - start))
    if pending:
        yield pa.concat_batches(pending)
