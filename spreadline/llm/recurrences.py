"""Match each word window to an earlier window with the same fingerprint.

Windows are shuffled by their anchor (minimizer), the minimum hash of their word n-grams. Duplicate
windows share an anchor. So do most adjacent windows, which are therefore packed into a single
shuffle record.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from spreadline.llm.batches import (
    BroadcastValue,
    columns,
    run_starts,
    expand_counts,
    iter_text_slices,
)
from spreadline.llm.words import sliding_hashes, sliding_minimum, split_words

# Caps the broadcast array of hot anchors at 8 MiB. It affects load balancing only, never results.
MAX_HOT_ANCHORS = 1 << 20

_ANCHOR_WORDS = 5
_MATCH_SCHEMA = "doc_id long, start int, windows int, source_id long, source_start int"
_SHUFFLE_SCHEMA = f"route int, doc_id long, start int, fingerprints binary, match struct<{_MATCH_SCHEMA}>"


class _Windows(NamedTuple):
    route: np.ndarray
    fingerprint: np.ndarray
    doc_id: np.ndarray
    start: np.ndarray

    def take(self, indexer: np.ndarray) -> "_Windows":
        return self._make(values[indexer] for values in self)


def match_windows(
    texts: DataFrame, window: int, hot_anchor_threshold: int
) -> DataFrame:
    """Match every repeat of a window in (`doc_id`, `text` as bytes) to an earlier occurrence.

    Each row means that `windows` consecutive windows starting at word `start` of `doc_id` equal
    the earlier ones starting at word `source_start` of `source_id`. An anchor shared by at least
    `hot_anchor_threshold` distinct runs of windows is a hot key, so its windows are shuffled
    individually by fingerprint to avoid skew.
    """
    hot_anchor_counts = (
        texts.mapInArrow(
            partial(_find_frequent_anchors, window=window),
            "anchor long, stretches long",
        )
        .groupBy("anchor")
        .agg(F.sum("stretches").alias("stretches"))
        .filter(col("stretches") >= hot_anchor_threshold)
        .orderBy(desc("stretches"), "anchor")
        .limit(MAX_HOT_ANCHORS)
    )
    hot_anchors = BroadcastValue(
        texts.sparkSession, np.sort(hot_anchor_counts.toArrow()["anchor"].to_numpy())
    )
    # Sort so that a retried task produces the same slices and therefore the same shuffle records.
    return (
        texts.sortWithinPartitions("doc_id")
        .mapInArrow(
            partial(_emit_shuffle_records, window=window, crowded=hot_anchors),
            _SHUFFLE_SCHEMA,
        )
        .repartition("route")
        .sortWithinPartitions("route")
        .mapInArrow(_match_shuffled_windows, _MATCH_SCHEMA)
    )


def _extract_windows(batch: pa.RecordBatch, window: int) -> _Windows:
    words = split_words(batch["text"].to_pylist())
    ngram_size = min(_ANCHOR_WORDS, window)
    hashes = words.hashes()
    anchors = sliding_minimum(
        sliding_hashes(hashes, ngram_size), window - ngram_size + 1
    )
    doc_idx, start = expand_counts(np.maximum(words.counts() - window + 1, 0))
    word_idx = words.first[doc_idx] + start
    return _Windows(
        anchors.view(np.int64)[word_idx],
        sliding_hashes(hashes, window).view(np.int64)[word_idx],
        batch["doc_id"].to_numpy()[doc_idx],
        start.astype(np.int32),
    )


def _match_duplicates(windows: _Windows) -> tuple[pa.RecordBatch, _Windows]:
    """Match each window to its previous occurrence; return the matches and unmatched windows."""
    order = np.argsort(windows.fingerprint)
    equals_next = np.diff(windows.fingerprint[order]) == 0
    has_duplicate = np.zeros(len(order), bool)
    has_duplicate[order[1:][equals_next]] = has_duplicate[order[:-1][equals_next]] = (
        True
    )
    duplicates = windows.take(has_duplicate)
    order = np.flatnonzero(has_duplicate)[
        np.lexsort((duplicates.start, duplicates.doc_id, duplicates.fingerprint))
    ]
    is_repeat = np.diff(windows.fingerprint[order]) == 0

    prev_idx = np.full(len(has_duplicate), -1)
    prev_idx[order[1:][is_repeat]] = order[:-1][is_repeat]
    repeats = windows.take(prev_idx >= 0)
    sources = windows.take(prev_idx[prev_idx >= 0])
    row_idx = np.arange(len(repeats.start))
    run_offsets = run_starts(
        repeats.doc_id, repeats.start - row_idx, sources.doc_id, sources.start - row_idx
    )
    matches = {
        "doc_id": repeats.doc_id[run_offsets],
        "start": repeats.start[run_offsets],
        "windows": np.diff(run_offsets, append=len(row_idx)).astype(np.int32),
        "source_id": sources.doc_id[run_offsets],
        "source_start": sources.start[run_offsets],
    }
    return pa.record_batch(matches), windows.take(prev_idx < 0)


def _window_run_starts(windows: _Windows) -> np.ndarray:
    return run_starts(
        windows.route, windows.doc_id, windows.start - np.arange(len(windows.start))
    )


def _find_frequent_anchors(
    batches: Iterable[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    for batch in iter_text_slices(batches):
        _, unmatched = _match_duplicates(_extract_windows(batch, window))
        anchors, run_counts = np.unique(
            unmatched.route[_window_run_starts(unmatched)], return_counts=True
        )
        yield pa.record_batch({"anchor": anchors, "stretches": run_counts}).filter(
            run_counts > 2
        )


def _emit_shuffle_records(
    batches: Iterable[pa.RecordBatch], window: int, crowded: BroadcastValue
) -> Iterator[pa.RecordBatch]:
    """Emit shuffle records, matching map-side first so each slice emits a distinct window once."""
    hot_anchors = crowded.get()
    for batch in iter_text_slices(batches):
        matches, unmatched = _match_duplicates(_extract_windows(batch, window))
        if len(hot_anchors):
            candidates = hot_anchors.take(
                np.searchsorted(hot_anchors, unmatched.route), mode="clip"
            )
            np.copyto(
                unmatched.route,
                unmatched.fingerprint,
                where=candidates == unmatched.route,
            )

        run_offsets = _window_run_starts(unmatched)
        byte_offsets = 8 * np.append(run_offsets, len(unmatched.start)).astype(np.int32)
        buffers = [
            None,
            pa.py_buffer(byte_offsets),
            pa.py_buffer(unmatched.fingerprint),
        ]
        match_structs = matches.to_struct_array()
        yield pa.record_batch(
            {
                "route": unmatched.route[run_offsets].astype(np.int32),
                "doc_id": unmatched.doc_id[run_offsets],
                "start": unmatched.start[run_offsets],
                "fingerprints": pa.Array.from_buffers(
                    pa.binary(), len(run_offsets), buffers
                ),
                "match": pa.nulls(len(run_offsets), match_structs.type),
            }
        )
        yield pa.record_batch(
            {
                "route": matches["doc_id"].to_numpy().astype(np.int32),
                "doc_id": matches["doc_id"],
                "start": matches["start"],
                "fingerprints": pa.repeat(b"", len(matches)),
                "match": match_structs,
            }
        )


def _match_shuffled_windows(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Match batch by batch, carrying over only the current shuffle key's unmatched windows."""
    carryover = []
    for batch in batches:
        yield pa.RecordBatch.from_struct_array(batch["match"].drop_null())
        shuffle_key, doc_id, start, packed = columns(
            batch, "route", "doc_id", "start", "fingerprints"
        )
        row_idx, window_idx = expand_counts(
            pc.binary_length(batch["fingerprints"]).to_numpy() // 8
        )
        fingerprints = np.frombuffer(b"".join(packed), np.int64)
        incoming = (
            shuffle_key[row_idx],
            fingerprints,
            doc_id[row_idx],
            start[row_idx] + window_idx.astype(np.int32),
        )
        matches, unmatched = _match_duplicates(
            _Windows(*map(np.concatenate, zip(*carryover, incoming)))
        )
        carryover = [unmatched.take(unmatched.route == shuffle_key[-1])]
        yield matches
