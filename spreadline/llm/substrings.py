"""Remove passages that occur earlier in the corpus, using Aho-Corasick exact substring matching.

1. Fingerprint the word windows and match each to an earlier duplicate, if there is one; see
   `recurrences`.
2. Merge consecutive matches and extract their words from the source document. These are the
   repeated passages.
3. Hash-partition the corpus into shards. Each shard compiles its repeated passages into automata
   and scans all of its documents with them. Only byte-exact matches are removed.
"""

import math
from collections.abc import Iterator
from itertools import chain, islice, pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, lit, pmod, xxhash64

from spreadline.llm.batches import (
    columns,
    counts_to_offsets,
    run_starts,
    iter_run_bounds,
    expand_counts,
)
from spreadline.llm.frames import deduplicate_by_id, settle, text_bytes
from spreadline.llm.recurrences import match_windows
from spreadline.llm.words import WordBatch, split_words

# The automaton is slow on long, repetitive patterns, so passages are split at this many windows.
_PASSAGE_WINDOWS = 100
_AUTOMATON_BYTES = 1 << 20
_OCCURRENCE_BATCH_SIZE = 1 << 18

_PASSAGE_SCHEMA = "doc_id long, source_id long, source_start long, passage binary"
_RESULT_SCHEMA = """
    doc_id long, text binary, n_words long, n_removed long,
    removed array<struct<start long, end long>>
"""


def remove_repeated_passages(
    docs: DataFrame,
    window: int = 20,
    *,
    keep_layout: bool = True,
    shard_bytes: int = 1 << 20,
    crowded_from: int = 256,
) -> DataFrame:
    """Remove every span of `window` words that also occurs at an earlier start position.

    Words are split on ASCII whitespace and compared exactly. Earlier means a smaller `doc_id`, or
    a smaller word offset in the same document; windows are matched against the original input.

    Returns one row per document: `doc_id`, the remaining `text`, `n_words` (before removal),
    `n_removed`, and the `removed` word spans (zero-based, end-exclusive). Whitespace is preserved
    if `keep_layout` is true; otherwise the remaining words are joined by single spaces.
    `shard_bytes` and `crowded_from` (the hot anchor threshold) affect only partitioning.

    Null text is treated as empty. No words are removed from texts shorter than one window, and
    long texts are never truncated. Rows with a null id are dropped, and duplicate ids keep the
    maximum text. Other columns are ignored, and empty input returns an empty DataFrame.
    """
    if window < 1:
        raise ValueError("a window needs at least one word")
    texts = deduplicate_by_id(docs, "doc_id", "text").select("doc_id", text_bytes())
    matches = settle(match_windows(texts, window, crowded_from), "matches")
    num_shards = math.ceil(
        (texts.agg(F.sum(length("text") + 64)).first()[0] or 1) / shard_bytes
    )

    def group_by_shard(df: DataFrame, key: str) -> GroupedData:
        return df.withColumn("shard", pmod(xxhash64(key), lit(num_shards))).groupBy(
            "shard"
        )

    # Both cogroups reuse the same shuffle of the texts.
    passages = (
        group_by_shard(texts, "doc_id")
        .cogroup(group_by_shard(matches, "source_id"))
        .applyInArrow(
            lambda left, right: _extract_passages(left, right, window), _PASSAGE_SCHEMA
        )
    )
    return (
        group_by_shard(texts, "doc_id")
        .cogroup(group_by_shard(passages, "doc_id"))
        .applyInArrow(
            lambda left, right: _deduplicate_shard(left, right, keep_layout),
            _RESULT_SCHEMA,
        )
        .withColumn("text", col("text").cast("string"))
    )


def _extract_passages(docs: pa.Table, matches: pa.Table, window: int) -> pa.Table:
    """Merge consecutive matches into passages and extract their text from the source `docs`."""
    doc_id, start, window_counts, source_id, source_start = (
        values.astype(np.int64)
        for values in columns(
            matches, "doc_id", "start", "windows", "source_id", "source_start"
        )
    )
    order = np.lexsort((start, doc_id, source_id))
    window_offsets = counts_to_offsets(window_counts[order])
    run_offsets = run_starts(
        doc_id[order],
        start[order] - window_offsets[:-1],
        source_id[order],
        source_start[order] - window_offsets[:-1],
    )
    run_lengths = np.diff(window_offsets[run_offsets], append=window_offsets[-1])

    run_idx, chunk_idx = expand_counts(-(-run_lengths // _PASSAGE_WINDOWS))
    match_idx = order[run_offsets[run_idx]]
    chunk_offset = chunk_idx * _PASSAGE_WINDOWS
    word_counts = (
        np.minimum(run_lengths[run_idx] - chunk_offset, _PASSAGE_WINDOWS) + window - 1
    )

    docs = docs.filter(np.isin(docs["doc_id"].to_numpy(), source_id)).sort_by("doc_id")
    words = split_words(docs["text"].to_pylist())
    joined_text, space_offsets = words.spaced()
    source_idx = np.searchsorted(docs["doc_id"].to_numpy(), source_id[match_idx])
    start_word = words.first[source_idx] + source_start[match_idx] + chunk_offset
    byte_ranges = zip(
        space_offsets[start_word].tolist(),
        space_offsets[start_word + word_counts].tolist(),
    )
    return pa.table(
        {
            "doc_id": doc_id[match_idx],
            "source_id": source_id[match_idx],
            "source_start": source_start[match_idx] + chunk_offset,
            "passage": pa.array(
                [joined_text[left : right + 1] for left, right in byte_ranges],
                pa.binary(),
            ),
        }
    )


def _iter_occurrences(
    joined_text: bytes, passages: list[bytes]
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the passage index, first byte and last byte of all occurrences in bounded batches."""
    haystack = joined_text.decode("latin-1")
    sizes = np.array([len(passage) for passage in passages], np.int64)
    for start, end in iter_run_bounds(
        counts_to_offsets(sizes)[:-1] // _AUTOMATON_BYTES
    ):
        automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for i in range(start, end):
            automaton.add_word(passages[i].decode("latin-1"), i)
        automaton.make_automaton()
        match_iter = chain.from_iterable(automaton.iter(haystack))
        while len(
            batch := np.fromiter(
                islice(match_iter, 2 * _OCCURRENCE_BATCH_SIZE), np.int64
            )
        ):
            last_byte, passage_idx = batch[::2], batch[1::2]
            yield passage_idx, last_byte - sizes[passage_idx] + 1, last_byte


def _duplicate_word_mask(
    doc_id: np.ndarray,
    words: WordBatch,
    joined_text: bytes,
    space_offsets: np.ndarray,
    passages: pa.Table,
) -> np.ndarray:
    """Return a mask of the words covered by a passage occurrence that starts after its source."""
    earliest = (
        passages.sort_by([("source_id", "ascending"), ("source_start", "ascending")])
        .group_by("passage", use_threads=False)
        .aggregate([("source_id", "first"), ("source_start", "first")])
    )
    source_id, source_start = columns(earliest, "source_id_first", "source_start_first")

    # Words in [i, span_ends[i]) are covered by a duplicate occurrence that starts at word i.
    span_ends = np.zeros(len(words.start), np.int64)
    for passage_idx, first_byte, last_byte in _iter_occurrences(
        joined_text, earliest["passage"].to_pylist()
    ):
        start = np.searchsorted(space_offsets, first_byte)
        end = np.searchsorted(space_offsets, last_byte)
        doc_idx = words.text_of(start)
        is_after_source = np.where(
            doc_id[doc_idx] == source_id[passage_idx],
            start - words.first[doc_idx] > source_start[passage_idx],
            doc_id[doc_idx] > source_id[passage_idx],
        )
        is_duplicate = is_after_source & (end <= words.first[doc_idx + 1])
        np.maximum.at(span_ends, start[is_duplicate], end[is_duplicate])
    return np.maximum.accumulate(span_ends) > np.arange(len(span_ends))


def _deduplicate_shard(
    docs: pa.Table, passages: pa.Table, keep_layout: bool
) -> pa.Table:
    doc_id = docs["doc_id"].to_numpy()
    texts = docs["text"].to_pylist()
    words = split_words(texts)
    joined_text, space_offsets = words.spaced()
    is_removed = _duplicate_word_mask(
        doc_id, words, joined_text, space_offsets, passages
    )

    removed_idx = np.flatnonzero(is_removed)
    doc_idx = words.text_of(removed_idx)
    run_offsets = run_starts(doc_idx, removed_idx - np.arange(len(removed_idx)))
    span_starts = removed_idx[run_offsets]
    span_lengths = np.diff(run_offsets, append=len(removed_idx))
    doc_span_offsets = np.searchsorted(span_starts, words.first)
    if keep_layout:
        deduped_texts = _remove_spans(
            texts, words, span_starts, span_starts + span_lengths, doc_span_offsets
        )
    else:
        deduped_texts = _join_kept_words(
            joined_text, space_offsets, ~is_removed, words.first
        )

    start = span_starts - words.first[doc_idx[run_offsets]]
    spans = pa.StructArray.from_arrays([start, start + span_lengths], ["start", "end"])
    return pa.table(
        {
            "doc_id": doc_id,
            "text": pa.array(deduped_texts, pa.binary()),
            "n_words": words.counts(),
            "n_removed": np.diff(counts_to_offsets(span_lengths)[doc_span_offsets]),
            "removed": pa.ListArray.from_arrays(
                doc_span_offsets.astype(np.int32), spans
            ),
        }
    )


def _remove_spans(
    texts: list[bytes],
    words: WordBatch,
    span_starts: np.ndarray,
    span_ends: np.ndarray,
    doc_span_offsets: np.ndarray,
) -> list[bytes]:
    """Remove word spans, including their trailing whitespace, from the texts."""
    byte_ranges = np.stack(
        [words.start[span_starts], np.append(words.start, len(words.data))[span_ends]],
        axis=1,
    )
    deduped_texts, position = [], 1
    for text, (low, high) in zip(texts, pairwise(doc_span_offsets)):
        bounds = [
            position,
            *byte_ranges[low:high].ravel().tolist(),
            position + len(text),
        ]
        deduped_texts.append(
            b"".join(words.data[a:b] for a, b in zip(bounds[::2], bounds[1::2]))
        )
        position += len(text) + 1
    return deduped_texts


def _join_kept_words(
    joined_text: bytes,
    space_offsets: np.ndarray,
    keep_mask: np.ndarray,
    doc_word_offsets: np.ndarray,
) -> list[bytes]:
    sizes = np.diff(space_offsets)
    kept_bytes = np.frombuffer(joined_text, np.uint8)[:-1][
        np.repeat(keep_mask, sizes)
    ].tobytes()
    bounds = counts_to_offsets(sizes * keep_mask)[doc_word_offsets]
    return [kept_bytes[left + 1 : right] for left, right in pairwise(bounds)]
