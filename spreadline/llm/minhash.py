"""Detect near-duplicate documents with MinHash LSH, using odd sketches to filter candidates.

An odd sketch (Mitzenmacher, Pagh and Pham, 2014) flips one bit of a small bitmap for every MinHash
value. Values shared by two documents cancel in the XOR of their bitmaps, so the Hamming distance
measures only their differences, and is most accurate at high similarity.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    explode,
    greatest,
    length,
    lit,
    xxhash64,
)

from spreadline.llm.batches import counts_to_offsets, iter_run_bounds, iter_text_slices
from spreadline.llm.components import find_component_roots
from spreadline.llm.frames import (
    bloom_join_by_id,
    deduplicate_by_id,
    settle,
    prepare_for_skew_join,
    text_bytes,
)
from spreadline.llm.tiles import load_column, spanning_links
from spreadline.llm.words import GOLDEN_RATIO, mix_bits, sliding_hashes, split_words

NUM_PERMUTATIONS = 240
SKETCH_BITS = 512
# Maximum probability that LSH banding misses a pair exactly at the similarity threshold.
MAX_FALSE_NEGATIVE_RATE = 1e-5
# How far an estimate may fall below the threshold: five standard errors at a similarity of 0.8.
SKETCH_TOLERANCE = 0.15

_TILE_BYTES = 2 << 20
_SHINGLE_BATCH_SIZE = 4096
# Small enough for a batch's shingles to stay in the CPU cache across all permutations.
_SIGNATURE_BATCH_BYTES = 512 << 10
_SIGNATURE_SCHEMA = (
    "id long, n_shingles long, set_hash binary, bands array<long>, sketch binary"
)


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    *,
    tile_rows: int = 512,
) -> DataFrame:
    """Cluster documents (`doc_id`, `text`) by the Jaccard similarity of their shingle sets.

    Text is split on ASCII whitespace, with A-Z lowercased. A document's shingles are its distinct
    n-grams of `shingle_words` words; a shorter document forms a single shingle. Returns one row per
    document with `doc_id`, `n_shingles`, `component_id` (the smallest id in its connected component,
    over edges with similarity of at least `threshold`), and `kept` (true for that smallest id).

    Documents with identical sets are deduplicated first. The rest become candidates if they share
    an LSH bucket, are filtered by odd sketch distance, and are then verified by exact Jaccard
    similarity. Large groups are compared in tiles of up to about `tile_rows` rows per side and are
    never truncated.

    Text that is null or has no words has an empty set and matches nothing. Text of any length is
    read in full. Rows with a null id are dropped; for duplicate ids, the row with the maximum text
    value is kept. Other columns are ignored, and empty input produces empty output.
    """
    if shingle_words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "need at least one word in a shingle and a threshold in (0, 1]"
        )
    texts = deduplicate_by_id(docs, "doc_id", "text").select(
        col("doc_id").alias("id"), text_bytes()
    )
    compute_signatures = partial(
        _compute_signatures,
        shingle_words=shingle_words,
        band_rows=choose_rows_per_band(threshold),
    )
    signatures = settle(
        texts.mapInArrow(compute_signatures, _SIGNATURE_SCHEMA), "profiles"
    )
    non_empty = signatures.filter("n_shingles > 0")
    exact_duplicates = _find_exact_duplicates(non_empty)

    candidates = _find_candidate_groups(
        bloom_join_by_id(non_empty, exact_duplicates, "id", "left_anti"), tile_rows
    )
    min_similarity = Fraction(threshold).limit_denominator(10**6)
    candidates = _prune_unmatchable_candidates(
        candidates, texts, shingle_words, min_similarity
    ).drop("is_crowded")
    match_sketches = partial(
        _sketches_match,
        max_bits=expected_hamming_distance(threshold - SKETCH_TOLERANCE),
    )
    sketch_matches = _join_component_texts(
        find_component_roots(spanning_links(candidates, match_sketches)),
        texts,
        tile_rows,
    )
    verify_jaccard = partial(
        _meets_jaccard_threshold, shingle_words=shingle_words, least=min_similarity
    )
    roots = find_component_roots(spanning_links(sketch_matches, verify_jaccard))

    duplicate_roots = exact_duplicates.join(
        roots.toDF("original", "root"), "original", "left"
    ).select("id", coalesce("root", "original"))
    component_id = coalesce("root", "id")
    return signatures.join(roots.union(duplicate_roots), "id", "left").select(
        col("id").alias("doc_id"),
        "n_shingles",
        component_id.alias("component_id"),
        (component_id == col("id")).alias("kept"),
    )


def choose_rows_per_band(threshold: float) -> int:
    """Return the largest band size that meets `MAX_FALSE_NEGATIVE_RATE` at `threshold`, or 1."""
    valid_sizes = (
        rows
        for rows in range(1, NUM_PERMUTATIONS + 1)
        if (1 - threshold**rows) ** (NUM_PERMUTATIONS // rows)
        <= MAX_FALSE_NEGATIVE_RATE
    )
    return max(valid_sizes, default=1)


def expected_hamming_distance(similarity: float) -> float:
    """Return the expected Hamming distance between two odd sketches at a given similarity."""
    symmetric_diff_size = 2 * NUM_PERMUTATIONS * (1 - similarity)
    return SKETCH_BITS / 2 * (1 - math.exp(-2 * symmetric_diff_size / SKETCH_BITS))


def build_shingle_sets(texts: Sequence[bytes], shingle_words: int) -> list[np.ndarray]:
    """Return the sorted, distinct 64-bit shingle hashes for each text."""
    words = split_words(texts, lower=True)
    hashes = words.hashes()
    shingles = sliding_hashes(hashes, shingle_words)
    shingle_sets = []
    for start, end in pairwise(words.first.tolist()):
        if end - start <= shingle_words:
            shingle_sets.append(sliding_hashes(hashes[start:end], max(end - start, 1)))
        else:
            doc_shingles = np.sort(shingles[start : end - shingle_words + 1])
            shingle_sets.append(
                doc_shingles[
                    np.concatenate([[True], doc_shingles[1:] != doc_shingles[:-1]])
                ]
            )
    return shingle_sets


def compute_minhashes(shingle_sets: Sequence[np.ndarray]) -> np.ndarray:
    """Compute each non-empty set's MinHash values using `NUM_PERMUTATIONS` fixed permutations."""
    elements = np.concatenate(shingle_sets).astype(np.uint32) | 1
    starts = counts_to_offsets([len(shingles) for shingles in shingle_sets])[:-1]
    factors = _generate_salts(NUM_PERMUTATIONS).astype(np.uint32) | 1
    return np.stack(
        [np.minimum.reduceat(elements * factor, starts) for factor in factors], axis=1
    )


def odd_sketches(samples: np.ndarray) -> np.ndarray:
    """Hash each row of MinHash values into a parity bitmap stored as 64-bit words."""
    bit_idx = mix_bits(samples + _generate_salts(NUM_PERMUTATIONS)) % SKETCH_BITS
    sketches = np.zeros((len(samples), SKETCH_BITS // 64), np.uint64)
    row_idx = np.arange(len(samples))[:, None]
    np.bitwise_xor.at(sketches, (row_idx, bit_idx // 64), np.uint64(1) << bit_idx % 64)
    return sketches


def pairwise_hamming_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the Hamming distance between every pair of left and right sketches."""
    distances = np.zeros((len(left), len(right)), np.uint16)
    for left_words, right_words in zip(left.T, right.T.copy()):
        distances += np.bitwise_count(left_words[:, None] ^ right_words)
    return distances


def _generate_salts(count: int) -> np.ndarray:
    return mix_bits(np.arange(1, count + 1, dtype=np.uint64) * GOLDEN_RATIO)


def _compute_signatures(
    batches: Iterable[pa.RecordBatch], shingle_words: int, band_rows: int
) -> Iterator[pa.RecordBatch]:
    n_bands = NUM_PERMUTATIONS // band_rows
    for batch in iter_text_slices(batches, _SIGNATURE_BATCH_BYTES):
        shingle_sets = build_shingle_sets(batch["text"].to_pylist(), shingle_words)
        # Use {0} as a placeholder for empty sets; they are excluded from matching later.
        padded_sets = [
            shingles if len(shingles) else np.zeros(1, np.uint64)
            for shingles in shingle_sets
        ]
        minhashes = compute_minhashes(padded_sets)

        band_keys = np.tile(_generate_salts(n_bands), (len(shingle_sets), 1))
        for row in range(band_rows):
            band_keys = mix_bits(
                band_keys + minhashes[:, row * n_bands : (row + 1) * n_bands]
            )
        elements, starts = (
            np.concatenate(padded_sets),
            counts_to_offsets([len(shingles) for shingles in padded_sets])[:-1],
        )
        hash_sums = [
            np.add.reduceat(mix_bits(elements + salt), starts)
            for salt in _generate_salts(2)
        ]
        yield pa.record_batch(
            {
                "id": batch["id"],
                "n_shingles": [len(shingles) for shingles in shingle_sets],
                "set_hash": [pair.tobytes() for pair in np.stack(hash_sums, axis=1)],
                "bands": list(band_keys.view(np.int64)),
                "sketch": [sketch.tobytes() for sketch in odd_sketches(minhashes)],
            }
        )


def _find_exact_duplicates(signatures: DataFrame) -> DataFrame:
    """Map each duplicate `id` to `original`, the smallest id with the same shingle set."""
    hash_groups = signatures.groupBy("set_hash").agg(
        F.min("id").alias("original"), F.count("*").alias("size")
    )
    duplicate_groups = prepare_for_skew_join(
        hash_groups.filter("size > 1").drop("size")
    )
    duplicates = signatures.join(duplicate_groups, "set_hash").filter("id > original")
    return settle(duplicates.select("id", "original"), "copies")


def _find_candidate_groups(signatures: DataFrame, tile_rows: int) -> DataFrame:
    """Return the members of multi-document LSH buckets, merging buckets with identical members."""
    doc_bands = signatures.select("id", explode("bands").alias("band"))
    buckets = doc_bands.groupBy("band").agg(
        F.count("*").alias("size"), bit_xor(xxhash64("id")).alias("group")
    )
    is_oversized = (col("size") > tile_rows).alias("is_crowded")
    candidate_buckets = prepare_for_skew_join(
        buckets.filter("size > 1").select("band", "group", is_oversized)
    )
    members = doc_bands.join(candidate_buckets, "band").drop("band").distinct()
    sketches = signatures.select("id", "sketch", load_column(1 / tile_rows))
    return settle(members.join(sketches, "id"), "candidates")


def _prune_unmatchable_candidates(
    candidates: DataFrame, texts: DataFrame, shingle_words: int, least: Fraction
) -> DataFrame:
    """Prune documents from oversized buckets if they cannot reach the minimum similarity `least`.

    Boilerplate fills buckets with otherwise dissimilar documents, and comparing all pairs would
    take quadratic time. The fraction of a document's shingles that occur in any other member is an
    upper bound on its similarity, and computing it requires only one count per shingle.
    """
    oversized_members = candidates.filter("is_crowded").select("id")
    if not oversized_members.count():
        return candidates
    shingle_frequencies = bloom_join_by_id(
        texts, oversized_members.distinct(), "id"
    ).mapInArrow(
        partial(_count_shingle_frequencies, shingle_words=shingle_words),
        "shingle long, owners long, id long, size long",
    )
    unmatchable = (
        shingle_frequencies.groupBy("shingle")
        .agg(
            F.sum("owners").alias("owners"),
            F.max("id").alias("id"),
            F.max("size").alias("size"),
        )
        .filter("owners = 1")
        .groupBy("id", "size")
        .count()
        .filter(f"(size - count) * {least.denominator} < size * {least.numerator}")
        .select("id", lit(True).alias("is_crowded"))
    )
    return settle(
        candidates.join(unmatchable, ["id", "is_crowded"], "left_anti"), "candidates"
    )


def _count_shingle_frequencies(
    batches: Iterable[pa.RecordBatch], shingle_words: int
) -> Iterator[pa.RecordBatch]:
    """Yield each shingle's document frequency within each batch slice.

    Each row also has the id and shingle set size of one document that contains the shingle.
    """
    for batch in iter_text_slices(batches):
        shingle_sets = build_shingle_sets(batch["text"].to_pylist(), shingle_words)
        sizes = np.array([len(shingles) for shingles in shingle_sets])
        unique_shingles, first_idx, _, doc_counts = np.unique_all(
            np.concatenate(shingle_sets)
        )
        doc_idx = np.searchsorted(sizes.cumsum(), first_idx, side="right")
        doc_columns = {"id": batch["id"].take(doc_idx), "size": sizes[doc_idx]}
        yield pa.record_batch(
            {
                "shingle": unique_shingles.view(np.int64),
                "owners": doc_counts,
                **doc_columns,
            }
        )


def _sketches_match(
    left: pa.RecordBatch, right: pa.RecordBatch, max_bits: float
) -> np.ndarray:
    sketches = (
        np.frombuffer(b"".join(batch["sketch"].to_pylist()), np.uint64).reshape(
            len(batch), -1
        )
        for batch in (left, right)
    )
    return pairwise_hamming_distances(*sketches) <= max_bits


def _join_component_texts(
    roots: DataFrame, texts: DataFrame, tile_rows: int
) -> DataFrame:
    """Join every component member, including the root, to its text."""
    root_members = (
        roots.select("root").distinct().select(col("root").alias("id"), "root")
    )
    members = roots.union(root_members).withColumnRenamed("root", "group")
    tile_fraction = F.least(length("text") / _TILE_BYTES, lit(0.5))
    load = load_column(greatest(tile_fraction, lit(1 / tile_rows)))
    return settle(bloom_join_by_id(texts, members, "id").select("*", load), "suspects")


def _meets_jaccard_threshold(
    left: pa.RecordBatch, right: pa.RecordBatch, shingle_words: int, least: Fraction
) -> np.ndarray:
    left_sets = build_shingle_sets(left["text"].to_pylist(), shingle_words)
    right_sets = (
        left_sets
        if right is left
        else build_shingle_sets(right["text"].to_pylist(), shingle_words)
    )
    intersection_sizes = _intersection_sizes(left_sets, right_sets)
    union_sizes = (
        np.add.outer([len(s) for s in left_sets], [len(s) for s in right_sets])
        - intersection_sizes
    )
    return intersection_sizes * least.denominator >= union_sizes * least.numerator


def _intersection_sizes(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """Compute pairwise intersection sizes by multiplying incidence matrices in shingle batches."""
    shingle_sets = left + right
    shingles = np.concatenate(shingle_sets)
    order = np.argsort(shingles)
    shingles = shingles[order]
    set_idx = np.repeat(np.arange(len(shingle_sets)), [len(s) for s in shingle_sets])[
        order
    ]

    is_new = np.concatenate([[True], shingles[1:] != shingles[:-1]])
    col_idx = np.cumsum(is_new) - 1
    left_counts = np.bincount(col_idx, set_idx < len(left))
    on_both_sides = ((left_counts > 0) & (left_counts < np.bincount(col_idx)))[col_idx]
    set_idx = set_idx[on_both_sides]
    col_idx = np.cumsum(is_new[on_both_sides]) - 1

    sizes = np.zeros((len(left), len(right)), np.int64)
    for start, end in iter_run_bounds(col_idx // _SHINGLE_BATCH_SIZE):
        batch_col_idx = col_idx[start:end] - col_idx[start]
        incidence = np.zeros((len(shingle_sets), batch_col_idx[-1] + 1), np.float32)
        incidence[set_idx[start:end], batch_col_idx] = 1
        sizes += (incidence[: len(left)] @ incidence[len(left) :].T).astype(np.int64)
    return sizes
