"""Find near-duplicate embeddings with an exact range join in the metric space of unit vectors.

Each vector's primary cell is the Voronoi cell of its nearest pivot. If it is within the radius of
a vector in another cell, then by the triangle inequality it is at most twice the radius further
from that cell's pivot than from its own, and within the radius of the hyperplane bisecting the two
pivots. It is replicated to the cells that pass both tests and have a lower index than its primary
cell, so each pair is compared in at most one cell and the cells can be joined independently.

By the same inequality, all vectors within half the radius of a pivot (the cell's core) match each
other. They are counted rather than compared, so a dense near-duplicate cluster takes linear time.
"""

import math
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_size,
    coalesce,
    col,
    explode,
    lit,
    when,
    xxhash64,
    zeroifnull,
)

from spreadline.llm.batches import BroadcastValue, columns, iter_run_bounds
from spreadline.llm.components import (
    EDGE_SCHEMA,
    find_component_roots,
    find_local_roots,
)
from spreadline.llm.frames import (
    collect_sample,
    deduplicate_by_id,
    settle,
    prepare_for_skew_join,
)
from spreadline.llm.tiles import load_column, map_tiles
from spreadline.llm.vectors import (
    is_valid_vector,
    rescale_rows,
    to_matrix,
    normalize_rows,
)

# Applied to all bounds, so that rounding errors can add a comparison but never skip one.
_TOLERANCE = 1e-6
_ROW_BATCH_SIZE = 256


def find_embedding_duplicates(
    vectors: DataFrame,
    threshold: float = 0.98,
    *,
    max_pivots: int = 8192,
    tile_rows: int = 1024,
) -> DataFrame:
    """Link same-label rows (`vec_id`, `embedding`, `label`) with cosine similarity >= `threshold`.

    Returns one row per `vec_id` with `n_links` (the number of directly linked rows), `component_id`
    (the minimum id in its connected component), and `kept` (true for the row with that id).

    About sqrt(n) pivots are sampled from the n distinct vectors, up to `max_pivots`. Large cells
    are joined in tiles of `tile_rows` rows per side. Neither parameter affects the result.
    Identical vectors are linked to each other and enter the join as one row with a count.

    Rows with a null label are never linked, nor are vectors that are null, empty or zero or have a
    null or non-finite component. Shorter vectors are zero-padded. Rows with a null id are dropped,
    and duplicate ids keep the maximum vector.
    """
    if not -1 <= threshold <= 1:
        raise ValueError("a cosine lies between -1 and 1")
    deduped = deduplicate_by_id(vectors, "vec_id", "embedding", "label")
    points = (
        deduped.filter(is_valid_vector("embedding") & col("label").isNotNull())
        .groupBy("label", "embedding")
        .agg(F.min("vec_id").alias("id"), F.count("*").alias("copies"))
    )
    points = settle(points, "points")
    count, width = points.agg(
        F.count("*"), zeroifnull(F.max(array_size("embedding")))
    ).first()

    keyed_points = points.select(
        xxhash64("label").alias("space"), "id", "copies", "embedding"
    )
    sample = collect_sample(
        keyed_points, "id", min(math.isqrt(count), max_pivots), count
    ).sort_by("space")
    label_hashes = sample["space"].to_numpy()
    unit_vectors = normalize_rows(to_matrix(sample["embedding"], width))
    radius = math.sqrt(2 - 2 * threshold)
    pivots = {
        label_hashes[a]: _prune_close_pivots(unit_vectors[a:b], radius)
        for a, b in iter_run_bounds(label_hashes)
    }

    assign_cells = partial(
        _assign_cells,
        pivots=BroadcastValue(deduped.sparkSession, pivots),
        radius=radius,
        width=width,
    )
    schema = f"{keyed_points.schema.toDDL()}, cells array<long>, is_core boolean"
    assignments = settle(keyed_points.mapInArrow(assign_cells, schema), "cells")
    join_tile = partial(_join_tile, threshold=threshold, width=width)
    edges = settle(
        map_tiles(
            _build_join_sides(assignments, tile_rows),
            join_tile,
            f"{EDGE_SCHEMA}, partners long",
        ),
        "met",
    )
    edges = edges.union(_build_core_edges(assignments))

    link_counts = edges.groupBy("id").agg(F.sum("partners").alias("partners"))
    roots = find_component_roots(edges.filter("id != root"))
    clustered = points.join(link_counts, "id", "left").join(roots, "id", "left")
    component_id = coalesce("root", "id", "vec_id")
    return deduped.join(clustered, ["label", "embedding"], "left").select(
        "vec_id",
        zeroifnull(col("copies") - 1 + zeroifnull("partners")).alias("n_links"),
        component_id.alias("component_id"),
        (component_id == col("vec_id")).alias("kept"),
    )


def cell_membership_mask(
    unit_vectors: np.ndarray, pivots: np.ndarray, radius: float
) -> np.ndarray:
    """Return a vector-by-cell membership mask; each row's last true entry is its primary cell."""
    distances = _pairwise_distances(unit_vectors, pivots)
    radius = radius + _TOLERANCE
    primary_cell = distances.argmin(axis=1)
    min_distance = distances.min(axis=1, keepdims=True)
    near_pivot = distances - min_distance <= 2 * radius
    pivot_distances = _pairwise_distances(pivots[primary_cell], pivots) + _TOLERANCE
    near_plane = distances**2 - min_distance**2 <= 2 * radius * pivot_distances
    return near_pivot & near_plane & (np.arange(len(pivots)) <= primary_cell[:, None])


def _pairwise_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * left @ right.T, 0))


def _prune_close_pivots(pivots: np.ndarray, radius: float) -> np.ndarray:
    """Drop pivots within `radius` of an earlier kept pivot; their cells would share all vectors."""
    keep_mask = np.ones(len(pivots), bool)
    for i, pivot in enumerate(pivots):
        if keep_mask[i]:
            keep_mask[i + 1 :] &= _pairwise_distances(pivot, pivots[i + 1 :]) > radius
    return pivots[keep_mask]


def _assign_cells(
    batches: Iterable[pa.RecordBatch], pivots: BroadcastValue, radius: float, width: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        batch = batch.sort_by("space")
        label_hashes = batch["space"].to_numpy()
        # Rare labels with no sampled pivot fall back to a single cell.
        cells = [[0]] * len(batch)
        is_core = np.zeros(len(batch), bool)
        for start, end in iter_run_bounds(
            label_hashes, np.arange(len(batch)) // _ROW_BATCH_SIZE
        ):
            if (label_pivots := pivots.get().get(label_hashes[start])) is not None:
                unit_vectors = normalize_rows(
                    to_matrix(batch["embedding"][start:end], width)
                )
                cells[start:end] = map(
                    np.flatnonzero,
                    cell_membership_mask(unit_vectors, label_pivots, radius),
                )
                is_core[start:end] = (
                    _pairwise_distances(unit_vectors, label_pivots).min(axis=1)
                    < radius / 2 - _TOLERANCE
                )
        batch = batch.append_column("cells", pa.array(cells, pa.list_(pa.int64())))
        yield batch.append_column("is_core", pa.array(is_core))


def _build_join_sides(assignments: DataFrame, tile_rows: int) -> DataFrame:
    """Build the inputs of two joins per cell.

    Core vectors are joined with the replicas from other cells. The cell's remaining primary
    vectors are joined with all of its vectors, including replicas.
    """
    is_core = col("is_core")
    is_primary = col("cell") == array_max("cells")
    exploded = assignments.withColumn("cell", explode("cells"))
    left = exploded.filter(is_primary).withColumns(
        {"meets_core": is_core, "is_left": lit(True)}
    )
    core_join_flags = when(is_primary, lit([False])).otherwise(lit([False, True]))
    right = exploded.withColumns(
        {"meets_core": explode(core_join_flags), "is_left": lit(False)}
    )
    return left.union(right).select(
        xxhash64("space", "cell", "meets_core").alias("group"),
        "id",
        load_column(1 / tile_rows),
        "is_left",
        (is_primary & ~is_core).alias("is_left_too"),
        "copies",
        "embedding",
    )


def _build_core_edges(assignments: DataFrame) -> DataFrame:
    """Link each core vector to its core's minimum id and count all other members as matches."""
    members = assignments.filter("is_core").withColumn("cell", array_max("cells"))
    cores = members.groupBy("space", "cell").agg(
        F.min("id").alias("root"), F.sum("copies").alias("size")
    )
    joined = members.join(prepare_for_skew_join(cores), ["space", "cell"])
    return joined.select("id", "root", col("size") - col("copies"))


def _join_tile(
    left: pa.RecordBatch, right: pa.RecordBatch, threshold: float, width: int
) -> pa.RecordBatch:
    left_matrix, right_matrix = (
        rescale_rows(to_matrix(side["embedding"], width)) for side in (left, right)
    )
    cosine = left_matrix @ right_matrix.T
    cosine /= np.outer(
        np.linalg.norm(left_matrix, axis=1), np.linalg.norm(right_matrix, axis=1)
    )

    left_id, left_copies = columns(left, "id", "copies")
    right_id, right_copies, on_both_sides = columns(
        right, "id", "copies", "is_left_too"
    )
    is_match = (cosine >= threshold) & (~on_both_sides | (left_id[:, None] < right_id))
    left_idx, right_idx = np.nonzero(is_match)
    ids = np.concatenate([left_id, right_id])
    link_counts = np.zeros(len(ids), np.int64)
    np.add.at(link_counts, left_idx, right_copies[right_idx])
    np.add.at(link_counts, right_idx + len(left), left_copies[left_idx])
    roots = find_local_roots(ids, left_idx, right_idx + len(left))
    return pa.record_batch({"id": ids, "root": roots, "partners": link_counts}).filter(
        link_counts > 0
    )
