"""Approximate maximum inner product search (MIPS) over balanced posting lists.

The design follows SPANN (Chen et al., 2021). Each vector is assigned to the posting list of its
nearest centroid, and boundary vectors are replicated across several lists. A query finds centroids
through an in-memory graph and probes the lists within a fixed distance ratio of its nearest ones.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, col, explode, hypot, lit, row_number, size

from spreadline.llm.batches import (
    BroadcastValue,
    columns,
    coalesce_batches,
    run_starts,
    expand_counts,
)
from spreadline.llm.centroids import (
    CentroidGraph,
    fit_balanced_centroids,
    cosine_to_distance,
)
from spreadline.llm.frames import collect_sample, deduplicate_by_id, settle
from spreadline.llm.tiles import load_column, map_tiles
from spreadline.llm.vectors import is_valid_vector, to_matrix, normalize_rows
from spreadline.sources.literal import create_literal_df

_NEIGHBOUR_SCHEMA = "query_id long, rank int, vec_id long, score double"
_HITS_SCHEMA = (
    "query_id long, hits array<struct<query_id long, vec_id long, score double>>"
)
_SAMPLE_ROWS_PER_LIST = 16
_CALIBRATION_QUERIES = 256
_NUM_REFERENCE_RANKS = 4
_POINT_BATCH_SIZE = 2048
_HIT_BATCH_SIZE = 1 << 19


@dataclass(frozen=True)
class IndexOptions:
    """Options for building an index.

    Centroids and the pruning ratio are fitted on at most `sample_rows` vectors. This also bounds
    the broadcast size: the number of posting lists is the square root of the row count, capped at
    one per 16 sampled vectors. The pruning ratio is the smallest at which calibration queries reach
    `target_recall` on the sample. Each vector is stored in up to `max_replicas` lists whose
    centroids are within `replica_ratio` times the distance to its nearest centroid.
    """

    sample_rows: int = 32768
    target_recall: float = 0.97
    max_replicas: int = 4
    replica_ratio: float = 1.02


@dataclass(frozen=True)
class Router:
    """Assigns vectors to posting lists and selects the lists to probe for each query.

    A query probes lists within `ratio` times the distance to its reference centroid, which is the
    centroid at rank `yardstick`.
    """

    graph: CentroidGraph
    options: IndexOptions
    width: int
    longest: float
    k: int
    sampled_rows: np.ndarray | None = None
    beam: int = 0
    yardstick: int = 0
    ratio: float = math.inf

    def lists_to_store(self, matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return parallel arrays of `matrix` row indices and their assigned posting list ids."""
        points = _augment_to_unit_sphere(matrix, self.longest)
        return self.graph.assign(
            points, self.options.max_replicas, self.options.replica_ratio
        )

    def lists_to_read(self, matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return parallel arrays of query indices and the posting list ids to probe.

        Selects the lists within the pruning ratio, plus more if those hold too few vectors.
        """
        list_ids, distances = self.graph.search(_augment_queries(matrix), self.beam)
        preceding_rows = (
            self.sampled_rows[list_ids].cumsum(axis=1) - self.sampled_rows[list_ids]
        )
        max_distance = self.ratio * distances[:, self.yardstick, None]
        is_probed = (distances <= max_distance) | (preceding_rows <= self.k)
        return np.nonzero(is_probed)[0], list_ids[is_probed]


@dataclass(frozen=True)
class PostingIndex:
    """Indexed vectors with their posting `lists`, and a router (None if the index is empty)."""

    router: Router | None
    postings: DataFrame


def build_index(
    vectors: DataFrame, k: int, options: IndexOptions = IndexOptions()
) -> PostingIndex:
    """Build an index over (`vec_id`, `embedding`) rows for top-`k` neighbour search.

    Vectors that are null, empty or zero, or have a null or non-finite component, are excluded.
    Shorter vectors are zero-padded. Rows with a null id are dropped; for duplicate ids, the row
    with the maximum embedding value is kept.
    """
    if k < 1:
        raise ValueError("a search must ask for at least one neighbour")
    valid_vectors = _filter_valid_vectors(vectors)
    norm = aggregate("embedding", lit(0.0), lambda acc, x: hypot(acc, x))
    count, width, max_norm = valid_vectors.agg(
        F.count("*"), F.max(size("embedding")), F.max(norm)
    ).first()
    if not count:
        return PostingIndex(None, _with_null_lists(valid_vectors))

    sample = to_matrix(
        collect_sample(valid_vectors, "id", options.sample_rows, count)["embedding"],
        width,
    )
    sample = sample[np.sort(np.unique(sample, axis=0, return_index=True)[1])]
    n_lists = max(1, min(math.isqrt(count), len(sample) // _SAMPLE_ROWS_PER_LIST))
    graph = CentroidGraph.over(
        fit_balanced_centroids(_augment_to_unit_sphere(sample, max_norm), n_lists)
    )
    router = _calibrate_router(Router(graph, options, width, max_norm, k), sample)
    return PostingIndex(
        router,
        settle(
            _assign_posting_lists(valid_vectors, router, Router.lists_to_store),
            "postings",
        ),
    )


def search(index: PostingIndex, queries: DataFrame, tile_rows: int = 1024) -> DataFrame:
    """Find the top-k indexed vectors by inner product for each query (`vec_id`, `embedding`).

    Returns `query_id`, a one-based `rank`, `vec_id` and the exact double-precision `score`, with
    `k` rows per query, or all candidates if there are fewer. Ties are broken by ascending id, and
    the vector with the query's own id is excluded. Invalid and duplicate queries are handled as in
    `build_index`. Large or heavily probed lists are scanned in tiles of `tile_rows` rows per side.
    """
    router = index.router
    if router is None:
        return create_literal_df(queries.sparkSession, _NEIGHBOUR_SCHEMA)
    valid_queries = _filter_valid_vectors(queries).withColumn(
        "embedding", F.slice("embedding", 1, router.width)
    )
    probes = settle(
        _assign_posting_lists(valid_queries, router, Router.lists_to_read), "probes"
    )

    # Ties are broken by ascending id, so only the first k + 1 identical vectors can be returned.
    duplicate_rank = row_number().over(Window.partitionBy("embedding").orderBy("id"))
    entries = index.postings.withColumn("copy", duplicate_rank).filter(
        col("copy") <= router.k + 1
    )
    combined = probes.withColumn("is_left", lit(True)).unionByName(
        entries.drop("copy").withColumn("is_left", lit(False))
    )
    exploded = combined.select(
        explode("lists").alias("group"),
        "id",
        "embedding",
        "is_left",
        load_column(1 / tile_rows),
    )
    scan = partial(_scan_tile, k=router.k, width=router.width)
    return (
        map_tiles(exploded, scan, _HITS_SCHEMA, partial(_combine_hits, k=router.k))
        .repartition("query_id")
        .sortWithinPartitions("query_id")
        .mapInArrow(partial(_merge_hits, k=router.k), _NEIGHBOUR_SCHEMA)
    )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    deduplicated = deduplicate_by_id(vectors, "vec_id", "embedding")
    return deduplicated.filter(is_valid_vector("embedding")).withColumnRenamed(
        "vec_id", "id"
    )


def _augment_to_unit_sphere(matrix: np.ndarray, max_norm: float) -> np.ndarray:
    """Scale rows and add a dimension for unit norm, reducing MIPS to nearest neighbour search."""
    scaled = matrix / max_norm
    return np.column_stack(
        [scaled, np.sqrt(np.maximum(1 - (scaled**2).sum(axis=1), 0))]
    )


def _augment_queries(matrix: np.ndarray) -> np.ndarray:
    return np.column_stack([normalize_rows(matrix), np.zeros(len(matrix))])


def _calibrate_router(router: Router, sample: np.ndarray) -> Router:
    """Tune the pruning ratio and beam width by querying the sample with a subset of its rows.

    The nearest centroid is the best reference for clustered vectors. For diffuse vectors its
    distance is mostly noise, so several ranks are tried and the one scanning fewest rows is chosen.
    """
    row_idx, list_ids = router.lists_to_store(sample)
    row_starts = run_starts(row_idx)
    n_lists = len(router.graph.centroids)
    sampled_rows = np.bincount(list_ids[row_starts], minlength=n_lists)
    if len(sample) <= router.k + 1:
        return replace(router, sampled_rows=sampled_rows, beam=n_lists)

    queries = _augment_queries(sample[:_CALIBRATION_QUERIES])
    distances = cosine_to_distance(queries @ router.graph.centroids.T)
    required_distances = []
    for query_idx, query in enumerate(queries):
        products = sample @ query[:-1]
        products[query_idx] = -np.inf
        neighbours = np.argpartition(-products, router.k)[: router.k]
        required_distances.append(
            np.minimum.reduceat(distances[query_idx, list_ids], row_starts)[neighbours]
        )

    candidates = []
    for ref_rank, ref_distance in enumerate(
        np.sort(distances).T[:_NUM_REFERENCE_RANKS, :, None]
    ):
        ratio = float(
            np.quantile(
                required_distances / ref_distance,
                router.options.target_recall,
                method="higher",
            )
        )
        is_probed = distances <= ratio * ref_distance
        rows_scanned = (is_probed @ sampled_rows).sum()
        candidates.append((rows_scanned, ref_rank, ratio, is_probed.sum(axis=1).max()))
    _, ref_rank, ratio, max_probes = min(candidates)
    beam_width = max(int(max_probes), 2 * router.k + _NUM_REFERENCE_RANKS)
    return replace(
        router,
        sampled_rows=sampled_rows,
        beam=beam_width,
        yardstick=ref_rank,
        ratio=ratio,
    )


def _assign_posting_lists(
    vectors: DataFrame, router: Router, select_lists: Callable
) -> DataFrame:
    """Add a `lists` column of posting list ids, chosen by the `Router` method `select_lists`."""
    broadcast_router = BroadcastValue(vectors.sparkSession, router)
    width = router.width

    def route(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _POINT_BATCH_SIZE):
                chunk = batch.slice(start, _POINT_BATCH_SIZE)
                row_idx, list_ids = select_lists(
                    broadcast_router.get(), to_matrix(chunk["embedding"], width)
                )
                offsets = np.searchsorted(row_idx, np.arange(len(chunk) + 1)).astype(
                    np.int32
                )
                yield chunk.append_column(
                    "lists", pa.ListArray.from_arrays(offsets, list_ids)
                )

    return vectors.mapInArrow(route, _with_null_lists(vectors).schema)


def _with_null_lists(vectors: DataFrame) -> DataFrame:
    return vectors.withColumn("lists", lit(None).cast("array<long>"))


def _scan_tile(
    queries: pa.RecordBatch, entries: pa.RecordBatch, k: int, width: int
) -> pa.RecordBatch:
    query_matrix, entry_matrix = (
        to_matrix(batch["embedding"], width) for batch in (queries, entries)
    )
    query_id = queries["id"].to_numpy()
    vec_id = entries["id"].to_numpy()

    # Matrix product rounding varies by tile, so use it only to shortlist, with a wide tolerance.
    products = query_matrix @ entry_matrix.T
    cutoff_idx = max(len(entry_matrix) - k - 1, 0)
    tolerance = 1e-12 * np.abs(query_matrix).sum(axis=1) * np.abs(entry_matrix).max()
    min_score = np.partition(products, cutoff_idx, axis=1)[:, cutoff_idx] - tolerance
    query_idx, entry_idx = np.nonzero(
        ~(products < min_score[:, None]) & (query_id[:, None] != vec_id)
    )
    score = np.zeros(len(query_idx))
    for query_values, entry_values in zip(query_matrix.T.copy(), entry_matrix.T.copy()):
        score += query_values[query_idx] * entry_values[entry_idx]
    return pa.record_batch(
        {"query_id": query_id[query_idx], "vec_id": vec_id[entry_idx], "score": score}
    )


def _combine_hits(tiles: Iterable[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate hits from multiple tiles into one row per query before the shuffle."""
    for hits in coalesce_batches(tiles, _HIT_BATCH_SIZE):
        top_hits = _top_k_hits(hits, k).drop_columns("rank")
        query_starts = run_starts(top_hits["query_id"].to_numpy())
        offsets = np.append(query_starts, len(top_hits)).astype(np.int32)
        hit_lists = pa.ListArray.from_arrays(offsets, top_hits.to_struct_array())
        yield pa.record_batch(
            {"query_id": top_hits["query_id"].take(query_starts), "hits": hit_lists}
        )


def _top_k_hits(hits: pa.RecordBatch, k: int) -> pa.RecordBatch:
    """Return the top `k` distinct hits for each query, with their rank."""
    query_id, vec_id, score = columns(hits, "query_id", "vec_id", "score")
    order = np.lexsort((vec_id, -score, query_id))
    order = order[run_starts(query_id[order], vec_id[order])]
    _, rank = expand_counts(np.diff(run_starts(query_id[order]), append=len(order)))
    return hits.take(order[rank < k]).add_column(
        1, "rank", pa.array(rank[rank < k] + 1, pa.int32())
    )


def _merge_hits(batches: Iterable[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    """Merge batches sorted by query into top-`k` results, buffering only the current query."""
    pending = []
    for batch in batches:
        batch_hits = pa.RecordBatch.from_struct_array(batch["hits"].flatten())
        top_hits = _top_k_hits(pa.concat_batches([*pending, batch_hits]), k)
        last_query_start = run_starts(top_hits["query_id"].to_numpy())[-1]
        pending = [top_hits.slice(last_query_start).drop_columns("rank")]
        yield top_hits.slice(0, last_query_start)
    yield from (_top_k_hits(hits, k) for hits in pending)
