"""Compare the range join and nearest-neighbour search with brute-force results."""

import math

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, size

from spreadline.llm import queries, range_join
from spreadline.llm.centroids import CentroidGraph, fit_balanced_centroids
from spreadline.llm.neighbours import IndexOptions, build_index, search
from spreadline.llm.range_join import cell_membership_mask, find_embedding_duplicates
from spreadline.llm.vectors import normalize_rows
from tests.llm.support import (
    EMBEDDINGS_SCHEMA,
    find_connected_components,
    create_test_df,
)
from tests.support import assert_same_rows, to_tuples

INVALID_VECTORS = [
    None,
    [],
    [0.0, -0.0],
    [1.0, None],
    [1.0, math.nan],
    [-math.inf, 1.0],
]


def _clustered(rng, count: int, width: int, noise_std: float) -> np.ndarray:
    centres = rng.standard_normal((30, width))
    return centres[rng.integers(30, size=count)] + noise_std * rng.standard_normal(
        (count, width)
    )


def _compute_recall(
    results: list[tuple], matrix: np.ndarray, query_ids: range, k: int
) -> float:
    """Validate the ranks and scores of the search results, and return recall@k."""
    hits = 0
    for query_id in query_ids:
        neighbours = sorted(row[1:] for row in results if row[0] == query_id)
        dot_products = matrix @ matrix[query_id]
        dot_products[query_id] = -np.inf
        ranks, ids, scores = map(list, zip(*neighbours))
        assert ranks == list(range(1, k + 1)) and len(set(ids)) == k
        assert neighbours == sorted(neighbours, key=lambda row: (-row[2], row[1]))
        assert scores == pytest.approx(dot_products[ids], rel=1e-12)
        hits += len(set(ids) & set(np.argsort(-dot_products)[:k]))
    assert len(results) == k * len(query_ids)
    return hits / len(results)


@pytest.mark.parametrize("width", [3, 24])
def test_range_join_matches_brute_force(spark, width):
    rng = np.random.default_rng(width)
    matrix = _clustered(rng, 900, width, 0.14)
    labels = rng.choice([0, 0, 0, 1, 2], 900)
    matrix[:300] = matrix[0] + 0.02 * rng.standard_normal((300, width))
    matrix[300:400] = matrix[300]
    labels[-2:], matrix[-1] = 7, matrix[-2] * 3
    adjacency = (normalize_rows(matrix) @ normalize_rows(matrix).T >= 0.98) & (
        labels[:, None] == labels
    )
    roots = find_connected_components(range(900), np.argwhere(adjacency).tolist())

    rows = list(zip(range(900), matrix.tolist(), labels.tolist()))
    invalid_rows = [(vector, 0) for vector in INVALID_VECTORS * 2] + [
        (rows[0][1], None)
    ] * 2
    invalid_rows = [(-1 - i, *row) for i, row in enumerate(invalid_rows)]
    vectors_df = create_test_df(
        spark, EMBEDDINGS_SCHEMA, [*rows, *invalid_rows, rows[0], (None, *rows[0][1:])]
    )
    assert_same_rows(
        find_embedding_duplicates(vectors_df, tile_rows=64),
        [
            (vec_id, int(adjacency[vec_id].sum()) - 1, root, vec_id == root)
            for vec_id, root in roots.items()
        ]
        + [(vec_id, 0, vec_id, True) for vec_id, *_ in invalid_rows],
    )


def test_dense_near_duplicates_are_counted_without_pairwise_comparison(
    spark, monkeypatch
):
    monkeypatch.setattr(range_join, "_join_tile", lambda *_, **__: 1 / 0)
    matrix = 1 + 1e-3 * np.random.default_rng(0).standard_normal((5000, 8))
    vectors_df = create_test_df(
        spark,
        EMBEDDINGS_SCHEMA,
        [(n, vector, 0) for n, vector in enumerate(matrix.tolist())],
    )
    assert_same_rows(
        find_embedding_duplicates(vectors_df),
        [(n, 4999, 0, n == 0) for n in range(5000)],
    )


def test_vectors_match_by_direction_despite_extreme_values_or_missing_dimensions(spark):
    rows = [(1, [1e300, 0.0], 0), (2, [1e-300], 0), (3, [0.0, 1e300], 0)]
    result_df = find_embedding_duplicates(
        create_test_df(spark, EMBEDDINGS_SCHEMA, rows)
    )
    assert_same_rows(result_df, [(1, 1, 1, True), (2, 1, 1, False), (3, 0, 3, True)])


def test_triangle_inequality_prunes_most_cells():
    unit_vectors = normalize_rows(_clustered(np.random.default_rng(0), 2000, 24, 0.14))
    assert (
        cell_membership_mask(unit_vectors, unit_vectors[:45], radius=0.2)
        .sum(axis=1)
        .mean()
        < 4
    )


def test_search_achieves_high_recall_while_probing_few_lists(spark):
    rng = np.random.default_rng(1)
    matrix = _clustered(rng, 4000, 16, 0.5) * rng.uniform(0.5, 2, (4000, 1))
    rows = [
        (vec_id, vector, None)
        for vec_id, vector in enumerate(matrix.tolist() + INVALID_VECTORS)
    ]
    vectors_df = create_test_df(
        spark, EMBEDDINGS_SCHEMA, [*rows, rows[0], (None, *rows[1][1:])]
    )
    index = build_index(vectors_df, 10, IndexOptions(sample_rows=1500))
    results = to_tuples(
        search(
            index, vectors_df.filter("vec_id % 40 = 0 OR vec_id > 3999"), tile_rows=64
        )
    )

    assert _compute_recall(results, matrix, range(0, 4000, 40), 10) >= 0.9
    ((indexed_count, avg_replicas),) = to_tuples(
        index.postings.agg(F.count("*"), avg(size("lists")))
    )
    assert indexed_count == 4000 and 1 < avg_replicas <= 4
    assert len(index.router.lists_to_read(matrix)[0]) < 0.3 * 4000 * len(
        index.router.graph.edges
    )


def test_recall_on_sample_archive(spark, samples):
    archive = samples / "sf0.1"
    embeddings = pq.read_table(archive / "embeddings.parquet").sort_by("vec_id")
    matrix = np.array(embeddings["embedding"].to_pylist())
    results = to_tuples(queries.nearest_neighbours(spark, str(archive)))
    assert _compute_recall(results, matrix, range(0, len(matrix), 20), 20) >= 0.9


def test_search_breaks_ties_between_duplicates_by_lowest_id(spark):
    vectors_df = create_test_df(
        spark, EMBEDDINGS_SCHEMA, [(n, [0.1, 0.7], 0) for n in range(500)]
    )
    result_df = search(
        build_index(vectors_df, 2), vectors_df.filter("vec_id IN (1, 499)")
    ).drop("score")
    assert_same_rows(result_df, [(1, 1, 0), (1, 2, 2), (499, 1, 0), (499, 2, 1)])


@pytest.mark.parametrize("count", [0, 1, 3])
def test_small_input_returns_all_neighbours_and_no_duplicates(spark, count):
    rows = [(0, [1.0], 0), (1, [-2.0, 1.0], 0), (2, [0.0, 3.0], 0)][:count]
    vectors_df = create_test_df(spark, EMBEDDINGS_SCHEMA, rows)
    result_df = search(build_index(vectors_df, 20), vectors_df.filter("vec_id = 0"))
    assert_same_rows(result_df, [(0, 1, 2, 0.0), (0, 2, 1, -2.0)] if count == 3 else [])
    assert_same_rows(
        find_embedding_duplicates(vectors_df), [(n, 0, n, True) for n in range(count)]
    )


def test_lists_are_balanced_and_graph_search_finds_nearest_centroid():
    rng = np.random.default_rng(2)
    points = _clustered(rng, 12_000, 16, 0.4)
    points[:4000] = points[0] + 0.05 * rng.standard_normal((4000, 16))
    points = normalize_rows(rng.permutation(points))
    graph = CentroidGraph.over(fit_balanced_centroids(points, 300))
    nearest = (points @ graph.centroids.T).argmax(axis=1)
    assert np.bincount(nearest).max() < 3 * 12_000 / 300
    assert (graph.search(points[:1000], 12)[0][:, 0] == nearest[:1000]).mean() > 0.97
