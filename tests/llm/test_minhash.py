"""Test near-duplicate detection and connected components against an all-pairs comparison."""

import random
from itertools import combinations, pairwise

import numpy as np
import pytest

from spreadline.llm import minhash
from spreadline.llm.components import EDGE_SCHEMA, find_component_roots
from spreadline.llm.tiles import load_column, spanning_links
from spreadline.sources.literal import create_literal_df
from tests.llm.support import (
    find_connected_components,
    create_documents_df,
    generate_words,
)
from tests.support import assert_same_rows, get_physical_plan, to_tuples

COALESCE_PARTITIONS_KEY = "spark.sql.adaptive.coalescePartitions.enabled"


def _compute_expected_clusters(texts: dict, shingle_size: int) -> list[tuple]:
    shingles = {}
    for doc_id, text in texts.items():
        words = (text or "").encode().lower().split()
        starts = range(max(len(words) - shingle_size + 1, bool(words)))
        shingles[doc_id] = {
            tuple(words[start : start + shingle_size]) for start in starts
        }
    edges = [
        (a, b)
        for a, b in combinations(shingles, 2)
        if shingles[a]
        and 100 * len(shingles[a] & shingles[b]) >= 80 * len(shingles[a] | shingles[b])
    ]
    roots = find_connected_components(shingles, edges)
    return [
        (node, len(shingles[node]), root, root == node) for node, root in roots.items()
    ]


def _apply_random_edits(
    rng: random.Random, words: list[str], num_edits: int
) -> list[str]:
    edited = list(words)
    for index in rng.sample(range(len(edited)), num_edits):
        edited[index] = f"edit{rng.random()}"
    return edited


@pytest.mark.parametrize("length", [2, 5])
def test_clusters_match_all_pairs_comparison(spark, length):
    rng = random.Random(length)
    base_doc, chained_doc, long_doc = (
        generate_words(rng, 150),
        generate_words(rng, 150),
        generate_words(rng, 60_000),
    )
    numbered = [f"w{n}" for n in range(99 + length)]
    docs = [
        _apply_random_edits(rng, base_doc, rng.randrange(24 // length))
        for _ in range(120)
    ]
    docs += [
        chained_doc := _apply_random_edits(rng, chained_doc, 12 // length)
        for _ in range(30)
    ]
    docs += [base_doc[:90] + generate_words(rng, 40) for _ in range(20)]
    docs += [
        numbered,
        numbered[:-20],
        numbered[21:],
        long_doc,
        _apply_random_edits(rng, long_doc, 50),
        long_doc[:9000],
    ]
    edge_cases = [
        None,
        "",
        " \n\t",
        "One",
        "oNE\v",
        "É",
        "é",
        "a b c",
        "a b b c",
        "x y",
        "x y",
    ]
    contents = [*map(" ".join, docs), *edge_cases]
    texts = dict(zip(rng.sample(range(-(2**61), 2**61), len(contents)), contents))

    actual_df = minhash.find_near_duplicates(
        create_documents_df(spark, texts), length, tile_rows=16
    )
    assert_same_rows(actual_df, _compute_expected_clusters(texts, length))


def test_shared_boilerplate_does_not_trigger_all_pairs_comparison(spark, monkeypatch):
    def spy_spanning_links(members, linked):
        max_group_sizes.append(
            max(size for _, size in members.groupBy("group").count().collect())
        )
        return spanning_links(members, linked)

    rng, max_group_sizes = random.Random(0), []
    boilerplate = generate_words(rng, 150)
    docs = [boilerplate + generate_words(rng, 60) for _ in range(600)]
    texts = dict(
        enumerate(
            map(" ".join, [*docs, _apply_random_edits(rng, docs[0], 2), boilerplate])
        )
    )
    monkeypatch.setattr(minhash, "spanning_links", spy_spanning_links)
    actual_df = minhash.find_near_duplicates(
        create_documents_df(spark, texts), tile_rows=16
    )
    assert_same_rows(actual_df, _compute_expected_clusters(texts, 5))
    assert max(max_group_sizes) < 60


def test_empty_input_returns_no_rows(spark):
    assert not to_tuples(minhash.find_near_duplicates(create_documents_df(spark, {})))


def test_odd_sketch_error_is_lowest_at_high_similarity():
    rng, errors = np.random.default_rng(0), {}
    for similarity in (0.5, 0.8, 0.98):
        num_dropped = round(1000 * (1 - similarity) / 2)
        unions = rng.integers(2**64, size=(200, 1000), dtype=np.uint64)
        signatures = (
            minhash.compute_minhashes(list(s))
            for s in (unions[:, num_dropped:], unions[:, :-num_dropped])
        )
        distances = minhash.pairwise_hamming_distances(
            *map(minhash.odd_sketches, signatures)
        ).diagonal()
        scale = minhash.SKETCH_BITS / (4 * minhash.NUM_PERMUTATIONS)
        estimates = 1 + scale * np.log(1 - 2 * distances / minhash.SKETCH_BITS)
        assert estimates.mean() == pytest.approx(similarity, abs=0.01)
        errors[similarity] = estimates.std()
    assert (
        errors[0.98] < 0.012
        and errors[0.8] < minhash.SKETCH_TOLERANCE / 4.5 < errors[0.5]
    )


def test_large_near_duplicate_group_avoids_comparing_all_blocks(spark):
    members_df = (
        spark.range(2000)
        .selectExpr("0L AS group", "id")
        .select("*", load_column(1 / 50))
    )
    edges_df = spanning_links(
        members_df, lambda left, right: np.ones((len(left), len(right)), bool)
    )
    assert "MapInArrow" not in get_physical_plan(edges_df)
    assert_same_rows(
        find_component_roots(edges_df), [(node, 0) for node in range(1, 2000)]
    )


def test_connected_components_resolve_long_chains_across_partitions(spark):
    rng = random.Random(0)
    chain = rng.sample(range(1000), 300)
    edges = [*pairwise(chain), *(rng.sample(range(2000, 2200), 2) for _ in range(120))]
    roots = find_connected_components({node for edge in edges for node in edge}, edges)
    spark.conf.set(COALESCE_PARTITIONS_KEY, False)
    try:
        actual_df = find_component_roots(
            create_literal_df(spark, EDGE_SCHEMA, [sorted(e)[::-1] for e in edges])
        )
    finally:
        spark.conf.unset(COALESCE_PARTITIONS_KEY)
    assert_same_rows(
        actual_df, [(node, root) for node, root in roots.items() if node != root]
    )
