"""Test source mixing against the bounds guaranteed by proportionate-fair (Pfair) scheduling."""

import random
from collections import Counter

import pytest

from spreadline.llm import queries
from spreadline.llm.mixing import earliest_deadline_first, mix_sources
from tests.llm.support import create_test_df
from tests.support import assert_same_rows, to_tuples

DOC_SOURCE_SCHEMA = "doc_id long, source string"


def _create_docs_df(spark, source_counts: dict, partitions: int = 3):
    rows = list(enumerate(Counter(source_counts).elements()))
    return create_test_df(
        spark, DOC_SOURCE_SCHEMA, [*rows, *rows[:5], (None, "web")], partitions
    )


def _assert_fair(rows: list) -> None:
    """Assert that a schedule is ordered, meets its deadlines and is fair up to its first empty slot."""
    weights = {row.source: row.target_weight for row in rows}
    source_by_slot = {row.slot: row.source for row in rows}
    counts = Counter()
    while (slot := counts.total()) in source_by_slot:
        counts[source_by_slot[slot]] += 1
        assert all(
            abs(counts[source] - weight * (slot + 1)) < 1
            for source, weight in weights.items()
        )
    assert all(row.release <= row.slot < row.deadline for row in rows)
    assert [row.position for row in rows] == list(range(len(rows)))
    assert [row.slot for row in rows] == sorted(row.slot for row in rows)


def test_each_source_stays_within_one_block_of_target_share():
    rng = random.Random(0)
    for _ in range(200):
        shares = [
            rng.choice([1, 2, rng.randint(1, 60)]) for _ in range(rng.randint(1, 9))
        ]
        schedule, period = earliest_deadline_first(shares), sum(shares)
        assert sorted(slot for slots in schedule for slot in slots) == list(
            range(period)
        )
        for share, slots in zip(shares, schedule):
            for block_index, slot in enumerate(slots):
                assert (
                    share * slot
                    < (block_index + 1) * period
                    < share * (slot + 1) + period
                )


def test_mixture_follows_weights_until_a_source_is_exhausted(spark):
    source_counts = {"web": 3000, "books": 400, None: 900, "spam": 7, "unlisted": 2}
    weights = {"web": 5, "books": 2, None: 3, "spam": 0, "absent": 9}
    mixed_df = mix_sources(_create_docs_df(spark, source_counts), weights)
    rows = mixed_df.dropna(subset="position").orderBy("position").collect()

    _assert_fair(rows)
    assert Counter(row.source for row in rows[:2000]) == {
        "web": 1000,
        "books": 400,
        None: 600,
    }
    selected_positions = [row.position for row in rows if row.selected]
    assert (
        selected_positions == list(range(len(selected_positions)))
        and 2000 <= len(selected_positions) <= 2016
    )
    assert to_tuples(mixed_df.filter("slot IS NULL").groupBy("selected").count()) == [
        (False, 9)
    ]
    assert_same_rows(
        mix_sources(_create_docs_df(spark, source_counts, partitions=1), weights),
        mixed_df,
    )


def test_default_weights_downsample_only_oversized_sources(spark):
    mixed_df = mix_sources(
        _create_docs_df(spark, {"hot": 6400, "a": 800, "b": 799, "stray": 1})
    )
    selected_counts = dict(
        to_tuples(mixed_df.filter("selected").groupBy("source").count())
    )
    assert selected_counts == pytest.approx(
        {"hot": 3578, "a": 800, "b": 799, "stray": 1}, rel=0.01
    )


def test_empty_input_returns_no_rows_and_invalid_weights_raise(spark):
    assert not to_tuples(mix_sources(create_test_df(spark, DOC_SOURCE_SCHEMA, [])))
    with pytest.raises(ValueError, match="weights"):
        mix_sources(create_test_df(spark, DOC_SOURCE_SCHEMA, []), {"web": float("nan")})


def test_schedules_every_document_in_sample_archive(spark, sample):
    rows = queries.source_mixture(spark, sample).orderBy("position").collect()
    _assert_fair(rows)
    assert (
        len({row.doc_id for row in rows})
        == queries.read(spark, sample, "documents").count()
    )
