"""Test each corpus pipeline stage on synthetic documents with injected duplicates and edge cases."""

import random
from collections import Counter

import pytest

import corpus_pipeline
from spreadline.llm.frames import settle
from tests.llm.support import DOCUMENTS_SCHEMA, SYLLABLES, generate_text, create_test_df
from tests.support import assert_same_rows, to_tuples

CLEAN_DOC_IDS = range(300)
COPY, NEAR_COPY, QUOTING, UNLABELLED, LONG, NULL, EMPTY, DIGITS = range(1000, 1008)


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(0)
    langs = [rng.choice(list(SYLLABLES)) for _ in CLEAN_DOC_IDS]
    texts = ["\n".join(generate_text(rng, 3, lang) for _ in range(5)) for lang in langs]
    sources = ["hot"] * 4 + ["cold", None]
    rows = [
        (n, texts[n], langs[n], sources[n % 6], len(texts[n])) for n in CLEAN_DOC_IDS
    ]
    injected_rows = [
        (COPY, texts[0], langs[0]),
        (NEAR_COPY, texts[1].replace("\n", " ") + " mumu", langs[1]),
        (QUOTING, f"{texts[2]}\nTati kokona.", langs[2]),
        (UNLABELLED, generate_text(rng, 9, "cc"), None),
        (LONG, generate_text(rng, 5000, "bb"), "bb"),
        (NULL, None, None),
        (EMPTY, "", "aa"),
        (DIGITS, "12 34", "aa"),
        (None, generate_text(rng, 9), "aa"),
    ]
    return create_test_df(
        spark,
        DOCUMENTS_SCHEMA,
        [*rows, rows[5], *((*row, "cold", None) for row in injected_rows)],
    )


def test_pipeline_stage_by_stage_and_end_to_end(spark, docs, tmp_path):
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    stage_outputs = []
    for name, stage in corpus_pipeline.PIPELINE_STAGES[:-1]:
        docs = settle(stage(spark, docs, str(tmp_path)), name)
        assert tuple(docs.columns) == corpus_pipeline.COLUMNS
        stage_outputs.append({row.doc_id: row for row in docs.collect()})
        assert len(stage_outputs[-1]) == docs.count()
    lang_filtered, exact_deduped, near_deduped, mixed = stage_outputs

    assert lang_filtered.keys() == {
        *CLEAN_DOC_IDS,
        COPY,
        NEAR_COPY,
        QUOTING,
        UNLABELLED,
        LONG,
    }
    assert lang_filtered[UNLABELLED].lang == "cc"
    assert lang_filtered.keys() - exact_deduped.keys() == {COPY}
    assert (exact_deduped[QUOTING].text, exact_deduped[QUOTING].n_chars) == (
        "Tati kokona.",
        12,
    )
    assert exact_deduped.keys() - near_deduped.keys() == {NEAR_COPY}
    assert all(
        near_deduped[doc_id] == lang_filtered[doc_id] for doc_id in CLEAN_DOC_IDS
    )
    source_counts = Counter(row.source for row in mixed.values())
    # The "hot" source gets 36 blocks of four, plus fewer than three more before the first empty slot.
    assert (source_counts["cold"], source_counts[None]) == (
        53,
        50,
    ) and 36 * 4 <= source_counts["hot"] < 39 * 4

    pieces_df = corpus_pipeline.run(spark, str(tmp_path)).filter("start = 0")
    packed_doc_ids = [
        doc_id
        for (doc_id,) in to_tuples(
            pieces_df.orderBy("sequence_id", "offset")[["doc_id"]]
        )
    ]
    assert sorted(packed_doc_ids) == sorted(mixed)
    first_half_counts = Counter(
        mixed[doc_id].source for doc_id in packed_doc_ids[: len(packed_doc_ids) // 2]
    )
    assert first_half_counts == pytest.approx(
        {source: count / 2 for source, count in source_counts.items()}, abs=6
    )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.PIPELINE_STAGES)
def test_stage_handles_edge_cases_and_empty_input(spark, name, stage):
    rows = [
        (1, None, None, None, None),
        (2, "", None, None, 0),
        (3, "Kati nomu.", "aa", None, 10),
    ]
    edge_case_df = create_test_df(
        spark, DOCUMENTS_SCHEMA, [*rows, *rows, (None, "Tati.", "aa", "web", 5)]
    )
    expected = [3] if name == "language_id" else [1, 2, 3]
    assert_same_rows(stage(spark, edge_case_df, "").select("doc_id"), zip(expected))
    assert not to_tuples(stage(spark, create_test_df(spark, DOCUMENTS_SCHEMA, []), ""))
