"""Test sequence packing against the reference tokenizer and a brute-force search of cut points."""

import random
from collections import defaultdict
from itertools import accumulate, combinations, pairwise
from pathlib import Path
from zlib import crc32

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from spreadline.llm import queries
from spreadline.llm.packing import PackingOptions, find_min_cost_cuts, pack_documents
from spreadline.llm.sequences import assemble_sequences
from spreadline.llm.tokens import CachingEncoder
from spreadline.sources.literal import create_literal_df
from tests.llm.support import generate_text, create_documents_df
from tests.support import get_physical_plan, to_tuples


@pytest.fixture(scope="module")
def path():
    return queries.tokenizer_path()


@pytest.fixture(scope="module")
def encode(path):
    tokenizer = Tokenizer.from_file(path)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def _validate_and_order_pieces(pieces_df, max_length: int) -> tuple[list, list[int]]:
    """Assert that pieces fit their sequences without gaps; return sorted rows and sequence lengths."""
    rows = pieces_df.orderBy("sequence_id", "offset").collect()
    seq_lengths = defaultdict(int)
    for row in rows:
        assert (
            row.offset == seq_lengths[row.sequence_id]
            and 0 < row.length <= max_length - row.offset
        )
        seq_lengths[row.sequence_id] += row.length
    return rows, list(seq_lengths.values())


def test_caching_encoder_matches_tokenizer(path, encode, monkeypatch):
    monkeypatch.setattr("spreadline.llm.tokens._MAX_CHUNKS", 6)
    rng = random.Random(0)
    encoder = CachingEncoder(path)
    fragments = [
        *"aZs9.,!?'\n\n\t\r   é😀  \x00\x85",
        "'ll",
        "...",
        "<|endoftext|>",
        "the",
    ]
    for _ in range(20):
        texts = [
            "".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(300)
        ]
        tokens = encoder.encode([text.encode() for text in texts])
        actual = [ids.tolist() for ids in np.split(tokens.ids, tokens.text_ends[:-1])]
        assert actual == list(map(encode, texts))


def test_rejects_non_byte_level_tokenizer(path):
    with pytest.raises(ValueError, match="byte-level"):
        CachingEncoder(str(Path(path).with_name("word_bpe_49k.json")))


def test_cuts_minimize_cost():
    rng = random.Random(0)
    for _ in range(150):
        offsets = list(accumulate((rng.randint(1, 9) for _ in range(10)), initial=0))
        penalties = {offset: rng.choice([0, 3, 12]) for offset in offsets}

        def compute_cost(cuts) -> float:
            segments = [(end - start, penalties[end]) for start, end in pairwise(cuts)]
            return sum(
                16 - size + penalty if size <= 16 else np.inf
                for size, penalty in segments
            )

        candidate_cuts = (
            cuts for count in range(10) for cuts in combinations(offsets[1:-1], count)
        )
        min_cost = min(compute_cost([0, *cuts, offsets[-1]]) for cuts in candidate_cuts)
        assert (
            compute_cost(find_min_cost_cuts(offsets, list(penalties.values()), 16))
            == min_cost
        )


def test_sequences_preserve_document_tokens_in_order(spark, path, encode):
    rng = random.Random(1)
    contents = [generate_text(rng, rng.randint(1, 30)) for _ in range(60)]
    contents += [
        None,
        "",
        "\n",
        "x" * 5000,
        "no stop " * 900,
        generate_text(rng, 3000),
        "\nx",
        "\nx",
    ]
    texts = dict(zip(rng.sample(range(-(2**61), 2**61), len(contents)), contents))
    options = PackingOptions(length=256, end_id=7, run_bytes=20_000)

    pieces_df = pack_documents(create_documents_df(spark, texts), path, options)
    rows, seq_lengths = _validate_and_order_pieces(pieces_df, 256)
    expected_ids = [
        token_id for doc_id in sorted(texts) for token_id in (*encode(texts[doc_id]), 7)
    ]
    assert (
        np.frombuffer(b"".join(row.ids for row in rows), "<u4").tolist() == expected_ids
    )
    assert sum(seq_lengths) > 0.92 * 256 * len(seq_lengths)
    repacked_df = pack_documents(
        create_documents_df(spark, texts, partitions=1), path, options
    )
    assert sorted(to_tuples(repacked_df)) == sorted(to_tuples(rows))


def test_preserves_custom_order_without_splitting_short_documents(spark, path):
    texts = dict.fromkeys(range(5), "One sentence. And then another")
    order_df = create_literal_df(
        spark, "doc_id long, position long", [(4, 0), (3, 9), (1, 9), (0, None)]
    )
    pieces_df = pack_documents(
        create_documents_df(spark, texts), path, PackingOptions(length=17), order_df
    )
    rows, seq_lengths = _validate_and_order_pieces(pieces_df, 17)
    assert [row.doc_id for row in rows] == [4, 1, 3, 0, 2] and sorted(seq_lengths) == [
        7,
        14,
        14,
    ]


def test_preserves_custom_order_across_packing_runs(spark, path, encode):
    rng = random.Random(2)
    contents = [
        *(generate_text(rng, rng.randint(1, 30)) for _ in range(80)),
        None,
        generate_text(rng, 900),
    ]
    doc_ids = rng.sample(range(len(contents)), len(contents))
    positions = [(doc_id, 3 * index - 50) for index, doc_id in enumerate(doc_ids)]
    order_df = create_literal_df(
        spark, "doc_id long, position long", [*positions, (doc_ids[0], 7), (999, 0)]
    )
    options = PackingOptions(length=256, run_bytes=5000)

    pieces_df = pack_documents(
        create_documents_df(spark, dict(enumerate(contents))), path, options, order_df
    )
    rows, _ = _validate_and_order_pieces(pieces_df, 256)
    expected_ids = [
        token_id for doc_id in doc_ids for token_id in (*encode(contents[doc_id]), 0)
    ]
    assert (
        np.frombuffer(b"".join(row.ids for row in rows), "<u4").tolist() == expected_ids
    )
    assert "ArrowEvalPython" not in get_physical_plan(pieces_df)


def test_assemble_sequences_concatenates_and_pads_pieces(spark, path, encode):
    options = PackingOptions(length=8, end_id=300)
    pieces_df = pack_documents(
        create_documents_df(spark, {2: "c", 1: "a b"}), path, options
    )
    ((_, token_ids, doc_ids, lengths),) = to_tuples(
        assemble_sequences(pieces_df, options)
    )
    assert np.frombuffer(token_ids, "<u4").tolist() == [
        *encode("a b"),
        300,
        *encode("c"),
        *[300] * 4,
    ]
    assert (doc_ids, lengths) == ([1, 2], [3, 2])


@pytest.mark.parametrize("texts", [{}, {5: None}])
def test_handles_empty_input_and_null_text(spark, path, texts):
    actual = to_tuples(pack_documents(create_documents_df(spark, texts), path))
    assert actual == [(doc_id, 0, 1, 1, 0, 0, bytes(4)) for doc_id in texts]


def test_packs_entire_sample_archive_with_little_padding(spark, sample, encode):
    docs = to_tuples(
        pq.read_table(f"{sample}/documents.parquet", columns=["doc_id", "text"])
    )
    tokens_by_doc = {
        doc_id: np.array([*encode(text), 0], "<u4") for doc_id, text in docs
    }
    rows, seq_lengths = _validate_and_order_pieces(
        queries.packed_sequences(spark, sample), 1024
    )
    packed_counts = defaultdict(int)
    for doc_id, start, length, checksum, doc_tokens, *_ in rows:
        assert (start, doc_tokens) == (
            packed_counts[doc_id],
            len(tokens_by_doc[doc_id]),
        )
        assert checksum == crc32(
            tokens_by_doc[doc_id][start : start + length].tobytes()
        )
        packed_counts[doc_id] += length
    assert packed_counts == {
        doc_id: len(tokens) for doc_id, tokens in tokens_by_doc.items()
    }
    assert sum(seq_lengths) > 0.98 * 1024 * len(seq_lengths)
