"""Compare line and passage deduplication with a sequential reference implementation."""

import random

import pytest
from pyspark.sql.functions import col

from spreadline.llm.lines import remove_repeated_lines
from spreadline.llm.substrings import remove_repeated_passages
from tests.llm.support import create_documents_df, generate_words
from tests.support import assert_same_rows, get_physical_plan, to_tuples

ARROW_BATCH_SIZE_KEY = "spark.sql.execution.arrow.maxRecordsPerBatch"


def _remove_repeated_spans(sequences: dict, window: int) -> dict[int, list]:
    seen, deduplicated = set(), {}
    for doc_id, items in sorted(sequences.items()):
        duplicate_indices = set()
        for start in range(len(items) - window + 1):
            ngram = tuple(items[start : start + window])
            if ngram in seen and any(item.strip() for item in ngram):
                duplicate_indices.update(range(start, start + window))
            seen.add(ngram)
        deduplicated[doc_id] = [
            item for i, item in enumerate(items) if i not in duplicate_indices
        ]
    return deduplicated


@pytest.mark.parametrize("window", [1, 3])
def test_removes_lines_in_previously_seen_windows(spark, window):
    rng = random.Random(window)
    sample_lines = ["a", "b", "c", "a ", "", "\t", "é\r"]
    contents = [
        "\n".join(rng.choices(sample_lines, k=rng.randint(1, 12))) for _ in range(80)
    ]
    long_text = "\n".join(str(rng.randrange(40)) for _ in range(100_000))
    contents += [None, "", "\n" * 9, "x\ny", "x\ny", "p\nq\nr", "p\nq\nr", long_text]
    texts = dict(zip(rng.sample(range(-100, 100), len(contents)), contents))

    lines = {
        doc_id: [] if text is None else text.split("\n")
        for doc_id, text in texts.items()
    }
    expected = [
        (
            doc_id,
            texts[doc_id] and "\n".join(retained),
            len(lines[doc_id]),
            len(lines[doc_id]) - len(retained),
        )
        for doc_id, retained in _remove_repeated_spans(lines, window).items()
    ]
    result_df = remove_repeated_lines(create_documents_df(spark, texts), window=window)
    assert_same_rows(result_df, expected)
    assert "Python" not in get_physical_plan(
        result_df
    ) and "Arrow" not in get_physical_plan(result_df)


def test_line_removal_preserves_requested_columns(spark):
    docs_df = create_documents_df(spark, {1: "a\nb\nc", 2: "z\na\nb\nc"})
    result_df = remove_repeated_lines(docs_df, "covered", "lines")
    assert_same_rows(
        result_df, [(1, "a\nb\nc", 3, 0, "?", "?"), (2, "z", 4, 3, "?", "?")]
    )


@pytest.mark.parametrize(
    ("window", "crowded_from"), [(20, 256), (20, 3), (3, 256), (1, 256)]
)
def test_removes_words_in_previously_seen_windows(spark, window, crowded_from):
    rng = random.Random(window + crowded_from)
    passage = generate_words(rng, 400)
    boilerplate = generate_words(rng, 12)
    long_doc = generate_words(rng, 50_000)

    def generate_document() -> list[str]:
        start = rng.randrange(380)
        excerpt = passage[start : start + rng.choice([19, 20, 21, 150])]
        return (
            generate_words(rng, rng.randrange(9))
            + excerpt
            + boilerplate
            + generate_words(rng, rng.randrange(30))
        )

    tokenized_docs = [generate_document() for _ in range(60)]
    tokenized_docs += [
        ["ha"] * 500,
        ["ha"] * 20,
        ["x", "y", "z"] * 90,
        long_doc,
        long_doc[9:],
        passage,
        passage,
    ]
    tokenized_docs += [rng.choices("01", weights=[9, 1], k=300) for _ in range(5)]
    contents = [
        "".join(word + rng.choice([" ", " ", "\n", " \t"]) for word in doc)
        for doc in tokenized_docs
    ]
    contents += [
        None,
        "",
        "\n",
        "Ω \x00 " * 25,
        "q" * 100_000,
        " ".join(passage).upper(),
    ]
    texts = dict(zip(rng.sample(range(-(2**40), 2**40), len(contents)), contents))

    sequences = {
        doc_id: (text or "").encode().split() for doc_id, text in texts.items()
    }
    expected = [
        (
            doc_id,
            b" ".join(retained).decode(),
            len(sequences[doc_id]),
            len(sequences[doc_id]) - len(retained),
        )
        for doc_id, retained in _remove_repeated_spans(sequences, window).items()
    ]
    options = {
        "keep_layout": False,
        "shard_bytes": 50_000,
        "crowded_from": crowded_from,
    }
    spark.conf.set(ARROW_BATCH_SIZE_KEY, 200)
    try:
        result_df = remove_repeated_passages(
            create_documents_df(spark, texts, 5), window, **options
        )
    finally:
        spark.conf.unset(ARROW_BATCH_SIZE_KEY)
    assert_same_rows(result_df.drop("removed"), expected)


def test_passage_removal_preserves_whitespace_and_reuses_shuffle(spark):
    docs_df = create_documents_df(
        spark, {1: " a b\nc ", 2: "x\n\na  b c\ty\nz a b c", 3: "a b", 4: "c"}
    )
    result_df = remove_repeated_passages(docs_df, window=3)
    result_df = result_df.select(
        "doc_id", "text", col("removed.start"), col("removed.end")
    )
    assert sorted(to_tuples(result_df)) == [
        (1, " a b\nc ", [], []),
        (2, "x\n\ny\nz ", [1, 6], [4, 9]),
        (3, "a b", [], []),
        (4, "c", [], []),
    ]
    assert "ReusedExchange" in get_physical_plan(result_df)


@pytest.mark.parametrize("remove", [remove_repeated_lines, remove_repeated_passages])
def test_empty_input_returns_no_rows(spark, remove):
    assert not to_tuples(remove(create_documents_df(spark, {})))
