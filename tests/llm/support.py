"""Helpers for building small test corpora. All text is synthetic."""

import random
from collections.abc import Iterable

from pyspark.sql.functions import lit

from spreadline.sources.literal import create_literal_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
EMBEDDINGS_SCHEMA = "vec_id long, embedding array<double>, label int"

# Names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMNS = """
    id root group count lines start window covered first shard run position score lang_pred kept
    n_words n_removed rank block lane name lot slab stream part turns copy lists load share segment
""".split()

# Syllables for three synthetic languages.
SYLLABLES = {
    "aa": "ka ki ko ta ti to na ni mu".split(),
    "bb": "sch ung ber ein keit ü ö lich".split(),
    "cc": "ло ва ни ст ро ка ем".split(),
}


def create_test_df(spark, schema: str, rows: Iterable, partitions: int = 3):
    """Create a repartitioned DataFrame with extra columns whose names collide with internal ones."""
    df = create_literal_df(spark, schema, rows).repartition(partitions)
    return df.withColumns(
        {name: lit("?") for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def create_documents_df(spark, texts: dict, partitions: int = 3):
    """Create a documents DataFrame from a mapping of doc_id to text.

    Also adds rows that must not affect results: an exact duplicate, a duplicate ID with null text,
    and a row with a null ID.
    """
    edge_case_rows = [(None, "a row without an id")]
    for doc_id, text in list(texts.items())[:1]:
        edge_case_rows += [(doc_id, text), (doc_id, None)]
    return create_test_df(
        spark, "doc_id long, text string", [*texts.items(), *edge_case_rows], partitions
    )


def generate_words(rng: random.Random, count: int, lang: str = "aa") -> list[str]:
    """Generate random words in the given language."""
    return [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(2, 5))) for _ in range(count)
    ]


def generate_text(rng: random.Random, num_sentences: int, lang: str = "aa") -> str:
    """Generate random sentences in the given language, separated by spaces or newlines."""
    return "".join(
        " ".join(generate_words(rng, rng.randint(2, 14), lang)).capitalize()
        + rng.choice([". ", ".\n"])
        for _ in range(num_sentences)
    ).strip()


def find_connected_components(
    ids: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each ID to the smallest ID in its connected component by merging sets."""
    components = {node: {node} for node in ids}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components |= dict.fromkeys(merged, merged)
    return {node: min(members) for node, members in components.items()}
