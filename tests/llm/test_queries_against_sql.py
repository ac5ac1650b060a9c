"""Test that the deduplication queries match their reference SQL run in DuckDB."""

import duckdb
import pytest

from spreadline.llm import queries
from spreadline.sources.archive import table_path
from tests.support import assert_same_rows


@pytest.mark.parametrize(
    "query",
    [
        queries.near_duplicate_documents,
        queries.near_duplicate_embeddings,
        queries.documents_without_repeated_lines,
        queries.documents_without_repeated_passages,
    ],
)
def test_query_matches_reference_sql(spark, sample, query):
    with duckdb.connect() as connection:
        for table_name in ("documents", "embeddings"):
            connection.read_parquet(table_path(sample, table_name)).create_view(
                table_name
            )
        expected = connection.sql(
            queries.get_reference_sql(query.__name__)
        ).to_arrow_table()
    actual_df = query(spark, sample)
    assert actual_df.columns == expected.column_names
    assert_same_rows(actual_df, expected)
