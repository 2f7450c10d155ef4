"""Check that queries with a SQL equivalent return the same results as the reference SQL."""

import duckdb
import pytest

from ridetally.definitions import build_sql
from ridetally.llm import queries
from tests.support import assert_same_rows


@pytest.mark.parametrize(
    "name",
    ["exact_duplicates", "quality_verdicts", "repeated_passages", "near_duplicates"],
)
def test_query_matches_reference_sql_on_sample_documents(spark, sample_dir, name):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample_dir}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(build_sql(name)).to_arrow_table()
    assert_same_rows(getattr(queries, name)(spark, sample_dir), expected)
