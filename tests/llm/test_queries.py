"""Tests that queries match their SQL definitions and handle empty input."""

import pytest

from skytally.llm import queries
from skytally.llm.definitions import load_sql_definition
from tests.llm.corpus import make_documents_df
from tests.support.compare import assert_same_rows, run_sql

QUERIES_WITH_SQL = [
    queries.exact_duplicates,
    queries.repeated_passages,
    queries.quality_verdicts,
]
QUERIES_WITHOUT_SQL = [
    queries.near_duplicates,
    queries.source_mixture,
    queries.balanced_shards,
    queries.packed_pieces,
    queries.predicted_languages,
]


@pytest.mark.parametrize("query", QUERIES_WITH_SQL)
def test_query_matches_sql_definition(spark, sample_dir, query):
    expected = run_sql(sample_dir, load_sql_definition(query.__name__))
    assert_same_rows(query(spark, sample_dir).toArrow(), expected)


@pytest.mark.parametrize("query", QUERIES_WITH_SQL + QUERIES_WITHOUT_SQL)
def test_empty_input_returns_no_rows(spark, tmp_path, query):
    make_documents_df(spark).write.parquet(str(tmp_path / "documents.parquet"))
    assert query(spark, str(tmp_path)).collect() == []
