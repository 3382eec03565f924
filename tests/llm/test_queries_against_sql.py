"""Test corpus queries that have a SQL equivalent against the results from DuckDB."""

from __future__ import annotations

import duckdb
import pytest

from tests.samples import collect_sorted_rows
from tillhouse.llm import queries, queries_sql
from tillhouse.llm.datasets import TABLE_SCHEMAS
from tillhouse.queries.datasets import table_path


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.archived_pages, queries_sql.ARCHIVED_PAGES_SQL),
        (queries.backoff_scores, queries_sql.BACKOFF_SCORES_SQL),
    ],
    ids=["archived pages", "backoff scores"],
)
def test_query_matches_reference_sql(spark, sample_dir, query, sql):
    result = query(spark, sample_dir)
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.read_parquet(table_path(sample_dir, name)).create_view(name)
        expected = connection.sql(f"{sql} ORDER BY 1")
        assert result.columns == expected.columns
        assert collect_sorted_rows(result) == list(
            map(pytest.approx, expected.fetchall())
        )
