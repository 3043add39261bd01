"""Tests comparing each query with its reference SQL on typical, edge-case and empty tables."""

import pytest

from tests.comparison import assert_query_matches
from tillbook.plain_sql import get_statement, find_statement_files
from tillbook.registry import get_all_queries

QUERIES = get_all_queries()
QUERIES_WITH_SQL = [name for name in QUERIES if name in find_statement_files()]
QUERIES_WITHOUT_SQL = [name for name in QUERIES if name not in QUERIES_WITH_SQL]
EMPTY_INPUT_ROW_COUNTS = {"approx_quality_scores": 9, "warehouse_star_load": 5}


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(spark, small_dir, awkward_dir, empty_dir, name):
    assert_query_matches(
        spark, QUERIES[name], get_statement(name), [small_dir, awkward_dir, empty_dir]
    )


@pytest.mark.parametrize("name", ["load_log_compaction", "dq_failure_episodes"])
def test_long_series_path_matches_reference_sql(spark, awkward_dir, monkeypatch, name):
    monkeypatch.setattr("tillbook.operators.running.SHORT_SERIES_ROWS", 1)
    assert_query_matches(spark, QUERIES[name], get_statement(name), [awkward_dir])
