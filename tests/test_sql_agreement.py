"""Check that every query with an SQL equivalent matches the result of that SQL in DuckDB."""

import pytest

from lexitally.catalog import QUERIES, get_equivalent_sql
from tests.support.compare import assert_tables_equal, to_sorted_rows, run_sql

QUERIES_WITH_SQL = [
    name for name, query in QUERIES.items() if get_equivalent_sql(query)
]


def assert_matches_sql(spark, name, data_dir):
    expected = run_sql(get_equivalent_sql(QUERIES[name]), data_dir)
    assert_tables_equal(QUERIES[name](spark, data_dir), expected)
    return expected


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_sample_data(spark, sample_dir, name):
    assert_matches_sql(spark, name, sample_dir)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_edge_cases_with_large_data_code_paths(
    spark, odd_dir, as_if_large, name
):
    assert len(assert_matches_sql(spark, name, odd_dir)) > 0


@pytest.mark.parametrize("name", QUERIES)
def test_handles_empty_tables(spark, empty_dir, name):
    expected_by_query = {
        "volume_report": [(0, 0, 0, 0, 0, 0)],
        "count_run_report_job": [(0,) * 9],
        "sampled_counts": [(bucket, 0, 0) for bucket in range(5)],
    }
    assert to_sorted_rows(QUERIES[name](spark, empty_dir)) == expected_by_query.get(
        name, []
    )
