"""Tests that queries with reference SQL match DuckDB on typical, edge-case and empty datasets."""

import importlib
import importlib.util

import pytest

from spokehouse.plans.directory import all_queries
from tests.support import assert_matches_sql, connect_duckdb


def _get_reference_sql(query):
    module_name = f"{query.__module__}_sql"
    if importlib.util.find_spec(module_name):
        return getattr(
            importlib.import_module(module_name), query.__name__.upper(), None
        )
    return None


QUERIES = {
    name: query for name, query in all_queries().items() if _get_reference_sql(query)
}


@pytest.mark.parametrize("name", QUERIES)
def test_rows_match_reference_sql(spark, data_dir, name):
    assert_matches_sql(
        QUERIES[name](spark, data_dir), _get_reference_sql(QUERIES[name]), data_dir
    )


@pytest.mark.parametrize(
    ("name", "sort_columns"),
    [
        ("trips_per_month", ["month"]),
        ("station_top_destinations", ["rides"]),
        ("credits_over_time", ["warehouse_name", "usage_date"]),
        ("credits_by_warehouse", ["warehouse_name"]),
        ("time_by_query_type", ["average_execution_time"]),
        ("slowest_queries", ["query_id"]),
    ],
)
def test_sort_order_matches_reference_sql(spark, awkward_dir, name, sort_columns):
    result_df = QUERIES[name](spark, awkward_dir)
    actual = result_df.collect()
    expected = (
        connect_duckdb(awkward_dir).sql(_get_reference_sql(QUERIES[name])).fetchall()
    )
    for column_index in map(result_df.columns.index, sort_columns):
        assert [row[column_index] for row in actual] == [
            row[column_index] for row in expected
        ]
