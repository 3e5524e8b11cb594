"""Tests for ad hoc SQL over the registered views, using DuckDB as the reference."""

import pytest

from spokehouse.plans.history_sql import TRIPS_AS_OF_TIMESTAMP
from spokehouse.plans.views import register_views
from tests.support import assert_matches_sql, assert_same_rows, connect_duckdb

STATEMENTS = [
    "SELECT * FROM trips WHERE 1 = 0",
    "SELECT count(*), max(starttime) FROM trips WHERE true AND gender IN (1, 2)",
    """
    WITH timed AS (SELECT lower(usertype) AS kind, power(tripduration / 60, 2) AS square FROM trips)
    SELECT kind, CASE WHEN square > 100 THEN 'long' ELSE 'short' END, round(avg(square), 2)
    FROM timed GROUP BY 1, 2
    """,
    """
    SELECT DISTINCT date_part('year', starttime), start_station_name FROM trips
    WHERE start_station_id = (SELECT min(start_station_id) FROM trips)
    """,
]


def test_common_queries_match_duckdb(spark, small_dir):
    register_views(spark, small_dir, "ANALYST")
    for sql in STATEMENTS:
        assert_same_rows(
            spark.sql(sql).collect(), connect_duckdb(small_dir).sql(sql).fetchall()
        )


@pytest.mark.parametrize(
    ("role", "bikes"), [("SYSADMIN", {None, 1, 2, 3}), ("DEVELOPER", {0})]
)
def test_tagged_columns_are_masked_by_role(spark, awkward_dir, role, bikes):
    register_views(spark, awkward_dir, role)
    result_df = spark.sql(
        "SELECT DISTINCT bikeid FROM trips WHERE is_weekend(starttime)"
    )
    assert {row.bikeid for row in result_df.collect()} == bikes


def test_sql_supports_time_travel(spark, awkward_dir):
    register_views(spark, awkward_dir, "ANALYST")
    snapshot_df = spark.sql(
        "SELECT * FROM trips_at(TIMESTAMP_NTZ '2018-06-20 14:30:00')"
    )
    assert_matches_sql(snapshot_df, TRIPS_AS_OF_TIMESTAMP, awkward_dir)
