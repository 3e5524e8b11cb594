"""Tests for the physical plan properties that queries need in order to scale."""

import re

import pytest

from spokehouse.plans.directory import all_queries
from tests.support import get_physical_plan


def get_query_plan(spark, data_dir, query_name):
    return get_physical_plan(all_queries()[query_name](spark, data_dir))


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("mask_trips_by_role", 0),
        ("weekend_ride_flag", 0),
        ("slowest_queries", 0),
        ("flatten_station_documents", 0),
        ("trips_as_of_timestamp", 1),
        ("net_changes_since", 1),
        ("trip_quality_report", 1),
        ("changed_columns_audit", 2),
        ("reconcile_appended_facts", 2),
        ("station_names_as_of_offset", 2),
        ("warehouse_running_periods", 2),
    ],
)
def test_plan_has_single_scan_and_expected_shuffle_count(
    spark, small_dir, name, shuffles
):
    operators = re.findall(
        r"^\(\d+\) (\w+)", get_query_plan(spark, small_dir, name), re.MULTILINE
    )
    assert (operators.count("Scan"), operators.count("Exchange")) == (1, shuffles)


@pytest.mark.parametrize(
    ("name", "expected"),
    [
        ("pending_changes", r"PushedFilters: .*GreaterThan\(commit_seq,22\)"),
        ("credits_over_time", r"PushedFilters: .*LessThan\(start_time,2018-07-01"),
        ("trips_as_of_timestamp", r"PushedFilters: .*LessThanOrEqual\(changed_at"),
        ("trips_as_of_timestamp", r"row_number\(\), 1, Partial"),
        ("top_destinations_per_station", r"row_number\(\), 5, Partial"),
        ("trips_per_month", r"ReadSchema: struct<starttime:timestamp_ntz>"),
        (
            "masked_rider_report",
            r"ReadSchema: struct<tripduration:\w+,birth_year:\w+,gender:\w+>",
        ),
        ("rider_age", r"\(2018 - birth_year"),
    ],
)
def test_plan_applies_pushdown_optimizations(spark, small_dir, name, expected):
    assert re.search(expected, get_query_plan(spark, small_dir, name))


def test_archive_json_is_parsed_once(spark, small_dir):
    assert (
        get_query_plan(spark, small_dir, "monthly_rides_with_archive").count(
            "parseJson"
        )
        == 1
    )
