"""Tests for column expressions: dates, casts, JSON, geo, rider rules and SQL normalization."""

import math
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, lit

from spokehouse.functions import casts, dates, geo, json_values, riders
from spokehouse.functions.sql_text import normalize_sql
from tests.support import at, create_df

VALUE_COLUMN = "value"


def assert_expression_results(spark, input_type, expression, expected):
    df = create_df(
        spark, f"{VALUE_COLUMN} {input_type}", [(value,) for value in expected]
    )
    assert dict(df.select(VALUE_COLUMN, expression).collect()) == expected


def test_timestamps_in_dst_gap_are_not_shifted(spark):
    dst_gap_ts = at("2018-03-11T02:30:15")
    assert_expression_results(
        spark,
        "timestamp_ntz",
        dates.truncate_to_hour(VALUE_COLUMN),
        {dst_gap_ts: at("2018-03-11T02"), None: None},
    )
    assert_expression_results(
        spark,
        "timestamp_ntz",
        dates.truncate_to_day(VALUE_COLUMN),
        {dst_gap_ts: at("2018-03-11")},
    )
    assert_expression_results(
        spark,
        "timestamp_ntz",
        dates.truncate_to_month(VALUE_COLUMN),
        {dst_gap_ts: at("2018-03-01")},
    )
    micros_since_midnight = dates.micros_between(
        dates.truncate_to_day(VALUE_COLUMN), VALUE_COLUMN
    )
    assert_expression_results(
        spark, "timestamp_ntz", micros_since_midnight, {dst_gap_ts: 9_015_000_000}
    )


def test_date_filters_apply_expected_upper_bounds(spark):
    start_date = date(2018, 12, 1)
    end_date = date(2018, 12, 31)
    timestamps = [
        at(text)
        for text in ("2018-12-01", "2018-12-31", "2018-12-31T23:59", "2019-01-01")
    ]
    for condition, match_count in [
        (dates.in_period(VALUE_COLUMN, start_date, end_date), 1),
        (dates.between_timestamps(VALUE_COLUMN, start_date, end_date), 2),
        (dates.in_date_range(VALUE_COLUMN, start_date, end_date), 3),
        (dates.in_month(VALUE_COLUMN, end_date), 3),
    ]:
        assert_expression_results(
            spark,
            "timestamp_ntz",
            condition,
            {ts: i < match_count for i, ts in enumerate(timestamps)},
        )


def test_parse_integer(spark):
    valid_cases = {
        "2": 2,
        "007": 7,
        "2.5": 3,
        "-2.5": -3,
        "2.4" + "9" * 50: 2,
        "1e3": 1000,
    }
    invalid_inputs = [
        None,
        "",
        "2a",
        " 2",
        "2\n",
        "NaN",
        "true",
        "٢",
        str(2**63),
        "1e99",
    ]
    expected = valid_cases | {str(2**63 - 1): 2**63 - 1} | dict.fromkeys(invalid_inputs)
    assert_expression_results(
        spark, "string", casts.parse_integer(col(VALUE_COLUMN)), expected
    )


def test_rounded_mean_is_exact_near_rounding_midpoint(spark):
    count = 10**12
    midpoint_sum = 10_495 * count // 1000
    expected = {
        midpoint_sum: Decimal("10.50"),
        midpoint_sum - 1: Decimal("10.49"),
        -midpoint_sum: Decimal("-10.50"),
    }
    assert_expression_results(
        spark, "bigint", casts.rounded_mean(VALUE_COLUMN, lit(count)), expected
    )
    assert_expression_results(
        spark, "bigint", casts.rounded_mean(VALUE_COLUMN, lit(0)), {0: None}
    )


def test_parse_object_requires_single_object_without_duplicate_keys(spark):
    # The malformed inputs are synthetic.
    valid = ["{}", ' \n{"a": {"a": 1}}\r\n\t']
    invalid = [
        None,
        "",
        "[]",
        "1",
        '{"a":1} x',
        "{}{}",
        "{},1]",
        '{"a":1,"\\u0061":2}',
        '{"a":',
    ]
    expected = dict.fromkeys(valid, True) | dict.fromkeys(invalid, False)
    assert_expression_results(
        spark, "string", json_values.parse_object(VALUE_COLUMN).isNotNull(), expected
    )


def test_serialize_json_omits_null_fields(spark):
    document = json_values.json_object(
        a=VALUE_COLUMN, b=json_values.json_object(c=VALUE_COLUMN)
    )
    expected = {None: '{"b":{}}', 1: '{"a":1,"b":{"c":1}}'}
    assert_expression_results(
        spark, "int", json_values.serialize_json(document), expected
    )


def test_distances_along_the_equator(spark):
    half_circumference = math.pi * geo.EARTH_RADIUS_M
    zero = lit(0.0)
    expected = {
        0.0: 0.0,
        90.0: pytest.approx(half_circumference / 2),
        -180.0: pytest.approx(half_circumference),
    }
    assert_expression_results(
        spark,
        "double",
        geo.distance_m(zero, zero, zero, VALUE_COLUMN),
        expected | {None: None},
    )


def test_registered_rider_functions_are_callable_from_sql(spark):
    riders.register(spark)
    row = spark.sql("""
        SELECT rider_age(1990, DATE '2018-08-01'), rider_age(NULL), rider_age(year(current_date())),
               is_weekend(TIMESTAMP_NTZ '2018-06-10 23:59:59'),
               is_weekend(TIMESTAMP_NTZ '2018-06-11 00:00:00'), is_weekend(NULL)
        """).first()
    assert tuple(row) == (28, None, 0, True, False, False)


@pytest.mark.parametrize(
    ("shape", "texts"),
    [
        (
            "select a, b from t1 where x = ?",
            [
                "SELECT a,b FROM T1 WHERE x=1",
                "select  a , b\nfrom t1 where x = -2.5e3 ;",
                "select a, b from t1 where x = 'it''s -- no /* comment' -- why not 'this'",
                "/* it's\nfirst */ select a, b/**/from t1 where x = TRUE",
                "select a, b from t1 where x = $$ 'a' $$",
                "select a, b from t1 where x = 'a\\'b'",
            ],
        ),
        ("x in (?)", ["x in (1)", "x IN ('a', -2,3)", f"x in ({'1, ' * 50_000}1)"]),
        ('select "it\'s 1", $1, true_x, y - ?', ['select "it\'s 1", $1, true_x, y-1']),
        (
            "copy into t from @in1 / ?",
            ["copy into t from @in1/a/", "COPY INTO T FROM @IN1/7/b"],
        ),
        ("", ["", " -- nothing"]),
    ],
)
def test_normalize_sql_ignores_literals_comments_and_formatting(spark, shape, texts):
    assert_expression_results(
        spark, "string", normalize_sql(VALUE_COLUMN), dict.fromkeys(texts, shape)
    )


def test_normalize_sql_does_not_truncate_long_statements(spark):
    prefix = "select " + "abc, " * 40_000
    statements = [prefix + "x from a", prefix + "x from b"]
    assert_expression_results(
        spark, "string", normalize_sql(VALUE_COLUMN), {sql: sql for sql in statements}
    )
