"""Tests for CSV validation and parsing against a character-by-character reference parser.

All lines are synthetic, and most are intentionally malformed.
"""

import re
from datetime import date, datetime
from decimal import Decimal
from itertools import product

import pytest
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from spokehouse.sources.csv_format import CsvFormat
from tests.support import create_df


def split_fields(line):
    fields, field, state = [], "", "start"
    for char in line + ",":
        if state == "quoted":
            field, state = (field, "closed") if char == '"' else (field + char, state)
        elif char == ",":
            fields = [*fields, field or None]
            field = ""
            state = "start"
        elif char == '"' and state != "bare":
            field = field + '"' * (state == "closed")
            state = "quoted"
        elif state == "closed":
            return None
        else:
            field, state = field + char, "bare"
    return None if state == "quoted" else fields


def parse_lines(spark, csv_format, lines):
    """Map each line to its parsed values or, if invalid, its rejection reason and column."""
    lines_df = create_df(
        spark, "line_text string", [(line,) for line in lines]
    ).repartition(4)
    line_col = col("line_text")
    valid_df = lines_df.filter(
        csv_format.is_record(line_col) & csv_format.is_valid(line_col)
    )
    parsed = dict(valid_df.select(line_col, csv_format.parse(line_col)).collect())
    rejected = {
        row[0]: f"{row[1]} {row[2]}"
        for row in csv_format.rejected_lines(lines_df).collect()
    }
    assert not parsed.keys() & rejected.keys()
    return parsed | rejected


def make_csv_format(schema_ddl, **options):
    return CsvFormat(StructType.fromDDL(schema_ddl), **options)


def test_field_splitting_matches_reference_parser(spark):
    def get_expected(line):
        fields = split_fields(line)
        if fields is None or len(fields) != 2:
            return "FIELD_COUNT None"
        return tuple(fields)

    lines = [
        "".join(chars) for n in range(1, 8) for chars in product('", \\a', repeat=n)
    ]
    actual = parse_lines(spark, make_csv_format("a string, b string"), lines)
    assert actual == {line: get_expected(line) for line in lines}


def test_rejects_malformed_integers(spark):
    def get_expected(line):
        fields = split_fields(line)
        if fields is None:
            return "FIELD_COUNT None"
        if fields[0] is None or re.fullmatch(r"-?\d+", fields[0]):
            return (fields[0] and int(fields[0]),)
        return "BAD_VALUE n"

    lines = [
        "".join(chars) for n in range(1, 6) for chars in product('" 1-.', repeat=n)
    ]
    assert parse_lines(spark, make_csv_format("n bigint"), lines) == {
        x: get_expected(x) for x in lines
    }


def test_accepts_only_valid_timestamps(spark):
    def get_expected(line):
        try:
            return (datetime.strptime(line, "%Y-%m-%d %H:%M:%S"),)
        except ValueError:
            return "BAD_VALUE t"

    date_parts = product((0, 1900, 2016, 2018), range(14), range(33))
    time_parts = product((0, 23, 24), (59, 60), (59, 60))
    lines = [
        f"{year:04}-{month:02}-{day:02} 12:00:00" for year, month, day in date_parts
    ]
    lines += [
        f"2016-02-29 {hour:02}:{minute}:{second}" for hour, minute, second in time_parts
    ]
    assert parse_lines(spark, make_csv_format("t timestamp_ntz"), lines) == {
        x: get_expected(x) for x in lines
    }


def test_parses_custom_dialect_with_mixed_types(spark):
    csv_format = make_csv_format(
        "n int, price decimal(4,2), paid boolean, day date, note string",
        delimiter="|",
        quote="'",
    )
    expected = {
        "1|12.5|TRUE|2018-01-02|'a|''b'": (
            1,
            Decimal("12.50"),
            True,
            date(2018, 1, 2),
            "a|'b",
        ),
        "2147483648||||": "BAD_VALUE n",
        "|123.4|||": "BAD_VALUE price",
        "||yes||": "BAD_VALUE paid",
        "|||2018-02-29|": "BAD_VALUE day",
        "1,2,3,4,5": "FIELD_COUNT None",
    }
    assert parse_lines(spark, csv_format, ["", *expected]) == expected


def test_strings_can_contain_spark_parser_eof_character(spark):
    expected = {
        '1,a\uffffb,"\ufffe"",\uffff"': (1, "a\uffffb", '\ufffe",\uffff'),
        ',\uffff,""': (None, "\uffff", None),
        "1\uffff,a,b": "BAD_VALUE n",
    }
    assert (
        parse_lines(spark, make_csv_format("n int, a string, b string"), expected)
        == expected
    )


def test_rejects_invalid_format_definitions(spark):
    with pytest.raises(ValueError, match="cannot load"):
        make_csv_format("tags array<string>")
    with pytest.raises(ValueError, match="different characters"):
        make_csv_format("a string", delimiter='"')
