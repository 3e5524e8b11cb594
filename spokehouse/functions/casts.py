"""Type conversions with stricter format checks and more careful rounding than Spark's casts."""

from pyspark.sql import Column
from pyspark.sql.functions import lit, regexp_substr, try_divide
from pyspark.sql.types import DataType, FractionalType, IntegralType, StringType

from spokehouse.functions.columns import ColumnOrName, as_column

# Accepted string formats. Spark's casts also accept surrounding whitespace, special values
# such as NaN, and partial dates, which would let malformed input through.
INTEGER_PATTERN = r"[+-]?+\d++"
DECIMAL_PATTERN = r"[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+[0-2]?\d{1,2})?+"
DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
TIME_PATTERN = r"\d\d:\d\d:\d\d(?:\.\d++)?+"


def matches_pattern(text: Column, pattern: str) -> Column:
    """Return true where the entire string matches the regular expression."""
    return text.rlike(rf"\A(?:{pattern})\z")


def _null_unless_matches(text: Column, pattern: str) -> Column:
    """Return the string if it fully matches the pattern, otherwise null."""
    return regexp_substr(text, lit(rf"\A(?:{pattern})\z"))


def parse_integer(text: Column) -> Column:
    """Parse a decimal as bigint, rounding half away from zero; null if invalid or on overflow."""
    return (
        _null_unless_matches(text, DECIMAL_PATTERN)
        .try_cast("decimal(38,0)")
        .try_cast("bigint")
    )


def parse_timestamp_ntz(text: Column) -> Column:
    """Parse a date, optionally followed by a space and a time of day; null if invalid."""
    return _null_unless_matches(text, f"{DATE_PATTERN}(?: {TIME_PATTERN})?").try_cast(
        "timestamp_ntz"
    )


def cast_to(column: Column, source: DataType, target: DataType) -> Column:
    """Cast a column to the target type. Casts to integer types round instead of truncating."""
    if source == target:
        return column
    if isinstance(target, IntegralType) and isinstance(
        source, FractionalType | StringType
    ):
        column = column.cast("decimal(38,0)")
    return column.cast(target)


def rounded_mean(total: ColumnOrName, count: ColumnOrName) -> Column:
    """Divide an integer total by a count, rounding half away from zero to two decimal places.

    The division keeps 19 decimal places, so a mean close to a rounding tie is never treated as one.
    Returns null if the count is zero.
    """
    total, count = (
        as_column(column).cast("decimal(19,0)") for column in (total, count)
    )
    return try_divide(total, count).cast("decimal(38,2)")
