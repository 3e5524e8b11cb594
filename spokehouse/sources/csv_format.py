"""A reusable format definition for validating and parsing delimited text files."""

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    from_csv,
    isnull,
    length,
    lit,
    nullif,
    regexp_extract_all,
    replace,
    substring,
    when,
)
from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructType,
    TimestampNTZType,
)

from spokehouse.functions.casts import (
    TIME_PATTERN,
    DATE_PATTERN,
    DECIMAL_PATTERN,
    INTEGER_PATTERN,
    matches_pattern,
)
from spokehouse.functions.columns import quoted
from spokehouse.schemas import STRING, struct

# Spark's CSV parser treats the noncharacter U+FFFF as a line ending, so substitute a placeholder.
_PARSER_LINE_END, _STAND_IN = "\uffff", "\ufffe"

_SAFE_DATE_PATTERN = (
    r"[1-9]\d{3}-(?:(?:0[1-9]|1[0-2])-(?:0[1-9]|1\d|2[0-8])"
    r"|(?:0[13-9]|1[0-2])-(?:29|30)|(?:0[13578]|1[02])-31)"
)
_SAFE_TIME_PATTERN = r"(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d++)?+"

# Data type -> (required value pattern, stricter pattern that guarantees a successful cast).
# Strings accept any value. Decimals have no safe pattern because the cast depends on precision.
_PATTERNS_BY_TYPE = {
    StringType: (None, None),
    IntegerType: (INTEGER_PATTERN, r"-?+\d{1,9}+"),
    LongType: (INTEGER_PATTERN, r"-?+\d{1,18}+"),
    DoubleType: (DECIMAL_PATTERN, r"-?+\d++\.?+\d*+"),
    DecimalType: (DECIMAL_PATTERN, "(?!)"),
    BooleanType: ("(?i:true|false)", "true|false"),
    DateType: (DATE_PATTERN, _SAFE_DATE_PATTERN),
    TimestampNTZType: (
        f"{DATE_PATTERN} {TIME_PATTERN}",
        f"{_SAFE_DATE_PATTERN} {_SAFE_TIME_PATTERN}",
    ),
}


@dataclass(frozen=True)
class CsvFormat:
    """A CSV format with one record per line and optionally quoted fields.

    Embedded quotes are escaped by doubling, and empty fields are read as null. The first
    ``header_lines`` lines of every file are skipped without validation.
    """

    schema: StructType
    delimiter: str = ","
    quote: str = '"'
    line_end: str = "\n"
    header_lines: int = 0

    def __post_init__(self) -> None:
        if (
            len(self.delimiter) != 1
            or len(self.quote) != 1
            or self.delimiter == self.quote
        ):
            raise ValueError("delimiter and quote must be two different characters")
        if not self.line_end or self.header_lines < 0:
            raise ValueError(
                "line_end must not be empty, and header_lines must not be negative"
            )
        for field in self.schema:
            if type(field.dataType) not in _PATTERNS_BY_TYPE:
                raise ValueError(
                    f"cannot load {field.simpleString()} from delimited text"
                )

    def is_record(self, line: Column) -> Column:
        """Check that the line is non-empty."""
        return line != ""

    def is_valid(self, line: Column) -> Column:
        """Check that the line matches the schema's field count and data types.

        A single regex is the fast path for nearly all valid lines. For the rest, a more permissive
        regex checks quoting and value formats, and Spark's parser detects overflow and invalid dates.
        """
        patterns, safe_patterns = zip(
            *(_PATTERNS_BY_TYPE[type(field.dataType)] for field in self.schema)
        )
        validation_schema = struct(self.schema, _unparsed=STRING)
        parsed = self._from_csv(
            line, validation_schema, columnNameOfCorruptRecord="_unparsed"
        )
        is_parseable = self._has_fields(line, patterns) & parsed["_unparsed"].isNull()
        return self._has_fields(line, safe_patterns) | is_parseable

    def parse(self, line: Column) -> Column:
        """Parse a valid line into a struct of typed values, failing on unparseable input."""
        parsed = with_original_strings = self._from_csv(
            line, self.schema, mode="FAILFAST"
        )
        fields = self._fields(line)
        for position, column in enumerate(self.schema):
            if column.dataType == STRING:
                text = self._unquoted(fields[position])
                with_original_strings = with_original_strings.withField(
                    quoted(column.name), text
                )
        return when(line.contains(_PARSER_LINE_END), with_original_strings).otherwise(
            parsed
        )

    def rejected_lines(self, lines: DataFrame) -> DataFrame:
        """Return rows with an invalid ``line_text``, adding ``reason`` and the first ``bad_column``.

        The reason is FIELD_COUNT if the line does not split into the expected number of fields,
        and BAD_VALUE otherwise. Only invalid lines are checked field by field.
        """
        line = col("line_text")
        field_count_matches = self._has_fields(line, [None] * len(self.schema))
        return (
            lines.filter(self.is_record(line) & ~self.is_valid(line))
            .withColumn("_fields", when(field_count_matches, self._fields(line)))
            .withColumn(
                "reason", when(isnull("_fields"), "FIELD_COUNT").otherwise("BAD_VALUE")
            )
            .withColumn("bad_column", self._first_misfit(col("_fields")))
            .drop("_fields")
        )

    def _fields(self, line: Column) -> Column:
        field_pattern = rf"\G({self._field_form(None)}){re.escape(self.delimiter)}"
        return regexp_extract_all(concat(line, lit(self.delimiter)), lit(field_pattern))

    def _unquoted(self, field: Column) -> Column:
        inner = substring(field, 2, length(field) - 2)
        unescaped = replace(inner, lit(self.quote * 2), lit(self.quote))
        return nullif(
            when(field.startswith(self.quote), unescaped).otherwise(field), lit("")
        )

    def _first_misfit(self, fields: Column) -> Column:
        invalid_columns = []
        for position, column in enumerate(self.schema):
            if pattern := _PATTERNS_BY_TYPE[type(column.dataType)][0]:
                field = fields[position]
                value = replace(field, lit(self.quote))
                is_castable = (value == "") | value.try_cast(
                    column.dataType
                ).isNotNull()
                is_valid_field = (
                    matches_pattern(field, self._field_form(pattern)) & is_castable
                )
                invalid_columns.append(when(~is_valid_field, column.name))
        return coalesce(*invalid_columns, lit(None).cast("string"))

    def _has_fields(self, line: Column, value_patterns: Sequence[str | None]) -> Column:
        return matches_pattern(
            line, re.escape(self.delimiter).join(map(self._field_form, value_patterns))
        )

    def _field_form(self, value_pattern: str | None) -> str:
        """Build the regex for a single field, which may be quoted, unquoted or empty."""
        quote = re.escape(self.quote)
        delimiter = re.escape(self.delimiter)
        if value_pattern is not None:
            return f"(?:{value_pattern}|{quote}(?:{value_pattern}|){quote}|)"
        quoted_chars, unquoted_chars = (
            f"[^{terminator}]*+" for terminator in (quote, delimiter)
        )
        return f"(?:{quote}{quoted_chars}(?:{quote}{quote}{quoted_chars})*+{quote}|(?!{quote}){unquoted_chars})"

    def _from_csv(self, line: Column, schema: StructType, **options: str) -> Column:
        dialect = {"sep": self.delimiter, "quote": self.quote, "escape": self.quote}
        sanitized_line = replace(line, lit(_PARSER_LINE_END), lit(_STAND_IN))
        return from_csv(sanitized_line, schema.toDDL(), dialect | options)
