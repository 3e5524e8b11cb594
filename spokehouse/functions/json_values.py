"""Parse JSON strings into variants and serialize columns as JSON."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    create_map,
    from_json,
    lit,
    octet_length,
    raise_error,
    regexp_replace,
    schema_of_variant,
    struct,
    substring_index,
    to_json,
    transform,
    try_element_at,
    try_parse_json,
    try_variant_get,
    variant_get,
    when,
    xxhash64,
)

from spokehouse.functions.casts import parse_timestamp_ntz, parse_integer
from spokehouse.functions.columns import ColumnOrName, as_column

_JSON_OPTIONS = {
    "ignoreNullFields": "true",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSS",
}

# Maps variant type names to JSON type names; every other variant type is a number.
_JSON_TYPES = {
    "STRING": "string",
    "BOOLEAN": "boolean",
    "VOID": "null",
    "OBJECT": "object",
    "ARRAY": "array",
}

# Spark's parser rejects longer strings, and the failure is indistinguishable from malformed JSON.
_PARSER_LIMIT = 20_000_000

_LOSSY_NUMBER_PATTERN = r":\s*+(?:-0|-?+\d++[.eE]|-?+\d{39})"
_NEXT_NUMBER_PATTERN = r'\G((?:[^"\d-]++|"(?:[^"\\]++|\\.)*+")*+)(-?+\d[\d.eE+-]*+)'


def parse_object(text: ColumnOrName) -> Column:
    """Parse exactly one JSON object without duplicate keys into a variant; otherwise return null.

    Spark's parser stops after the first value and ignores trailing content. To detect this, the
    text is wrapped in an array with its hash appended as a sentinel: the hash is parsed as the
    second element only if nothing but whitespace follows the object.

    Raises an error if parsing may have failed only because of size, to avoid silent data loss.
    """
    text = as_column(text)
    sentinel = xxhash64(text).cast("string")
    wrapped = try_parse_json(concat(lit("["), text, lit(","), sentinel, lit("]")))

    def unwrap(pair: Column) -> Column:
        is_valid = try_variant_get(pair, "$[1]", "string") == sentinel
        too_large = (
            pair.isNull()
            & (octet_length(text) > _PARSER_LIMIT)
            & text.rlike(r"\}\s*+\z")
        )
        error = raise_error(
            concat(lit("JSON too large to parse: "), text.substr(1, 80))
        )
        return when(is_valid, variant_get(pair, "$[0]", "variant")).when(
            too_large, error
        )

    # Passing the parsed value through a lambda prevents Spark from reparsing it for each use.
    return when(text.rlike(r"\A[ \t\r\n]*+\{"), transform(array(wrapped), unwrap)[0])


def parse_numbers_as_strings(text: ColumnOrName) -> Column:
    """Parse valid JSON into a variant, preserving each number's original literal as a string.

    A variant stores ``12.0`` as 12 and rounds very long numbers. To save space, the result is null
    in the common case where no field could be affected.
    """
    text = as_column(text)
    parsed = try_parse_json(regexp_replace(text, _NEXT_NUMBER_PATTERN, '$1"$2"'))
    return when(text.rlike(_LOSSY_NUMBER_PATTERN), parsed)


def spelled_text_at(
    document: ColumnOrName, spellings: ColumnOrName, path: str
) -> Column:
    """Like ``extract_string``, but keep the number literals from ``parse_numbers_as_strings``."""
    value_type = schema_of_variant(try_variant_get(spellings, f"$.{path}", "variant"))
    return when(value_type == "STRING", extract_string(spellings, path)).otherwise(
        extract_string(document, path)
    )


def extract_string(document: ColumnOrName, path: str) -> Column:
    """Extract the string at a dotted, case-sensitive path. Other types are returned as JSON."""
    return try_variant_get(document, f"$.{path}", "string")


def extract_integer(document: ColumnOrName, path: str) -> Column:
    """Extract the number or numeric string at a path, rounded half away from zero, or null."""
    return parse_integer(extract_string(document, path))


def extract_timestamp(document: ColumnOrName, path: str) -> Column:
    """Extract the date or datetime at a path as a timestamp; null if missing or invalid."""
    return parse_timestamp_ntz(extract_string(document, path))


def json_type(value: ColumnOrName) -> Column:
    """Return a variant's JSON type: string, number, boolean, null, object or array."""
    type_map = create_map(*[lit(name) for pair in _JSON_TYPES.items() for name in pair])
    variant_type = substring_index(schema_of_variant(value), "<", 1)
    return coalesce(try_element_at(type_map, variant_type), lit("number"))


def json_object(**fields: ColumnOrName) -> Column:
    """Build a struct whose field names become JSON keys when serialized."""
    return struct(*[as_column(value).alias(key) for key, value in fields.items()])


def serialize_json(value: Column) -> Column:
    """Serialize a struct as compact JSON, omitting null fields."""
    return to_json(value, _JSON_OPTIONS)


def deserialize_json(text: ColumnOrName, schema: str) -> Column:
    """Parse ``serialize_json`` output into a struct, failing if it does not match the schema."""
    return from_json(text, schema, _JSON_OPTIONS | {"mode": "FAILFAST"})
