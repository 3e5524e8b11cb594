"""Convert between rows and nested JSON documents."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_join,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    isnotnull,
    isnull,
    left,
    length,
    lit,
    octet_length,
    raise_error,
    spark_partition_id,
    try_variant_get,
    when,
)

from spokehouse.functions.json_values import (
    json_object,
    serialize_json,
    json_type,
    parse_object,
)
from spokehouse.sources.work import materialize_with_metrics

# Spark's size limit for a single value, minus headroom for the rest of the row.
MAX_DOCUMENT_BYTES = 2**31 - 2**24


def build_nested_documents(
    df: DataFrame,
    header: Mapping[str, str],
    array_key: str,
    element: Column,
    totals: Mapping[str, Column],
) -> DataFrame:
    """Build one JSON ``document`` per group, containing an array with one element per row.

    ``header`` maps the document's other keys to the grouping columns. ``totals`` are values to sum
    per group. A group's rows are first serialized into one fragment per input partition, so a single
    task only has to combine the serialized text of a large group. If a document would exceed
    Spark's value size limit, an error is raised before its fragments are concatenated.
    """
    keys = list(header.values())
    sums = [F.sum(name).alias(name) for name in totals]
    joined_text = array_join(collect_list("_text"), ",")
    temp_columns = {"_text": serialize_json(element), "_task": spark_partition_id()}
    elements = df.withColumns({**totals, **temp_columns})
    fragments = elements.groupBy(*keys, "_task").agg(*sums, joined_text.alias("_text"))

    empty_document = serialize_json(
        json_object(**header, **{array_key: F.array().cast("array<string>")})
    )
    size_bytes = F.sum(octet_length("_text") + 1).over(Window.partitionBy(*keys))
    error_message = concat(
        lit("a group is too large for one document: "), empty_document
    )
    validated_text = when(
        size_bytes > MAX_DOCUMENT_BYTES, raise_error(error_message)
    ).otherwise(col("_text"))
    document = concat(
        left(empty_document, length(empty_document) - len("]}")), joined_text, lit("]}")
    )
    return (
        fragments.withColumn("_text", validated_text)
        .groupBy(*keys)
        .agg(*sums, document.alias("document"))
    )


def parse_valid_records(df: DataFrame, text_column: str) -> DataFrame:
    """Parse text into the variant column ``document``, keeping rows that are exactly one JSON object."""
    # Use explode because a filter would be pushed below the projection, parsing every text twice.
    parsed = array_compact(F.array(parse_object(text_column)))
    return df.select(explode(parsed).alias("document"))


def extract_typed_columns(
    documents: DataFrame, fields: Mapping[str, Column]
) -> DataFrame:
    """Select ``fields`` from the documents as named, typed columns."""
    return documents.select([value.alias(name) for name, value in fields.items()])


def flatten(
    documents: DataFrame,
    array_path: str,
    document_fields: Mapping[str, Column],
    element_fields: Mapping[str, Column],
) -> DataFrame:
    """Explode the array at ``array_path`` in the variant column ``document``, one row per element.

    ``document_fields`` read ``document`` and are computed once per document; ``element_fields``
    read ``element``. A non-array value at the path produces no rows. No shuffle is required.
    """
    array = try_variant_get("document", f"$.{array_path}", "variant")
    parents = extract_typed_columns(documents, {**document_fields, "_array": array})
    members = documents.sparkSession.tvf.variant_explode(col("_array").outer())
    elements = parents.lateralJoin(members.toDF("_position", "_key", "element"))
    # variant_explode also expands objects. Keep only array elements, which have a null key.
    return extract_typed_columns(
        elements.filter(isnull("_key")),
        {name: col(name) for name in document_fields} | dict(element_fields),
    )


def profile_json_keys(documents: DataFrame) -> DataFrame:
    """Return the count and fraction of documents for each top-level key and JSON type."""
    members = documents.sparkSession.tvf.variant_explode_outer(col("document").outer())
    # Each document has exactly one first row, so counting those gives the total in the same scan.
    first_row_count = count_if(isnull("pos") | (col("pos") == 0))
    counts = (
        documents.lateralJoin(members)
        .groupBy(col("key").alias("key_name"), json_type("value").alias("json_type"))
        .agg(count("*").alias("records"), first_row_count.alias("firsts"))
    )
    counts, metrics = materialize_with_metrics(
        counts, "keys", documents=F.sum("firsts")
    )
    profile = counts.filter(isnotnull("key_name")).drop("firsts")
    return profile.withColumn("share", col("records") / metrics["documents"])
