"""Helpers for conforming DataFrames to a schema and updating rows conditionally."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when
from pyspark.sql.types import StructField, StructType

from spokehouse.functions.casts import cast_to
from spokehouse.functions.columns import ColumnOrName, quoted


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that the optimizer recognizes as empty."""
    return (
        spark.range(1)
        .select(lit(None).cast(schema).alias("row"))
        .select("row.*")
        .limit(0)
    )


def _cast_to_field(source: StructField | None, target: StructField) -> ColumnOrName:
    if source == target:
        return quoted(target.name)
    if source is None:
        value = lit(None).cast(target.dataType)
    else:
        value = cast_to(col(quoted(source.name)), source.dataType, target.dataType)
    return value.alias(target.name, metadata=target.metadata or None)


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Conform a DataFrame to ``schema``, matching column names case-insensitively.

    Values are cast to the target types, missing columns are filled with null and extra columns
    are dropped. Raises ``ValueError`` if multiple columns match the same target field.
    """
    if df.schema == schema:
        return df
    columns = []
    for target in schema:
        matches = [
            field for field in df.schema if field.name.lower() == target.name.lower()
        ]
        if len(matches) > 1:
            raise ValueError(f"several columns match {target.name!r}")
        columns.append(_cast_to_field(matches[0] if matches else None, target))
    return df.select(columns)


def conform_by_position(df: DataFrame, schema: StructType) -> DataFrame:
    """Rename and cast columns to match ``schema`` by position, as ``INSERT ... SELECT`` does."""
    if len(df.columns) != len(schema):
        raise ValueError(f"expected {len(schema)} columns, got {len(df.columns)}")
    return conform_to_schema(df.toDF(*schema.names), schema)


def update_where(
    df: DataFrame, condition: Column, values: Mapping[str, Column]
) -> DataFrame:
    """Update columns in rows matching ``condition``. All expressions use the pre-update values."""
    return df.withColumns(
        {
            name: when(condition, value).otherwise(col(quoted(name)))
            for name, value in values.items()
        }
    )
