"""Import and export Parquet files for exchange with external systems."""

from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from spokehouse.operators.rows import conform_to_schema
from spokehouse.schemas import BOOLEAN, INT, STRING, struct
from spokehouse.sources.tables import Table, save_table

_COLUMN_INFO_SCHEMA = struct(
    column_name=STRING, data_type=STRING, nullable=BOOLEAN, ordinal=INT
)


def unload(df: DataFrame, path: str) -> DataFrame:
    """Export a DataFrame with uppercase column names, overwriting any previous export.

    Returns a DataFrame that reads the exported files in place.
    """
    return save_table(
        df.toDF(*[name.upper() for name in df.columns]), path, replace=True
    )


def read_with_merged_schema(spark: SparkSession, path: str) -> DataFrame:
    """Read Parquet files of unknown schema, merging the schemas from all file footers."""
    return spark.read.option("mergeSchema", True).parquet(path)


def infer_schema(spark: SparkSession, path: str) -> DataFrame:
    """Describe a Parquet directory's schema: one row per column, with its type and position."""
    columns = [
        {
            "column_name": field.name,
            "data_type": field.dataType.simpleString(),
            "nullable": field.nullable,
            "ordinal": ordinal,
        }
        for ordinal, field in enumerate(read_with_merged_schema(spark, path).schema)
    ]
    return spark.createDataFrame(pa.Table.from_pylist(columns), _COLUMN_INFO_SCHEMA)


def load_parquet_folders(table: Table, *paths: str) -> None:
    """Append directories of Parquet files to a table in a single write.

    Column order, casing and types may differ between directories: columns are matched by name and
    cast to the table's schema. A failed cast aborts the load without appending any rows.
    """
    source_dfs = [
        conform_to_schema(read_with_merged_schema(table.spark, path), table.schema)
        for path in paths
    ]
    table.append(reduce(DataFrame.union, source_dfs))
