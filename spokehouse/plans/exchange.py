"""Export trips to Parquet and read the exported files back."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from spokehouse.functions.dates import between_timestamps, date_of
from spokehouse.schemas import TRIPS
from spokehouse.sources import parquet_files
from spokehouse.sources.inputs import read_table
from spokehouse.sources.tables import Table
from spokehouse.sources.work import new_work_folder

# Start and end timestamps of the export range, both inclusive.
FIRST = datetime(2018, 5, 1)
LAST = datetime(2018, 5, 30)


def _export_trips(
    spark: SparkSession, data_dir: str, first: datetime, last: datetime
) -> str:
    """Export trips that start within a time range and return the output directory."""
    export_dir = new_work_folder(spark, "export")
    trips = read_table(spark, data_dir, "trips")
    parquet_files.unload(
        trips.filter(between_timestamps("starttime", first, last)), export_dir
    )
    return export_dir


def export_trips_parquet(
    spark: SparkSession,
    data_dir: str,
    *,
    first: datetime = FIRST,
    last: datetime = LAST
) -> DataFrame:
    """Export trips in a time range and compute daily totals directly from the exported files."""
    exported = spark.read.parquet(_export_trips(spark, data_dir, first, last))
    return exported.groupBy(date_of("STARTTIME").alias("ride_date")).agg(
        count("*").alias("rides"), F.sum("TRIPDURATION").alias("total_duration")
    )


def reload_trips_parquet(
    spark: SparkSession,
    data_dir: str,
    *,
    first: datetime = FIRST,
    last: datetime = LAST
) -> DataFrame:
    """Export trips in a time range and reload them by column name into a new trips table."""
    table = Table(spark, new_work_folder(spark, "trips"), TRIPS)
    parquet_files.load_parquet_folders(
        table, _export_trips(spark, data_dir, first, last)
    )
    return table.read()


def infer_export_schema(
    spark: SparkSession,
    data_dir: str,
    *,
    first: datetime = FIRST,
    last: datetime = LAST
) -> DataFrame:
    """Export trips in a time range and infer the schema from the exported files."""
    return parquet_files.infer_schema(
        spark, _export_trips(spark, data_dir, first, last)
    )
