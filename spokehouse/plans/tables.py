"""Maintenance queries for catalog tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from spokehouse.plans.parameters import TODAY
from spokehouse.reports.rides import implausible_birth_year
from spokehouse.sources.catalog import Database
from spokehouse.sources.inputs import read_table
from spokehouse.warehouse import rebuild_facts


def clear_implausible_birth_years(
    spark: SparkSession, data_dir: str, *, today: date = TODAY
) -> DataFrame:
    """Save trips as a catalog table, then set implausible birth years to null."""
    database = Database.in_work_folder(spark, "cleaning")
    database.create_as("trips", read_table(spark, data_dir, "trips"))
    database.update("trips", implausible_birth_year(today), {"birth_year": lit(None)})
    return database.read("trips")


def yearly_rides_from_rebuilt_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the monthly fact table from all trips and return the ``yearly_rides`` view."""
    database = Database.in_work_folder(spark, "facts")
    rebuild_facts(database, read_table(spark, data_dir, "trips"))
    return database.read("yearly_rides")
