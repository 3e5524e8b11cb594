"""JSON document queries: typed views over raw records, and nesting and flattening trips."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from spokehouse.functions.columns import all_not_null
from spokehouse.functions.dates import in_date_range
from spokehouse.operators.documents import profile_json_keys, parse_valid_records
from spokehouse.reports import people, rides
from spokehouse.reports import trip_documents as documents
from spokehouse.sources.inputs import read_table
from spokehouse.sources.json_records import sift_records, store_records
from spokehouse.sources.tables import save_table
from spokehouse.sources.work import materialize, new_work_folder

STATION = 239
# Date ranges include the end date.
SATURDAY = date(2018, 6, 9)
SUNDAY = date(2018, 6, 10)
WEEK_START = date(2018, 6, 1)
WEEK_END = date(2018, 6, 7)


def _read_trips_between(
    spark: SparkSession, data_dir: str, first: date, last: date
) -> DataFrame:
    return read_table(spark, data_dir, "trips").filter(
        in_date_range("starttime", first, last)
    )


def _materialize_station_trips(trips: DataFrame, station: int) -> DataFrame:
    """Materialize a station's trips for reuse, so the source table is scanned only once."""
    return materialize(trips.filter(col("start_station_id") == station), "trips")


def people_typed_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the contact records as documents and expose them as the typed view ``contacts``."""
    stored = store_records(
        read_table(spark, data_dir, "people_json"), new_work_folder(spark, "people")
    )
    people.contacts(stored.documents).createOrReplaceTempView("contacts")
    return spark.table("contacts")


def json_key_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the JSON keys in the contact records by value type and frequency."""
    return profile_json_keys(
        parse_valid_records(read_table(spark, data_dir, "people_json"), "raw_json")
    )


def trip_documents(
    spark: SparkSession,
    data_dir: str,
    *,
    station: int = STATION,
    first: date = SATURDAY,
    last: date = SUNDAY,
) -> DataFrame:
    """Build a document per trip for one station and weekend, including that day's user types."""
    trips = _materialize_station_trips(
        _read_trips_between(spark, data_dir, first, last), station
    )
    return documents.build_trip_documents(trips)


def station_trip_list_documents(
    spark: SparkSession,
    data_dir: str,
    *,
    station: int = STATION,
    first: date = SATURDAY,
    last: date = SUNDAY,
) -> DataFrame:
    """Join each trip for one station and weekend to a document listing all of that day's trips."""
    trips = _materialize_station_trips(
        _read_trips_between(spark, data_dir, first, last), station
    )
    return documents.join_station_day_documents(trips)


def station_day_document_table(
    spark: SparkSession,
    data_dir: str,
    *,
    first: date = WEEK_START,
    last: date = WEEK_END,
) -> DataFrame:
    """Store one week of trips as one nested document per station name and day."""
    nested = documents.build_station_day_documents(
        _read_trips_between(spark, data_dir, first, last)
    )
    return save_table(nested, new_work_folder(spark, "station_days"), replace=True)


def flatten_week_per_trip_documents(
    spark: SparkSession,
    data_dir: str,
    *,
    first: date = WEEK_START,
    last: date = WEEK_END,
) -> DataFrame:
    """Count how often each trip appears when a week of per-trip documents is flattened."""
    return documents.count_flattened_duplicates(
        _read_trips_between(spark, data_dir, first, last)
    )


def nest_and_flatten_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store trips that have a start time as station-day documents and flatten them back to rows."""
    trips = read_table(spark, data_dir, "trips").filter(all_not_null("starttime"))
    stored = save_table(
        documents.build_station_day_documents(trips),
        new_work_folder(spark, "station_days"),
    )
    return documents.flatten_station_days(stored)


def flatten_station_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid archive documents and flatten the valid ones to one row per trip."""
    archive = read_table(spark, data_dir, "station_day_json")
    records = sift_records(archive, new_work_folder(spark, "rejected"))
    return documents.flatten_archive(records.documents)


def monthly_rides_with_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rides per month and user type across the trips table and the older JSON archive."""
    archive = parse_valid_records(
        read_table(spark, data_dir, "station_day_json"), "raw_json"
    )
    trips = read_table(spark, data_dir, "trips")
    return rides.monthly_rides_by_source(trips, documents.flatten_archive(archive))
