"""Time travel and recovery for the trips table, based on the ``trip_changes`` change log."""

import logging
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from spokehouse.operators import history
from spokehouse.operators.groups import count_redelivered_rows
from spokehouse.plans.parameters import NOW
from spokehouse.schemas import TRIPS
from spokehouse.sources.catalog import Database
from spokehouse.sources.inputs import read_table
from spokehouse.sources.tables import save_table
from spokehouse.sources.work import new_work_folder

LOOKUP_TIME = datetime(2018, 6, 20, 14, 30)
LAST_SYNC = datetime(2018, 6, 1)
OLDEST_RETAINED_COMMIT = 23
# Offsets are in seconds relative to now.
TEN_MINUTES_AGO = -600

# The station whose name was overwritten by mistake five minutes ago, and the commit that did it.
RENAMED_STATION = 2006
MISTAKEN_COMMIT = 30

_logger = logging.getLogger(__name__)


def trips_as_of_timestamp(
    spark: SparkSession, data_dir: str, *, moment: datetime = LOOKUP_TIME
) -> DataFrame:
    """Return a snapshot of the trips table as of the given timestamp."""
    return history.as_of(read_table(spark, data_dir, "trip_changes"), moment)


def station_names_as_of_offset(
    spark: SparkSession,
    data_dir: str,
    *,
    offset: int = TEN_MINUTES_AGO,
    now: datetime = NOW,
) -> DataFrame:
    """Compare past and current ride counts by station ID and name to reveal accidental renames."""
    counts = history.compare_snapshot_counts(
        read_table(spark, data_dir, "trip_changes"),
        ["start_station_id", "start_station_name"],
        now + timedelta(seconds=offset),
        now,
    )
    return counts.withColumnsRenamed(
        {"rows_then": "rides_then", "rows_now": "rides_now"}
    )


def repair_name_from_history(
    spark: SparkSession,
    data_dir: str,
    *,
    station: int = RENAMED_STATION,
    offset: int = TEN_MINUTES_AGO,
    now: datetime = NOW,
) -> DataFrame:
    """Restore a station's name from an earlier snapshot, if unambiguous, and save the table."""
    change_log = read_table(spark, data_dir, "trip_changes")
    trips = history.as_of(change_log, now)
    station_filter = col("start_station_id") == station
    snapshot = history.get_filtered_snapshot(
        change_log, now + timedelta(seconds=offset), station_filter
    )
    try:
        trips = history.repair_column(
            trips, snapshot, "start_station_name", station_filter
        )
    except history.AmbiguousRepairError as exc:
        _logger.warning("the table is left as it is: %s", exc)
    return save_table(trips, new_work_folder(spark, "trips"))


def restore_by_clone_swap(
    spark: SparkSession,
    data_dir: str,
    *,
    offset: int = TEN_MINUTES_AGO,
    now: datetime = NOW,
) -> DataFrame:
    """Replace the table with a clone of an earlier snapshot, rolling back all later writes."""
    change_log = read_table(spark, data_dir, "trip_changes")
    database = Database.in_work_folder(spark, "restore")
    database.create_as("trips", history.as_of(change_log, now))
    database.create_as("trips_clone", history.as_of_offset(change_log, offset, now))
    database.swap_in("trips_clone", "trips")
    return database.read("trips")


def undo_mistaken_commit(
    spark: SparkSession, data_dir: str, *, commit: int = MISTAKEN_COMMIT
) -> DataFrame:
    """Revert one commit's updates, preserving all later writes, and save the table."""
    change_log = read_table(spark, data_dir, "trip_changes")
    return save_table(
        history.undo_updates(change_log, commit), new_work_folder(spark, "trips")
    )


def reloaded_commits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find commits that inserted duplicates of trips loaded by an earlier commit."""
    change_log = read_table(spark, data_dir, "trip_changes")
    inserts = change_log.filter(history.is_insert() & ~col("metadata_isupdate"))
    return count_redelivered_rows(
        inserts.select("commit_seq", *TRIPS.names), "commit_seq", "commit_seq"
    )


def net_changes_since(
    spark: SparkSession,
    data_dir: str,
    *,
    since: datetime = LAST_SYNC,
    now: datetime = NOW,
) -> DataFrame:
    """Return the net inserts, updates and deletes between ``since`` and ``now``."""
    return history.net_changes(read_table(spark, data_dir, "trip_changes"), since, now)


def row_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save every row version with its validity interval (SCD Type 2)."""
    versions = history.row_versions(read_table(spark, data_dir, "trip_changes"))
    return save_table(versions, new_work_folder(spark, "versions"))


def changed_columns_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count changed rows per commit and column to help trace a bad update."""
    return history.count_column_changes(read_table(spark, data_dir, "trip_changes"))


def compact_change_history(
    spark: SparkSession, data_dir: str, *, oldest_commit: int = OLDEST_RETAINED_COMMIT
) -> DataFrame:
    """Save a compacted copy of the change log that can still rebuild every retained snapshot."""
    change_log = read_table(spark, data_dir, "trip_changes")
    return save_table(
        history.compact(change_log, oldest_commit), new_work_folder(spark, "changes")
    )
