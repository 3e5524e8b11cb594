"""Streaming jobs that process all available files for a table and then stop."""

from pyspark.sql import DataFrame, SparkSession

from spokehouse.schemas import TRIPS
from spokehouse.sources.inputs import stream_table
from spokehouse.sources.work import new_work_folder
from spokehouse.streaming.contacts import LatestContacts
from spokehouse.streaming.facts import AppendedFacts, MergedFacts
from spokehouse.streaming.quota_alerts import QuotaAlerts
from spokehouse.streaming.replica import Replica
from spokehouse.streaming.station_flow import StationFlow

CREDIT_QUOTAS = (1, 10, 100, 1000)


def append_facts_per_commit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append monthly totals for each commit. Late-arriving rides produce additional fact rows."""
    job = AppendedFacts(spark, new_work_folder(spark, "appended_facts"))
    return job.catch_up(stream_table(spark, data_dir, "trip_changes")).read()


def stream_merge_monthly_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge inserts, updates and deletes into one fact row per month."""
    job = MergedFacts(spark, new_work_folder(spark, "merged_facts"))
    return job.catch_up(stream_table(spark, data_dir, "trip_changes")).read()


def stream_merge_current_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a replica of the trips table by merging its change log."""
    job = Replica(spark, new_work_folder(spark, "replica"), TRIPS)
    return job.catch_up(stream_table(spark, data_dir, "trip_changes")).read()


def stream_people_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest contact details for each person."""
    job = LatestContacts(spark, new_work_folder(spark, "contacts"))
    return job.catch_up(stream_table(spark, data_dir, "people_json")).read()


def stream_station_hourly_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate departures, arrivals and net bike flow per station and hour."""
    job = StationFlow(spark, new_work_folder(spark, "station_flow"))
    return job.catch_up(stream_table(spark, data_dir, "trips")).read()


def stream_credit_quota_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report when each warehouse first reached each monthly credit quota."""
    job = QuotaAlerts(spark, new_work_folder(spark, "quota_alerts"), CREDIT_QUOTAS)
    return job.catch_up(stream_table(spark, data_dir, "metering_history")).read()
