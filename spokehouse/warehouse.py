"""End-to-end warehouse pipeline from staged CSV files to trips, monthly facts and the load log."""

from pyspark.sql import DataFrame, SparkSession

from spokehouse.reports.ride_facts import (
    FACTS_SCHEMA,
    monthly_totals,
    with_avg_duration,
)
from spokehouse.schemas import TRIPS
from spokehouse.sources.catalog import Database
from spokehouse.sources.csv_format import CsvFormat
from spokehouse.sources.csv_loader import CsvLoader
from spokehouse.sources.stage import Stage
from spokehouse.streaming.autoload import Autoload
from spokehouse.streaming.change_stream import ChangeStream
from spokehouse.streaming.rollup_tasks import RollupTasks

TRIP_CSV_FORMAT = CsvFormat(TRIPS)


def create_trip_loader(stage: Stage, folder: str) -> CsvLoader:
    """Create a loader that populates a warehouse's ``trips`` and ``load_history`` from a stage."""
    return CsvLoader(
        stage, TRIP_CSV_FORMAT, f"{folder}/trips", f"{folder}/load_history"
    )


class Warehouse:
    """Manages the tables under ``folder``, loaded from the trip files under ``stage_folder``.

    These are ``trips``, the facts and their logs, plus a ``quarantine`` table for malformed lines.
    """

    def __init__(
        self,
        spark: SparkSession,
        stage_folder: str,
        folder: str,
        csv_format: CsvFormat = TRIP_CSV_FORMAT,
    ):
        table_paths = [
            f"{folder}/{name}" for name in ("trips", "load_history", "quarantine")
        ]
        self.loader = CsvLoader(Stage(spark, stage_folder), csv_format, *table_paths)
        trip_stream = ChangeStream(
            self.loader.table, f"{folder}/rollup_position", from_start=True
        )
        self.tasks = RollupTasks(trip_stream, folder)
        self._chain = Autoload(self.loader, f"{folder}/autoload", self.tasks)

    def refresh(self) -> None:
        """Load new files, append their monthly facts and update the load log.

        If interrupted at any point, calling this again completes the work without duplicating rows.
        """
        self.loader.load()
        self.tasks.catch_up()

    def follow(self, every: str | None = None) -> None:
        """Refresh in streaming mode, until caught up or indefinitely at the interval ``every``.

        Nothing is written unless new files arrive in the stage.
        """
        self._chain.run(self.loader.stream_lines(), every)

    def facts(self) -> DataFrame:
        """Return the fact rows with the latest ``max_loaded_month`` from the load log."""
        log = self.tasks.load_log
        latest_month = (
            log.read(after=log.last() - 1).select("max_loaded_month").scalar()
        )
        return (
            self.tasks.facts.read()
            .drop("run_no")
            .withColumn("max_loaded_month", latest_month)
        )


def rebuild_facts(database: Database, trips_df: DataFrame) -> None:
    """Rebuild the catalog table ``fact_rides`` from all trips and create the ``yearly_rides`` view.

    The old facts stay readable until the new ones are complete.
    """
    database.create("fact_rides", FACTS_SCHEMA)
    database.create_like("fact_rides_next", "fact_rides")
    database.truncate("fact_rides_next")
    database.insert("fact_rides_next", with_avg_duration(monthly_totals(trips_df)))
    database.swap_in("fact_rides_next", "fact_rides")
    database.create_view(
        "yearly_rides",
        f"""
        SELECT year(month) AS year, sum(number_of_rides) AS number_of_rides,
               sum(total_duration) AS total_duration, max(avg_duration) AS highest_monthly_mean
        FROM {database.full_name("fact_rides")} GROUP BY 1
        """,
    )
