"""Hourly departures, arrivals and net bike flow per station, updated incrementally from trips."""

from pyspark.sql import DataFrame, SparkSession

from spokehouse.functions.dates import year_month_key
from spokehouse.operators.groups import sum_by
from spokehouse.reports.stations import hourly_flow
from spokehouse.schemas import BIGINT, TIMESTAMP, struct
from spokehouse.sources.merged import UpsertTable
from spokehouse.streaming.job import StreamJob

_KEY_SCHEMA = struct(station_id=BIGINT, hour_start=TIMESTAMP)
_FLOW_SCHEMA = struct(_KEY_SCHEMA, departures=BIGINT, arrivals=BIGINT, net_flow=BIGINT)


class StationFlow(StreamJob):
    """Adds each batch's counts to the stored totals, rewriting only affected month partitions."""

    columns = ("start_station_id", "starttime", "end_station_id", "stoptime")

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(folder)
        self.table = UpsertTable(
            spark, f"{folder}/hourly_flow", _FLOW_SCHEMA, year_month_key("hour_start")
        )

    def process(self, df: DataFrame, batch_id: int) -> None:
        self.table.merge(
            batch_id,
            hourly_flow(df),
            lambda counts_df: sum_by(counts_df, _KEY_SCHEMA.names),
        )

    def read(self) -> DataFrame:
        return self.table.read()
