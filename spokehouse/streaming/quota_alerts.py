"""Streaming alerts for when a warehouse's credit usage reaches a monthly quota."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from spokehouse.functions.dates import year_month_key
from spokehouse.operators.groups import sum_by
from spokehouse.reports.spending import quota_alerts, warehouse_charges
from spokehouse.schemas import CREDITS, INT, STRING, TIMESTAMP, struct
from spokehouse.sources.merged import UpsertTable
from spokehouse.streaming.job import StreamJob

_CHARGE_KEY_SCHEMA = struct(warehouse_name=STRING, start_time=TIMESTAMP)
_CHARGES_SCHEMA = struct(_CHARGE_KEY_SCHEMA, credits_used=CREDITS)
_ALERTS_SCHEMA = struct(
    warehouse_name=STRING,
    month=TIMESTAMP,
    quota=INT,
    reached_at=TIMESTAMP,
    credits_then=CREDITS,
)


class QuotaAlerts(StreamJob):
    """Aggregates credits by warehouse and start time, and recomputes alerts for affected months.

    As a result, a late charge can move an alert earlier, and a refund can move or retract it.
    """

    columns = _CHARGES_SCHEMA.names

    def __init__(self, spark: SparkSession, folder: str, quotas: Sequence[int]):
        super().__init__(folder)
        self._quotas = quotas
        self._charges = UpsertTable(
            spark, f"{folder}/charges", _CHARGES_SCHEMA, year_month_key("start_time")
        )
        self.table = UpsertTable(
            spark, f"{folder}/alerts", _ALERTS_SCHEMA, year_month_key("month")
        )

    def process(self, df: DataFrame, batch_id: int) -> None:
        months = self._charges.merge(
            batch_id,
            warehouse_charges(df),
            lambda charges_df: sum_by(charges_df, _CHARGE_KEY_SCHEMA.names),
        )
        self.table.replace(
            batch_id, months, quota_alerts(self._charges.read(months), self._quotas)
        )

    def read(self) -> DataFrame:
        return self.table.read()
