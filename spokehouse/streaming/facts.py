"""Monthly ride facts from a change stream, either appended per commit or merged per month."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from spokehouse.functions.dates import year_month_key
from spokehouse.operators.groups import sum_by
from spokehouse.operators.history import is_insert
from spokehouse.reports.ride_facts import (
    TOTALS_SCHEMA,
    to_fact_rows,
    monthly_totals,
    with_avg_duration,
)
from spokehouse.schemas import BIGINT, struct
from spokehouse.sources.batches import BatchTable
from spokehouse.sources.merged import UpsertTable
from spokehouse.streaming.job import StreamJob


class AppendedFacts(StreamJob):
    """Appends one fact row per commit and month, counting every change as a ride.

    Intended for insert-only source tables. A commit can span several micro-batches, so the
    table stores additive partial aggregates, which ``read`` sums per commit and month.
    """

    columns = ("commit_seq", "starttime", "tripduration")

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(folder)
        schema = struct(TOTALS_SCHEMA, commit_seq=BIGINT)
        self.table = BatchTable(spark, f"{folder}/fact_rides", schema, "batch")

    def process(self, df: DataFrame, batch_id: int) -> None:
        self.table.append(batch_id, monthly_totals(df, "commit_seq"))

    def read(self) -> DataFrame:
        return to_fact_rows(
            sum_by(self.table.read().drop("batch"), ["commit_seq", "month"])
        )


class MergedFacts(StreamJob):
    """Maintains one row of net totals per month: an INSERT adds a ride, a DELETE subtracts it."""

    columns = ("metadata_action", "starttime", "tripduration")

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(folder)
        self.table = UpsertTable(
            spark, f"{folder}/fact_rides", TOTALS_SCHEMA, year_month_key("month")
        )

    def process(self, df: DataFrame, batch_id: int) -> None:
        deltas_df = monthly_totals(df, sign=when(is_insert(), 1).otherwise(-1))
        self.table.merge(
            batch_id, deltas_df, lambda totals_df: sum_by(totals_df, ["month"])
        )

    def read(self) -> DataFrame:
        return with_avg_duration(self.table.read().filter(col("number_of_rides") != 0))
