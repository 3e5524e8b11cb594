"""A table replica maintained from a change data capture (CDC) stream."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from spokehouse.operators.history import is_insert, last_changes
from spokehouse.schemas import BIGINT, STRING, struct
from spokehouse.sources.merged import UpsertTable, id_partition
from spokehouse.streaming.job import StreamJob


class Replica(StreamJob):
    """Stores the latest change for each row of a table with the given schema.

    Deletes are kept as tombstones, so an out-of-order older change cannot restore a deleted row.
    """

    def __init__(self, spark: SparkSession, folder: str, schema: StructType):
        super().__init__(folder)
        cdc_schema = struct(
            struct(row_id=BIGINT, commit_seq=BIGINT, metadata_action=STRING), schema
        )
        self.table = UpsertTable(
            spark, f"{folder}/replica", cdc_schema, id_partition("row_id")
        )

    def process(self, df: DataFrame, batch_id: int) -> None:
        self.table.merge(batch_id, df, last_changes, key="row_id")

    def read(self) -> DataFrame:
        return self.table.read().filter(is_insert()).drop("metadata_action")
