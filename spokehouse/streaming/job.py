"""Base class for the Structured Streaming jobs."""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


class StreamJob(ABC):
    """Calls ``process`` on each micro-batch of a stream, checkpointing under ``folder``.

    After a restart, Spark may replay the last batch with the same ID. Jobs write to tables that
    are idempotent per batch ID, which gives exactly-once semantics. All state is stored in those
    tables and there is no watermark, so late data is never dropped.
    """

    # Input columns, selected up front because Spark cannot prune the scan inside foreachBatch.
    columns: Sequence[str] = ("*",)

    def __init__(self, folder: str):
        self.folder = folder

    @abstractmethod
    def process(self, df: DataFrame, batch_id: int) -> None:
        """Process one micro-batch. ``batch_id`` starts at 1 (Spark's batch ID plus one)."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the job's current output."""

    def catch_up(self, stream_df: DataFrame) -> Self:
        """Process all available data, then stop."""
        self._writer(stream_df).trigger(availableNow=True).start().awaitTermination()
        return self

    def start(self, stream_df: DataFrame, every: str = "1 minute") -> StreamingQuery:
        """Start a streaming query that processes new data at the trigger interval ``every``."""
        return self._writer(stream_df).trigger(processingTime=every).start()

    def run(self, stream_df: DataFrame, every: str | None = None) -> None:
        """Block until caught up or, given a trigger interval, until the query terminates."""
        if every is None:
            self.catch_up(stream_df)
        else:
            self.start(stream_df, every).awaitTermination()

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return (
            stream_df.select(*self.columns)
            .writeStream.option("checkpointLocation", f"{self.folder}/checkpoint")
            .foreachBatch(
                lambda df, spark_batch_id: self.process(df, spark_batch_id + 1)
            )
        )
