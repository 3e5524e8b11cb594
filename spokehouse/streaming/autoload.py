"""Continuous ingestion of CSV files as they land in a stage."""

from pyspark.sql import DataFrame

from spokehouse.sources.csv_loader import CsvLoader
from spokehouse.streaming.job import StreamJob
from spokehouse.streaming.rollup_tasks import RollupTasks


class Autoload(StreamJob):
    """Loads each micro-batch of ``loader.stream_lines()``, then runs any downstream ``tasks``.

    The job shares the loader's table and load history, so bulk and streaming loads can alternate
    without loading a file twice. A corrected file keeps its name and is picked up by the next bulk
    load. A batch commits only after the tasks finish, so a restart completes the whole pipeline.
    """

    def __init__(
        self, loader: CsvLoader, folder: str, tasks: RollupTasks | None = None
    ):
        super().__init__(folder)
        self.loader, self._tasks = loader, tasks

    def process(self, df: DataFrame, batch_id: int) -> None:
        self.loader.load_arrivals(df)
        if self._tasks:
            self._tasks.catch_up()

    def read(self) -> DataFrame:
        return self.loader.table.read()
