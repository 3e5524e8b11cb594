"""Append-only sinks that make jobs safe to restart.

Each write is numbered and committed with a single rename, so a restarted job can tell exactly
which writes completed. Like Spark's streaming checkpoints, this requires storage with atomic
renames and a single writer at a time.
"""

import json
import re
from collections.abc import Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count
from pyspark.sql.types import StructType

from spokehouse.operators.rows import conform_to_schema, empty_dataframe
from spokehouse.schemas import BIGINT, struct
from spokehouse.sources.files import FileSystem
from spokehouse.sources.inputs import stream_files

_METADATA_FILE = "_notes.json"
_TRUNCATION_FILE = "_truncated_through"
_INTERNAL_FILES_PATTERN = f"{_TRUNCATION_FILE}|_SUCCESS|_temporary|_unfinished-.*"


class BatchTable:
    """A Parquet table partitioned by batch number."""

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType, number_column: str
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.number_column = number_column
        self._batch_pattern = rf"{re.escape(number_column)}=(\d+)"
        self._stored_schema = struct(schema, **{number_column: BIGINT})
        self._files = FileSystem(spark, path)
        self._files.make_folder(path)

    def folder(self, batch_number: int) -> str:
        """Return the partition directory that a batch is committed to."""
        return f"{self.path}/{self.number_column}={batch_number}"

    def has(self, batch_number: int) -> bool:
        """Return whether a batch was committed, even if the table has since been truncated."""
        return (
            self._files.exists(self.folder(batch_number))
            or batch_number <= self._truncated_through()
        )

    def numbers(self, after: int = 0, through: int | None = None) -> list[int]:
        """Return the sorted batch numbers in ``(after, through]``. Numbering starts at 1."""
        matches = (
            re.fullmatch(self._batch_pattern, name)
            for name in self._files.names(self.path)
        )
        committed = sorted(int(match[1]) for match in matches if match)
        return [n for n in committed if n > after and (through is None or n <= through)]

    def last(self) -> int:
        """Return the highest batch number used so far, or 0 if there is none."""
        return max(self.numbers(), default=0) or self._truncated_through()

    def notes(self, batch_number: int) -> dict[str, Any]:
        """Return a batch's ``row_count`` and any other metadata recorded at write time."""
        if batch_number <= self._truncated_through():
            return {"row_count": 0}
        return json.loads(
            self._files.read_text(f"{self.folder(batch_number)}/{_METADATA_FILE}")
        )

    def append(
        self, batch_number: int, df: DataFrame, **metadata: Any
    ) -> dict[str, Any]:
        """Write a batch unless it is already committed, and return its metadata.

        Each metadata value is either JSON-serializable or an aggregate computed during the write.
        """
        if self.has(batch_number):
            return self.notes(batch_number)
        metadata["row_count"] = count("*")
        metrics = [
            value.alias(name)
            for name, value in metadata.items()
            if isinstance(value, Column)
        ]
        observation = Observation()
        with self._files.appearing_at(self.folder(batch_number)) as temp_path:
            conform_to_schema(df, self.schema).observe(
                observation, *metrics
            ).write.parquet(temp_path)
            metadata.update(observation.get)
            self._files.write_text(
                f"{temp_path}/{_METADATA_FILE}", json.dumps(metadata)
            )
        return metadata

    def read(self, after: int = 0, through: int | None = None) -> DataFrame:
        """Read the batches in ``(after, through]``, or all batches by default."""
        return self.read_batches(self.numbers(after, through))

    def read_batches(self, batch_numbers: Sequence[int]) -> DataFrame:
        """Read the given batches without listing files in other partitions."""
        if not batch_numbers:
            return empty_dataframe(self.spark, self._stored_schema)
        reader = self.spark.read.schema(self._stored_schema).option(
            "basePath", self.path
        )
        return reader.parquet(*map(self.folder, batch_numbers))

    def read_stream(self) -> DataFrame:
        """Read all existing and future batches as a streaming DataFrame."""
        return stream_files(self.spark, self.path, self._stored_schema)

    def truncate(self) -> None:
        """Remove all rows, or raise if the table directory contains unrelated files.

        The highest batch number is retained, so replayed batches are detected and skipped.
        """
        for name in self._files.names(self.path):
            if not re.fullmatch(
                f"{self._batch_pattern}|{_INTERNAL_FILES_PATTERN}", name
            ):
                raise FileExistsError(
                    f"{self.path} is not just a table: it holds {name}"
                )
        last_batch = self.last()
        empty_df = empty_dataframe(self.spark, self._stored_schema)
        empty_df.write.mode("overwrite").option(
            "partitionOverwriteMode", "static"
        ).parquet(self.path, partitionBy=self.number_column)
        self._files.write_text(f"{self.path}/{_TRUNCATION_FILE}", str(last_batch))
        # Write an empty batch so direct Parquet readers can still infer the schema.
        empty_df.drop(self.number_column).write.parquet(self.folder(last_batch))

    def _truncated_through(self) -> int:
        marker = f"{self.path}/{_TRUNCATION_FILE}"
        return int(self._files.read_text(marker)) if self._files.exists(marker) else 0


class Journal:
    """A job progress log of small, numbered JSON entries, written without running a Spark job."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path
        self._files = FileSystem(spark, path)
        self._files.make_folder(path)
        self._known = 0

    def _entry_path(self, entry_number: int) -> str:
        return f"{self.path}/{entry_number:012d}.json"

    def _last(self) -> int:
        """Find the latest entry number by exponential search.

        Entry numbers are contiguous, so no directory listing is needed.
        """
        step, is_bounded = 1, False
        while step:
            if self._files.exists(self._entry_path(self._known + step)):
                self._known += step
            else:
                is_bounded = True
            step = step // 2 if is_bounded else step * 2
        return self._known

    def latest(self) -> dict[str, Any] | None:
        """Return the latest entry, or None if the journal is empty."""
        entry_number = self._last()
        return (
            json.loads(self._files.read_text(self._entry_path(entry_number)))
            if entry_number
            else None
        )

    def add(self, **entry: Any) -> None:
        """Append an entry to the journal."""
        with self._files.appearing_at(self._entry_path(self._last() + 1)) as temp_path:
            self._files.write_text(temp_path, json.dumps(entry))

    def read(self, schema: StructType, limit: int | None = None) -> DataFrame:
        """Read all entries, or only the latest ``limit`` entries, as a DataFrame."""
        reader = self.spark.read.schema(schema)
        last_number = self._last()
        if limit is None or limit >= last_number:
            return reader.json(self.path)
        return reader.json(
            [self._entry_path(last_number - offset) for offset in range(limit)]
        )
