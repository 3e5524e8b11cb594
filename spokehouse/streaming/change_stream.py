"""Incremental consumption of a change log with offset tracking."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame

from spokehouse.sources.batches import BatchTable, Journal
from spokehouse.sources.files import FileSystem


class ConsumeResult(NamedTuple):
    """The number of changes consumed and output rows written."""

    rows_consumed: int
    rows_written: int


class ChangeStream:
    """Tracks a consumer's offset in a change log.

    The offset is stored in ``path``, so truncating a target table does not affect it.
    A new stream starts after the log's latest commit, unless ``from_start`` is set.
    """

    def __init__(self, log: BatchTable, path: str, from_start: bool = False):
        self.log = log
        self._journal = Journal(log.spark, path)
        if self._journal.latest() is None:
            self._journal.add(position=0 if from_start else log.last())

    def position(self) -> int:
        """Return the current offset, which is the last consumed commit."""
        entry = self._journal.latest()
        if "output" in entry and FileSystem(self.log.spark, entry["output"]).exists(
            entry["output"]
        ):
            return entry["position_after"]
        return entry["position"]

    def pending(self) -> DataFrame:
        """Return the changes after the current offset without consuming them."""
        return self.log.read(after=self.position())

    def pending_rows(self) -> int:
        """Count the pending changes from commit metadata, without scanning the data."""
        return self._rows_in(self.log.numbers(after=self.position()))

    def has_data(self) -> bool:
        """Return whether any changes are pending."""
        return self.pending_rows() > 0

    def consume(
        self,
        target: BatchTable,
        transform: Callable[[DataFrame], DataFrame],
        batch_id: int | None = None,
    ) -> ConsumeResult | None:
        """Append the transformed pending changes to ``target`` and advance the offset.

        A write-ahead journal entry records the offset that applies once the output exists, so a
        single rename commits both the output and the offset. If ``batch_id`` already exists, its
        counts are returned without reprocessing. Returns None if no changes were pending.
        """
        batch_id = target.last() + 1 if batch_id is None else batch_id
        if not target.has(batch_id):
            offset = self.position()
            commits = self.log.numbers(after=offset)
            if not (change_count := self._rows_in(commits)):
                return None
            output_path = target.folder(batch_id)
            self._journal.add(
                position=offset, output=output_path, position_after=commits[-1]
            )
            target.append(
                batch_id,
                transform(self.log.read_batches(commits)),
                consumed=change_count,
            )
        # Record the offset so that it no longer depends on the output directory existing.
        self._journal.add(position=self.position())
        metadata = target.notes(batch_id)
        return ConsumeResult(metadata.get("consumed", 0), metadata["row_count"])

    def _rows_in(self, commits: list[int]) -> int:
        return sum(self.log.notes(commit)["row_count"] for commit in commits)
