"""A table with change tracking and time travel, stored as an append-only Parquet change log."""

from collections.abc import Callable, Mapping
from datetime import UTC, datetime, timedelta
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, greatest, lit, monotonically_increasing_id
from pyspark.sql.types import StructType

from spokehouse.functions.dates import timestamp_literal
from spokehouse.operators import history
from spokehouse.operators.rows import conform_to_schema, update_where
from spokehouse.schemas import CHANGE_HEADER, struct
from spokehouse.sources.batches import BatchTable


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, consistent with all stored timestamps."""
    return datetime.now(UTC).replace(tzinfo=None)


class ChangeTrackedTable:
    """Records inserts, updates and deletes as numbered, immutable commits.

    Each row is assigned a stable ``row_id`` on insert, so the table needs no primary key and may
    contain duplicate rows. Change streams read from ``log``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        clock: Callable[[], datetime] = utc_now,
        after_commit: Callable[[], None] = lambda: None,
    ):
        self.schema = schema
        self._clock, self._announce = clock, after_commit
        header_schema = StructType(
            [field for field in CHANGE_HEADER if field.name != "commit_seq"]
        )
        self.log = BatchTable(spark, path, struct(header_schema, schema), "commit_seq")

    def read(self) -> DataFrame:
        """Return the current snapshot, including ``row_id``."""
        return self._after_commit(self.log.last())

    def as_of(self, timestamp: datetime) -> DataFrame:
        """Return the snapshot as of ``timestamp``. Raises if it precedes the first commit."""
        for commit_seq in reversed(self.log.numbers()):
            if datetime.fromisoformat(self._notes(commit_seq)["at"]) <= timestamp:
                return self._after_commit(commit_seq)
        raise ValueError(f"the table has no history at {timestamp}")

    def as_of_offset(self, seconds: int) -> DataFrame:
        """Return the snapshot at an offset in seconds from now, e.g. -600 for ten minutes ago."""
        return self.as_of(self._clock() + timedelta(seconds=seconds))

    def insert(self, df: DataFrame) -> datetime:
        """Insert rows, matching columns by name, and return the commit timestamp."""
        first_row_id = self._notes(self.log.last())["next_row_id"]
        changes = conform_to_schema(df, self.schema).withColumns(
            {
                "row_id": monotonically_increasing_id() + first_row_id,
                "metadata_action": lit(history.INSERT),
                "metadata_isupdate": lit(False),
            }
        )
        return self._commit(changes, is_edit=False)

    def update(self, condition: Column, assignments: Mapping[str, Column]) -> datetime:
        """Update the rows matching ``condition``, recording their old and new values."""
        actions = explode(lit([history.DELETE, history.INSERT]))
        update_pairs = (
            self.read().filter(condition).withColumn("metadata_action", actions)
        )
        changes = update_where(update_pairs, history.is_insert(), assignments)
        return self._commit(
            changes.withColumn("metadata_isupdate", lit(True)), is_edit=True
        )

    def delete(self, condition: Column) -> datetime:
        """Delete the rows matching ``condition``, recording their last values."""
        metadata_columns = {
            "metadata_action": lit(history.DELETE),
            "metadata_isupdate": lit(False),
        }
        return self._commit(
            self.read().filter(condition).withColumns(metadata_columns), is_edit=True
        )

    def repair(self, column: str, condition: Column, timestamp: datetime) -> datetime:
        """Restore ``column`` in matching rows to the unique value matching rows had at ``timestamp``.

        Raises ``AmbiguousRepairError`` without modifying the table if there were multiple values.
        """
        historical_rows = self.as_of(timestamp).filter(condition)
        return self.update(
            condition, {column: history.get_unique_value(historical_rows, column)}
        )

    def _notes(self, commit_seq: int) -> dict[str, Any]:
        if commit_seq == 0:
            return {"at": datetime.min.isoformat(), "next_row_id": 1, "edits": []}
        return self.log.notes(commit_seq)

    def _commit(self, changes: DataFrame, is_edit: bool) -> datetime:
        commit_seq = self.log.last() + 1
        previous_metadata = self._notes(commit_seq - 1)
        committed_at = max(
            self._clock(),
            datetime.fromisoformat(previous_metadata["at"]) + timedelta(microseconds=1),
        )
        self.log.append(
            commit_seq,
            changes.withColumn("changed_at", timestamp_literal(committed_at)),
            at=committed_at.isoformat(),
            next_row_id=greatest(
                F.max("row_id") + 1, lit(previous_metadata["next_row_id"])
            ),
            edits=(
                [*previous_metadata["edits"], commit_seq]
                if is_edit
                else previous_metadata["edits"]
            ),
        )
        self._announce()
        return committed_at

    def _after_commit(self, commit_seq: int) -> DataFrame:
        """Return the snapshot as of a commit, replaying changes only for updated or deleted rows."""
        edit_commits = self._notes(commit_seq)["edits"]
        insert_commits = sorted(
            set(self.log.numbers(through=commit_seq)) - set(edit_commits)
        )
        edits = self.log.read_batches(edit_commits)
        unchanged_rows = self.log.read_batches(insert_commits).join(
            edits, "row_id", "left_anti"
        )
        return unchanged_rows.select("row_id", *self.schema.names).union(
            history.get_current_snapshot(edits)
        )
