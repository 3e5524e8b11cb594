"""A Parquet table that supports streaming upserts by rewriting the affected partitions."""

from collections.abc import Callable, Collection
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import collect_set, lit, pmod, shiftright, xxhash64
from pyspark.sql.types import StructType

from spokehouse.functions.columns import quoted
from spokehouse.operators.joins import split_by_keys
from spokehouse.operators.rows import conform_to_schema, empty_dataframe
from spokehouse.sources.batches import Journal

# At this batch interval, the rewritten partitions are also compacted.
_BATCHES_PER_COMPACTION = 32


def id_partition(column: str, num_partitions: int = 4096) -> Column:
    """Hash ranges of about a million consecutive IDs into a bounded number of partitions.

    IDs assigned together share a partition, so a batch of new rows affects few partitions.
    """
    return pmod(xxhash64(shiftright(column, 20)), lit(num_partitions))


class UpsertTable:
    """Applies each numbered batch exactly once, rewriting only the affected partitions.

    ``partition_expr`` computes a row's integer partition ID. Each partition has two slots: a
    batch overwrites the inactive ones, and a single journal entry then activates them all. A
    failed batch therefore leaves the table unchanged, and a replayed batch is skipped.
    The directory also contains stale rows, so query it through ``read`` or ``view_sql``.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType, partition_expr: Column
    ):
        self.spark, self.schema = spark, schema
        self._partition = partition_expr.cast("bigint")
        self._data = f"{path}/data"
        self._journal = Journal(spark, f"{path}/journal")

    def read(self, partitions: Collection[int] | None = None) -> DataFrame:
        """Read the current rows of the given partitions, or of all partitions by default."""
        slots = [
            s
            for s in self._state()["slots"]
            if partitions is None or s // 2 in partitions
        ]
        if not slots:
            return empty_dataframe(self.spark, self.schema)
        slot_paths = [f"{self._data}/slot={slot}" for slot in slots]
        return self.spark.read.schema(self.schema).parquet(*slot_paths)

    def view_sql(self) -> str:
        """Return the SQL for a live view of the current rows. Valid once rows have been written."""
        return f"""
            SELECT * EXCEPT (slot) FROM parquet.{quoted(self._data)} WHERE array_contains(
                (SELECT max_by(slots, batch) FROM json.{quoted(self._journal.path)}), slot)
        """

    def merge(
        self,
        batch_id: int,
        changes: DataFrame,
        combine: Callable[[DataFrame], DataFrame],
        key: str | None = None,
    ) -> set[int]:
        """Upsert a batch into the table and return the affected partitions.

        ``combine`` reduces each group of rows to one row. It is applied to the batch, then to the
        union of that result and the existing rows. If rows are grouped by a non-null ``key``,
        existing rows with unmatched keys are copied unchanged, without a shuffle.
        """
        state = self._state()
        changes = conform_to_schema(
            combine(conform_to_schema(changes, self.schema)), self.schema
        )
        if not state["slots"]:
            self.replace(batch_id, set(), changes)
        elif batch_id > state["batch"]:
            changes.persist()
            try:
                affected_partitions = set(
                    changes.agg(collect_set(self._partition)).first()[0]
                )
                matched, unmatched = self.read(affected_partitions), empty_dataframe(
                    self.spark, self.schema
                )
                if key is not None:
                    matched, unmatched = split_by_keys(matched, changes, key)
                merged = combine(changes.unionByName(matched))
                if batch_id % _BATCHES_PER_COMPACTION == 0:
                    merged, unmatched = merged.unionByName(unmatched), unmatched.limit(
                        0
                    )
                self._write(
                    batch_id,
                    affected_partitions,
                    self._packed(merged).union(self._slotted(unmatched)),
                )
            finally:
                changes.unpersist()
        return set(self._state()["touched"])

    def replace(
        self, batch_id: int, partitions: Collection[int], df: DataFrame
    ) -> None:
        """Overwrite the partitions present in ``df`` and truncate any others in ``partitions``."""
        if batch_id > self._state()["batch"]:
            self._write(batch_id, partitions, self._packed(df))

    def _packed(self, df: DataFrame) -> DataFrame:
        return self._slotted(df).hint("rebalance", "slot")

    def _slotted(self, df: DataFrame) -> DataFrame:
        even_slot = self._partition * 2
        inactive_slot = even_slot + even_slot.isin(self._state()["slots"]).cast("int")
        return conform_to_schema(df, self.schema).withColumn("slot", inactive_slot)

    def _write(
        self, batch_id: int, partitions: Collection[int], df_with_slot: DataFrame
    ) -> None:
        state, observation = self._state(), Observation()
        (
            df_with_slot.observe(observation, collect_set("slot").alias("slots"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("slot")
            .parquet(self._data)
        )
        written_slots = observation.get["slots"]
        affected_partitions = {*partitions, *(slot // 2 for slot in written_slots)}
        unchanged_slots = [
            slot for slot in state["slots"] if slot // 2 not in affected_partitions
        ]
        self._journal.add(
            batch=batch_id,
            slots=sorted([*unchanged_slots, *written_slots]),
            touched=sorted(affected_partitions),
        )

    def _state(self) -> dict[str, Any]:
        return self._journal.latest() or {"batch": 0, "slots": [], "touched": []}
