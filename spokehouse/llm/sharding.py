"""Size-balanced sharding using longest-processing-time (LPT) scheduling.

Groups of rows that must be co-located are assigned, largest first, to the least loaded shard, which
is tracked with a min-heap. No two shards then differ by more than the size of the largest group.

Groups of the same size are interchangeable, so the scheduler only needs a histogram of group sizes.
It emits rounds, each assigning a range of same-size groups round-robin to a list of shards. A total
of n bytes allows fewer than sqrt(2n) distinct sizes, and the result is identical to assigning the
groups one at a time.

Shards and slot offsets are computed on one narrow row per group. The input rows are shuffled only
once, to join them to their group and number them within it.
"""

import heapq
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import batched

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    desc,
    floor,
    get,
    greatest,
    lit,
    row_number,
    substring,
)

from spokehouse.functions.columns import ColumnOrName, as_column
from spokehouse.llm.columns import digest, scratch_name
from spokehouse.llm.numbering import with_row_numbers
from spokehouse.operators.joins import split_by_keys
from spokehouse.sources.work import materialize, materialize_with_metrics

_ROUND_SCHEMA = "size long, first long, end long, shards array<long>"
_ROUNDS_PER_BATCH = 256
# Hash prefix length, in hex digits, used to split a shard into sections that are summed separately.
_SECTION_DIGITS = 3


def assign_shards(
    df: DataFrame,
    shard_count: int,
    size: ColumnOrName,
    group: ColumnOrName,
    id_column: str = "doc_id",
    crowded_above: int = 1024,
) -> DataFrame:
    """Add each row's ``shard`` and ``slot``, a contiguous zero-based index within the shard.

    Rows with the same ``group`` value share a shard and get consecutive slots in id order. Null and
    empty values form one group. A ``size`` that is null or below 1 is treated as 1. For
    determinism, ties in group size are broken by key hash, and ties in load by lowest shard number.
    Duplicate rows each get their own slot. With fewer groups than shards, some shards stay empty.
    Other columns are preserved, and empty input returns no rows.

    Skewed groups, with more than ``crowded_above`` rows, are processed across multiple tasks. This
    does not change the result.
    """
    if shard_count < 1:
        raise ValueError("shard_count must be at least 1")
    key, first_slot, offset = map(scratch_name, ["group", "first_slot", "place"])
    # Make the key non-nullable, or Spark would hash every text again for the join's null check.
    keyed = df.withColumn(key, coalesce(digest(group), lit(b"")))
    weight = greatest(as_column(size).cast("long"), lit(1))
    groups = (
        keyed.groupBy(key).agg(F.sum(weight), F.count("*")).toDF("key", "size", "rows")
    )
    is_skewed = col("rows") > crowded_above
    assignments, metrics = materialize_with_metrics(
        _with_first_slot(_with_shard(groups, shard_count)),
        "homes",
        crowded=count_if(is_skewed),
    )

    def assign_slots(rows: DataFrame, group_assignments: DataFrame) -> DataFrame:
        lookup = group_assignments.select("key", "shard", "first_slot").toDF(
            key, "shard", first_slot
        )
        joined = rows.drop("shard").join(lookup, key)
        slot = col(first_slot) + col(offset)
        return joined.withColumn("slot", slot).drop(key, first_slot, offset)

    index_in_group = row_number().over(Window.partitionBy(key).orderBy(id_column)) - 1
    if not metrics["crowded"]:
        return assign_slots(keyed.withColumn(offset, index_in_group), assignments)
    skewed_groups = materialize(assignments.filter(is_skewed), "crowded")
    skewed_rows, other_rows = split_by_keys(
        keyed, skewed_groups.select("key").toDF(key), key
    )
    skewed_rows = with_row_numbers(
        materialize(skewed_rows, "crowds"), offset, [key], [id_column]
    )
    return assign_slots(
        other_rows.withColumn(offset, index_in_group), assignments
    ).union(assign_slots(skewed_rows, skewed_groups))


def write_shards(assigned: DataFrame, path: str, rows_per_file: int = 100_000) -> None:
    """Write rows to a new directory, one slot-ordered file per ``shard=S/part=P`` partition."""
    parts = assigned.withColumn("part", floor(col("slot") / rows_per_file))
    sorted_parts = parts.repartition("shard", "part").sortWithinPartitions(
        "shard", "part", "slot"
    )
    sorted_parts.write.partitionBy("shard", "part").parquet(path)


def schedule_rounds(
    size_counts: Iterable[tuple[int, int]], shard_count: int
) -> Iterator[tuple[int, int, int, list[int]]]:
    """Yield ``(size, first, end, shards)`` rounds for ``(size, count)`` pairs given largest first.

    Each round assigns the groups of that size ranked in ``[first, end)`` round-robin to ``shards``.
    """
    heap = [(0, shard) for shard in range(shard_count)]
    for size, count in size_counts:
        n_assigned = 0
        while n_assigned < count:
            # Pop all shards that get a group before the least loaded one gets its second.
            round_shards = [heapq.heappop(heap)]
            cutoff = (round_shards[0][0] + size, round_shards[0][1])
            while heap and heap[0] < cutoff and n_assigned + len(round_shards) < count:
                round_shards.append(heapq.heappop(heap))
            groups_per_shard = (count - n_assigned) // len(round_shards)
            if heap:
                groups_per_shard = min(
                    groups_per_shard, max(1, (heap[0][0] - round_shards[-1][0]) // size)
                )
            for load, shard in round_shards:
                heapq.heappush(heap, (load + groups_per_shard * size, shard))
            yield size, n_assigned, n_assigned + groups_per_shard * len(round_shards), [
                shard for _, shard in round_shards
            ]
            n_assigned += groups_per_shard * len(round_shards)


def _with_shard(groups: DataFrame, shard_count: int) -> DataFrame:
    """Return each group's ``key``, ``rows`` and ``shard``, assigned by rank within its size."""
    groups = with_row_numbers(groups, "rank", ["size"], ["key"])
    size_counts = (
        groups.groupBy("size").count().repartition(1).sortWithinPartitions(desc("size"))
    )
    rounds = materialize(
        size_counts.mapInArrow(
            partial(_build_round_batches, shard_count), _ROUND_SCHEMA
        ),
        "turns",
    )
    rank, first = col("rank"), col("first")
    shard = get("shards", ((rank - first) % F.size("shards")).cast("int")).cast("int")
    assigned = groups.join(rounds, "size").filter((rank >= first) & (rank < col("end")))
    return materialize(assigned.select("key", "rows", shard.alias("shard")), "placed")


def _with_first_slot(groups: DataFrame) -> DataFrame:
    """Add ``first_slot``: the total row count of groups with a lower key in the same shard."""

    def sum_preceding_rows(order_by: str, *partition_by: str) -> Column:
        return F.sum("rows").over(
            Window.partitionBy(*partition_by).orderBy(order_by)
        ) - col("rows")

    section_keys = ["shard", "section"]
    groups = groups.withColumn("section", substring(F.hex("key"), 1, _SECTION_DIGITS))
    totals = groups.groupBy(section_keys).agg(F.sum("rows").alias("rows"))
    offsets = totals.select(
        *section_keys, sum_preceding_rows("section", "shard").alias("start")
    )
    first_slot = col("start") + sum_preceding_rows("key", *section_keys)
    joined = groups.join(offsets, section_keys)
    return joined.select("key", "rows", "shard", first_slot.alias("first_slot"))


def _build_round_batches(
    shard_count: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    size_counts = (
        (row["size"], row["count"]) for batch in batches for row in batch.to_pylist()
    )
    for rounds in batched(schedule_rounds(size_counts, shard_count), _ROUNDS_PER_BATCH):
        yield pa.record_batch(
            list(map(list, zip(*rounds))), ["size", "first", "end", "shards"]
        )
