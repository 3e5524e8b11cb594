"""Tests for shard assignment against a greedy, heap-based reference implementation."""

import heapq
import re
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import pyarrow.parquet as pq
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import length, lit

from spokehouse.llm import queries
from spokehouse.llm.numbering import with_row_numbers
from spokehouse.llm.sharding import assign_shards, schedule_rounds, write_shards
from tests.llm.corpora import (
    to_multiset,
    create_documents_df,
    read,
    with_conflicting_columns,
)
from tests.support import settings


def reference_greedy_sharding(sizes, shard_count):
    heap = [(0, shard) for shard in range(shard_count)]
    for size in sorted(sizes, reverse=True):
        load, shard = heap[0]
        heapq.heapreplace(heap, (load + size, shard))
        yield size, shard


@given(
    st.dictionaries(st.integers(1, 300), st.integers(1, 60), max_size=8),
    st.integers(1, 9),
)
def test_scheduled_rounds_match_greedy_reference(counts, shard_count):
    rounds = schedule_rounds(sorted(counts.items(), reverse=True), shard_count)
    assignments = [
        (size, shards[i % len(shards)])
        for size, start, end, shards in rounds
        for i in range(end - start)
    ]
    assert assignments == list(
        reference_greedy_sharding(Counter(counts).elements(), shard_count)
    )


def test_schedules_a_trillion_groups_in_few_rounds():
    assert len(list(schedule_rounds([(10**11, 1), (7, 10**12)], 8))) < 10


def test_query_colocates_duplicates_and_assigns_contiguous_slots(spark, corpus_dir):
    rows = queries.balanced_shards(spark, corpus_dir).collect()
    docs = [
        (doc_id, (text or "").encode())
        for doc_id, text in read(corpus_dir, "documents", "doc_id", "text")
    ]
    assert to_multiset(row[:3] for row in rows) == to_multiset(
        (doc_id, len(text) + 1, zlib.crc32(text)) for doc_id, text in docs
    )
    group_sizes = Counter()
    slots_by_shard = defaultdict(list)
    for row in rows:
        group_sizes[row.text_crc32, row.shard] += row.size
        slots_by_shard[row.shard].append(row.slot)
    assert len(group_sizes) == len({text for _, text in docs})
    assignments = [(size, shard) for (_, shard), size in group_sizes.items()]
    assert to_multiset(assignments) == to_multiset(
        reference_greedy_sharding(group_sizes.values(), 8)
    )
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_shards_are_independent_of_partitioning_and_written_in_slot_order(
    spark, tmp_path
):
    docs_df = with_conflicting_columns(
        create_documents_df(spark, [f"text {i % 37}" for i in range(90)] + [None])
    )
    sharded_df, repartitioned_df = (
        assign_shards(docs_df.repartition(n), 3, length("text"), "text") for n in (1, 5)
    )
    assert to_multiset(sharded_df) == to_multiset(repartitioned_df)
    assert to_multiset(sharded_df.drop("shard", "slot")) == to_multiset(
        docs_df.drop("shard", "slot")
    )

    write_shards(sharded_df, str(tmp_path / "shards"), rows_per_file=20)
    files = sorted(Path(tmp_path, "shards", "shard=1").glob("part=*/*.parquet"))
    slots = [slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()]
    assert len(files) == 2 and slots == list(
        range(sharded_df.filter("shard = 1").count())
    )


def test_skew_handling_does_not_change_slots(spark):
    texts = [f"text {i % 23}" for i in range(60)] + ["copied"] * 40 + [None] * 9
    docs_df = with_conflicting_columns(create_documents_df(spark, texts))
    docs_df = docs_df.union(docs_df.filter("doc_id % 10 = 0"))
    baseline_df, split_df = (
        assign_shards(docs_df, 3, lit(1), "text", crowded_above=threshold)
        for threshold in (99, 3)
    )
    assert baseline_df.columns == split_df.columns and to_multiset(
        baseline_df
    ) == to_multiset(split_df)

    rows_by_text = defaultdict(list)
    for row in sorted(split_df.collect(), key=lambda row: row.slot):
        rows_by_text[row.text].append(row)
    for rows in rows_by_text.values():
        assert [row.slot - rows[0].slot for row in rows] == list(range(len(rows)))
        assert [row.doc_id for row in rows] == sorted(row.doc_id for row in rows)


def test_text_column_is_shuffled_once_when_groups_are_not_broadcast(spark, capsys):
    docs_df = create_documents_df(spark, [f"text {i % 37}" for i in range(90)])
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assign_shards(docs_df, 3, length("text"), "text").explain("formatted")
    plan = capsys.readouterr().out
    exchange_inputs = re.findall(r"\) Exchange\nInput.*", plan)
    assert sum("text#" in columns for columns in exchange_inputs) == 1
    assert not re.search(r"ReadSchema:.*text:", plan)


def test_row_numbering_distributes_identical_rows_across_tasks(spark):
    df = spark.range(0, 4000, numPartitions=8).select(
        lit(None).cast("int").alias("key")
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        result_df = with_row_numbers(df, "place", ["key"], [])
    assert sorted(row.place for row in result_df.collect()) == list(range(4000))
    assert sum("/sorted-" in path for path in result_df.inputFiles()) >= 4
