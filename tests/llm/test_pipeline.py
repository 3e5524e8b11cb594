"""Tests for the corpus pipeline stages, in isolation and end to end."""

from collections import Counter, defaultdict

import pytest

import corpus_pipeline
from spokehouse.sources.work import materialize
from tests.llm import corpora
from tests.llm.corpora import (
    to_multiset,
    generate_words,
    join_words,
    with_conflicting_columns,
)


def test_chained_stages_produce_expected_documents(spark, tmp_path):
    benchmark_words = generate_words("quoted", 12)
    texts = [join_words(generate_words(seed, 600)) for seed in range(12)]
    texts += [
        "too short",
        texts[0],
        texts[1] + " end",
        join_words(generate_words(99, 100), benchmark_words),
    ]
    documents = [
        (i, text, "en", "ab"[i % 2], len(text)) for i, text in enumerate(texts)
    ]
    data_dir = corpora.write(
        tmp_path, documents=documents, benchmark=[(1, join_words(benchmark_words))]
    )

    docs_df = original_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    ids_by_stage = []
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.schema == original_df.schema
        docs_df = materialize(stage(spark, docs_df, data_dir), name)
        ids_by_stage.append(sorted(row.doc_id for row in docs_df.collect()))
    assert ids_by_stage[:3] == [
        [*range(12), 13, 14, 15],
        [*range(12), 15],
        [*range(12)],
    ]
    assert [
        sum(doc_id % 2 == source for doc_id in ids_by_stage[3]) for source in (0, 1)
    ] == [4, 8]
    assert ids_by_stage[4] == ids_by_stage[3]


@pytest.mark.parametrize(
    "name, ids",
    [
        ("quality_rules", [3, 3, 4, None]),
        ("near_duplicates", [1, 3, 4, None]),
        ("decontamination", [1, 2, 3, 3, None]),
        ("source_mix", [1, 1, 1, 2, *[3] * 6, None]),
        ("shards", [1, 2, 3, 3, 4, None]),
    ],
)
def test_each_stage_handles_edge_case_rows_in_isolation(spark, tmp_path, name, ids):
    benchmark_words = generate_words("quoted", 12)
    duplicate_row = (3, join_words(generate_words(1, 200)), None)
    rows = [(1, None, None), (2, "", "a"), duplicate_row, duplicate_row]
    rows += [
        (4, join_words(generate_words(2, 100), benchmark_words), "a"),
        (None, join_words(generate_words(3, 30_000)), "a"),
    ]
    data_dir = corpora.write(
        tmp_path, benchmark=[(1, join_words(benchmark_words)), (2, None), (None, "")]
    )
    docs_df = spark.createDataFrame(
        rows, "doc_id long, text string, source string"
    ).coalesce(2)
    docs_df = with_conflicting_columns(docs_df)

    result_df = dict(corpus_pipeline.STAGES)[name](spark, docs_df, data_dir)
    if name == "shards":
        docs_df = docs_df.drop("shard", "slot")
        result_df = result_df.drop("shard", "slot")
    result_rows = result_df.collect()
    assert result_df.columns == docs_df.columns and set(result_rows) <= set(
        docs_df.collect()
    )
    assert Counter(row.doc_id for row in result_rows) == Counter(ids)


def test_writes_edge_case_rows_to_shards_with_contiguous_slots(
    spark, odd_corpus, tmp_path, monkeypatch
):
    monkeypatch.setattr(corpus_pipeline, "build_session", lambda name: spark)
    corpus_pipeline.main(["--data", odd_corpus, "--output", str(tmp_path / "shards")])
    rows = spark.read.parquet(str(tmp_path / "shards")).collect()
    input_rows = to_multiset(
        corpora.read(odd_corpus, "documents", "doc_id", "text", "source")
    )
    assert rows and all(
        (row.doc_id, row.text, row.source) in input_rows for row in rows
    )
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    assert len({(row.text, row.shard) for row in rows}) == len(
        {row.text for row in rows}
    )


def test_empty_corpus_returns_no_rows(spark, empty_corpus):
    assert corpus_pipeline.run(spark, empty_corpus).count() == 0
