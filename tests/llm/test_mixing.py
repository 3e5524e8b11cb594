"""Tests for source mixing: targets against a reference allocation, and Pareto sampling properties."""

import re
from collections import Counter

import pytest
from pyspark.sql.functions import col, left, lit, regexp_count, repeat, when

from spokehouse.llm import queries, settings
from spokehouse.llm.columns import WORD_PATTERN, sanitize_text, word_count
from spokehouse.llm.corpus import read_documents
from spokehouse.llm.mixing import mix_sources, plan_mix, compute_source_targets
from tests.llm.corpora import (
    to_multiset,
    create_documents_df,
    read,
    with_conflicting_columns,
)
from tests.support import get_physical_plan, written_plans


def reference_capped_allocation(sizes, weights):
    capped = set()
    while True:
        remaining = sum(sizes.values()) - sum(3 * sizes[source] for source in capped)
        scale = remaining / sum(
            weights[source] for source in sizes if source not in capped
        )
        over_cap = {
            source for source in sizes if scale * weights[source] > 3 * sizes[source]
        } - capped
        if not over_cap:
            return {
                s: 3 * sizes[s] if s in capped else scale * weights[s] for s in sizes
            }
        capped |= over_cap


def create_weights_df(spark, **weights):
    return spark.createDataFrame(list(weights.items()), "source string, weight long")


def create_corpus_df(spark, num_docs, words_per_doc):
    """Create a corpus with a third of its documents in source ``small`` and the rest in ``large``."""
    source = when(col("id") % 3 == 0, "small").otherwise("large")
    return (
        spark.range(num_docs)
        .select("id", repeat(lit("w "), words_per_doc), source)
        .toDF("doc_id", "text", "source")
    )


@pytest.mark.parametrize("folder", ["medium_dir", "odd_corpus"])
def test_query_is_within_one_document_of_each_target(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    docs = [
        (doc_id, len(re.findall(r"[^\x20\x09-\x0D]+", text or "")), source)
        for doc_id, text, source in read(
            data_dir, "documents", "doc_id", "text", "source"
        )
    ]
    sources = sorted(
        {doc[2] for doc in docs}, key=lambda source: (source is None, source)
    )
    sizes = {
        source: sum(doc[1] for doc in docs if doc[2] == source) for source in sources
    }
    targets = reference_capped_allocation(
        sizes, {source: i % 3 + 1 for i, source in enumerate(sources)}
    )
    rows = queries.source_mix(spark, data_dir).collect()
    assert to_multiset(row[:3] for row in rows) == to_multiset(
        (doc_id, size, sizes[source]) for doc_id, size, source in docs
    )
    for source in sources:
        source_rows = [row for row in rows if row.source_size == sizes[source]]
        assert all(row.target == pytest.approx(targets[source]) for row in source_rows)
        assert all(
            row.taken == row.copies * row.size and 0 <= row.copies <= 3
            for row in source_rows
        )
        assert abs(sum(row.taken for row in source_rows) - targets[source]) <= max(
            row.size for row in source_rows
        )


def test_query_scans_text_column_once(spark, small_dir):
    with written_plans() as plans:
        plans.append(get_physical_plan(queries.source_mix(spark, small_dir)))
    assert len(re.findall(r"ReadSchema: .*\btext:string", "".join(plans))) == 1


def test_counts_words_without_copying_them(spark):
    with written_plans() as plans:
        plan_mix(
            create_corpus_df(spark, 9, col("id").cast("int")),
            create_weights_df(spark, small=1),
        )
    assert r"\S+(), 1)" in plans[0] and WORD_PATTERN not in plans[0]


def test_word_count_matches_word_pattern_on_arbitrary_text(spark):
    chars = [chr(code_point) for code_point in [*range(0x3100), 0xFEFF, 0x1F600]]
    texts = [None, "", " \t\r\n\v\f", *(f"{char}a{char * 2}b{char}" for char in chars)]
    # Synthetic row containing invalid UTF-8.
    invalid_utf8_df = spark.sql("SELECT -1, CAST(X'FF20C3206109E282' AS STRING)")
    match_count = regexp_count(sanitize_text("text"), lit(WORD_PATTERN))
    counts = to_multiset(
        create_documents_df(spark, texts)
        .union(invalid_utf8_df)
        .select(word_count("text"), match_count)
    )
    assert counts == {(0, 0): 3, (1, 1): len(chars) - 6, (2, 2): 6, (4, 4): 1}


def test_column_pruning_preserves_mix_plan_values(spark, corpus_dir):
    docs_df = read_documents(spark, corpus_dir).withColumn(
        "first.letter", left("text", lit(1))
    )
    weights_df = settings.assign_source_weights(docs_df)
    pruned_df = plan_mix(docs_df, weights_df, keep=["doc_id", "first.letter"])
    expected_df = plan_mix(docs_df, weights_df).select(
        "doc_id", "`first.letter`", "size", "source_size", "target", "copies"
    )
    assert pruned_df.dtypes == expected_df.dtypes
    assert to_multiset(pruned_df) == to_multiset(expected_df)


def test_pruned_mix_plan_samples_duplicate_rows_with_nulls_individually(spark):
    rows = [(None, "w w", None)] * 10 + [(None, None, None)] * 4 + [(7, "", None)] * 4
    docs_df = spark.createDataFrame(rows, "doc_id long, text string, source string")
    plan_df = plan_mix(
        docs_df, settings.assign_source_weights(docs_df), share=0.5, keep=[]
    )
    assert to_multiset(plan_df.select("size", "copies")) == {
        (2, 0): 5,
        (2, 1): 5,
        (0, 0): 4,
        (0, 1): 4,
    }


def test_redistributes_excess_until_no_source_exceeds_its_cap(spark):
    rows = [("a", 10), ("b", 90), ("c", 600), ("unweighted", 300)]
    sizes_df = spark.createDataFrame(rows, "source string, source_size long")
    for share, expected in [(1.0, [30, 270, 700, 0]), (9.0, [30, 270, 1800, 0])]:
        targets_df = compute_source_targets(
            sizes_df, create_weights_df(spark, a=2, b=1, c=1, absent=5), share, 3
        )
        assert [row.target for row in sorted(targets_df.collect())] == pytest.approx(
            expected
        )


def test_samples_have_fixed_size_and_are_weighted_by_priority(spark):
    docs_df = create_corpus_df(spark, 6000, lit(5))
    weights_df = create_weights_df(spark, small=4, large=1)
    priority = when(col("doc_id") % 2 == 0, 3).otherwise(1)
    for seed in (1, 2):
        rows = plan_mix(docs_df, weights_df, priority=priority, seed=seed).collect()
        assert Counter((row.source, row.copies) for row in rows) == {
            ("small", 2): 1200,
            ("small", 3): 800,
            ("large", 0): 2800,
            ("large", 1): 1200,
        }
        high_priority_copies = sum(
            row.copies for row in rows if row.source == "large" and row.doc_id % 2 == 0
        )
        assert high_priority_copies == pytest.approx(900, abs=50)


def test_mix_replicates_rows_as_planned_regardless_of_partitioning(spark):
    docs_df = with_conflicting_columns(
        create_corpus_df(spark, 300, (col("id") % 41).cast("int"))
    )
    weights_df = create_weights_df(spark, small=3, large=1)
    planned_copies = {
        row.doc_id: row.copies for row in plan_mix(docs_df, weights_df).collect()
    }
    expected = [
        row for row in docs_df.collect() for _ in range(planned_copies[row.doc_id])
    ]
    assert to_multiset(mix_sources(docs_df.repartition(5), weights_df)) == to_multiset(
        expected
    )


def test_short_documents_fill_target_when_long_document_is_excluded(spark):
    docs_df = create_corpus_df(spark, 300, when(col("id") == 1, 1000).otherwise(10))
    rows = plan_mix(
        docs_df.filter("source = 'large'"), create_weights_df(spark, large=1), share=0.4
    ).collect()
    assert sum(row.size * row.copies for row in rows) == pytest.approx(
        0.4 * 2990, abs=5
    )


def test_sample_size_is_exact_for_duplicate_rows(spark):
    docs_df = create_corpus_df(spark, 900, lit(5)).withColumn(
        "doc_id", lit(None).cast("long")
    )
    mixed_df = mix_sources(docs_df, create_weights_df(spark, small=1, large=1))
    assert mixed_df.columns == docs_df.columns
    assert Counter(row.source for row in mixed_df.collect()) == {
        "small": 450,
        "large": 450,
    }
