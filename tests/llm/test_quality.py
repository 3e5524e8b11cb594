"""Tests for each quality rule on synthetic failing text, and for the physical plan."""

import re

from spokehouse.llm.quality import Threshold, evaluate_quality, filter_by_quality
from tests.llm.corpora import (
    to_multiset,
    create_documents_df,
    generate_words,
    join_words,
    values,
    with_conflicting_columns,
)
from tests.support import get_physical_plan

VALID_WORDS = generate_words(1, 60)
VALID_LINES = [join_words(VALID_WORDS[i : i + 6]) for i in range(0, 60, 6)]
FAILING_TEXT_BY_RULE = {
    "length": join_words(VALID_WORDS[:49]),
    "repeated_words": join_words(VALID_WORDS, ["again"] * 61),
    "word_length": join_words(VALID_WORDS, ["z" * 900]),
    "symbols": join_words(VALID_WORDS, ["<#*$%&|>"]),
    "stop_words": join_words([f"word{i}" for i in range(60)]),
    "repeated_lines": "\n".join([join_words(VALID_WORDS), *["menu"] * 5]),
    "bullet_lines": "\n".join(f" - {line}" for line in VALID_LINES),
    "line_length": "\n".join(f"{word} no{i}" for i, word in enumerate(VALID_WORDS)),
}


def test_each_invalid_text_fails_only_its_target_rule(spark):
    failed_rules = values(
        evaluate_quality(
            create_documents_df(spark, list(FAILING_TEXT_BY_RULE.values()))
        ),
        "failed_rules",
    )
    assert failed_rules == [[rule] for rule in FAILING_TEXT_BY_RULE]


def test_filter_uses_inclusive_thresholds_and_preserves_columns(spark):
    texts = [
        join_words(VALID_WORDS[:50]),
        join_words(VALID_WORDS, ["again"] * 60),
        "",
        None,
        *FAILING_TEXT_BY_RULE.values(),
    ]
    docs_df = with_conflicting_columns(create_documents_df(spark, texts))
    assert to_multiset(filter_by_quality(docs_df)) == to_multiset(
        docs_df.where("doc_id < 2")
    )


def test_computes_expected_metrics_with_custom_thresholds(spark):
    docs_df = create_documents_df(spark, ["a b c é\U0001f600\n \n \na b c\n#\n#"])
    row = evaluate_quality(
        docs_df, thresholds=[Threshold("few", "n_lines", at_most=4)]
    ).first()
    assert (row.n_words, row.word_chars, row.n_symbols) == (9, 10, 2)
    assert (row.n_lines, row.n_dup_lines, row.n_repeat_words, row.kept) == (
        4,
        1,
        6,
        True,
    )


def test_plan_computes_metrics_once_without_python_udfs_or_shuffles(spark, small_dir):
    docs_df = spark.read.parquet(f"{small_dir}/documents.parquet")
    plan = get_physical_plan(evaluate_quality(docs_df).where("kept"))
    assert plan.count("array_join(") == 1
    assert not re.search("Python|Arrow|Pandas|Exchange", plan)
