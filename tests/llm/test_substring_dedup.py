"""Tests for substring deduplication against brute-force sliding window counts."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from spokehouse.llm.columns import document_key
from spokehouse.llm.passage_routing import (
    RoutingThresholds,
    find_routes,
    route_passages,
)
from spokehouse.llm.substring_dedup import remove_repeated_passages
from tests.llm.corpora import (
    create_documents_df,
    generate_words,
    join_words,
    values,
    with_conflicting_columns,
)
from tests.support import settings


def brute_force_deduplicate(texts, width):
    tokenized = [text.split() for text in texts]
    windows = [
        [tuple(words[i : i + width]) for i in range(len(words) - width + 1)]
        for words in tokenized
    ]
    window_counts = Counter(window for doc_windows in windows for window in doc_windows)
    for words, doc_windows in zip(tokenized, windows):
        starts = [
            i for i, window in enumerate(doc_windows) if window_counts[window] > 1
        ]
        removed_positions = {
            start + offset for start in starts for offset in range(width)
        }
        yield " ".join(
            word for i, word in enumerate(words) if i not in removed_positions
        )


@pytest.mark.parametrize(
    "width, routing",
    [
        (9, RoutingThresholds()),
        (9, RoutingThresholds(rare=0, frequent=10**6)),
        (9, RoutingThresholds(rare=0, frequent=0)),
        (12, RoutingThresholds(rare=8, frequent=40)),
        (1, RoutingThresholds()),
    ],
)
def test_every_route_matches_brute_force(spark, width, routing):
    rng = random.Random(width)
    texts = [" ".join(rng.choices("abc", k=rng.randrange(150))) for _ in range(80)]
    texts += [texts[0], "x y " * 40, "alone"]
    # Use tiny Arrow batches so that blocks span batch boundaries.
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "17"}):
        result_df = remove_repeated_passages(
            create_documents_df(spark, texts), width, routing=routing
        )
        assert values(result_df, "kept_text") == list(
            brute_force_deduplicate(texts, width)
        )


def test_removes_duplicates_of_at_least_35_words_across_and_within_documents(spark):
    long_passage = generate_words("long", 35)
    short_passage = generate_words("short", 34)
    intra_doc_passage = generate_words("own", 40)
    texts = [
        join_words(["a"], long_passage, ["b"], short_passage, ["c"]),
        join_words(short_passage, ["d"], long_passage).replace(" ", "\n\t"),
        join_words(intra_doc_passage, ["e"], intra_doc_passage),
        None,
    ]
    result_df = remove_repeated_passages(
        with_conflicting_columns(create_documents_df(spark, texts))
    )
    rows = sorted(result_df.collect())
    assert [row.removed_spans for row in rows] == [
        [(1, 36)],
        [(35, 70)],
        [(0, 40), (41, 81)],
        [],
    ]
    assert [(row.n_words, row.n_removed) for row in rows] == [
        (72, 35),
        (70, 35),
        (81, 80),
        (0, 0),
    ]
    assert [row.kept_text for row in rows[2:]] == ["e", ""]
    assert [row.text for row in rows] == texts
    assert all(row.key == row.spans == "theirs" for row in rows)


def test_phrase_shared_by_all_documents_does_not_skew_blocks(spark):
    phrase = generate_words("phrase", 50)
    texts = [
        join_words(
            generate_words(i, 30), [f"<{i}"], phrase, [f"{i}>"], generate_words(-i, 30)
        )
        for i in range(600)
    ]
    docs_df = create_documents_df(spark, texts).select(
        document_key("doc_id", "text").alias("key"), "text"
    )
    routes_df = find_routes(docs_df, 35, RoutingThresholds(4, 20))
    block_sizes_df = (
        route_passages(docs_df.join(routes_df, "key"), 35).groupBy("block").count()
    )
    assert block_sizes_df.agg(F.max("count")).first()[0] <= 40
