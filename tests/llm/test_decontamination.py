"""Tests for benchmark contamination detection, match offsets and multi-block benchmarks."""

from spokehouse.llm.decontamination import (
    drop_contaminated,
    find_contamination,
    summarize_leaked_items,
)
from tests.llm.corpora import (
    to_multiset,
    create_documents_df,
    generate_words,
    join_words,
    values,
    with_conflicting_columns,
)

BENCHMARK_WORDS = [f"w{i}" for i in range(30)]
TEXTS = [
    join_words(["x"] * 3, BENCHMARK_WORDS[2:14], ["x"], BENCHMARK_WORDS[10:28]).upper(),
    join_words(BENCHMARK_WORDS[:9], ["x"], BENCHMARK_WORDS[9:18]),
    "So: what's-up, then?",
    join_words(BENCHMARK_WORDS[20:]),
    None,
]


def items(spark, *rows):
    return spark.createDataFrame(list(rows), "item_id long, text string")


def test_locates_longest_match_per_item(spark):
    benchmark_df = items(
        spark, (1, join_words(BENCHMARK_WORDS)), (2, "What's up?"), (3, "absent words")
    )
    result_df = find_contamination(create_documents_df(spark, TEXTS), benchmark_df)
    assert values(result_df, "n_hit") == [30, 0, 3, 10, 0]
    expected = [[("1", 16, 10, 18)], [], [("2", 1, 0, 3)], [("1", 0, 20, 10)], []]
    assert values(result_df, "matches") == expected
    assert to_multiset(summarize_leaked_items(result_df)) == to_multiset(
        [("1", 2, 0, 16, 10, 18), ("2", 1, 2, 1, 0, 3)]
    )


def test_matches_do_not_cross_document_or_item_boundaries(spark):
    halves = [join_words(BENCHMARK_WORDS[:15]), join_words(BENCHMARK_WORDS[15:])]
    docs_df = create_documents_df(
        spark,
        [
            join_words(BENCHMARK_WORDS[:6]),
            join_words(BENCHMARK_WORDS[6:12]),
            join_words(BENCHMARK_WORDS[8:22]),
        ],
    ).coalesce(1)
    assert values(
        find_contamination(docs_df, items(spark, *enumerate(halves))), "n_hit"
    ) == [0, 0, 0]


def test_drop_contaminated_preserves_clean_rows(spark):
    docs_df = with_conflicting_columns(create_documents_df(spark, TEXTS))
    clean_df = drop_contaminated(
        docs_df, items(spark, (1, join_words(BENCHMARK_WORDS)))
    )
    assert to_multiset(clean_df) == to_multiset(docs_df.filter("doc_id IN (1, 2, 4)"))
    assert to_multiset(drop_contaminated(docs_df, items(spark))) == to_multiset(docs_df)


def test_result_is_independent_of_benchmark_block_size(spark):
    words = generate_words(1, 90)
    benchmark_df = items(
        spark, *[(i, join_words(words[8 * i : 8 * i + 25])) for i in range(7)]
    )
    docs_df = create_documents_df(
        spark,
        [join_words(words), join_words(words), join_words(words[30:45]), "clean", None],
    )
    single_block_rows = sorted(find_contamination(docs_df, benchmark_df).collect())
    assert (
        sorted(find_contamination(docs_df, benchmark_df, block_bytes=500).collect())
        == single_block_rows
    )
    assert [row.n_hit for row in single_block_rows] == [73, 73, 15, 0, 0]


def test_handles_millions_of_hits_in_one_document(spark):
    docs_df = create_documents_df(spark, ["ha " * 60_000])
    row = find_contamination(docs_df, items(spark, (1, "ha " * 40))).first()
    assert (row.n_hit, row.matches) == (60_000, [("1", 0, 0, 40)])
