"""Detect benchmark contamination in training documents to avoid inflated evaluation scores.

Each task splits its documents into size-limited shards and builds a word-level suffix array for
each shard. Every suffix of every benchmark item is looked up by binary search, and the hits are
extended to maximal exact matches. The benchmark is broadcast in size-limited blocks, so the search
does not shuffle the documents.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    explode,
    flatten,
    greatest,
    inline,
    lit,
    min_by,
    octet_length,
    size,
    sort_array,
    struct,
    to_json,
    xxhash64,
)

from spokehouse.llm.arrays import (
    build_list_array,
    merge_spans,
    find_parent_indices,
    concat_ranges,
    runs,
    slices_by_weight,
    struct_array,
)
from spokehouse.llm.columns import (
    BatchFunction,
    digest,
    map_texts,
    scratch_name,
    sanitize_text,
    with_struct_fields,
)
from spokehouse.llm.suffix_array import SuffixArray, common_prefix_lengths
from spokehouse.llm.words import LOWER_CASE_WITHOUT_PUNCTUATION, Words
from spokehouse.operators.joins import join_groups
from spokehouse.sources.work import materialize

_SHARD_BYTES = 2**22
_OVERLAP_SCHEMA = """struct<
    n_words long,
    spans array<struct<start long, end long>>,
    matches array<struct<item_id string, start long, item_start long, length long>>
>"""
_HITS_PER_BATCH = 2**19
# Sentinel token ID for the end of an item and for words missing from the shard's vocabulary.
_SEPARATOR_ID = -1


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    text_column: str = "text",
    block_bytes: int = 2**23,
) -> DataFrame:
    """Annotate each document with its overlap with a benchmark (``item_id``, ``text``).

    Text is split on ASCII punctuation and whitespace, and A-Z is lowercased. A hit is a run of
    ``window_words`` consecutive words from an item, or all the words of a shorter item. The added
    columns are ``n_words``; ``n_hit``, the number of words covered by hits; ``item_ids``, distinct
    and sorted as strings; ``contaminated``; and ``matches``, the longest exact match with each item
    as ``item_id``, ``start``, ``item_start`` and ``length``, measured in words with zero-based
    offsets. Ties in length go to the earliest match.

    The documents are scanned once per ``block_bytes`` of benchmark data. Null and empty texts on
    either side have no words and never match. An item with a null ID produces hits but is omitted
    from ``item_ids``, and duplicate items count once. Duplicate documents are each annotated, other
    columns are preserved, and empty input returns no rows.
    """
    overlap_df, overlap_column = _with_overlap(
        docs, benchmark, window_words, text_column, block_bytes
    )
    overlap = col(overlap_column)
    item_ids = array_distinct(array_compact(overlap["matches"]["item_id"]))
    summary = struct(
        overlap["n_words"].alias("n_words"),
        _count_covered_words(overlap["spans"]).alias("n_hit"),
        sort_array(item_ids).alias("item_ids"),
        (size(overlap["spans"]) > 0).alias("contaminated"),
        sort_array(overlap["matches"]).alias("matches"),
    )
    return with_struct_fields(overlap_df, summary).drop(overlap_column)


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    text_column: str = "text",
    block_bytes: int = 2**23,
) -> DataFrame:
    """Drop the rows that ``find_contamination`` would flag, leaving the columns unchanged."""
    overlap_df, overlap_column = _with_overlap(
        docs, benchmark, window_words, text_column, block_bytes
    )
    return overlap_df.filter(size(col(overlap_column)["spans"]) == 0).drop(
        overlap_column
    )


def summarize_leaked_items(
    contamination_df: DataFrame, id_column: str = "doc_id"
) -> DataFrame:
    """Aggregate ``find_contamination`` output into each item's match count and longest match."""
    matches = contamination_df.select(id_column, inline("matches"))
    location = struct(id_column, "start", "item_start", "length")
    longest = min_by(location, struct(-col("length"), location))
    items = matches.groupBy("item_id").agg(
        count("*").alias("n_matches"), longest.alias("best")
    )
    return items.select("item_id", "n_matches", "best.*")


def _with_overlap(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int,
    text_column: str,
    block_bytes: int,
) -> tuple[DataFrame, str]:
    """Add a struct column of overlap with all blocks; return the DataFrame and column name."""
    if window_words < 1:
        raise ValueError("window_words must be at least 1")
    items = benchmark.select(
        col("item_id").cast("string"), sanitize_text("text").alias("text")
    )
    sc = docs.sparkSession.sparkContext

    def build_overlap_expr(block: pa.Table) -> Column:
        broadcast_block = sc.broadcast(block)

        def make_batch_function() -> BatchFunction:
            return partial(
                _compute_overlap,
                _BenchmarkSuffixIndex(broadcast_block.value, window_words),
            )

        return map_texts(
            text_column, make_batch_function, _OVERLAP_SCHEMA, _SHARD_BYTES
        )

    first_expr, *other_exprs = map(
        build_overlap_expr, _collect_blocks(items.distinct(), block_bytes)
    )
    overlap_column, key_column, extra_column = map(
        scratch_name, ["overlap", "key", "more"]
    )
    if not other_exprs:
        return docs.withColumn(overlap_column, first_expr), overlap_column

    # Use a separate scan for each additional block so that no worker holds more than one block.
    keyed_df = docs.withColumn(key_column, digest(text_column))
    overlap = col(overlap_column)
    scans = reduce(
        DataFrame.union,
        [
            keyed_df.select(key_column, expr.alias(overlap_column))
            for expr in other_exprs
        ],
    )
    hits = scans.select(key_column, explode(array(overlap)).alias(overlap_column))
    hits = hits.filter(size(overlap["spans"]) > 0)
    hits = hits.groupBy(key_column).agg(collect_set(overlap_column).alias(extra_column))
    joined_df = join_groups(
        keyed_df, materialize(hits, "hits"), [key_column], "left"
    ).withColumn(overlap_column, first_expr)
    for field in ("spans", "matches"):
        extra_values = coalesce(flatten(col(extra_column)[field]), array())
        overlap = overlap.withField(
            field, concat(col(overlap_column)[field], extra_values)
        )
    return (
        joined_df.withColumn(overlap_column, overlap).drop(key_column, extra_column),
        overlap_column,
    )


def _collect_blocks(
    items: DataFrame, block_bytes: int, depth: int = 0
) -> Iterator[pa.Table]:
    """Split items recursively by hash; collect each block once it fits or has at most one item."""
    size_expr = F.sum(octet_length(concat_ws(" ", "item_id", "text")))
    item_count, total_bytes = items.agg(count("*"), size_expr).first()
    if item_count <= 1 or total_bytes <= block_bytes:
        yield items.toArrow()
        return
    in_first_half = xxhash64(lit(depth), to_json(struct("item_id", "text"))) < 0
    for predicate in (in_first_half, ~in_first_half):
        yield from _collect_blocks(items.filter(predicate), block_bytes, depth + 1)


def _count_covered_words(spans: Column) -> Column:
    """Count the words in the union of possibly overlapping spans."""

    def add_span(acc: Column, span: Column) -> Column:
        max_end = greatest(acc["reach"], span["end"])
        covered_words = acc["words"] + max_end - greatest(acc["reach"], span["start"])
        return struct(covered_words.alias("words"), max_end.alias("reach"))

    initial = struct(lit(0), lit(0)).cast("struct<words long, reach long>")
    return aggregate(sort_array(spans), initial, add_span)["words"]


class _BenchmarkSuffixIndex:
    """Index of the suffixes in a benchmark block that are long enough to produce a hit.

    Items are concatenated at the offsets in ``starts``, each terminated by ``_SEPARATOR_ID``. The
    suffix at ``firsts[i]`` produces a hit wherever its first ``needed[i]`` words match.
    """

    def __init__(self, block: pa.Table, window_words: int):
        words = Words.of(block["text"].combine_chunks(), LOWER_CASE_WITHOUT_PUNCTUATION)
        token_ids, self._vocabulary = words.encoded()
        self._numbers = np.insert(token_ids, words.bounds[1:], _SEPARATOR_ID)
        self.item_ids = block["item_id"].combine_chunks()
        self.starts = words.bounds + np.arange(len(words.bounds))
        window_counts = np.maximum(words.counts - window_words + 1, words.counts > 0)
        self.firsts = concat_ranges(self.starts[:-1], window_counts)
        self.needed = np.repeat(np.minimum(words.counts, window_words), window_counts)

    def spelled_in(self, vocabulary: pa.Array) -> np.ndarray:
        """Re-encode the items as token IDs from a shard's vocabulary."""
        shard_token_ids = (
            pc.index_in(self._vocabulary, vocabulary)
            .fill_null(_SEPARATOR_ID)
            .to_numpy()
        )
        return np.append(shard_token_ids, _SEPARATOR_ID)[self._numbers]


def _compute_overlap(tests: _BenchmarkSuffixIndex, texts: pa.Array) -> pa.Array:
    words = Words.of(texts, LOWER_CASE_WITHOUT_PUNCTUATION)
    token_ids, vocabulary = words.encoded()
    shard = SuffixArray(token_ids, words.bounds)
    patterns = tests.spelled_in(vocabulary)
    low, high = shard.search(patterns, tests.firsts, tests.needed)

    starts = ends = np.zeros(0, dtype=np.int64)
    best_matches = np.zeros((5, 0), dtype=np.int64)
    for chunk in slices_by_weight(high - low, _HITS_PER_BATCH):
        counts = high[chunk] - low[chunk]
        positions = shard.order[concat_ranges(low[chunk], counts)]
        suffixes = tests.firsts[chunk].repeat(counts)
        # A hit that extends to the left is already covered by an earlier suffix's match.
        is_left_maximal = shard.symbols[positions - 1] != patterns[suffixes - 1]
        positions = positions[is_left_maximal]
        suffixes = suffixes[is_left_maximal]
        lengths = common_prefix_lengths(shard.symbols, positions, patterns, suffixes)
        starts, ends = merge_spans(
            np.append(starts, positions), np.append(ends, positions + lengths)
        )
        doc_indices = find_parent_indices(shard.starts, positions)
        item_indices = find_parent_indices(tests.starts, suffixes)
        best_matches = _longest_match_per_pair(
            *np.hstack(
                [
                    best_matches,
                    [doc_indices, item_indices, positions, suffixes, lengths],
                ]
            )
        )

    doc_indices, item_indices, positions, suffixes, lengths = best_matches
    matches = struct_array(
        item_id=tests.item_ids.take(item_indices),
        start=positions - shard.starts[doc_indices],
        item_start=suffixes - tests.starts[item_indices],
        length=lengths,
    )
    span_doc_indices = find_parent_indices(shard.starts, starts)
    spans = struct_array(
        start=starts - shard.starts[span_doc_indices],
        end=ends - shard.starts[span_doc_indices],
    )
    return struct_array(
        n_words=words.counts,
        spans=build_list_array(span_doc_indices, spans, len(texts)),
        matches=build_list_array(doc_indices, matches, len(texts)),
    )


def _longest_match_per_pair(*matches: np.ndarray) -> np.ndarray:
    """Return the longest match per (document, item), earliest on ties, sorted by document."""
    doc_indices, item_indices, positions, suffixes, lengths = matches
    order = np.lexsort([suffixes, positions, -lengths, item_indices, doc_indices])
    group_starts, _ = runs(doc_indices[order], item_indices[order])
    return np.array([column[order[group_starts]] for column in matches])
