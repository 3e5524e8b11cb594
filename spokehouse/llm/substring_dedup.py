"""Exact substring deduplication of long passages using relative Lempel-Ziv parsing.

The corpus serves as its own reference and is split into blocks, each indexed by a suffix array. A
document is factorised against every block that may contain one of its windows; ``passage_routing``
safely prunes all other blocks, which keeps the work linear. Long factors, and repeats that cross a
factor boundary, become duplicate spans (``lempel_ziv``). Hashes are only used to select blocks:
every removed span is verified word by word.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, collect_set, struct

from spokehouse.llm.arrays import (
    build_list_array,
    merge_spans,
    find_parent_indices,
    concat_ranges,
    runs,
    slices_by_bytes,
    struct_array,
)
from spokehouse.llm.columns import (
    document_key,
    scratch_name,
    sanitize_text,
    with_struct_fields,
)
from spokehouse.llm.lempel_ziv import find_duplicate_spans
from spokehouse.llm.passage_routing import (
    RoutingThresholds,
    find_routes,
    route_passages,
)
from spokehouse.llm.words import Words
from spokehouse.operators.joins import join_groups

_REFERENCE_BYTES = 2**21
_CLEANED_SCHEMA = """struct<
    n_words long,
    n_removed long,
    removed_spans array<struct<start long, end long>>,
    kept_text string
>"""


def remove_repeated_passages(
    docs: DataFrame,
    window_words: int = 35,
    id_column: str = "doc_id",
    text_column: str = "text",
    routing: RoutingThresholds = RoutingThresholds(),
) -> DataFrame:
    """Add ``n_words``, ``n_removed``, ``removed_spans`` and the deduplicated ``kept_text``.

    A word is removed if it is in a window of ``window_words`` words that also occurs elsewhere in
    the input, including in the same document. All occurrences are removed, even the first. Words
    are split on ASCII whitespace and compared exactly. Spans are zero-based word offsets with an
    exclusive ``end``. The remaining words are joined by single spaces.

    Null and empty texts give zero counts and an empty text. Ids may be null or duplicated, and a
    duplicate row counts as another occurrence. Other columns are preserved, and empty input returns
    no rows.
    """
    if window_words < 1:
        raise ValueError("window_words must be at least 1")
    key_col, sanitized_col, routes_col, spans_col = map(
        scratch_name, ["key", "text", "routes", "spans"]
    )
    keyed = docs.withColumns(
        {
            key_col: document_key(id_column, text_column),
            sanitized_col: sanitize_text(text_column),
        }
    )
    routes = find_routes(
        keyed.select(key_col, sanitized_col).toDF("key", "text"), window_words, routing
    )
    # Including the id lets both joins reuse one shuffle of the texts, unless more columns are read.
    routed = join_groups(keyed, routes.toDF(key_col, routes_col), [key_col])
    routed = routed.select(id_column, key_col, sanitized_col, routes_col).toDF(
        "id", "key", "text", "routes"
    )
    passages = route_passages(routed, window_words)
    blocks = passages.repartition("block").sortWithinPartitions("block")
    duplicate_spans = blocks.mapInArrow(
        partial(_find_block_duplicates, window_words),
        "key binary, start long, end long",
    )
    spans_by_doc = (
        duplicate_spans.groupBy("key")
        .agg(collect_set(struct("start", "end")))
        .toDF(key_col, spans_col)
    )
    with_spans = join_groups(keyed, spans_by_doc, [key_col], "left")
    return with_struct_fields(
        with_spans, arrow_udf(_clean_batches, _CLEANED_SCHEMA)(sanitized_col, spans_col)
    ).drop(key_col, sanitized_col, spans_col)


def _find_block_duplicates(
    window_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield duplicate spans from passages sorted by block. Small blocks share an index."""
    carryover = []
    for batch in batches:
        is_known_duplicate = pc.is_null(batch["words"])
        yield batch.select(["key", "start", "end"]).filter(is_known_duplicate)
        batch = batch.filter(pc.invert(is_known_duplicate))
        for chunk in slices_by_bytes(batch["words"], _REFERENCE_BYTES):
            passages = pa.concat_batches([*carryover, batch[chunk]])
            rows, starts, ends = find_duplicate_spans(passages["words"], window_words)
            keys = passages["key"].take(rows)
            offsets = passages["start"].to_numpy()[rows]
            yield pa.record_batch(
                {"key": keys, "start": offsets + starts, "end": offsets + ends}
            )
            carryover = [_get_carryover_passages(passages)]


def _get_carryover_passages(passages: pa.RecordBatch) -> pa.RecordBatch:
    """Return the last block's distinct passages for reindexing, as the block may be incomplete."""
    blocks = passages["block"].to_numpy()
    last_block = passages[int(np.searchsorted(blocks, blocks[-1])) :]
    return last_block.take(
        pc.index_in(pc.unique(last_block["words"]), last_block["words"])
    )


def _clean_batches(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    for texts, spans in batches:
        for chunk in slices_by_bytes(texts, _REFERENCE_BYTES):
            yield _remove_spans(Words.of(texts[chunk]), spans[chunk])


def _remove_spans(words: Words, spans: pa.ListArray) -> pa.Array:
    offsets = np.repeat(
        words.bounds[:-1], pc.list_value_length(spans).fill_null(0).to_numpy()
    )
    starts, ends = (column.to_numpy() + offsets for column in spans.flatten().flatten())
    starts, ends = merge_spans(starts, ends)
    word_removed = np.zeros(words.bounds[-1], dtype=bool)
    word_removed[concat_ranges(starts, ends - starts)] = True

    # Split each text into runs of words that are all kept or all removed.
    run_starts, lengths = runs(
        word_removed, np.repeat(np.arange(len(spans)), words.counts)
    )
    text_indices = find_parent_indices(words.bounds, run_starts)
    run_removed = word_removed[run_starts]
    kept_phrases = pa.array(
        words.phrases(run_starts[~run_removed], (run_starts + lengths)[~run_removed]),
        pa.string(),
    )
    starts = (run_starts - words.bounds[text_indices])[run_removed]
    removed_spans = struct_array(start=starts, end=starts + lengths[run_removed])
    return struct_array(
        n_words=words.counts,
        n_removed=np.bincount(
            text_indices[run_removed], lengths[run_removed], len(spans)
        ).astype(np.int64),
        removed_spans=build_list_array(
            text_indices[run_removed], removed_spans, len(spans)
        ),
        kept_text=pc.binary_join(
            build_list_array(text_indices[~run_removed], kept_phrases, len(spans)), " "
        ),
    )
