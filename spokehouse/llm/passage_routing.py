"""Route passages to reference blocks so that identical word windows are always co-located.

A window's anchor is its minimizer: the n-gram with the lowest hash, where n is a third of the window
length. Identical windows share an anchor, as do most adjacent windows, so a document has roughly one
anchor per dozen words. A window whose anchor occurs only once in the corpus cannot be a duplicate
and is skipped. The rest are assigned to blocks by anchor frequency:

* A rare anchor is routed to the block of one of the pages containing it. The anchors of a duplicated
  page all map to the same block, so the page is shuffled as one long passage.
* A frequent anchor gets a dedicated block.
* Windows with a hot anchor are routed by their own hash and deduplicated within each batch. This
  keeps blocks small no matter how common a phrase is.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, struct, when, xxhash64

from spokehouse.llm.arrays import (
    merge_spans,
    find_parent_indices,
    runs,
    slices_by_bytes,
    slices_by_weight,
)
from spokehouse.llm.words import Words
from spokehouse.operators.joins import join_groups
from spokehouse.sources.work import materialize

_BATCH_BYTES = 2**21
_PAGE_WORDS = 1024
_BY_WINDOW = 0
_ANCHOR_SCHEMA = "key binary, anchor long, page long, times long"
_PASSAGE_SCHEMA = "key binary, start long, end long, block long, words string"
# An odd multiplier with good bit mixing: 2^64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class RoutingThresholds:
    """Maximum occurrence counts for an anchor to be classified as ``rare`` or ``frequent``.

    The thresholds limit block size. They do not affect which duplicates are found.
    """

    rare: int = 64
    frequent: int = 1024


def find_routes(
    docs: DataFrame, window_words: int, thresholds: RoutingThresholds
) -> DataFrame:
    """Return anchor-to-block ``routes`` for documents (``key``, ``text``) with repeated anchors."""

    def extract_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _build_anchor_batch(batch, window_words)
            for batch in _split_batches(batches)
        )

    anchors = materialize(docs.mapInArrow(extract_anchors, _ANCHOR_SCHEMA), "anchors")
    frequency = F.sum("times")
    block = (
        when(frequency <= thresholds.rare, F.min(xxhash64("key", "page")))
        .when(frequency <= thresholds.frequent, col("anchor"))
        .otherwise(_BY_WINDOW)
    )
    blocks = (
        anchors.groupBy("anchor")
        .agg(when(frequency > 1, block).alias("block"))
        .dropna()
    )
    routed_df = join_groups(anchors.select("key", "anchor"), blocks, ["anchor"])
    return routed_df.groupBy("key").agg(
        collect_set(struct("anchor", "block")).alias("routes")
    )


def route_passages(docs: DataFrame, window_words: int) -> DataFrame:
    """Extract passages from documents (``key``, ``text``, ``routes``) and assign each a ``block``.

    ``start`` and ``end`` are word offsets within the document. ``words`` is null for spans already
    known to be duplicates because their windows occur more than once in the same batch.
    """

    def extract_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            passages
            for batch in _split_batches(batches)
            for passages in _build_passage_batches(batch, window_words)
        )

    return docs.mapInArrow(extract_passages, _PASSAGE_SCHEMA)


class _Windows:
    """Sliding word windows over a batch of texts, with their starts, anchors and anchor positions."""

    def __init__(self, texts: pa.Array, length: int):
        self.words, self._length = Words.of(texts), length
        self._numbers, vocabulary = self.words.encoded()
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocabulary.to_pylist()), np.uint64
        )
        self._word_hashes = hashes[self._numbers]
        self.firsts = self.words.windows(length)
        anchor_words = max(1, length // 3)
        ngram_hashes = _rolling_hashes(self._word_hashes, anchor_words)
        self.anchor_places = _sliding_argmin(ngram_hashes, length - anchor_words + 1)[
            self.firsts
        ]
        self.anchors = ngram_hashes[self.anchor_places]

    def hashes(self, starts: np.ndarray) -> np.ndarray:
        """Return the hash of the full window at each start offset."""
        return (
            _rolling_hashes(self._word_hashes, self._length)[starts]
            if len(starts)
            else starts
        )

    def equal(self, left_starts: np.ndarray, right_starts: np.ndarray) -> np.ndarray:
        """Return whether each pair of windows matches word for word."""
        is_equal = np.ones(len(left_starts), dtype=bool)
        for offset in range(self._length):
            is_equal &= (
                self._numbers[left_starts + offset]
                == self._numbers[right_starts + offset]
            )
        return is_equal


def _rolling_hashes(word_hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash every sequence of ``length`` consecutive words."""
    count = max(len(word_hashes) - length + 1, 0)
    hashes = np.zeros(count, dtype=np.uint64)
    for offset in range(length):
        hashes ^= word_hashes[offset : offset + count]
        hashes *= _HASH_MULTIPLIER
    return hashes.view(np.int64)


def _sliding_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the argmin of each ``width``-hash window by its upper 32 bits, leftmost on ties."""
    minima = hashes >> 32 << 32 | np.arange(len(hashes))
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        minima = np.minimum(minima[:-step], minima[step:])
        current_width += step
    return minima & 0xFFFFFFFF


def _split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in slices_by_bytes(batch["text"], _BATCH_BYTES):
            yield batch[chunk]


def _build_anchor_batch(batch: pa.RecordBatch, window_words: int) -> pa.RecordBatch:
    windows = _Windows(batch["text"], window_words)
    occurrences, _ = runs(windows.anchor_places)
    positions = windows.anchor_places[occurrences]
    anchors = windows.anchors[occurrences]
    doc_indices = find_parent_indices(windows.words.bounds, positions)
    pages = (positions - windows.words.bounds[doc_indices]) // _PAGE_WORDS
    run_starts, run_lengths = runs(doc_indices, anchors)
    keys = batch["key"].take(doc_indices[run_starts])
    return pa.record_batch(
        {
            "key": keys,
            "anchor": anchors[run_starts],
            "page": pages[run_starts],
            "times": run_lengths,
        }
    )


def _build_passage_batches(
    batch: pa.RecordBatch, window_words: int
) -> Iterator[pa.RecordBatch]:
    windows = _Windows(batch["text"], window_words)
    words = windows.words
    text_type = batch["text"].type

    def build_batch(
        starts: np.ndarray, ends: np.ndarray, blocks: np.ndarray, texts: list
    ):
        doc_indices = find_parent_indices(words.bounds, starts)
        offsets = {
            "start": starts - words.bounds[doc_indices],
            "end": ends - words.bounds[doc_indices],
        }
        content = {"block": blocks, "words": pa.array(texts, text_type)}
        return pa.record_batch(
            {"key": batch["key"].take(doc_indices), **offsets, **content}
        )

    window_starts, blocks = _assign_window_blocks(windows, batch["routes"].flatten())
    hot_indices = np.flatnonzero(blocks == _BY_WINDOW)
    blocks[hot_indices] = windows.hashes(window_starts[hot_indices])
    _, first_indices, inverse = np.unique(
        blocks[hot_indices], return_index=True, return_inverse=True
    )
    canonical_indices = hot_indices[first_indices[inverse]]
    is_duplicate = (hot_indices != canonical_indices) & windows.equal(
        window_starts[hot_indices], window_starts[canonical_indices]
    )

    duplicate_starts = window_starts[
        np.union1d(hot_indices[is_duplicate], canonical_indices[is_duplicate])
    ]
    starts, ends = merge_spans(duplicate_starts, duplicate_starts + window_words)
    salted_blocks = np.arange(len(starts)) + xxhash.xxh32_intdigest(words.data)
    yield build_batch(starts, ends, salted_blocks, [None] * len(starts))

    window_starts, blocks = np.delete(
        window_starts, hot_indices[is_duplicate]
    ), np.delete(blocks, hot_indices[is_duplicate])
    # Merge consecutive windows routed to the same block into one passage.
    run_starts, run_lengths = runs(
        blocks,
        find_parent_indices(words.bounds, window_starts),
        window_starts - np.arange(len(window_starts)),
    )
    starts, blocks = window_starts[run_starts], blocks[run_starts]
    ends = starts + run_lengths - 1 + window_words
    for chunk in slices_by_weight(
        words.starts[ends] - words.starts[starts], _BATCH_BYTES
    ):
        yield build_batch(
            starts[chunk],
            ends[chunk],
            blocks[chunk],
            words.phrases(starts[chunk], ends[chunk]),
        )


def _assign_window_blocks(
    windows: _Windows, routes: pa.StructArray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start offset and block of each window whose anchor has a route."""
    route_indices = (
        pc.index_in(windows.anchors, routes.field("anchor")).fill_null(-1).to_numpy()
    )
    return (
        windows.firsts[route_indices >= 0],
        routes.field("block").to_numpy()[route_indices[route_indices >= 0]],
    )
