"""Relative Lempel-Ziv parsing of passages against the reference block that contains them.

Each factor starts where the previous one ended and is the longest word sequence that also occurs
elsewhere in the block. A word with no other occurrence becomes a single-word literal factor.
"""

import numpy as np
import pyarrow as pa

from spokehouse.llm.arrays import merge_spans, find_parent_indices, concat_ranges
from spokehouse.llm.suffix_array import SuffixArray
from spokehouse.llm.words import Words


def greedy_factors(
    reference: SuffixArray, passage_indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of the greedy factors, vectorized across passages."""
    positions = reference.starts[passage_indices]
    passage_ends = reference.starts[passage_indices + 1] - 1
    starts, ends = [positions[:0]], [positions[:0]]
    while (is_active := positions < passage_ends).any():
        positions = positions[is_active]
        passage_ends = passage_ends[is_active]
        starts.append(positions)
        positions = positions + np.maximum(reference.longest_elsewhere(positions), 1)
        ends.append(positions)
    return np.concatenate(starts), np.concatenate(ends)


def find_duplicate_spans(
    passages: pa.Array, window_words: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the passage index, start and end of the word spans covering all duplicate windows.

    Identical passages are indexed once, and each is treated as one factor matching its duplicate.
    """
    encoded = passages.dictionary_encode()
    text_ids = encoded.indices.to_numpy()
    _, first_indices, counts = np.unique(
        text_ids, return_index=True, return_counts=True
    )
    words = Words.of(encoded.dictionary)
    duplicate_indices = np.flatnonzero(
        ((counts > 1) & (words.counts >= window_words))[text_ids]
    )

    reference = SuffixArray(words.encoded()[0], words.bounds)
    starts, ends = greedy_factors(reference, np.flatnonzero(counts == 1))
    long_factors = np.flatnonzero(ends - starts >= window_words)
    long_factors = long_factors[
        reference.longest_elsewhere(starts[long_factors], 1) > 0
    ]
    boundary_repeats = _find_boundary_repeats(reference, starts, ends, window_words)
    starts, ends = merge_spans(
        np.append(starts[long_factors], boundary_repeats),
        np.append(ends[long_factors], boundary_repeats + window_words),
    )
    span_text_ids = find_parent_indices(reference.starts, starts)
    return (
        np.append(duplicate_indices, first_indices[span_text_ids]),
        np.append(
            np.zeros_like(duplicate_indices), starts - reference.starts[span_text_ids]
        ),
        np.append(
            words.counts[text_ids[duplicate_indices]],
            ends - reference.starts[span_text_ids],
        ),
    )


def _find_boundary_repeats(
    reference: SuffixArray, starts: np.ndarray, ends: np.ndarray, window_words: int
) -> np.ndarray:
    """Return the start offsets of duplicate windows that cross a factor boundary.

    Greedy parsing can split a duplicate span into two parts that are each too short to be detected.
    """
    last_starts = (
        reference.starts[find_parent_indices(reference.starts, starts) + 1]
        - 1
        - window_words
    )
    first_starts = np.maximum(starts, ends - window_words + 1)
    window_starts = concat_ranges(
        first_starts,
        np.maximum(np.minimum(ends - 1, last_starts) - first_starts + 1, 0),
    )
    return window_starts[
        reference.longest_elsewhere(window_starts, window_words) >= window_words
    ]
