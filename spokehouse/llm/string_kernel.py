"""Gap-weighted subsequence kernel on words (Lodhi et al., 2002).

A word's features are its four-character subsequences, including start and end markers. Each
occurrence is weighted by ``DECAY`` raised to the number of skipped characters, which is at most
``MAX_GAP``. A word with inserted characters therefore stays similar to the original.
"""

from collections.abc import Iterator
from itertools import combinations
from typing import NamedTuple

import numpy as np

from spokehouse.llm.arrays import lengths_to_offsets, concat_ranges, runs

LENGTH, MAX_GAP, DECAY = 4, 2, 0.7

# Allowed character offsets of a subsequence, relative to its first character.
_PATTERNS = [
    (0, *rest) for rest in combinations(range(1, LENGTH + MAX_GAP), LENGTH - 1)
]
# Each occurrence is packed into one integer sort key: subsequence hash, word index and gap.
_WORD_BITS, _GAP_BITS = 10, 2
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class _SparseFeatures(NamedTuple):
    """Non-zero entries of L2-normalised feature vectors, sorted by subsequence."""

    subsequences: np.ndarray
    words: np.ndarray
    weights: np.ndarray


class Landmarks:
    """A fixed list of at most 1,024 reference words to compare other words against."""

    def __init__(self, words: list[str]):
        if len(words) > 1 << _WORD_BITS:
            raise ValueError(f"at most {1 << _WORD_BITS} landmarks are supported")
        self.words = words
        self._features = _features(words)

    def similarities(self, words: list[str]) -> Iterator[np.ndarray]:
        """Yield the normalised word-by-landmark kernel matrix in row blocks."""
        landmarks = self._features
        num_landmarks = len(self.words)
        for start in range(0, max(len(words), 1), 1 << _WORD_BITS):
            block = words[start : start + (1 << _WORD_BITS)]
            query = _features(block)
            match_starts = np.searchsorted(query.subsequences, landmarks.subsequences)
            counts = (
                np.searchsorted(query.subsequences, landmarks.subsequences, "right")
                - match_starts
            )
            matches = concat_ranges(match_starts, counts)
            flat_indices = query.words[
                matches
            ] * num_landmarks + landmarks.words.repeat(counts)
            products = query.weights[matches] * landmarks.weights.repeat(counts)
            sums = np.bincount(flat_indices, products, len(block) * num_landmarks)
            yield sums.astype(np.float32).reshape(len(block), num_landmarks)


def encode_padded_words(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the code points of space-padded words, with word indices and remaining lengths."""
    encoded = "".join(f" {word} " for word in words).encode("utf-32-le")
    lengths = np.fromiter(map(len, words), np.int64) + 2
    word_indices = np.repeat(np.arange(len(words)), lengths)
    remaining = lengths_to_offsets(lengths)[word_indices + 1] - np.arange(
        len(word_indices)
    )
    return np.frombuffer(encoded, "<u4").astype(np.uint64), word_indices, remaining


def hash_subsequences(
    code_points: np.ndarray, starts: np.ndarray, pattern: tuple[int, ...]
) -> np.ndarray:
    """Compute a 48-bit hash of the code points at the ``pattern`` offsets from each start."""
    hashes = np.zeros(len(starts), dtype=np.uint64)
    for offset in pattern:
        hashes = (hashes ^ code_points[starts + offset]) * _HASH_MULTIPLIER
    return (hashes >> np.uint64(16)).astype(np.int64)


def _features(words: list[str]) -> _SparseFeatures:
    code_points, word_indices, remaining = encode_padded_words(words)
    occurrences = []
    for pattern in _PATTERNS:
        starts = np.flatnonzero(remaining > pattern[-1])
        entries = (
            hash_subsequences(code_points, starts, pattern) << _WORD_BITS
            | word_indices[starts]
        )
        occurrences.append(entries << _GAP_BITS | pattern[-1] + 1 - LENGTH)
    entries, gaps = np.divmod(np.sort(np.concatenate(occurrences)), 1 << _GAP_BITS)
    run_starts, _ = runs(entries)
    weights = np.add.reduceat((DECAY ** np.arange(MAX_GAP + 1))[gaps], run_starts)
    subsequences, word_indices = np.divmod(entries[run_starts], 1 << _WORD_BITS)
    norms = np.sqrt(np.bincount(word_indices, weights**2))
    return _SparseFeatures(subsequences, word_indices, weights / norms[word_indices])
