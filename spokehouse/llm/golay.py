"""Fuzzy join keys from the binary Golay code: fingerprints within Hamming distance 4 share a key.

The Golay code is a perfect code: every 23-bit word is within distance 3 of exactly one of 4,096
codewords, whose 12-bit index is the word's primary index. Decoding the words at distance 1 as well
yields at most five more nearby indices. Two words at distance 1 therefore each have the other's
primary index, and two words at distance 2 both have the index of the word between them.

Each fingerprint is split into three segments. By the pigeonhole principle, four differing bits
leave two cases:

* One segment is identical and another differs by at most two bits. The key combines the identical
  segment with an index of the other.
* Two segments differ by one bit and the third by at most two. The key combines an index from each
  segment. Each fingerprint can use its primary index for one of the two one-bit segments, so keys
  with no primary index can be skipped.

This gives about 100 keys of at least 33 bits. Keying on single indices would need fewer keys, but
with only 4,096 buckets the join would be quadratic. With these composite keys, unrelated
fingerprints collide in about one in ten million pairs.
"""

from itertools import combinations, permutations, product

import numpy as np

MAX_DIFFERING_BITS = 4

_WORD_BITS, _INDEX_BITS, _CHECK_BITS = 23, 12, 11
# x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1
_GENERATOR = 0b110001110101
_INDICES_PER_WORD = 6
# (bit offset, width) of each segment. Segments are zero-padded to 23 bits.
_SEGMENTS = ((0, 22), (22, 21), (43, 21))
_KIND_SHIFT = 3 * _INDEX_BITS


def _compute_syndromes(words: np.ndarray) -> np.ndarray:
    """Return each word's remainder modulo the generator polynomial (zero for codewords)."""
    for bit in reversed(range(_CHECK_BITS, _WORD_BITS)):
        words = words ^ (words >> bit & 1) * (_GENERATOR << bit - _CHECK_BITS)
    return words


def _build_correction_table() -> np.ndarray:
    """Map each syndrome to the XOR masks that turn a word's high bits into codeword indices.

    Each row covers the codewords within Hamming distance 4, nearest first, and is padded with -1.
    """
    error_patterns = np.array(
        [
            sum(1 << bit for bit in bits)
            for weight in range(5)
            for bits in combinations(range(_WORD_BITS), weight)
        ]
    )
    table = np.full((1 << _CHECK_BITS, _INDICES_PER_WORD), -1, dtype=np.int16)
    next_slot = [0] * len(table)
    for error, syndrome in zip(
        error_patterns.tolist(), _compute_syndromes(error_patterns).tolist()
    ):
        table[syndrome, next_slot[syndrome]] = error >> _CHECK_BITS
        next_slot[syndrome] += 1
    return table


_CORRECTIONS = _build_correction_table()


def nearby_indices(words: np.ndarray) -> np.ndarray:
    """Return six codeword indices per 23-bit word, primary index first, padded with -1."""
    corrections = _CORRECTIONS[_compute_syndromes(words)]
    return np.where(corrections < 0, -1, words[:, None] >> _CHECK_BITS ^ corrections)


def fuzzy_keys(fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand signed 64-bit fingerprints into parallel arrays of join keys and fingerprints."""
    segments = [
        fingerprints >> offset & (1 << width) - 1 for offset, width in _SEGMENTS
    ]
    indices = [nearby_indices(segment) for segment in segments]
    keys_by_kind = [
        segments[exact][:, None] << _INDEX_BITS | indices[fuzzy]
        for exact, fuzzy in permutations(range(len(segments)), 2)
    ]
    slot_triples = [
        triple for triple in product(range(_INDICES_PER_WORD), repeat=3) if 0 in triple
    ]
    first, second, third = (
        index[:, slots] for index, slots in zip(indices, zip(*slot_triples))
    )
    keys_by_kind.append((first << _INDEX_BITS | second) << _INDEX_BITS | third)
    keys = np.hstack(
        [keys | kind << _KIND_SHIFT for kind, keys in enumerate(keys_by_kind)]
    )
    # Missing indices are -1, so any key built from one is negative.
    is_valid = keys >= 0
    return keys[is_valid], np.repeat(fingerprints, is_valid.sum(axis=1))
