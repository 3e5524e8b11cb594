"""A word-level suffix array over a bounded batch of texts."""

import numpy as np

from spokehouse.llm.arrays import runs

# Number of symbols compared per iteration, across all suffix pairs.
_COMPARISONS_PER_BATCH = 1 << 19


class SuffixArray:
    """Suffix array over texts encoded as word ids. ``order`` holds the sorted suffix positions.

    ``symbols`` holds the concatenated texts, and text ``t`` begins at ``starts[t]``. Each text
    ends with a unique sentinel larger than any word id, so matches never cross text boundaries.
    """

    def __init__(self, word_ids: np.ndarray, bounds: np.ndarray):
        sentinels = word_ids.max(initial=0) + np.arange(1, len(bounds))
        self.symbols = np.insert(word_ids, bounds[1:], sentinels)
        self.starts = bounds + np.arange(len(bounds))
        self.order, self._ranks = _sort_suffixes(self.symbols)

    def search(
        self, patterns: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """For each slice of ``patterns``, find the range of ``order`` whose suffixes start with it.

        Patterns use the texts' word ids, with a negative id for out-of-vocabulary words. Ranges are
        narrowed one word at a time by binary search, so patterns with no match are pruned early.
        """
        first_symbols = self.symbols[self.order]
        targets = patterns[starts]
        low = np.searchsorted(first_symbols, targets)
        high = np.searchsorted(first_symbols, targets, "right")
        active = np.arange(len(starts))
        for depth in range(1, lengths.max(initial=0)):
            active = active[(low[active] < high[active]) & (lengths[active] > depth)]
            targets = patterns[starts[active] + depth]
            low[active] = self._first_at_least(
                targets, depth, low[active], high[active]
            )
            high[active] = self._first_at_least(
                targets + 1, depth, low[active], high[active]
            )
        return low, high

    def longest_elsewhere(
        self, positions: np.ndarray, stop_length: float = np.inf
    ) -> np.ndarray:
        """Return the length in words of the longest repeated substring starting at each position.

        Counting may stop at ``stop_length``. The best match is always adjacent in sorted order.
        """
        ranks = self._ranks[positions]
        predecessors = self.order[ranks - 1]
        successors = self.order[ranks + 1]
        return np.maximum(
            common_prefix_lengths(
                self.symbols, positions, self.symbols, predecessors, stop_length
            ),
            common_prefix_lengths(
                self.symbols, positions, self.symbols, successors, stop_length
            ),
        )

    def _first_at_least(
        self, targets: np.ndarray, depth: int, low: np.ndarray, high: np.ndarray
    ) -> np.ndarray:
        active = np.flatnonzero(low < high)
        while len(active):
            middle = (low[active] + high[active]) // 2
            is_below = self.symbols[self.order[middle] + depth] < targets[active]
            low[active[is_below]] = middle[is_below] + 1
            high[active[~is_below]] = middle[~is_below]
            active = active[low[active] < high[active]]
        return low


def common_prefix_lengths(
    left: np.ndarray,
    left_positions: np.ndarray,
    right: np.ndarray,
    right_positions: np.ndarray,
    stop_length: float = np.inf,
) -> np.ndarray:
    """Return the common prefix length of each suffix pair. Every pair must eventually differ."""
    lengths = np.zeros(len(left_positions), dtype=np.int64)
    active, stride = np.arange(len(lengths)), 2
    while len(active):
        stride = max(1, min(2 * stride, _COMPARISONS_PER_BATCH // len(active)))
        offsets = lengths[active, None] + np.arange(stride)
        left_symbols = left.take(left_positions[active, None] + offsets, mode="clip")
        matches = left_symbols == right.take(
            right_positions[active, None] + offsets, mode="clip"
        )
        all_match = matches.all(axis=1)
        lengths[active] += np.where(all_match, stride, matches.argmin(axis=1))
        active = active[all_match & (lengths[active] < stop_length)]
    return lengths


def _sort_suffixes(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Build the suffix array and its inverse by prefix doubling. Each pass only re-sorts ties."""
    size = len(symbols)
    keys, depth = _pack_prefixes(symbols)
    order = np.empty(size, dtype=np.int64)
    ranks = np.empty(size, dtype=np.int64)
    suffixes = slots = np.arange(size)
    sort_indices = np.argsort(keys)
    while len(slots):
        order[slots] = suffixes = suffixes[sort_indices]
        run_starts, run_lengths = runs(keys[sort_indices])
        ranks[suffixes] = np.repeat(slots[run_starts], run_lengths)
        is_tied = np.repeat(run_lengths > 1, run_lengths)
        slots = slots[is_tied]
        suffixes = suffixes[is_tied]
        keys = ranks[suffixes] * size + ranks[suffixes + depth]
        # The keys are already nearly sorted, which the stable sort takes advantage of.
        sort_indices = np.argsort(keys, kind="stable")
        depth *= 2
    return order, ranks


def _pack_prefixes(symbols: np.ndarray) -> tuple[np.ndarray, int]:
    """Pack each suffix's leading symbols into an int64. Return the keys and the prefix length."""
    bits_per_symbol = int(symbols.max(initial=1)).bit_length()
    depth = 63 // bits_per_symbol
    padded = np.pad(symbols, (0, depth))
    keys = np.zeros(len(symbols), dtype=np.int64)
    for offset in range(depth):
        keys = keys << bits_per_symbol | padded[offset : offset + len(symbols)]
    return keys, depth
