"""Tests for word splitting, suffix arrays and Lempel-Ziv parsing against naive implementations."""

import re
from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from spokehouse.llm.lempel_ziv import find_duplicate_spans, greedy_factors
from spokehouse.llm.suffix_array import SuffixArray
from spokehouse.llm.words import Words

PASSAGES = st.lists(st.text("abc", max_size=25).map(" ".join), max_size=6)


def build_suffix_array(passages):
    words = Words.of(pa.array(passages, pa.string()))
    return SuffixArray(words.encoded()[0], words.bounds)


@given(st.lists(st.text("aé \t\n\x00 ", max_size=12), max_size=5))
@settings(deadline=None)
def test_splits_words_on_ascii_whitespace(texts):
    words = Words.of(pa.array(["cut off", *texts], pa.string())[1:])
    actual = [
        [
            word.decode()
            for word in words.phrases(np.arange(start, end), np.arange(start, end) + 1)
        ]
        for start, end in zip(words.bounds, words.bounds[1:])
    ]
    assert actual == [re.findall(r"[^ \t\n]+", text) for text in texts]


@given(PASSAGES, st.lists(st.integers(0, 2), min_size=1, max_size=4))
@settings(deadline=None)
def test_suffix_order_and_search_match_brute_force(passages, pattern):
    suffix_array = build_suffix_array(passages)
    vocab_size = len(set(" ".join(passages).split()))
    pattern = [word_id if word_id < vocab_size else -1 for word_id in pattern]
    symbols = suffix_array.symbols.tolist()
    assert suffix_array.order.tolist() == sorted(
        range(len(symbols)), key=lambda i: symbols[i:]
    )
    [low], [high] = suffix_array.search(
        np.array(pattern), np.array([0]), np.array([len(pattern)])
    )
    expected = [
        i for i in range(len(symbols)) if symbols[i : i + len(pattern)] == pattern
    ]
    assert sorted(suffix_array.order[low:high]) == expected


def test_factorization_is_greedy():
    starts, ends = greedy_factors(
        build_suffix_array(["a b c d e z", "a b c", "b c d e"]), np.array([0])
    )
    assert list(zip(starts, ends)) == [(0, 3), (3, 5), (5, 6)]


def test_finds_duplicate_span_across_factor_boundary():
    spans = find_duplicate_spans(pa.array(["a b c d e z", "a b c", "b c d e"]), 4)
    assert sorted(zip(*spans)) == [(0, 1, 5), (2, 0, 4)]


@given(PASSAGES, st.integers(1, 6))
@settings(deadline=None, max_examples=300)
def test_spans_cover_exactly_the_duplicate_windows(passages, width):
    tokenized = [passage.split() for passage in passages]
    windows = {
        (row, i): tuple(words[i : i + width])
        for row, words in enumerate(tokenized)
        for i in range(len(words) - width + 1)
    }
    window_counts = Counter(windows.values())
    duplicate_starts = [
        position for position, window in windows.items() if window_counts[window] > 1
    ]
    spans = find_duplicate_spans(pa.array(passages, pa.string()), width)
    actual = {(row, i) for row, start, end in zip(*spans) for i in range(start, end)}
    assert actual == {
        (row, start + offset)
        for row, start in duplicate_starts
        for offset in range(width)
    }
