"""Tokenize a batch of texts into flat arrays, without creating a Python object per word."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from spokehouse.llm.arrays import concat_ranges, utf8_bytes

_SPACE = ord(" ")
_WHITE_SPACE = b" \t\n\v\f\r"
_ASCII_NON_ALPHANUMERIC = bytes(byte for byte in range(128) if not chr(byte).isalnum())

# Byte translation tables for text normalization. Any byte mapped to a space is a word delimiter.
PRESERVE_CASE = bytes.maketrans(_WHITE_SPACE, b" " * len(_WHITE_SPACE))
LOWER_CASE = PRESERVE_CASE.lower()
LOWER_CASE_WITHOUT_PUNCTUATION = bytes.maketrans(
    _ASCII_NON_ALPHANUMERIC, b" " * len(_ASCII_NON_ALPHANUMERIC)
).lower()


@dataclass(frozen=True)
class Words:
    """A tokenized batch of texts, with words indexed across the whole batch.

    ``data`` holds every word followed by one space, and word ``i`` begins at ``starts[i]``.
    Text ``t`` spans the word indices from ``bounds[t]`` to ``bounds[t + 1]`` (exclusive).
    """

    data: bytes
    starts: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, translation_table: bytes = PRESERVE_CASE) -> "Words":
        """Tokenize an array of non-null texts."""
        raw, offsets = utf8_bytes(
            pc.binary_join_element_wise(texts.cast(pa.string()), "", " ")
        )
        normalized = np.frombuffer(
            raw.tobytes().translate(translation_table), dtype=np.uint8
        )
        in_word = normalized != _SPACE
        is_word_end = ~in_word & np.roll(in_word, 1)
        data = normalized[in_word | is_word_end]
        starts = np.flatnonzero(data == _SPACE) + 1
        bounds = np.searchsorted(np.flatnonzero(is_word_end), offsets)
        return cls(data.tobytes(), np.insert(starts, 0, 0), bounds)

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def encoded(self) -> tuple[np.ndarray, pa.Array]:
        """Dictionary-encode the words as (indices, vocabulary). Entries keep their trailing space."""
        buffers = [None, pa.py_buffer(self.starts), pa.py_buffer(self.data)]
        words = pa.Array.from_buffers(pa.large_binary(), len(self.starts) - 1, buffers)
        encoded_words = words.dictionary_encode()
        return encoded_words.indices.to_numpy(), encoded_words.dictionary

    def windows(self, length: int) -> np.ndarray:
        """Return the start index of every n-gram of ``length`` words that lies within one text."""
        return concat_ranges(self.bounds[:-1], np.maximum(self.counts - length + 1, 0))

    def phrases(
        self, start_indices: np.ndarray, end_indices: np.ndarray
    ) -> list[bytes]:
        """Return each non-empty word range joined by single spaces. End indices are exclusive."""
        data = self.data
        byte_ranges = zip(
            self.starts[start_indices].tolist(), (self.starts[end_indices] - 1).tolist()
        )
        return [data[start:stop] for start, stop in byte_ranges]
