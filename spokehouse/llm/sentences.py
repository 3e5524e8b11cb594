"""Split texts into sentences of normalized words, undoing common obfuscations."""

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from spokehouse.llm.arrays import (
    lengths_to_offsets,
    find_parent_indices,
    concat_ranges,
    runs,
)
from spokehouse.llm.words import Words

# Longer sentences are split so that weak signals cannot accumulate without bound.
MAX_SENTENCE_WORDS = 24

_SPACED_LETTERS = re.compile(r" \w(?:\W? \w\b){2,}")
# Very long words, or text without spaces, are split into chunks. The second group is the overlap.
_LONG_WORD = r"([^\x09-\x0D ]{24})([^\x09-\x0D ]{12})"


@dataclass(frozen=True)
class Sentences:
    """Dictionary-encoded sentences for a batch of texts.

    Sentence ``s`` belongs to text ``texts[s]``. Its distinct words are
    ``words[bounds[s]:bounds[s + 1]]``, stored as indices into ``vocabulary``. No sentence is empty.
    """

    vocabulary: pa.Array
    words: np.ndarray
    bounds: np.ndarray
    texts: np.ndarray

    @classmethod
    def of(cls, texts: list[str]) -> "Sentences":
        """Split texts into sentences of lowercase alphanumeric words, joining spaced letters."""
        joined = (
            _SPACED_LETTERS.sub(_join_spaced_letters, f" {text.strip()}")
            for text in texts
        )
        lower = pc.utf8_lower(
            pa.array([text.replace("\n", ". ") for text in joined], pa.string())
        )
        tokens = Words.of(pc.replace_substring_regex(lower, _LONG_WORD, r"\1\2 \2"))
        token_ids, raw_vocab = tokens.encoded()
        raw_vocab = raw_vocab.cast(pa.string())
        normalized = pc.replace_substring_regex(
            raw_vocab, r"[^\pL\pM\pN]+", ""
        ).dictionary_encode()

        ends_sentence = pc.match_substring_regex(raw_vocab, r"[.!?] $").to_numpy(
            zero_copy_only=False
        )
        starts = np.union1d(tokens.bounds, np.flatnonzero(ends_sentence[token_ids]) + 1)
        position_in_sentence = np.arange(len(token_ids)) - np.repeat(
            starts[:-1], np.diff(starts)
        )
        starts_sentence = position_in_sentence % MAX_SENTENCE_WORDS == 0

        packed = np.sort(
            np.cumsum(starts_sentence) << 32 | normalized.indices.to_numpy()[token_ids],
            kind="stable",
        )
        sentence_ids, word_ids = np.divmod(packed[runs(packed)[0]], 1 << 32)
        bounds = lengths_to_offsets(runs(sentence_ids)[1])
        return cls(
            normalized.dictionary,
            word_ids,
            bounds,
            find_parent_indices(tokens.bounds, np.flatnonzero(starts_sentence)),
        )

    def take(self, indices: np.ndarray) -> "Sentences":
        """Select sentences by index, pruning the vocabulary to the words they use."""
        lengths = np.diff(self.bounds)[indices]
        word_ids = self.words[concat_ranges(self.bounds[indices], lengths)]
        used_ids, remapped_ids = np.unique(word_ids, return_inverse=True)
        return Sentences(
            self.vocabulary.take(used_ids),
            remapped_ids,
            lengths_to_offsets(lengths),
            self.texts[indices],
        )

    def combine(
        self, word_values: np.ndarray, reducer: np.ufunc = np.add
    ) -> np.ndarray:
        """Aggregate ``word_values`` (one per vocabulary entry) over each sentence."""
        return reducer.reduceat(word_values[self.words], self.bounds[:-1])


def _join_spaced_letters(letters: re.Match) -> str:
    return " " + letters[0].replace(" ", "")
