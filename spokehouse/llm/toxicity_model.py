"""The fitted toxicity SVM and its batch scorer."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from spokehouse.llm.sentence_pooling import Pooling, text_features
from spokehouse.llm.sentences import Sentences
from spokehouse.llm.string_kernel import Landmarks

# The bias is fixed so that a sentence similar to no landmark is classified as clean.
BIAS = -1.0
# Raising the word kernel to this power better separates near misses from true variants.
DEGREE = 2

_MAX_CACHED_WORDS = 1_000_000


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted SVM with one weight per landmark, plus sentence pooling parameters."""

    landmarks: Landmarks
    weights: np.ndarray
    pooling: Pooling = Pooling()

    def word_values(self, words: pa.Array) -> np.ndarray:
        """Return each word's contribution to the sentence margin."""
        blocks = self.landmarks.similarities(words.to_pylist())
        return np.concatenate([block**DEGREE @ self.weights for block in blocks])


class Scorer:
    """Scores batches of texts using a bounded cache of word scores."""

    def __init__(self, model: ToxicityModel):
        self._model = model
        self._words = pa.array([], pa.string())
        self._values = np.zeros(0, dtype=np.float32)

    def __call__(self, texts: pa.Array) -> pa.Array:
        sentences = Sentences.of(texts.to_pylist())
        margins = sentences.combine(self._values_of(sentences.vocabulary)) + BIAS
        scores = self._model.pooling.scores(
            text_features(margins, sentences.texts, len(texts))
        )
        has_words = np.bincount(sentences.texts, minlength=len(texts)) > 0
        return pa.array(scores * has_words)

    def _values_of(self, words: pa.Array) -> np.ndarray:
        cache_indices = pc.index_in(words, self._words).fill_null(-1).to_numpy()
        word_scores = np.append(self._values, np.float32(0))[cache_indices]
        uncached_words = words.filter(cache_indices < 0)
        word_scores[cache_indices < 0] = self._model.word_values(uncached_words)
        if len(self._words) < _MAX_CACHED_WORDS:
            self._words = pa.concat_arrays([self._words, uncached_words])
            self._values = np.append(self._values, word_scores[cache_indices < 0])
        return word_scores
