"""Language identification with a bidirectional recurrent network over UTF-8 bytes.

The network (``byte_gru``) predicts language probabilities for every byte, which are then averaged
over the document. Texts are processed in batches of fixed-length segments, so runtime is linear in
the number of bytes and memory use does not depend on the longest text.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from spokehouse.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    struct_array,
    utf8_bytes,
)
from spokehouse.llm.byte_gru import PADDING, ByteGru
from spokehouse.llm.columns import map_texts, with_struct_fields
from spokehouse.llm.training_sample import SampleLimits, collect_labelled_sample

UNDETERMINED = "und"
SEGMENT_BYTES = 64

_BATCH_BYTES = 2**22
_INFERENCE_BATCH_SIZE = 1024
_TRAINING_BATCH_SIZE = 64
_LEARNING_RATE = 0.02
_PREDICTION_SCHEMA = "struct<language string, language_score double, language_scores map<string, double>>"


@dataclass(frozen=True)
class LanguageModel:
    """A trained network and the language label for each of its output classes."""

    languages: tuple[str, ...]
    network: ByteGru

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return one row of language probabilities per text, averaged over its bytes."""
        data, offsets = utf8_bytes(texts)
        byte_lengths = np.diff(offsets)
        segment_counts = -(-byte_lengths // SEGMENT_BYTES)
        text_indices = np.repeat(np.arange(len(texts)), segment_counts)
        starts = (
            offsets[text_indices]
            + concat_ranges(np.zeros_like(segment_counts), segment_counts)
            * SEGMENT_BYTES
        )
        totals = np.zeros((len(texts), len(self.languages)))
        for batch_start in range(0, len(starts), _INFERENCE_BATCH_SIZE):
            batch = slice(batch_start, batch_start + _INFERENCE_BATCH_SIZE)
            inputs = _extract_segments(
                data, starts[batch], offsets[text_indices[batch] + 1]
            )
            np.add.at(
                totals,
                text_indices[batch],
                self.network.probabilities(inputs).sum(axis=1).T,
            )
        return np.minimum(totals / np.maximum(byte_lengths, 1)[:, None], 1)


def fit_language_model(
    docs: DataFrame,
    sample_limits: SampleLimits = SampleLimits(),
    hidden_size: int = 8,
    steps: int = 400,
    seed: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
    language_column: str = "lang",
) -> LanguageModel:
    """Train a classifier on a sample of the documents that have an ID, text and language.

    ``sample_limits`` caps the sample size. Each training step samples the languages uniformly. More
    languages need a larger ``hidden_size``. With no training examples, the only language is ``und``.
    """
    texts, languages = collect_labelled_sample(
        docs.select(id_column, text_column).toDF("id", "text"),
        docs.select(id_column, col(language_column).cast("string")).toDF("id", "label"),
        sample_limits,
        seed,
    )
    return train(texts, languages, hidden_size, steps, seed)


def identify_language(
    docs: DataFrame, model: LanguageModel, text_column: str = "text"
) -> DataFrame:
    """Add the predicted ``language``, its ``language_score``, and all ``language_scores``.

    For multilingual text, the scores approximate the proportion of each language. Ties are broken
    alphabetically. Text that is null or has no letters is labelled ``und``, with all scores 0. Long
    texts are not truncated, duplicate rows are each scored, other columns are preserved, and empty
    input returns no rows.
    """
    prediction = map_texts(
        text_column, lambda: partial(_predict, model), _PREDICTION_SCHEMA, _BATCH_BYTES
    )
    return with_struct_fields(docs, prediction)


def train(
    texts: list[str], languages: list[str], hidden_size: int, steps: int, seed: int
) -> LanguageModel:
    """Train a classifier on in-memory texts, each of which must be non-empty."""
    rng = np.random.default_rng(seed)
    class_names = tuple(sorted(set(languages))) or (UNDETERMINED,)
    network = ByteGru.untrained(len(class_names), hidden_size, rng)
    if len(class_names) > 1:
        network.train(
            _generate_training_batches(
                texts, np.searchsorted(class_names, languages), steps, rng
            )
        )
    return LanguageModel(class_names, network)


def _generate_training_batches(
    texts: list[str], labels: np.ndarray, steps: int, rng: np.random.Generator
) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
    """Yield random segments, their labels and a decaying learning rate.

    Some segments are truncated to simulate the end of a text.
    """
    data, offsets = utf8_bytes(pa.array(texts, pa.string()))
    indices_by_class = np.argsort(labels, kind="stable")
    class_sizes = np.bincount(labels)
    for step in range(steps):
        batch_labels = rng.integers(len(class_sizes), size=_TRAINING_BATCH_SIZE)
        text_indices = indices_by_class[
            lengths_to_offsets(class_sizes)[batch_labels]
            + rng.integers(class_sizes[batch_labels])
        ]
        starts = rng.integers(offsets[text_indices], offsets[text_indices + 1])
        lengths = rng.integers(1, 3 * SEGMENT_BYTES, size=len(text_indices))
        inputs = _extract_segments(
            data, starts, np.minimum(starts + lengths, offsets[text_indices + 1])
        )
        yield inputs, batch_labels, _LEARNING_RATE * min(1, 2 * (1 - step / steps))


def _extract_segments(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    positions = starts + np.arange(SEGMENT_BYTES)[:, None]
    return np.where(
        positions < ends, data.take(positions, mode="clip"), np.int64(PADDING)
    )


def _predict(model: LanguageModel, texts: pa.Array) -> pa.Array:
    has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(zero_copy_only=False)
    languages = np.array(model.languages)
    scores = (
        model.probabilities(texts) * has_letter[:, None] * (languages != UNDETERMINED)
    )
    offsets = np.arange(len(texts) + 1, dtype=np.int32) * len(languages)
    return struct_array(
        language=np.where(has_letter, languages[scores.argmax(axis=1)], UNDETERMINED),
        language_score=scores.max(axis=1),
        language_scores=pa.MapArray.from_arrays(
            offsets, np.tile(languages, len(texts)), scores.ravel()
        ),
    )
