"""Train the toxicity SVM on the sentences of a bounded sample.

With document-level labels, every sentence of a clean document is treated as clean. Toxic sentences
in the other documents are identified by character n-grams that clean documents lack.
"""

import string
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from spokehouse.llm.arrays import runs
from spokehouse.llm.sentence_pooling import Pooling, text_features
from spokehouse.llm.sentences import Sentences
from spokehouse.llm.string_kernel import (
    Landmarks,
    hash_subsequences,
    encode_padded_words,
)
from spokehouse.llm.toxicity_model import BIAS, DEGREE, ToxicityModel

# Lengths of the character n-grams used as toxicity indicators, and their assumed precision.
_TELLING_LENGTHS, _PURITY = (4, 5, 6, 8), 0.97
# SVM C parameter: the penalty for margin violations relative to the weight norm.
_SVM_COST = 3.0
# Target margin for obfuscated words; a full margin would cause false positives on similar words.
_OBFUSCATED_MARGIN = 0.25
# Obfuscate one in N toxic texts when fitting the pooling. More would increase false positives.
_OBFUSCATE_ONE_IN = 10
_ROUNDS = 4
_SENTENCES_PER_ROUND = 2000
_MAX_TOXIC_SENTENCES = 3000


def train(
    texts: list[str], is_toxic: np.ndarray, landmark_count: int, seed: int
) -> ToxicityModel:
    """Fit the model on in-memory texts using rounds of hard negative mining.

    Landmarks start as the words with the strongest evidence. Each round adds the highest-scoring
    clean sentences as negative examples, and the highest-scoring clean words as landmarks.
    """
    rng = np.random.default_rng(seed)
    all_sentences = Sentences.of(texts)
    is_one_sentence = np.bincount(all_sentences.texts, minlength=len(texts)) == 1
    sentences = _deduplicate_sentences(all_sentences, is_toxic, rng)
    in_toxic_text = is_toxic[sentences.texts]
    if not in_toxic_text.any():
        return ToxicityModel(Landmarks([]), np.zeros(0, dtype=np.float32))
    evidence = _compute_word_evidence(sentences, is_toxic)
    is_positive = in_toxic_text & is_one_sentence[
        sentences.texts
    ] | _has_significant_evidence(sentences, in_toxic_text, evidence)
    positive_indices = rng.permutation(np.flatnonzero(is_positive))[
        :_MAX_TOXIC_SENTENCES
    ]
    toxic_words = _select_top_evidence_words(sentences, evidence, positive_indices)
    obfuscated = Sentences.of(_obfuscate_words(toxic_words, rng))
    positives = [
        (sentences.take(positive_indices), 1.0),
        (obfuscated, _OBFUSCATED_MARGIN),
    ]

    negatives = sentences.take(np.flatnonzero(~in_toxic_text))
    negative_indices = rng.permutation(len(negatives.texts))[:_SENTENCES_PER_ROUND]
    landmark_words = list(dict.fromkeys(toxic_words))[: landmark_count // 2]
    model = _fit_svm(
        Landmarks(landmark_words),
        [*positives, (negatives.take(negative_indices), -1.0)],
    )
    for rounds_left in reversed(range(1, _ROUNDS)):
        word_scores = model.word_values(negatives.vocabulary)
        hard_negative_ids = np.argsort(-word_scores)[
            : (landmark_count - len(landmark_words)) // rounds_left
        ]
        landmark_words = list(
            dict.fromkeys(
                landmark_words
                + negatives.vocabulary.take(hard_negative_ids).to_pylist()
            )
        )
        negative_indices = np.union1d(
            negative_indices,
            np.argsort(-negatives.combine(word_scores))[:_SENTENCES_PER_ROUND],
        )
        model = _fit_svm(
            Landmarks(landmark_words),
            [*positives, (negatives.take(negative_indices), -1.0)],
        )
    return replace(
        model, pooling=_fit_pooling(model, all_sentences, is_toxic, toxic_words, rng)
    )


def _fit_pooling(
    model: ToxicityModel,
    sentences: Sentences,
    is_toxic: np.ndarray,
    toxic_words: list[str],
    rng: np.random.Generator,
) -> Pooling:
    """Fit pooling on the original texts, augmented with obfuscated copies of some toxic texts."""

    def compute_features(scores: np.ndarray) -> np.ndarray:
        return text_features(
            sentences.combine(scores) + BIAS, sentences.texts, len(is_toxic)
        )

    word_scores = model.word_values(sentences.vocabulary)
    original_features = compute_features(word_scores)
    toxic_word_ids = pc.index_in(
        pa.array(toxic_words, pa.string()), sentences.vocabulary
    ).to_numpy()
    word_scores[toxic_word_ids] = model.word_values(
        pa.array(_obfuscate_words(toxic_words, rng), pa.string())
    )
    augmented_indices = np.flatnonzero(is_toxic)[::_OBFUSCATE_ONE_IN]
    features = np.vstack(
        [original_features, compute_features(word_scores)[augmented_indices]]
    )
    return Pooling.fitted(features, np.append(is_toxic, is_toxic[augmented_indices]))


def _deduplicate_sentences(
    sentences: Sentences, is_toxic: np.ndarray, rng: np.random.Generator
) -> Sentences:
    """Drop duplicate sentences, which add no evidence, preferring the copy from a clean text."""
    signatures = sentences.combine(rng.integers(2**56, size=len(sentences.vocabulary)))
    order = np.lexsort([is_toxic[sentences.texts], signatures])
    return sentences.take(np.sort(order[runs(signatures[order])[0]]))


def _compute_word_evidence(sentences: Sentences, is_toxic: np.ndarray) -> np.ndarray:
    """Score each word by how strongly it, or its most predictive n-gram, indicates toxicity.

    The score is a log-likelihood ratio over the texts containing the word or n-gram. It tests
    whether nearly all of them are toxic against the base rate, the toxic texts' share of all words.
    """
    vocab_size = len(sentences.vocabulary)
    occurrences = np.sort(
        sentences.texts.repeat(np.diff(sentences.bounds)) * vocab_size + sentences.words
    )
    text_indices, word_ids = np.divmod(occurrences[runs(occurrences)[0]], vocab_size)
    toxic_counts, clean_counts = (
        np.bincount(word_ids, is_toxic[text_indices] == x, vocab_size)
        for x in (True, False)
    )
    base_rate = min(is_toxic[text_indices].mean(), 0.9)
    log_ratios = toxic_counts * np.log(_PURITY / base_rate)
    log_ratios += clean_counts * np.log((1 - _PURITY) / (1 - base_rate))
    code_points, word_indices, remaining = encode_padded_words(
        sentences.vocabulary.to_pylist()
    )
    evidence = log_ratios.copy()
    for length in _TELLING_LENGTHS:
        starts = np.flatnonzero(remaining >= length)
        hashes = hash_subsequences(code_points, starts, tuple(range(length)))
        ngram_word_ids = word_indices[starts]
        ngram_ids = np.unique(hashes, return_inverse=True)[1]
        np.maximum.at(
            evidence,
            ngram_word_ids,
            np.bincount(ngram_ids, log_ratios[ngram_word_ids])[ngram_ids],
        )
    return evidence


def _has_significant_evidence(
    sentences: Sentences, in_toxic_text: np.ndarray, evidence: np.ndarray
) -> np.ndarray:
    """Return a mask of the sentences in toxic texts that have significant evidence.

    The evidence must exceed what any n-gram reaches by chance and be at least 1/8 of the maximum
    in the same text.
    """
    sentence_evidence = np.where(
        in_toxic_text, sentences.combine(evidence, np.maximum), -np.inf
    )
    text_starts, counts = runs(sentences.texts)
    max_per_text = np.maximum.reduceat(sentence_evidence, text_starts).repeat(counts)
    threshold = np.maximum(np.log(len(evidence)), max_per_text / 8).clip(
        max=sentence_evidence.max()
    )
    return sentence_evidence >= threshold


def _select_top_evidence_words(
    sentences: Sentences, evidence: np.ndarray, sentence_indices: np.ndarray
) -> list[str]:
    sentence_word_ids = (
        sentences.words[sentences.bounds[i] : sentences.bounds[i + 1]]
        for i in sentence_indices
    )
    return [
        sentences.vocabulary[word_ids[evidence[word_ids].argmax()]].as_py()
        for word_ids in sentence_word_ids
    ]


def _obfuscate_words(words: list[str], rng: np.random.Generator) -> list[str]:
    """Insert a random letter at a random position in each word."""
    positions = [rng.integers(len(word) + 1) for word in words]
    letters = rng.choice(list(string.ascii_lowercase), len(words))
    edits = zip(words, positions, letters)
    return [
        word[:position] + letter + word[position:] for word, position, letter in edits
    ]


def _fit_svm(
    landmarks: Landmarks, examples: list[tuple[Sentences, float]]
) -> ToxicityModel:
    """Fit a linear SVM on Nyström features and convert it to per-landmark weights.

    ``examples`` pairs sentences with the target margin they should meet or exceed.
    """

    def compute_word_kernel(words: list[str]) -> np.ndarray:
        return np.vstack([block**DEGREE for block in landmarks.similarities(words)])

    def compute_sentence_kernel(sentences: Sentences) -> np.ndarray:
        by_landmark = compute_word_kernel(sentences.vocabulary.to_pylist()).T
        return np.column_stack([sentences.combine(column) for column in by_landmark])

    eigenvalues, eigenvectors = np.linalg.eigh(
        compute_word_kernel(landmarks.words).astype(np.float64)
    )
    whitening = eigenvectors[:, eigenvalues > 1e-6] / np.sqrt(
        eigenvalues[eigenvalues > 1e-6]
    )
    features = (
        np.vstack([compute_sentence_kernel(group) for group, _ in examples]) @ whitening
    )
    margins = np.concatenate(
        [np.full(len(group.texts), margin) for group, margin in examples]
    )
    weights = _minimise_squared_hinge(features, margins)
    return ToxicityModel(landmarks, (whitening @ weights).astype(np.float32))


def _minimise_squared_hinge(features: np.ndarray, margins: np.ndarray) -> np.ndarray:
    """Solve the primal by Newton's method (Chapelle, 2007), to the exact minimum or 50 steps."""
    support = np.ones(len(margins), dtype=bool)
    for _ in range(50):
        support_vectors = features[support]
        hessian = support_vectors.T @ support_vectors + np.eye(features.shape[1]) / (
            2 * _SVM_COST
        )
        weights = np.linalg.solve(
            hessian, support_vectors.T @ (margins[support] - BIAS)
        )
        previous_support = support
        support = (features @ weights + BIAS) / margins < 1
        if np.array_equal(previous_support, support):
            break
    return weights
