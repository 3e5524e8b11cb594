"""Tests for the string kernel against brute force, and the classifier on held-out and obfuscated insults.

The sentences and insults are synthetic test data.
"""

from collections import Counter
from itertools import combinations
from math import sqrt

import numpy as np
import pyarrow as pa
import pytest

from spokehouse.llm import queries
from spokehouse.llm.string_kernel import DECAY, LENGTH, MAX_GAP, Landmarks
from spokehouse.llm.toxicity import score_toxicity
from spokehouse.llm.toxicity_model import Scorer
from spokehouse.llm.toxicity_training import train
from tests.llm.corpora import (
    create_documents_df,
    generate_words,
    read,
    join_words,
    values,
    with_conflicting_columns,
)

INSULTS = ["blockhead", "numbskull", "dimwit"]


def generate_sentence(seed, *extra_words):
    words = generate_words(seed, 11)
    return join_words(words[:5], extra_words, words[5:])


@pytest.fixture(scope="module")
def model():
    texts = [generate_sentence(i, INSULTS[i % 3]) for i in range(90)] + [
        generate_sentence(-i) for i in range(300)
    ]
    return train(texts, np.arange(len(texts)) < 90, landmark_count=64, seed=0)


def reference_kernel(word_a, word_b):
    def extract_features(word):
        weights = Counter()
        for positions in combinations(range(len(word) + 2), LENGTH):
            if (gap := positions[-1] - positions[0] + 1 - LENGTH) <= MAX_GAP:
                weights["".join(f" {word} "[i] for i in positions)] += DECAY**gap
        return weights

    def dot_product(left, right):
        return sum(
            weight * extract_features(right)[subsequence]
            for subsequence, weight in extract_features(left).items()
        )

    return dot_product(word_a, word_b) / (
        sqrt(dot_product(word_a, word_a) * dot_product(word_b, word_b)) or 1
    )


def test_kernel_matches_subsequence_enumeration():
    words = [
        "dimwit",
        "dimxwit",
        "wit",
        "a",
        "",
        "banana",
        "bananana",
        "über\U0001f600",
    ]
    [actual] = Landmarks(words).similarities(words)
    assert np.allclose(
        actual,
        [[reference_kernel(word_a, word_b) for word_b in words] for word_a in words],
    )


@pytest.mark.parametrize(
    "insult",
    ["Dimwit!", "blockxhead", "nummbskull", "d i m w i t", "d.i.m.w.i.t", "block-head"],
)
def test_detects_obfuscated_insults(model, insult):
    clean_score, toxic_score = Scorer(model)(
        pa.array([generate_sentence("new"), generate_sentence("new", insult)])
    ).to_pylist()
    assert clean_score < 0.1 and toxic_score > 0.5


def test_detects_insult_at_end_of_long_text_and_scores_empty_texts_zero(spark, model):
    long_text = join_words(generate_words("long", 50_000))
    docs_df = with_conflicting_columns(
        create_documents_df(
            spark, [long_text + " numbskull", long_text, "", " \n", None]
        )
    )
    toxic_score, clean_score, *empty_scores = values(
        score_toxicity(docs_df, model), "toxicity"
    )
    assert toxic_score > 0.9 and clean_score < 0.3 and empty_scores == [0, 0, 0]


@pytest.mark.parametrize("label", [False, True])
def test_training_handles_single_class(label):
    model = train(
        [generate_sentence(1, "dimwit"), "?!"],
        np.array([label] * 2),
        landmark_count=8,
        seed=0,
    )
    [score] = Scorer(model)(pa.array([generate_sentence(1, "dimwit")])).to_pylist()
    assert (score > 0.5) == label


def test_held_out_recall_and_false_positive_rate_meet_thresholds(spark, large_dir):
    labels = dict(read(large_dir, "labels", "doc_id", "toxic"))
    rows = queries.toxicity_scores(spark, large_dir).filter("held_out").collect()
    confusion_matrix = Counter(
        (labels[row.doc_id], row.predicted) for row in rows if row.doc_id in labels
    )
    assert confusion_matrix[1, 1] >= 0.9 * (
        confusion_matrix[1, 1] + confusion_matrix[1, 0]
    )
    assert confusion_matrix[0, 1] <= 0.02 * (
        confusion_matrix[0, 0] + confusion_matrix[0, 1]
    )
