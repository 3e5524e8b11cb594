"""Tests for language identification: gradient checks, held-out accuracy and training data sampling."""

import zlib

import numpy as np
import pytest
from pyspark.sql.functions import col

from spokehouse.llm import queries
from spokehouse.llm.byte_gru import PADDING, ByteGru
from spokehouse.llm.language_id import identify_language, train
from spokehouse.llm.training_sample import SampleLimits, collect_labelled_sample
from tests.llm import corpora
from tests.llm.corpora import create_documents_df, read, with_conflicting_columns

INPUTS = np.array([[1, 2], [2, 3], [3, PADDING], [1, PADDING]])


@pytest.fixture
def network():
    return ByteGru.untrained(3, 4, np.random.default_rng(1), np.float64)


def test_gradients_match_finite_differences(network):
    classes = np.array([2, 0])

    def compute_loss():
        true_class_probs = network.probabilities(INPUTS)[classes, :, [0, 1]].T
        return -np.log(true_class_probs[INPUTS != PADDING]).mean()

    for weights, gradient in zip(network.weights, network.gradients(INPUTS, classes)):
        delta = np.random.default_rng(2).normal(0, 1e-7, weights.shape)
        baseline_loss = compute_loss()
        weights += delta
        assert compute_loss() - baseline_loss == pytest.approx(
            (gradient * delta).sum(), rel=1e-3, abs=1e-15
        )


def test_network_ignores_padding_and_uses_bidirectional_context(network):
    padded = network.probabilities(INPUTS)[:, :, 1:]
    unpadded = network.probabilities(INPUTS[:2, 1:])
    assert np.allclose(padded[:, :2], unpadded) and not padded[:, 2:].any()
    middle_probs = network.probabilities(np.array([[1, 9, 1], [2, 2, 2], [3, 3, 9]]))[
        0, 1
    ]
    assert len(set(middle_probs)) == 3


def test_mixed_text_is_scored_proportionally_and_text_without_letters_is_undetermined(
    spark,
):
    model = train(
        ["the other one " * 20, "όλα καλά " * 20], ["en", "el"], 4, steps=60, seed=0
    )
    texts = ["the one " * 1000 + "καλά " * 2667, "other", "12 !?", "", None]
    rows = sorted(
        identify_language(
            with_conflicting_columns(create_documents_df(spark, texts)), model
        ).collect()
    )
    assert [row.language for row in rows] == ["el", "en", "und", "und", "und"]
    assert rows[0].language_scores == pytest.approx({"el": 0.75, "en": 0.25}, abs=0.02)
    assert [row.language_score for row in rows[2:]] == [0, 0, 0]


def test_held_out_accuracy_meets_threshold(spark, medium_dir):
    languages = dict(read(medium_dir, "documents", "doc_id", "lang"))
    rows = queries.languages(spark, medium_dir).filter("held_out").collect()
    assert np.mean([row.lang_pred == languages[row.doc_id] for row in rows]) >= 0.97


def test_training_excludes_held_out_documents(spark, tmp_path):
    held_out_mask = [zlib.crc32(str(doc_id).encode()) % 4 == 2 for doc_id in range(20)]
    rows = [
        (i, "xyz", "hidden") if held_out else (i, "abc", "en")
        for i, held_out in enumerate(held_out_mask)
    ]
    predictions = sorted(
        queries.languages(spark, corpora.write(tmp_path, documents=rows)).collect()
    )
    assert [(row.held_out, row.lang_pred) for row in predictions] == [
        (held_out, "en") for held_out in held_out_mask
    ]


def test_sample_is_bounded_balanced_and_independent_of_partitioning(spark):
    docs_df = spark.range(1000, 3000).withColumn("text", col("id").cast("string"))
    labels_df = docs_df.select("id", (col("id") % 20 == 0).alias("label"))
    texts, labels = collect_labelled_sample(
        docs_df, labels_df, SampleLimits(texts=60), seed=1
    )
    assert sorted(labels) == [False] * 30 + [True] * 30
    byte_limited_texts, _ = collect_labelled_sample(
        docs_df.repartition(3), labels_df, SampleLimits(60, bytes=80), seed=1
    )
    assert byte_limited_texts == texts[:20]
