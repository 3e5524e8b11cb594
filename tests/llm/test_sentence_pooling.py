"""Tests for pooling sentence-level margins into a document-level score."""

import numpy as np

from spokehouse.llm.sentence_pooling import Pooling, text_features

CLEAN, LOOK_ALIKE, INSULT = -1.0, 0.3, 2.0


def extract_features(*margins_by_doc):
    doc_indices = np.repeat(
        np.arange(len(margins_by_doc)), list(map(len, margins_by_doc))
    )
    return text_features(
        np.concatenate(margins_by_doc), doc_indices, len(margins_by_doc)
    )


def pad_margins(*margins, length=50):
    return [*margins] + [CLEAN] * (length - len(margins))


def fitted():
    clean = [pad_margins(), pad_margins(LOOK_ALIKE)] * 100
    toxic = [pad_margins(INSULT), pad_margins(*[LOOK_ALIKE] * 5)] * 100
    return Pooling.fitted(
        extract_features(*clean, *toxic), np.repeat([False, True], 200)
    )


def test_long_text_scores_low_with_one_weak_positive_and_high_with_several():
    single_hit_score, multi_hit_score = fitted().scores(
        extract_features(pad_margins(0.4), pad_margins(0.4, 0.2, 0.3, 0.3))
    )
    assert single_hit_score < 0.3 and multi_hit_score > 0.7


def test_single_sentence_is_classified_by_margin_sign():
    negative_score, positive_score = fitted().scores(extract_features([-0.05], [0.05]))
    assert negative_score < 0.5 < positive_score


def test_detects_insult_despite_clean_padding():
    assert (
        fitted().scores(extract_features(pad_margins(INSULT, length=1_000_000))) > 0.5
    )


def test_fitting_on_single_sentences_leaves_multi_sentence_weights_at_zero():
    pooling = Pooling.fitted(
        extract_features([CLEAN], [INSULT], []), np.array([False, True, False])
    )
    assert pooling.worst > 0 and pooling.further == pooling.length == 0
