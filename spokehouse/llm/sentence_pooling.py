"""Pool sentence margins into a text-level score using Platt scaling.

A text with many clean sentences may contain a false positive by chance, so the score is a logistic
function of the maximum margin, the evidence in the other sentences, and the length. The last two
features are zero for a single sentence, whose score depends only on the classifier's margin. The
length feature is bounded so that no amount of clean padding can outweigh strong evidence.
"""

from typing import NamedTuple

import numpy as np

# A sentence's evidence is the amount by which its margin exceeds this threshold.
_WEAK_EVIDENCE_MARGIN = -0.5
_TRAINING_STEPS = 2000


class Pooling(NamedTuple):
    """Weights for ``text_features``. The defaults use only the maximum sentence margin."""

    worst: float = 3.0
    further: float = 0.0
    length: float = 0.0

    @classmethod
    def fitted(cls, features: np.ndarray, labels: np.ndarray) -> "Pooling":
        """Fit a logistic regression with L2 regularization toward the default weights.

        Each step uses an upper bound on the Hessian, so it cannot overshoot.
        """
        prior = weights = np.array(cls())
        inv_hessian_bound = np.linalg.inv(
            features.T @ features / 4 + np.eye(len(prior))
        )
        for _ in range(_TRAINING_STEPS):
            errors = cls(*weights).scores(features) - labels
            weights = weights - inv_hessian_bound @ (
                features.T @ errors + weights - prior
            )
        return cls(*weights.tolist())

    def scores(self, features: np.ndarray) -> np.ndarray:
        """Return a score between 0 and 1 for each row of features."""
        return 0.5 + 0.5 * np.tanh(features @ np.array(self) / 2)


def text_features(
    margins: np.ndarray, text_indices: np.ndarray, text_count: int
) -> np.ndarray:
    """Build one feature row per text from each sentence's margin and parent text index."""
    margins = margins.astype(np.float64)
    max_margins = np.full(text_count, -1.0)
    np.maximum.at(max_margins, text_indices, margins)
    evidence = np.bincount(
        text_indices, np.maximum(margins - _WEAK_EVIDENCE_MARGIN, 0), text_count
    )
    other_evidence = np.maximum(
        evidence - np.maximum(max_margins - _WEAK_EVIDENCE_MARGIN, 0), 0
    )
    sentence_counts = np.maximum(np.bincount(text_indices, minlength=text_count), 1)
    return np.column_stack(
        [max_margins, np.log1p(other_evidence), 1 - sentence_counts**-0.5]
    )
