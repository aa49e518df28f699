"""Pools the logits of a text's overlapping windows into a single probability.

One high-scoring window may be a false positive, especially in a long text, so a logistic regression
combines the top window with the highest-scoring window that doesn't overlap it. Both weights are
non-negative and text length is not a feature, so non-toxic windows can't dilute a score.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from flatbed.llm.learning import sigmoid
from flatbed.llm.ragged import lengths_to_segment_ids, segment_reduce

_MAX_POOLING_WEIGHTS = (1.0, 0.0, 0.0)
_MIN_WEIGHTS = (0.1, 0.0, -np.inf)
_PENALTY = 15.0
_STEPS = 2000


@dataclass(frozen=True)
class WindowPooling:
    """Logistic pooling model with ``weights`` for the top window, the runner-up, and the bias."""

    weights: tuple[float, float, float] = _MAX_POOLING_WEIGHTS

    @classmethod
    def fit(
        cls, logits: np.ndarray, offsets: np.ndarray, labels: np.ndarray
    ) -> WindowPooling:
        """Fit the weights, regularized so that small samples stay close to max pooling.

        Every text must have at least one window. Updates use a fixed bound on the Hessian, so they
        can't overshoot (Böhning, 1992).
        """
        features = _extract_features(logits, offsets)
        weights = np.array(_MAX_POOLING_WEIGHTS)
        inv_hessian_bound = np.linalg.inv(
            features.T @ features / 4 + _PENALTY * np.eye(len(weights))
        )
        for _ in range(_STEPS):
            errors = sigmoid(features @ weights) - labels
            weights -= inv_hessian_bound @ (
                errors @ features + _PENALTY * (weights - _MAX_POOLING_WEIGHTS)
            )
        return cls(tuple(np.maximum(weights, _MIN_WEIGHTS).tolist()))

    def probabilities(self, logits: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return one probability per text, or 0 for a text with no windows."""
        return sigmoid(_extract_features(logits, offsets) @ self.weights) * (
            np.diff(offsets) > 0
        )


def argmax_windows(scores: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the index of each text's highest-scoring window, taking the first on ties."""
    is_max = (
        scores
        == segment_reduce(np.maximum, scores, offsets)[
            lengths_to_segment_ids(np.diff(offsets))
        ]
    )
    indices = np.where(is_max, np.arange(len(scores)), len(scores))
    return segment_reduce(np.minimum, indices, offsets)


def _extract_features(logits: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return each text's top logit, non-overlapping runner-up logit, and a bias term.

    A window overlaps only its two neighbours. A negative or missing runner-up is treated as 0.
    """
    logits = logits.astype(float)
    distances = np.arange(len(logits)) - np.repeat(
        argmax_windows(logits, offsets), np.diff(offsets)
    )
    non_overlapping = np.maximum(logits, 0) * (np.abs(distances) > 1)
    top, runner_up = segment_reduce(
        np.maximum, np.stack([logits, non_overlapping]), offsets
    )
    return np.column_stack([top, runner_up, np.ones(len(top))])
