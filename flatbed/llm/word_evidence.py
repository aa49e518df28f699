"""Count-based features measuring how strongly a word or subword predicts a label.

Used alongside learned embeddings, these features let a network train on small samples where only a
few words out of thousands are informative (see Wang and Manning, 2012).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from flatbed.llm.learning import sigmoid

# Share of an indicative feature's occurrences in positive texts; prior odds of being indicative.
_INDICATIVE_SHARE = 0.98
_PRIOR_ODDS = 1e-3
_MIN_PROBABILITY = 0.05


@dataclass(frozen=True)
class Evidence:
    """Sorted feature hashes and their probability of being indicative, omitting negligible ones."""

    hashes: np.ndarray
    probabilities: np.ndarray

    @classmethod
    def from_counts(cls, hashes: np.ndarray, counts: np.ndarray) -> Evidence:
        """Build from occurrence ``counts`` in negative texts (row 0) and positive texts (row 1)."""
        totals = counts.sum(axis=1) + 1
        class_shares = np.array([1 - _INDICATIVE_SHARE, _INDICATIVE_SHARE])
        log_odds = np.log(class_shares * totals.sum() / totals) @ counts + np.log(
            _PRIOR_ODDS
        )
        probabilities = sigmoid(log_odds).astype(np.float32)
        selected = np.flatnonzero(probabilities > _MIN_PROBABILITY)
        selected = selected[np.argsort(hashes[selected])]
        return cls(hashes[selected], probabilities[selected])

    def of(self, hashes: np.ndarray) -> np.ndarray:
        if not len(self.hashes):
            return np.zeros(len(hashes), np.float32)
        indices = np.searchsorted(self.hashes[:-1], hashes)
        return self.probabilities[indices] * (self.hashes[indices] == hashes)
