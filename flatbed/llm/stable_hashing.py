"""Locality-sensitive hashing (LSH) of unit vectors using quantised Gaussian projections.

Implements the p-stable scheme for Euclidean distance (Datar, Immorlica, Indyk and Mirrokni, 2004).
For unit vectors, cosine similarity c corresponds to a Euclidean distance of sqrt(2 - 2c).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil, erf, exp, log, pi, sqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from flatbed.llm.hashing import mix_bits
from flatbed.llm.ragged import list_array

# Bin width in search radii, and the target number of unrelated collisions per vector per table.
_WIDTH_IN_RADII = 4
_BACKGROUND_SAMPLE_SIZE = 256


@dataclass(frozen=True)
class PStableLSH:
    """LSH with ``tables`` hash tables. Vectors collide in one if all ``projections`` bins match."""

    width: float
    projections: int
    tables: int
    seed: int

    @classmethod
    def tuned(
        cls, num_vectors: int, min_cosine: float, recall: float, seed: int
    ) -> PStableLSH:
        """Choose parameters that achieve ``recall`` at ``min_cosine``, and higher for closer pairs.

        Larger inputs use more projections to keep buckets small, and more tables to retain recall.
        """
        if not (0 < min_cosine <= 1 and 0 < recall < 1):
            raise ValueError("the cosine must be in (0, 1] and the recall in (0, 1)")
        width = _WIDTH_IN_RADII * max(sqrt(2 - 2 * min_cosine), 1e-3)
        p_near = _collision_probability(_WIDTH_IN_RADII)
        p_far = _collision_probability(width / sqrt(2))
        projections = max(
            ceil(log(max(num_vectors, 1) / _BACKGROUND_SAMPLE_SIZE) / -log(p_far)), 2
        )
        return cls(
            width,
            projections,
            ceil(log(1 - recall) / log(1 - p_near**projections)),
            seed,
        )

    def buckets(self, vectors: pa.ListArray) -> list[pa.Array]:
        """Return each vector's bucket key per table. Keys differ across tables and dimensions."""
        keys = np.empty((len(vectors), self.tables), np.uint64)
        for row_indices, matrix, norms in group_by_dimension(vectors):
            rng = np.random.default_rng([self.seed, matrix.shape[1]])
            key = rng.integers(2**64, size=self.tables, dtype=np.uint64)
            for _ in range(self.projections):
                projected = (
                    matrix
                    @ rng.normal(size=(matrix.shape[1], self.tables))
                    / norms[:, None]
                )
                bins = np.floor(projected / self.width + rng.random(self.tables))
                key = mix_bits(key + bins.astype(np.int64).view(np.uint64))
            keys[row_indices] = key
        return [
            list_array(
                keys.view(np.int64).ravel(), self.tables * np.arange(len(keys) + 1)
            )
        ]


def group_by_dimension(
    vectors: pa.ListArray,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Group vectors by dimension and yield each group's row indices, float64 matrix and row norms.

    Rows are scaled by a power of two, which preserves cosine similarity and avoids overflow or
    underflow when squaring.
    """
    dimensions = pc.list_value_length(vectors).to_numpy()
    for dimension in np.unique(dimensions):
        row_indices = np.flatnonzero(dimensions == dimension)
        matrix = (
            vectors.take(row_indices)
            .flatten()
            .to_numpy()
            .astype(float)
            .reshape(-1, dimension)
        )
        matrix = np.ldexp(
            matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1]
        )
        yield row_indices, matrix, np.linalg.norm(matrix, axis=1)


def _collision_probability(ratio: float) -> float:
    """Return the probability that two points share a bin, for ``ratio`` = bin width / distance."""
    return erf(ratio / sqrt(2)) - sqrt(2 / pi) / ratio * (1 - exp(-(ratio**2) / 2))
