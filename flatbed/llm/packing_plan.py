"""Compute sequence packing patterns and their repeat counts from a histogram of chunk lengths.

Based on Krell et al., "Efficient Sequence Packing without Cross-contamination" (2021).
The cost depends only on the window size, not on the number of chunks.

1. Round lengths up into a few hundred classes, and enumerate every combination up to the maximum
   depth that fills the window.
2. Solve for each combination's repeat count by non-negative least squares against the histogram.
3. Round the repeat counts, and assign exact lengths to each combination while such chunks remain.
4. Pack the residual chunks, longest first, into the remaining space and then into new sequences.
"""

from __future__ import annotations

from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np

from flatbed.llm.ragged import lengths_to_segment_ids, ranges

MAX_DEPTH = 4
LENGTH_CLASSES = 256


class Pattern(NamedTuple):
    """A layout shared by ``repeats`` sequences, with ``pieces[length]`` chunks of each length."""

    pieces: Counter
    repeats: int


def plan_sequences(
    histogram: Mapping[int, int],
    window: int,
    max_depth: int = MAX_DEPTH,
    length_classes: int = LENGTH_CLASSES,
) -> list[Pattern]:
    """Return patterns that cover exactly the chunks in ``histogram``, a map of length to count."""
    if not all(0 < length <= window for length in histogram):
        raise ValueError(f"pieces must have between 1 and {window} tokens")
    class_width = -(-window // length_classes)
    num_classes = window // class_width
    demand = np.zeros(num_classes + 2)
    for length, count in histogram.items():
        demand[-(-length // class_width)] += count

    combinations = integer_partitions(num_classes, max_depth)
    repeats = np.rint(solve_repeats(combinations, demand[: num_classes + 1])).astype(
        np.int64
    )

    pool = _ChunkPool(histogram)
    active = np.flatnonzero(repeats)
    solved_patterns = [
        pattern
        for index in active[np.argsort(-repeats[active], kind="stable")]
        for pattern in _assign_exact_lengths(
            pool, combinations[index], class_width, int(repeats[index])
        )
    ]
    patterns = [
        filled
        for pattern in solved_patterns
        for filled in _fill_remaining_space(pool, pattern, window)
    ]
    residual_patterns = _fill_remaining_space(
        pool, Pattern(Counter(), sum(histogram.values())), window
    )
    return patterns + [pattern for pattern in residual_patterns if pattern.pieces]


def integer_partitions(total: int, depth: int) -> np.ndarray:
    """Return all partitions of ``total`` into ``depth`` non-increasing parts, allowing zeros."""
    parts = np.empty((1, 0), np.int64)
    remaining = np.array([total])
    largest = np.array([total])
    for slots in range(depth, 0, -1):
        smallest = -(-remaining // slots)
        num_choices = np.minimum(remaining, largest) - smallest + 1
        rows = lengths_to_segment_ids(num_choices)
        largest = ranges(smallest, num_choices)
        parts = np.column_stack([parts[rows], largest])
        remaining = remaining[rows] - largest
    return parts


def solve_repeats(combinations: np.ndarray, demand: np.ndarray) -> np.ndarray:
    """Solve for repeat counts by non-negative least squares (Lawson-Hanson active-set method).

    Residuals are measured in tokens, since short leftover chunks are easy to place. Only active
    columns are materialized as dense vectors, and there are at most as many of them as classes.
    """
    weights = np.arange(len(demand), dtype=float)
    target = weights * demand
    tolerance = 1e-9 * len(demand) * target.max()
    parts = np.ascontiguousarray(combinations.T)
    active = np.empty(0, np.int64)
    columns = np.empty((0, len(demand)))
    solution = np.empty(0)

    for _ in range(8 * len(demand)):
        gains = (weights * (target - solution @ columns))[parts].sum(axis=0)
        gains[active] = 0
        if gains[best := gains.argmax()] <= tolerance:
            break
        new_column = weights * np.bincount(combinations[best], minlength=len(demand))
        active = np.r_[active, best]
        columns = np.vstack([columns, new_column])
        solution = np.r_[solution, 0]
        while (
            is_negative := (unconstrained := _least_squares(columns, target)) < 0
        ).any():
            step_sizes = np.full(len(unconstrained), np.inf)
            step_sizes[is_negative] = (
                solution[is_negative] / (solution - unconstrained)[is_negative]
            )
            keep_mask = np.arange(len(unconstrained)) != step_sizes.argmin()
            solution = np.maximum(
                solution + step_sizes.min() * (unconstrained - solution), 0
            )
            active = active[keep_mask]
            columns = columns[keep_mask]
            solution = solution[keep_mask]
        solution = unconstrained

    repeats = np.zeros(len(combinations))
    repeats[active] = solution
    return repeats


def _least_squares(columns: np.ndarray, target: np.ndarray) -> np.ndarray:
    gram = columns @ columns.T + 1e-9 * np.eye(len(columns))
    return np.linalg.solve(gram, columns @ target)


class _ChunkPool:
    """Counts, by length, of the chunks not yet assigned to a sequence."""

    def __init__(self, histogram: Mapping[int, int]):
        self.counts = +Counter(histogram)
        self._lengths = sorted(self.counts)

    def longest(self, max_length: int, reserved: Counter) -> int:
        """Return the largest length up to ``max_length`` with an unreserved chunk, or 0 if none."""
        for index in reversed(range(bisect_right(self._lengths, max_length))):
            if self.counts[length := self._lengths[index]] > reserved[length]:
                return length
        return 0

    def take(self, chunk_counts: Counter, repeats: int) -> int:
        """Remove up to ``repeats`` copies of ``chunk_counts`` and return how many were removed."""
        repeats = min(
            [repeats, *(self.counts[length] // n for length, n in chunk_counts.items())]
        )
        for length, count in chunk_counts.items():
            self.counts[length] -= count * repeats
            if not self.counts[length]:
                self._lengths.remove(length)
        return repeats


def _assign_exact_lengths(
    pool: _ChunkPool, classes: Sequence[int], class_width: int, repeats: int
) -> Iterator[Pattern]:
    while repeats:
        chunk_counts: Counter = Counter()
        for max_length in (
            int(length_class) * class_width for length_class in classes if length_class
        ):
            if (
                length := pool.longest(max_length, chunk_counts)
            ) <= max_length - class_width:
                return
            chunk_counts[length] += 1
        num_sequences = pool.take(chunk_counts, repeats)
        repeats -= num_sequences
        yield Pattern(chunk_counts, num_sequences)


def _fill_remaining_space(
    pool: _ChunkPool, pattern: Pattern, window: int
) -> Iterator[Pattern]:
    repeats = pattern.repeats
    while repeats:
        free_space = window - sum(pattern.pieces.elements())
        added_counts = Counter()
        while length := pool.longest(free_space, added_counts):
            count = min(free_space // length, pool.counts[length])
            added_counts[length] += count
            free_space -= count * length
        num_sequences = pool.take(added_counts, repeats)
        repeats -= num_sequences
        yield Pattern(pattern.pieces + added_counts, num_sequences)
