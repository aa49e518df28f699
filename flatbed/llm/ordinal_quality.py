"""Text quality classifier using ordinal (cumulative-link) regression on hashed features.

A single weight vector maps each text to a latent quality score q. Ordered thresholds divide that
scale into grades, so the probability of a grade above the k-th is sigmoid(q - threshold k). This
is the proportional odds model of McCullagh (1980).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flatbed.functions.sql_text import make_unique_name
from flatbed.llm.hashing import hash_strings, mix_bits, top_bits
from flatbed.llm.kernels import sanitize_text, with_results
from flatbed.llm.learning import Adam, sigmoid
from flatbed.llm.ragged import factorize_pairs, batch_slices
from flatbed.llm.sampling import Sample, SampleLimits, draw_balanced_sample
from flatbed.llm.words import Words, split_words

_BUCKET_BITS = 18

# Smoothing term added to the word count when normalizing features, to dampen very short texts.
_PRIOR_WORDS = 8

_STEPS = 200
_LEARNING_RATE = 0.3
_L2_PENALTY = 0.05
_SAMPLE_BATCH_BYTES = 1 << 20


@dataclass(frozen=True)
class QualityModel:
    """Ordinal regression model with n ``grades`` and n - 1 ``thresholds``, both ascending."""

    grades: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray

    def distribution(self, texts: pa.Array) -> np.ndarray:
        """Return the probability of each grade, with one row per text."""
        scores = np.zeros(len(texts))
        for rows, buckets, values in _extract_features(split_words(texts)):
            scores += np.bincount(rows, self.weights[buckets] * values, len(texts))
        return -np.diff(
            sigmoid(scores[:, None] - np.r_[-np.inf, self.thresholds, np.inf])
        )

    def assess(self, min_grade: float, texts: pa.Array) -> list[np.ndarray]:
        if not len(self.grades):
            return [np.full(len(texts), None)] * 2
        probs = self.distribution(texts)
        return [probs @ self.grades, np.clip(probs @ (self.grades >= min_grade), 0, 1)]


def train_quality_model(
    docs: DataFrame,
    ratings: DataFrame,
    limits: SampleLimits = SampleLimits(rows=4000, text_bytes=8 << 20),
    *,
    grade: str = "grade",
    id_column: str = "doc_id",
    text: str = "text",
) -> QualityModel:
    """Train a model on a sample of the numerically rated documents, bounded by ``limits``.

    The model's grades are the distinct ratings in the sample. Null ratings are ignored.
    """
    return fit_quality_model(
        draw_balanced_sample(docs, ratings, grade, limits, id_column, text)
    )


def grade_quality(
    docs: DataFrame,
    model: QualityModel,
    min_grade: float,
    min_probability: float = 0.5,
    text: str = "text",
) -> DataFrame:
    """Add ``expected_grade``, ``tail_probability`` (of ``min_grade`` or higher) and ``kept``.

    ``kept`` is true if the tail probability is at least ``min_probability``. Null texts and texts
    without words have no features and are scored from the thresholds alone. A model with no grades
    returns null for both numeric columns and keeps every document.
    """
    schema = "expected_grade double, tail_probability double"
    graded_df = with_results(
        docs, sanitize_text(text), partial(model.assess, min_grade), schema
    )
    return graded_df.withColumn(
        "kept", F.coalesce("tail_probability", F.lit(1)) >= min_probability
    )


def drop_low_quality(
    docs: DataFrame,
    model: QualityModel,
    min_grade: float,
    min_probability: float = 0.5,
    text: str = "text",
) -> DataFrame:
    """Filter to the rows that :func:`grade_quality` marks as kept, preserving the input schema."""
    grade_col, tail_col = (
        make_unique_name(name, docs.columns) for name in ("_grade", "_tail")
    )
    kernel = partial(model.assess, min_grade)
    schema = f"{grade_col} double, {tail_col} double"
    graded_df = with_results(docs, sanitize_text(text), kernel, schema)
    return graded_df.filter(F.coalesce(tail_col, F.lit(1)) >= min_probability).drop(
        grade_col, tail_col
    )


def fit_quality_model(sample: Sample) -> QualityModel:
    """Fit a model by maximizing the weighted likelihood with an L2 penalty.

    Thresholds are parameterized as a first threshold plus positive gaps to keep them ordered.
    """
    grades = np.array(sample.classes, float)
    num_samples = len(sample.labels)
    weights = np.zeros(1 << _BUCKET_BITS, np.float32)
    if len(grades) < 2:
        return QualityModel(grades, weights, np.empty(0))

    rows, buckets, values = _extract_sample_features(sample.texts)
    sample_weights = sample.weights / sample.weights.sum()
    labels = sample.labels
    cdf = np.cumsum(np.bincount(labels, sample_weights))[:-1]
    cutpoints = np.log(cdf / (1 - cdf))
    params = {
        "weights": weights,
        "first": cutpoints[:1].copy(),
        "log_gaps": np.log(np.diff(cutpoints)),
    }

    def compute_thresholds() -> np.ndarray:
        return np.cumsum(np.r_[params["first"], np.exp(params["log_gaps"])])

    optimizer = Adam(params)
    for step in range(_STEPS):
        scores = np.bincount(rows, weights[buckets] * values, num_samples)
        edges = np.r_[-np.inf, compute_thresholds(), np.inf]
        p_at_least = sigmoid(scores - edges[labels])
        p_above = sigmoid(scores - edges[labels + 1])
        # Gradients of -log(p_at_least - p_above), in a form that stays finite for tiny differences.
        gap_term = 1 / np.expm1(edges[labels + 1] - edges[labels])
        d_lower = sample_weights * (1 - p_at_least + gap_term)
        d_upper = -sample_weights * (p_above + gap_term)
        d_edges = np.bincount(labels, d_lower, len(edges)) + np.bincount(
            labels + 1, d_upper
        )
        d_increments = np.cumsum(d_edges[-2:0:-1])[::-1]
        d_weights = np.bincount(
            buckets, -(d_lower + d_upper)[rows] * values, len(weights)
        )
        gradients = {
            "weights": d_weights + _L2_PENALTY / num_samples * weights,
            "first": d_increments[:1],
            "log_gaps": d_increments[1:] * np.exp(params["log_gaps"]),
        }
        optimizer.step(gradients, _LEARNING_RATE * (1 - step / _STEPS))
    return QualityModel(grades, weights, compute_thresholds())


def _extract_sample_features(texts: pa.Array) -> list[np.ndarray]:
    parts = [
        (rows + batch.start, buckets, values)
        for batch in batch_slices(
            pc.binary_length(texts).to_numpy(), _SAMPLE_BATCH_BYTES
        )
        for rows, buckets, values in _extract_features(split_words(texts[batch]))
    ]
    return [np.concatenate(arrays) for arrays in zip(*parts)]


def _extract_features(
    words: Words,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield (text indices, hash buckets, sqrt of relative frequency) for each feature family.

    The families are the lowercased word, its shape, its shape bigram with the previous word, and
    the distances to the previous occurrence in the text of the word and of the bigram it ends.
    """
    text_ids = words.owners
    vocabulary = words.vocabulary
    prev_indices = np.where(
        np.diff(text_ids, prepend=-1) == 0, np.arange(len(text_ids)) - 1, -1
    )
    shapes = _hash_word_shapes(vocabulary)[words.ids]
    text_word_ids = factorize_pairs(text_ids, words.ids)
    families = [
        hash_strings(pc.utf8_lower(vocabulary))[words.ids],
        shapes,
        shapes + mix_bits(np.r_[shapes, np.uint64(0)][prev_indices]),
        _repeat_distance_buckets(text_word_ids),
        _repeat_distance_buckets(
            factorize_pairs(np.r_[text_word_ids + 1, 0][prev_indices], text_word_ids)
        ),
    ]
    for family, hashes in enumerate(families):
        buckets = top_bits(mix_bits(hashes + np.uint64(family << 32)), _BUCKET_BITS)
        keys, counts = np.unique(text_ids << _BUCKET_BITS | buckets, return_counts=True)
        rows = keys >> _BUCKET_BITS
        buckets = keys & (1 << _BUCKET_BITS) - 1
        yield rows, buckets, np.sqrt(
            counts / (words.counts + _PRIOR_WORDS)[rows], dtype=np.float32
        )


def _hash_word_shapes(vocabulary: pa.Array) -> np.ndarray:
    """Hash each word's shape: its casing and punctuation, with alphanumeric runs collapsed."""
    shapes = pc.replace_substring_regex(vocabulary, r"[\pL\pM\pN]+", "a")
    case_checks = (pc.utf8_is_lower, pc.utf8_is_upper, pc.utf8_is_title)
    case_flags = sum(
        check(vocabulary).to_numpy(zero_copy_only=False) << bit
        for bit, check in enumerate(case_checks)
    )
    return hash_strings(shapes) + case_flags.astype(np.uint64)


def _repeat_distance_buckets(ids: np.ndarray) -> np.ndarray:
    """Return the bit length of the distance to each ID's previous occurrence, or 0 if none."""
    keys = np.sort(ids << 32 | np.arange(len(ids)))
    gaps = np.diff(keys, prepend=-(1 << 32))
    distances = np.empty(len(ids))
    distances[keys & 0xFFFFFFFF] = np.where(gaps < len(ids), gaps, 0)
    return np.frexp(distances)[1].astype(np.uint64)
