"""fastText-style language identification (Joulin et al., 2017).

Each text is represented by the mean embedding of its words' hashed character n-grams. A linear
softmax classifier predicts the language from that mean. The embeddings and classifier are both
trained by stochastic gradient descent.

Part of the training sample is held out for calibration, which fits a temperature that decreases
with text length, a confidence threshold for rejecting predictions, and a minimum n-gram coverage
below which a text is treated as an unknown language.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from flatbed.llm.hashing import top_bits
from flatbed.llm.kernels import sanitize_text, with_results
from flatbed.llm.learning import softmax
from flatbed.llm.ragged import (
    lengths_to_offsets,
    lengths_to_segment_ids,
    ranges,
    segment_reduce,
)
from flatbed.llm.sampling import Sample, SampleLimits, draw_balanced_sample
from flatbed.llm.words import Words, split_terms, subword_hashes

UNDETERMINED = "und"

_NOT_LETTERS = r"[^\pL\pM]+"
_SUBWORD_SIZES = range(1, 5)
_BUCKET_BITS = 17
_DIMENSIONS = 16

_STEPS_PER_LANGUAGE = 500
_BATCH_SPANS = 32
_LEARNING_RATE = 0.5
_MAX_SPAN_WORDS = 32
_CALIBRATION_SPANS = 4000


@dataclass(frozen=True)
class LanguageModel:
    """A language classifier and its calibration parameters.

    ``embeddings`` has one column per hash bucket. Its last row is 1 for buckets seen in training.
    """

    languages: tuple[str, ...]
    embeddings: np.ndarray
    weights: np.ndarray
    sharpness: float = 1.0
    length_power: float = 0.0
    min_confidence: float = 0.0
    min_familiarity: float = 0.0

    def predict(self, texts: pa.Array) -> list[np.ndarray]:
        predictions = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        rejected = np.ones(len(texts), bool)
        valid_rows = np.flatnonzero(pc.match_substring_regex(texts, r"\pL"))
        if self.languages and len(valid_rows):
            words = split_terms(texts.take(valid_rows), _NOT_LETTERS)
            logits, coverage, lengths = self.read(words)
            probs = self.probabilities(logits, lengths)
            predictions[valid_rows] = np.array(self.languages, object)[
                probs.argmax(axis=1)
            ]
            scores[valid_rows] = probs.max(axis=1)
            is_low_confidence = scores[valid_rows] < self.min_confidence
            rejected[valid_rows] = is_low_confidence | (coverage < self.min_familiarity)
        return [predictions, scores, rejected]

    def read(self, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the logits, fraction of known n-grams and n-gram count for each text."""
        hashes, offsets = subword_hashes(words.vocabulary, _SUBWORD_SIZES)
        buckets = top_bits(hashes, _BUCKET_BITS)
        ids = words.ids.astype(np.intp)
        lengths = np.maximum(
            segment_reduce(np.add, np.diff(offsets)[ids], words.bounds), 1
        )
        word_sums = (
            segment_reduce(np.add, row[buckets], offsets) for row in self.embeddings
        )
        text_sums = np.stack(
            [segment_reduce(np.add, sums[ids], words.bounds) for sums in word_sums]
        )
        return (
            (text_sums[:-1] / lengths).T @ self.weights,
            text_sums[-1] / lengths,
            lengths,
        )

    def probabilities(self, logits: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        return softmax(logits * self.sharpness * lengths[:, None] ** self.length_power)


def train_language_model(
    docs: DataFrame,
    limits: SampleLimits = SampleLimits(rows=4000, text_bytes=6 << 20),
    precision: float = 0.99,
    *,
    label: str = "lang",
    id_column: str = "doc_id",
    text: str = "text",
    seed: int = 0,
) -> LanguageModel:
    """Train a model on a sample of the labelled documents, bounded by ``limits``.

    The rejection threshold is calibrated to reach ``precision`` on accepted held-out texts. If no
    labelled text contains a letter, the model has no languages and always predicts ``und``.
    """
    sample = draw_balanced_sample(docs, docs, label, limits, id_column, text)
    return fit_language_model(sample, precision, seed)


def identify_language(
    docs: DataFrame, model: LanguageModel, text: str = "text"
) -> DataFrame:
    """Add ``lang_pred``, its probability as ``score``, and a ``rejected`` flag.

    Text that is null or has no letters is labelled ``und``, scored 0 and rejected. All other text
    gets the most probable language, with ties broken by name, even if the prediction is rejected.
    """
    schema = "lang_pred string, score double, rejected boolean"
    return with_results(docs, sanitize_text(text), model.predict, schema)


def fit_language_model(sample: Sample, precision: float, seed: int) -> LanguageModel:
    rng = np.random.default_rng(seed)
    words = split_terms(sample.texts, _NOT_LETTERS)
    rows_by_language = {
        str(language): rows
        for index, language in enumerate(sample.classes)
        if len(rows := np.flatnonzero((sample.labels == index) & (words.counts > 0)))
    }
    train_rows = [rows[len(rows) // 5 :] for rows in rows_by_language.values()]
    held_out_rows = [
        rows[: max(len(rows) // 5, 1)] for rows in rows_by_language.values()
    ]
    model = LanguageModel(tuple(rows_by_language), *_train_sgd(words, train_rows, rng))
    return (
        _calibrate(model, words, held_out_rows, precision, rng)
        if rows_by_language
        else model
    )


def _train_sgd(
    words: Words, rows_by_language: list[np.ndarray], rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Train on short random spans, since full texts are too easy to give much training signal."""
    hashes, offsets = subword_hashes(words.vocabulary, _SUBWORD_SIZES)
    buckets = top_bits(hashes, _BUCKET_BITS)
    subword_counts = np.diff(offsets)
    embeddings = np.zeros((1 << _BUCKET_BITS, _DIMENSIONS), np.float32)
    weights = rng.normal(size=(_DIMENSIONS, len(rows_by_language))).astype(np.float32)

    num_steps = _STEPS_PER_LANGUAGE * len(rows_by_language)
    for step in range(num_steps):
        spans, labels = _sample_spans(words, rows_by_language, _BATCH_SPANS, rng)
        counts = subword_counts[spans.ids]
        active_buckets, columns = np.unique(
            buckets[ranges(offsets[spans.ids], counts)], return_inverse=True
        )
        flat_indices = (
            spans.owners[lengths_to_segment_ids(counts)] * len(active_buckets) + columns
        )
        features = np.bincount(
            flat_indices, minlength=_BATCH_SPANS * len(active_buckets)
        ).reshape(_BATCH_SPANS, -1)
        features = (features / features.sum(axis=1, keepdims=True)).astype(np.float32)

        hidden = features @ embeddings[active_buckets]
        errors = softmax(hidden @ weights)
        errors[np.arange(_BATCH_SPANS), labels] -= 1
        errors *= _LEARNING_RATE * (1 - step / num_steps)
        embeddings[active_buckets] -= features.T @ (errors @ weights.T)
        weights -= hidden.T @ errors / _BATCH_SPANS
    return np.vstack([embeddings.T, embeddings.any(axis=1)]).copy(order="C"), weights


def _sample_spans(
    words: Words,
    rows_by_language: list[np.ndarray],
    num_spans: int,
    rng: np.random.Generator,
) -> tuple[Words, np.ndarray]:
    """Sample word spans uniformly across languages, with log-uniform lengths."""
    labels = rng.integers(len(rows_by_language), size=num_spans)
    sizes = np.array([len(rows) for rows in rows_by_language])
    sampled_rows = np.concatenate(rows_by_language)[
        lengths_to_offsets(sizes)[labels] + rng.integers(sizes[labels])
    ]
    word_counts = words.counts[sampled_rows]
    lengths = np.minimum(
        (_MAX_SPAN_WORDS ** rng.random(num_spans)).astype(int), word_counts
    )
    starts = words.bounds[sampled_rows] + rng.integers(word_counts - lengths + 1)
    return (
        Words(
            words.vocabulary,
            words.ids[ranges(starts, lengths)],
            lengths_to_offsets(lengths),
        ),
        labels,
    )


def _calibrate(
    model: LanguageModel,
    words: Words,
    rows_by_language: list[np.ndarray],
    precision: float,
    rng: np.random.Generator,
) -> LanguageModel:
    spans, labels = _sample_spans(words, rows_by_language, _CALIBRATION_SPANS, rng)
    vocab_ids, ids = np.unique(spans.ids, return_inverse=True)
    logits, coverage, lengths = model.read(
        Words(spans.vocabulary.take(vocab_ids), ids, spans.bounds)
    )

    def compute_log_loss(candidate: LanguageModel) -> float:
        probs = candidate.probabilities(logits, lengths)[np.arange(len(labels)), labels]
        return -np.log(probs + 1e-12).sum()

    grid = product(np.geomspace(0.01, 4, 27).tolist(), (0, 0.25, 0.5, 0.75))
    model = min(
        (replace(model, sharpness=a, length_power=b) for a, b in grid),
        key=compute_log_loss,
    )

    probs = model.probabilities(logits, lengths)
    order = np.argsort(-probs.max(axis=1))
    cumulative_correct = np.cumsum(probs.argmax(axis=1)[order] == labels[order])
    cutoff_indices = order[
        cumulative_correct >= precision * np.arange(1, len(order) + 1)
    ]
    return replace(
        model,
        min_confidence=float(probs[cutoff_indices].max(axis=1).min(initial=1.0)),
        min_familiarity=float(np.quantile(coverage, (1 - precision) / 10)),
    )
