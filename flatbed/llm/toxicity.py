"""Toxicity scoring using a bidirectional gated recurrent network with attention pooling.

The network's input is a window of words. Each word's features are its embedding, the mean embedding
of its character n-grams, and count-based evidence for both. A text is split into sliding windows
and scored from its top two, so a short toxic span is detected anywhere in a long text.

Labels are available only per text, so training alternates between finding each text's top-scoring
window and fitting the network to those windows. A toxic label may be noisy or the wrong window may
be selected, so toxic windows get soft labels based on the network's own predictions.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flatbed.functions.sql_text import identifier, make_unique_name
from flatbed.llm import recurrent
from flatbed.llm.hashing import hash_strings, mix_bits, top_bits
from flatbed.llm.kernels import sanitize_text, with_results
from flatbed.llm.learning import Adam, sigmoid
from flatbed.llm.ragged import (
    lengths_to_offsets,
    lengths_to_segment_ids,
    ranges,
    segment_reduce,
)
from flatbed.llm.sampling import Sample, SampleLimits, draw_balanced_sample
from flatbed.llm.window_pooling import WindowPooling, argmax_windows
from flatbed.llm.word_evidence import Evidence
from flatbed.llm.words import Words, split_terms, subword_hashes

THRESHOLD = 0.7
WINDOW_WORDS = 32
WINDOW_STRIDE = 24

_SEPARATORS = r"[^\pL\pM\pN]+"
_SUBWORD_SIZES = range(4, 7, 2)
_BUCKET_BITS = 16
_DIMENSIONS = 6
_FEATURES = 2 * _DIMENSIONS + 3
_HIDDEN = 12
_INFERENCE_BATCH_WINDOWS = 256

_MINHASH_BANDS = 3
_FOLDS = 5
_SEARCHES = 3
_STEPS_PER_SEARCH = 80
_BATCH_WINDOWS = 64
_LEARNING_RATE = 0.02
_EMBEDDING_RATE = 0.05

# Probability that a non-toxic window is labelled toxic during training.
_LABEL_NOISE = 0.3


class _WordHashes(NamedTuple):
    """Hashes of distinct words and of their character n-grams, with per-word n-gram offsets."""

    words: np.ndarray
    subwords: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, vocabulary: pa.Array) -> _WordHashes:
        return cls(
            hash_strings(vocabulary), *subword_hashes(vocabulary, _SUBWORD_SIZES)
        )

    def take(self, ids: np.ndarray) -> _WordHashes:
        counts = self.bounds[ids + 1] - self.bounds[ids]
        subwords = self.subwords[ranges(self.bounds[ids], counts)]
        return _WordHashes(self.words[ids], subwords, lengths_to_offsets(counts))


@dataclass(frozen=True)
class ToxicityModel:
    """Toxicity classifier. ``embeddings`` has shape (2, dimensions, buckets): words, n-grams."""

    network: recurrent.Weights
    embeddings: np.ndarray
    evidence: tuple[Evidence, Evidence]
    pooling: WindowPooling = WindowPooling()

    def score(self, texts: pa.Array) -> list[np.ndarray]:
        words = split_terms(texts, _SEPARATORS)
        hashes = _WordHashes.of(words.vocabulary)
        features = _build_inputs(
            _embed(self.embeddings, hashes), _lookup_evidence(self.evidence, hashes)
        )
        starts, text_ids, offsets = _sliding_windows(words)
        logits = _window_logits(self.network, features, words, starts, text_ids)
        return [self.pooling.probabilities(logits, offsets)]


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    limits: SampleLimits = SampleLimits(rows=6000, text_bytes=12 << 20),
    *,
    label: str = "toxic",
    id_column: str = "doc_id",
    text: str = "text",
    seed: int = 0,
) -> ToxicityModel:
    """Train a model on a sample of the labelled documents, capped by ``limits``.

    A label of 0 or false means non-toxic, null means unknown, and any other value means toxic. A
    model trained without toxic examples classifies every text as non-toxic.
    """
    return fit_toxicity_model(
        draw_balanced_sample(docs, labels, label, limits, id_column, text), seed
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, text: str = "text", score: str = "score"
) -> DataFrame:
    """Add a ``score`` column in [0, 1]. Null texts and texts with no letters or digits score 0."""
    return with_results(
        docs, sanitize_text(text), model.score, f"{identifier(score)} double"
    )


def drop_toxic(
    docs: DataFrame,
    model: ToxicityModel,
    threshold: float = THRESHOLD,
    text: str = "text",
) -> DataFrame:
    """Keep the rows that score below ``threshold``, preserving the input schema."""
    score = make_unique_name("_score", docs.columns)
    return (
        score_toxicity(docs, model, text, score)
        .filter(F.col(score) < threshold)
        .drop(score)
    )


def fit_toxicity_model(sample: Sample, seed: int) -> ToxicityModel:
    rng = np.random.default_rng(seed)
    words = split_terms(sample.texts, _SEPARATORS)
    unique_indices = _deduplicate_texts(words)
    toxic = np.array(sample.classes, bool)[sample.labels[unique_indices]]
    trainer = _Trainer(words.take(unique_indices), toxic, rng)
    if not len(trainer.texts_by_label[True]):
        trainer.model.network["bias"] -= 20
        return trainer.model
    starts, text_ids, offsets = _sliding_windows(trainer.words)
    for iteration in range(_SEARCHES):
        top_starts = starts[
            argmax_windows(
                trainer.badness(starts, text_ids, by_network=iteration > 0), offsets
            )
        ]
        for step in range(_STEPS_PER_SEARCH):
            trainer.step(
                top_starts,
                slowdown=1 - (iteration + step / _STEPS_PER_SEARCH) / _SEARCHES,
            )
    logits = trainer.badness(starts, text_ids, by_network=True)
    return replace(
        trainer.model, pooling=WindowPooling.fit(logits, offsets, trainer.toxic)
    )


class _Trainer:
    """Holds a model and its training sample.

    Evidence features are computed out-of-fold to prevent target leakage. Otherwise every rare word
    would reveal its own text's label, and the network would overfit to the counts.
    """

    def __init__(self, words: Words, toxic: np.ndarray, rng: np.random.Generator):
        self.words = words
        self.toxic = toxic
        self.random = rng
        self.spelling = _WordHashes.of(words.vocabulary)
        self.texts_by_label = [np.flatnonzero(~toxic), np.flatnonzero(toxic)]
        self.folds = np.argsort(np.concatenate(self.texts_by_label)) % _FOLDS

        fold_counts = self._count_texts()
        encoded = pa.array(self.spelling.subwords).dictionary_encode()
        subwords = encoded.dictionary.to_numpy(), encoded.indices.to_numpy()
        total_counts = fold_counts.sum(axis=0)
        self.evidence_by_fold = np.stack(
            [
                _lookup_evidence(
                    self._evidence(total_counts - counts, *subwords), self.spelling
                )
                for counts in fold_counts
            ]
        )
        self.model = ToxicityModel(
            recurrent.init_weights(_FEATURES, _HIDDEN, rng),
            np.zeros((2, _DIMENSIONS, 1 << _BUCKET_BITS), np.float32),
            self._evidence(total_counts, *subwords),
        )
        self.optimizer = Adam(self.model.network)

    def badness(
        self, starts: np.ndarray, text_ids: np.ndarray, by_network: bool
    ) -> np.ndarray:
        """Score each window by its logit or, before the network is trained, its summed evidence."""
        scores = np.empty(len(starts))
        word_vectors = _embed(self.model.embeddings, self.spelling)
        for fold, evidence in enumerate(self.evidence_by_fold):
            in_fold = self.folds[text_ids] == fold
            if by_network:
                features = _build_inputs(word_vectors, evidence)
                scores[in_fold] = _window_logits(
                    self.model.network,
                    features,
                    self.words,
                    starts[in_fold],
                    text_ids[in_fold],
                )
            else:
                word_ids = _window_word_ids(
                    self.words, starts[in_fold], text_ids[in_fold]
                )
                scores[in_fold] = np.r_[evidence @ [4, 1], 0][word_ids].sum(axis=0)
        return scores

    def step(self, top_starts: np.ndarray, slowdown: float) -> None:
        """Train on one class-balanced batch. About half of the non-toxic windows are random."""
        words, rng = self.words, self.random
        text_ids = np.concatenate(
            [
                rng.choice(ids, _BATCH_WINDOWS // 2)
                for ids in self.texts_by_label
                if len(ids)
            ]
        )
        random_starts = words.bounds[text_ids] + rng.integers(words.counts[text_ids])
        use_top = self.toxic[text_ids] | (rng.random(len(text_ids)) < 0.5)
        word_ids = _window_word_ids(
            words, np.where(use_top, top_starts[text_ids], random_starts), text_ids
        )

        is_word = word_ids >= 0
        hashes = self.spelling.take(word_ids[is_word])
        evidence = self.evidence_by_fold[self.folds[text_ids], word_ids][is_word]
        inputs = np.zeros((*word_ids.shape, _FEATURES), np.float32)
        inputs[is_word] = _build_inputs(
            _embed(self.model.embeddings, hashes), evidence
        )[:-1]

        probs = sigmoid(recurrent.compute_logits(self.model.network, inputs))
        soft_labels = (
            self.toxic[text_ids] * probs / (probs + _LABEL_NOISE * (1 - probs))
        )
        weight_grads, input_grads = recurrent.compute_gradients(
            self.model.network, inputs, soft_labels
        )
        self.optimizer.step(weight_grads, _LEARNING_RATE * slowdown)
        updates = -_EMBEDDING_RATE * slowdown * input_grads[is_word]
        _update_embeddings(self.model.embeddings, hashes, updates)

    def _count_texts(self) -> np.ndarray:
        """Return each word's document frequency by fold and label."""
        vocab_size = len(self.words.vocabulary)
        pairs = np.sort(self.words.owners * vocab_size + self.words.ids)
        text_ids, word_ids = np.divmod(
            pairs[np.diff(pairs, prepend=-1) > 0], max(vocab_size, 1)
        )
        bins = (2 * self.folds[text_ids] + self.toxic[text_ids]) * vocab_size + word_ids
        return np.bincount(bins, minlength=2 * _FOLDS * vocab_size).reshape(
            _FOLDS, 2, vocab_size
        )

    def _evidence(
        self, counts: np.ndarray, subwords: np.ndarray, subword_ids: np.ndarray
    ) -> tuple[Evidence, Evidence]:
        subwords_per_word = np.diff(self.spelling.bounds)
        subword_counts = [
            np.bincount(subword_ids, np.repeat(row, subwords_per_word))
            for row in counts
        ]
        return (
            Evidence.from_counts(self.spelling.words, counts),
            Evidence.from_counts(subwords, np.stack(subword_counts)),
        )


def _deduplicate_texts(words: Words) -> np.ndarray:
    """Return indices of non-empty texts sharing no word-trigram MinHash band with an earlier text.

    Without deduplication, every word in a frequently duplicated toxic text would appear toxic.
    """
    word_ids = words.ids.astype(np.uint64)
    hashes = mix_bits(
        mix_bits(mix_bits(word_ids) + np.roll(word_ids, 1)) + np.roll(word_ids, 2)
    )
    unique_indices = np.flatnonzero(words.counts)
    for _ in range(_MINHASH_BANDS):
        band = np.zeros(len(words.counts), np.uint64)
        for _ in range(2):
            hashes = mix_bits(hashes)
            band += segment_reduce(np.minimum, hashes, words.bounds)
        unique_indices = np.intersect1d(
            unique_indices, np.unique(band, return_index=True)[1]
        )
    return unique_indices


def _embed(embeddings: np.ndarray, hashes: _WordHashes) -> np.ndarray:
    """Return one row per word: its embedding followed by its mean character n-gram embedding."""
    buckets = top_bits(hashes.subwords, _BUCKET_BITS)
    counts = np.diff(hashes.bounds)
    sums = np.stack(
        [segment_reduce(np.add, row[buckets], hashes.bounds) for row in embeddings[1]]
    )
    means = sums / np.maximum(counts, 1).astype(np.float32)
    return np.vstack([embeddings[0][:, top_bits(hashes.words, _BUCKET_BITS)], means]).T


def _update_embeddings(
    embeddings: np.ndarray, hashes: _WordHashes, updates: np.ndarray
) -> None:
    counts = np.diff(hashes.bounds)
    buckets = [
        top_bits(values, _BUCKET_BITS) for values in (hashes.words, hashes.subwords)
    ]
    subword_weights = np.repeat(1 / np.maximum(counts, 1).astype(np.float32), counts)
    for dimension in range(_DIMENSIONS):
        subword_updates = (
            np.repeat(updates[:, _DIMENSIONS + dimension], counts) * subword_weights
        )
        np.add.at(embeddings[0, dimension], buckets[0], updates[:, dimension])
        np.add.at(embeddings[1, dimension], buckets[1], subword_updates)


def _lookup_evidence(
    evidence: tuple[Evidence, Evidence], hashes: _WordHashes
) -> np.ndarray:
    """Return one row per word: its own evidence and the maximum over its character n-grams."""
    subword_max = segment_reduce(
        np.maximum, evidence[1].of(hashes.subwords), hashes.bounds
    )
    return np.column_stack([evidence[0].of(hashes.words), subword_max])


def _build_inputs(word_vectors: np.ndarray, evidence: np.ndarray) -> np.ndarray:
    """Build the feature matrix: one row per word, plus a final row of zeros for padding."""
    features = np.zeros((len(word_vectors) + 1, _FEATURES), np.float32)
    features[:-1, :-3], features[:-1, -3:-1], features[:-1, -1] = (
        word_vectors,
        evidence,
        1,
    )
    return features


def _sliding_windows(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return starts, text indices and per-text offsets of sliding windows covering every word."""
    extra_windows = -(-np.maximum(words.counts - WINDOW_WORDS, 0) // WINDOW_STRIDE)
    counts = np.where(words.counts > 0, 1 + extra_windows, 0)
    text_ids = lengths_to_segment_ids(counts)
    return (
        words.bounds[text_ids] + WINDOW_STRIDE * ranges(0, counts),
        text_ids,
        lengths_to_offsets(counts),
    )


def _window_word_ids(
    words: Words, starts: np.ndarray, text_ids: np.ndarray
) -> np.ndarray:
    """Return word ids with shape (time steps, windows), padded with -1 past the end of a text."""
    positions = starts + np.arange(WINDOW_WORDS)[:, None]
    return np.where(
        positions < words.bounds[text_ids + 1],
        words.ids.take(positions, mode="clip"),
        -1,
    )


def _window_logits(
    network: recurrent.Weights,
    features: np.ndarray,
    words: Words,
    starts: np.ndarray,
    text_ids: np.ndarray,
) -> np.ndarray:
    logits = np.empty(len(starts), np.float32)
    for batch_start in range(0, len(starts), _INFERENCE_BATCH_WINDOWS):
        batch = slice(batch_start, batch_start + _INFERENCE_BATCH_WINDOWS)
        word_ids = _window_word_ids(words, starts[batch], text_ids[batch])
        logits[batch] = recurrent.compute_logits(
            network, features.take(word_ids, axis=0)
        )
    return logits
