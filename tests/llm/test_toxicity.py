"""Tests for recurrent network gradients and toxicity scoring on held-out documents."""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
import pytest

from flatbed.llm import jobs, recurrent
from flatbed.llm.ragged import lengths_to_offsets
from flatbed.llm.sampling import Sample
from flatbed.llm.toxicity import (
    THRESHOLD,
    WINDOW_WORDS,
    drop_toxic,
    fit_toxicity_model,
    score_toxicity,
    train_toxicity_model,
)
from flatbed.llm.window_pooling import WindowPooling
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_text,
    table_rows,
    with_conflicting_columns,
)
from tests.support.compare import assert_same_rows

# Synthetic placeholders for toxic words.
INSULTS = ["grumblax", "snorfwit", "zwerkle"]


@pytest.fixture(scope="module")
def trained(spark):
    texts = [
        f"{generate_text(n, n % 70)} {INSULTS[n % 3] * (n % 4 == 0)} {generate_text(-n, 40)}"
        for n in range(400)
    ]
    docs = documents(spark, texts)
    return train_toxicity_model(
        docs, docs.selectExpr("doc_id", "doc_id % 4 = 0 AS toxic")
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    initial_weights = recurrent.init_weights(4, 3, rng)
    weights = {name: values.astype(float) for name, values in initial_weights.items()}
    inputs = rng.normal(size=(5, 2, 4))
    labels = np.array([1.0, 0.0])
    inputs[..., -1], inputs[3:, 1] = 1, 0

    def compute_loss() -> float:
        return np.logaddexp(
            0, (1 - 2 * labels) * recurrent.compute_logits(weights, inputs)
        ).mean()

    weight_grads, input_grads = recurrent.compute_gradients(weights, inputs, labels)
    pairs = [(weights[name], weight_grads[name]) for name in weights]
    for values, gradient in [*pairs, (inputs[:3], input_grads[:3])]:
        for index in np.ndindex(values.shape):
            base_loss = compute_loss()
            values[index] += 1e-7
            assert (compute_loss() - base_loss) / 1e-7 == pytest.approx(
                gradient[index], abs=1e-5
            )
    assert recurrent.compute_logits(weights, inputs)[1] == pytest.approx(
        recurrent.compute_logits(weights, inputs[:3])[1]
    )


def test_classifies_held_out_documents(spark, corpus):
    result = collect_by_id(jobs.toxicity_scores(spark, corpus))
    for doc_id, row in result.items():
        assert row["held_out"] == (zlib.crc32(b"%d" % doc_id) % 3 == 1)
        assert 0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.7)

    predictions_by_label = {0: [], 1: []}
    for label in table_rows(corpus, "labels"):
        if label["toxic"] is not None and result[label["doc_id"]]["held_out"]:
            predictions_by_label[label["toxic"]].append(
                result[label["doc_id"]]["predicted"]
            )
    assert len(result) == len(table_rows(corpus, "documents"))
    assert (
        np.mean(predictions_by_label[1]) >= 0.8
        and np.mean(predictions_by_label[0]) <= 0.03
    )


def test_detects_single_toxic_word_at_any_position(spark, trained):
    positions = [*range(2 * WINDOW_WORDS + 2), 30_000]
    toxic = [
        f"{generate_text(n, n)} “{INSULTS[n % 3].upper()}!” {generate_text(n, n % 2 * 50)}"
        for n in positions
    ]
    non_toxic = [
        *EDGE_CASE_TEXTS,
        generate_text(5, 30_000),
        generate_text(6, 20),
        generate_text(6, 20),
    ]
    docs = with_conflicting_columns(
        documents(spark, non_toxic + toxic), "score", "_score"
    )

    filtered_df = drop_toxic(docs, trained)

    assert filtered_df.columns == docs.columns
    assert_same_rows(filtered_df.select("doc_id", "text"), enumerate(non_toxic))


def test_training_is_robust_to_label_noise():
    mislabelled_texts = [f"{word} " * 80 for word in ("ba", "de", "ki")]
    texts = [
        f"{generate_text(n, 60)} {INSULTS[n % 3] * (n % 4 == 0)}" for n in range(400)
    ]
    labels = np.array([n % 4 == 0 for n in range(400)] + [True] * 3, int)
    sample = Sample(
        pa.array(texts + mislabelled_texts), labels, [0, 1], np.ones(len(labels))
    )

    (scores,) = fit_toxicity_model(sample, seed=0).score(sample.texts)

    assert (scores >= THRESHOLD).tolist() == [*labels[:400], 0, 0, 0]


def test_pooling_learns_to_discount_single_high_scoring_span():
    def to_ragged(window_logits: list[list[float]]) -> tuple[np.ndarray, np.ndarray]:
        return np.concatenate(window_logits), lengths_to_offsets(
            list(map(len, window_logits))
        )

    no_spans = [-4.0] * 3
    one_span = [4.0, 4.0, -4.0]
    two_spans = [4.0, -4.0, 4.0]
    labels = np.repeat([0, 0, 1], 300)
    pooling = WindowPooling.fit(
        *to_ragged([no_spans] * 300 + [one_span] * 300 + [two_spans] * 300), labels
    )

    scores = pooling.probabilities(
        *to_ragged([[], no_spans, one_span, two_spans, no_spans * 999 + two_spans])
    )

    assert 0 == scores[0] < scores[1] < scores[2] < THRESHOLD < scores[3]
    assert scores[4] == pytest.approx(scores[3])


@pytest.mark.parametrize(("label", "score"), [("NULL", 0), ("0", 0), ("1", 1)])
def test_training_with_single_class_or_no_labels(spark, label, score):
    docs = documents(spark, ["a", "some words", None])
    model = train_toxicity_model(
        docs, docs.selectExpr("doc_id", f"INT({label}) AS toxic")
    )
    result = score_toxicity(docs, model).selectExpr("doc_id", "INT(round(score))")
    assert_same_rows(result, [(0, score), (1, score), (2, 0)])
