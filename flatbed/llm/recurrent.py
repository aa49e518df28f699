"""Forward pass and backpropagation for a bidirectional GRU with attention pooling.

Inputs have shape (steps, sequences, features). The last feature is 1 at every non-padding step and
serves as the bias. Sequences are right-padded with zeros, which keeps the backward hidden state at
0 until it reaches the sequence, so only the attention needs a mask.

Both directions are computed in the same array operations. Weights have shape (gate, direction,
input, output), with gates ordered as update, reset and candidate (Cho et al., 2014).
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from flatbed.llm.learning import sigmoid, softmax

Weights = dict[str, np.ndarray]


class _Step(NamedTuple):
    before: np.ndarray
    update: np.ndarray
    reset: np.ndarray
    recalled: np.ndarray
    candidate: np.ndarray
    after: np.ndarray


def init_weights(
    input_size: int, hidden_size: int, rng: np.random.Generator
) -> Weights:
    shapes = {
        "input": (3, 2, input_size, hidden_size),
        "state": (3, 2, hidden_size, hidden_size),
        "heads": (2, hidden_size, 2),
    }
    weights = {
        name: rng.normal(0, shape[-2] ** -0.5, shape) for name, shape in shapes.items()
    }
    weights["bias"] = np.zeros(1)
    return {name: values.astype(np.float32) for name, values in weights.items()}


def compute_logits(weights: Weights, inputs: np.ndarray) -> np.ndarray:
    """Return one logit per sequence."""
    heads = np.stack(
        [
            step.after @ weights["heads"]
            for step in _gru_forward(weights, _stack_bidirectional(inputs))
        ]
    )
    attention, values = _compute_attention(heads, inputs)
    return (attention * values).sum(axis=0) + weights["bias"]


def compute_gradients(
    weights: Weights, inputs: np.ndarray, labels: np.ndarray
) -> tuple[Weights, np.ndarray]:
    """Return the gradients of the mean logistic loss with respect to the weights and inputs."""
    sequences = _stack_bidirectional(inputs)
    steps = list(_gru_forward(weights, sequences))
    states = np.stack([step.after for step in steps])
    attention, values = _compute_attention(states @ weights["heads"], inputs)
    pooled = (attention * values).sum(axis=0)

    d_logits = (sigmoid(pooled + weights["bias"]) - labels) / len(labels)
    d_values = d_logits * attention
    d_heads = _stack_bidirectional(
        np.stack([d_values * (values - pooled), d_values], axis=-1)
    )
    d_outputs = d_heads @ weights["heads"].mT

    d_input_proj = []
    d_state_proj = []
    d_recurrent = 0
    for step, d_output in zip(reversed(steps), d_outputs[::-1]):
        d_state = d_output + d_recurrent
        d_update = (
            d_state * (step.candidate - step.before) * step.update * (1 - step.update)
        )
        d_candidate = d_state * step.update * (1 - step.candidate**2)
        d_reset = d_candidate * step.recalled * step.reset * (1 - step.reset)
        d_input_proj.append(np.stack([d_update, d_reset, d_candidate]))
        d_state_proj.append(np.stack([d_update, d_reset, d_candidate * step.reset]))
        d_recurrent = d_state * (1 - step.update) + (
            d_state_proj[-1] @ weights["state"].mT
        ).sum(axis=0)

    d_input_proj = np.stack(d_input_proj[::-1])
    d_state_proj = np.stack(d_state_proj[::-1])
    prev_states = np.stack([step.before for step in steps])
    d_sequences = (d_input_proj @ weights["input"].mT).sum(axis=1)
    d_weights = {
        "input": (sequences[:, None].mT @ d_input_proj).sum(axis=0),
        "state": (prev_states[:, None].mT @ d_state_proj).sum(axis=0),
        "heads": (states.mT @ d_heads).sum(axis=0),
        "bias": d_logits.sum(keepdims=True),
    }
    return d_weights, d_sequences[:, 0] + d_sequences[::-1, 1]


def _stack_bidirectional(values: np.ndarray) -> np.ndarray:
    return np.stack([values, values[::-1]], axis=1)


def _gru_forward(weights: Weights, sequences: np.ndarray) -> Iterator[_Step]:
    state = np.zeros(
        (2, sequences.shape[2], weights["state"].shape[-1]), sequences.dtype
    )
    for step_input in sequences:
        input_proj = step_input @ weights["input"]
        state_proj = state @ weights["state"]
        update, reset = sigmoid(input_proj[:2] + state_proj[:2])
        candidate = np.tanh(input_proj[2] + reset * state_proj[2])
        prev_state = state
        state = state + update * (candidate - state)
        yield _Step(prev_state, update, reset, state_proj[2], candidate, state)


def _compute_attention(
    heads: np.ndarray, inputs: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each step's attention weight and value, combining the outputs of both directions."""
    scores, values = np.moveaxis(heads[:, 0] + heads[::-1, 1], -1, 0)
    attention_mask = inputs[..., -1] > 0
    return softmax(np.where(attention_mask, scores, -1e30), axis=0), values
