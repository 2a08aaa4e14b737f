"""A NumPy bidirectional LSTM that outputs one logit per sequence item.

Variable-length sequences are packed instead of padded: they are sorted longest first, and each time step processes
only those still active. The first axis of the weights and states is the direction.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from fourleaf.llm.texts import lengths_to_offsets, offsets_to_row_indices, places

_BATCH_SIZE = 24
_LEARNING_RATE = 0.02
_WEIGHT_DECAY = 0.01


class Weights(NamedTuple):
    """LSTM parameters. Gate order is input, forget, output, candidate. `direct` is an input-to-logit skip connection."""

    inputs: np.ndarray
    recurrent: np.ndarray
    biases: np.ndarray
    outputs: np.ndarray
    direct: np.ndarray


class _ForwardCache(NamedTuple):
    """Forward pass activations in packed order. `items` maps packed positions to input rows for each direction."""

    items: np.ndarray
    steps: list[slice]
    gates: np.ndarray
    cells: np.ndarray
    states: np.ndarray
    logits: np.ndarray


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2


def _forward(
    weights: Weights, features: np.ndarray, offsets: np.ndarray
) -> _ForwardCache:
    sequence_ids = offsets_to_row_indices(offsets)
    positions = places(offsets)
    lengths = np.diff(offsets)
    forward_order = np.lexsort((-lengths[sequence_ids], positions))
    item_indices = np.stack(
        [forward_order, (offsets[sequence_ids + 1] - 1 - positions)[forward_order]]
    )
    steps = [
        slice(*bounds)
        for bounds in pairwise(lengths_to_offsets(np.bincount(positions)).tolist())
    ]

    hidden_size = weights.recurrent.shape[1]
    gates = (features[item_indices] @ weights.inputs + weights.biases).reshape(
        2, len(features), 4, hidden_size
    )
    cells, states = np.zeros((2, 2, len(features), hidden_size), features.dtype)
    cell = state = np.zeros((2, len(lengths), hidden_size), features.dtype)
    for step in steps:
        gate = gates[:, step]
        num_active = step.stop - step.start
        gate += (state[:, :num_active] @ weights.recurrent).reshape(gate.shape)
        gate[:, :, :3], gate[:, :, 3] = _sigmoid(gate[:, :, :3]), np.tanh(gate[:, :, 3])
        cells[:, step] = cell = (
            gate[:, :, 1] * cell[:, :num_active] + gate[:, :, 0] * gate[:, :, 3]
        )
        states[:, step] = state = gate[:, :, 2] * np.tanh(cell)
    logits = features @ weights.direct + np.bincount(
        item_indices.ravel(), (states @ weights.outputs).ravel()
    )
    return _ForwardCache(item_indices, steps, gates, cells, states, logits)


def logits(weights: Weights, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the logit of each item, conditioned on its whole sequence."""
    return _forward(weights, features, offsets).logits


def compute_gradients(
    weights: Weights, features: np.ndarray, offsets: np.ndarray, labels: np.ndarray
) -> Weights:
    """Compute the gradient of the mean cross-entropy loss using backpropagation through time."""
    item_indices, steps, gates, cells, states, scores = _forward(
        weights, features, offsets
    )
    grad_logits = ((_sigmoid(scores) - labels) / len(labels)).astype(features.dtype)
    prev_cells, prev_states = np.zeros((2, *cells.shape), features.dtype)
    prev_steps = [
        slice(prev_step.start, prev_step.start + step.stop - step.start)
        for prev_step, step in pairwise(steps)
    ]
    for prev_step, step in zip(prev_steps, steps[1:]):
        prev_cells[:, step], prev_states[:, step] = (
            cells[:, prev_step],
            states[:, prev_step],
        )

    input_gate, forget_gate, output_gate, candidate = np.moveaxis(gates, 2, 0)
    tanh_cells = np.tanh(cells)
    local_grads = np.stack([candidate, prev_cells, tanh_cells, input_gate], axis=2)
    local_grads *= np.concatenate(
        [gates[:, :, :3] * (1 - gates[:, :, :3]), 1 - gates[:, :, 3:] ** 2], axis=2
    )
    grad_states = grad_logits[item_indices][:, :, None] * weights.outputs.transpose(
        0, 2, 1
    )
    grad_cells = np.zeros_like(cells)
    dstate_dcell = output_gate * (1 - tanh_cells**2)
    grad_gates = local_grads.reshape(2, len(features), -1)
    for prev_step, step in reversed(list(zip([None, *prev_steps], steps))):
        grad_cell = grad_cells[:, step] + grad_states[:, step] * dstate_dcell[:, step]
        grad_gates[:, step] *= np.concatenate(
            [grad_cell, grad_cell, grad_states[:, step], grad_cell], axis=2
        )
        if prev_step:
            grad_states[:, prev_step] += grad_gates[
                :, step
            ] @ weights.recurrent.transpose(0, 2, 1)
            grad_cells[:, prev_step] = grad_cell * forget_gate[:, step]
    return Weights(
        features[item_indices].transpose(0, 2, 1) @ grad_gates,
        prev_states.transpose(0, 2, 1) @ grad_gates,
        grad_gates.sum(axis=1, keepdims=True),
        states.transpose(0, 2, 1) @ grad_logits[item_indices][:, :, None],
        grad_logits @ features,
    )


def init_weights(
    input_size: int, hidden_size: int, rng: np.random.Generator
) -> Weights:
    """Initialise small random weights, adding 1 to the forget gate biases."""
    shapes = (
        (2, input_size, 4 * hidden_size),
        (2, hidden_size, 4 * hidden_size),
        (2, 1, 4 * hidden_size),
        (2, hidden_size, 1),
        (input_size,),
    )
    weights = Weights(
        *(rng.normal(0, 0.1, shape).astype(np.float32) for shape in shapes)
    )
    weights.biases[:, :, hidden_size : 2 * hidden_size] += 1
    return weights


def train(
    sequences: Sequence[np.ndarray],
    labels: Sequence[np.ndarray],
    hidden_size: int = 24,
    epochs: int = 12,
) -> Weights:
    """Train using AdamW with linear learning rate decay, on batches bucketed by sequence length."""
    rng = np.random.default_rng(0)
    weights = init_weights(sequences[0].shape[1], hidden_size, rng)
    first_moments, second_moments = (
        [np.zeros_like(param) for param in weights] for _ in range(2)
    )
    lengths = np.array(list(map(len, sequences)))
    batches = []
    for _ in range(epochs):
        length_buckets = np.array_split(
            np.argsort(lengths * rng.uniform(1, 3, len(lengths))),
            -(-len(lengths) // _BATCH_SIZE),
        )
        batches += [length_buckets[i] for i in rng.permutation(len(length_buckets))]
    for step, batch in enumerate(batches, 1):
        features, targets = (
            np.concatenate([arrays[i] for i in batch]) for arrays in (sequences, labels)
        )
        learning_rate = _LEARNING_RATE * (1 - (step - 1) / len(batches))
        for param, grad, m, v in zip(
            weights,
            compute_gradients(
                weights, features, lengths_to_offsets(lengths[batch]), targets
            ),
            first_moments,
            second_moments,
        ):
            m += 0.1 * (grad - m)
            v += 0.01 * (grad**2 - v)
            param -= learning_rate * (
                m / (1 - 0.9**step) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
                + _WEIGHT_DECAY * param
            )
    return weights
