"""A small bidirectional GRU that classifies every byte in a window."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np

# Input id used to pad a window past the end of its text.
PADDING_ID = 256

_VOCAB_SIZE = PADDING_ID + 1
_MOMENT_DECAY = 0.9
_SQUARE_DECAY = 0.99
_GRADIENT_LIMIT = 1.0


class GruWeights(NamedTuple):
    """GRU parameters. Axes of size 3 index update gate, reset gate and candidate; axes of size 2 index direction.

    ``embedding`` is (3, 2 * vocab_size, hidden) and includes the biases, ``recurrent`` is (3, 2, hidden, hidden),
    ``readout`` is (2, classes, hidden) and ``bias`` is (classes, 1). The gates use a hard sigmoid, which costs
    a tenth as much as the logistic sigmoid.
    """

    embedding: np.ndarray
    recurrent: np.ndarray
    readout: np.ndarray
    bias: np.ndarray


class _GruStep(NamedTuple):
    previous: np.ndarray
    gates: np.ndarray
    carried: np.ndarray
    candidate: np.ndarray
    state: np.ndarray


def init_network(
    n_classes: int, hidden_size: int, rng: np.random.Generator
) -> GruWeights:
    """Initialize random weights, with gate activations centered on 0.5."""
    embedding = rng.normal(0, 0.1, (3, 2 * _VOCAB_SIZE, hidden_size))
    embedding[:2] += 0.5
    recurrent = rng.normal(0, 0.2 / hidden_size**0.5, (3, 2, hidden_size, hidden_size))
    readout = rng.normal(0, 1 / hidden_size**0.5, (2, n_classes, hidden_size))
    return GruWeights(
        *(
            w.astype(np.float32)
            for w in (embedding, recurrent, readout, np.zeros((n_classes, 1)))
        )
    )


def predict_position_probabilities(
    network: GruWeights, windows: np.ndarray
) -> np.ndarray:
    """Map inputs of shape (window, position) to probabilities of shape (position, class, window), zero at padding."""
    states = np.stack(
        [step.state for step in _forward_pass(network, _bidirectional_inputs(windows))]
    )
    return _class_probabilities(network, states) * (windows.T != PADDING_ID)[:, None]


def loss_and_gradient(
    network: GruWeights, windows: np.ndarray, labels: np.ndarray
) -> tuple[float, GruWeights]:
    """Compute the mean cross-entropy loss and its gradient using backpropagation through time.

    Every non-padding position is scored against its window's label.
    """
    inputs = _bidirectional_inputs(windows)
    steps = list(_forward_pass(network, inputs))
    states = np.stack([step.state for step in steps])
    loss_weights = (windows.T != PADDING_ID).astype(states.dtype)
    loss_weights /= loss_weights.sum()
    d_logits = _class_probabilities(network, states)
    batch_indices = np.arange(len(windows))
    loss = -(np.log(d_logits[:, labels, batch_indices] + 1e-12) * loss_weights).sum()
    d_logits[:, labels, batch_indices] -= 1
    d_logits *= loss_weights[:, None]
    d_direction_logits = np.stack([d_logits, d_logits[::-1]], axis=1)
    d_outputs = d_direction_logits.mT @ network.readout

    d_inputs = np.empty((3, *states.shape), states.dtype)
    d_recurrent = np.zeros_like(network.recurrent)
    d_state = np.zeros_like(states[0])
    for t, (prev_state, gates, hidden_proj, candidate, _) in reversed(
        list(enumerate(steps))
    ):
        d_state = d_state + d_outputs[t]
        d_preactivations = d_inputs[:, t]
        d_preactivations[2] = d_state * gates[0] * (1 - candidate * candidate)
        d_preactivations[0], d_preactivations[1] = (
            d_state * (candidate - prev_state),
            d_preactivations[2] * hidden_proj,
        )
        d_preactivations[:2] *= (gates > 0) & (gates < 1)
        d_hidden_proj = d_preactivations.copy()
        d_hidden_proj[2] *= gates[1]
        d_recurrent += prev_state.mT @ d_hidden_proj
        d_state = d_state * (1 - gates[0]) + (d_hidden_proj @ network.recurrent.mT).sum(
            0
        )

    hidden_size = states.shape[-1]
    flat_indices = (inputs[..., None] * hidden_size + np.arange(hidden_size)).ravel()
    d_embedding = np.stack(
        [
            np.bincount(flat_indices, grad.ravel(), network.embedding[0].size)
            for grad in d_inputs
        ]
    )
    d_readout = (d_direction_logits @ states).sum(0)
    d_bias = d_logits.sum((0, 2))[:, None]
    return float(loss), GruWeights(
        d_embedding.reshape(network.embedding.shape), d_recurrent, d_readout, d_bias
    )


def train(
    network: GruWeights,
    batches: Iterable[tuple[np.ndarray, np.ndarray]],
    lr_schedule: Iterable[float],
) -> None:
    """Update the weights in place using Adam with gradient clipping, one step per batch of windows and labels."""
    first_moments, second_moments = (
        [np.zeros_like(w) for w in network] for _ in range(2)
    )
    for step, (lr, (windows, labels)) in enumerate(zip(lr_schedule, batches), 1):
        _, grads = loss_and_gradient(network, windows, labels)
        clip_divisor = max(
            1.0, np.sqrt(sum(np.square(g).sum() for g in grads)) / _GRADIENT_LIMIT
        )
        bias_corrected_lr = (
            lr * (1 - _SQUARE_DECAY**step) ** 0.5 / (1 - _MOMENT_DECAY**step)
        )
        for weights, grad, first_moment, second_moment in zip(
            network, grads, first_moments, second_moments
        ):
            first_moment += (1 - _MOMENT_DECAY) * (grad / clip_divisor - first_moment)
            second_moment += (1 - _SQUARE_DECAY) * (
                np.square(grad / clip_divisor) - second_moment
            )
            weights -= (
                bias_corrected_lr * first_moment / (np.sqrt(second_moment) + 1e-7)
            )


def _bidirectional_inputs(windows: np.ndarray) -> np.ndarray:
    """Return embedding indices of shape (time, direction, window)."""
    forward = windows.T.astype(np.intp, order="C")
    return np.stack([forward, forward[::-1] + _VOCAB_SIZE], axis=1)


def _forward_pass(network: GruWeights, inputs: np.ndarray) -> Iterator[_GruStep]:
    state = np.zeros(
        (*inputs.shape[1:], network.recurrent.shape[-1]), network.recurrent.dtype
    )
    for input_ids in inputs:
        preactivations = network.embedding.take(input_ids, axis=1)
        hidden_proj = state @ network.recurrent
        gates = preactivations[:2]
        candidate = preactivations[2]
        gates += hidden_proj[:2]
        gates.clip(0, 1, out=gates)
        candidate += gates[1] * hidden_proj[2]
        np.tanh(candidate, out=candidate)
        prev_state = state
        state = state + gates[0] * (candidate - state)
        yield _GruStep(prev_state, gates, hidden_proj[2], candidate, state)


def _class_probabilities(network: GruWeights, states: np.ndarray) -> np.ndarray:
    direction_logits = network.readout @ states.mT
    logits = direction_logits[:, 0] + direction_logits[::-1, 1] + network.bias
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)
