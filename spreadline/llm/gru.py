"""A bidirectional GRU that predicts a class distribution for every byte.

Array axes, where present, are ordered by gate (update, reset, candidate), direction, sequence and
hidden unit. Each time step is vectorized over both directions and many equal-length sequences.
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np

PADDING = 256
"""The padding token for short sequences. It leaves the hidden state unchanged and has no label."""

_VOCAB_SIZE = 257
_CLOSED_GATE_LOGIT = -50.0


class Network(NamedTuple):
    """GRU weights. `inputs` has one row per gate, direction and token, which includes the bias."""

    inputs: np.ndarray
    recurrent: np.ndarray
    readout: np.ndarray
    bias: np.ndarray

    @classmethod
    def random(
        cls, units: int, num_classes: int, rng: np.random.Generator
    ) -> "Network":
        """Initialize a network with small random weights."""
        shapes = (
            (3, 2 * _VOCAB_SIZE, units),
            (3, 2, units, units),
            (2, num_classes, units),
            (num_classes, 1),
        )
        network = cls(
            *(0.15 * rng.standard_normal(shape, np.float32) for shape in shapes)
        )
        # Initialize update gates nearly closed, so long-range context is retained from the start.
        network.inputs[0] -= 1
        network.inputs[0, PADDING::_VOCAB_SIZE] = _CLOSED_GATE_LOGIT
        return network

    def probabilities(self, tokens: np.ndarray) -> np.ndarray:
        """Map tokens of shape (time, sequence) to probabilities of shape (class, time, sequence)."""
        return self._classify(self._states(_bidirectional_indices(tokens)), tokens)

    def gradients(self, tokens: np.ndarray, labels: np.ndarray) -> "Network":
        """Compute gradients of the mean per-byte cross-entropy by backpropagation through time."""
        indices = _bidirectional_indices(tokens)
        cache = []
        states = self._states(indices, cache)
        d_logits = self._classify(states, tokens)
        mask = tokens != PADDING
        d_logits -= (labels == np.arange(len(d_logits))[:, None, None]) & mask
        d_logits /= mask.sum()
        d_logits = np.stack([d_logits, d_logits[:, ::-1]]).reshape(2, len(d_logits), -1)
        d_outputs = (d_logits.swapaxes(1, 2) @ self.readout).reshape(states.shape)

        d_inputs = np.empty((len(tokens), 3, *states[:, 0].shape), states.dtype)
        d_recurrent = np.zeros_like(self.recurrent)
        d_state = 0
        for t in reversed(range(len(tokens))):
            prev_state, (update, reset, candidate), candidate_projection = cache[t]
            d_state = d_state + d_outputs[:, t]
            d_gates = d_inputs[t]
            d_gates[0] = d_state * (candidate - prev_state) * 2 * update * (1 - update)
            d_gates[2] = d_state * update * (1 - candidate**2)
            d_gates[1] = d_gates[2] * candidate_projection * 2 * reset * (1 - reset)
            d_projections = d_gates.copy()
            d_projections[2] *= reset
            d_recurrent += prev_state.swapaxes(1, 2) @ d_projections
            d_state_via_gates = (d_projections @ self.recurrent.swapaxes(2, 3)).sum(
                axis=0
            )
            d_state = d_state * (1 - update) + d_state_via_gates

        unit_grads = d_inputs.transpose(1, 4, 0, 2, 3).reshape(-1, indices.size)
        token_grads = [
            np.bincount(indices.ravel(), grad, 2 * _VOCAB_SIZE) for grad in unit_grads
        ]
        return Network(
            np.reshape(token_grads, (3, -1, 2 * _VOCAB_SIZE)).swapaxes(1, 2),
            d_recurrent,
            d_logits @ states.reshape(2, -1, states.shape[-1]),
            d_logits[0].sum(axis=1, keepdims=True),
        )

    def _states(self, indices: np.ndarray, cache: list | None = None) -> np.ndarray:
        """Return each direction's hidden state after every step, in its own processing order."""
        seq_len, _, batch_size = indices.shape
        states = np.empty(
            (2, seq_len, batch_size, self.inputs.shape[-1]), self.inputs.dtype
        )
        state = np.zeros_like(states[:, 0])
        for t, step_indices in enumerate(indices):
            gates = self.inputs.take(step_indices, axis=1)
            projections = state @ self.recurrent
            # (1 + tanh x) / 2 equals sigmoid(2x) and is faster to compute in NumPy.
            sigmoid_gates, candidate = gates[:2], gates[2]
            sigmoid_gates += projections[:2]
            np.tanh(sigmoid_gates, out=sigmoid_gates)
            sigmoid_gates += 1
            sigmoid_gates *= 0.5
            candidate += gates[1] * projections[2]
            np.tanh(candidate, out=candidate)
            if cache is not None:
                cache.append((state, gates, projections[2]))
            states[:, t] = state = state + gates[0] * (candidate - state)
        return states

    def _classify(self, states: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        logits = self.readout @ states.reshape(2, -1, states.shape[-1]).swapaxes(1, 2)
        forward, backward = logits.reshape(2, -1, *tokens.shape)
        scores = forward + backward[:, ::-1]
        scores += self.bias[:, None]
        scores -= scores.max(axis=0)
        np.exp(scores, out=scores)
        scores *= (tokens != PADDING) / scores.sum(axis=0)
        return scores


def train(
    network: Network,
    next_batch: Callable[[], tuple[np.ndarray, np.ndarray]],
    steps: int,
    learning_rate: float = 0.05,
) -> None:
    """Train the network in place using Adam, gradient clipping and linear learning rate decay."""
    first_moments = [np.zeros_like(weights) for weights in network]
    second_moments = [np.zeros_like(weights) for weights in network]
    for step in range(1, steps + 1):
        gradients = network.gradients(*next_batch())
        clip_divisor = max(
            1.0, np.sqrt(sum((gradient**2).sum() for gradient in gradients))
        )
        step_size = (
            learning_rate
            * (1 - (step - 1) / steps)
            * np.sqrt(1 - 0.99**step)
            / (1 - 0.9**step)
        )
        for weights, gradient, m, v in zip(
            network, gradients, first_moments, second_moments
        ):
            m += 0.1 * (gradient / clip_divisor - m)
            v += 0.01 * ((gradient / clip_divisor) ** 2 - v)
            weights -= step_size * m / (np.sqrt(v) + 1e-7)


def _bidirectional_indices(tokens: np.ndarray) -> np.ndarray:
    """Return the row indices into `inputs` for each time step and direction."""
    return np.stack([tokens, tokens[::-1] + _VOCAB_SIZE], axis=1).astype(np.intp)
