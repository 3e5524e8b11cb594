"""A bidirectional GRU for per-byte classification, trained in NumPy.

The input is a byte matrix with one sequence per column, padded with ``PADDING``. The gates use
the hard sigmoid, which is ten times faster than the logistic sigmoid.
"""

from collections.abc import Iterable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

PADDING = 256

_UPDATE, _RESET, _CANDIDATE = range(3)
_BACKWARD = slice(None, None, -1)


class _StepCache(NamedTuple):
    """Activations from one time step, cached for backpropagation."""

    before: np.ndarray
    gates: np.ndarray
    recalled: np.ndarray
    candidate: np.ndarray


class _Direction(NamedTuple):
    """Weights for one direction. ``by_byte`` and ``by_state`` stack update, reset and candidate."""

    by_byte: np.ndarray
    by_state: np.ndarray
    readout: np.ndarray

    def states(
        self, inputs: np.ndarray, cache: list[_StepCache] | None = None
    ) -> np.ndarray:
        """Return the hidden state after each byte, appending activations to ``cache`` if given."""
        states = np.empty((*inputs.shape, len(self.readout)), dtype=self.readout.dtype)
        state = np.zeros_like(states[0])
        for x_t, next_state in zip(inputs, states):
            x_proj = self.by_byte.take(x_t, axis=1, mode="clip")
            h_proj = state @ self.by_state
            gates = (x_proj[:_CANDIDATE] + h_proj[:_CANDIDATE]).clip(0, 1)
            candidate = np.tanh(x_proj[_CANDIDATE] + gates[_RESET] * h_proj[_CANDIDATE])
            if cache is not None:
                cache.append(_StepCache(state, gates, h_proj[_CANDIDATE], candidate))
            state = np.add(state, gates[_UPDATE] * (candidate - state), out=next_state)
        return states

    def gradients(
        self,
        inputs: np.ndarray,
        states: np.ndarray,
        cache: list[_StepCache],
        d_logits: np.ndarray,
    ) -> "_Direction":
        """Backpropagate through time, given the loss gradient with respect to the logits."""
        d_states = d_logits @ self.readout.T
        d_x_proj = np.empty((3, *states.shape), dtype=states.dtype)
        d_by_state = np.zeros_like(self.by_state)
        d_next = 0
        for t, (prev_state, gates, h_proj, candidate) in reversed(
            list(enumerate(cache))
        ):
            d_state = d_states[t] + d_next
            d_x_proj_t = d_x_proj[:, t]
            d_x_proj_t[_CANDIDATE] = d_state * gates[_UPDATE] * (1 - candidate**2)
            d_x_proj_t[_UPDATE] = d_state * (candidate - prev_state)
            d_x_proj_t[_RESET] = d_x_proj_t[_CANDIDATE] * h_proj
            d_x_proj_t[:_CANDIDATE] *= (gates > 0) & (gates < 1)
            d_h_proj = d_x_proj_t.copy()
            d_h_proj[_CANDIDATE] *= gates[_RESET]
            d_by_state += prev_state.T @ d_h_proj
            d_next = d_state * (1 - gates[_UPDATE]) + (d_h_proj @ self.by_state.mT).sum(
                axis=0
            )

        d_by_byte = np.empty_like(self.by_byte)
        for gate, unit in np.ndindex(3, states.shape[-1]):
            d_unit = d_x_proj[gate, ..., unit].ravel()
            d_by_byte[gate, :, unit] = np.bincount(inputs.ravel(), d_unit, PADDING + 1)
        return _Direction(
            d_by_byte, d_by_state, np.tensordot(states, d_logits, ([0, 1], [0, 1]))
        )


@dataclass(frozen=True)
class ByteGru:
    """A bidirectional GRU with a linear output layer that gives class logits per position."""

    forward: _Direction
    backward: _Direction
    bias: np.ndarray

    @classmethod
    def untrained(
        cls,
        num_classes: int,
        hidden_size: int,
        rng: np.random.Generator,
        dtype: type = np.float32,
    ) -> "ByteGru":
        """Initialize a model with small random weights and ``hidden_size`` units per direction."""

        def init_direction() -> _Direction:
            by_byte = rng.normal(0, 0.1, (3, PADDING + 1, hidden_size))
            by_byte[_UPDATE] += np.linspace(0.15, 0.85, hidden_size)
            by_byte[_RESET] += 0.5
            # Saturate the update gate at 0 so that padding changes no state and gets no gradient.
            by_byte[_UPDATE, PADDING] = -1e4
            by_state = rng.normal(0, 0.1, (3, hidden_size, hidden_size))
            readout = rng.normal(0, 0.3, (hidden_size, num_classes))
            return _Direction(
                *(weights.astype(dtype) for weights in (by_byte, by_state, readout))
            )

        return cls(
            init_direction(), init_direction(), np.zeros(num_classes, dtype=dtype)
        )

    @property
    def weights(self) -> list[np.ndarray]:
        """All weight arrays, in the same order as ``gradients``."""
        return [*self.forward, *self.backward, self.bias]

    def probabilities(self, inputs: np.ndarray) -> np.ndarray:
        """Return class probabilities of shape ``(num_classes, *inputs.shape)``, 0 at padding."""
        fwd_states = self.forward.states(inputs)
        bwd_states = self.backward.states(inputs[_BACKWARD])
        return self._softmax(inputs, fwd_states, bwd_states)

    def gradients(self, inputs: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Return the gradients of the mean per-byte cross-entropy, given one label per sequence."""
        fwd_cache, bwd_cache = [], []
        fwd_states = self.forward.states(inputs, fwd_cache)
        bwd_states = self.backward.states(inputs[_BACKWARD], bwd_cache)
        mask = inputs != PADDING
        d_logits = np.moveaxis(
            self._softmax(inputs, fwd_states, bwd_states), 0, -1
        ).copy()
        d_logits[:, np.arange(len(labels)), labels] -= mask
        d_logits /= int(mask.sum())
        return [
            *self.forward.gradients(inputs, fwd_states, fwd_cache, d_logits),
            *self.backward.gradients(
                inputs[_BACKWARD], bwd_states, bwd_cache, d_logits[_BACKWARD]
            ),
            d_logits.sum(axis=(0, 1)),
        ]

    def train(self, batches: Iterable[tuple[np.ndarray, np.ndarray, float]]) -> None:
        """Take one Adam step for each ``(inputs, labels, learning_rate)`` batch."""
        first_moments = [np.zeros_like(weights) for weights in self.weights]
        second_moments = [np.zeros_like(weights) for weights in self.weights]
        for step, (inputs, labels, learning_rate) in enumerate(batches, start=1):
            learning_rate *= (1 - 0.99**step) ** 0.5 / (1 - 0.9**step)
            grads = self.gradients(inputs, labels)
            clip_divisor = max(
                1.0, sum(float((grad**2).sum()) for grad in grads) ** 0.5
            )
            for weights, grad, m, v in zip(
                self.weights, grads, first_moments, second_moments
            ):
                m += 0.1 * (grad / clip_divisor - m)
                v += 0.01 * ((grad / clip_divisor) ** 2 - v)
                weights -= learning_rate * m / (np.sqrt(v) + 1e-6)

    def _softmax(
        self, inputs: np.ndarray, fwd_states: np.ndarray, bwd_states: np.ndarray
    ) -> np.ndarray:
        logits = np.tensordot(self.forward.readout, fwd_states, (0, 2))
        logits += np.tensordot(self.backward.readout, bwd_states, (0, 2))[:, _BACKWARD]
        logits += self.bias[:, None, None]
        logits -= logits.max(axis=0)
        probs = np.exp(logits, out=logits)
        probs *= (inputs != PADDING) / probs.sum(axis=0)
        return probs
