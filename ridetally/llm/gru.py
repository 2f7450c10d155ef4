"""A small bidirectional gated recurrent unit (GRU) network for byte-level sequence labelling.

The gates use hard sigmoid and the candidate state uses softsign. These train like sigmoid and tanh
at a fraction of the cost, which matters when every byte of a corpus is processed in both directions.
Inputs have shape (time, sequence), so each time step is one matrix product for the whole batch.
"""

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np

_DIRECTIONS = (slice(None), slice(None, None, -1))


class ByteNetwork(NamedTuple):
    """GRU weights, indexed by direction and then by update gate, reset gate and candidate state."""

    embedding: np.ndarray
    recurrence: np.ndarray
    readout: np.ndarray
    bias: np.ndarray

    @classmethod
    def initial(
        cls, hidden_size: int, num_classes: int, rng: np.random.Generator
    ) -> "ByteNetwork":
        """Initialize a network with small random weights and gate activations near 0.5."""
        embedding = rng.normal(0, 0.1, (2, 3, 256, hidden_size))
        embedding[:, :2] += 0.5
        recurrence = rng.normal(
            0, 0.3 / np.sqrt(hidden_size), (2, 3, hidden_size, hidden_size)
        )
        readout = rng.normal(0, 1, (2, num_classes, hidden_size))
        weights = embedding, recurrence, readout, np.zeros(num_classes)
        return cls(*(weight.astype(np.float32) for weight in weights))

    def probabilities(self, byte_ids: np.ndarray) -> np.ndarray:
        """Return the class probabilities at each position, with shape (class, time, sequence)."""
        states = [
            self._scan(direction, byte_ids[order])[1:][order]
            for direction, order in enumerate(_DIRECTIONS)
        ]
        return self._softmax(states).reshape(-1, *byte_ids.shape)

    def gradients(
        self, byte_ids: np.ndarray, labels: np.ndarray, mask: np.ndarray
    ) -> tuple[float, "ByteNetwork"]:
        """Return the mean cross-entropy loss over positions selected by `mask`, and its gradients."""
        caches = [], []
        scans = [
            self._scan(direction, byte_ids[order], caches[direction])
            for direction, order in enumerate(_DIRECTIONS)
        ]
        states = [scan[1:][order] for scan, order in zip(scans, _DIRECTIONS)]
        error = self._softmax(states)
        target_indices = np.tile(labels, len(byte_ids)), np.arange(byte_ids.size)
        loss_weights = (mask / mask.sum()).ravel().astype(error.dtype)
        loss = -float(np.log(error[target_indices] + 1e-12) @ loss_weights)
        error[target_indices] -= 1
        error *= loss_weights
        grads = ByteNetwork(*(np.zeros_like(weights) for weights in self))
        grads.bias[:] = error.sum(axis=1)
        for direction, order in enumerate(_DIRECTIONS):
            grads.readout[direction] = error @ states[direction].reshape(
                byte_ids.size, -1
            )
            d_outputs = (error.T @ self.readout[direction]).reshape(
                states[direction].shape
            )[order]
            self._back_through_time(
                direction,
                byte_ids[order],
                scans[direction],
                caches[direction],
                d_outputs,
                grads,
            )
        return loss, grads

    def _scan(
        self, direction: int, byte_ids: np.ndarray, cache: list | None = None
    ) -> np.ndarray:
        """Return the initial zero state followed by the hidden state after each time step."""
        embedding = self.embedding[direction]
        recurrence = self.recurrence[direction]
        states = np.zeros(
            (len(byte_ids) + 1, byte_ids.shape[1], embedding.shape[-1]), embedding.dtype
        )
        for step_ids, state, next_state in zip(byte_ids, states, states[1:]):
            units = embedding.take(step_ids, axis=1, mode="clip")
            hidden_proj = state @ recurrence
            gates, candidate = units[:2], units[2]
            gates += hidden_proj[:2]
            gates.clip(0, 1, out=gates)
            candidate += gates[1] * hidden_proj[2]
            candidate /= 1 + np.abs(candidate)
            np.subtract(candidate, state, out=next_state)
            next_state *= gates[0]
            next_state += state
            if cache is not None:
                cache.append((*units, hidden_proj[2]))
        return states

    def _softmax(self, states: list[np.ndarray]) -> np.ndarray:
        forward, backward = (
            hidden.reshape(-1, hidden.shape[-1]).T for hidden in states
        )
        scores = self.readout[0] @ forward
        scores += self.readout[1] @ backward
        scores += self.bias[:, None]
        scores -= scores.max(axis=0)
        np.exp(scores, out=scores)
        scores /= scores.sum(axis=0)
        return scores

    def _back_through_time(
        self,
        direction: int,
        byte_ids: np.ndarray,
        states: np.ndarray,
        cache: list,
        d_outputs: np.ndarray,
        grads: "ByteNetwork",
    ) -> None:
        recurrence_t = self.recurrence[direction].transpose(0, 2, 1)
        d_units = np.zeros((3, *d_outputs.shape), d_outputs.dtype)
        d_state = np.zeros_like(d_outputs[0])
        for t in reversed(range(len(byte_ids))):
            update, reset, candidate, hidden_proj = cache[t]
            d_state += d_outputs[t]
            d_candidate = d_state * update * (1 - np.abs(candidate)) ** 2
            d_update = d_state * (candidate - states[t]) * ((update > 0) & (update < 1))
            d_reset = d_candidate * hidden_proj * ((reset > 0) & (reset < 1))
            d_units[:, t] = d_update, d_reset, d_candidate
            d_hidden_proj = np.array([d_update, d_reset, d_candidate * reset])
            grads.recurrence[direction] += states[t].T @ d_hidden_proj
            d_state = d_state * (1 - update) + (d_hidden_proj @ recurrence_t).sum(
                axis=0
            )
        one_hot = np.arange(256)[:, None] == byte_ids.ravel()
        grads.embedding[direction] = one_hot.astype(d_units.dtype) @ d_units.reshape(
            3, byte_ids.size, -1
        )


def train(
    network: ByteNetwork,
    batches: Iterable[tuple[np.ndarray, np.ndarray, np.ndarray]],
    learning_rates: Iterable[float],
) -> None:
    """Update the weights in place with Adam, taking one step per batch and learning rate."""
    first_moments, second_moments = (
        [np.zeros_like(weights) for weights in network] for _ in range(2)
    )
    for step, (lr, batch) in enumerate(zip(learning_rates, batches), start=1):
        _, grads = network.gradients(*batch)
        norm = max(1.0, np.sqrt(sum(float((grad**2).sum()) for grad in grads)))
        for weights, grad, m, v in zip(network, grads, first_moments, second_moments):
            m += 0.1 * (grad / norm - m)
            v += 0.01 * ((grad / norm) ** 2 - v)
            weights -= lr * m / (1 - 0.9**step) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
