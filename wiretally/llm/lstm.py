"""A bidirectional LSTM in NumPy for binary sequence labelling.

Sequences are packed without padding or truncation. They are processed in time-major order, longest
first, so the active sequences at each timestep are a prefix of those at the previous one.
"""

from collections.abc import Iterable

import numpy as np

from wiretally.llm.ragged import lengths_to_offsets, spread


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def _timestep_indices(lengths: np.ndarray) -> list[list[np.ndarray]]:
    """Return the row indices at each timestep, for the forward and reverse directions."""
    longest_first = np.argsort(-lengths, kind="stable")
    offsets = lengths_to_offsets(lengths)
    first_rows = offsets[longest_first]
    last_rows = offsets[longest_first + 1] - 1
    batch_sizes = np.bincount(lengths, minlength=1)[:0:-1].cumsum()[::-1]
    return [
        [first_rows[:count] + step for step, count in enumerate(batch_sizes)],
        [last_rows[:count] - step for step, count in enumerate(batch_sizes)],
    ]


class BiLstm:
    """Single-layer bidirectional LSTM with a logistic output over the hidden states of both directions."""

    def __init__(self, n_features: int, n_hidden: int, rng: np.random.Generator):
        def init_weights(*shape: int) -> np.ndarray:
            return rng.normal(0, 0.1, shape).astype(np.float32)

        self.n_hidden = n_hidden
        # The first axis is the direction. The gate order is input, forget, output, candidate.
        self.weights = {
            "input": init_weights(2, n_features, 4 * n_hidden),
            "recurrent": init_weights(2, n_hidden, 4 * n_hidden),
            "bias": np.tile(np.repeat(np.float32([0, 1, 0, 0]), n_hidden), (2, 1)),
            "output": init_weights(2, n_hidden),
        }

    def logits(self, features: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the logit for each row of `features`, which holds concatenated sequences of the given `lengths`."""
        return sum(
            self._read(features, direction, timesteps)
            @ self.weights["output"][direction]
            for direction, timesteps in enumerate(_timestep_indices(lengths))
        )

    def gradients(
        self, features: np.ndarray, lengths: np.ndarray, labels: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Compute gradients of the mean cross-entropy loss using backpropagation through time."""
        caches: list[list] = [[], []]
        states = [
            self._read(features, direction, rows, caches[direction])
            for direction, rows in enumerate(_timestep_indices(lengths))
        ]
        logits = sum(
            state @ output_weights
            for state, output_weights in zip(states, self.weights["output"])
        )
        d_logits = (_sigmoid(logits) - labels) / len(labels)
        direction_grads = [
            self._unwind(features, direction, caches[direction], d_logits)
            for direction in (0, 1)
        ]
        stacked_grads = {
            name: np.stack([grads[name] for grads in direction_grads])
            for name in direction_grads[0]
        }
        return stacked_grads | {
            "output": np.stack([d_logits @ state for state in states])
        }

    def train(
        self,
        features: np.ndarray,
        lengths: np.ndarray,
        labels: np.ndarray,
        batches: Iterable[np.ndarray],
    ) -> None:
        """Run one AdamW step per batch of sequence indices, decaying the learning rate linearly to zero."""
        batches = list(batches)
        offsets = lengths_to_offsets(lengths)
        exp_avg, exp_avg_sq = (
            {name: np.zeros_like(value) for name, value in self.weights.items()}
            for _ in range(2)
        )
        for step, batch in enumerate(batches, 1):
            rows = spread(offsets[batch], lengths[batch])
            lr = (
                0.02
                * (1 - (step - 1) / len(batches))
                * (1 - 0.99**step) ** 0.5
                / (1 - 0.9**step)
            )
            for name, gradient in self.gradients(
                features[rows], lengths[batch], labels[rows]
            ).items():
                exp_avg[name] += 0.1 * (gradient - exp_avg[name])
                exp_avg_sq[name] += 0.01 * (gradient**2 - exp_avg_sq[name])
                self.weights[name] -= lr * (
                    exp_avg[name] / (np.sqrt(exp_avg_sq[name]) + 1e-7)
                    + 0.05 * self.weights[name]
                )

    def _read(
        self,
        features: np.ndarray,
        direction: int,
        timesteps: list[np.ndarray],
        cache: list | None = None,
    ) -> np.ndarray:
        size = self.n_hidden
        inputs = (
            features @ self.weights["input"][direction]
            + self.weights["bias"][direction]
        )
        states = np.empty((len(features), size), inputs.dtype)
        hidden = cell = np.zeros(
            (len(timesteps[0]) if timesteps else 0, size), inputs.dtype
        )
        for rows in timesteps:
            prev_hidden = hidden[: len(rows)]
            prev_cell = cell[: len(rows)]
            preacts = inputs[rows] + prev_hidden @ self.weights["recurrent"][direction]
            gates = _sigmoid(preacts[:, :-size])
            candidate = np.tanh(preacts[:, -size:])
            cell = gates[:, :size] * candidate + gates[:, size:-size] * prev_cell
            tanh_cell = np.tanh(cell)
            states[rows] = hidden = gates[:, -size:] * tanh_cell
            if cache is not None:
                cache.append(
                    (rows, prev_hidden, prev_cell, gates, candidate, tanh_cell)
                )
        return states

    def _unwind(
        self, features: np.ndarray, direction: int, cache: list, d_logits: np.ndarray
    ) -> dict[str, np.ndarray]:
        size = self.n_hidden
        d_states = np.outer(d_logits, self.weights["output"][direction])
        d_preacts = np.empty((len(features), 4 * size), d_logits.dtype)
        prev_states = np.empty_like(d_states)
        d_hidden_next, d_cell_next = np.zeros(
            (2, len(cache[0][0]), size), d_logits.dtype
        )
        for rows, prev_hidden, prev_cell, gates, candidate, tanh_cell in reversed(
            cache
        ):
            d_hidden = d_hidden_next[: len(rows)] + d_states[rows]
            d_cell = d_cell_next[: len(rows)] + d_hidden * gates[:, -size:] * (
                1 - tanh_cell**2
            )
            d_gates = (
                np.hstack(
                    [d_cell * candidate, d_cell * prev_cell, d_hidden * tanh_cell]
                )
                * gates
                * (1 - gates)
            )
            d_preacts[rows] = d_step_preacts = np.hstack(
                [d_gates, d_cell * gates[:, :size] * (1 - candidate**2)]
            )
            prev_states[rows] = prev_hidden
            d_hidden_next[: len(rows)] = (
                d_step_preacts @ self.weights["recurrent"][direction].T
            )
            d_cell_next[: len(rows)] = d_cell * gates[:, size:-size]
        return {
            "input": features.T @ d_preacts,
            "recurrent": prev_states.T @ d_preacts,
            "bias": d_preacts.sum(axis=0),
        }
