"""A bidirectional LSTM in NumPy that gives every item of a sequence a logit.

A batch is the items of all its sequences in a row, with the sequences' lengths. Step t works on
the t-th item of all sequences that are long enough, so nothing is padded. The first axis of the
recurrent weights and states is the direction.
"""

from collections.abc import Sequence
from itertools import pairwise

import numpy as np

from listweave.llm.learning import Adam, Weights, sigmoid


def init_weights(features: int, width: int, chance: np.random.Generator) -> Weights:
    """Random weights. The gates are stacked as input, forget, output and candidate."""

    def drawn(*shape: int) -> np.ndarray:
        return (chance.standard_normal(shape) / np.sqrt(shape[-2])).astype(np.float32)

    gate_bias = np.zeros((2, 1, 4 * width), np.float32)
    gate_bias[..., width : 2 * width] = 1
    return {
        "embed": drawn(features, width),
        "embed_bias": np.zeros(width, np.float32),
        "input": drawn(2, width, 4 * width),
        "recurrent": drawn(2, width, 4 * width),
        "gate_bias": gate_bias,
        "output": drawn(3 * width, 1)[:, 0],
        "output_bias": np.zeros(1, np.float32),
    }


class ForwardPass:
    """One run over a batch: its ``logits``, and what is needed to work out ``gradients``."""

    def __init__(
        self, weights: Weights, items: np.ndarray, lengths: Sequence[int]
    ) -> None:
        self._weights = weights
        self._items = items.astype(weights["embed"].dtype)
        self._schedule(np.asarray(lengths, np.int64))
        self._embedded = np.maximum(
            self._items @ weights["embed"] + weights["embed_bias"], 0
        )
        self._recur(len(lengths))
        states = np.empty_like(self._states)
        states[[[0], [1]], self._rows] = self._states
        self._context = np.hstack([self._embedded, *states])
        self.logits = self._context @ weights["output"] + weights["output_bias"]

    def _schedule(self, lengths: np.ndarray) -> None:
        """Order the items by step and, within a step, by their sequences from long to short."""
        own_length = np.repeat(lengths, lengths)
        step = np.arange(lengths.sum()) - np.repeat(
            np.cumsum(lengths) - lengths, lengths
        )
        forward = np.lexsort((-own_length, step))
        self._rows = np.stack([forward, forward + (own_length - 1 - 2 * step)[forward]])
        self._steps = list(pairwise([0, *np.cumsum(np.bincount(step)).tolist()]))

    def _recur(self, sequences: int) -> None:
        weights = self._weights
        width = self._embedded.shape[1]
        sums = self._embedded[self._rows] @ weights["input"] + weights["gate_bias"]
        self._gates = sums.reshape(2, -1, 4, width)
        self._states, self._squashed, self._last_states, self._last_cells = np.empty(
            (4, 2, len(self._items), width), sums.dtype
        )
        state = cell = np.zeros((2, sequences, width), sums.dtype)
        for start, stop in self._steps:
            state = state[:, : stop - start]
            cell = cell[:, : stop - start]
            self._last_states[:, start:stop], self._last_cells[:, start:stop] = (
                state,
                cell,
            )
            sums[:, start:stop] += state @ weights["recurrent"]
            gates = self._gates[:, start:stop]
            gates[:, :, :3], gates[:, :, 3] = sigmoid(gates[:, :, :3]), np.tanh(
                gates[:, :, 3]
            )
            cell = gates[:, :, 1] * cell + gates[:, :, 0] * gates[:, :, 3]
            self._squashed[:, start:stop] = squashed = np.tanh(cell)
            self._states[:, start:stop] = state = gates[:, :, 2] * squashed

    def _back_through_time(self, by_state: np.ndarray) -> np.ndarray:
        """The loss's gradient by the gates' sums, from that by the states alone."""
        admit, keep, show, candidate = np.moveaxis(self._gates, 2, 0)
        slopes = self._gates * (1 - self._gates)
        slopes[:, :, 3] = 1 - candidate**2
        slopes *= np.stack([candidate, self._last_cells, self._squashed, admit], axis=2)
        cell_to_state = show * (1 - self._squashed**2)
        by_cell = np.zeros_like(by_state)
        by_sums = slopes.reshape(2, len(self._items), -1)
        backwards = self._weights["recurrent"].transpose(0, 2, 1)
        for number, (start, stop) in reversed(list(enumerate(self._steps))):
            now = np.s_[:, start:stop]
            cell = by_cell[now] + by_state[now] * cell_to_state[now]
            slopes[now] *= np.stack([cell, cell, by_state[now], cell], axis=2)
            if number:
                first = self._steps[number - 1][0]
                earlier = np.s_[:, first : first + stop - start]
                by_state[earlier] += by_sums[now] @ backwards
                by_cell[earlier] = cell * keep[now]
        return by_sums

    def gradients(self, labels: np.ndarray) -> Weights:
        """The gradients of the mean logistic loss."""
        weights = self._weights
        by_logit = ((sigmoid(self.logits) - labels) / len(labels)).astype(
            self.logits.dtype
        )
        by_embedded, *by_states = np.hsplit(np.outer(by_logit, weights["output"]), 3)
        by_sums = self._back_through_time(np.stack(by_states)[[[0], [1]], self._rows])
        by_inputs = by_sums @ weights["input"].transpose(0, 2, 1)
        for rows, part in zip(self._rows, by_inputs, strict=True):
            by_embedded[rows] += part
        by_embedded = by_embedded * (self._embedded > 0)
        return {
            "embed": self._items.T @ by_embedded,
            "embed_bias": by_embedded.sum(axis=0),
            "input": self._embedded[self._rows].transpose(0, 2, 1) @ by_sums,
            "recurrent": self._last_states.transpose(0, 2, 1) @ by_sums,
            "gate_bias": by_sums.sum(axis=1, keepdims=True),
            "output": by_logit @ self._context,
            "output_bias": by_logit.sum(keepdims=True),
        }


def train_labeller(
    sequences: Sequence[tuple[np.ndarray, np.ndarray]],
    width: int = 48,
    steps: int = 1000,
    batch_size: int = 16,
    rate: float = 0.01,
    seed: int = 0,
) -> Weights:
    """Fit weights to pairs of a sequence's item vectors and their labels, 0 or 1."""
    chance = np.random.default_rng(seed)
    weights = init_weights(sequences[0][0].shape[1], width, chance)
    optimizer = Adam(weights, rate, steps)
    for chosen in chance.integers(len(sequences), size=(steps, batch_size)):
        items, labels = zip(*(sequences[number] for number in chosen), strict=True)
        run = ForwardPass(weights, np.concatenate(items), list(map(len, items)))
        optimizer.step(run.gradients(np.concatenate(labels)))
    return weights
