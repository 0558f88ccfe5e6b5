"""A linear-chain conditional random field over hashed features, for batches of short sequences.

Sequences are windows of consecutive tokens of one document. All windows of a batch advance
together, one position at a time, so inference costs a few vector operations per position.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from wattcast.llm.common import ROLL

FEATURE_BITS = 18
WINDOW = 64
#: Tokens at each end of a window that only give context when labels are read; a neighbour labels them.
MARGIN = 8


def feature(kind: int, values: np.ndarray) -> np.ndarray:
    """Feature numbers for values of one kind; 0 is kept for "no feature"."""
    codes = (values.astype(np.uint64) + np.uint64((kind << 56) + 1)) * np.uint64(ROLL)
    return np.maximum(codes >> np.uint64(64 - FEATURE_BITS), 1).astype(np.int32)


def windows(owner: np.ndarray, margin: int = 0) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cut each document's tokens into windows: token numbers, which exist, and which are the window's own.

    ``owner`` is the document of every token, in order. All results have a row per position. With a
    ``margin``, windows overlap, so each token but a document's first and last has that much context
    on both sides; every token is the own token of exactly one window.
    """
    first = np.flatnonzero(np.diff(owner, prepend=-1))
    counts = np.diff(first, append=len(owner))
    stride = WINDOW - 2 * margin
    parts = -(-counts // stride)
    begin = stride * (np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts))
    start, offset = np.maximum(begin - margin, 0), np.repeat(first, parts)
    place = start[None, :] + np.arange(WINDOW)[:, None]
    alive = place < np.repeat(counts, parts)[None, :]
    own = alive & (place >= begin[None, :]) & (place < begin[None, :] + stride)
    return np.where(alive, offset[None, :] + place, 0), alive, own


@dataclass
class Crf:
    """Weights per feature and label, and scores of one label following another."""

    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(cls, features: np.ndarray, labels: np.ndarray, owner: np.ndarray, n_labels: int,
            epochs: int = 4, rate: float = 0.2, batch: int = 512, seed: int = 7) -> Crf:
        """Maximise the conditional likelihood of the labels by adaptive gradient steps."""
        size = 1 << FEATURE_BITS
        model = cls(np.zeros((size, n_labels), np.float32), np.zeros((n_labels, n_labels)))
        steps, turn_steps = np.full((size, n_labels), 1e-3, np.float32), np.full((n_labels, n_labels), 1.0)
        index, alive, _ = windows(owner)
        rng = np.random.default_rng(seed)
        for _ in range(epochs):
            order = rng.permutation(index.shape[1])
            for at in range(0, len(order), batch):
                rows, there = index[:, order[at:at + batch]], alive[:, order[at:at + batch]]
                tokens = rows[there]
                scores = np.zeros((*rows.shape, n_labels), np.float32)
                scores[there] = model.emissions(features[tokens])
                expected, pairs = model.marginals(scores, there, True)
                gradient = -expected[there]
                gradient[np.arange(len(tokens)), labels[tokens]] += 1
                slope = np.stack([np.bincount(features[tokens].ravel(), np.repeat(gradient[:, k], features.shape[1]),
                                              size) for k in range(n_labels)], axis=1).astype(np.float32)
                slope[0] = 0
                steps += slope ** 2
                model.weights += rate * slope / np.sqrt(steps)
                both = there[1:]
                seen = np.bincount(labels[rows[:-1][both]] * n_labels + labels[rows[1:][both]],
                                   minlength=n_labels ** 2).reshape(n_labels, n_labels)
                turn_steps += (seen - pairs) ** 2
                model.transitions += rate * (seen - pairs) / np.sqrt(turn_steps)
        return model

    def emissions(self, features: np.ndarray) -> np.ndarray:
        scores = self.weights[features[:, 0]]
        for column in range(1, features.shape[1]):
            scores = scores + self.weights[features[:, column]]
        return scores

    def by_position(self, features: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, ...]:
        index, alive, own = windows(owner, MARGIN)
        scores = self.emissions(features)[index]
        scores[~alive] = 0
        return scores, index, alive, own

    def marginals(self, scores: np.ndarray, alive: np.ndarray, with_pairs: bool = False):
        """Forward-backward: each label's probability at each position, and expected label pairs."""
        turn = np.exp(self.transitions).astype(np.float32)
        local = np.exp(scores - scores.max(axis=2, keepdims=True))
        forward = np.empty_like(local)
        forward[0] = local[0] / local[0].sum(axis=1, keepdims=True)
        for t in range(1, len(local)):
            step = (forward[t - 1] @ turn) * local[t]
            forward[t] = step / step.sum(axis=1, keepdims=True)
        backward, pairs = np.ones_like(local[0]), np.zeros_like(self.transitions)
        for t in range(len(local) - 2, -1, -1):
            ahead = local[t + 1] * backward
            if with_pairs:
                both = forward[t][alive[t + 1]].astype(float), ahead[alive[t + 1]].astype(float)
                total = np.einsum("na,ab,nb->n", both[0], turn, both[1])
                pairs += turn * ((both[0] / total[:, None]).T @ both[1])
            back = ahead @ turn.T
            back /= back.sum(axis=1, keepdims=True)
            backward = np.where(alive[t + 1][:, None], back, 1)
            forward[t] *= backward
            forward[t] /= forward[t].sum(axis=1, keepdims=True)
        return forward, pairs

    def probabilities(self, features: np.ndarray, owner: np.ndarray) -> np.ndarray:
        """The probability of each label for every token, given its whole window."""
        out = np.zeros((len(owner), self.transitions.shape[0]), np.float32)
        if len(owner):
            scores, index, alive, own = self.by_position(features, owner)
            out[index[own]] = self.marginals(scores, alive)[0][own]
        return out

    def best_path(self, features: np.ndarray, owner: np.ndarray) -> np.ndarray:
        """Viterbi: the likeliest labels of each window, as one label per token."""
        labels = np.zeros(len(owner), np.int64)
        if not len(owner):
            return labels
        scores, index, alive, own = self.by_position(features, owner)
        came = np.zeros(scores.shape, np.int8)
        best = scores[0]
        for t in range(1, len(scores)):
            options = best[:, :, None] + self.transitions[None]
            came[t] = options.argmax(axis=1)
            best = np.where(alive[t][:, None], options.max(axis=1) + scores[t], best)
        now = best.argmax(axis=1)
        column = np.arange(scores.shape[1])
        for t in range(len(scores) - 1, -1, -1):
            labels[index[t][own[t]]] = now[own[t]]
            now = np.where(alive[t], came[t][column, now], now)
        return labels
