"""A linear-chain conditional random field over categorical features, in numpy.

Positions of many chains lie one after another; ``first`` has the offset of
each chain and the end.  A step handles the same position of all chains at
once, so cost follows the longest chain rather than the number of chains.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np


@dataclass
class Crf:
    """``unary[f][code]`` scores each label for a feature's code, ``pair`` each label after another."""

    unary: list[np.ndarray]
    pair: np.ndarray

    def emissions(self, features: np.ndarray) -> np.ndarray:
        out = np.zeros((len(features), len(self.pair)))
        for table, codes in zip(self.unary, features.T, strict=True):
            out += table[codes]
        return out


def _steps(first: np.ndarray) -> Iterator[np.ndarray]:
    """For each step, the positions that chains have there, longest chains first."""
    lengths = np.diff(first)
    order = np.argsort(-lengths, kind="stable")
    begins, lengths = first[:-1][order], lengths[order]
    for t in range(int(lengths[0]) if len(lengths) else 0):
        yield begins[: np.searchsorted(-lengths, -t, side="left")] + t


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.squeeze(top, axis) + np.log(np.exp(x - top).sum(axis=axis))


def forward_backward(emit: np.ndarray, pair: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Log forward scores, log backward scores and the log partition of each position's chain."""
    ahead, back = np.zeros_like(emit), np.zeros_like(emit)
    steps = list(_steps(first))
    for t, at in enumerate(steps):
        ahead[at] = emit[at] if t == 0 else emit[at] + _log_sum(ahead[at - 1][:, :, None] + pair, 1)
    for at in steps[:0:-1]:
        back[at - 1] = _log_sum(pair + (emit[at] + back[at])[:, None, :], 2)
    return ahead, back, _log_sum(ahead + back, 1) if len(emit) else np.zeros(0)


def marginals(model: Crf, features: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Probability of each label at each position."""
    ahead, back, total = forward_backward(model.emissions(features), model.pair, first)
    return np.exp(ahead + back - total[:, None])


def viterbi(model: Crf, features: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The likeliest label sequence of each chain."""
    best, steps = model.emissions(features), list(_steps(first))
    came = np.zeros(best.shape, np.int64)
    for at in steps[1:]:
        scores = best[at - 1][:, :, None] + model.pair
        came[at] = scores.argmax(1)
        best[at] += scores.max(1)
    labels = best.argmax(1)  # right for the last position of each chain
    for at in steps[:0:-1]:
        labels[at - 1] = came[at, labels[at]]
    return labels


def fit(
    features: np.ndarray, labels: np.ndarray, first: np.ndarray, sizes: list[int], n_labels: int,
    steps: int = 120, rate: float = 0.2, decay: float = 1e-4,
) -> Crf:
    """Maximise the mean log-likelihood of the labels by gradient steps of adaptive size (Adam)."""
    model = Crf([np.zeros((size, n_labels)) for size in sizes], np.zeros((n_labels, n_labels)))
    inner = np.ones(len(features), bool)
    inner[first[:-1][np.diff(first) > 0]] = False
    inner = np.flatnonzero(inner)  # every position that follows another
    truth = np.eye(n_labels)[labels]
    seen_pairs = np.zeros_like(model.pair)
    np.add.at(seen_pairs, (labels[inner - 1], labels[inner]), 1)
    tables = [*model.unary, model.pair]
    mean, square = [np.zeros_like(w) for w in tables], [np.zeros_like(w) for w in tables]
    for step in range(1, steps + 1):
        emit = model.emissions(features)
        ahead, back, total = forward_backward(emit, model.pair, first)
        missed = truth - np.exp(ahead + back - total[:, None])
        gradients = [
            np.stack([np.bincount(codes, missed[:, k], len(table)) for k in range(n_labels)], 1)
            for table, codes in zip(model.unary, features.T, strict=True)
        ]
        both = ahead[inner - 1][:, :, None] + model.pair + (emit[inner] + back[inner])[:, None, :]
        gradients.append(seen_pairs - np.exp(both - total[inner][:, None, None]).sum(0))
        for w, g, m, s in zip(tables, gradients, mean, square, strict=True):
            g = g / max(1, len(features)) - decay * w
            m += 0.1 * (g - m)
            s += 0.01 * (g * g - s)
            w += rate * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.99**step)) + 1e-8)
    return model
