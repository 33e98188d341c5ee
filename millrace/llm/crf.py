"""A linear-chain conditional random field with two labels.

Only the difference between the labels' scores matters, so a position has one
emission (the score of label 1 over label 0) and messages are log-odds.  All
sequences of a batch advance together, one position per step.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np


@dataclass
class Chains:
    """Sequences laid end to end; ``lengths`` are all at least one."""

    lengths: np.ndarray
    starts: np.ndarray = field(init=False)
    order: np.ndarray = field(init=False)
    live: np.ndarray = field(init=False)

    def __post_init__(self) -> None:
        self.lengths = np.asarray(self.lengths, np.int64)
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.order = np.argsort(-self.lengths, kind="stable")
        longest = int(self.lengths.max()) if len(self.lengths) else 0
        self.live = np.searchsorted(-self.lengths[self.order], -np.arange(longest), side="left")

    def steps(self):
        """Positions that come first in their sequences, then second, and so on."""
        first = self.starts[self.order]
        for step, count in enumerate(self.live):
            yield first[:count] + step


def _passed(odds: np.ndarray, to_one: tuple[float, float], to_zero: tuple[float, float]) -> np.ndarray:
    """Log-odds after one transition; pairs are the scores from label 0 and from label 1."""
    return np.logaddexp(to_one[0], to_one[1] + odds) - np.logaddexp(to_zero[0], to_zero[1] + odds)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def messages(emission: np.ndarray, chains: Chains, move: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward log-odds (with the own emission) and backward log-odds (without it).

    ``move[i, j]`` is the score of label ``j`` after label ``i``.
    """
    forward, backward = emission.astype(np.float64), np.zeros(len(emission))
    steps = list(chains.steps())
    for here in steps[1:]:
        forward[here] += _passed(forward[here - 1], (move[0, 1], move[1, 1]), (move[0, 0], move[1, 0]))
    for here in reversed(steps[1:]):
        backward[here - 1] = _passed(emission[here] + backward[here], (move[1, 0], move[1, 1]),
                                     (move[0, 0], move[0, 1]))
    return forward, backward


def marginals(emission: np.ndarray, chains: Chains, move: np.ndarray) -> np.ndarray:
    """The probability of label 1 at each position, given its whole sequence."""
    forward, backward = messages(emission, chains, move)
    return _sigmoid(forward + backward)


def viterbi(emission: np.ndarray, chains: Chains, move: np.ndarray) -> np.ndarray:
    """The best label of each position in the jointly best sequence; ties go to label 0."""
    ahead = emission.astype(np.float64)
    from_one = np.zeros((len(emission), 2), bool)
    steps = list(chains.steps())
    for here in steps[1:]:
        odds = ahead[here - 1]
        zero, one = np.maximum(move[0, 0], move[1, 0] + odds), np.maximum(move[0, 1], move[1, 1] + odds)
        from_one[here, 0], from_one[here, 1] = move[1, 0] + odds > move[0, 0], move[1, 1] + odds > move[0, 1]
        ahead[here] += one - zero
    label = ahead > 0
    for here in reversed(steps[1:]):
        label[here - 1] = from_one[here, label[here].astype(np.int64)]
    return label.astype(np.int8)


class Dense:
    """Positions described by a matrix of numbers."""

    def __init__(self, matrix: np.ndarray):
        self.matrix, self.width = matrix, matrix.shape[1]

    def scores(self, weights: np.ndarray) -> np.ndarray:
        return self.matrix @ weights

    def gathered(self, gradient: np.ndarray) -> np.ndarray:
        return self.matrix.T @ gradient


class Sparse:
    """Positions described by a fixed number of feature ids each."""

    def __init__(self, ids: np.ndarray, width: int):
        self.ids, self.width = ids, width

    def scores(self, weights: np.ndarray) -> np.ndarray:
        return weights[self.ids].sum(axis=1)

    def gathered(self, gradient: np.ndarray) -> np.ndarray:
        return np.bincount(self.ids.ravel(), np.repeat(gradient, self.ids.shape[1]), self.width)


def fit(design: Dense | Sparse, chains: Chains, labels: np.ndarray, steps: int = 120, rate: float = 0.15,
        penalty: float = 1e-4) -> tuple[np.ndarray, np.ndarray]:
    """Weights and transition scores of greatest likelihood (Adam on all sequences at once)."""
    labels = labels.astype(np.float64)
    size, total = design.width, max(1, len(labels))
    inner = np.ones(len(labels), bool)
    inner[chains.starts] = False
    after = np.flatnonzero(inner)
    pairs = np.zeros((2, 2))
    np.add.at(pairs, (labels[after - 1].astype(int), labels[after].astype(int)), 1)
    values, first, second = np.zeros(size + 4), np.zeros(size + 4), np.zeros(size + 4)
    for step in range(1, steps + 1):
        move = values[size:].reshape(2, 2)
        emission = design.scores(values[:size])
        forward, backward = messages(emission, chains, move)
        wrong = labels - _sigmoid(forward + backward)
        joint = np.stack([move[i, j] + i * forward[after - 1] + j * (emission + backward)[after]
                          for i in (0, 1) for j in (0, 1)])
        joint = np.exp(joint - joint.max(axis=0)) if len(after) else joint
        expected = (joint / joint.sum(axis=0)).sum(axis=1) if len(after) else np.zeros(4)
        gradient = np.concatenate([design.gathered(wrong), pairs.ravel() - expected]) / total - penalty * values
        first = 0.9 * first + 0.1 * gradient
        second = 0.99 * second + 0.01 * gradient ** 2
        values = values + rate * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.99 ** step)) + 1e-9)
    return values[:size], values[size:].reshape(2, 2)
