"""The two-label field against sums over all label sequences."""

import itertools

import numpy as np

from millrace.llm import crf


def all_scores(emission, move):
    for labels in itertools.product((0, 1), repeat=len(emission)):
        score = sum(e for e, label in zip(emission, labels) if label)
        yield labels, score + sum(move[a, b] for a, b in zip(labels, labels[1:]))


def test_marginals_and_best_labels():
    source = np.random.default_rng(1)
    lengths, move = np.array([1, 6, 2, 9, 1]), source.normal(size=(2, 2))
    emission, chains = source.normal(size=lengths.sum()), crf.Chains(lengths)
    chance, best = crf.marginals(emission, chains, move), crf.viterbi(emission, chains, move)
    for start, length in zip(chains.starts, lengths):
        scores = dict(all_scores(emission[start:start + length], move))
        total = sum(np.exp(s) for s in scores.values())
        expected = [sum(np.exp(s) for labels, s in scores.items() if labels[k]) / total for k in range(length)]
        assert np.allclose(chance[start:start + length], expected)
        assert tuple(best[start:start + length]) == max(scores, key=scores.get)


def test_fit_learns_labels_that_only_neighbours_tell():
    source = np.random.default_rng(2)
    lengths = np.full(200, 12)
    labels = np.repeat(source.integers(0, 2, 400), 6)
    signs = np.where(source.random(len(labels)) < 0.3, 2 * labels - 1, 0)
    design, chains = crf.Dense(np.column_stack([np.ones(len(labels)), signs])), crf.Chains(lengths)
    weights, move = crf.fit(design, chains, labels)
    assert (crf.viterbi(design.scores(weights), chains, move) == labels).mean() > 0.85
    assert len(crf.viterbi(np.zeros(0), crf.Chains(np.zeros(0, int)), move)) == 0
