"""Test the CRF against brute-force enumeration of all label sequences."""

from itertools import product

import numpy as np
import pytest

from ordertide.llm.crf import SequenceBatch, Crf, fit_crf


def field(weights):
    return Crf(weights[0], weights[1], weights[2:4], np.append(0, weights[5:]))


def make_random_case(seed):
    rng = np.random.default_rng(seed)
    size = 1 + seed % 9
    is_sequence_start = np.append(True, rng.random(size - 1) < 0.25)
    sequences = SequenceBatch(
        is_sequence_start, rng.normal(size=(size, 2)), rng.integers(0, 4, (size, 2))
    )
    return rng.normal(size=8) * 2, sequences, rng.random(size) < 0.5


def unnormalized_probability(crf, sequences, labels):
    num_switches = sum(
        labels[i] != labels[i - 1] for i in range(len(labels)) if not sequences.first[i]
    )
    return np.exp(crf.scores(sequences) @ labels - crf.switch_cost * num_switches)


@pytest.mark.parametrize("seed", range(18))
def test_marginals_and_likelihood_match_brute_force(seed):
    weights, sequences, true_labels = make_random_case(seed)
    crf = field(weights)
    labellings = np.array(list(product([0, 1], repeat=len(true_labels))))
    potentials = np.array(
        [unnormalized_probability(crf, sequences, labels) for labels in labellings]
    )
    np.testing.assert_allclose(
        crf.marginals(sequences), potentials @ labellings / potentials.sum(), rtol=1e-9
    )
    expected_loss = -np.log(
        unnormalized_probability(crf, sequences, true_labels) / potentials.sum()
    )
    assert crf.loss_and_gradient(sequences, true_labels)[0] == pytest.approx(
        expected_loss
    )


@pytest.mark.parametrize("seed", range(9))
def test_gradient_matches_finite_differences(seed):
    weights, sequences, labels = make_random_case(seed)

    def loss(params):
        return field(params).loss_and_gradient(sequences, labels)[0]

    numerical_gradient = [
        (loss(weights + step) - loss(weights - step)) / 2e-6
        for step in np.eye(8) * 1e-6
    ]
    np.testing.assert_allclose(
        field(weights).loss_and_gradient(sequences, labels)[1],
        numerical_gradient,
        atol=1e-6,
    )


def test_marginals_are_numerically_stable_for_long_sequence_with_extreme_scores():
    features = np.repeat([[1.0], [-1.0]] * 50, 2000, axis=0)
    sequences = SequenceBatch.numeric(np.arange(len(features)) == 0, features)
    marginals = Crf(0.0, 30.0, np.array([1000.0]), np.zeros(1)).marginals(sequences)
    np.testing.assert_allclose(marginals, features[:, 0] > 0, atol=1e-6)


def test_fit_learns_to_smooth_noisy_features_using_neighbours():
    rng = np.random.default_rng(0)
    labels = np.repeat(rng.random(200) < 0.5, 20)
    noisy_feature = labels + rng.normal(scale=0.8, size=len(labels))
    sequences = SequenceBatch.numeric(
        np.arange(len(labels)) % 100 == 0, noisy_feature[:, None]
    )
    crf = fit_crf([(sequences, labels)])
    assert (
        np.mean((noisy_feature > 0.5) == labels)
        < 0.8
        < 0.93
        < np.mean((crf.marginals(sequences) > 0.5) == labels)
    )


@pytest.mark.parametrize("one_in", [300, 700, 3000])
def test_fit_handles_extreme_class_imbalance(one_in):
    indices = np.arange(100_000)
    labels = indices % one_in == 7
    sequences = SequenceBatch(
        indices % 400 == 0,
        np.empty((len(indices), 0)),
        (labels * (1 + indices % 11))[:, None],
    )
    marginals = fit_crf(
        [(sequences, labels)], indicators=12, l2=0.01, iterations=40
    ).marginals(sequences)
    assert ((marginals > 0.5) == labels).all()
