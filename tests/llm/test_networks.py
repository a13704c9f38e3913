"""Test model gradients against finite differences and probabilities against exhaustive enumeration."""

from itertools import product

import numpy as np
import pytest

from crosstally.llm.crf import ChainTagger
from crosstally.llm.gru import PADDING, ByteTagger
from crosstally.llm.window_network import WindowNetwork


@pytest.fixture
def random():
    return np.random.default_rng(1)


def perturb_weights(model, rng):
    """Add Gaussian noise to the weights, promoting them to double precision, and return the model."""
    model.weights = {
        name: value + rng.normal(0, 0.4, value.shape)
        for name, value in model.weights.items()
    }
    return model


def assert_gradients(model, loss_fn, gradients, rng):
    for name, value in model.weights.items():
        direction = rng.normal(0, 1e-6, value.shape)
        value += direction
        loss_plus = loss_fn()
        value -= 2 * direction
        loss_minus = loss_fn()
        value += direction
        assert (gradients[name] * direction).sum() == pytest.approx(
            (loss_plus - loss_minus) / 2, rel=1e-4
        ), name


def test_backpropagation_through_time(random):
    tagger = perturb_weights(ByteTagger(3, 5, random), random)
    labels = np.array([0, 2, 1, 2])
    symbols = random.integers(97, 105, (9, 4))
    symbols[5:, 1] = PADDING

    def compute_loss():
        return -np.log(tagger.probabilities(symbols)[:, np.arange(4), labels])[
            symbols != PADDING
        ].mean()

    assert_gradients(tagger, compute_loss, tagger.gradients(symbols, labels), random)


def test_byte_tagger_is_bidirectional_and_ignores_padding(random):
    tagger = ByteTagger(3, 8, random)

    def predict_second_byte(*symbols):
        return tagger.probabilities(np.array(symbols)[:, None])[1, 0]

    assert predict_second_byte(1, 2, 3, PADDING, PADDING) == pytest.approx(
        predict_second_byte(1, 2, 3), abs=1e-6
    )
    assert predict_second_byte(9, 2, 3) != pytest.approx(
        predict_second_byte(1, 2, 3), abs=1e-4
    )
    assert predict_second_byte(1, 2, 9) != pytest.approx(
        predict_second_byte(1, 2, 3), abs=1e-4
    )


def test_window_network_normalization_and_gradients(random):
    network = perturb_weights(
        WindowNetwork(random.random(192), 2, 3, 5, random), random
    )
    contexts = random.integers(0, 193, (40, 4))
    targets = np.sort(random.integers(0, 192, 40))
    vocab_log_probs = network.log_probabilities(
        np.tile(contexts[0], (192, 1)), np.arange(192)
    )
    assert np.exp(vocab_log_probs).sum() == pytest.approx(1)
    gradients = network.gradients(contexts, targets)
    assert_gradients(
        network,
        lambda: -network.log_probabilities(contexts, targets).sum(),
        gradients,
        random,
    )


@pytest.mark.parametrize("lengths", [[1], [2], [7], [3, 1, 4, 2]])
def test_forward_backward_matches_exhaustive_enumeration(random, lengths):
    crf = perturb_weights(ChainTagger(6, prior=0.3), random)
    size = sum(lengths)
    features = random.integers(0, 6, (2, size))
    is_start = np.isin(np.arange(size), np.cumsum([0, *lengths]))
    paths = np.array(list(product([0, 1], repeat=size)))

    def compute_path_probs():
        transition_scores = crf.weights["transition"][
            np.roll(paths, 1, axis=1) * ~is_start, paths
        ]
        weights = np.exp(
            transition_scores.sum(1) + paths @ crf.weights["feature"][features].sum(0)
        )
        return weights / weights.sum()

    assert crf.marginals(features, is_start) == pytest.approx(
        compute_path_probs() @ paths
    )
    target_index = len(paths) * 2 // 3
    gradients = crf.gradients(features, is_start, paths[target_index].astype(bool))
    assert_gradients(
        crf, lambda: -np.log(compute_path_probs()[target_index]), gradients, random
    )
