"""Gradient descent utilities shared by the models."""

from __future__ import annotations

import numpy as np

Weights = dict[str, np.ndarray]

# Logits are clipped to this range so their exponentials fit in float32.
_LOGIT_RANGE = 40


class Adam:
    """Adam optimiser (Kingma and Ba, "Adam: A Method for Stochastic Optimization"). Updates weights in place."""

    def __init__(
        self,
        weights: Weights,
        betas: tuple[float, float] = (0.9, 0.99),
        epsilon: float = 1e-7,
    ):
        self._weights = weights
        self._decays = betas
        self._epsilon = epsilon
        self._moments = {
            name: (np.zeros_like(value), np.zeros_like(value))
            for name, value in weights.items()
        }
        self._steps = 0

    def step(self, gradients: Weights, learning_rate: float) -> None:
        """Apply one weight update using the given loss gradients."""
        self._steps += 1
        beta1, beta2 = self._decays
        step_size = float(
            learning_rate * (1 - beta2**self._steps) ** 0.5 / (1 - beta1**self._steps)
        )
        for name, gradient in gradients.items():
            first_moment, second_moment = self._moments[name]
            # The epsilon terms keep moments with zero gradients from decaying to subnormal floats, which are slow.
            first_moment += (1 - beta1) * (
                gradient + self._epsilon * 1e-9 - first_moment
            )
            second_moment += (1 - beta2) * (
                gradient * gradient + self._epsilon**2 - second_moment
            )
            self._weights[name] -= step_size * first_moment / np.sqrt(second_moment)


def random_weights(rng: np.random.Generator, scale: float, *shape: int) -> np.ndarray:
    """Sample initial float32 weights from a zero-mean normal distribution."""
    return rng.normal(0, scale, shape).astype(np.float32)


def softmax(logits: np.ndarray) -> np.ndarray:
    """Apply softmax to each row of a matrix in place."""
    np.exp(np.clip(logits, -_LOGIT_RANGE, _LOGIT_RANGE, out=logits), out=logits)
    logits *= 1 / (logits @ np.ones((logits.shape[1], 1), logits.dtype))
    return logits


def sum_by_index(index: np.ndarray, rows: np.ndarray, size: int) -> np.ndarray:
    """Compute an embedding table gradient: output row i is the sum of the ``rows`` whose ``index`` is i."""
    index = index.astype(np.intp, copy=False)
    return np.stack(
        [np.bincount(index, column, size) for column in rows.T], axis=1
    ).astype(rows.dtype)


def sigmoid_in_place(values: np.ndarray) -> np.ndarray:
    """Apply the sigmoid function in place, using ``tanh`` to avoid overflow."""
    values *= 0.5
    np.tanh(values, out=values)
    values *= 0.5
    values += 0.5
    return values


def fit_logistic(
    inputs: np.ndarray, labels: np.ndarray, prior: np.ndarray, l2_penalty: float = 1.0
) -> np.ndarray:
    """Fit logistic regression weights for a small number of features, with an L2 penalty towards ``prior``.

    Updates use an upper bound on the Hessian of the loss, so they never overshoot.
    """
    weights = prior
    inv_hessian = np.linalg.inv(inputs.T @ inputs / 4 + l2_penalty * np.eye(len(prior)))
    for _ in range(1000):
        weights = weights - inv_hessian @ (
            inputs.T @ (sigmoid_in_place(inputs @ weights) - labels)
            + l2_penalty * (weights - prior)
        )
    return weights
