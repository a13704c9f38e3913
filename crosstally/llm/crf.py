"""A binary linear-chain conditional random field (CRF) over a batch of concatenated texts."""

from __future__ import annotations

import numpy as np

from crosstally.llm.training import Weights


class ChainTagger:
    """CRF tagger with emission weights for tag 1 and a transition weight for each pair of adjacent tags.

    ``features`` has one row per feature type and one column per token; index ``n_features`` denotes an
    unknown feature. ``is_start`` marks the first token of each text, whose previous tag is implicitly 0.
    """

    def __init__(self, n_features: int, prior: float):
        logit = np.log(prior / (1 - prior))
        self.weights: Weights = {
            "feature": np.zeros(n_features + 1),
            "transition": np.array([[0, logit], [0, logit]]),
        }

    def pair_marginals(self, features: np.ndarray, is_start: np.ndarray) -> np.ndarray:
        """Compute each token's joint (previous tag, current tag) probabilities using forward-backward."""
        potentials = np.repeat(
            np.exp(self.weights["transition"])[..., None], len(is_start), axis=2
        )
        potentials[:, 1] *= np.exp(self.weights["feature"][features].sum(0))
        potentials[1][:, is_start] = potentials[0][:, is_start]

        forward, backward = np.ones((2, 2, len(is_start)))
        forward[:, 1:] = _prefix_products(potentials[..., :-1])
        forward[:, is_start] = [[1], [0]]
        backward[:, :-1] = _prefix_products(potentials.transpose(1, 0, 2)[..., :0:-1])[
            :, ::-1
        ]
        potentials *= forward[:, None]
        potentials *= backward
        return potentials / potentials.sum((0, 1))

    def marginals(self, features: np.ndarray, is_start: np.ndarray) -> np.ndarray:
        """Return each token's marginal probability of tag 1, conditioned on its entire text."""
        return self.pair_marginals(features, is_start)[:, 1].sum(0)

    def gradients(
        self, features: np.ndarray, is_start: np.ndarray, tags: np.ndarray
    ) -> Weights:
        """Compute the negative log-likelihood gradients for boolean ``tags`` as expected minus observed counts."""
        pair_probs = self.pair_marginals(features, is_start)
        errors = np.tile(pair_probs[:, 1].sum(0) - tags, len(features))
        grad_features = np.bincount(
            features.ravel(), errors, len(self.weights["feature"])
        )
        grad_features[-1] = 0
        observed_counts = np.bincount(
            2 * (np.roll(tags, 1) & ~is_start) + tags, minlength=4
        ).reshape(2, 2)
        return {
            "feature": grad_features,
            "transition": pair_probs.sum(2) - observed_counts,
        }


def _prefix_products(matrices: np.ndarray) -> np.ndarray:
    """Multiply a row of ones by each prefix of the 2 x 2 matrices on the last axis, normalizing each result to sum to 1.

    Uses a parallel prefix scan: multiply adjacent pairs, then recurse on the half-length sequence.
    Total work is linear in the sequence length, but only O(log n) array operations are needed.
    """
    length = matrices.shape[2]
    products = np.empty((2, length))
    products[:, :1] = matrices[..., :1].sum(0)
    if length > 1:
        left = matrices[..., : length - 1 : 2]
        right = matrices[..., 1::2]
        pair_products = left[:, :1] * right[0] + left[:, 1:] * right[1]
        products[:, 1::2] = _prefix_products(pair_products / pair_products.sum((0, 1)))
        products[:, 2::2] = (
            products[:, None, 1 : length - 1 : 2] * matrices[..., 2::2]
        ).sum(0)
    return products / products.sum(0)
