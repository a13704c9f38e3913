"""A feed-forward network that predicts a masked token from its left and right context."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from crosstally.llm.training import Weights, random_weights, softmax, sum_by_index

GROUP_SIZE = 64


class WindowNetwork:
    """Embeddings, one hidden layer and a hierarchical softmax over token groups and their members.

    The two-level softmax gives exact probabilities at a fraction of the cost of a full softmax. Methods
    expect one row of ``contexts`` per target, with ``targets`` sorted in ascending order. The id after
    the last token id is the padding token for positions outside the text.
    """

    def __init__(
        self,
        counts: np.ndarray,
        radius: int,
        width: int,
        hidden: int,
        rng: np.random.Generator,
    ):
        """Initialize to the unigram distribution of ``counts``, whose length must be a multiple of ``GROUP_SIZE``."""
        unigram_probs = ((counts + 0.1) / (counts + 0.1).sum()).reshape(-1, GROUP_SIZE)
        self.radius, self.outside = radius, len(counts)
        self.weights: Weights = {
            "embedding": random_weights(rng, 0.1, len(counts) + 1, width),
            "hidden": random_weights(
                rng, (2 * radius * width) ** -0.5, 2 * radius * width, hidden
            ),
            "group": np.zeros((hidden, len(unigram_probs)), np.float32),
            "group_bias": np.log(unigram_probs.sum(1)).astype(np.float32),
            "member": np.zeros((len(unigram_probs), hidden, GROUP_SIZE), np.float32),
            "member_bias": np.log(
                unigram_probs / unigram_probs.sum(1, keepdims=True)
            ).astype(np.float32),
        }

    def vector(self) -> np.ndarray:
        """Flatten all weights into a single vector."""
        return np.concatenate(
            [value.ravel() for value in self.weights.values()], dtype=np.float64
        )

    def shift(self, delta: np.ndarray) -> None:
        """Add ``delta``, which has the same layout as ``vector``, to the weights in place."""
        ends = np.cumsum([value.size for value in self.weights.values()])
        for value, update in zip(self.weights.values(), np.split(delta, ends[:-1])):
            value += update.reshape(value.shape)

    def log_probabilities(
        self, contexts: np.ndarray, targets: np.ndarray
    ) -> np.ndarray:
        """Return the natural log-probability of each target given its context."""
        *_, group_probs, member_probs = self._forward(contexts, targets)
        rows = np.arange(len(targets))
        return np.log(group_probs[rows, targets // GROUP_SIZE]) + np.log(
            member_probs[rows, targets % GROUP_SIZE]
        )

    def gradients(self, contexts: np.ndarray, targets: np.ndarray) -> Weights:
        """Compute the gradients of the summed negative log-likelihood."""
        weights = self.weights
        rows = np.arange(len(targets))
        inputs, hidden, grad_group_logits, grad_member_logits = self._forward(
            contexts, targets
        )
        grad_group_logits[rows, targets // GROUP_SIZE] -= 1
        grad_member_logits[rows, targets % GROUP_SIZE] -= 1

        grad_member = np.zeros_like(weights["member"])
        grad_member_bias = np.zeros_like(weights["member_bias"])
        grad_hidden = grad_group_logits @ weights["group"].T
        ones = np.ones(len(targets), hidden.dtype)
        for group, span in _iter_group_slices(targets):
            grad_member[group], grad_member_bias[group] = (
                hidden[span].T @ grad_member_logits[span],
                ones[span] @ grad_member_logits[span],
            )
            grad_hidden[span] += grad_member_logits[span] @ weights["member"][group].T
        grad_hidden *= 1 - hidden * hidden
        grad_inputs = (grad_hidden @ weights["hidden"].T).reshape(contexts.size, -1)
        return {
            "embedding": sum_by_index(contexts.ravel(), grad_inputs, self.outside + 1),
            "hidden": inputs.T @ grad_hidden,
            "group": hidden.T @ grad_group_logits,
            "group_bias": ones @ grad_group_logits,
            "member": grad_member,
            "member_bias": grad_member_bias,
        }

    def _forward(
        self, contexts: np.ndarray, targets: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        weights = self.weights
        inputs = weights["embedding"].take(contexts, axis=0).reshape(len(targets), -1)
        hidden = np.tanh(inputs @ weights["hidden"])
        group_logits = hidden @ weights["group"]
        member_logits = np.empty((len(targets), GROUP_SIZE), hidden.dtype)
        group_logits += weights["group_bias"]
        for group, span in _iter_group_slices(targets):
            np.matmul(hidden[span], weights["member"][group], out=member_logits[span])
            member_logits[span] += weights["member_bias"][group]
        return inputs, hidden, softmax(group_logits), softmax(member_logits)


def _iter_group_slices(targets: np.ndarray) -> Iterator[tuple[int, slice]]:
    groups = targets.astype(np.intp) // GROUP_SIZE
    starts = np.flatnonzero(np.diff(groups, prepend=-1)).tolist()
    return zip(groups[starts].tolist(), map(slice, starts, [*starts[1:], None]))
