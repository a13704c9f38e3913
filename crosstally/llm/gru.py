"""A bidirectional gated recurrent unit (GRU) network that classifies each byte of a text."""

from __future__ import annotations

import numpy as np

from crosstally.llm.training import (
    Weights,
    sigmoid_in_place,
    random_weights,
    softmax,
    sum_by_index,
)

PADDING = 256

_DIRECTIONS = (slice(None), slice(None, None, -1))
_UPDATE, _RESET, _PROPOSAL = range(3)
# Saturates the update gate, so padding neither changes the hidden state nor receives a gradient.
_CLOSED_GATE_BIAS = 100


class ByteTagger:
    """Byte-level GRU tagger. Inputs are (time, batch) matrices of byte values and ``PADDING``, one text per column."""

    def __init__(self, n_classes: int, hidden: int, rng: np.random.Generator):
        self.weights: Weights = {
            "input": random_weights(rng, 0.3, 2, 3, PADDING + 1, hidden),
            "recurrent": random_weights(rng, hidden**-0.5, 2, 3, hidden, hidden),
            "output": random_weights(rng, hidden**-0.5, 2, hidden, n_classes),
            "bias": np.zeros(n_classes, np.float32),
        }
        self.weights["input"][:, _UPDATE] += np.linspace(
            -1, 3, hidden, dtype=np.float32
        )
        self.weights["input"][:, _UPDATE, PADDING] = _CLOSED_GATE_BIAS

    def probabilities(self, inputs: np.ndarray) -> np.ndarray:
        """Return the class probabilities at every position, with shape (time, batch, classes)."""
        states = [
            self._run(direction, inputs[order])[1:]
            for direction, order in enumerate(_DIRECTIONS)
        ]
        return self._classify(states)

    def gradients(self, inputs: np.ndarray, labels: np.ndarray) -> Weights:
        """Compute gradients of the mean cross-entropy, using each text's label for all its non-padding positions."""
        tapes: list[list] = [[], []]
        states = [
            self._run(direction, inputs[order], tapes[direction])
            for direction, order in enumerate(_DIRECTIONS)
        ]
        grad_logits = self._classify(
            [direction_states[1:] for direction_states in states]
        )
        grad_logits[:, np.arange(len(labels)), labels] -= 1
        valid_mask = inputs != PADDING
        grad_logits *= valid_mask[..., None] / max(valid_mask.sum(), 1)

        grads = {name: np.zeros_like(value) for name, value in self.weights.items()}
        grads["bias"] = grad_logits.sum((0, 1))
        for direction, order in enumerate(_DIRECTIONS):
            grads["output"][direction] = (
                states[direction][1:].transpose(0, 2, 1) @ grad_logits[order]
            ).sum(0)
            grad_output = grad_logits[order] @ self.weights["output"][direction].T
            grad_inputs, grads["recurrent"][direction] = self._through_time(
                direction, states[direction], tapes[direction], grad_output
            )
            for gate, grad_gate in enumerate(grad_inputs.reshape(3, inputs.size, -1)):
                grads["input"][direction, gate] = sum_by_index(
                    inputs[order].ravel(), grad_gate, PADDING + 1
                )
        return grads

    def _run(
        self, direction: int, inputs: np.ndarray, tape: list | None = None
    ) -> np.ndarray:
        """Return one direction's hidden states, initial zero state first. ``tape`` records activations for backprop."""
        embeddings = self.weights["input"][direction]
        recurrent_weights = self.weights["recurrent"][direction]
        states = np.zeros(
            (len(inputs) + 1, inputs.shape[1], recurrent_weights.shape[-1]),
            recurrent_weights.dtype,
        )
        for step, step_inputs in enumerate(inputs):
            activations = embeddings.take(step_inputs, axis=1)
            hidden_proj = states[step] @ recurrent_weights
            gates = activations[:_PROPOSAL]
            candidate = activations[_PROPOSAL]
            gates += hidden_proj[:_PROPOSAL]
            sigmoid_in_place(gates)
            candidate += gates[_RESET] * hidden_proj[_PROPOSAL]
            np.tanh(candidate, out=candidate)
            state = np.subtract(states[step], candidate, out=states[step + 1])
            state *= gates[_UPDATE]
            state += candidate
            if tape is not None:
                tape.append((*activations, hidden_proj[_PROPOSAL]))
        return states

    def _classify(self, states: list[np.ndarray]) -> np.ndarray:
        forward, backward = (
            hidden_states @ weights
            for hidden_states, weights in zip(states, self.weights["output"])
        )
        logits = forward + backward[::-1] + self.weights["bias"]
        return softmax(logits.reshape(-1, logits.shape[-1])).reshape(logits.shape)

    def _through_time(
        self, direction: int, states: np.ndarray, tape: list, grad_output: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Backpropagate through time, returning gradients for each step's three inputs and the recurrent weights."""
        transposed_weights = (
            self.weights["recurrent"][direction].transpose(0, 2, 1).copy()
        )
        grad_inputs = np.empty((3, *grad_output.shape), states.dtype)
        grad_weights = np.zeros_like(transposed_weights)
        grad_state = np.zeros_like(states[0])
        for step in reversed(range(len(tape))):
            update, reset, candidate, hidden_proj = tape[step]
            grad_state += grad_output[step]
            grad_candidate = grad_state * (1 - update) * (1 - candidate * candidate)
            grad_update = (
                grad_state * (states[step] - candidate) * update * (1 - update)
            )
            grad_gates = np.array(
                [
                    grad_update,
                    grad_candidate * hidden_proj * reset * (1 - reset),
                    grad_candidate,
                ]
            )
            grad_inputs[:, step] = grad_gates
            grad_gates[_PROPOSAL] *= reset
            grad_weights += states[step].T @ grad_gates
            grad_state = grad_state * update + (grad_gates @ transposed_weights).sum(0)
        return grad_inputs, grad_weights
