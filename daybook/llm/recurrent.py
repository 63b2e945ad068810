"""A bidirectional GRU with attention pooling, and an Adam optimiser.

The GRU cell follows Cho et al. (EMNLP 2014). Both directions run in the same matrix products, and
the batch dimension is the last axis, so each time step is a few operations on contiguous memory.
"""

from __future__ import annotations

import numpy as np

Weights = dict[str, np.ndarray]


def initial_weights(
    input_size: int, hidden_size: int, rng: np.random.Generator
) -> Weights:
    """Initialise each direction's three stacked gates and its attention and logit projections."""

    def normal(*shape: int) -> np.ndarray:
        return rng.normal(0, shape[-1] ** -0.5, shape).astype(np.float32)

    return {
        "input": normal(2, 3 * hidden_size, input_size),
        "recurrent": normal(2, 3 * hidden_size, hidden_size) / 2,
        "gate_bias": np.zeros((2, 3 * hidden_size, 1), np.float32),
        "readout": normal(2, 2, hidden_size),
        "bias": np.zeros(1, np.float32),
    }


def sigmoid(values: np.ndarray) -> np.ndarray:
    return np.tanh(values * 0.5) * 0.5 + 0.5


class ForwardPass:
    """A forward pass over a batch. ``logits`` has one value per sequence.

    Args:
        inputs: input vectors of shape (steps, batch, features).
        mask: shape (steps, batch), false for padding. Each sequence needs at least one valid step.
        training: whether to cache the activations that ``gradients`` needs.
    """

    def __init__(
        self,
        weights: Weights,
        inputs: np.ndarray,
        mask: np.ndarray,
        training: bool = False,
    ) -> None:
        num_steps, batch_size = mask.shape
        hidden_size = weights["recurrent"].shape[-1]
        self._weights, self._gates = weights, []
        self._inputs = _stack_directions(inputs).swapaxes(2, 3)
        self._states = np.zeros(
            (num_steps + 1, 2, hidden_size, batch_size), inputs.dtype
        )
        for step, step_mask in enumerate(
            _stack_directions(mask)[:, :, None].astype(inputs.dtype)
        ):
            state = self._states[step]
            input_proj = weights["input"] @ self._inputs[step] + weights["gate_bias"]
            hidden_proj = weights["recurrent"] @ state
            gates = sigmoid(
                input_proj[:, :-hidden_size] + hidden_proj[:, :-hidden_size]
            )
            reset = gates[:, :hidden_size]
            update = gates[:, hidden_size:] * step_mask
            candidate = np.tanh(
                input_proj[:, -hidden_size:] + reset * hidden_proj[:, -hidden_size:]
            )
            np.add(state, update * (candidate - state), out=self._states[step + 1])
            if training:
                self._gates.append(
                    (reset, update, candidate, hidden_proj[:, -hidden_size:])
                )

        # The output layer is linear, so it can be applied to each hidden state before pooling.
        scores, self._evidence = _sum_directions(
            weights["readout"] @ self._states[1:]
        ).swapaxes(0, 1)
        scores = np.where(mask, scores, -np.inf)
        self._attention = np.exp(scores - scores.max(axis=0))
        self._attention /= self._attention.sum(axis=0)
        self._pooled = (self._attention * self._evidence).sum(axis=0)
        self.logits = self._pooled + weights["bias"]

    def gradients(self, labels: np.ndarray) -> tuple[Weights, np.ndarray]:
        """Return the gradients of the mean cross-entropy with respect to the weights and inputs."""
        weights, states = self._weights, self._states
        d_logits = (sigmoid(self.logits) - labels.astype(states.dtype)) / len(labels)
        d_evidence = self._attention * d_logits
        d_scores = d_evidence * (self._evidence - self._pooled)
        d_readout = _stack_directions(np.stack([d_scores, d_evidence], axis=1))
        d_states = weights["readout"].mT @ d_readout

        d_input_proj, d_hidden_proj, d_carry = [], [], 0
        for step, (reset, update, candidate, candidate_proj) in reversed(
            list(enumerate(self._gates))
        ):
            d_state = d_states[step] + d_carry
            d_skip = d_state * (1 - update)
            d_candidate = d_state * update * (1 - candidate * candidate)
            d_update = d_skip * update * (candidate - states[step])
            d_candidate_proj = d_candidate * reset
            d_reset = d_candidate_proj * candidate_proj * (1 - reset)
            d_input_proj.append(
                np.concatenate([d_reset, d_update, d_candidate], axis=1)
            )
            d_hidden_proj.append(
                np.concatenate([d_reset, d_update, d_candidate_proj], axis=1)
            )
            d_carry = d_skip + weights["recurrent"].mT @ d_hidden_proj[-1]

        d_input_proj = np.stack(d_input_proj[::-1])
        d_hidden_proj = np.stack(d_hidden_proj[::-1])
        d_weights = {
            "input": (d_input_proj @ self._inputs.mT).sum(axis=0),
            "recurrent": (d_hidden_proj @ states[:-1].mT).sum(axis=0),
            "gate_bias": d_input_proj.sum(axis=0).sum(axis=-1, keepdims=True),
            "readout": (d_readout @ states[1:].mT).sum(axis=0),
            "bias": d_logits.sum(keepdims=True),
        }
        return d_weights, _sum_directions(d_input_proj.mT @ weights["input"])


def _stack_directions(values: np.ndarray) -> np.ndarray:
    return np.stack([values, values[::-1]], axis=1)


def _sum_directions(stacked: np.ndarray) -> np.ndarray:
    return stacked[:, 0] + stacked[::-1, 1]


class Adam:
    """Adam optimiser that updates weights in place (Kingma and Ba, ICLR 2015)."""

    def __init__(self, weights: Weights) -> None:
        self._weights, self._steps = weights, 0
        self._moments = {
            name: np.zeros((2, *weight.shape)) for name, weight in weights.items()
        }

    def step(self, gradients: Weights, learning_rate: float) -> None:
        self._steps += 1
        learning_rate *= (1 - 0.99**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        for name, gradient in gradients.items():
            first_moment, second_moment = self._moments[name]
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            self._weights[name] -= (
                learning_rate * first_moment / (np.sqrt(second_moment) + 1e-6)
            )
