"""Forward and backward passes for a bidirectional GRU with attention pooling.

Arrays have shape (time, direction, units, batch), so a single NumPy call advances both directions
for an entire batch of windows.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np

from slottrace.llm.arrays import sigmoid

Weights = dict[str, np.ndarray]


def init_weights(input_size: int, units: int, rng: np.random.Generator) -> Weights:
    """Initialize random weights. Each direction's rows are ordered reset, update, candidate."""
    weights = {
        "input": rng.normal(0, input_size**-0.5, (2, 3 * units, input_size)),
        "recurrent": rng.normal(0, 0.5 * units**-0.5, (2, 3 * units, units)),
        "bias": np.zeros((2, 3 * units, 1)),
        "attention": rng.normal(0, 0.1, 2 * units),
        "output": rng.normal(0, 0.1, 2 * units),
        "output_bias": np.zeros(1),
    }
    return {name: values.astype(np.float32) for name, values in weights.items()}


class ForwardPass:
    """A forward pass over ``inputs`` of shape (time, batch, features). ``logits`` holds one value
    per window. ``mask`` is true for time steps that are not padding."""

    def __init__(self, weights: Weights, inputs: np.ndarray, mask: np.ndarray) -> None:
        self.weights = weights
        self.units = units = weights["recurrent"].shape[-1]
        self.inputs = _stack_bidirectional(inputs)
        self.present = _stack_bidirectional(mask.astype(inputs.dtype))[:, :, None]
        self.states = np.zeros(
            (len(inputs) + 1, 2, units, inputs.shape[1]), inputs.dtype
        )
        for t, state in enumerate(self.states[:-1]):
            gates, candidate, _ = self._step(t)
            candidate -= state
            candidate *= gates[:, units:]
            np.add(state, candidate, out=self.states[t + 1])

        self.joined = np.concatenate(
            [self.states[1:, 0], self.states[:0:-1, 1]], axis=1
        )
        attn_scores = np.where(mask, weights["attention"] @ self.joined, -1e4)
        self.attention = np.exp(attn_scores - attn_scores.max(axis=0))
        self.attention /= self.attention.sum(axis=0)
        self.votes = weights["output"] @ self.joined
        self.pooled = (self.attention * self.votes).sum(axis=0)
        self.logits = self.pooled + weights["output_bias"]

    def gradients(self, grad_logits: np.ndarray) -> tuple[Weights, np.ndarray]:
        """Backpropagate through time and return the loss gradients for the weights and inputs."""
        weights, units = self.weights, self.units
        grad_step_logits = self.attention * grad_logits
        grad_attn_scores = grad_step_logits * (self.votes - self.pooled)
        grad_joined = grad_step_logits[:, None] * weights["output"][:, None]
        grad_joined += grad_attn_scores[:, None] * weights["attention"][:, None]
        grad_states = np.stack(
            [grad_joined[:, :units], grad_joined[::-1, units:]], axis=1
        )

        grad_input_proj = np.empty(
            (len(grad_states), 2, 3 * units, len(grad_logits)), grad_states.dtype
        )
        grad_hidden_proj = np.empty_like(grad_input_proj)
        grad_state = np.zeros_like(grad_states[0])
        for t in reversed(range(len(grad_states))):
            gates, candidate, hidden_proj = self._step(t)
            reset, update = gates[:, :units], gates[:, units:]
            grad_state += grad_states[t]
            grad_candidate = grad_state * update * (1 - candidate**2)
            grad_gates = [
                grad_candidate * hidden_proj,
                grad_state * (candidate - self.states[t]),
            ]
            grad_gates = np.concatenate(grad_gates, axis=1) * gates * (1 - gates)
            np.concatenate([grad_gates, grad_candidate], axis=1, out=grad_input_proj[t])
            np.concatenate(
                [grad_gates, grad_candidate * reset], axis=1, out=grad_hidden_proj[t]
            )
            grad_state = (
                grad_state * (1 - update)
                + weights["recurrent"].mT @ grad_hidden_proj[t]
            )

        grad_weights = {
            "input": (grad_input_proj @ self.inputs).sum(axis=0),
            "recurrent": (grad_hidden_proj @ self.states[:-1].mT).sum(axis=0),
            "bias": grad_input_proj.sum(axis=0).sum(axis=-1, keepdims=True),
            "attention": np.einsum("tub,tb->u", self.joined, grad_attn_scores),
            "output": np.einsum("tub,tb->u", self.joined, grad_step_logits),
            "output_bias": grad_logits.sum(keepdims=True),
        }
        grad_inputs = grad_input_proj.mT @ weights["input"]
        return grad_weights, grad_inputs[:, 0] + grad_inputs[::-1, 1]

    def _step(self, t: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the gates, the candidate state and its hidden-state projection at step ``t``.

        The update gate is zeroed on padded steps, so the hidden state carries over unchanged.
        """
        units = self.units
        input_proj = self.weights["input"] @ self.inputs[t].mT
        input_proj += self.weights["bias"]
        hidden_proj = self.weights["recurrent"] @ self.states[t]
        gates = sigmoid(input_proj[:, : 2 * units] + hidden_proj[:, : 2 * units])
        gates[:, units:] *= self.present[t]
        candidate = gates[:, :units] * hidden_proj[:, 2 * units :]
        candidate += input_proj[:, 2 * units :]
        return gates, np.tanh(candidate, out=candidate), hidden_proj[:, 2 * units :]


@dataclass
class Adam:
    """The Adam optimizer with the standard decay rates (beta1=0.9, beta2=0.999)."""

    rate: float
    steps: int = 0
    moments: dict[str, tuple[np.ndarray, np.ndarray]] = field(default_factory=dict)

    def descend(self, weights: Weights, gradients: Weights) -> None:
        """Apply one optimization step, updating ``weights`` in place."""
        self.steps += 1
        step_size = self.rate * (1 - 0.999**self.steps) ** 0.5 / (1 - 0.9**self.steps)
        for name, gradient in gradients.items():
            mean, mean_sq = self.moments.get(name, (0.0, 0.0))
            mean = 0.9 * mean + 0.1 * gradient
            mean_sq = 0.999 * mean_sq + 0.001 * gradient**2
            self.moments[name] = mean, mean_sq
            weights[name] -= step_size * mean / (np.sqrt(mean_sq) + 1e-8)


def _stack_bidirectional(sequence: np.ndarray) -> np.ndarray:
    return np.stack([sequence, sequence[::-1]], axis=1)
