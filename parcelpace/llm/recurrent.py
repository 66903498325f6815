"""A bidirectional GRU with attention pooling and backpropagation, implemented in NumPy.

See Cho et al., "Learning Phrase Representations using RNN Encoder-Decoder" (2014). Arrays have
shape (step, feature, window), so that every operation is vectorized across windows.
"""

from collections.abc import Callable

import numpy as np

Weights = dict[str, np.ndarray]
# Maps the output gradient to the input gradient and accumulates the weight gradients in place.
Backward = Callable[[np.ndarray, Weights], np.ndarray]

_DIRECTIONS = {"forward": 1, "reverse": -1}


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def init_weights(
    input_size: int, hidden_size: int, rng: np.random.Generator
) -> Weights:
    """Initialize small random weights for a network with ``hidden_size`` units per direction."""
    shapes = {"attention": (2 * hidden_size,), "output": (2 * hidden_size,)}
    biases = {"output_bias": np.zeros(1, np.float32)}
    for direction in _DIRECTIONS:
        shapes[f"{direction}_input"] = (3 * hidden_size, input_size)
        shapes[f"{direction}_state"] = (3 * hidden_size, hidden_size)
        biases[f"{direction}_bias"] = np.zeros((3 * hidden_size, 1), np.float32)
    return biases | {
        name: rng.normal(0, shape[-1] ** -0.5, shape).astype(np.float32)
        for name, shape in shapes.items()
    }


def _run_recurrent_layer(
    weights: Weights,
    direction: str,
    inputs: np.ndarray,
    mask: np.ndarray,
    learning: bool,
) -> tuple[np.ndarray, Backward]:
    """Compute the hidden state at each step in one direction; padding leaves it unchanged."""
    names = [f"{direction}_{part}" for part in ("input", "state", "bias")]
    w_input, w_state, bias = (weights[name] for name in names)
    hidden_size = w_state.shape[1]
    states = np.empty((len(inputs), hidden_size, inputs.shape[2]), inputs.dtype)
    state, tape = np.zeros_like(states[0]), []
    for step in range(len(inputs))[:: _DIRECTIONS[direction]]:
        input_proj, state_proj = w_input @ inputs[step] + bias, w_state @ state
        gates = sigmoid(input_proj[hidden_size:] + state_proj[hidden_size:])
        reset, update = gates[:hidden_size], gates[hidden_size:] * mask[step]
        candidate = np.tanh(input_proj[:hidden_size] + reset * state_proj[:hidden_size])
        if learning:
            tape.append(
                (step, state, reset, update, candidate, state_proj[:hidden_size])
            )
        state = states[step] = state + update * (candidate - state)

    def backward(d_states: np.ndarray, gradients: Weights) -> np.ndarray:
        d_w_input, d_w_state, d_bias = (gradients[name] for name in names)
        d_inputs, d_prev_state = np.empty_like(inputs), 0
        for step, prev_state, reset, update, candidate, state_proj in reversed(tape):
            d_state = d_states[step] + d_prev_state
            d_candidate = d_state * update * (1 - candidate**2)
            d_reset = d_candidate * state_proj * reset * (1 - reset)
            d_update = d_state * (candidate - prev_state) * update * (1 - update)
            d_input_proj = np.concatenate([d_candidate, d_reset, d_update])
            d_state_proj = np.concatenate([d_candidate * reset, d_reset, d_update])
            d_w_input += d_input_proj @ inputs[step].T
            d_w_state += d_state_proj @ prev_state.T
            d_bias += d_input_proj.sum(axis=1, keepdims=True)
            d_inputs[step] = w_input.T @ d_input_proj
            d_prev_state = d_state * (1 - update) + w_state.T @ d_state_proj
        return d_inputs

    return states, backward


def _apply_attention(
    weights: Weights, states: np.ndarray, mask: np.ndarray
) -> tuple[np.ndarray, Backward]:
    """Compute each window's logit from the attention-weighted mean of its hidden states."""
    attn_scores = np.where(mask > 0, weights["attention"] @ states, -np.inf)
    attn_weights = np.exp(attn_scores - attn_scores.max(axis=0))
    attn_weights /= attn_weights.sum(axis=0)
    # The output layer is linear, so it can be applied first, leaving fewer values to pool.
    step_logits = weights["output"] @ states
    pooled = (attn_weights * step_logits).sum(axis=0)

    def backward(d_logits: np.ndarray, gradients: Weights) -> np.ndarray:
        d_states = np.zeros_like(states)
        d_step_logits = attn_weights * d_logits
        for name, d_scores in (
            ("output", d_step_logits),
            ("attention", d_step_logits * (step_logits - pooled)),
        ):
            gradients[name] += np.einsum("sfw,sw->f", states, d_scores)
            d_states += weights[name][:, None] * d_scores[:, None, :]
        gradients["output_bias"] += d_logits.sum()
        return d_states

    return pooled + weights["output_bias"], backward


def window_logits(
    weights: Weights, inputs: np.ndarray, mask: np.ndarray, learning: bool = False
) -> tuple[np.ndarray, Backward]:
    """Return each window's logit and a backward function, which requires ``learning=True``.

    Args:
        mask: Per step and window, 1 for a word and 0 for padding. No window may be all padding.
    """
    fwd_states, backprop_fwd = _run_recurrent_layer(
        weights, "forward", inputs, mask, learning
    )
    rev_states, backprop_rev = _run_recurrent_layer(
        weights, "reverse", inputs, mask, learning
    )
    logits, backprop_attn = _apply_attention(
        weights, np.concatenate([fwd_states, rev_states], axis=1), mask
    )

    def backward(d_logits: np.ndarray, gradients: Weights) -> np.ndarray:
        d_fwd_states, d_rev_states = np.split(
            backprop_attn(d_logits, gradients), 2, axis=1
        )
        return backprop_fwd(d_fwd_states, gradients) + backprop_rev(
            d_rev_states, gradients
        )

    return logits, backward


class Adam:
    """Adam optimizer (Kingma and Ba, 2015). Updates weights in place."""

    _MEAN_DECAY, _SQUARE_DECAY = 0.9, 0.999

    def __init__(self, weights: Weights, learning_rate: float) -> None:
        self._weights = weights
        self._learning_rate = learning_rate
        self._means = {name: np.zeros_like(value) for name, value in weights.items()}
        self._squares = {name: np.zeros_like(value) for name, value in weights.items()}
        self._steps = 0

    def step(self, gradients: Weights) -> None:
        self._steps += 1
        bias_correction = (1 - self._SQUARE_DECAY**self._steps) ** 0.5 / (
            1 - self._MEAN_DECAY**self._steps
        )
        for name, gradient in gradients.items():
            mean = self._means[name]
            mean_sq = self._squares[name]
            mean += (1 - self._MEAN_DECAY) * (gradient - mean)
            mean_sq += (1 - self._SQUARE_DECAY) * (gradient**2 - mean_sq)
            self._weights[name] -= (
                self._learning_rate * bias_correction * mean / (np.sqrt(mean_sq) + 1e-8)
            )
