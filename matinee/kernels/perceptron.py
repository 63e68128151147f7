"""Mini-batch forward and backward passes for a multilayer perceptron whose parameters are a single flat vector."""

from collections.abc import Sequence
from itertools import pairwise

import numpy as np

CACHE_BLOCK_ROWS = 256


def unpack_layers(
    parameters: np.ndarray, layer_sizes: Sequence[int]
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return each layer's weights and biases as views into the flat parameter vector."""
    views, start = [], 0
    for n_in, n_out in pairwise(layer_sizes):
        layer = parameters[start : start + (n_in + 1) * n_out].reshape(n_in + 1, n_out)
        views.append((layer[:-1], layer[-1]))
        start += layer.size
    return views


def init_parameters(layer_sizes: Sequence[int], seed: int) -> np.ndarray:
    """Draw initial parameters from a uniform distribution scaled by each layer's fan-in."""
    rng = np.random.default_rng(seed)
    return np.concatenate(
        [
            rng.uniform(-1, 1, (n_in + 1) * n_out) / np.sqrt(n_in)
            for n_in, n_out in pairwise(layer_sizes)
        ]
    )


def compute_logits(
    parameters: np.ndarray, layer_sizes: Sequence[int], x: np.ndarray
) -> np.ndarray:
    """Run a forward pass without dropout and return the logits of class 1."""
    *hidden_layers, (weights, bias) = unpack_layers(parameters, layer_sizes)
    logits = np.empty(len(x))
    for start in range(0, len(x), CACHE_BLOCK_ROWS):
        activations = x[start : start + CACHE_BLOCK_ROWS]
        for layer_weights, layer_bias in hidden_layers:
            activations = np.maximum(activations @ layer_weights + layer_bias, 0)
        logits[start : start + CACHE_BLOCK_ROWS] = (activations @ weights + bias)[:, 0]
    return logits


def stable_sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return np.exp(-np.logaddexp(0, -logits))


def compute_log_losses(logits: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Return the log loss of each row."""
    return np.logaddexp(0, logits) - y * logits


def compute_gradient(
    parameters: np.ndarray,
    layer_sizes: Sequence[int],
    x: np.ndarray,
    y: np.ndarray,
    row_weights: np.ndarray,
    coral_weight: float,
    dropout: float,
    rng: np.random.Generator,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the gradient of the mean weighted log loss, and the loss of each labelled row.

    Rows of ``x`` beyond ``len(y)`` are unlabelled deployment rows. They add a CORAL penalty: ``coral_weight``
    times the covariance distance between the last hidden activations of the labelled and unlabelled rows.
    The computation uses the floating-point precision of the arguments.
    """
    layers = unpack_layers(parameters, layer_sizes)
    n = len(y)
    keep_prob = x.dtype.type(1 - dropout)
    activations = [x]
    for weights, bias in layers[:-1]:
        hidden = np.maximum(activations[-1] @ weights + bias, 0)
        hidden *= (rng.random(hidden.shape, np.float32) < keep_prob) / keep_prob
        activations.append(hidden)
    logits = (activations[-1][:n] @ layers[-1][0] + layers[-1][1])[:, 0]

    gradient = np.empty_like(parameters)
    delta = np.zeros((len(x), 1), x.dtype)
    delta[:n, 0] = row_weights * (stable_sigmoid(logits) - y) / n
    for layer_idx, (weight_grad, bias_grad) in reversed(
        list(enumerate(unpack_layers(gradient, layer_sizes)))
    ):
        inputs = activations[layer_idx]
        weight_grad[:], bias_grad[:] = inputs.T @ delta, delta.sum(0)
        if layer_idx > 0:
            delta = delta @ layers[layer_idx][0].T
            if layer_idx == len(layers) - 1 and min(n, len(x) - n) > 1:
                delta += coral_weight * _coral_gradient(inputs[:n], inputs[n:])
            delta *= (inputs > 0) / keep_prob
    return gradient, compute_log_losses(logits, y)


def _coral_gradient(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    source = source - source.mean(0)
    target = target - target.mean(0)
    cov_diff = source.T @ source / (len(source) - 1) - target.T @ target / (
        len(target) - 1
    )
    return (
        np.vstack([source / (len(source) - 1), -target / (len(target) - 1)])
        @ cov_diff
        / cov_diff.size
    )


def adam_step(
    state: np.ndarray, gradient: np.ndarray, n_steps: float, learning_rate: float
) -> None:
    """Apply one Adam update in place. The rows of ``state`` are the parameters and the first and second moments."""
    parameters, momentum, variance = state
    momentum += 0.1 * (gradient - momentum)
    variance += 0.001 * (gradient * gradient - variance)
    step_size = learning_rate * np.sqrt(1 - 0.999**n_steps) / (1 - 0.9**n_steps)
    parameters -= step_size * momentum / (np.sqrt(variance) + 1e-8)
