"""Limited-memory BFGS (L-BFGS) for fitting the small classifiers."""

from collections import deque
from collections.abc import Callable, Sequence

import numpy as np


def _descent_direction(
    gradient: np.ndarray, history: Sequence[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    direction, alphas = -gradient, []
    for step, grad_delta in reversed(history):
        alphas.append(step @ direction / (step @ grad_delta))
        direction = direction - alphas[-1] * grad_delta
    if history:
        step, grad_delta = history[-1]
        direction = direction * (step @ grad_delta) / (grad_delta @ grad_delta)
    for (step, grad_delta), alpha in zip(history, reversed(alphas)):
        direction = direction + step * (
            alpha - grad_delta @ direction / (step @ grad_delta)
        )
    return direction


def minimize(
    loss: Callable[[np.ndarray], tuple[float, np.ndarray]],
    n_weights: int,
    max_steps: int = 300,
) -> np.ndarray:
    """Find the weights that minimise a strictly convex ``loss``, which must return its value and gradient."""
    weights = np.zeros(n_weights)
    history = deque(maxlen=10)
    value, gradient = loss(weights)
    for _ in range(max_steps):
        if np.abs(gradient).max() < 1e-6:
            break
        step = _descent_direction(gradient, history)
        while (trial := loss(weights + step))[0] > value + 1e-4 * (gradient @ step):
            step = step / 2
        if step @ (trial[1] - gradient) <= 0:
            break
        history.append((step, trial[1] - gradient))
        weights, (value, gradient) = weights + step, trial
    return weights
