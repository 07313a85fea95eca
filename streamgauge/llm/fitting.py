"""Fit small models (a few dozen weights) to a bounded sample."""

from collections import deque
from collections.abc import Callable

import numpy as np

Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities."""
    return np.exp(-np.logaddexp(0, -log_odds))


def minimise(objective: Objective, x0: np.ndarray, max_iter: int = 100) -> np.ndarray:
    """Minimise a smooth convex function with L-BFGS. `objective` returns its value and gradient."""
    x, (value, gradient), history = x0, objective(x0), deque(maxlen=10)
    for _ in range(max_iter):
        step = -_apply_inverse_hessian(gradient, history)
        while (trial := objective(x + step))[0] > value + 1e-4 * step @ gradient:
            step /= 2
            if np.abs(step).max() < 1e-10:
                return x
        if value - trial[0] <= 1e-7 * abs(value):
            break
        history.append((step, trial[1] - gradient))
        x, (value, gradient) = x + step, trial
    return x


def fit_logistic(
    features: np.ndarray,
    labels: np.ndarray,
    prior: np.ndarray,
    sample_weights: np.ndarray | float = 1.0,
    l2_reg: float = 0.1,
) -> np.ndarray:
    """Fit logistic regression, L2-regularised towards `prior`. Return `prior` for empty input."""

    def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
        log_odds = features @ weights
        delta = weights - prior
        loss = np.sum(sample_weights * (np.logaddexp(0, log_odds) - labels * log_odds))
        gradient = (sample_weights * (sigmoid(log_odds) - labels)) @ features
        return loss + l2_reg * delta @ delta / 2, gradient + l2_reg * delta

    return minimise(objective, prior)


def _apply_inverse_hessian(gradient: np.ndarray, history: deque) -> np.ndarray:
    if not history:
        return gradient / max(1.0, np.linalg.norm(gradient))
    result, alphas = gradient.copy(), []
    for step, grad_diff in reversed(history):
        alphas.append(step @ result / (step @ grad_diff))
        result -= alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    result *= step @ grad_diff / (grad_diff @ grad_diff)
    for step, grad_diff in history:
        result += (alphas.pop() - grad_diff @ result / (step @ grad_diff)) * step
    return result
