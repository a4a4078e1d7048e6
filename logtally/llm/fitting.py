"""Numerical routines for model fitting that operate on aggregates computed by Spark."""

from collections import deque
from collections.abc import Callable, Iterable

import numpy as np

_HISTORY_SIZE = 10
_ARMIJO_CONSTANT = 1e-4
_CONVERGENCE_TOLERANCE = 1e-4


def minimize(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    x0: np.ndarray,
    max_iter: int,
) -> np.ndarray:
    """Minimize `objective` with L-BFGS in at most `max_iter` iterations.

    The objective must be strictly convex and return its value and gradient.
    """
    x, (value, gradient) = x0, objective(x0)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=_HISTORY_SIZE)
    step = -gradient
    for _ in range(max_iter):
        if np.linalg.norm(gradient) < _CONVERGENCE_TOLERANCE:
            break
        new_value, new_gradient = objective(x + step)
        if new_value > value + _ARMIJO_CONSTANT * (gradient @ step):
            step = step / 2
            continue
        history.append((step, new_gradient - gradient))
        x = x + step
        value = new_value
        gradient = new_gradient
        step = _lbfgs_direction(gradient, history)
    return x


def _lbfgs_direction(
    gradient: np.ndarray, history: deque[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    """Compute the search direction from recent steps and gradient deltas (two-loop recursion)."""
    direction, alphas = -gradient, []
    for step, grad_delta in reversed(history):
        alphas.append(step @ direction / (step @ grad_delta))
        direction = direction - alphas[-1] * grad_delta
    step, grad_delta = history[-1]
    direction = direction * (step @ grad_delta) / (grad_delta @ grad_delta)
    for step, grad_delta in history:
        direction = (
            direction
            + (alphas.pop() - grad_delta @ direction / (step @ grad_delta)) * step
        )
    return direction


def fit_isotonic_regression(
    bins: Iterable[tuple[float, float, float]],
) -> tuple[np.ndarray, np.ndarray]:
    """Fit a non-decreasing step function with the pool adjacent violators algorithm.

    Bins are (weight, weighted sum of x, weighted sum of y) tuples, sorted by x. Returns the mean x
    and mean y of each step.
    """
    pools: list[np.ndarray] = []
    for sums in bins:
        pool = np.array(sums, float)
        while pools and pools[-1][2] / pools[-1][0] > pool[2] / pool[0]:
            pool += pools.pop()
        pools.append(pool)
    weights, x_sums, y_sums = np.array(pools).T
    return x_sums / weights, y_sums / weights
