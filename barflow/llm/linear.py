"""A small logistic model fitted on the driver from a bounded sample."""

from __future__ import annotations

import numpy as np


def probability(features: np.ndarray, coefficients: np.ndarray) -> np.ndarray:
    """Probability of each row; the last coefficient is the intercept."""
    return 1 / (1 + np.exp(-np.clip(features @ coefficients[:-1] + coefficients[-1], -30, 30)))


def fit_logistic(features: np.ndarray, targets: np.ndarray, ridge: float = 1.0, steps: int = 25) -> np.ndarray:
    """Coefficients and intercept by Newton's method; ``targets`` may be probabilities.

    One half of a row of each kind is added, so that no sample is separated
    with certainty and an empty one gives even odds.
    """
    x = np.concatenate([features, np.ones((len(features), 1))], axis=1)
    coefficients, penalty = np.zeros(x.shape[1]), np.full(x.shape[1], ridge)
    penalty[-1] = 0
    for _ in range(steps):
        p = probability(features, coefficients)
        base = 1 / (1 + np.exp(-coefficients[-1]))
        gradient, curvature = x.T @ (p - targets) + penalty * coefficients, (x.T * (p * (1 - p))) @ x
        gradient[-1] += base - 0.5
        curvature[-1, -1] += base * (1 - base)
        step = np.linalg.solve(curvature + np.diag(penalty + 1e-9), gradient)
        coefficients -= step * min(1.0, 5 / max(1e-9, np.abs(step).max()))
        if np.abs(step).max() < 1e-6:
            break
    return coefficients
