"""Logistic regression on small dense samples."""

from __future__ import annotations

import numpy as np


def fit_logistic(x: np.ndarray, y: np.ndarray, weight: np.ndarray | None = None, penalty: float = 1e-3,
                 steps: int = 400, rate: float = 0.1) -> tuple[np.ndarray, float]:
    """Weights and intercept that maximise the (weighted, L2-penalised) likelihood of labels ``y``."""
    weight = np.ones(len(y)) if weight is None else weight
    weight = weight / max(weight.sum(), 1e-12)
    w, first, second = np.zeros(x.shape[1] + 1), 0.0, 0.0
    for step in range(1, steps + 1):
        miss = weight * (y - sigmoid(x @ w[:-1] + w[-1]))
        slope = np.append(x.T @ miss - penalty * w[:-1], miss.sum())
        first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope ** 2
        w += rate * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.99 ** step)) + 1e-9)
    return w[:-1], float(w[-1])


def sigmoid(z: np.ndarray | float) -> np.ndarray | float:
    return 1 / (1 + np.exp(-np.clip(z, -40, 40)))
