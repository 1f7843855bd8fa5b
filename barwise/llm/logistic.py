"""A small ridge-penalised logistic fit for calibrating scores."""

from __future__ import annotations

import numpy as np


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1.0 + np.tanh(0.5 * np.asarray(x, dtype=float)))


def fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1.0, steps: int = 30) -> np.ndarray:
    """Newton steps for P(y=1) = sigmoid(b0 + x @ b); returns (b0, b...).

    ``x`` has a row for each label in ``y`` and may be empty.

    The intercept isn't penalised, but two virtual rows, one of each label at
    the origin, keep it finite when a label is missing.
    """
    a = np.hstack([np.ones((len(y), 1)), x])
    a = np.vstack([a, np.eye(1, a.shape[1]), np.eye(1, a.shape[1])])
    y = np.concatenate([np.asarray(y, dtype=float), [0.0, 1.0]])
    penalty = np.diag([1e-6] + [ridge] * (a.shape[1] - 1))
    b = np.zeros(a.shape[1])
    for _ in range(steps):
        p = sigmoid(a @ b)
        step = np.linalg.solve((a * (p * (1 - p))[:, None]).T @ a + penalty, a.T @ (y - p) - penalty @ b)
        b += np.clip(step, -5.0, 5.0)
        if np.abs(step).max() < 1e-8:
            break
    return b
