"""In-memory logistic regression with soft labels, for datasets of bounded size."""

from __future__ import annotations

import numpy as np

_MAX_STEPS = 50
_TOLERANCE = 1e-6


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(logits / 2)


def fit_logistic(
    features: np.ndarray,
    targets: np.ndarray,
    counts: np.ndarray,
    prior: np.ndarray,
    ridge: float,
) -> np.ndarray:
    """Fit logistic regression weights to ``targets`` in [0, 1] with the damped Newton method.

    ``counts`` are the sample weights, and ``ridge`` is the L2 penalty on deviation from ``prior``.
    """

    def compute_loss(weights: np.ndarray) -> float:
        logits = features @ weights
        log_loss = counts @ (np.logaddexp(0, logits) - targets * logits)
        return log_loss + ridge / 2 * np.sum((weights - prior) ** 2)

    weights = prior.astype(float)
    for _ in range(_MAX_STEPS):
        probs = sigmoid(features @ weights)
        current_loss = compute_loss(weights)
        gradient = features.T @ (counts * (probs - targets)) + ridge * (weights - prior)
        scaled = features * np.sqrt(counts * probs * (1 - probs))[:, None]
        step = np.linalg.solve(
            scaled.T @ scaled + ridge * np.eye(len(weights)), gradient
        )
        if gradient @ step <= _TOLERANCE * (1 + current_loss):
            break
        while compute_loss(weights - step) > current_loss:
            step /= 2
        weights = weights - step
    return weights
