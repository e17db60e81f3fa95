"""Linear support vector machine over sparse rows, trained in the dual one coordinate at a time."""

from __future__ import annotations

import numpy as np


def fit_svm(rows: list[tuple[np.ndarray, np.ndarray]], signs: np.ndarray, n_features: int, cost: float,
            epochs: int = 15) -> tuple[np.ndarray, float]:
    """Weights and bias that minimise the hinge loss.

    A row is the pair (feature indices, values), its sign +1 or -1.  Both classes carry the same total cost, however
    unequal in size.  Every step solves the dual problem exactly for one row's multiplier, which stays in [0, its cost].
    """
    weights, bias = np.zeros(n_features), 0.0
    share = {sign: len(signs) / (2 * max(1, int((signs == sign).sum()))) for sign in (1, -1)}
    limits = np.array([cost * share[int(sign)] for sign in signs])
    norms = np.array([values @ values + 1.0 for _, values in rows])
    multipliers, rng = np.zeros(len(rows)), np.random.default_rng(5)
    for _ in range(epochs):
        for i in rng.permutation(len(rows)):
            index, values = rows[i]
            gradient = signs[i] * (weights[index] @ values + bias) - 1
            new = min(max(multipliers[i] - gradient / norms[i], 0.0), limits[i])
            if new != multipliers[i]:
                step = (new - multipliers[i]) * signs[i]
                weights[index] += step * values
                bias += step
                multipliers[i] = new
    return weights, bias


def fit_sigmoid(margins: np.ndarray, positive: np.ndarray, steps: int = 50) -> tuple[float, float]:
    """Slope and offset that turn margins into probabilities, by Newton steps on the smoothed log loss."""
    n1, n0 = positive.sum(), (~positive).sum()
    target = np.where(positive, (n1 + 1) / (n1 + 2), 1 / (n0 + 2))
    x = np.column_stack([margins, np.ones(len(margins))])
    theta = np.zeros(2)
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ theta, -30, 30)))
        theta -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2), x.T @ (p - target) + 1e-3 * theta)
    return float(theta[0]), float(theta[1])
