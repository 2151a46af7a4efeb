"""Small fits that turn raw measures into probabilities."""

from __future__ import annotations

import numpy as np


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit_logistic(x: np.ndarray, y: np.ndarray, weight: np.ndarray, steps: int = 30, ridge: float = 1e-3) -> np.ndarray:
    """Weights of a logistic regression, the constant last, by Newton's method."""
    x = np.column_stack([x, np.ones(len(x))])
    w = np.zeros(x.shape[1])
    for _ in range(steps):
        p = sigmoid(x @ w)
        slope = x.T @ (weight * (p - y)) + ridge * w
        curve = (x * (weight * p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(w))
        w -= np.linalg.solve(curve, slope)
    return w


def best_threshold(score: np.ndarray, y: np.ndarray, weight: np.ndarray) -> float:
    """The threshold with the best balance of precision and recall (F1) for class 1."""
    order = np.argsort(-score, kind="stable")
    score, y, weight = score[order], y[order], weight[order]
    f1 = 2 * np.cumsum(weight * y) / (np.cumsum(weight) + (weight * y).sum())
    f1[:-1][score[:-1] == score[1:]] = -1  # equal scores can't be parted
    best = int(f1.argmax())
    return float((score[best] + score[min(best + 1, len(y) - 1)]) / 2)


def drawn(own: float, texts: int, common: float, trust: int = 30) -> float:
    """A group's threshold drawn towards the common one: halfway at ``trust`` texts, less the more it has."""
    return (texts * own + trust * common) / (texts + trust)
