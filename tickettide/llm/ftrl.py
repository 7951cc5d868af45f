"""Follow-the-regularised-leader updates for linear models over hashed features."""

from __future__ import annotations

import numpy as np


class Leader:
    """Per-coordinate learning state; weights are zero until evidence outgrows ``l1``."""

    def __init__(self, size: int, alpha: float, l1: float, l2: float, beta: float = 1.0):
        self.z, self.n = np.zeros(size), np.zeros(size)
        self.alpha, self.beta, self.l1, self.l2 = alpha, beta, l1, l2

    def weights(self, at: np.ndarray | slice = slice(None)) -> np.ndarray:
        z, n = self.z[at], self.n[at]
        shrunk = np.sign(z) * self.l1 - z
        return np.where(np.abs(z) <= self.l1, 0.0, shrunk / ((self.beta + np.sqrt(n)) / self.alpha + self.l2))

    def update(self, at: np.ndarray, gradient: np.ndarray) -> None:
        """Add the gradient of the coordinates ``at``, each named once."""
        squares = gradient * gradient
        step = (np.sqrt(self.n[at] + squares) - np.sqrt(self.n[at])) / self.alpha
        self.z[at] += gradient - step * self.weights(at)
        self.n[at] += squares


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -35, 35)))
