"""Logistic regression with FTRL-Proximal (McMahan et al., 2013)."""

from dataclasses import dataclass

import numpy as np


def sigmoid(margin: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * margin)


@dataclass(frozen=True)
class FtrlOptimizer:
    """FTRL update rule over per-coordinate sums of adjusted (``z``) and squared (``n``) gradients.

    A coordinate's learning rate is ``alpha / (beta + sqrt(n))``, so rare features take larger
    steps. Its weight is exactly zero while ``abs(z) <= l1``.
    """

    alpha: float = 4.0
    beta: float = 1.0
    l1: float = 2.0
    l2: float = 0.01

    def weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        thresholded_z = np.sign(z) * np.maximum(np.abs(z) - self.l1, 0)
        return -thresholded_z / ((self.beta + np.sqrt(n)) / self.alpha + self.l2)

    def learn(
        self,
        z: np.ndarray,
        n: np.ndarray,
        features: np.ndarray,
        label: int,
        prior: float = 0.0,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return updated ``z`` and ``n`` for one example's features. ``prior`` offsets the margin."""
        weights = self.weights(z, n)
        gradient = (sigmoid(prior + (weights * features).sum()) - label) * features
        updated_n = n + gradient**2
        return (
            z + gradient - (np.sqrt(updated_n) - np.sqrt(n)) / self.alpha * weights,
            updated_n,
        )
