"""Calibrate classifier margins into probabilities. Both calibrators should be fit on held-out data."""

from dataclasses import dataclass

import numpy as np


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(margins / 2)) / 2


def _smooth_labels(labels: np.ndarray) -> np.ndarray:
    """Apply Laplace smoothing to binary labels to avoid overconfidence on small samples."""
    n_positive = labels.sum()
    return np.where(
        labels, (n_positive + 1) / (n_positive + 2), 1 / (len(labels) - n_positive + 2)
    )


@dataclass(frozen=True)
class Isotonic:
    """Isotonic regression: the best non-decreasing fit to the labels, interpolated linearly between steps."""

    margins: np.ndarray
    probabilities: np.ndarray

    @classmethod
    def fit(cls, margins: np.ndarray, labels: np.ndarray) -> "Isotonic":
        """Fit by pooling adjacent violators. Tied margins share a probability; an empty fit predicts 0.5."""
        unique_margins, inverse, counts = np.unique(
            margins, return_inverse=True, return_counts=True
        )
        pools = []
        for high, total, count in zip(
            unique_margins, np.bincount(inverse, _smooth_labels(labels)), counts
        ):
            low = high
            while pools and pools[-1][2] * count >= total * pools[-1][3]:
                low, _, pooled_total, pooled_count = pools.pop()
                total = total + pooled_total
                count = count + pooled_count
            pools.append((low, high, total, count))
        pool_stats = np.array(pools or [(0.0, 0.0, 0.5, 1)])
        return cls(
            pool_stats[:, :2].ravel(), np.repeat(pool_stats[:, 2] / pool_stats[:, 3], 2)
        )

    def __call__(self, margins: np.ndarray) -> np.ndarray:
        return np.interp(margins, self.margins, self.probabilities)


@dataclass(frozen=True)
class Logistic:
    """Platt scaling: logistic regression on the classifier's margin."""

    slope: float
    intercept: float

    @classmethod
    def fit(cls, margins: np.ndarray, labels: np.ndarray) -> "Logistic":
        """Fit by Newton's method, with a small L2 penalty to keep the Hessian invertible.

        A model fit on empty input predicts 0.5.
        """
        inputs = np.column_stack([margins, np.ones(len(margins))])
        targets = _smooth_labels(labels)
        coefficients, l2_penalty = np.zeros(2), 1e-2
        for _ in range(50):
            probabilities = sigmoid(inputs @ coefficients)
            gradient = inputs.T @ (probabilities - targets) + l2_penalty * coefficients
            hessian = (
                inputs.T * probabilities * (1 - probabilities)
            ) @ inputs + l2_penalty * np.eye(2)
            coefficients -= np.linalg.solve(hessian, gradient)
        return cls(*coefficients)

    def __call__(self, margins: np.ndarray) -> np.ndarray:
        return sigmoid(self.slope * margins + self.intercept)
