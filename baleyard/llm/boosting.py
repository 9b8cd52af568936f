"""Gradient-boosted trees with logistic loss, for a bounded sample with a few dense features."""

from dataclasses import dataclass

import numpy as np

from baleyard.llm.calibration import sigmoid

_N_BINS = 64
_L2_PENALTY = 1.0


@dataclass(frozen=True)
class BoostedTrees:
    """Complete binary trees, one per array row. The children of node ``i`` are ``2i + 1`` and ``2i + 2``."""

    base: float
    split_features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        n_trees: int = 50,
        depth: int = 3,
        learning_rate: float = 0.2,
    ) -> "BoostedTrees":
        """Fit the ensemble, growing each tree level-wise from gradient and Hessian histograms."""
        n_rows, n_features = features.shape
        bin_edges = np.array([_compute_bin_edges(column) for column in features.T])
        bins = np.column_stack(
            [
                np.searchsorted(edges, column)
                for edges, column in zip(bin_edges, features.T)
            ]
        )
        flat_bins = bins + np.arange(n_features) * _N_BINS
        base_margin = np.log((labels.sum() + 1) / (n_rows - labels.sum() + 1))
        margins, trees = np.full(n_rows, base_margin), []
        for _ in range(n_trees):
            probabilities = sigmoid(margins)
            derivatives = (labels - probabilities, probabilities * (1 - probabilities))
            nodes, splits = np.zeros(n_rows, np.int64), []
            for level in range(depth):
                split_features, split_bins = _find_best_splits(
                    flat_bins, nodes, 2**level, derivatives
                )
                splits.append((split_features, bin_edges[split_features, split_bins]))
                nodes = 2 * nodes + (
                    bins[np.arange(n_rows), split_features[nodes]] > split_bins[nodes]
                )
            residual_sums, hessian_sums = (
                np.bincount(nodes, derivative, 2**depth) for derivative in derivatives
            )
            leaf_values = learning_rate * residual_sums / (hessian_sums + _L2_PENALTY)
            margins += leaf_values[nodes]
            trees.append((*map(np.concatenate, zip(*splits)), leaf_values))
        return cls(base_margin, *map(np.array, zip(*trees)))

    def margins(self, features: np.ndarray) -> np.ndarray:
        n_trees, n_internal_nodes = self.thresholds.shape
        tree_ids = np.arange(n_trees)
        nodes = np.zeros((len(features), n_trees), np.int64)
        for _ in range(n_internal_nodes.bit_length()):
            values = np.take_along_axis(
                features, self.split_features[tree_ids, nodes], axis=1
            )
            nodes = 2 * nodes + 1 + (values > self.thresholds[tree_ids, nodes])
        return self.base + self.leaves[tree_ids, nodes - n_internal_nodes].sum(axis=1)


def _compute_bin_edges(column: np.ndarray) -> np.ndarray:
    """Return a feature's upper bin edges: midpoints between distinct values, ending with infinity."""
    values = np.unique(column)
    midpoints = (values[1:] + values[:-1]) / 2
    if len(midpoints) >= _N_BINS:
        midpoints = midpoints[
            np.linspace(0, len(midpoints) - 1, _N_BINS - 1).astype(int)
        ]
    return np.pad(midpoints, (0, _N_BINS - len(midpoints)), constant_values=np.inf)


def _find_best_splits(
    flat_bins: np.ndarray,
    nodes: np.ndarray,
    n_nodes: int,
    derivatives: tuple[np.ndarray, np.ndarray],
) -> tuple[np.ndarray, np.ndarray]:
    """Return the feature and the left child's last bin for each node's highest-gain split.

    Assigning all bins to the left child is always a candidate, and is equivalent to not splitting.
    """
    n_features = flat_bins.shape[1]
    histogram_indices = (flat_bins + nodes[:, None] * n_features * _N_BINS).ravel()
    cum_residual, cum_hessian = (
        np.bincount(
            histogram_indices,
            np.repeat(derivative, n_features),
            n_nodes * n_features * _N_BINS,
        )
        .reshape(n_nodes, n_features, _N_BINS)
        .cumsum(axis=2)
        for derivative in derivatives
    )
    left_gain = cum_residual**2 / (cum_hessian + _L2_PENALTY)
    right_gain = (cum_residual[..., -1:] - cum_residual) ** 2 / (
        cum_hessian[..., -1:] - cum_hessian + _L2_PENALTY
    )
    # Round away floating-point noise so that ties resolve to the first feature.
    return np.divmod(
        (left_gain + right_gain).reshape(n_nodes, -1).round(9).argmax(axis=1), _N_BINS
    )
