"""Gradient-boosted trees with logistic loss, for a training set of bounded size.

The trees are complete binary trees stored in plain arrays, so a task can score all candidates in a
batch with a few NumPy operations, on the executor that holds their texts.
"""

from dataclasses import dataclass

import numpy as np

_NUM_BINS = 32
_L2_REGULARIZATION = 1.0


@dataclass(frozen=True)
class BoostedTrees:
    """A tree ensemble stored as arrays with one row per tree.

    Node k routes a sample to node 2k + 2 if its feature value exceeds the split threshold in `cut`,
    and to node 2k + 1 otherwise.
    """

    feature: np.ndarray
    cut: np.ndarray
    leaf: np.ndarray

    def margins(self, features: np.ndarray) -> np.ndarray:
        """Return the predicted log-odds for each row of `features`."""
        log_odds = np.zeros(len(features))
        row_idx = np.arange(len(features))
        n_internal_nodes = self.cut.shape[1]
        for split_features, thresholds, leaf_values in zip(
            self.feature, self.cut, self.leaf
        ):
            node_idx = np.zeros(len(features), int)
            for _ in range(n_internal_nodes.bit_length()):
                node_idx = (
                    2 * node_idx
                    + 1
                    + (
                        features[row_idx, split_features[node_idx]]
                        > thresholds[node_idx]
                    )
                )
            log_odds += leaf_values[node_idx - n_internal_nodes]
        return log_odds


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(margins / 2)) / 2


def fit_trees(
    features: np.ndarray,
    labels: np.ndarray,
    n_trees: int = 60,
    depth: int = 5,
    learning_rate: float = 0.3,
) -> BoostedTrees:
    """Fit each tree with a Newton step, choosing splits from histograms over quantile bins."""
    bin_edges = np.quantile(
        features, np.linspace(0, 1, _NUM_BINS), axis=0, method="lower"
    ).T
    bins = np.column_stack(
        [np.searchsorted(edges, column) for edges, column in zip(bin_edges, features.T)]
    )
    margins, trees = np.zeros(len(features)), []
    for _ in range(n_trees):
        probs = sigmoid(margins)
        residuals, hessians = labels - probs, probs * (1 - probs)
        node_idx, splits = np.zeros(len(features), int), []
        for level in range(depth):
            split_features, split_bins = _find_best_splits(
                bins, node_idx, 1 << level, residuals, hessians
            )
            splits.append((split_features, bin_edges[split_features, split_bins]))
            node_idx = 2 * node_idx + (
                bins[np.arange(len(features)), split_features[node_idx]]
                > split_bins[node_idx]
            )
        residual_sums, hessian_sums = (
            np.bincount(node_idx, values, 1 << depth)
            for values in (residuals, hessians)
        )
        leaf_values = (
            learning_rate * residual_sums / (hessian_sums + _L2_REGULARIZATION)
        )
        margins += leaf_values[node_idx]
        trees.append((*map(np.concatenate, zip(*splits)), leaf_values))
    return BoostedTrees(*map(np.array, zip(*trees)))


def fit_platt(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit Platt scaling on held-out margins, returning the scale and shift that calibrate them."""
    n_positives = labels.sum()
    targets = np.where(
        labels,
        (n_positives + 1) / (n_positives + 2),
        1 / (len(labels) - n_positives + 2),
    )
    design_matrix = np.column_stack([margins, np.ones(len(margins))])
    weights = np.zeros(2)
    for _ in range(25):
        probs = sigmoid(design_matrix @ weights)
        hessian = design_matrix.T @ (
            design_matrix * (probs * (1 - probs))[:, None]
        ) + 1e-6 * np.eye(2)
        weights += np.linalg.solve(hessian, design_matrix.T @ (targets - probs))
    return float(weights[0]), float(weights[1])


def _find_best_splits(
    bins: np.ndarray,
    node_idx: np.ndarray,
    n_nodes: int,
    residuals: np.ndarray,
    hessians: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the highest-gain split for each node in a level: its feature and last left-side bin."""
    shape = n_nodes, bins.shape[1], _NUM_BINS
    histogram_idx = (
        (node_idx[:, None] * shape[1] + np.arange(shape[1])) * _NUM_BINS + bins
    ).ravel()
    left_residual, left_hessian = (
        np.bincount(histogram_idx, np.repeat(values, shape[1]), np.prod(shape))
        .reshape(shape)
        .cumsum(axis=2)
        for values in (residuals, hessians)
    )
    right_residual = left_residual[..., -1:] - left_residual
    right_hessian = left_hessian[..., -1:] - left_hessian
    gain = left_residual**2 / (
        left_hessian + _L2_REGULARIZATION
    ) + right_residual**2 / (right_hessian + _L2_REGULARIZATION)
    return np.divmod(gain.reshape(n_nodes, -1).argmax(axis=1), _NUM_BINS)
