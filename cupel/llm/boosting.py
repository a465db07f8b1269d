"""Histogram-based gradient-boosted trees for binary classification, stored as flat arrays."""

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class BoostingConfig:
    """Training hyperparameters. `l2` regularizes leaf values, and `min_weight` is the minimum hessian sum per leaf."""

    trees: int = 60
    depth: int = 4
    bins: int = 64
    learning_rate: float = 0.15
    l2: float = 5.0
    min_weight: float = 1.0


@dataclass(frozen=True)
class Forest:
    """Complete binary trees, one per row of each array. The children of node i are 2i + 1 and 2i + 2.

    A sample goes right if its feature value exceeds the node's threshold, which is infinite if no split reduced loss.
    """

    base: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def predict(self, samples: np.ndarray) -> np.ndarray:
        """Return the probability of label 1 for each sample. Each level is evaluated for all samples and trees at once."""
        num_trees, num_internal_nodes = self.features.shape
        trees = np.arange(num_trees)
        nodes = np.zeros((len(samples), num_trees), np.intp)
        for _ in range(num_internal_nodes.bit_length()):
            feature_values = np.take_along_axis(
                samples, self.features[trees, nodes], axis=1
            )
            nodes = 2 * nodes + 1 + (feature_values > self.thresholds[trees, nodes])
        return _sigmoid(
            self.base + self.leaves[trees, nodes - num_internal_nodes].sum(axis=1)
        )


def fit_forest(
    samples: np.ndarray, labels: np.ndarray, config: BoostingConfig = BoostingConfig()
) -> Forest:
    """Fit a forest by minimizing logistic loss with Newton steps. With no training samples, it predicts 0.5."""
    (num_samples, num_features), num_internal_nodes = samples.shape, 2**config.depth - 1
    forest = Forest(
        base=float(np.log((labels.sum() + 0.5) / (num_samples - labels.sum() + 0.5))),
        features=np.zeros((config.trees, num_internal_nodes), np.intp),
        thresholds=np.full((config.trees, num_internal_nodes), np.inf),
        leaves=np.zeros((config.trees, num_internal_nodes + 1)),
    )
    if not num_samples:
        return forest
    edges = np.stack([_bin_edges(column, config.bins) for column in samples.T])
    binned = np.stack(
        [
            np.searchsorted(edges[feature], samples[:, feature])
            for feature in range(num_features)
        ]
    )

    margins = np.full(num_samples, forest.base)
    rows = np.arange(num_samples)
    for tree in range(config.trees):
        probabilities = _sigmoid(margins)
        gradients, hessians = probabilities - labels, probabilities * (
            1 - probabilities
        )
        nodes = np.zeros(num_samples, np.intp)
        for level in range(config.depth):
            histograms = (
                _histograms(binned, nodes, weights, 2**level, config.bins)
                for weights in (gradients, hessians)
            )
            features, split_bins = _best_splits(*histograms, config)
            level_slice = slice(2**level - 1, 2 ** (level + 1) - 1)
            forest.features[tree, level_slice], forest.thresholds[tree, level_slice] = (
                features,
                edges[features, split_bins],
            )
            nodes = 2 * nodes + (binned[features[nodes], rows] > split_bins[nodes])
        leaf_gradients, leaf_hessians = (
            np.bincount(nodes, weights, num_internal_nodes + 1)
            for weights in (gradients, hessians)
        )
        forest.leaves[tree] = (
            -config.learning_rate * leaf_gradients / (leaf_hessians + config.l2)
        )
        margins += forest.leaves[tree, nodes]
    return forest


def _bin_edges(column: np.ndarray, num_bins: int) -> np.ndarray:
    """Return the upper edges of quantile bins, each midway between two observed values. The last edge is infinite."""
    distinct_values = np.append(np.unique(column), np.inf)
    quantile_indices = np.searchsorted(
        distinct_values,
        np.quantile(column, np.arange(1, num_bins + 1) / num_bins, method="lower"),
    )
    return (
        distinct_values[quantile_indices] + distinct_values[quantile_indices + 1]
    ) / 2


def _histograms(
    binned: np.ndarray,
    nodes: np.ndarray,
    weights: np.ndarray,
    num_nodes: int,
    num_bins: int,
) -> np.ndarray:
    """Sum `weights` by node, feature and bin."""
    node_offsets = nodes * num_bins
    sums = [
        np.bincount(node_offsets + feature_bins, weights, num_nodes * num_bins).reshape(
            -1, num_bins
        )
        for feature_bins in binned
    ]
    return np.stack(sums, axis=1)


def _best_splits(
    gradients: np.ndarray, hessians: np.ndarray, config: BoostingConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return each node's best split feature and the last bin of its left child (the final bin if no split has gain)."""
    left_gradient = gradients.cumsum(axis=2)
    left_hessian = hessians.cumsum(axis=2)
    total_gradient = left_gradient[..., -1:]
    total_hessian = left_hessian[..., -1:]
    gains = (
        left_gradient**2 / (left_hessian + config.l2)
        + (total_gradient - left_gradient) ** 2
        / (total_hessian - left_hessian + config.l2)
        - total_gradient**2 / (total_hessian + config.l2)
    )
    gains[
        np.minimum(left_hessian, total_hessian - left_hessian) < config.min_weight
    ] = 0
    gains = gains.reshape(len(gains), -1)
    return np.divmod(
        np.where(gains.max(axis=1) > 0, gains.argmax(axis=1), config.bins - 1),
        config.bins,
    )


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)
