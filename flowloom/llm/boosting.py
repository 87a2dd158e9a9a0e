"""Gradient-boosted oblivious trees for binary classification. All nodes at a level share the same split.

Scoring a tree therefore takes one vectorized NumPy comparison per level.
"""

from dataclasses import dataclass

import numpy as np

from flowloom.llm.weak_supervision import sigmoid

_NUM_BINS = 32
_L2_REGULARIZATION = 5.0
_ROW_SAMPLE_FRACTION = 0.25
_FEATURE_SAMPLE_FRACTION = 0.5


@dataclass(frozen=True)
class BoostedTrees:
    """An ensemble storing each tree's per-level split features and thresholds, and its leaf values."""

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def log_odds(self, inputs: np.ndarray) -> np.ndarray:
        """Predict the log-odds of the positive class. ``inputs`` has shape ``(n_features, n_samples)``."""
        total = np.zeros(inputs.shape[1])
        for features, thresholds, leaf_values in zip(
            self.features, self.thresholds, self.leaves, strict=True
        ):
            total += leaf_values[_leaf_indices(inputs, features, thresholds)]
        return total


def fit_boosted_trees(
    inputs: np.ndarray,
    labels: np.ndarray,
    trees: int = 100,
    depth: int = 5,
    learning_rate: float = 0.3,
    seed: int = 42,
) -> BoostedTrees:
    """Fit trees by Newton boosting on log loss, using histogram-based splits with row and feature subsampling."""
    rng = np.random.default_rng(seed)
    bin_edges = np.array([_compute_bin_edges(values) for values in inputs])
    bins = np.array(
        [
            np.searchsorted(edges, values)
            for edges, values in zip(bin_edges, inputs, strict=True)
        ],
        np.uint8,
    )
    log_odds, fitted_trees = np.zeros(len(labels)), []
    for _ in range(trees):
        sampled_rows = np.flatnonzero(rng.random(len(labels)) < _ROW_SAMPLE_FRACTION)
        sampled_features = rng.permutation(len(inputs))[
            : max(round(len(inputs) * _FEATURE_SAMPLE_FRACTION), 1)
        ]
        probs = sigmoid(log_odds[sampled_rows])
        split_features, split_bins, leaf_values = _grow_tree(
            bins[sampled_features][:, sampled_rows],
            labels[sampled_rows] - probs,
            probs * (1 - probs),
            depth,
        )
        features = sampled_features[split_features]
        thresholds = bin_edges[sampled_features[split_features], split_bins]
        log_odds += (
            learning_rate * leaf_values[_leaf_indices(inputs, features, thresholds)]
        )
        fitted_trees.append((features, thresholds, learning_rate * leaf_values))
    return BoostedTrees(*map(np.array, zip(*fitted_trees, strict=True)))


def _compute_bin_edges(values: np.ndarray) -> np.ndarray:
    """Compute quantile bin edges, half from all values and half from distinct values so rare values are covered."""
    quantiles = np.linspace(0, 1, _NUM_BINS // 2, endpoint=False)
    return np.sort(
        [
            np.quantile(data, quantiles, method="lower")
            for data in (values, np.unique(values))
        ],
        axis=None,
    )[1:]


def _grow_tree(
    bins: np.ndarray, residuals: np.ndarray, hessians: np.ndarray, depth: int
) -> tuple[list, list, np.ndarray]:
    leaf_ids = np.zeros(bins.shape[1], np.int64)
    split_features = []
    split_bins = []
    for level in range(depth):
        histogram_indices = leaf_ids * _NUM_BINS + bins
        histograms = [
            [
                np.bincount(indices, weights, _NUM_BINS << level)
                for indices in histogram_indices
            ]
            for weights in (residuals, hessians)
        ]
        left_sums = np.reshape(histograms, (2, len(bins), -1, _NUM_BINS)).cumsum(axis=3)
        gains = sum(
            residual_sum**2 / (hessian_sum + _L2_REGULARIZATION)
            for residual_sum, hessian_sum in (
                left_sums,
                left_sums[..., -1:] - left_sums,
            )
        )
        best_feature, best_bin = divmod(
            gains.sum(axis=1)[:, :-1].argmax(), _NUM_BINS - 1
        )
        split_features.append(best_feature)
        split_bins.append(best_bin)
        leaf_ids = 2 * leaf_ids + (bins[best_feature] > best_bin)
    leaf_values = np.bincount(leaf_ids, residuals, 1 << depth) / (
        np.bincount(leaf_ids, hessians, 1 << depth) + _L2_REGULARIZATION
    )
    return split_features, split_bins, leaf_values


def _leaf_indices(
    inputs: np.ndarray, features: np.ndarray, thresholds: np.ndarray
) -> np.ndarray:
    leaf_ids = np.zeros(inputs.shape[1], np.uint16)
    for feature, threshold in zip(features, thresholds, strict=True):
        leaf_ids += leaf_ids + (inputs[feature] > threshold)
    return leaf_ids
