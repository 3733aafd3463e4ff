"""Gradient-boosted trees with logistic loss, calibrated by isotonic regression.

Spark's built-in boosted trees do not support monotonic constraints. When toxic labels are scarce,
these constraints keep the trees from overfitting to noise and rejecting clean text.
"""

from typing import NamedTuple

import numpy as np

TREES, DEPTH, LEARNING_RATE = 40, 3, 0.25
_BINS = 64
_LEAF_PENALTY = 1.0
_SPLIT_PENALTY = 1.0


class Forest(NamedTuple):
    """Complete binary trees, one per array row. The right child of node ``i`` is ``2i + 2``."""

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    @classmethod
    def fit(
        cls, values: np.ndarray, labels: np.ndarray, is_monotonic: np.ndarray
    ) -> "Forest":
        """Fit by histogram-based Newton boosting.

        The margin is non-decreasing in every feature flagged by ``is_monotonic``.
        """
        quantiles = np.linspace(0, 1, _BINS, endpoint=False)
        bin_edges = np.array(
            [np.quantile(np.unique(column), quantiles) for column in values.T]
        )
        bins = np.column_stack([*map(np.searchsorted, bin_edges, values.T)])
        margins, trees = np.zeros(len(labels)), []
        for _ in range(TREES):
            predicted = 1 / (1 + np.exp(-margins))
            derivatives = labels - predicted, predicted * (1 - predicted)
            features, split_bins, leaves, leaf_indices = _grow_tree(
                bins, derivatives, is_monotonic
            )
            trees.append(
                (features, bin_edges[features, split_bins], LEARNING_RATE * leaves)
            )
            margins += LEARNING_RATE * leaves[leaf_indices]
        return cls(*map(np.array, zip(*trees)))

    def margins(self, values: np.ndarray) -> np.ndarray:
        trees = np.arange(len(self.leaves))
        nodes = np.zeros((len(values), len(trees)), np.int64)
        for _ in range(DEPTH):
            feature_values = np.take_along_axis(
                values, self.features[trees, nodes], axis=1
            )
            nodes = 2 * nodes + 1 + (feature_values > self.thresholds[trees, nodes])
        return self.leaves[trees, nodes - self.features.shape[1]].sum(axis=1)


def _grow_tree(
    bins: np.ndarray,
    derivatives: tuple[np.ndarray, np.ndarray],
    is_monotonic: np.ndarray,
) -> tuple[np.ndarray, ...]:
    """Grow one tree and return its split features, split bins, leaf weights and each row's leaf.

    Rows in bins up to and including a node's split bin go to its left child.
    """
    (num_rows, num_features), splits = bins.shape, []
    node = np.zeros(num_rows, np.int64)
    weights = None
    bounds = np.array([[-np.inf], [np.inf]])
    for level in range(DEPTH):
        shape = 2**level, num_features, _BINS + 1
        flat_bins = (node[:, None] * num_features + np.arange(num_features)) * shape[
            2
        ] + bins
        histograms = [
            np.bincount(flat_bins.ravel(), d.repeat(num_features), np.prod(shape))
            for d in derivatives
        ]
        left, total = np.split(
            np.reshape(histograms, (2, *shape)).cumsum(axis=3), [_BINS], axis=3
        )
        gradients, hessians = np.stack(
            np.broadcast_arrays(left, total - left, total), axis=1
        )
        best_weights = (gradients / (hessians + _LEAF_PENALTY)).clip(
            *bounds[:, :, None, None]
        )
        scores = best_weights * (
            2 * gradients - (hessians + _LEAF_PENALTY) * best_weights
        )
        gains = (scores[0] + scores[1] - scores[2]) * (
            ~is_monotonic[:, None] | (best_weights[0] < best_weights[1])
        )

        nodes = np.arange(shape[0])
        feature, split_bin = np.divmod(
            gains.reshape(shape[0], -1).argmax(axis=1), _BINS
        )
        split_weights = best_weights[:, nodes, feature, split_bin]
        should_split = gains[nodes, feature, split_bin] > _SPLIT_PENALTY
        weights = np.where(should_split, split_weights[:2], split_weights[2])
        # After a monotonic split, no weight in the left subtree may exceed any in the right.
        left_max, right_min = np.where(
            is_monotonic[feature], weights.mean(axis=0), bounds
        )
        bounds = np.where(
            should_split, [[bounds[0], left_max], [right_min, bounds[1]]], weights
        )
        bounds = bounds.transpose(0, 2, 1).reshape(2, -1)
        node = 2 * node + (bins[np.arange(num_rows), feature[node]] > split_bin[node])
        splits.append([feature, split_bin])
    return *np.hstack(splits), weights.T.ravel(), node


def fit_isotonic_curve(margins: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit an isotonic regression by pooling adjacent violators, and return its breakpoints."""
    unique_margins, inverse, counts = np.unique(
        margins, return_inverse=True, return_counts=True
    )
    pools = []
    for max_margin, positives, count in zip(
        unique_margins, np.bincount(inverse, labels), counts
    ):
        min_margin = max_margin
        while pools and pools[-1][2] * count >= positives * pools[-1][3]:
            min_margin, _, prev_positives, prev_count = pools.pop()
            positives, count = positives + prev_positives, count + prev_count
        pools.append((min_margin, max_margin, positives, count))
    return np.transpose(
        [
            (bound, positives / count)
            for *bounds, positives, count in pools
            for bound in bounds
        ]
    )


class CalibratedTrees(NamedTuple):
    """One forest per held-out fold, with a calibration curve fitted on the out-of-fold margins."""

    forests: list[Forest]
    curve: np.ndarray

    @classmethod
    def fit(
        cls,
        values: np.ndarray,
        labels: np.ndarray,
        folds: np.ndarray,
        is_monotonic: np.ndarray,
    ) -> "CalibratedTrees":
        forests, margins = [], np.zeros(len(labels))
        for fold in np.unique(folds):
            holdout_mask = folds == fold
            train_mask = holdout_mask if holdout_mask.all() else ~holdout_mask
            forests.append(
                Forest.fit(values[train_mask], labels[train_mask], is_monotonic)
            )
            margins[holdout_mask] = forests[-1].margins(values[holdout_mask])
        return cls(forests, fit_isotonic_curve(margins, labels))

    def probabilities(self, values: np.ndarray) -> np.ndarray:
        margins = np.mean([forest.margins(values) for forest in self.forests], axis=0)
        return np.interp(margins, *self.curve)
