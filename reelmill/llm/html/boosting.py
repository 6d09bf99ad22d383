"""Gradient-boosted trees for binary classification.

The trees are oblivious: all nodes at the same depth use the same split. Evaluating a tree takes a
few vectorized comparisons and one table lookup, which scales to millions of DOM nodes.
"""

from dataclasses import dataclass

import numpy as np

from reelmill.llm.learning import sigmoid

_NUM_BINS = 24
_LEAF_L2_PENALTY = 1.0
_MAX_DELTA_STEP = 3.0
_ROWS_PER_TREE = 8_000


@dataclass(frozen=True)
class Tree:
    """An oblivious tree with one (feature, threshold) split per level and one value per leaf."""

    questions: tuple[tuple[int, float], ...]
    values: np.ndarray


def _get_leaf_indices(
    splits: tuple[tuple[int, float], ...], features: np.ndarray
) -> np.ndarray:
    leaves = np.zeros(features.shape[1], np.uint8)
    for feature, threshold in splits:
        leaves += leaves + (features[feature] > threshold)
    return leaves


@dataclass(frozen=True)
class BoostedTrees:
    """A tree ensemble whose leaf values sum to log-odds."""

    trees: tuple[Tree, ...]

    def margins(self, features: np.ndarray) -> np.ndarray:
        """Return the log-odds of each example; ``features`` has one column per example."""
        return sum(
            tree.values.take(_get_leaf_indices(tree.questions, features))
            for tree in self.trees
        )


def _find_best_splits(
    binned: np.ndarray, residuals: np.ndarray, hessians: np.ndarray, depth: int
) -> list[tuple[int, int]]:
    """Greedily select each level's (feature, bin) split to maximize the gain across all leaves."""
    splits = []
    leaves = np.zeros(binned.shape[1], np.int64)
    for level in range(depth):
        hist_idx = leaves * _NUM_BINS + binned
        cum_resid, cum_hess = (
            np.array(
                [np.bincount(row, weights, _NUM_BINS << level) for row in hist_idx]
            )
            .reshape(len(hist_idx), -1, _NUM_BINS)
            .cumsum(axis=2)
            for weights in (residuals, hessians)
        )
        child_sums = (
            (cum_resid, cum_hess),
            (cum_resid[:, :, -1:] - cum_resid, cum_hess[:, :, -1:] - cum_hess),
        )
        gains = sum(
            resid**2 / (hess + _LEAF_L2_PENALTY) for resid, hess in child_sums
        ).sum(axis=1)
        feature, bin_idx = np.unravel_index(
            gains[:, :-1].argmax(), (len(hist_idx), _NUM_BINS - 1)
        )
        splits.append((int(feature), int(bin_idx)))
        leaves = 2 * leaves + (binned[feature] > bin_idx)
    return splits


def fit_trees(
    features: np.ndarray,
    labels: np.ndarray,
    trees: int = 160,
    depth: int = 6,
    learning_rate: float = 0.3,
) -> BoostedTrees:
    """Fit boosted trees by minimizing logistic loss with Newton steps.

    Each tree's splits are selected using a random half of the features and examples sampled in
    proportion to their absolute residual. Leaf values are computed from all examples.
    """
    rng = np.random.default_rng(0)
    bin_edges = np.quantile(
        features, np.linspace(0, 1, _NUM_BINS)[:-1], axis=1, method="lower"
    ).T
    binned = np.array(
        [np.searchsorted(*pair) for pair in zip(bin_edges, features)], np.uint8
    )
    ensemble, margins = [], np.zeros(len(labels))
    for _ in range(trees):
        probs = sigmoid(margins)
        residuals, hessians = labels - probs, probs * (1 - probs)
        row_probs = np.minimum(
            np.abs(residuals) * _ROWS_PER_TREE / np.abs(residuals).sum(), 1
        )
        rows = np.flatnonzero(rng.random(len(row_probs)) < row_probs)
        feature_ids = rng.permutation(len(binned))[: len(binned) // 2 + 1]
        sample = (
            binned[feature_ids][:, rows],
            residuals[rows] / row_probs[rows],
            hessians[rows] / row_probs[rows],
        )
        bin_splits = (
            (feature_ids[feature], bin_idx)
            for feature, bin_idx in _find_best_splits(*sample, depth)
        )
        splits = tuple(
            (int(feature), float(bin_edges[feature, bin_idx]))
            for feature, bin_idx in bin_splits
        )

        leaves = _get_leaf_indices(splits, features)
        resid_sum, hess_sum = (
            np.bincount(leaves, weights, 1 << depth)
            for weights in (residuals, hessians)
        )
        values = learning_rate * np.clip(
            resid_sum / (hess_sum + _LEAF_L2_PENALTY), -_MAX_DELTA_STEP, _MAX_DELTA_STEP
        )
        ensemble.append(Tree(splits, values))
        margins += values[leaves]
    return BoostedTrees(tuple(ensemble))
