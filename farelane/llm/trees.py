"""Decision trees and gradient-boosted trees for binary classification on small tables of numeric features."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

_NUM_BINS = 64
_MIN_SPLIT_GAIN = 1e-6


class Tree(NamedTuple):
    """A tree stored as parallel node arrays. A row goes to ``child``, or to ``child + 1`` if above ``threshold``.

    A leaf is its own child and has an infinite threshold.
    """

    feature: np.ndarray
    threshold: np.ndarray
    child: np.ndarray
    value: np.ndarray
    depth: int

    def predict(self, features: np.ndarray) -> np.ndarray:
        """Return the leaf value for each row."""
        rows = np.arange(len(features))
        nodes = np.zeros(len(features), np.intp)
        for _ in range(self.depth):
            nodes = self.child[nodes] + (
                features[rows, self.feature[nodes]] > self.threshold[nodes]
            )
        return self.value[nodes]


class BoostedTrees(NamedTuple):
    """An ensemble of trees whose predictions sum to the log-odds of the positive class."""

    trees: list[Tree]

    def margins(self, features: np.ndarray) -> np.ndarray:
        """Return the log-odds for each row."""
        return sum(
            (tree.predict(features) for tree in self.trees), np.zeros(len(features))
        )


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities without overflow."""
    return 0.5 + 0.5 * np.tanh(margins / 2)


def fit_tree(
    features: np.ndarray,
    labels: np.ndarray,
    depth: int,
    leaf_rows: int,
    constraints: Sequence[int] = (),
) -> Tree:
    """Fit a decision tree by Gini impurity. Each leaf holds its fraction of positive labels.

    ``constraints`` are per-feature monotonic constraints on the splits: with 1, higher values may only raise the
    probability of the positive class, and with -1 they may only lower it.
    """
    return _TreeBuilder(features, depth, leaf_rows, 0.0, constraints).grow(
        labels.astype(float), np.ones(len(labels))
    )


def fit_boosted_trees(
    features: np.ndarray, labels: np.ndarray, trees: int, depth: int, rate: float
) -> BoostedTrees:
    """Fit gradient-boosted trees. Each tree takes one Newton step on the logistic loss, scaled by ``rate``."""
    builder = _TreeBuilder(features, depth, leaf_weight=0.5, penalty=1.0)
    margins, ensemble = np.zeros(len(labels)), []
    for _ in range(trees):
        probabilities = sigmoid(margins)
        tree = builder.grow(labels - probabilities, probabilities * (1 - probabilities))
        ensemble.append(tree._replace(value=rate * tree.value))
        margins += ensemble[-1].predict(features)
    return BoostedTrees(ensemble)


class _TreeBuilder:
    """Builds trees on one binned feature matrix. A node's value is ``sum(targets) / (sum(weights) + penalty)``."""

    def __init__(
        self,
        features: np.ndarray,
        depth: int,
        leaf_weight: float,
        penalty: float,
        constraints: Sequence[int] = (),
    ) -> None:
        self._depth = depth
        self._leaf_weight = leaf_weight
        self._penalty = penalty
        self._trends = np.array(constraints or [0])[:, None]
        self._cuts = [_cuts(column) for column in features.T]
        self._bins = np.column_stack(
            [
                np.searchsorted(edges, column)
                for edges, column in zip(self._cuts, features.T)
            ]
        )

    def grow(self, targets: np.ndarray, weights: np.ndarray) -> Tree:
        queue, nodes = [(np.arange(len(targets)), 0)], []
        for node_id, (rows, level) in enumerate(queue):
            value = targets[rows].sum() / max(
                weights[rows].sum() + self._penalty, 1e-12
            )
            split = (
                self._best_split(rows, targets, weights)
                if level < self._depth
                else None
            )
            if split is None:
                nodes.append((0, np.inf, node_id, value))
                continue
            feature, split_bin = split
            nodes.append((feature, self._cuts[feature][split_bin], len(queue), value))
            is_left = self._bins[rows, feature] <= split_bin
            queue += [(rows[is_left], level + 1), (rows[~is_left], level + 1)]
        return Tree(*map(np.array, zip(*nodes)), self._depth)

    def _best_split(
        self, rows: np.ndarray, targets: np.ndarray, weights: np.ndarray
    ) -> tuple[int, int] | None:
        n_features = len(self._cuts)
        bin_ids = (self._bins[rows] + _NUM_BINS * np.arange(n_features)).ravel()
        left_target, left_weight = (
            np.bincount(
                bin_ids, np.repeat(values[rows], n_features), n_features * _NUM_BINS
            )
            .reshape(n_features, _NUM_BINS)
            .cumsum(axis=1)
            for values in (targets, weights)
        )
        target = left_target[:, -1:]
        weight = left_weight[:, -1:]
        gain = self._merit(left_target, left_weight) + self._merit(
            target - left_target, weight - left_weight
        )
        gain -= self._merit(target, weight)
        gain[np.minimum(left_weight, weight - left_weight) < self._leaf_weight] = 0
        gain[self._trends * (target * left_weight - left_target * weight) < 0] = 0
        return (
            divmod(int(gain.argmax()), _NUM_BINS)
            if gain.max() > _MIN_SPLIT_GAIN
            else None
        )

    def _merit(self, target: np.ndarray, weight: np.ndarray) -> np.ndarray:
        return target**2 / np.maximum(weight + self._penalty, 1e-12)


def _cuts(column: np.ndarray) -> np.ndarray:
    values = np.unique(column)
    if len(values) > _NUM_BINS:
        values = np.unique(
            np.quantile(column, np.linspace(0, 1, _NUM_BINS), method="nearest")
        )
    return (values[1:] + values[:-1]) / 2
