"""Gradient-boosted trees with log loss and per-feature monotone constraints."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

_NUM_BINS = 64
_L2_REGULARIZATION = 1.0


@dataclass(frozen=True)
class FlatTrees:
    """A tree ensemble in parallel node arrays. Leaves point to themselves, so every row can take ``depth`` steps."""

    bias: float
    depth: int
    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    children: np.ndarray
    value: np.ndarray

    def probability(self, features: np.ndarray) -> np.ndarray:
        """Return each row's positive-class probability, traversing all trees at once, level by level."""
        rows = np.arange(len(features))[:, None]
        nodes = np.tile(self.roots, (len(features), 1))
        for _ in range(self.depth):
            goes_right = features[rows, self.feature[nodes]] > self.threshold[nodes]
            nodes = self.children[nodes, goes_right.astype(np.intp)]
        return _sigmoid(self.bias + self.value[nodes].sum(axis=1))


def fit_monotone_trees(
    features: np.ndarray,
    labels: np.ndarray,
    monotone_constraints: Sequence[int],
    trees: int = 60,
    depth: int = 4,
    learning_rate: float = 0.2,
    min_leaf_rows: int = 3,
) -> FlatTrees:
    """Fit 0/1 ``labels``. The score is non-decreasing in features constrained to 1 and non-increasing for -1.

    A split on a constrained feature must order its child values accordingly, and their midpoint bounds the values in
    each subtree. Without training rows, every score is 0.5.
    """
    bias = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    builder = _TreeBuilder(features, np.asarray(monotone_constraints), min_leaf_rows)
    margins, roots = np.full(len(labels), bias), []
    for _ in range(trees):
        probabilities = _sigmoid(margins)
        root, leaf_values = builder.add_tree(
            probabilities - labels, probabilities * (1 - probabilities), depth
        )
        roots.append(root)
        margins += learning_rate * leaf_values
    feature, threshold, children, value = map(np.array, zip(*builder.nodes))
    return FlatTrees(
        bias,
        depth,
        np.array(roots),
        feature,
        threshold,
        children,
        learning_rate * value,
    )


class _TreeBuilder:
    """Builds trees from histograms of binned features, accumulating (feature, threshold, children, value) nodes."""

    def __init__(
        self, features: np.ndarray, monotone_constraints: np.ndarray, min_leaf_rows: int
    ):
        self.directions = monotone_constraints
        self.min_leaf_rows = min_leaf_rows
        self.nodes = []
        self.cuts = [_compute_bin_thresholds(column) for column in features.T]
        self.bins = np.array(
            [
                np.searchsorted(thresholds, column)
                for thresholds, column in zip(self.cuts, features.T)
            ]
        )

    def add_tree(
        self, gradients: np.ndarray, hessians: np.ndarray, depth: int
    ) -> tuple[int, np.ndarray]:
        """Build a tree and return its root index and the leaf value of each training row."""
        stats = np.array([gradients, hessians, np.ones(len(gradients))])
        leaf_values = np.zeros(len(gradients))

        def build_node(
            rows: np.ndarray, remaining_depth: int, low: float, high: float
        ) -> int:
            node = len(self.nodes)
            leaf_values[rows] = value = _newton_step(
                stats[:, rows].sum(axis=1), low, high
            )[0]
            self.nodes.append((0, np.inf, (node, node), value))
            if remaining_depth and (
                split := self._best_split(rows, stats[:, rows], low, high)
            ):
                feature, split_bin, midpoint = split
                below, above = (low, midpoint), (midpoint, high)
                bounds = {1: (below, above), -1: (above, below), 0: ((low, high),) * 2}[
                    self.directions[feature]
                ]
                is_left = self.bins[feature, rows] <= split_bin
                children = build_node(
                    rows[is_left], remaining_depth - 1, *bounds[0]
                ), build_node(rows[~is_left], remaining_depth - 1, *bounds[1])
                self.nodes[node] = (
                    feature,
                    self.cuts[feature][split_bin],
                    children,
                    value,
                )
            return node

        return (
            build_node(np.arange(len(gradients)), depth, -np.inf, np.inf),
            leaf_values,
        )

    def _best_split(
        self, rows: np.ndarray, stats: np.ndarray, low: float, high: float
    ) -> tuple | None:
        bins = self.bins[:, rows]
        left = np.cumsum(
            [
                [np.bincount(column, stat, _NUM_BINS) for column in bins]
                for stat in stats
            ],
            axis=2,
        )
        right = left[:, :, -1:] - left
        (left_value, left_gain), (right_value, right_gain) = (
            _newton_step(side, low, high) for side in (left, right)
        )
        is_valid = np.minimum(left[2], right[2]) >= self.min_leaf_rows
        is_valid &= self.directions[:, None] * (right_value - left_value) >= 0
        gains = np.where(is_valid, left_gain + right_gain - left_gain[:, -1:], 0)
        feature, split_bin = best = np.unravel_index(gains.argmax(), gains.shape)
        return (
            (feature, split_bin, (left_value[best] + right_value[best]) / 2)
            if gains[best] > 1e-6
            else None
        )


def _compute_bin_thresholds(values: np.ndarray) -> np.ndarray:
    """Return midpoints between adjacent distinct values, chosen at evenly spaced ranks and in the widest gaps."""
    distinct = np.unique(values)
    midpoints = (distinct[:-1] + distinct[1:]) / 2
    if len(midpoints) < _NUM_BINS:
        return midpoints
    widest_gaps = np.argsort(np.diff(distinct), kind="stable")[-_NUM_BINS // 8 :]
    return midpoints[
        np.union1d(
            widest_gaps,
            np.linspace(0, len(midpoints) - 1, _NUM_BINS - 1 - len(widest_gaps)).astype(
                int
            ),
        )
    ]


def _newton_step(
    sums: np.ndarray, low: float, high: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the optimal leaf value within bounds, and its loss reduction, from summed gradients and hessians."""
    gradient = sums[0]
    hessian = sums[1] + _L2_REGULARIZATION
    value = np.clip(-gradient / hessian, low, high)
    return value, -value * (gradient + hessian * value / 2)


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(margins / 2)) / 2
