"""Random forest training. A fully grown tree scales with its training data, so forests are fitted on a bounded sample.

The trees are independent: the binned sample is broadcast, and each task grows a subset of the trees and writes them to
shared storage. A forest takes hundreds of megabytes, so it stays there instead of being collected to the driver.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from propense.models.ensembles import (
    LEAF,
    NODE_DTYPE,
    TREE_SCHEMA,
    GrowthLimits,
    TreeEnsemble,
    store_trees,
    tree_to_record_batch,
)
from propense.models.examples import Binning, get_feature_columns, fit_binning, point
from propense.operators.splitting import SEED, stratified_sample
from propense.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

# Target work per task (trees * rows), large enough to justify the scheduling overhead.
_WORK_PER_TASK = 500_000


@dataclass(frozen=True)
class ForestSettings:
    """Random forest hyperparameters. Row counts include bootstrap duplicates.

    ``balanced`` weights each class by ``rows / (2 * class rows)``. Inputs with more than ``max_rows`` rows are
    downsampled to that size with a seeded, stratified sample.
    """

    trees: int
    depth: int
    min_split_rows: int = 2
    min_leaf_rows: int = 1
    balanced: bool = False
    bins: int = 32
    max_rows: int = 250_000


def fit_forest(examples: DataFrame, settings: ForestSettings) -> TreeEnsemble:
    spark = examples.sparkSession
    row_count = examples.count()
    binning = fit_binning(examples, row_count, settings.bins)
    sample_df = (
        stratified_sample(examples, "row_id", settings.max_rows)
        if row_count > settings.max_rows
        else examples
    )
    bins, targets = _collect_binned_sample(sample_df, binning)
    broadcast_sample = spark.sparkContext.broadcast((bins, targets))
    limits = GrowthLimits(settings.trees, settings.depth, settings.min_split_rows)

    def grow_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tree_id in (
            tree_id for batch in batches for tree_id in batch["id"].to_pylist()
        ):
            yield tree_to_record_batch(
                tree_id,
                limits.cut(
                    binning.unbinned(
                        _grow_tree(*broadcast_sample.value, settings, tree_id)
                    )
                ),
            )

    num_tasks = min(
        settings.trees, math.ceil(settings.trees * len(targets) / _WORK_PER_TASK)
    )
    tree_ids_df = spark.range(settings.trees, numPartitions=num_tasks)
    trees = store_trees(tree_ids_df.mapInArrow(grow_trees, TREE_SCHEMA))
    broadcast_sample.destroy()
    return TreeEnsemble(trees)


def _collect_binned_sample(
    sample_df: DataFrame, binning: Binning
) -> tuple[np.ndarray, np.ndarray]:
    """Collect the bin indices and targets, ordered by ``row_id``.

    Binning runs on the executors, so the driver receives only one or two bytes per value.
    """
    dtype = np.min_scalar_type(max(map(len, binning.thresholds)))

    def bin_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = np.column_stack(
                [binning.bins_of(batch["point"]), batch["target"].to_numpy()]
            )
            yield pa.record_batch({"rows": [rows.astype(dtype).tobytes()]})

    sorted_df = sample_df.orderBy("row_id").select(
        point(get_feature_columns(sample_df)), "target"
    )
    packed = b"".join(
        batch.rows for batch in sorted_df.mapInArrow(bin_rows, "rows binary").collect()
    )
    rows = np.frombuffer(packed, dtype).reshape(-1, len(binning.thresholds) + 1)
    return rows[:, :-1].copy(), rows[:, -1].astype(np.int32)


def _grow_tree(
    bins: np.ndarray, targets: np.ndarray, settings: ForestSettings, tree_id: int
) -> np.ndarray:
    """Grow a tree level by level on a bootstrap sample, using the Gini criterion.

    Each node considers a random subset of ``sqrt(num_features)`` features.
    """
    (num_rows, num_features), rng = bins.shape, np.random.default_rng([SEED, tree_id])
    max_features = math.ceil(math.sqrt(num_features))
    num_bins = int(bins.max()) + 1
    class_weights = (
        num_rows / (2 * np.maximum(np.bincount(targets, minlength=2), 1))
        if settings.balanced
        else np.ones(2)
    )
    bootstrap_counts = np.bincount(rng.integers(num_rows, size=num_rows))
    rows = np.flatnonzero(bootstrap_counts)
    row_weights = bootstrap_counts.take(rows).astype(float)
    row_nodes = np.zeros(len(rows), np.intp)
    class_counts = np.bincount(targets[rows], row_weights, 2)[:, None]
    levels = []
    while class_counts.size:
        level = np.zeros(class_counts.shape[1], NODE_DTYPE)
        level["feature"], level["depth"], level["rows"] = (
            LEAF,
            len(levels),
            class_counts.sum(axis=0),
        )
        level["value"] = (
            class_weights[1] * class_counts[1] / (class_weights @ class_counts)
        )
        is_splittable = (class_counts.min(axis=0) > 0) & (len(levels) < settings.depth)
        levels.append(level)
        rows, row_weights, row_nodes = _filter_rows_by_node(
            is_splittable, row_nodes, rows, row_weights
        )
        nodes = np.flatnonzero(is_splittable)
        class_counts = class_counts[:, is_splittable]

        candidate_features = rng.random((len(nodes), num_features)).argsort(axis=1)[
            :, :max_features
        ]
        histograms = np.empty((2, len(nodes), max_features, num_bins))
        row_offsets = rows * num_features
        cell_offsets = (targets.take(rows) * len(nodes) + row_nodes) * num_bins
        for candidate in range(max_features):
            cells = cell_offsets + bins.take(
                row_offsets + candidate_features[:, candidate].take(row_nodes)
            )
            histograms[:, :, candidate] = np.bincount(
                cells, row_weights, 2 * len(nodes) * num_bins
            ).reshape(2, len(nodes), num_bins)
        best_cells, gain, left_counts = _find_best_splits(
            histograms, class_counts, class_weights, settings.min_leaf_rows
        )

        is_split = gain > 1e-9
        split_indices = np.flatnonzero(is_split)
        best_cells = best_cells[is_split]
        feature = candidate_features[split_indices, best_cells // num_bins]
        threshold = best_cells % num_bins
        nodes = nodes[split_indices]
        level["feature"][nodes], level["threshold"][nodes], level["gain"][nodes] = (
            feature,
            threshold,
            gain[split_indices],
        )
        level["left"][nodes] = sum(map(len, levels)) + 2 * np.arange(len(nodes))
        rows, row_weights, row_nodes = _filter_rows_by_node(
            is_split, row_nodes, rows, row_weights
        )
        row_nodes = 2 * row_nodes + (
            bins.take(rows * num_features + feature.take(row_nodes))
            > threshold.take(row_nodes)
        )
        class_counts = np.stack([left_counts, class_counts - left_counts], axis=2)[
            :, split_indices
        ].reshape(2, -1)
    return np.concatenate(levels, dtype=NODE_DTYPE)


def _find_best_splits(
    histograms: np.ndarray,
    class_counts: np.ndarray,
    class_weights: np.ndarray,
    min_leaf_rows: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each node's best (feature, bin) cell, its gain and the class counts of its left child.

    ``histograms`` is indexed by class, node, feature and bin. Ties go to the first cell. Most nodes of a deep tree
    contain only a few rows, so only non-empty bins are evaluated.
    """
    (_, num_nodes, max_features, num_bins), histograms = (
        histograms.shape,
        histograms.reshape(2, -1),
    )
    nonempty_cells = np.flatnonzero(np.logical_or(*histograms))
    cell_nodes = nonempty_cells // (max_features * num_bins)
    feature_totals = class_counts.repeat(max_features, axis=1)
    preceding_counts = (feature_totals.cumsum(axis=1) - feature_totals).take(
        nonempty_cells // num_bins, axis=1
    )
    left = histograms.take(nonempty_cells, axis=1).cumsum(axis=1) - preceding_counts
    right = class_counts.take(cell_nodes, axis=1) - left
    gains = (
        _weighted_gini_impurity(class_counts, class_weights)[cell_nodes]
        - _weighted_gini_impurity(left, class_weights)
        - _weighted_gini_impurity(right, class_weights)
    )
    gains *= np.minimum(left[0] + left[1], right[0] + right[1]) >= min_leaf_rows
    node_offsets = np.searchsorted(cell_nodes, np.arange(num_nodes))
    max_gain_indices = np.flatnonzero(
        gains == np.maximum.reduceat(gains, node_offsets)[cell_nodes]
    )
    best_indices = max_gain_indices[np.searchsorted(max_gain_indices, node_offsets)]
    return (
        nonempty_cells[best_indices] % (max_features * num_bins),
        gains[best_indices],
        left[:, best_indices],
    )


def _filter_rows_by_node(
    node_mask: np.ndarray, row_nodes: np.ndarray, *columns: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Filter ``columns`` to the rows whose node is in ``node_mask``, and append those rows' renumbered node indices."""
    if node_mask.all():
        return *columns, row_nodes
    selected_rows = np.flatnonzero(node_mask.take(row_nodes))
    return *(column.take(selected_rows) for column in columns), (
        np.cumsum(node_mask) - 1
    ).take(row_nodes.take(selected_rows))


def _weighted_gini_impurity(
    class_counts: np.ndarray, class_weights: np.ndarray
) -> np.ndarray:
    """Return the Gini impurity multiplied by the total sample weight."""
    negatives = class_weights[0] * class_counts[0]
    positives = class_weights[1] * class_counts[1]
    return 2 * negatives * positives / np.maximum(negatives + positives, 1e-12)
