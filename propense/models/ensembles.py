"""Random forests and boosted models stored as node arrays, with Arrow batch scoring and pruning without refitting."""

import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSelector, FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from propense.models.examples import as_matrix
from propense.shipping import register_pickle_by_value
from propense.sources.documents import (
    exists,
    qualify_path,
    read_document,
    write_document,
)
from propense.sources.tables import create_local_df, write_table
from propense.sources.workspace import new_work_folder

register_pickle_by_value(__name__)

# A tree is an array of nodes, root first. A row goes to ``left``, or to ``left + 1`` if it exceeds the threshold.
NODE_DTYPE = np.dtype(
    [
        ("feature", "<i2"),
        ("depth", "<i2"),
        ("left", "<i4"),
        ("threshold", "<f8"),
        ("value", "<f8"),
        ("gain", "<f8"),
        ("rows", "<i8"),
    ]
)
LEAF = -1

TREE_SCHEMA = "tree int, nodes binary"
_TREES_PER_FILE = 20

# Approximate number of bytes of rows that a task buffers for each pass over the trees.
_SCORING_BATCH_BYTES = 16 * 1024 * 1024

# Up to this many nodes, evaluating every split on whole columns is faster than traversing the tree per row.
SMALL_TREE_NODES = 256

# Trees share candidate thresholds, so this many comparison results are cached, at one bit per row.
_SPLIT_CACHE_SIZE = 1_024

# Number of rows that traverse a tree together, chosen to fit in the CPU cache.
_TRAVERSAL_BATCH_ROWS = 8_192


class GrowthLimits(NamedTuple):
    """Stopping criteria for tree growth. A split never depends on later ones, so limits can be tightened after fitting."""

    trees: int
    depth: int
    min_split_rows: int = 0

    def stops(self, tree: np.ndarray) -> np.ndarray:
        """Return a mask of the nodes that may not be split."""
        return (tree["depth"] >= self.depth) | (tree["rows"] < self.min_split_rows)

    def cut(self, tree: np.ndarray) -> np.ndarray:
        """Return a copy of the tree, pruned as if it had been grown with these limits."""
        tree = tree.copy()
        tree["feature"][self.stops(tree)] = LEAF
        return tree

    def values(self, tree: np.ndarray) -> np.ndarray:
        """Return the pruned tree's prediction for each node of the unpruned tree."""
        pruned_splits = np.flatnonzero(self.stops(tree) & (tree["feature"] != LEAF))
        ancestors = np.arange(len(tree))
        left_children = tree["left"][pruned_splits]
        ancestors[left_children] = ancestors[left_children + 1] = pruned_splits
        while not np.array_equal(
            next_ancestors := ancestors.take(ancestors), ancestors
        ):
            ancestors = next_ancestors
        return tree["value"].take(ancestors)


def descend(tree: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Traverse the tree and return the leaf index for each row of ``points``."""
    # Leaves point to themselves, so rows can advance several steps before the finished ones are filtered out.
    is_split = tree["feature"] != LEAF
    feature = np.maximum(tree["feature"], 0, dtype=np.intp)
    left = np.where(is_split, tree["left"], np.arange(len(tree)))
    threshold = np.where(is_split, tree["threshold"], np.inf)
    leaves = np.zeros(len(points), np.intp)
    for start in range(0, len(points), _TRAVERSAL_BATCH_ROWS):
        values = points[start : start + _TRAVERSAL_BATCH_ROWS].ravel()
        current_nodes = leaves[start : start + _TRAVERSAL_BATCH_ROWS]
        active_rows = np.arange(len(current_nodes))
        while len(active_rows):
            nodes = current_nodes.take(active_rows)
            row_offsets = active_rows * points.shape[1]
            for _ in range(5):
                nodes = left.take(nodes) + (
                    values.take(row_offsets + feature.take(nodes))
                    > threshold.take(nodes)
                )
            current_nodes[active_rows] = nodes
            active_rows = active_rows.compress(is_split.take(nodes))
    return leaves


def find_leaves_by_bitmap(
    tree: np.ndarray, rows: int, above: Callable[[int, float], np.ndarray]
) -> np.ndarray:
    """Return each row's leaf index in a small tree. ``above(feature, threshold)`` gives the bitmap of rows that go right."""
    bitmaps = {0: np.full((rows + 7) // 8, 255, np.uint8)}
    # One bit plane per bit of the node index, marking the rows whose leaf index has that bit set.
    planes = list(np.zeros(((len(tree) - 1).bit_length(), len(bitmaps[0])), np.uint8))
    for node, (feature, left, threshold) in enumerate(
        tree[["feature", "left", "threshold"]].tolist()
    ):
        if (node_bitmap := bitmaps.pop(node, None)) is None:
            continue
        if feature != LEAF:
            bitmaps[left + 1] = node_bitmap & above(feature, threshold)
            bitmaps[left] = node_bitmap ^ bitmaps[left + 1]
            continue
        for bit, plane in enumerate(planes):
            if node >> bit & 1:
                plane |= node_bitmap
    leaves = np.zeros(rows, np.uint8)
    for plane in reversed(planes):
        leaves += leaves + np.unpackbits(plane, count=rows)
    return leaves


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds * 0.5)) * 0.5


@dataclass(frozen=True)
class StoredTrees:
    """Trees in shared storage, read one file at a time so that no process holds an entire forest in memory."""

    folder: str
    files: tuple[str, ...]
    count: int

    def table(self, spark: SparkSession) -> DataFrame:
        def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for file_index in (
                file_index
                for batch in batches
                for file_index in batch["id"].to_pylist()
            ):
                yield from _read_parquet_file(
                    self.folder, self.files[file_index], ["tree", "nodes"]
                ).to_batches()

        return spark.range(len(self.files), numPartitions=len(self.files)).mapInArrow(
            read_files, TREE_SCHEMA
        )

    def __len__(self) -> int:
        return self.count

    def __iter__(self) -> Iterator[np.ndarray]:
        for file_name in self.files:
            for nodes in _read_parquet_file(self.folder, file_name, ["nodes"])["nodes"]:
                yield np.frombuffer(nodes.as_py(), NODE_DTYPE)


def store_trees(table: DataFrame) -> StoredTrees:
    """Write a ``TREE_SCHEMA`` DataFrame to shared storage. Each partition must hold a sorted, contiguous range of trees."""
    path = new_work_folder(table.sparkSession, "forest")
    table.write.option("maxRecordsPerFile", _TREES_PER_FILE).parquet(
        path, compression="zstd"
    )
    fs, root = FileSystem.from_uri(folder := qualify_path(table.sparkSession, path))
    file_names = [
        file.base_name
        for file in fs.get_file_info(FileSelector(root))
        if file.extension == "parquet"
    ]
    tree_ids_by_file = {
        name: _read_parquet_file(folder, name, ["tree"])["tree"].to_pylist()
        for name in file_names
    }
    return StoredTrees(
        folder,
        tuple(sorted(file_names, key=tree_ids_by_file.get)),
        sum(map(len, tree_ids_by_file.values())),
    )


def _read_parquet_file(folder: str, file_name: str, columns: list[str]) -> pa.Table:
    fs, root = FileSystem.from_uri(folder)
    with fs.open_input_file(f"{root}/{file_name}") as source:
        return pq.ParquetFile(source).read(columns, use_threads=False)


def tree_to_record_batch(number: int, tree: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch(
        {"tree": pa.array([number], pa.int32()), "nodes": [tree.tobytes()]}
    )


@dataclass(frozen=True)
class TreeEnsemble:
    """A forest or boosted model. Leaf values are probabilities to average or, if ``bias`` is set, log odds to add to it."""

    trees: list[np.ndarray] | StoredTrees
    bias: float | None = None
    uid: str = field(default_factory=lambda: uuid.uuid4().hex)

    def probabilities(
        self, points: Column, variants: Sequence[GrowthLimits | None] = (None,)
    ) -> Column:
        """Return an array column of positive-class probabilities, one per variant. ``None`` uses the unpruned ensemble."""

        @F.arrow_udf("array<double>")
        def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for matrix in _coalesce_into_matrices(batches):
                yield _columns_to_list_array(self._probabilities(matrix, variants))

        return score(points)

    def staged_log_loss(self, examples: DataFrame, points: Column) -> dict[int, float]:
        """Return a boosted model's mean log loss after each tree.

        Losses are pre-aggregated within each task, which avoids emitting a record per row and tree.
        """

        def sum_losses(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            losses, num_rows = np.zeros(len(self.trees)), 0
            for matrix in _coalesce_into_matrices(batch["signed"] for batch in batches):
                signs = matrix[:, -1].copy()
                total = np.zeros(len(matrix))
                num_rows = num_rows + len(matrix)
                for tree_index, values in enumerate(self._leaf_values(matrix)):
                    total += values
                    margins = (self.bias + total) * signs
                    losses[tree_index] += (
                        np.log1p(np.exp(-np.abs(margins))).sum()
                        - np.minimum(margins, 0).sum()
                    )
            if num_rows:
                yield pa.record_batch(
                    {
                        "tree": np.arange(len(losses)),
                        "loss": losses,
                        "rows": [num_rows] * len(losses),
                    }
                )

        labeled_points = F.array_append(
            points, F.when(F.col("target") == 1, 1.0).otherwise(-1.0)
        ).alias("signed")
        partial_sums_df = examples.select(labeled_points).mapInArrow(
            sum_losses, "tree bigint, loss double, rows bigint"
        )
        return dict(
            partial_sums_df.groupBy("tree").agg(F.sum("loss") / F.sum("rows")).collect()
        )

    def gain_shares(self, features: int) -> np.ndarray:
        """Return each feature's share of the total split gain."""
        gains = np.zeros(features)
        for tree in self.trees:
            splits = tree[tree["feature"] != LEAF]
            np.add.at(gains, splits["feature"], splits["gain"])
        return gains / (gains.sum() or 1)

    def _leaf_values(self, matrix: np.ndarray) -> Iterator[np.ndarray]:
        return (tree["value"].take(leaves) for tree, leaves in self._leaves(matrix))

    def _leaves(self, matrix: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each tree with the leaf index of every row."""
        columns = np.ascontiguousarray(matrix.T)

        @lru_cache(_SPLIT_CACHE_SIZE)
        def get_split_bitmap(feature: int, threshold: float) -> np.ndarray:
            return np.packbits(columns[feature] > threshold)

        for tree in self.trees:
            if len(tree) > SMALL_TREE_NODES:
                yield tree, descend(tree, matrix)
            else:
                yield tree, find_leaves_by_bitmap(tree, len(matrix), get_split_bitmap)

    def _probabilities(
        self, matrix: np.ndarray, variants: Sequence[GrowthLimits | None]
    ) -> np.ndarray:
        tree_counts = [
            min(limits.trees, len(self.trees)) if limits else len(self.trees)
            for limits in variants
        ]
        totals = np.zeros((len(variants), len(matrix)))
        for tree_index, (tree, leaves) in enumerate(self._leaves(matrix)):
            for total, limits, tree_count in zip(totals, variants, tree_counts):
                if tree_index < tree_count:
                    total += (limits.values(tree) if limits else tree["value"]).take(
                        leaves
                    )
        return (
            totals / np.array(tree_counts)[:, None]
            if self.bias is None
            else sigmoid(self.bias + totals)
        )


def predict_proba_by_fold(
    models: Mapping[int, Sequence[TreeEnsemble]],
    variants: Sequence[Sequence[GrowthLimits]],
    points: Column,
    fold: Column,
) -> Column:
    """Return an array column of positive-class probabilities, one per model of the row's fold and pruning variant."""

    @F.arrow_udf("array<double>")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for matrix in _coalesce_into_matrices(batches):
            scores = np.full((sum(map(len, variants)), len(matrix)), np.nan)
            for fold_id, fold_models in models.items():
                if len(fold_rows := matrix[fold_mask := matrix[:, -1] == fold_id]):
                    scores[:, fold_mask] = np.vstack(
                        [
                            model._probabilities(fold_rows, limits)
                            for model, limits in zip(fold_models, variants)
                        ]
                    )
            yield _columns_to_list_array(scores)

    return score(F.array_append(points, fold.cast("double")))


def save_ensemble(
    spark: SparkSession, path: str, features: list[str], ensemble: TreeEnsemble
) -> None:
    """Overwrite ``path`` with a Parquet table holding one row of serialized nodes per tree, plus a JSON metadata file."""
    if isinstance(ensemble.trees, StoredTrees):
        write_table(ensemble.trees.table(spark), path)
    else:
        rows = [
            {"tree": tree_index, "nodes": tree.tobytes()}
            for tree_index, tree in enumerate(ensemble.trees)
        ]
        write_table(create_local_df(spark, rows, TREE_SCHEMA), path)
    metadata = {
        "features": features,
        "bias": ensemble.bias,
        "uid": ensemble.uid,
        "node": NODE_DTYPE.descr,
    }
    write_document(spark, f"{path}/_ensemble.json", metadata)


def load_ensemble(
    spark: SparkSession, path: str
) -> tuple[list[str], TreeEnsemble] | None:
    """Load the feature names and ensemble saved at ``path``, or return ``None`` if it does not contain an ensemble."""
    if not exists(spark, f"{path}/_ensemble.json"):
        return None
    metadata = read_document(spark, f"{path}/_ensemble.json")
    trees_df = spark.read.parquet(path)
    if metadata["bias"] is None:
        trees = store_trees(trees_df.orderBy("tree"))
    else:
        trees = [
            np.frombuffer(row.nodes, NODE_DTYPE) for row in sorted(trees_df.collect())
        ]
    return metadata["features"], TreeEnsemble(trees, metadata["bias"], metadata["uid"])


def _coalesce_into_matrices(batches: Iterator[pa.Array]) -> Iterator[np.ndarray]:
    """Concatenate batches of feature arrays into matrices of about ``_SCORING_BATCH_BYTES``."""
    buffer = []
    for matrix in map(as_matrix, batches):
        buffer.append(matrix)
        if len(buffer) * buffer[0].nbytes >= _SCORING_BATCH_BYTES:
            matrix, buffer = np.concatenate(buffer), []
            yield matrix
    if buffer:
        yield np.concatenate(buffer)


def _columns_to_list_array(columns: Sequence[np.ndarray]) -> pa.Array:
    values = np.column_stack(list(columns)).ravel()
    return pa.ListArray.from_arrays(
        np.arange(0, len(values) + 1, len(columns), dtype=np.int32), values
    )
