"""Level-wise growth of a single boosted tree from histograms, independent of where they are aggregated.

A histogram holds one node's gradient sum, hessian sum and row count for each bin of each feature. Gradients are
quantized to fixed-point values, so their sums are exact and the tree does not depend on how the rows are partitioned.
"""

import heapq
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np

from propense.models.ensembles import LEAF, NODE_DTYPE
from propense.models.packing import BinPackingLayout
from propense.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

_QUANTIZATION_SCALE = 2.0**16
_L2_REGULARIZATION = 1.0
_MIN_GAIN = 1e-9

# Batch size for histogram aggregation. A batch's quantized hessians sum to less than ``_ROW_UNIT``, so a single
# double can encode both the hessian sum and the row count exactly.
_HISTOGRAM_BATCH_ROWS = 2**15
_ROW_UNIT = 2.0**32

# Nodes with at least this fraction of the rows are split using a bitmap of all rows; smaller nodes use row indices.
_BITMAP_SHARE = 1 / 64


@dataclass(frozen=True)
class BoostingSettings:
    """Boosting hyperparameters. Each tree uses a random ``subsample`` fraction of rows; ``leaves`` caps its leaf count."""

    trees: int
    depth: int
    rate: float
    subsample: float = 1.0
    leaves: int | None = None
    min_leaf_rows: int = 1
    bins: int = 128


class NodeBitmaps:
    """Tracks which packed rows reach each node of a tree, starting from ``root_bitmap``.

    Bitmap splits process eight rows per byte, so finding a deep node's rows is cheap even with nothing cached.
    """

    def __init__(
        self,
        codes: np.ndarray,
        planes: np.ndarray,
        packing: BinPackingLayout,
        root_bitmap: np.ndarray,
    ):
        self._codes = codes
        self._planes = planes
        self._packing = packing
        self._bitmaps = {0: root_bitmap}
        self._rows = {}
        self._origins = {}

    def rows(self, tree: np.ndarray, nodes: list[int]) -> Iterator[np.ndarray]:
        """Return the sorted row indices for each node. ``nodes`` must not include the root."""
        self._follow(tree)
        return map(self._rows_in, nodes)

    def leaves(self, tree: np.ndarray) -> np.ndarray:
        """Return the leaf index for each row. The tree must have at most 256 nodes."""
        self._follow(tree)
        leaf_nodes = np.flatnonzero(tree["feature"] == LEAF).tolist()
        row_leaves = np.zeros(self._codes.shape[1], np.uint8)
        for bit in reversed(range(leaf_nodes[-1].bit_length())):
            has_bit = np.zeros_like(self._bitmaps[0])
            for leaf in leaf_nodes:
                if leaf >> bit & 1:
                    has_bit |= self._bitmap_of(leaf)
            row_leaves += row_leaves + np.unpackbits(has_bit, count=len(row_leaves))
        return row_leaves

    def _follow(self, tree: np.ndarray) -> None:
        nodes = tree[["feature", "left", "threshold", "rows"]].tolist()
        min_bitmap_rows = _BITMAP_SHARE * int(tree["rows"][0])
        for node, (feature, left, threshold, num_rows) in enumerate(nodes):
            if feature != LEAF:
                self._origins[left] = self._origins[left + 1] = (
                    node,
                    feature,
                    threshold,
                    left,
                    num_rows >= min_bitmap_rows,
                )

    def _bitmap_of(self, node: int) -> np.ndarray:
        if node not in self._bitmaps:
            parent, feature, threshold, left, _ = self._origins[node]
            parent_bitmap = self._bitmap_of(parent)
            right_bitmap = self._packing.bitmap_above(self._planes, feature, threshold)
            right_bitmap &= parent_bitmap
            self._bitmaps[left], self._bitmaps[left + 1] = (
                parent_bitmap ^ right_bitmap,
                right_bitmap,
            )
        return self._bitmaps[node]

    def _rows_in(self, node: int) -> np.ndarray:
        if node not in self._rows:
            parent, feature, threshold, left, use_bitmap = self._origins[node]
            if use_bitmap:
                self._rows[node] = _bitmap_to_indices(self._bitmap_of(node))
            else:
                parent_rows = self._rows_in(parent)
                is_above = self._packing.above(
                    self._codes, feature, threshold, parent_rows
                )
                self._rows[left], self._rows[left + 1] = parent_rows.compress(
                    ~is_above
                ), parent_rows.compress(is_above)
            self._rows.pop(parent, None)
        return self._rows[node]


class GradientState:
    """Binned rows with their log-loss gradients and their node assignments in the tree being grown.

    ``bins`` is either a (rows, features) matrix, with per-feature bin counts as ``layout``, or packed codes with their
    ``BinPackingLayout``. If ``by_row`` holds the same codes in row-major order, the root pass caches the row weights
    there so that other nodes can fetch codes and weights in one read.
    """

    def __init__(
        self,
        bins: np.ndarray,
        layout: np.ndarray | BinPackingLayout,
        targets: np.ndarray,
        log_odds: np.ndarray,
        sample_mask: np.ndarray | None = None,
        planes: np.ndarray | None = None,
        by_row: np.ndarray | None = None,
    ):
        if isinstance(layout, np.ndarray):
            layout = BinPackingLayout(layout)
            bins = layout.pack(bins)
        self._codes = bins
        self._packing = layout
        self._targets = targets
        self._log_odds = log_odds
        self._is_used = (
            np.ones(len(targets), bool) if sample_mask is None else sample_mask
        )
        self._by_row = by_row
        planes = layout.planes(bins) if planes is None else planes
        self._routes = NodeBitmaps(bins, planes, layout, np.packbits(self._is_used))
        self._has_weights = False

    def histograms(self, tree: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        """Return gradient, hessian and row count histograms of shape (3, nodes, bins), with all features concatenated."""
        if 0 in nodes:
            batch_sums = [self._tally_root()]
        else:
            batch_sums = list(map(self._tally, self._routes.rows(tree, nodes.tolist())))
        sums = np.array(list(chain(*batch_sums)))
        node_offsets = np.cumsum([0, *map(len, batch_sums[:-1])])
        counts = np.floor(sums.imag / _ROW_UNIT)
        histograms = np.array(
            [
                sums.real / _QUANTIZATION_SCALE,
                (sums.imag - counts * _ROW_UNIT) / _QUANTIZATION_SCALE,
                counts,
            ]
        )
        return (
            histograms
            if len(sums) == len(nodes)
            else np.add.reduceat(histograms, node_offsets, axis=1)
        )

    def _tally_root(self) -> list[np.ndarray]:
        """Build the root's per-batch histograms. Unused rows get zero weight, which is cheaper than filtering them."""
        self._has_weights, uses_all_rows, sums = (
            self._by_row is not None,
            self._is_used.all(),
            [],
        )
        for batch in runs(len(self._targets)):
            weights = self._weights(
                batch,
                (
                    _QUANTIZATION_SCALE
                    if uses_all_rows
                    else self._is_used[batch] * _QUANTIZATION_SCALE
                ),
            )
            if self._has_weights:
                self._by_row.view(complex)[batch, -1] = weights
            sums.append(self._packing.tally(self._codes[:, batch], weights))
        return sums

    def _tally(self, rows: np.ndarray) -> list[np.ndarray]:
        sums = []
        for batch in (rows[batch_slice] for batch_slice in runs(len(rows))):
            sums.append(self._packing.tally(*self._codes_and_weights(batch)))
        return sums

    def _codes_and_weights(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        if not self._has_weights:
            return self._codes.take(rows, axis=1), self._weights(rows)
        packed_rows = self._by_row.take(rows, axis=0)
        return (
            packed_rows.T[: self._packing.codes],
            packed_rows.view(complex)[:, -1].copy(),
        )

    def _weights(
        self, rows: np.ndarray | slice, scale: np.ndarray | float = _QUANTIZATION_SCALE
    ) -> np.ndarray:
        """Return quantized gradients and hessians, packed into complex numbers so that both are summed in one pass."""
        with np.errstate(over="ignore"):
            probabilities = 1 / (1 + np.exp(-self._log_odds[rows]))
        weights = np.empty(len(probabilities), complex)
        weights.real = np.rint((probabilities - self._targets[rows]) * scale)
        weights.imag = np.rint(probabilities * (1 - probabilities) * scale) + scale * (
            _ROW_UNIT / _QUANTIZATION_SCALE
        )
        return weights


class TreeGrower:
    """Grows ``tree`` level by level, requesting histograms for the nodes in ``wanted`` until that array is empty.

    Uses histogram subtraction: only the smaller sibling is requested, and the other is derived from their parent. With
    a leaf limit, a node is expanded only if best-first growth could still reach it.
    """

    def __init__(self, settings: BoostingSettings, bin_counts: np.ndarray):
        self._settings = settings
        self._first_bins = np.cumsum(bin_counts) - bin_counts
        self._feature_of = np.repeat(np.arange(len(bin_counts)), bin_counts)
        self.tree = _leaves(np.zeros((3, 1)), 0)
        self.wanted = np.array([0])
        self._siblings = np.zeros(0, int)
        self._parents = None
        # A split's priority is the minimum gain on its path from the root, which is the order best-first growth uses.
        self._ceilings = np.array([np.inf])
        self._priorities = np.zeros(0)

    def take(self, histograms: np.ndarray) -> None:
        """Split the nodes at the deepest level, given the histograms of the ``wanted`` nodes."""
        settings = self._settings
        nodes = np.append(self.wanted, self._siblings)
        left_sums = self._left_sums(histograms)
        totals = left_sums[:, :, -1:]
        depth = self.tree["depth"][-1]
        if depth == 0:
            self.tree = _leaves(totals[:, :, 0], 0)
        split_scores = _structure_score(left_sums[:2]) + _structure_score(
            totals[:2] - left_sums[:2]
        )
        split_scores *= (left_sums[2] >= settings.min_leaf_rows) & (
            left_sums[2] <= totals[2] - settings.min_leaf_rows
        )
        best_bins = split_scores.argmax(axis=1)
        gain = (
            split_scores[np.arange(len(nodes)), best_bins]
            - _structure_score(totals)[:, 0]
        )
        priority = np.minimum(gain, self._ceilings)
        min_priority = _MIN_GAIN
        self._priorities = np.append(self._priorities, priority)
        if settings.leaves and len(self._priorities) >= settings.leaves:
            min_priority = max(
                min_priority, np.sort(self._priorities)[1 - settings.leaves]
            )
        to_split = np.flatnonzero((priority >= min_priority) & (depth < settings.depth))

        parents = nodes[to_split]
        best_bins = best_bins[to_split]
        left_children = len(self.tree) + 2 * np.arange(len(to_split))
        self.tree["feature"][parents], self.tree["left"][parents] = (
            self._feature_of[best_bins],
            left_children,
        )
        self.tree["threshold"][parents] = (
            best_bins - self._first_bins[self._feature_of[best_bins]]
        )
        self.tree["gain"][parents] = gain[to_split]
        child_sums = np.stack(
            [
                left_sums[:, to_split, best_bins],
                totals[:, to_split, 0] - left_sums[:, to_split, best_bins],
            ],
            axis=2,
        )
        self.tree = np.concatenate(
            [self.tree, _leaves(child_sums.reshape(3, -1), depth + 1)], dtype=NODE_DTYPE
        )
        right_is_smaller = child_sums[2, :, 1] < child_sums[2, :, 0]
        self.wanted, self._siblings = (
            left_children + right_is_smaller,
            left_children + ~right_is_smaller,
        )
        self._parents, self._ceilings = left_sums[:, to_split], np.tile(
            priority[to_split], 2
        )
        if depth + 1 >= settings.depth:
            self.wanted = self.wanted[:0]

    def finish(self) -> np.ndarray:
        """Return the tree pruned to match best-first (leaf-wise) growth, with values scaled by the learning rate."""
        gains = self.tree["gain"].tolist()
        left_children = self.tree["left"].tolist()
        retained_nodes = [0]
        splits = []
        frontier = [(-gains[0], 0)]
        while frontier[0][0] < 0 and len(frontier) != self._settings.leaves:
            splits.append(heapq.heappop(frontier)[1])
            for child in (
                left_children[retained_nodes[splits[-1]]] + side for side in (0, 1)
            ):
                heapq.heappush(frontier, (-gains[child], len(retained_nodes)))
                retained_nodes.append(child)
        tree = self.tree[retained_nodes]
        tree["feature"][[index for _, index in frontier]] = LEAF
        tree["left"][splits] = np.arange(1, len(retained_nodes), 2)
        tree["value"] *= self._settings.rate
        return tree

    def _left_sums(self, histograms: np.ndarray) -> np.ndarray:
        """Return the left-child sums of every candidate split, for the ``wanted`` nodes followed by their siblings."""
        prefix_sums = histograms.cumsum(axis=2)
        # Each feature's bins sum to the node total, so subtract one total per preceding feature.
        prefix_sums -= self._feature_of * (
            prefix_sums[:, :, -1:] / len(self._first_bins)
        )
        return (
            prefix_sums
            if self._parents is None
            else np.concatenate([prefix_sums, self._parents - prefix_sums], axis=1)
        )


def runs(num_rows: int) -> Iterator[slice]:
    """Split ``num_rows`` into batch slices of at most ``_HISTOGRAM_BATCH_ROWS`` rows. Always yields at least one."""
    return (
        slice(start, start + _HISTOGRAM_BATCH_ROWS)
        for start in range(0, num_rows or 1, _HISTOGRAM_BATCH_ROWS)
    )


def _bitmap_to_indices(bitmap: np.ndarray) -> np.ndarray:
    """Return the indices of the set bits. For a sparse bitmap, only the nonzero bytes are unpacked."""
    nonzero_bytes = np.flatnonzero(bitmap != 0)
    if 2 * len(nonzero_bytes) > len(bitmap):
        return np.flatnonzero(np.unpackbits(bitmap).view(bool))
    bit_positions = np.flatnonzero(np.unpackbits(bitmap.take(nonzero_bytes)).view(bool))
    return nonzero_bytes.take(bit_positions >> 3) << 3 | bit_positions & 7


def _structure_score(sums: np.ndarray) -> np.ndarray:
    return sums[0] ** 2 / (sums[1] + _L2_REGULARIZATION)


def _leaves(sums: np.ndarray, depth: int) -> np.ndarray:
    leaves = np.zeros(sums.shape[1], NODE_DTYPE)
    leaves["feature"], leaves["depth"] = LEAF, depth
    leaves["value"], leaves["rows"] = -sums[0] / (sums[1] + _L2_REGULARIZATION), sums[2]
    return leaves
