"""NumPy routines for the k-NN join: k-d tree partitioning and neighbour search within one bounded block of points."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from propense.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

ROOT_NODE = 1

_MAX_NODE_ID = np.iinfo(np.int64).max
_LEAF_SIZE = 256
_QUERY_CHUNK_SIZE = 8_192

# A query can overlap any number of nodes and tie with any number of points, so these pairs are processed in batches.
_PAIR_BATCH_SIZE = 8_192

# Floating-point error in pruning must only cause false positives; exact distances determine the final result.
_TOLERANCE = 1e-12


class KdTree(NamedTuple):
    """A k-d tree of axis-aligned splits. Node n has children 2n (values <= cut) and 2n + 1; leaves have no split."""

    nodes: np.ndarray
    axes: np.ndarray
    cuts: np.ndarray

    @classmethod
    def of(cls, splits: list[tuple[int, int, float]]) -> "KdTree":
        # A sentinel entry keeps every binary search result in bounds.
        return cls(*map(np.array, zip(*sorted(splits), (_MAX_NODE_ID, 0, 0.0))))

    def leaf_of(self, points: np.ndarray) -> np.ndarray:
        leaves = np.full(len(points), ROOT_NODE)
        active = np.arange(len(points))
        while len(active):
            split_idx = np.searchsorted(self.nodes, leaves[active])
            is_internal = self.nodes[split_idx] == leaves[active]
            active = active[is_internal]
            split_idx = split_idx[is_internal]
            leaves[active] = 2 * leaves[active] + (
                points[active, self.axes[split_idx]] > self.cuts[split_idx]
            )
        return leaves

    def other_leaves_within(
        self, points: np.ndarray, limits: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return (point index, leaf) for each leaf within a point's squared-distance limit, excluding its own leaf."""
        stack = [
            (
                np.arange(len(points)),
                np.full(len(points), ROOT_NODE),
                np.zeros_like(points),
            )
        ]
        matches = []
        home_leaves = self.leaf_of(points)
        while stack:
            query_idx, node, gaps = stack.pop()
            split_idx = np.searchsorted(self.nodes, node)
            is_split = self.nodes[split_idx] == node
            is_other_leaf = ~is_split & (node != home_leaves[query_idx])
            matches.append((query_idx[is_other_leaf], node[is_other_leaf]))
            query_idx, node, gaps, split_idx = (
                query_idx[is_split],
                node[is_split],
                gaps[is_split],
                split_idx[is_split],
            )

            offset = points[query_idx, self.axes[split_idx]] - self.cuts[split_idx]
            near_child = 2 * node + (offset > 0)
            far_gaps = gaps.copy()
            far_gaps[np.arange(len(query_idx)), self.axes[split_idx]] = offset**2
            crosses_split = far_gaps.sum(axis=1) <= limits[query_idx] * (1 + _TOLERANCE)
            query_idx = np.concatenate([query_idx, query_idx[crosses_split]])
            node = np.concatenate([near_child, near_child[crosses_split] ^ 1])
            gaps = np.concatenate([gaps, far_gaps[crosses_split]])
            stack += [
                (query_idx[batch], node[batch], gaps[batch])
                for batch in _batch_slices(len(query_idx))
            ]
        return tuple(map(np.concatenate, zip(*matches)))


def choose_splits(
    points: np.ndarray, leaf_size: int, root: int = ROOT_NODE
) -> list[tuple[int, int, float]]:
    """Return (node, axis, cut) splits that bisect the widest axis until leaves have <= ``leaf_size`` unique points."""
    splits, stack = [], [(root, points)]
    while stack:
        node, node_points = stack.pop()
        if len(node_points) <= leaf_size or node >= _MAX_NODE_ID // 2:
            continue
        median = np.median(node_points[:: len(node_points) // 128 + 1], axis=0)
        axis = int(np.abs(node_points - median).sum(axis=0).argmax())
        values = node_points[:, axis]
        below = values[values < median[axis]]
        above = values[values > median[axis]]
        if len(below) or len(above):
            # Values equal to the median all go to the smaller side.
            cut = (
                float(
                    median[axis]
                    + (below.max() if len(below) > len(above) else above.min())
                )
                / 2
            )
            splits.append((node, axis, cut))
            stack += [
                (2 * node, node_points[values <= cut]),
                (2 * node + 1, node_points[values > cut]),
            ]
    return splits


def query_knn(
    points: np.ndarray, queries: np.ndarray, limits: np.ndarray, k: int, reach: float
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Find up to ``k`` nearest points within each query's squared-distance limit, breaking ties by lowest index.

    Yields (chunk, query_idx, point_idx, squared distance) for each chunk of queries, where ``query_idx`` is sorted and
    indexes ``chunk``. ``limits`` is tightened in place to the k-th squared distance. Leaves farther than ``reach``
    times the search radius are pruned.
    """
    tree = KdTree.of(choose_splits(points, _LEAF_SIZE))
    by_leaf = dict(_group_by_key(tree.leaf_of(points), np.arange(len(points))))
    leaves = tree.leaf_of(queries)
    for chunk in np.array_split(
        np.argsort(leaves), len(queries) // _QUERY_CHUNK_SIZE + 1
    ):
        coords, bounds = queries[chunk], limits[chunk]
        hits = _search_leaves(
            points,
            by_leaf,
            coords,
            bounds,
            k,
            np.arange(len(chunk)),
            leaves[chunk],
            is_home=True,
        )
        hits += _search_leaves(
            points,
            by_leaf,
            coords,
            bounds,
            k,
            *tree.other_leaves_within(coords, bounds * reach**2),
        )

        query_idx, point_idx = map(np.concatenate, zip(*hits))
        sq_distances = np.empty(len(query_idx))
        for batch in _batch_slices(len(query_idx)):
            sq_distances[batch] = np.square(
                coords[query_idx[batch]] - points[point_idx[batch]]
            ).sum(axis=1)
        order = np.lexsort((point_idx, sq_distances, query_idx))
        query_idx = query_idx[order]
        point_idx = point_idx[order]
        sq_distances = sq_distances[order]
        rank = np.arange(len(query_idx)) - np.searchsorted(query_idx, query_idx)
        is_top_k = (rank < k) & (sq_distances <= limits[chunk[query_idx]])
        is_kth = is_top_k & (rank == k - 1)
        limits[chunk[query_idx[is_kth]]] = sq_distances[is_kth]
        yield chunk, query_idx[is_top_k], point_idx[is_top_k], sq_distances[is_top_k]


def _search_leaves(
    points: np.ndarray,
    indices_by_leaf: dict[int, np.ndarray],
    queries: np.ndarray,
    bounds: np.ndarray,
    k: int,
    query_idx: np.ndarray,
    leaves: np.ndarray,
    is_home: bool = False,
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Select candidate points in each leaf for the queries paired with it, tightening ``bounds`` in place."""
    hits = []
    for leaf, idx in _group_by_key(leaves, query_idx):
        leaf_points = points[indices_by_leaf[leaf]]
        rows, columns, bounds[idx] = _select_candidates(
            leaf_points, queries[idx], bounds[idx], k, is_home
        )
        hits.append((idx[rows], indices_by_leaf[leaf][columns]))
    return hits


def _select_candidates(
    points: np.ndarray, queries: np.ndarray, bounds: np.ndarray, k: int, is_home: bool
) -> tuple[np.ndarray, ...]:
    """Return candidate (query, point) index pairs and the tightened bounds, using a single matrix product."""
    points, queries = points - points[0], queries - points[0]
    point_norms = np.square(points).sum(axis=1)
    query_norms = np.square(queries).sum(axis=1)
    # Squared distances minus the query's squared norm, which is constant within a row.
    partial_dists = (-2 * queries) @ points.T
    partial_dists += point_norms
    tolerance = _TOLERANCE * (query_norms + point_norms.max())
    is_candidate = partial_dists <= (bounds - query_norms + tolerance)[:, None]
    # Partially sorting a leaf's points is only worth the cost when the current bounds admit too many candidates.
    if len(points) >= k and (
        np.count_nonzero(is_candidate) > k * len(queries) or is_home
    ):
        bounds = np.minimum(
            bounds,
            np.partition(partial_dists, k - 1, axis=1)[:, k - 1]
            + query_norms
            + tolerance,
        )
        is_candidate = partial_dists <= (bounds - query_norms + tolerance)[:, None]
    return *np.divmod(np.flatnonzero(is_candidate), len(points)), bounds


def _batch_slices(num_pairs: int) -> Iterator[slice]:
    return (
        slice(start, start + _PAIR_BATCH_SIZE)
        for start in range(0, num_pairs, _PAIR_BATCH_SIZE)
    )


def _group_by_key(
    keys: np.ndarray, values: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    order = np.argsort(keys, kind="stable")
    unique_keys, starts = np.unique(keys[order], return_index=True)
    return zip(unique_keys.tolist(), np.split(values[order], starts[1:]))
