import tracemalloc
from collections.abc import Callable

import numpy as np

from propense.operators import kd_tree


def measure_peak_memory(func: Callable) -> tuple:
    tracemalloc.start()
    try:
        return func(), tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_unbounded_queries_do_not_allocate_coordinates_per_leaf():
    points = np.random.default_rng(0).random((2_000, 16))
    tree = kd_tree.KdTree.of(kd_tree.choose_splits(points, 10))
    (query_idx, leaves), peak_bytes = measure_peak_memory(
        lambda: tree.other_leaves_within(points, np.full(2_000, np.inf))
    )
    point_leaves = tree.leaf_of(points).tolist()
    all_leaves = sorted(set(point_leaves))
    expected = [
        (row, leaf)
        for row, own_leaf in enumerate(point_leaves)
        for leaf in all_leaves
        if leaf != own_leaf
    ]
    assert sorted(zip(query_idx.tolist(), leaves.tolist())) == expected
    assert peak_bytes < len(expected) * points[0].nbytes / 2


def test_equidistant_points_do_not_allocate_coordinates_per_pair():
    points = np.eye(200)
    results, peak_bytes = measure_peak_memory(
        lambda: list(
            kd_tree.query_knn(points, points, np.full(200, np.inf), 2, reach=1.0)
        )
    )
    ((chunk, _, neighbour_idx, distances),) = results
    assert neighbour_idx.reshape(200, 2).tolist() == [
        [row, int(row == 0)] for row in chunk
    ]
    assert distances.tolist() == [0, 2] * 200
    assert peak_bytes < 200 * points.nbytes / 2
