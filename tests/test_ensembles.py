import subprocess
import sys

import numpy as np
from pyspark import cloudpickle

from propense.models import bagging, ensembles
from propense.models.ensembles import LEAF, GrowthLimits, StoredTrees, TreeEnsemble


def predict_by_traversal(tree: np.ndarray, point: np.ndarray) -> float:
    node = tree[0]
    while node["feature"] != LEAF:
        node = tree[node["left"] + (point[node["feature"]] > node["threshold"])]
    return node["value"]


def test_all_forest_variants_are_scored_in_one_traversal_per_tree(monkeypatch):
    rng = np.random.default_rng(0)
    bins = rng.integers(16, size=(3_000, 4))
    targets = rng.integers(2, size=3_000)
    points = 16 * rng.random((60, 4))
    trees = [
        bagging._grow_tree(bins, targets, bagging.ForestSettings(3, 30), i)
        for i in range(3)
    ]
    variants = [
        GrowthLimits(3, 30),
        GrowthLimits(2, 4),
        GrowthLimits(3, 9, 40),
        GrowthLimits(1, 0),
    ]
    traversals = []
    descend = ensembles.descend
    monkeypatch.setattr(
        ensembles, "descend", lambda *args: traversals.append(1) or descend(*args)
    )
    actual = TreeEnsemble(trees)._probabilities(points, variants)
    assert len(traversals) == len(trees)
    for scores, limits in zip(actual, variants, strict=True):
        pruned_trees = [limits.cut(tree) for tree in trees[: limits.trees]]
        assert scores.tolist() == [
            sum(predict_by_traversal(tree, point) for tree in pruned_trees)
            / len(pruned_trees)
            for point in points
        ]


def test_stored_forest_unpickles_without_package_installed():
    pickled = cloudpickle.dumps(
        TreeEnsemble(StoredTrees("file:///forest", ("trees.parquet",), 1))
    )
    script = "import pickle, sys; sys.modules['propense'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run([sys.executable, "-c", script], input=pickled, check=True)


def test_small_trees_evaluate_each_distinct_split_once(monkeypatch):
    rng = np.random.default_rng(1)
    bins = rng.integers(8, size=(2_000, 4))
    targets = rng.integers(2, size=2_000)
    points = 8 * rng.random((61, 4))
    points[:4], points[4:20] = np.where(np.eye(4), np.nan, 7), np.floor(points[4:20])
    trees = [
        bagging._grow_tree(bins, targets, bagging.ForestSettings(9, 7), i)
        for i in range(9)
    ]
    trees += [GrowthLimits(1, depth).cut(trees[0]) for depth in (0, 2)] + [
        GrowthLimits(1, 0).cut(trees[1])[:1]
    ]
    splits = {
        split
        for tree in trees
        for split in tree[["feature", "threshold"]].tolist()
        if split[0] != LEAF
    }
    comparisons, packbits = [], np.packbits
    monkeypatch.setattr(
        np, "packbits", lambda mask: comparisons.append(1) or packbits(mask)
    )
    (scores,) = TreeEnsemble(trees)._probabilities(points, [None])
    assert len(comparisons) == len(splits)
    assert scores.tolist() == [
        sum(predict_by_traversal(tree, point) for tree in trees) / len(trees)
        for point in points
    ]
