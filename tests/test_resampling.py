import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from propense.operators import kd_tree, neighbours
from propense.operators.resampling import Resampler
from propense.plans.experiment import resampled_class_counts
from tests import brute_force
from tests.helpers import assert_rows_equal, table, collect_tuples

FEATURES = ["a", "b", "c"]


def make_edge_case_points(count: int, seed: int = 0) -> np.ndarray:
    """Generate grid points with many distance ties, about a third identical, and outliers at the int32 limits."""
    rng = np.random.default_rng(seed)
    points = rng.integers(0, [60, 12, 3], (count, 3))
    points[rng.random(count) < 1 / 3] = [30, 6, 1]
    points[:4] = [
        [2**31 - 1, 0, 0],
        [2**31 - 1, 1, 0],
        [2**31 - 2, 0, 0],
        [0, -(2**31), 0],
    ][:count]
    return points


def as_table(spark, points: np.ndarray, targets=None):
    ids = np.random.default_rng(1).permutation(len(points)).tolist()
    targets = [0] * len(ids) if targets is None else targets
    rows = [
        (id_, *point, int(target))
        for id_, point, target in zip(ids, points.tolist(), targets)
    ]
    return ids, table(spark, "id bigint, a int, b int, c int, target int", *rows)


@settings(max_examples=25, deadline=None)
@given(st.integers(4, 1_500), st.integers(1, 7), st.integers(0, 1_000))
def test_local_knn_search_is_exact(count, k, seed):
    points = make_edge_case_points(count, seed).astype(float)
    queries = make_edge_case_points(200, seed + 1).astype(float)
    for chunk, query_idx, neighbour_idx, _ in kd_tree.query_knn(
        points, queries, np.full(200, np.inf), k, reach=1.0
    ):
        for i, query in enumerate(queries[chunk]):
            expected = np.argsort(np.square(points - query).sum(axis=1), kind="stable")[
                :k
            ]
            assert neighbour_idx[query_idx == i].tolist() == expected.tolist()


@pytest.mark.parametrize("dimensions", [1, 3, 8, 16])
def test_approximate_knn_has_high_recall_across_dimensions(dimensions):
    points = np.random.default_rng(2).normal(size=(5_000, dimensions))
    exact_bounds = np.full(len(points), np.inf)
    list(kd_tree.query_knn(points, points, exact_bounds, 6, reach=1.0))
    ((chunk, query_idx, _, distances),) = kd_tree.query_knn(
        points, points, np.full_like(exact_bounds, np.inf), 6, reach=0.6
    )
    assert (distances <= exact_bounds[chunk[query_idx]]).mean() > 0.97


@pytest.mark.parametrize(
    "limits", [{"_FAN_OUT": 4}, {"MAX_CELLS": 2}], ids=["cut in passes", "salted cells"]
)
def test_neighbour_join_is_exact(spark, as_on_a_cluster, monkeypatch, limits):
    for name, value in limits.items():
        monkeypatch.setattr(neighbours, name, value)
    points = make_edge_case_points(1_500)
    ids, df = as_table(spark, points)
    neighbours_df = neighbours.nearest_neighbours(df, "id", FEATURES, k=5, cell_rows=50)
    assert_rows_equal(neighbours_df, brute_force.nearest_neighbours(ids, points, 5))


@pytest.mark.parametrize("count", [0, 1, 3])
def test_fewer_rows_than_neighbours(spark, count):
    points = make_edge_case_points(4)[:count]
    ids, df = as_table(spark, points)
    neighbours_df = neighbours.nearest_neighbours(df, "id", FEATURES, k=5)
    assert_rows_equal(neighbours_df, brute_force.nearest_neighbours(ids, points, 5))


def test_tomek_removes_only_the_majority_member(spark):
    df = table(
        spark,
        "id int, x int, target int",
        (1, 0, 0),
        (2, 1, 0),
        (3, 10, 0),
        (4, 11, 1),
        (5, 20, 1),
    )
    links_df = (
        Resampler(df, "id", ["x"])
        .rebalance("tomek")
        .where("linked_id IS NOT NULL OR removed")
    )
    assert_rows_equal(
        links_df.select("id", "linked_id", "removed"), [(3, 4, True), (4, 3, False)]
    )


@pytest.fixture(scope="module")
def imbalanced(spark):
    points = make_edge_case_points(1_200)[4:] - [30, 0, 0]
    return as_table(spark, points, np.arange(len(points)) % 12 > 0)[1]


@pytest.fixture(scope="module")
def resampler(imbalanced) -> Resampler:
    return Resampler(imbalanced, "id", FEATURES)


def test_smote_interpolates_between_true_neighbours(resampler):
    df = resampler.rebalance("smote").toPandas()
    original = df.dropna(subset="id").set_index("id")
    synthetic = df[df.id.isna()]
    minority = original[original.target == 0]
    assert df.target.value_counts().tolist() == [1_096, 1_096] and df.row_id.is_unique

    start = original.loc[synthetic.source_id, FEATURES].to_numpy()
    end = original.loc[synthetic.neighbour_id, FEATURES].to_numpy()
    assert (
        synthetic[FEATURES].to_numpy()
        == np.trunc(start + synthetic.gap.to_numpy()[:, None] * (end - start))
    ).all()

    ranks = {
        (a, b): rank
        for a, rank, b, _ in brute_force.nearest_neighbours(
            minority.index, minority[FEATURES], 5
        )
    }
    sampled_ranks = pd.Series(
        [ranks[pair] for pair in zip(synthetic.source_id, synthetic.neighbour_id)]
    )
    assert sampled_ranks.value_counts(normalize=True).between(0.15, 0.25).all()
    assert (
        synthetic.source_id.nunique() >= 98
        and synthetic.gap.between(0, 1, "left").all()
    )
    assert brute_force.ks_test(synthetic.gap, np.linspace(0, 1, 20_000))[3] > 0.001


def test_smote_ignores_row_order(resampler, imbalanced, as_on_a_cluster):
    shuffled = Resampler(imbalanced.repartition(5), "id", FEATURES)
    assert_rows_equal(
        shuffled.rebalance("smote"),
        collect_tuples(resampler.rebalance("smote")),
        tolerance=0,
    )


def test_smote_tomek_removes_both_members_and_all_datasets_are_stored(
    resampler, tmp_path
):
    df = resampler.oversampled.toPandas()
    links = brute_force.tomek_links(df.row_id, df[FEATURES], df.target)
    datasets = resampler.store_all(str(tmp_path))
    assert links and {row.row_id for row in datasets["smote_tomek"].collect()} == set(
        df.row_id
    ) - set(links)
    counts_df = resampled_class_counts(datasets).drop("tomek_rows")
    assert_rows_equal(
        counts_df,
        [
            (target, size, 1_096, 1_096 - len(links) // 2)
            for target, size in ((0, 100), (1, 1_096))
        ],
    )


def test_rebalance_rejects_too_few_minority_rows_and_unknown_sampler(spark):
    small_resampler = Resampler(
        spark.range(20).selectExpr("id", "id AS x", "int(id < 5) AS target"),
        "id",
        ["x"],
    )
    with pytest.raises(ValueError, match="more than 5 minority rows"):
        small_resampler.rebalance("smote")
    with pytest.raises(ValueError, match="Unknown sampler"):
        small_resampler.rebalance("random")
