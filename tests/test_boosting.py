import numpy as np
import pytest

from propense.models import boosting
from propense.models.ensembles import descend, sigmoid
from propense.models.learners import BoostingLearner
from propense.models.packing import BinPackingLayout
from propense.models.tree_growth import (
    BoostingSettings,
    GradientState,
    TreeGrower,
    NodeBitmaps,
)


@pytest.fixture
def examples(spark):
    features = [f"pmod(hash(id, {i}), 8) AS x{i}" for i in range(12)]
    return (
        spark.range(2_000)
        .selectExpr("id AS row_id", *features)
        .selectExpr("*", "int(x0 + x1 > x2 + 4) AS target")
    )


@pytest.mark.parametrize("widths", [[1], [83, 12, 3, 1, 2, 128, 128], [2**16, 5]])
@pytest.mark.parametrize("rows", [0, 50, 70_000])
def test_packed_rows_produce_exact_histograms(widths, rows):
    rng, widths = np.random.default_rng(0), np.array(widths)
    bins = rng.integers(widths, size=(rows, len(widths)))
    targets = rng.integers(2, size=rows)
    log_odds = rng.normal(size=rows)
    packing = BinPackingLayout(widths)
    assert np.array_equal(packing.unpack(packing.pack(bins)), bins.T)

    predicted = sigmoid(log_odds)
    grower = TreeGrower(BoostingSettings(1, 1, 0.1), widths)
    weights = (
        np.rint(
            np.array([predicted - targets, predicted * (1 - predicted), np.ones(rows)])
            * 2**16
        )
        / 2**16
    )
    expected = [
        np.hstack(
            [
                np.bincount(column, weight, width)
                for column, width in zip(bins.T, widths)
            ]
        )
        for weight in weights
    ]
    actual = GradientState(packing.pack(bins), packing, targets, log_odds).histograms(
        grower.tree, grower.wanted
    )
    assert np.array_equal(actual[:, 0], expected)


def test_broadcast_threshold_uses_packed_row_size(examples, setting, monkeypatch):
    setting("spark.propense.broadcastBytes", 2_000 * 20)
    monkeypatch.setattr(boosting, "_spread_rows", None)
    assert len(BoostingLearner(2, 3, 0.1).fit(examples).trees) == 2


def test_distributed_fit_runs_one_stage_per_tree_level(
    spark, examples, as_on_a_cluster
):
    sc = spark.sparkContext

    def count_stages(depth: int) -> int:
        sc.setLocalProperty("spark.jobGroup.id", f"boosting to depth {depth}")
        try:
            (tree,) = BoostingLearner(1, depth, 0.1).fit(examples).trees
        finally:
            sc.setLocalProperty("spark.jobGroup.id", None)
        assert tree["depth"].max() == depth
        sc._jsc.sc().listenerBus().waitUntilEmpty()
        tracker = sc.statusTracker()
        jobs = map(
            tracker.getJobInfo, tracker.getJobIdsForGroup(f"boosting to depth {depth}")
        )
        stages = map(
            tracker.getStageInfo,
            {stage_id for job in jobs for stage_id in job.stageIds},
        )
        return sum(1 for stage in stages if stage and stage.numCompletedTasks)

    assert count_stages(4) - count_stages(1) == 3


@pytest.mark.parametrize("depth, leaves", [(3, None), (15, 50), (12, None)])
def test_node_histograms_count_exactly_the_sampled_rows_at_every_level(depth, leaves):
    rng = np.random.default_rng(2)
    widths = np.array([83, 12, 3, 1, 128])
    bins = rng.integers(widths, size=(5_003, 5))
    targets = rng.integers(2, size=5_003)
    log_odds = rng.random(5_003)
    is_sampled = rng.random(5_003) < 0.7
    packing = BinPackingLayout(widths)
    codes = packing.pack(bins)
    grower = TreeGrower(BoostingSettings(1, depth, 0.1, leaves=leaves), widths)
    reused_state = GradientState(codes, packing, targets, log_odds, is_sampled)
    while len(grower.wanted):
        actual = reused_state.histograms(grower.tree, grower.wanted)
        leaf_ids = descend(grower.tree, bins)
        recomputed = GradientState(
            codes, packing, targets, log_odds, is_sampled
        ).histograms(grower.tree, grower.wanted)
        assert np.array_equal(actual, recomputed)
        for node, counts in zip(grower.wanted, actual[2], strict=True):
            node_bins = bins[is_sampled & (leaf_ids == node)].T
            assert np.array_equal(
                counts,
                np.hstack(
                    [
                        np.bincount(column, None, n)
                        for column, n in zip(node_bins, widths)
                    ]
                ),
            )
        if len(grower.tree) <= 256:
            bitmaps = NodeBitmaps(
                codes, packing.planes(codes), packing, np.packbits(np.ones(5_003, bool))
            )
            assert np.array_equal(bitmaps.leaves(grower.tree), leaf_ids)
        grower.take(actual)


def test_large_nodes_are_split_without_per_row_comparisons(monkeypatch):
    rng = np.random.default_rng(3)
    widths = np.array([2, 2, 2, 2])
    bins = rng.integers(widths, size=(4_000, 4))
    grower = TreeGrower(BoostingSettings(1, 4, 0.1), widths)
    monkeypatch.setattr(BinPackingLayout, "above", None)
    while len(grower.wanted):
        gradients = GradientState(bins, widths, bins.sum(axis=1) > 1, np.zeros(4_000))
        grower.take(gradients.histograms(grower.tree, grower.wanted))
    assert grower.finish()["depth"].max() == 4
