import numpy as np
import pytest

from propense.models import boosting
from propense.models.ensembles import descend
from propense.models.learners import BoostingLearner
from propense.models.packing import BinPackingLayout

PACKING = BinPackingLayout(np.array([8, 8, 3]))


@pytest.fixture
def block():
    rng = np.random.default_rng(0)
    bins = rng.integers(PACKING.widths, size=(900, 3))
    arrays = {
        "codes": PACKING.pack(bins),
        "targets": (bins.sum(axis=1) > 8).astype(np.int8),
        "folds": np.arange(900, dtype=np.int16) % 3 + 1,
        "draws": rng.integers(2**64, size=900, dtype=np.uint64),
    }
    return boosting._with_bit_planes(arrays, PACKING)


@pytest.fixture
def visited(monkeypatch):
    """Record the block that each tree is trained on."""
    blocks = []
    original_gradients = boosting._gradients
    monkeypatch.setattr(
        boosting,
        "_gradients",
        lambda block, *args: blocks.append(block) or original_gradients(block, *args),
    )
    return blocks


def test_local_fit_excludes_held_out_fold(block, visited):
    trees = list(
        boosting._fit_trees_locally(block, PACKING, BoostingLearner(3, 2, 0.1).trial(2))
    )
    assert [tree["rows"][0] for tree in trees] == [600] * 3
    assert [set(train_block["folds"]) for train_block in visited] == [{1, 3}] * 3


def test_sorting_rows_by_leaf_does_not_change_trees(block, visited, monkeypatch):
    trial = BoostingLearner(4, 15, 0.1, 0.8, leaves=6).trial(1)
    trees = list(boosting._fit_trees_locally(block, PACKING, trial))
    leaf_ids = descend(trees[0], PACKING.unpack(visited[1]["codes"]).T).tolist()
    assert len(set(leaf_ids)) == 6 and leaf_ids == sorted(leaf_ids)
    monkeypatch.setattr(boosting, "_TREES_PER_SORT", 1)
    assert [
        tree.tobytes() for tree in boosting._fit_trees_locally(block, PACKING, trial)
    ] == [tree.tobytes() for tree in trees]


def test_sort_by_leaf_keeps_log_odds_aligned_for_every_trial(block):
    (tree,), row_indices = boosting._fit_trees_locally(
        block, PACKING, BoostingLearner(1, 3, 0.1).trial(None)
    ), np.arange(900)
    sorted_block, (_, order), (_, negated) = boosting._sort_by_leaf(
        PACKING, tree, [block, (0, row_indices), (1, -row_indices)]
    )
    leaf_ids = descend(tree, PACKING.unpack(sorted_block["codes"]).T).tolist()
    assert (
        leaf_ids == sorted(leaf_ids)
        and sorted(order) == row_indices.tolist()
        and np.array_equal(negated, -order)
    )
    assert all(
        np.array_equal(sorted_block[name], block[name][..., order])
        for name in ("codes", "targets", "folds", "draws")
    )
    assert np.array_equal(sorted_block["planes"], PACKING.planes(sorted_block["codes"]))


def test_trials_with_most_levels_are_scheduled_first():
    learners = (
        BoostingLearner(20, 5, 0.1),
        BoostingLearner(20, 15, 0.1, leaves=3),
        BoostingLearner(20, 15, 0.1),
        BoostingLearner(10, 15, 0.1),
    )
    assert boosting._order_trials_by_cost(
        [learner.trial(1) for learner in learners]
    ) == [2, 3, 0, 1]


def test_local_fit_uses_row_major_layout_without_changing_trees(
    block, visited, monkeypatch
):
    trial = BoostingLearner(3, 4, 0.1, 0.8).trial(1)
    trees = [
        tree.tobytes() for tree in boosting._fit_trees_locally(block, PACKING, trial)
    ]
    assert all(
        np.array_equal(train_block["by_row"].T[: PACKING.codes], train_block["codes"])
        for train_block in visited
    )
    monkeypatch.setattr(BinPackingLayout, "by_row", lambda *_: None)
    assert [
        tree.tobytes() for tree in boosting._fit_trees_locally(block, PACKING, trial)
    ] == trees


def test_row_major_layout_stores_weights_inline_with_codes(block, monkeypatch):
    by_row = PACKING.by_row(block["codes"])
    log_odds = np.linspace(-2, 2, 900)
    columnar_state = boosting._gradients(block, PACKING, log_odds, 0, 1, 0.8)
    row_major_state = boosting._gradients(
        block | {"by_row": by_row}, PACKING, log_odds, 0, 1, 0.8
    )
    grower = boosting.TreeGrower(BoostingLearner(1, 2, 0.1), PACKING.widths)
    grower.take(row_major_state.histograms(grower.tree, grower.wanted))
    assert np.count_nonzero(by_row.view(complex)[:, -1]) == grower.tree["rows"][0] < 600
    expected = columnar_state.histograms(grower.tree, grower.wanted)
    monkeypatch.setattr(boosting.GradientState, "_weights", None)
    assert np.array_equal(
        row_major_state.histograms(grower.tree, grower.wanted), expected
    )
