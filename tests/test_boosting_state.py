import gc
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
from pyspark import RDD
from pyspark.sql import Row

from propense.models import boosting
from propense.models.learners import BoostingLearner
from propense.models.packing import BinPackingLayout
from propense.sources.workspace import get_shared_folder


def test_block_size_is_independent_of_trial_count(monkeypatch):
    monkeypatch.setattr(boosting, "_BLOCK_BYTES", 200 * (5 + 8))
    batch = Row(codes=bytes(200), targets=bytes(100), folds=bytes(200), draws=b"")
    for biases in ([0.5], list(range(36))):
        records = list(
            boosting._coalesce_into_blocks(
                BinPackingLayout(np.array([4])), biases, 5, iter([batch] * 5)
            )
        )
        actual = [
            (
                len(record["targets"])
                if isinstance(record, dict)
                else (record[0], record[1].tolist())
            )
            for record in records
        ]
        expected = [
            [num_rows, *enumerate([bias] * num_rows for bias in biases)]
            for num_rows in (200, 200, 100)
        ]
        assert actual == sum(expected, [])


def test_fit_retains_at_most_two_checkpoints_and_cleans_up(
    spark, as_on_a_cluster, monkeypatch
):
    shared_dir = Path(urlparse(get_shared_folder(spark)).path)
    checkpoint_counts = []
    grow_level = boosting._grow_level
    examples = (
        spark.range(500)
        .selectExpr("id AS row_id", "id % 7 AS x", "int(id % 7 > 3) AS target")
        .checkpoint()
    )
    existing_checkpoints = set(shared_dir.glob("*/rdd-*"))

    def grow_level_spy(*args):
        grow_level(*args)
        checkpoint_counts.append(
            len(set(shared_dir.glob("*/rdd-*")) - existing_checkpoints)
        )

    monkeypatch.setattr(boosting, "_TREES_PER_CHECKPOINT", 1)
    monkeypatch.setattr(boosting, "_grow_level", grow_level_spy)
    assert len(BoostingLearner(5, 1, 0.1).fit(examples).trees) == 5
    assert checkpoint_counts == [1, 2, 2, 2, 2]
    assert (
        set(shared_dir.glob("*/rdd-*")) <= existing_checkpoints
        and examples.count() == 500
    )


def test_grow_level_freezes_gc_on_worker(spark):
    packing = BinPackingLayout(np.array([4]))
    trial = BoostingLearner(1, 1, 0.1).trial(None)
    freeze_count = spark.sparkContext.accumulator(0)
    batch = Row(codes=bytes(200), targets=bytes(100), folds=bytes(200), draws=b"")
    records = list(boosting._coalesce_into_blocks(packing, [0.0], 5, iter([batch])))

    def track_freeze_count():
        freeze_count.add(gc.get_freeze_count())
        yield from records

    unfrozen_rdd = spark.sparkContext.parallelize([], 1).mapPartitions(
        lambda _: gc.unfreeze() or track_freeze_count()
    )
    grower = boosting.TreeGrower(trial.settings, packing.widths)
    boosting._grow_level(unfrozen_rdd, packing, [trial], {0: grower}, 0)
    assert freeze_count.value > 0 and grower.tree["rows"][0] == 100


def test_shallow_trees_reuse_persisted_state_and_match_local_fit(
    spark, setting, monkeypatch
):
    columns = (
        "id AS row_id",
        "id % 7 AS x",
        "id % 11 AS y",
        "int(id % 7 + id % 11 > 6 + id % 5) AS target",
    )
    examples = spark.range(500).selectExpr(*columns, "int(id % 2 + 1) AS fold")
    trials = [
        BoostingLearner(8, 2, 0.1, 0.8).trial(None),
        BoostingLearner(3, 1, 0.3).trial(2),
    ]

    def fit_trees() -> list[bytes]:
        return [
            tree.tobytes()
            for model in boosting.fit_boosted(examples, trials)
            for tree in model.trees
        ]

    local_trees = fit_trees()
    persisted_rdds = []
    persist = RDD.persist
    setting("spark.propense.broadcastBytes", -1)
    monkeypatch.setattr(
        RDD,
        "persist",
        lambda rdd, level: persisted_rdds.append(rdd) or persist(rdd, level),
    )
    assert fit_trees() == local_trees
    assert len(persisted_rdds) == 2 and not any(rdd.is_cached for rdd in persisted_rdds)
