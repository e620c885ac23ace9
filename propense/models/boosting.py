"""Fit many gradient-boosted models on the same data at once, such as a hyperparameter grid across all folds.

Rows are binned and packed once and stay distributed across the cluster. All trials grow their next tree level in a
single histogram aggregation, so an entire search takes only as many passes as its longest fit.

On small datasets, scheduling overhead dominates those passes. Data that fits within the broadcast threshold is
therefore broadcast, and the trials are parallelized instead. Both strategies produce identical models.
"""

import gc
import math
from collections.abc import Iterator, Mapping, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from propense.models.ensembles import (
    NODE_DTYPE,
    SMALL_TREE_NODES,
    TreeEnsemble,
    descend,
)
from propense.models.examples import Binning, get_feature_columns, fit_binning, point
from propense.models.packing import BinPackingLayout
from propense.models.tree_growth import (
    BoostingSettings,
    GradientState,
    TreeGrower,
    NodeBitmaps,
    runs,
)
from propense.operators.joins import get_broadcast_threshold
from propense.operators.splitting import SEED
from propense.shipping import register_pickle_by_value
from propense.sources.workspace import RollingCheckpoint

register_pickle_by_value(__name__)

_TREES_PER_CHECKPOINT = 10

# Persisting updated log odds rewrites every block, so it is cheaper to reapply a few shallow trees at each level.
# The cached log odds are reused for at most this many tree levels in total, but always for at least one tree.
_LEVELS_PER_STATE = 15

# Sort rows by leaf at this interval. Later trees split on similar regions, so this improves memory locality.
_TREES_PER_SORT = 20

# Approximate size of one block plus one trial's log odds (a task's working set), and the maximum multiple of it per task.
_BLOCK_BYTES = 16 * 1024 * 1024
_BLOCKS_PER_TASK = 16

# Above this many tasks, histograms are reduced in two stages so that the driver receives only a few partial results.
_DIRECT_TASKS = 32


class Trial(NamedTuple):
    """A model configuration to fit on all folds except ``left_out``."""

    settings: BoostingSettings
    left_out: int | None
    bias: float = 0.0


def fit_boosted(examples: DataFrame, trials: Sequence[Trial]) -> list[TreeEnsemble]:
    """Fit one model per trial on materialized ``examples`` with a ``fold`` column. All trials must share ``bins``."""
    (bins,), training_df = {trial.settings.bins for trial in trials}, examples.drop(
        "fold"
    )
    group_counts = examples.groupBy("fold", "target").count().collect()
    features = get_feature_columns(training_df)
    row_count = sum(group["count"] for group in group_counts)
    binning = fit_binning(training_df, row_count, bins)

    def log_class_count(target: int, left_out: int | None) -> float:
        return math.log(
            sum(
                group["count"]
                for group in group_counts
                if group.target == target and group.fold != left_out
            )
            + 0.5
        )

    trials = [
        trial._replace(
            bias=log_class_count(1, trial.left_out) - log_class_count(0, trial.left_out)
        )
        for trial in trials
    ]
    packing = BinPackingLayout(np.array(list(map(len, binning.thresholds))))
    uses_subsampling = any(trial.settings.subsample < 1 for trial in trials)
    batches = _pack_examples(examples, features, binning, packing, uses_subsampling)
    row_bytes = 2 * packing.codes + 3 + 8 * uses_subsampling
    # Each trial adds 8 bytes of log odds per row, and in broadcast mode a task fits only one trial.
    if row_count * (row_bytes + 8) <= get_broadcast_threshold(examples.sparkSession):
        trees_by_trial = _fit_trials_in_parallel(batches, packing, trials)
    else:
        trees_by_trial = _spread_rows(batches, packing, trials, row_count, row_bytes)
    return [
        TreeEnsemble(list(map(binning.unbinned, trees)), trial.bias)
        for trial, trees in zip(trials, trees_by_trial)
    ]


# Packed rows, stored as the arrays ``codes``, ``targets``, ``folds`` and ``draws`` with rows along the last axis.
# A task that processes a block adds its bit ``planes``. One that holds it for an entire fit also adds the row-major
# codes as ``by_row``.
_Block = dict[str, np.ndarray]
_BLOCK_DTYPES = {
    "codes": np.uint16,
    "targets": np.int8,
    "folds": np.int16,
    "draws": np.uint64,
}

# Within a partition, each block is followed by one (trial index, log odds) record per active trial.
_Record = _Block | tuple[int, np.ndarray]


def _pack_examples(
    examples: DataFrame,
    features: list[str],
    binning: Binning,
    packing: BinPackingLayout,
    draws: bool,
) -> DataFrame:
    """Serialize each batch of examples into one row of block arrays. If ``draws`` is false, that array is empty."""

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            targets, folds, row_hashes = (
                batch[name].to_numpy() for name in ("target", "fold", "draw")
            )
            arrays = (
                packing.pack(binning.bins_of(batch["point"])),
                targets,
                folds,
                row_hashes if draws else row_hashes[:0],
            )
            columns = [
                [values.astype(dtype).tobytes()]
                for values, dtype in zip(arrays, _BLOCK_DTYPES.values())
            ]
            yield pa.record_batch(dict(zip(_BLOCK_DTYPES, columns)))

    input_df = examples.select(
        point(features),
        "target",
        "fold",
        F.xxhash64(F.lit(SEED), "row_id").alias("draw"),
    )
    return input_df.mapInArrow(
        pack_batches, ", ".join(f"{name} binary" for name in _BLOCK_DTYPES)
    )


def _concat_batches(batches: Sequence[Row]) -> _Block:
    chunks = {
        name: [np.frombuffer(batch[name], dtype) for batch in batches]
        for name, dtype in _BLOCK_DTYPES.items()
    }
    chunks["codes"] = [
        codes.reshape(-1, len(targets))
        for codes, targets in zip(chunks["codes"], chunks["targets"])
    ]
    return {name: np.concatenate(arrays, axis=-1) for name, arrays in chunks.items()}


def _with_bit_planes(block: _Block, packing: BinPackingLayout) -> _Block:
    return block | {"planes": packing.planes(block["codes"])}


def _take_rows(block: _Block, packing: BinPackingLayout, rows: np.ndarray) -> _Block:
    """Return a new block containing the given row indices, in that order."""
    arrays = {
        name: block[name].take(rows, axis=-1) if block[name].size else block[name]
        for name in _BLOCK_DTYPES
    }
    return _with_bit_planes(arrays, packing)


def _gradients(
    block: _Block,
    packing: BinPackingLayout,
    log_odds: np.ndarray,
    tree_number: int,
    left_out: int | None,
    subsample: float,
) -> GradientState:
    """Build the gradient state for one tree's training rows, excluding the held-out fold.

    To draw a different subsample for each tree, the row hashes are multiplied by a tree-specific odd number.
    """
    train_mask = block["folds"] != (left_out or -1)
    if subsample < 1:
        multiplier = np.random.default_rng([SEED, tree_number]).integers(
            2**64, dtype=np.uint64
        ) | np.uint64(1)
        train_mask &= block["draws"] * multiplier <= np.uint64(subsample * 2.0**64)
    return GradientState(
        block["codes"],
        packing,
        block["targets"],
        log_odds,
        train_mask,
        block["planes"],
        block.get("by_row"),
    )


def _leaves(block: _Block, packing: BinPackingLayout, tree: np.ndarray) -> np.ndarray:
    codes = block["codes"]
    if len(tree) > SMALL_TREE_NODES:
        return descend(tree, packing.unpack(codes).T)
    all_rows_bitmap = np.full(block["planes"].shape[1], 255, np.uint8)
    return NodeBitmaps(codes, block["planes"], packing, all_rows_bitmap).leaves(tree)


def _spread_rows(
    batches: DataFrame,
    packing: BinPackingLayout,
    trials: Sequence[Trial],
    row_count: int,
    row_bytes: int,
) -> list[list[np.ndarray]]:
    """Fit all trials with the rows partitioned across the cluster.

    Blocks and their log odds are kept in a cached RDD, so a pass is a single stage with no query planning or shuffle.
    """
    spark = batches.sparkSession
    biases = [trial.bias for trial in trials]
    trees_by_trial = [[] for _ in trials]
    # Histogram sums are exact, so the trees do not depend on the number of partitions.
    num_cores = spark.sparkContext.defaultParallelism
    build_blocks = partial(_coalesce_into_blocks, packing, biases, row_bytes)
    num_tasks = num_cores * math.ceil(
        row_count
        * (row_bytes + 8 * len(trials))
        / (num_cores * _BLOCK_BYTES * _BLOCKS_PER_TASK)
    )
    records, num_cached_trees, checkpoint = (
        batches.repartition(num_tasks).rdd.mapPartitions(build_blocks),
        0,
        RollingCheckpoint(spark),
    )
    records.persist(StorageLevel.MEMORY_AND_DISK_DESER)
    for tree_number in range(max(trial.settings.trees for trial in trials)):
        active_trial_ids = [
            trial_id
            for trial_id, trial in enumerate(trials)
            if tree_number < trial.settings.trees
        ]
        pending_trees = {
            trial_id: trees_by_trial[trial_id][num_cached_trees:]
            for trial_id in active_trial_ids
        }
        stale_records = None
        updated_records = (
            records.mapPartitions(partial(_apply_trees, packing, pending_trees))
            if tree_number
            else records
        )
        pending_levels = (tree_number + 1 - num_cached_trees) * max(
            trials[trial_id].settings.depth for trial_id in active_trial_ids
        )
        should_checkpoint = tree_number % _TREES_PER_CHECKPOINT == 0
        should_sort = tree_number == 1 or tree_number % _TREES_PER_SORT == 0
        if tree_number and (
            should_checkpoint or should_sort or pending_levels > _LEVELS_PER_STATE
        ):
            if should_sort:
                updated_records = updated_records.mapPartitions(
                    partial(
                        _sort_by_leaf, packing, trees_by_trial[active_trial_ids[0]][-1]
                    )
                )
            stale_records, records, num_cached_trees = (
                records,
                updated_records.persist(StorageLevel.MEMORY_AND_DISK_DESER),
                tree_number,
            )
        if should_checkpoint:
            checkpoint.move_to(records)
        growers = {
            trial_id: TreeGrower(trials[trial_id].settings, packing.widths)
            for trial_id in active_trial_ids
        }
        while active_growers := {
            trial_id: grower
            for trial_id, grower in growers.items()
            if len(grower.wanted)
        }:
            _grow_level(updated_records, packing, trials, active_growers, tree_number)
        for trial_id, grower in growers.items():
            trees_by_trial[trial_id].append(grower.finish())
        if stale_records:
            stale_records.unpersist()
    records.unpersist()
    checkpoint.close()
    return trees_by_trial


def _coalesce_into_blocks(
    packing: BinPackingLayout,
    biases: Sequence[float],
    row_bytes: int,
    batches: Iterator[Row],
) -> Iterator[_Record]:
    while True:
        buffer, num_rows = [], 0
        while num_rows * (row_bytes + 8) < _BLOCK_BYTES and (
            batch := next(batches, None)
        ):
            buffer.append(batch)
            num_rows += len(batch.targets)
        if not buffer:
            return
        yield _with_bit_planes(_concat_batches(buffer), packing)
        yield from (
            (trial_id, np.full(num_rows, bias)) for trial_id, bias in enumerate(biases)
        )


def _grow_level(
    records: RDD,
    packing: BinPackingLayout,
    trials: Sequence[Trial],
    growing: Mapping[int, TreeGrower],
    tree_number: int,
) -> None:
    requests = {
        trial_id: (
            trials[trial_id].left_out,
            trials[trial_id].settings.subsample,
            grower.tree,
            grower.wanted,
        )
        for trial_id, grower in growing.items()
    }

    def aggregate_histograms(
        partition: Iterator[_Record],
    ) -> Iterator[list[np.ndarray]]:
        _freeze_gc_once()
        partial_sums = dict.fromkeys(requests, 0)
        for record in partition:
            if isinstance(record, dict):
                block = record
            elif record[0] in requests:
                (trial_id, log_odds), (left_out, subsample, tree, requested_nodes) = (
                    record,
                    requests[record[0]],
                )
                gradients = _gradients(
                    block, packing, log_odds, tree_number, left_out, subsample
                )
                partial_sums[trial_id] += gradients.histograms(tree, requested_nodes)
        yield list(partial_sums.values())

    reduce_depth = 1 if records.getNumPartitions() <= _DIRECT_TASKS else 2
    totals = records.mapPartitions(aggregate_histograms).treeReduce(
        lambda left, right: list(map(np.add, left, right)), reduce_depth
    )
    for grower, histograms in zip(growing.values(), totals):
        grower.take(histograms)


def _freeze_gc_once() -> None:
    """Exclude already loaded objects from garbage collection, once per Python worker.

    Workers run the collector after every task, and scanning imported libraries can take as long as the level itself.
    """
    if not gc.get_freeze_count():
        gc.collect()
        gc.freeze()


def _apply_trees(
    packing: BinPackingLayout,
    trees: Mapping[int, Sequence[np.ndarray]],
    partition: Iterator[_Record],
) -> Iterator[_Record]:
    for record in partition:
        if isinstance(record, dict):
            yield (block := record)
        elif record[0] in trees:
            trial_id, log_odds = record
            yield trial_id, _add_leaf_values(
                log_odds,
                [(tree, _leaves(block, packing, tree)) for tree in trees[trial_id]],
            )


def _add_leaf_values(
    log_odds: np.ndarray, leaf_assignments: Sequence[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    """Return ``log_odds`` plus the values of each (tree, leaf indices) pair, summed in chunks that fit the CPU cache."""
    total = log_odds.copy()
    for chunk in runs(len(total)):
        for tree, leaves in leaf_assignments:
            total[chunk] += tree["value"].take(leaves[chunk])
    return total


def _sort_by_leaf(
    packing: BinPackingLayout, tree: np.ndarray, partition: Iterator[_Record]
) -> Iterator[_Record]:
    for record in partition:
        if isinstance(record, dict):
            order = np.argsort(_leaves(record, packing, tree), kind="stable")
            yield _take_rows(record, packing, order)
        else:
            yield record[0], record[1].take(order)


def _fit_trials_in_parallel(
    batches: DataFrame, packing: BinPackingLayout, trials: Sequence[Trial]
) -> list[list[np.ndarray]]:
    spark = batches.sparkSession
    broadcast_block = spark.sparkContext.broadcast(_concat_batches(batches.collect()))
    trial_order = _order_trials_by_cost(trials)

    def fit_trials(id_batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for trial_id in (
            trial_order[task_id]
            for batch in id_batches
            for task_id in batch["id"].to_pylist()
        ):
            trees = _fit_trees_locally(broadcast_block.value, packing, trials[trial_id])
            yield pa.record_batch(
                {"trial": [trial_id], "trees": [[tree.tobytes() for tree in trees]]}
            )

    task_ids_df = spark.range(len(trials), numPartitions=len(trials))
    results = sorted(
        task_ids_df.mapInArrow(
            fit_trials, "trial bigint, trees array<binary>"
        ).collect()
    )
    broadcast_block.destroy()
    return [[np.frombuffer(tree, NODE_DTYPE) for tree in row.trees] for row in results]


def _order_trials_by_cost(trials: Sequence[Trial]) -> list[int]:
    """Return trial indices by descending maximum level count, so that short fits use the idle cores at the end."""

    def count_max_levels(trial_id: int) -> int:
        settings = trials[trial_id].settings
        return settings.trees * min(settings.depth, (settings.leaves or math.inf) - 1)

    return sorted(range(len(trials)), key=count_max_levels, reverse=True)


def _fit_trees_locally(
    block: _Block, packing: BinPackingLayout, trial: Trial
) -> Iterator[np.ndarray]:
    block = _take_rows(
        block, packing, np.flatnonzero(block["folds"] != (trial.left_out or -1))
    )
    settings = trial.settings
    log_odds = np.full(len(block["targets"]), trial.bias)
    for tree_number in range(settings.trees):
        if "by_row" not in block:
            block["by_row"] = packing.by_row(block["codes"])
        grower = TreeGrower(settings, packing.widths)
        gradients = _gradients(
            block, packing, log_odds, tree_number, trial.left_out, settings.subsample
        )
        while len(grower.wanted):
            grower.take(gradients.histograms(grower.tree, grower.wanted))
        yield (tree := grower.finish())
        leaves = _leaves(block, packing, tree)
        log_odds += tree["value"].take(leaves)
        if tree_number % _TREES_PER_SORT == 0:
            order = np.argsort(leaves, kind="stable")
            block = _take_rows(block, packing, order)
            log_odds = log_odds.take(order)
