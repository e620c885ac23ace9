"""Stratified splits and folds with exact sizes, without shuffling the table.

A seeded hash of the unique key gives each class a random order that is stable across retries and repartitioning. The
boundary rows between splits are found in two scans that read only the key and the 0/1 ``target``. Each row is then
assigned by comparing it with those few boundaries.
"""

import math
from collections import Counter
from collections.abc import Callable
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from propense.functions.reshaping import count_true, map_lookup
from propense.sources.workspace import checkpoint

SEED = 42
TEST_FRACTION = 0.2
TRAIN, TEST = "train", "test"

# The boundary search extends the hash prefix by _BUCKET_BITS per pass, until at most _BOUNDARY_ROWS remain to sort.
_BUCKET_BITS = 10
_BOUNDARY_ROWS = 20_000


def compute_test_quotas(
    class_sizes: dict[int, int], test_fraction: float = TEST_FRACTION
) -> dict[int, int]:
    """Allocate ``ceil(test_fraction * rows)`` across classes by largest remainder. Ties go to the lower class."""
    return _allocate_quotas(
        class_sizes, math.ceil(Fraction(str(test_fraction)) * sum(class_sizes.values()))
    )


def stratified_split(
    df: DataFrame, key: str, test_fraction: float = TEST_FRACTION, seed: int = SEED
) -> DataFrame:
    """Add ``test_quota`` (the number of held-out rows in the row's class) and ``split`` (train or test)."""
    order = _RandomOrder(df, key, f"split:{seed}")
    quotas = compute_test_quotas(order.class_sizes, test_fraction)
    split_index = order.cut(lambda target: [quotas[target]])
    quota = map_lookup(F.col("target"), {0: 0, 1: 0} | quotas).cast("bigint")
    return df.withColumns(
        {"test_quota": quota, "split": F.when(split_index == 0, TEST).otherwise(TRAIN)}
    )


def stratified_folds(
    df: DataFrame, key: str, folds: int = 5, seed: int = SEED
) -> DataFrame:
    """Add a 1-based ``fold`` column. Within a class, fold sizes differ by at most one row."""
    order = _RandomOrder(df, key, f"folds:{seed}")
    fold_index = order.cut(
        lambda target: [
            order.class_sizes[target] * fold // folds for fold in range(1, folds)
        ]
    )
    return df.withColumn("fold", fold_index + 1)


def stratified_sample(
    df: DataFrame, key: str, rows: int, seed: int = SEED
) -> DataFrame:
    """Sample exactly ``rows`` rows, or all if there are fewer, preserving class proportions."""
    order = _RandomOrder(df, key, f"sample:{seed}")
    quotas = _allocate_quotas(
        order.class_sizes, min(rows, sum(order.class_sizes.values()))
    )
    return df.filter(order.cut(lambda target: [quotas[target]]) == 0)


def _allocate_quotas(class_sizes: dict[int, int], sample_size: int) -> dict[int, int]:
    total_rows = sum(class_sizes.values())
    quotas = {
        target: sample_size * size // total_rows for target, size in class_sizes.items()
    }
    by_remainder = sorted(
        class_sizes,
        key=lambda target: (-(sample_size * class_sizes[target] % total_rows), target),
    )
    for target in by_remainder[: sample_size - sum(quotas.values())]:
        quotas[target] += 1
    return quotas


class _RandomOrder:
    """A deterministic random ordering of the rows in each class, by (hash of the key, key)."""

    def __init__(self, df: DataFrame, key: str, salt: str):
        self._key = F.col(key)
        self._draw = F.xxhash64(F.lit(salt), self._key)
        self._buckets = _HashBuckets(
            df.select("target", self._draw.alias("draw"), self._key.alias("key")),
            _BUCKET_BITS,
        )
        self.class_sizes: dict[int, int] = Counter()
        for target, _, size in self._buckets.sizes:
            self.class_sizes[target] += size

    def cut(self, get_end_ranks: Callable[[int], list[int]]) -> Column:
        """Return each row's 0-based split index, where a class's splits end at the ranks ``get_end_ranks(target)``."""
        boundaries = [
            (target, rank)
            for target in self.class_sizes
            for rank in get_end_ranks(target)
        ]
        boundary_rows = self._buckets.rows_at(
            {position for position in boundaries if position[1] > 0}
        )

        def is_after_boundary(target: int, rank: int) -> Column:
            if rank == 0:
                return F.col("target") == target
            _, key_hash, key = boundary_rows[target, rank]
            return (F.col("target") == target) & (
                (self._draw > key_hash) | ((self._draw == key_hash) & (self._key > key))
            )

        return count_true(
            is_after_boundary(target, rank) for target, rank in boundaries
        )


class _HashBuckets:
    """Counts of (target, draw, key) rows, bucketed by target and the leading ``prefix_bits`` of the ``draw`` hash."""

    def __init__(self, draws: DataFrame, prefix_bits: int):
        self._draws = draws
        self._bits = prefix_bits
        self._bucket = F.shiftright("draw", 64 - prefix_bits)
        self.sizes = sorted(draws.groupBy("target", self._bucket).count().collect())

    def rows_at(self, positions: set[tuple[int, int]]) -> dict[tuple[int, int], Row]:
        """Return the row at each (target, 1-based rank) position, searching only the buckets that contain one."""
        offsets, candidate_counts, is_candidate, new_positions = (
            Counter(),
            Counter(),
            F.lit(False),
            {},
        )
        for target, bucket, size in self.sizes:
            ranks = [
                rank
                for label, rank in positions
                if label == target and 0 < rank - offsets[target] <= size
            ]
            if ranks:
                new_positions |= {
                    (target, rank): (
                        target,
                        rank - offsets[target] + candidate_counts[target],
                    )
                    for rank in ranks
                }
                is_candidate |= (F.col("target") == target) & (self._bucket == bucket)
                candidate_counts[target] += size
            offsets[target] += size

        candidates_df = self._draws.filter(is_candidate)
        if candidate_counts.total() <= _BOUNDARY_ROWS:
            rows = sorted(candidates_df.collect())
            rows_by_target = {
                target: [row for row in rows if row.target == target]
                for target in candidate_counts
            }
            return {
                position: rows_by_target[target][rank - 1]
                for position, (target, rank) in new_positions.items()
            }
        if self._bits + _BUCKET_BITS > 64:
            raise ValueError("Splitting needs a key that is unique in the table")
        rows_by_position = _HashBuckets(
            checkpoint(candidates_df), self._bits + _BUCKET_BITS
        ).rows_at(set(new_positions.values()))
        return {
            position: rows_by_position[new_position]
            for position, new_position in new_positions.items()
        }
