"""Helpers for training *examples*: a DataFrame with a unique ``row_id``, numeric feature columns and a 0/1 ``target``."""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from propense.functions.reshaping import named
from propense.shipping import register_pickle_by_value
from propense.sources.workspace import checkpoint

register_pickle_by_value(__name__)

# A fit runs hundreds of jobs, so partitions must be large enough to amortize scheduling but still fit in task memory.
_SMALL_PARTITIONS = 8
_MIN_PARTITION_ROWS = 15_000
_MAX_PARTITION_ROWS = 500_000

# Approximate number of rows, sampled by a hash of ``row_id``, used to compute the candidate split thresholds.
THRESHOLD_SAMPLE_ROWS = 200_000


def get_feature_columns(examples: DataFrame) -> list[str]:
    return [name for name in examples.columns if name not in ("row_id", "target")]


def build_vector_assembler(features: list[str]) -> VectorAssembler:
    return VectorAssembler(
        inputCols=[f"`{name}`" for name in features], outputCol="features"
    )


def vectorize(examples: DataFrame) -> DataFrame:
    """Return (row_id, features, target) with dense feature vectors. Nulls become NaN, which MLlib rejects in training."""
    values = [
        F.coalesce(named(name).cast("double"), F.lit(math.nan))
        for name in get_feature_columns(examples)
    ]
    return examples.select(
        "row_id", array_to_vector(F.array(*values)).alias("features"), "target"
    )


def point(features: list[str]) -> Column:
    return F.array(*[named(name).cast("double") for name in features]).alias("point")


def as_matrix(points: pa.Array) -> np.ndarray:
    return (
        pc.list_flatten(points).to_numpy(zero_copy_only=False).reshape(len(points), -1)
    )


def arrange(examples: DataFrame, row_count: int | None = None) -> DataFrame:
    """Repartition, sort and checkpoint the examples, with a partition count that depends only on the row count.

    MLlib seeds its sampling per partition, so a deterministic layout makes fits reproducible across clusters and retries.
    If ``row_count`` is given, the examples are scanned only once.
    """
    row_count = examples.count() if row_count is None else row_count
    num_partitions = max(
        min(row_count // _MIN_PARTITION_ROWS, _SMALL_PARTITIONS),
        math.ceil(row_count / _MAX_PARTITION_ROWS),
        1,
    )
    return checkpoint(
        examples.repartition(num_partitions, "row_id").sortWithinPartitions("row_id")
    )


@dataclass(frozen=True)
class Binning:
    """Candidate split ``thresholds`` per feature, ascending and ending in infinity. Each is the upper edge of a bin."""

    thresholds: list[np.ndarray]

    def bins_of(self, points: pa.Array) -> np.ndarray:
        columns = [
            np.searchsorted(bin_edges[:-1], values)
            for bin_edges, values in zip(self.thresholds, as_matrix(points).T)
        ]
        return np.column_stack(columns).astype(np.uint16)

    def unbinned(self, tree: np.ndarray) -> np.ndarray:
        """Return a copy of the tree with its thresholds converted from bin indices to raw feature values."""
        offsets = np.cumsum([0, *map(len, self.thresholds)])
        tree = tree.copy()
        indices = np.where(
            tree["feature"] >= 0,
            offsets[tree["feature"]] + tree["threshold"].astype(int),
            0,
        )
        tree["threshold"] = np.concatenate(self.thresholds)[indices]
        return tree


def fit_binning(examples: DataFrame, row_count: int, bins: int) -> Binning:
    """Compute each feature's thresholds as the midpoints between its consecutive distinct values.

    If a feature has more than ``bins`` distinct values, only the midpoints at its quantiles are used.
    """
    if not row_count:
        raise ValueError("There are no rows to fit a model on")
    sample_df = examples.filter(
        F.pmod(F.xxhash64("row_id"), F.lit(row_count)) < THRESHOLD_SAMPLE_ROWS
    )

    def compute_thresholds(
        group_key: tuple[pa.Scalar, ...], value_counts: pa.Table
    ) -> pa.Table:
        values = (
            value_counts["value"].to_numpy().repeat(value_counts["count"].to_numpy())
        )
        distinct, counts = np.unique(values, return_counts=True)
        midpoints = np.append((distinct[:-1] + distinct[1:]) / 2, np.inf)
        quantile_indices = np.searchsorted(
            np.cumsum(counts), np.linspace(0, len(values), bins + 1)[1:]
        )
        thresholds = (
            midpoints
            if len(midpoints) <= bins
            else midpoints[np.unique(quantile_indices)]
        )
        return pa.table({"feature": [group_key[0].as_py()], "thresholds": [thresholds]})

    exploded_df = sample_df.select(
        F.posexplode(point(get_feature_columns(examples))).alias("feature", "value")
    )
    counts_by_feature = (
        exploded_df.groupBy("feature", "value").count().groupBy("feature")
    )
    threshold_rows = counts_by_feature.applyInArrow(
        compute_thresholds, "feature bigint, thresholds array<double>"
    ).collect()
    return Binning([np.array(row.thresholds) for row in sorted(threshold_rows)])
