"""Pairwise-complete correlations computed in a single scan.

The built-in aggregates maintain eleven buffer values per column pair and update all of them for every row. Instead,
this module reduces each partition to one set of central moments per pair with NumPy, then merges the partial results
in Spark.
"""

from collections.abc import Iterator, Sequence
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from propense.operators.frequencies import value_of
from propense.shipping import register_pickle_by_value
from propense.sources.tables import create_local_df

register_pickle_by_value(__name__)

_PARTIAL_SCHEMA = "cell long, rows long, mean_a double, mean_b double, aa double, bb double, ab double"


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return (column_a, column_b, pair_count, correlation) for every ordered pair of numeric columns.

    Pearson's correlation is computed over the rows where both columns have a value. It is null if either column is
    constant over those rows.
    """
    numeric_df = df.select(
        *[
            value_of(df, name).cast("double").alias(f"c{i}")
            for i, name in enumerate(columns)
        ]
    )
    partials = numeric_df.mapInArrow(
        _compute_partition_moments, _PARTIAL_SCHEMA
    ).filter(F.col("rows") > 0)

    one_row_per_task = Window.partitionBy("cell")

    def mean_offset(mean_col: str) -> Column:
        """Return the partition mean minus the global mean, or exactly 0 if all partition means are equal."""
        global_mean = F.sum(F.col("rows") * F.col(mean_col)).over(
            one_row_per_task
        ) / F.sum("rows").over(one_row_per_task)
        all_means_equal = F.min(mean_col).over(one_row_per_task) == F.max(
            mean_col
        ).over(one_row_per_task)
        return F.when(all_means_equal, 0.0).otherwise(F.col(mean_col) - global_mean)

    def merge_comoments(x: str, y: str) -> Column:
        return F.sum(F.col(x + y) + F.col("rows") * F.col(x) * F.col(y))

    correlations = (
        partials.withColumns({"a": mean_offset("mean_a"), "b": mean_offset("mean_b")})
        .groupBy("cell")
        .agg(
            F.sum("rows").alias("pair_count"),
            F.try_divide(
                merge_comoments("a", "b"),
                F.sqrt(merge_comoments("a", "a") * merge_comoments("b", "b")),
            ).alias("correlation"),
        )
    )
    cells = [
        {"column_a": a, "column_b": b, "cell": min(i, j) * len(columns) + max(i, j)}
        for i, a in enumerate(columns)
        for j, b in enumerate(columns)
    ]
    cells_df = create_local_df(
        df.sparkSession, cells, "column_a string, column_b string, cell long"
    )
    correlation = F.col("correlation")
    # Floating-point error can make a perfect correlation differ slightly from 1.
    is_perfect = (F.col("column_a") == F.col("column_b")) | (F.abs(correlation) > 1)
    return cells_df.join(correlations, "cell", "left").select(
        "column_a",
        "column_b",
        F.coalesce("pair_count", F.lit(0)).alias("pair_count"),
        F.when(is_perfect, F.signum(correlation))
        .otherwise(correlation)
        .alias("correlation"),
    )


class _Moments(NamedTuple):
    """Pairwise moment matrices. Entry [a, b] describes column a over the rows where both a and b have a value."""

    rows: np.ndarray
    means: np.ndarray
    squares: np.ndarray
    products: np.ndarray

    @classmethod
    def of(cls, batch: pa.RecordBatch) -> "_Moments":
        values = np.stack(
            [column.to_numpy(zero_copy_only=False) for column in batch.columns]
        )
        is_present = ~np.isnan(values)
        values = np.nan_to_num(values)
        column_moments = []
        for b, b_values in enumerate(values):
            if b == 0 or not np.array_equal(is_present[b], is_present[b - 1]):
                pair_mask = is_present & is_present[b]
                counts = pair_mask.sum(axis=1)
                # Shift by a value observed in the pair so that a constant column has deviations of exactly 0.
                shifts = values[np.arange(len(values)), pair_mask.argmax(axis=1)]
                means = shifts + ((values - shifts[:, None]) * pair_mask).sum(
                    axis=1
                ) / np.maximum(counts, 1)
                deviations = (values - means[:, None]) * pair_mask
                squares = np.einsum("ar,ar->a", deviations, deviations)
            column_moments.append(
                (counts, means, squares, deviations @ (b_values - means[b]))
            )
        return cls(*map(np.column_stack, zip(*column_moments)))

    def merge(self, other: "_Moments") -> "_Moments":
        """Merge two sets of moments using the pairwise update of Chan, Golub and LeVeque (1979)."""
        counts = self.rows + other.rows
        delta = other.means - self.means
        weight = other.rows / np.maximum(counts, 1)
        squares = self.squares + other.squares + self.rows * weight * delta * delta
        products = self.products + other.products + self.rows * weight * delta * delta.T
        return _Moments(counts, self.means + weight * delta, squares, products)


def _compute_partition_moments(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    batch_moments = (_Moments.of(batch) for batch in batches if len(batch))
    if (first := next(batch_moments, None)) is not None:
        counts, means, squares, products = reduce(_Moments.merge, batch_moments, first)
        matrices = {
            "rows": counts,
            "mean_a": means,
            "mean_b": means.T,
            "aa": squares,
            "bb": squares.T,
            "ab": products,
        }
        yield pa.record_batch(
            {"cell": np.arange(counts.size)}
            | {name: m.ravel() for name, m in matrices.items()}
        )
