"""Skew-resistant running totals and row numbers that distribute large groups across tasks.

A plain window sorts each group in a single task. Here the rows are range partitioned into ordered slices of roughly
equal size, so a large group spans many slices. Window functions run within each slice, and the results are then offset
by the subtotals of the preceding slices. A group has at most one subtotal per partition.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from propense.operators.joins import null_safe_join
from propense.sources.workspace import checkpoint

_ALL_ROWS = Window.unboundedPreceding, Window.unboundedFollowing
_TIED_ROWS = Window.currentRow, Window.currentRow


def add_running_totals(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[str],
    weight_cols: Sequence[str],
    look_ahead: bool = False,
) -> DataFrame:
    """Add running totals of each weight column within its ``by`` group, sorted ascending by ``order_by``.

    For a non-null weight ``w``, ``w_before`` sums the rows that sort strictly earlier, ``w_through`` also includes the
    current row and its ties, and ``w_total`` sums the whole group. With ``look_ahead``, which requires an ordering
    without ties, ``w_next`` is the next row's weight, or null for the last row. Null keys form their own group.
    """
    # Range partition boundaries are sampled, so checkpoint to keep them consistent for all downstream steps.
    sliced_df = checkpoint(
        df.repartitionByRange(*by, *order_by).withColumn(
            "_slice", F.spark_partition_id()
        )
    )
    slice_count = sliced_df.rdd.getNumPartitions()

    slice_window = Window.partitionBy(*by, "_slice").orderBy(*order_by)
    totals = {}
    for name in weight_cols:
        running_sum = F.sum(name).over(slice_window)
        totals[f"{name}_before"] = running_sum - F.sum(name).over(
            slice_window.rangeBetween(*_TIED_ROWS)
        )
        totals[f"{name}_through"] = running_sum
        totals[f"{name}_total"] = F.sum(name).over(slice_window.rowsBetween(*_ALL_ROWS))
        if look_ahead:
            totals[f"{name}_next"] = F.lead(name).over(slice_window)

    totals_df = sliced_df.repartitionById(max(slice_count, 1), "_slice").withColumns(
        totals
    )
    # Adaptive query execution coalesces a small table into a single slice, which needs no offsets.
    if slice_count > 1:
        totals_df = _add_slice_offsets(
            totals_df, sliced_df, by, order_by, weight_cols, look_ahead
        )
    return totals_df.select(*df.columns, *totals)


def add_row_numbers(
    df: DataFrame, by: Sequence[str], order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Add 1-based row numbers within each group, sorted ascending by ``order_by``, which must have no ties."""
    totals_df = add_running_totals(
        df.withColumn("_one", F.lit(1)), by, order_by, ["_one"]
    )
    return totals_df.select(*df.columns, F.col("_one_through").alias(output_col))


def _add_slice_offsets(
    totals_df: DataFrame,
    sliced_df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[str],
    weight_cols: Sequence[str],
    look_ahead: bool,
) -> DataFrame:
    """Convert per-slice running totals into per-group running totals."""
    window = Window.partitionBy(*by).orderBy("_slice")
    aggs = []
    offsets = {"_slices": F.count("*").over(window.rowsBetween(*_ALL_ROWS))}
    adjusted = {}
    for name in weight_cols:
        aggs.append(F.sum(name).alias(name))
        offsets[f"_{name}_offset"] = F.sum(name).over(window) - F.col(name)
        offsets[f"_{name}_total"] = F.sum(name).over(window.rowsBetween(*_ALL_ROWS))
        for suffix in ("before", "through"):
            adjusted[f"{name}_{suffix}"] = F.col(f"{name}_{suffix}") + F.coalesce(
                f"_{name}_offset", F.lit(0)
            )
        adjusted[f"{name}_total"] = F.coalesce(f"_{name}_total", f"{name}_total")
        if look_ahead:
            aggs.append(
                F.min_by(
                    name, F.struct(*order_by) if len(order_by) > 1 else order_by[0]
                ).alias(f"_{name}_first")
            )
            offsets[f"_{name}_beyond"] = F.lead(f"_{name}_first").over(window)
            adjusted[f"{name}_next"] = F.coalesce(f"{name}_next", f"_{name}_beyond")
    offsets_df = (
        sliced_df.groupBy(*by, "_slice")
        .agg(*aggs)
        .withColumns(offsets)
        .select(*by, "_slice", *offsets)
    )
    # Only a slice's first and last groups can span other slices, so this has at most two rows per partition.
    multi_slice_df = F.broadcast(offsets_df.filter(F.col("_slices") > 1))
    return null_safe_join(
        totals_df, multi_slice_df, [*by, "_slice"], "left"
    ).withColumns(adjusted)
