"""Data quality metrics: nulls, duplicates and most frequent values."""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from propense.functions.reshaping import count_true, named
from propense.operators.frequencies import (
    compute_moments,
    get_numeric_columns,
    non_null_row_count,
    value_counts,
    value_of,
)
from propense.sources.workspace import checkpoint


def union_reports(
    report_fn: Callable[[DataFrame], DataFrame], **tables: DataFrame
) -> DataFrame:
    """Apply ``report_fn`` to each table and union the results, with its keyword in a leading ``side`` column."""
    reports = [
        report_fn(table).select(F.lit(side).alias("side"), "*")
        for side, table in tables.items()
    ]
    return reduce(DataFrame.unionByName, reports)


def column_quality(df: DataFrame) -> DataFrame:
    """Return each column's exact non-null, null and distinct counts, and its mode (the smallest value on a tie).

    Numeric columns also get min_value, max_value, mean and the sample std.
    """
    numeric_cols = get_numeric_columns(df)
    non_numeric_cols = [name for name in df.columns if name not in numeric_cols]
    reports = []
    if numeric_cols:
        counts = checkpoint(value_counts(df, numeric_cols))
        std = F.when(
            F.col("size") > 1,
            F.sqrt(F.try_divide("squared_deviations", F.col("size") - 1)),
        )
        stats_df = compute_moments(counts).select(
            "column_name", "min_value", "max_value", "mean", std.alias("std")
        )
        reports.append(_frequency_report(counts).join(stats_df, "column_name"))
    if non_numeric_cols:
        string_df = df.select(
            *[named(name).cast("string") for name in non_numeric_cols]
        )
        reports.append(_frequency_report(value_counts(string_df, non_numeric_cols)))
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), reports
    )


def table_quality(df: DataFrame) -> DataFrame:
    """Return one row counting duplicate rows, null cells, and all-null and constant columns. Nulls compare as equal."""
    occurrences = F.col("_copies")
    deduped = df.groupBy(*[value_of(df, name).alias(name) for name in df.columns]).agg(
        F.count("*").alias("_copies")
    )
    columns = [named(name) for name in df.columns]
    null_count = count_true(column.isNull() for column in columns)
    metrics = {
        "row_count": occurrences,
        "duplicate_rows": occurrences - 1,
        "null_cells": occurrences * null_count,
        "rows_with_nulls": F.when(null_count > 0, occurrences),
    }
    return deduped.agg(
        *[
            F.coalesce(F.sum(expr), F.lit(0)).alias(name)
            for name, expr in metrics.items()
        ],
        count_true(F.min(column).isNull() for column in columns).alias("empty_columns"),
        count_true(F.min(column) == F.max(column) for column in columns).alias(
            "constant_columns"
        ),
    )


def _frequency_report(counts: DataFrame) -> DataFrame:
    mode_sort_key = F.when(
        F.col("value").isNotNull(), F.struct(-F.col("row_count"), "value")
    )
    return counts.groupBy("column_name").agg(
        F.sum(non_null_row_count()).alias("value_count"),
        F.sum(F.col("row_count") - non_null_row_count()).alias("null_count"),
        F.count("value").alias("distinct_count"),
        F.min(mode_sort_key)["value"].cast("string").alias("most_common"),
        F.max(non_null_row_count()).alias("most_common_count"),
    )
