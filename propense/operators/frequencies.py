"""Frequency tables, from which the exact statistics in this package are computed.

Aggregating to counts first limits skew: a value that appears in a third of the rows is shuffled only once per task,
and every step after the scan processes distinct values only.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, NumericType

from propense.functions.numbers import nan_to_null
from propense.functions.reshaping import explode_rows, named
from propense.operators.joins import broadcast_column_summary, null_safe_join

# A sketch of this many quantiles, each with a rank error of at most 1/SKETCH_ACCURACY, approximates the CDF
# to within 1/(2*SKETCH_POINTS) + 1/SKETCH_ACCURACY = 0.0011, regardless of the values and ties.
SKETCH_POINTS = 500
SKETCH_ACCURACY = 10_000


def get_numeric_columns(df: DataFrame) -> list[str]:
    return [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]


def value_of(df: DataFrame, name: str) -> Column:
    """Return a column of ``df`` with NaN converted to null."""
    return (
        nan_to_null(named(name))
        if isinstance(df.schema[name].dataType, (DoubleType, FloatType))
        else named(name)
    )


def melt(df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """Unpivot to (``by``, column_name, value), one row per cell. The columns must be all numeric or all strings."""
    values_df = df.select(*by, *[value_of(df, name).alias(name) for name in columns])
    return values_df.unpivot(
        list(by), [named(name) for name in columns], "column_name", "value"
    )


def value_counts(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Return (``by``, column_name, value, row_count) for every distinct value, including null.

    Without ``by``, every column also gets a placeholder row with a null value and a count of 0, so the result lists
    all columns even for an empty table.
    """
    counts = (
        melt(df, columns, by)
        .groupBy(*by, "column_name", "value")
        .agg(F.count("*").alias("row_count"))
    )
    if by:
        return counts
    placeholder_rows = explode_rows(
        {"column_name": name, "value": None, "row_count": 0} for name in columns
    )
    return counts.unionByName(
        df.sparkSession.range(0, 1, 1, 1).select(placeholder_rows)
    )


def non_null_row_count() -> Column:
    """Return a frequency table's ``row_count`` for non-null values and 0 for null."""
    return F.when(F.col("value").isNotNull(), F.col("row_count")).otherwise(0)


def compute_moments(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Aggregate numeric value counts to (``by``, column_name, size, min_value, max_value, mean, squared_deviations)."""
    keys = [*by, "column_name"]
    value = F.col("value").cast("double")
    mean = F.try_divide(F.sum(value * F.col("row_count")), F.sum(non_null_row_count()))
    return (
        null_safe_join(
            counts,
            broadcast_column_summary(counts.groupBy(*keys).agg(mean.alias("mean")), by),
            keys,
        )
        .groupBy(*keys)
        .agg(
            F.sum(non_null_row_count()).alias("size"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            F.first("mean").alias("mean"),
            F.sum(F.col("row_count") * (value - F.col("mean")) ** 2).alias(
                "squared_deviations"
            ),
        )
    )


def quantile_sketch(df: DataFrame, column: str, by: Sequence[str]) -> DataFrame:
    """Approximate each group with a fixed-size frequency table of (``by``, sample_size, value, row_count).

    ``row_count`` sums to ``SKETCH_POINTS`` and ``sample_size`` is the group's actual size. Only sketches are
    shuffled, regardless of the column's cardinality.
    """
    levels = F.expr(
        f"array({', '.join(f'{(i + 0.5) / SKETCH_POINTS}D' for i in range(SKETCH_POINTS))})"
    )
    sketches = df.groupBy(*by).agg(
        F.count(column).alias("sample_size"),
        F.percentile_approx(column, levels, SKETCH_ACCURACY).alias("points"),
    )
    quantiles = sketches.select(*by, "sample_size", F.explode("points").alias("value"))
    return quantiles.groupBy(*by, "sample_size", "value").agg(
        F.count("*").alias("row_count")
    )
