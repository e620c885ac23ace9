"""Measures of association between categorical features and the label."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from propense.functions.p_values import SIGNIFICANCE_LEVEL, chi_square_sf
from propense.operators.frequencies import value_counts
from propense.operators.joins import broadcast_if_small
from propense.sources.workspace import checkpoint


def crosstab(df: DataFrame, features: Sequence[str], label: str) -> DataFrame:
    """Return (feature, category, ``label``, row_count) for each feature's category-label pairs, excluding nulls."""
    observed = _count_observed_cells(df, features, label)
    labels = broadcast_if_small(observed.select("feature", label).distinct())
    all_cells = (
        observed.select("feature", "category").distinct().join(labels, "feature")
    )
    return all_cells.join(observed, ["feature", "category", label], "left").fillna(
        0, "row_count"
    )


def chi_square(df: DataFrame, features: Sequence[str], label: str) -> DataFrame:
    """Run Pearson's test of independence between each feature and the label, with Yates' correction for 2 x 2 tables.

    Empty cells are never materialized. Each contributes its expected count, so their sum is the total count minus the
    expected counts of the non-empty cells. In a 2 x 2 table all cells have the same absolute residual, so the
    correction reduces to a single factor.
    """
    observed = _count_observed_cells(df, features, label)
    category_totals = observed.groupBy("feature", "category").agg(
        F.sum("row_count").alias("category_rows")
    )
    label_totals = observed.groupBy("feature", label).agg(
        F.sum("row_count").alias("label_rows")
    )
    one_row_per_feature = observed.groupBy("feature").agg(
        F.sum("row_count").alias("all_rows")
    )

    expected = (
        F.col("category_rows").cast("double") * F.col("label_rows") / F.col("all_rows")
    )
    abs_residual = F.abs(F.col("row_count") - expected)
    feature_stats = (
        observed.join(category_totals, ["feature", "category"])
        .join(broadcast_if_small(label_totals), ["feature", label])
        .join(F.broadcast(one_row_per_feature), "feature")
        .groupBy("feature")
        .agg(
            F.sum(abs_residual * abs_residual / expected).alias("from_observed"),
            (F.first("all_rows") - F.sum(expected)).alias("from_empty"),
            F.max(abs_residual).alias("gap"),
            F.count("*").alias("cells"),
            F.count_distinct("category").alias("categories"),
            F.count_distinct(label).alias("labels"),
        )
    )

    dof = (F.col("categories") - 1) * (F.col("labels") - 1)
    has_empty_cells = F.col("cells") < F.col("categories") * F.col("labels")
    uncorrected_chi2 = F.col("from_observed") + F.when(
        has_empty_cells, F.col("from_empty")
    ).otherwise(0.0)
    yates_factor = F.when(
        F.col("gap") > 0.5, (1 - F.try_divide(F.lit(0.5), "gap")) ** 2
    ).otherwise(0.0)
    chi2 = (
        F.when(dof == 0, 0.0)
        .when(dof == 1, uncorrected_chi2 * yates_factor)
        .otherwise(uncorrected_chi2)
    )
    p_value = F.col("p_value")
    stars = (
        F.when(p_value < 0.001, "***")
        .when(p_value < 0.01, "**")
        .when(p_value < 0.05, "*")
        .otherwise("")
    )
    return (
        feature_stats.select("feature", chi2.alias("chi2"), dof.alias("dof"))
        .withColumn("p_value", chi_square_sf(F.col("chi2"), F.col("dof")))
        .withColumns({"significant": p_value < SIGNIFICANCE_LEVEL, "stars": stars})
    )


def _count_observed_cells(
    df: DataFrame, features: Sequence[str], label: str
) -> DataFrame:
    counts = value_counts(df, features, [label]).dropna(subset=["value", label])
    return checkpoint(
        counts.withColumnsRenamed({"column_name": "feature", "value": "category"})
    )
