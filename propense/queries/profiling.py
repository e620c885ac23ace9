"""Data profiling queries for the contact tables: distributions, outliers and associations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from propense.contacts import CONTACTS_LAYOUT
from propense.operators import association, correlation, profiling
from propense.operators.encoding import Vocabulary
from propense.queries.inputs import load

_QUARTILES = ["q25", "median", "q75"]


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the type, role and null count of each field in the recent contacts, along with the table size."""
    return profiling.table_profile(
        _load_recent_contacts(spark, data_dir).select(*CONTACTS_LAYOUT.fields),
        CONTACTS_LAYOUT.label,
    )


def numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the moments and exact quartiles of each numeric feature."""
    return _describe_recent_contacts(spark, data_dir).select(
        "feature",
        "value_count",
        "mean",
        "std",
        "min_value",
        *_QUARTILES,
        "max_value",
        "skewness",
        "kurtosis"
    )


def iqr_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values outside the IQR fences for each numeric feature."""
    summary_stats = _describe_recent_contacts(spark, data_dir)
    return summary_stats.select(
        "feature", "lower_fence", "upper_fence", "outlier_count", "outlier_percentage"
    )


def box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics for each numeric feature that has non-null values."""
    return (
        _describe_recent_contacts(spark, data_dir)
        .filter(F.col("value_count") > 0)
        .select(
            "feature",
            "lower_whisker",
            *_QUARTILES,
            "upper_whisker",
            "below_count",
            "above_count"
        )
    )


def branch_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile numeric features by branch, with exact quartiles and outlier counts based on per-branch IQR fences."""
    return profiling.describe(
        _load_recent_contacts(spark, data_dir), CONTACTS_LAYOUT.numeric, ["branch_id"]
    ).select(
        "branch_id",
        "feature",
        "value_count",
        "null_count",
        "mean",
        "std",
        *_QUARTILES,
        "outlier_count"
    )


def histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram with 50 equal-width bins for each numeric feature."""
    return profiling.histogram(
        _load_recent_contacts(spark, data_dir), CONTACTS_LAYOUT.numeric
    )


def approx_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quartiles of each numeric feature, for fast profiling of very large tables."""
    return profiling.approx_percentiles(
        _load_recent_contacts(spark, data_dir), CONTACTS_LAYOUT.numeric
    )


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure class imbalance in the training table."""
    return profiling.class_balance(
        load(spark, data_dir, "contact_history"), CONTACTS_LAYOUT.label
    )


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations of all fields, including the label, after encoding the string columns."""
    contacts = _load_recent_contacts(spark, data_dir).select(*CONTACTS_LAYOUT.fields)
    string_cols = [*CONTACTS_LAYOUT.categorical, CONTACTS_LAYOUT.label]
    encoded_df = Vocabulary.fit(contacts, string_cols).encode(contacts, string_cols)
    return correlation.correlation_matrix(encoded_df, CONTACTS_LAYOUT.fields)


def crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate each categorical feature against the label in the recent contacts, including zero counts."""
    return association.crosstab(
        _load_recent_contacts(spark, data_dir),
        CONTACTS_LAYOUT.categorical,
        CONTACTS_LAYOUT.label,
    )


def chi_square(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a chi-square test of independence between each categorical feature and the label in the training table."""
    return association.chi_square(
        load(spark, data_dir, "contact_history"),
        CONTACTS_LAYOUT.categorical,
        CONTACTS_LAYOUT.label,
    )


def _load_recent_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "recent_contacts")


def _describe_recent_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.describe(
        _load_recent_contacts(spark, data_dir), CONTACTS_LAYOUT.numeric
    )
