"""Exact univariate statistics, each computed from a single scan of the table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from propense.functions.numbers import percentage
from propense.functions.reshaping import explode_rows
from propense.operators.frequencies import (
    SKETCH_ACCURACY,
    non_null_row_count,
    value_counts,
    value_of,
)
from propense.operators.joins import broadcast_column_summary, null_safe_join
from propense.operators.ordering import add_running_totals
from propense.sources.workspace import checkpoint

# The outlier fences are this many interquartile ranges below the first quartile and above the third.
IQR_MULTIPLIER = 1.5

# A label is imbalanced if the ratio of its largest class to its smallest exceeds this threshold.
IMBALANCE_THRESHOLD = 1.5

_QUARTILES = {"q25": 0.25, "median": 0.5, "q75": 0.75}


def table_profile(df: DataFrame, label_col: str | None = None) -> DataFrame:
    """Return each column's position, data type, role and null count, along with the table's row and null totals."""

    def infer_role(field) -> str:
        if field.name == label_col:
            return "target"
        return "numeric" if isinstance(field.dataType, NumericType) else "categorical"

    null_counts = F.array(
        *[F.count_if(value_of(df, name).isNull()) for name in df.columns]
    )
    return df.agg(F.count("*").alias("row_count"), null_counts.alias("nulls")).select(
        explode_rows(
            {
                "column_name": field.name,
                "field_no": index + 1,
                "data_type": field.dataType.simpleString(),
                "column_role": infer_role(field),
                "null_count": F.col("nulls")[index],
            }
            for index, field in enumerate(df.schema)
        ),
        "row_count",
        F.aggregate(
            "nulls", F.lit(0).cast("bigint"), lambda acc, count: acc + count
        ).alias("total_nulls"),
    )


def describe(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute summary and box plot statistics, with one row per ``by`` group and numeric ``feature``.

    - value_count, null_count, mean, min_value, max_value, and linearly interpolated q25, median and q75;
    - the sample std and the bias-corrected skewness and excess kurtosis, which are 0 for a constant column;
    - lower_fence, upper_fence, and the outlier_count and outlier_percentage (of all rows) strictly outside them;
    - lower_whisker and upper_whisker, the most extreme values inside the fences, and below_count and above_count.

    A statistic is null when there are too few values to compute it. Unselected columns are pruned and never computed.
    """
    keys = [*by, "column_name"]
    counts = checkpoint(value_counts(df, columns, by))
    fence_offset = IQR_MULTIPLIER * (F.col("q75") - F.col("q25"))
    location_stats = _compute_location_stats(counts, keys).withColumns(
        {
            "lower_fence": F.col("q25") - fence_offset,
            "upper_fence": F.col("q75") + fence_offset,
        }
    )

    value = F.col("value")
    row_count = F.col("row_count")
    n = F.col("value_count").cast("double")
    is_below = value < F.col("lower_fence")
    is_above = value > F.col("upper_fence")
    stats_df = (
        null_safe_join(counts, broadcast_column_summary(location_stats, by), keys)
        .groupBy(*keys)
        .agg(
            *[
                F.first(name).alias(name)
                for name in location_stats.columns
                if name not in keys
            ],
            *[
                F.sum(row_count * (value - F.col("mean")) ** power).alias(
                    f"_sum{power}"
                )
                for power in (2, 3, 4)
            ],
            F.sum(F.when(is_below, row_count).otherwise(0)).alias("below_count"),
            F.sum(F.when(is_above, row_count).otherwise(0)).alias("above_count"),
            F.min(F.when(~is_below, F.least(value, "q25"))).alias("lower_whisker"),
            F.max(F.when(~is_above, F.greatest(value, "q75"))).alias("upper_whisker"),
        )
    )

    def guard_moment(min_count: int, formula: Column) -> Column:
        return (
            F.when(n < min_count, None)
            .when(F.col("min_value") == F.col("max_value"), 0.0)
            .otherwise(formula)
        )

    m2, m3, m4 = (F.try_divide(f"_sum{power}", n) for power in (2, 3, 4))
    skewness = F.try_divide(m3, m2**1.5)
    kurtosis = F.try_divide(m4, m2**2) - 3
    outlier_count = F.col("below_count") + F.col("above_count")
    derived = {
        "std": guard_moment(2, F.sqrt(F.try_divide("_sum2", n - 1))),
        "skewness": guard_moment(
            3, F.try_divide(skewness * F.sqrt(n * (n - 1)), n - 2)
        ),
        "kurtosis": guard_moment(
            4, F.try_divide(((n + 1) * kurtosis + 6) * (n - 1), (n - 2) * (n - 3))
        ),
        "outlier_count": outlier_count,
        "outlier_percentage": percentage(outlier_count, n + F.col("null_count")),
    }
    return (
        stats_df.withColumns(derived)
        .drop("_sum2", "_sum3", "_sum4")
        .withColumnRenamed("column_name", "feature")
    )


def histogram(df: DataFrame, columns: Sequence[str], bins: int = 50) -> DataFrame:
    """Compute an equal-width histogram over each feature's range, including empty bins, with its mean and median.

    The last bin includes its upper edge, and the range of a constant feature is padded by 0.5 on each side.
    """
    counts = checkpoint(value_counts(df, columns).filter(F.col("value").isNotNull()))
    padding = F.when(F.col("min_value") == F.col("max_value"), 0.5).otherwise(0.0)
    start = F.col("min_value") - padding
    column_stats = _compute_location_stats(counts, ["column_name"]).select(
        "column_name",
        "mean",
        "median",
        start.alias("start"),
        (F.col("max_value") + padding - start).alias("span"),
    )
    ranges = checkpoint(column_stats)

    bin_no = F.least(
        F.floor(bins * (F.col("value") - F.col("start")) / F.col("span")).cast("int"),
        F.lit(bins - 1),
    )
    bin_counts = (
        counts.join(F.broadcast(ranges), "column_name")
        .groupBy("column_name", bin_no.alias("bin_no"))
        .agg(F.sum("row_count").alias("value_count"))
    )
    all_bins = ranges.withColumn(
        "bin_no", F.explode(F.sequence(F.lit(0), F.lit(bins - 1)))
    )
    return all_bins.join(bin_counts, ["column_name", "bin_no"], "left").select(
        F.col("column_name").alias("feature"),
        "bin_no",
        (F.col("start") + F.col("bin_no") * F.col("span") / bins).alias("lower_edge"),
        (F.col("start") + (F.col("bin_no") + 1) * F.col("span") / bins).alias(
            "upper_edge"
        ),
        F.coalesce("value_count", F.lit(0)).alias("value_count"),
        "mean",
        "median",
    )


def approx_percentiles(
    df: DataFrame, columns: Sequence[str], percent_levels: Sequence[int] = (25, 50, 75)
) -> DataFrame:
    """Estimate each feature's percentiles with a rank error of at most 0.01%. Only fixed-size sketches are shuffled."""
    levels = [level / 100 for level in percent_levels]
    sketches = [
        F.struct(
            F.lit(name).alias("feature"),
            F.count(value_of(df, name)).alias("value_count"),
            F.percentile_approx(value_of(df, name), levels, SKETCH_ACCURACY).alias(
                "estimates"
            ),
        )
        for name in columns
    ]
    estimates_by_level = F.map_from_arrays(F.lit(list(percent_levels)), "estimates")
    return (
        df.agg(F.array(*sketches).alias("sketches"))
        .select(F.inline("sketches"))
        .select(
            "feature",
            "value_count",
            F.explode(estimates_by_level).alias("percent_level", "estimate"),
        )
        .select("feature", "percent_level", "value_count", "estimate")
    )


def class_balance(df: DataFrame, label_col: str) -> DataFrame:
    """Return each class's row count and percentage, and the imbalance ratio of the largest class to the smallest."""
    counts = df.groupBy(label_col).agg(F.count("*").alias("row_count"))
    overall = F.struct(
        F.sum("row_count").alias("rows"),
        (F.max("row_count") / F.min("row_count")).alias("ratio"),
    )
    return counts.withColumn("overall", counts.agg(overall).scalar()).select(
        label_col,
        "row_count",
        percentage(F.col("row_count"), F.col("overall.rows")).alias("percentage"),
        F.col("overall.ratio").alias("imbalance_ratio"),
        (F.col("overall.ratio") > IMBALANCE_THRESHOLD).alias("is_imbalanced"),
    )


def _compute_location_stats(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the counts, mean, min, max and exact quartiles for each group of a frequency table."""
    cumulative_counts = add_running_totals(
        counts.withColumn("rows", non_null_row_count()), keys, ["value"], ["rows"]
    )
    value = F.col("value").cast("double")

    def value_at(position: Column) -> Column:
        return F.min(F.when(F.col("rows_through") > position, value))

    def quantile(level: float) -> Column:
        position = level * (F.col("rows_total") - 1)
        lower = value_at(F.floor(position))
        upper = value_at(F.ceil(position))
        return lower + F.first(position - F.floor(position)) * (upper - lower)

    return cumulative_counts.groupBy(*keys).agg(
        F.sum("rows").alias("value_count"),
        F.sum(F.col("row_count") - F.col("rows")).alias("null_count"),
        F.try_divide(F.sum(value * F.col("rows")), F.sum("rows")).alias("mean"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        *[quantile(level).alias(name) for name, level in _QUARTILES.items()],
    )
