"""Drift detection using exact two-sample comparisons of current data against a baseline.

The operators take frequency tables (see :func:`value_counts`) and compare each ``by`` group of the current table. If
the baseline also has some of the ``by`` columns, each group is compared with the matching baseline rows, such as those
of the same branch. Otherwise all groups are compared with the full baseline, without replicating it per group.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from propense.functions.numbers import ratio_or_zero
from propense.functions.p_values import SIGNIFICANCE_LEVEL, chi_square_sf, ks_sf
from propense.functions.reshaping import explode_rows
from propense.operators.frequencies import (
    compute_moments,
    get_numeric_columns,
    non_null_row_count,
    quantile_sketch,
    value_counts,
)
from propense.operators.joins import broadcast_column_summary, null_safe_join
from propense.operators.ordering import add_running_totals
from propense.sources.workspace import checkpoint

# Recommend retraining when more than this percentage of the features has drifted.
RETRAIN_THRESHOLD_PERCENT = 30

# The drift report treats a numeric column as categorical if it has at most this many distinct values.
MAX_DISCRETE_VALUES = 5

# The drift report uses hypothesis tests for baselines of up to this many values, and distance metrics for larger ones.
MAX_TESTED_BASELINE_ROWS = 1_000

# Minimum distance for a column to count as drifted, and minimum fraction of drifted columns for a table to.
DRIFT_DISTANCE_THRESHOLD = 0.1
TABLE_DRIFT_THRESHOLD = 0.5

# Lower bound on the standard deviation used to normalize the Wasserstein distance.
MIN_STDDEV = 0.001


def ks_statistics(
    baseline: DataFrame, current: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Return (``by``, column_name, baseline_count, current_count, statistic); statistic is null for an empty sample."""
    return _compute_max_cdf_gaps(_compute_cumulative_counts(baseline, current, by), by)


def ks_test(
    baseline: DataFrame, current: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Run the two-sample Kolmogorov-Smirnov test, adding ``p_value`` and ``drifted`` to :func:`ks_statistics`."""
    return _with_ks_test_result(ks_statistics(baseline, current, by), by)


def approx_ks_statistics(
    baseline: DataFrame, current: DataFrame, column: str, by: Sequence[str]
) -> DataFrame:
    """Return (``by``, baseline_count, current_count, statistic) from quantile sketches of two unaggregated tables.

    The counts are exact, and the statistic is within 0.0022 of the exact value.
    """
    baseline_sketch, current_sketch = (
        checkpoint(
            quantile_sketch(df, column, keys).withColumn("column_name", F.lit(column))
        )
        for df, keys in ((baseline, []), (current, by))
    )
    statistics = ks_statistics(
        baseline_sketch.drop("sample_size"), current_sketch, [*by, "sample_size"]
    )
    baseline_count = baseline_sketch.agg(
        F.coalesce(F.max("sample_size"), F.lit(0))
    ).scalar()
    return statistics.select(
        *by,
        baseline_count.alias("baseline_count"),
        F.col("sample_size").alias("current_count"),
        "statistic",
    )


def drift_summary(
    test_results: DataFrame, feature_count: int, by: Sequence[str] = ()
) -> DataFrame:
    """Summarize :func:`ks_test` results per group. The percentage is out of ``feature_count``, tested or not."""
    drifted_count = F.count_if("drifted").cast("int")
    drift_percentage = ratio_or_zero(100.0 * drifted_count, F.lit(feature_count))
    drifted_columns = F.sort_array(
        F.collect_list(F.when(F.col("drifted"), F.col("column_name")))
    )
    return test_results.groupBy(*by).agg(
        F.count("statistic").cast("int").alias("tested_features"),
        F.max("statistic").alias("max_statistic"),
        drifted_count.alias("drifted_features"),
        F.array_join(drifted_columns, ",").alias("drifted_columns"),
        drift_percentage.alias("drift_percentage"),
        (drift_percentage > RETRAIN_THRESHOLD_PERCENT).alias("should_retrain"),
    )


def compare_categories(
    baseline: DataFrame, current: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Compare categorical distributions, returning one row per ``by`` group and column_name.

    ``categories`` is the number of distinct values across both samples. ``jensen_shannon`` is the square root of the
    unsmoothed divergence. ``test_name`` and ``p_value`` report Pearson's goodness-of-fit test against the baseline
    proportions (chi_square), or the pooled two-proportion test (z) for up to two categories. The distance and p-value
    are null if either sample is empty. Baseline categories missing from a group are not materialized for that group,
    as only their total proportion is needed.
    """
    baseline_keys = [*_get_shared_group_keys(baseline, by), "column_name"]
    keys = [*by, "column_name"]
    baseline_counts = baseline.filter(F.col("value").isNotNull()).withColumnRenamed(
        "row_count", "baseline_rows"
    )
    baseline_sizes = baseline_counts.groupBy(*baseline_keys).agg(
        F.sum("baseline_rows").alias("n"), F.count("*").alias("known_values")
    )
    sizes = null_safe_join(
        current.groupBy(*keys).agg(F.sum(non_null_row_count()).alias("m")),
        baseline_sizes,
        baseline_keys,
        "left",
    )
    cells = null_safe_join(
        null_safe_join(current, baseline_counts, [*baseline_keys, "value"], "left"),
        broadcast_column_summary(sizes, by),
        keys,
    )
    cells = cells.fillna(0, ["n", "known_values", "baseline_rows"])

    n, m = F.col("n"), F.col("m")
    p = F.try_divide("baseline_rows", n)
    q = F.try_divide(non_null_row_count(), m)
    pooled = F.try_divide(F.col("baseline_rows") + non_null_row_count(), n + m)

    def kl_term(proportion: Column) -> Column:
        return F.when(
            proportion > 0, proportion * F.log(F.try_divide(2 * proportion, p + q))
        ).otherwise(0.0)

    column_stats = cells.groupBy(*keys, "n", "m", "known_values").agg(
        F.count_if(F.col("value").isNotNull() & (F.col("baseline_rows") == 0)).alias(
            "new_values"
        ),
        F.sum("baseline_rows").alias("matched_rows"),
        F.sum(kl_term(p) + kl_term(q)).alias("divergence"),
        F.sum(F.try_divide((q - p) ** 2, p)).alias("misfit"),
        F.max(F.try_divide((q - p) ** 2, pooled * (1 - pooled))).alias("shift"),
    )

    both_non_empty = (n > 0) & (m > 0)
    category_count = F.col("known_values") + F.col("new_values")
    unmatched_fraction = F.try_divide(n - F.col("matched_rows"), n)
    distance = F.sqrt(
        F.greatest(
            (F.col("divergence") + unmatched_fraction * math.log(2)) / 2, F.lit(0.0)
        )
    )
    chi2_p_value = chi_square_sf(
        m * (F.col("misfit") + unmatched_fraction), category_count - 1
    )
    z_p_value = chi_square_sf(
        F.try_divide(F.col("shift") * n * m, n + m), category_count - 1
    )
    p_value = (
        F.when(category_count <= 2, z_p_value)
        .when(F.col("new_values") > 0, 0.0)
        .otherwise(chi2_p_value)
    )
    return column_stats.select(
        *keys,
        n.alias("baseline_count"),
        m.alias("current_count"),
        category_count.alias("categories"),
        F.when(both_non_empty, distance).alias("jensen_shannon"),
        F.when(category_count <= 2, "z").otherwise("chi_square").alias("test_name"),
        F.when(both_non_empty, p_value).alias("p_value"),
    )


def wasserstein_distances(
    baseline: DataFrame, current: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Return (``by``, column_name, wasserstein), the area between the two empirical CDFs, for non-empty samples."""
    return _compute_wasserstein(
        checkpoint(_compute_cumulative_counts(baseline, current, by)),
        _get_shared_group_keys(baseline, by),
        by,
    )


def drift_report(
    baseline: DataFrame,
    current: DataFrame,
    columns: Sequence[str],
    by: Sequence[str] = (),
    max_tested_baseline: int = MAX_TESTED_BASELINE_ROWS,
) -> DataFrame:
    """Return (``by``, column_name, measure, score, drifted, table_drifted) for numeric and string columns.

    Both inputs are unaggregated tables. For a baseline of up to ``max_tested_baseline`` values, ``score`` is the
    p-value of the ``ks``, ``chi_square`` or ``z`` test. With a larger baseline any difference is significant, so
    ``score`` is a distance instead: ``wasserstein``, in baseline standard deviations, for continuous columns and
    ``jensen_shannon`` for the rest.
    """
    shared_keys = _get_shared_group_keys(baseline, by)
    keys = [*by, "column_name"]
    numeric_cols = [name for name in columns if name in get_numeric_columns(baseline)]
    categorical_cols = [name for name in columns if name not in numeric_cols]

    def build_frequency_tables(names: list[str]) -> tuple[DataFrame, DataFrame]:
        return checkpoint(value_counts(baseline, names, shared_keys)), checkpoint(
            value_counts(current, names, by)
        )

    use_test = F.col("baseline_count").between(1, max_tested_baseline)

    def select_measure(
        test: tuple[Column, Column], distance: tuple[Column, Column]
    ) -> Column:
        test_branch = F.when(
            use_test, F.struct(*test).cast("struct<measure: string, score: double>")
        )
        return test_branch.otherwise(
            F.struct(*distance).cast("struct<measure: string, score: double>")
        )

    discrete_result = select_measure(
        (F.col("test_name"), F.col("p_value")),
        (F.lit("jensen_shannon"), F.col("jensen_shannon")),
    )
    reports = []
    if categorical_cols:
        reports.append(
            compare_categories(
                *build_frequency_tables(categorical_cols), by
            ).withColumn("result", discrete_result)
        )
    if numeric_cols:
        comparison = _compare_numeric_columns(
            *build_frequency_tables(numeric_cols),
            by,
            with_tests=max_tested_baseline > 0,
        )
        continuous_result = select_measure(
            (F.lit("ks"), F.col("ks_p_value")),
            (F.lit("wasserstein"), F.col("wasserstein")),
        )
        result = F.when(
            F.col("categories") > MAX_DISCRETE_VALUES, continuous_result
        ).otherwise(discrete_result)
        reports.append(comparison.withColumn("result", result))

    score = F.col("result.score")
    drifted = F.when(use_test, score < SIGNIFICANCE_LEVEL).otherwise(
        score >= DRIFT_DISTANCE_THRESHOLD
    )
    report = (
        reports[0]
        if len(reports) == 1
        else reports[0].unionByName(reports[1], allowMissingColumns=True)
    )
    column_drift = report.select(
        *keys, "result.*", F.coalesce(drifted, F.lit(False)).alias("drifted")
    )
    one_row_per_column = Window.partitionBy(*by)
    drifted_fraction = F.avg(F.col("drifted").cast("int")).over(one_row_per_column)
    return column_drift.withColumn(
        "table_drifted", drifted_fraction >= TABLE_DRIFT_THRESHOLD
    )


def _get_shared_group_keys(baseline: DataFrame, by: Sequence[str]) -> list[str]:
    return [name for name in by if name in baseline.columns]


def _compute_cumulative_counts(
    baseline: DataFrame, current: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Union both samples and add each value's exclusive (before), inclusive (through) and total counts.

    All rows have the three baseline_* counts. Rows flagged ``is_current`` also have their group's current_* counts.
    """
    shared_keys = _get_shared_group_keys(baseline, by)
    tagged_baseline = baseline.withColumns(
        {
            "is_current": F.lit(False),
            "baseline": non_null_row_count(),
            "current": F.lit(0),
        }
    )
    tagged_current = current.withColumns(
        {
            "is_current": F.lit(True),
            "baseline": F.lit(0),
            "current": non_null_row_count(),
        }
    )
    combined = tagged_current.unionByName(
        tagged_baseline, allowMissingColumns=True
    ).drop("row_count")
    if len(shared_keys) == len(by):
        return add_running_totals(
            combined, [*by, "column_name"], ["value"], ["baseline", "current"]
        )
    with_baseline_totals = add_running_totals(
        combined, [*shared_keys, "column_name"], ["value"], ["baseline"]
    )
    return add_running_totals(
        with_baseline_totals, [*by, "column_name"], ["value"], ["current"]
    )


def _ecdf(sample: str, bound: str) -> Column:
    return F.try_divide(f"{sample}_{bound}", f"{sample}_total")


def _compute_max_cdf_gaps(cumulative_counts: DataFrame, by: Sequence[str]) -> DataFrame:
    # Between consecutive current values, the current ECDF is constant and the baseline ECDF is non-decreasing, so the
    # maximum gap occurs at or just before a current value.
    gaps = [
        F.abs(_ecdf("baseline", bound) - _ecdf("current", bound))
        for bound in ("before", "through")
    ]
    return (
        cumulative_counts.filter("is_current")
        .groupBy(*by, "column_name")
        .agg(
            F.max("baseline_total").alias("baseline_count"),
            F.max("current_total").alias("current_count"),
            F.max(F.greatest(*gaps)).alias("statistic"),
        )
    )


def _with_ks_test_result(statistics: DataFrame, by: Sequence[str]) -> DataFrame:
    if by:
        # Spark would coalesce this small table into one partition, but each exact p-value takes milliseconds.
        statistics = statistics.repartition(
            statistics.sparkSession.sparkContext.defaultParallelism
        )
    p_value = ks_sf(F.col("statistic"), F.col("baseline_count"), F.col("current_count"))
    drifted = F.coalesce(F.col("p_value") < SIGNIFICANCE_LEVEL, F.lit(False))
    return statistics.withColumn("p_value", p_value).withColumn("drifted", drifted)


def _compare_numeric_columns(
    baseline: DataFrame, current: DataFrame, by: Sequence[str], with_tests: bool
) -> DataFrame:
    """Extend :func:`compare_categories` with ``wasserstein`` and ``ks_p_value``.

    The distance is in baseline standard deviations. The p-value is null unless ``with_tests`` is set.
    """
    shared_keys = _get_shared_group_keys(baseline, by)
    keys = [*by, "column_name"]
    cumulative_counts = checkpoint(_compute_cumulative_counts(baseline, current, by))
    stddev = F.greatest(
        F.sqrt(F.try_divide("squared_deviations", "size")), F.lit(MIN_STDDEV)
    )
    raw_distances = null_safe_join(
        _compute_wasserstein(cumulative_counts, shared_keys, by),
        compute_moments(baseline, shared_keys),
        [*shared_keys, "column_name"],
    )
    distances = raw_distances.select(
        *keys, (F.col("wasserstein") / stddev).alias("wasserstein")
    )
    comparison = null_safe_join(
        _compare_if_discrete(baseline, current, by), distances, keys, "left"
    )
    if not with_tests:
        return comparison.withColumn("ks_p_value", F.lit(None).cast("double"))
    ks_results = _with_ks_test_result(
        _compute_max_cdf_gaps(cumulative_counts, by), by
    ).select(*keys, F.col("p_value").alias("ks_p_value"))
    return null_safe_join(comparison, ks_results, keys, "left")


def _compare_if_discrete(
    baseline: DataFrame, current: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Run :func:`compare_categories`, skipping columns whose baseline cardinality already makes them continuous.

    Skipped columns get only the baseline's sample size and distinct count.
    """
    shared_keys = _get_shared_group_keys(baseline, by)
    baseline_keys = [*shared_keys, "column_name"]
    baseline_count = F.sum(non_null_row_count()).alias("baseline_count")
    baseline_stats = baseline.groupBy(*baseline_keys).agg(
        baseline_count, F.count("value").alias("categories")
    )
    continuous_stats = broadcast_column_summary(
        baseline_stats.filter(F.col("categories") > MAX_DISCRETE_VALUES), shared_keys
    )
    discrete_counts = [
        null_safe_join(counts, continuous_stats, baseline_keys, "left_anti")
        for counts in (baseline, current)
    ]
    continuous_rows = null_safe_join(
        current.select(*by, "column_name").distinct(), continuous_stats, baseline_keys
    )
    return compare_categories(*discrete_counts, by).unionByName(
        continuous_rows, allowMissingColumns=True
    )


def _compute_wasserstein(
    cumulative_counts: DataFrame, shared_keys: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Compute the Wasserstein distance as the area between the two quantile functions.

    Let H(t) be the integral of the baseline quantile function up to level t. A current value v spans the levels from
    l to u, and the baseline quantile function crosses v at level c, clipped to that range. The value then contributes

        v * (2c - l - u) + H(l) + H(u) - 2 H(c).

    H is piecewise linear, with a breakpoint between each pair of consecutive baseline values. Sorting the query levels
    together with the breakpoints reduces every evaluation of H to two running totals.
    """
    baseline_keys = [*shared_keys, "column_name"]
    keys = [*by, "column_name"]
    value = F.col("value").cast("double")
    valid_df = cumulative_counts.filter(
        value.isNotNull() & (F.col("baseline_total") > 0)
    )

    lower = _ecdf("current", "before")
    upper = _ecdf("current", "through")
    crossing = F.least(F.greatest(_ecdf("baseline", "through"), lower), upper)
    query_points = valid_df.filter("is_current").select(
        *keys,
        value.alias("value"),
        explode_rows(
            {"level": level, "factor": factor}
            for level, factor in ((lower, 1), (upper, 1), (crossing, -2))
        ),
        F.lit(0.0).alias("slope"),
    )
    slope_deltas = {"before": value, "through": -value}
    breakpoints = valid_df.filter(~F.col("is_current")).select(
        *baseline_keys,
        explode_rows(
            {"level": _ecdf("baseline", bound), "slope": slope}
            for bound, slope in slope_deltas.items()
        ),
    )
    level = F.col("level")
    events = query_points.unionByName(breakpoints, allowMissingColumns=True).withColumn(
        "intercept", -F.col("slope") * level
    )
    running_totals = add_running_totals(
        events, baseline_keys, ["level"], ["slope", "intercept"]
    )
    term = F.col("factor") * (
        (F.col("slope_through") - F.col("value")) * level + F.col("intercept_through")
    )
    area = F.greatest(F.sum(term), F.lit(0.0))
    return (
        running_totals.filter(F.col("factor").isNotNull())
        .groupBy(*keys)
        .agg(area.alias("wasserstein"))
    )
