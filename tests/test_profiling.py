import numpy as np
import pandas as pd
import pytest

from propense.operators import association, profiling, quality
from propense.operators.correlation import correlation_matrix
from propense.operators.frequencies import compute_moments, value_counts
from tests.helpers import assert_rows_equal, table


@pytest.fixture
def numbers(spark):
    pair_values = [1, 2**31 - 1, *[None] * 6]
    rows = [
        (value, 5, None, pair_value)
        for value, pair_value in zip([1, 2, 2, 3, 4, 7, 9, 40], pair_values)
    ]
    return table(spark, "known int, constant int, empty int, pair int", *rows)


def test_describe(numbers, as_on_a_cluster):
    stats_by_feature = {
        row.feature: row
        for row in profiling.describe(numbers, numbers.columns).collect()
    }
    known, constant, empty, pair = (stats_by_feature[name] for name in numbers.columns)
    assert (
        known.q25,
        known.median,
        known.q75,
        known.lower_fence,
        known.upper_fence,
    ) == (2, 3.5, 7.5, -6.25, 15.75)
    assert (known.std, known.skewness, known.kurtosis) == pytest.approx(
        (13.016473, 2.593160, 6.955637)
    )
    assert (
        known.outlier_count,
        known.outlier_percentage,
        known.lower_whisker,
        known.upper_whisker,
    ) == (1, 12.5, 1, 9)
    assert (
        constant.std,
        constant.skewness,
        constant.kurtosis,
        constant.outlier_count,
    ) == (0, 0, 0, 0)
    assert (empty.value_count, empty.null_count, empty.outlier_count) == (0, 8, 0)
    assert {
        empty.mean,
        empty.std,
        empty.median,
        empty.skewness,
        empty.lower_fence,
        empty.upper_whisker,
    } == {None}
    assert (pair.median, pair.skewness, pair.kurtosis) == (2**30, None, None)


def test_whiskers_are_clamped_to_quartiles(spark):
    stats = profiling.describe(
        table(spark, "x int", (0,), (100,), (100,), (100,)), ["x"]
    ).first()
    assert (stats.q25, stats.lower_whisker, stats.below_count) == (75, 75, 1)


def test_empty_table_profile_includes_all_columns(numbers):
    empty_df = numbers.limit(0)
    assert_rows_equal(
        profiling.describe(empty_df, ["known"]).select("feature", "value_count", "q25"),
        [("known", 0, None)],
    )
    assert quality.column_quality(empty_df).count() == 4
    assert_rows_equal(quality.table_quality(empty_df), [(0, 0, 0, 0, 4, 0)])


def test_histogram_matches_numpy(numbers):
    bins = (
        profiling.histogram(numbers, numbers.columns).toPandas().sort_values("bin_no")
    )
    assert set(bins.feature) == {"known", "constant", "pair"}
    for feature, feature_bins in bins.groupby("feature"):
        counts, edges = np.histogram(numbers.toPandas()[feature].dropna(), 50)
        assert feature_bins.value_count.tolist() == counts.tolist()
        assert np.allclose(
            [*feature_bins.lower_edge, feature_bins.upper_edge.iloc[-1]], edges
        )


def test_correlation_matrix_matches_pandas_across_batches_and_partitions(
    spark, setting
):
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    rng = np.random.default_rng(0)
    pdf = pd.DataFrame({"a": rng.normal(size=200), "constant": 0.1, "empty": np.nan})
    pdf["far.off"] = 2e9 + (pdf.a * 10 + rng.normal(size=200)).round()
    pdf["gaps"] = pdf.a.where(pdf.a > 0) ** 2
    pdf["constant_beside_gaps"] = pdf.a.where(pdf.a <= 0, 0.3)
    pandas_corr = pdf.corr()
    pair_counts = pdf.notna().astype(int).T @ pdf.notna()
    expected = [
        (
            a,
            b,
            int(pair_counts[a][b]),
            None if np.isnan(pandas_corr[a][b]) else float(pandas_corr[a][b]),
        )
        for a in pdf
        for b in pdf
    ]
    assert_rows_equal(
        correlation_matrix(spark.createDataFrame(pdf).repartition(5), list(pdf)),
        expected,
        1e-7,
    )


@pytest.mark.parametrize(
    "counts, chi2, dof, p_value",
    [
        ([[10, 20], [30, 40]], 0.446429, 1, 0.504036),
        ([[10, 10], [10, 11]], 0.0, 1, 1.0),
        ([[6, 0], [0, 6]], 8.333333, 1, 0.003892),
        ([[4, 0], [2, 2], [0, 4]], 8.0, 2, 0.018316),
        ([[3, 4]], 0.0, 0, 1.0),
    ],
)
def test_chi_square(spark, counts, chi2, dof, p_value):
    rows = [
        (str(i), str(j))
        for i, row in enumerate(counts)
        for j, count in enumerate(row)
        for _ in range(count)
    ]
    result_df = association.chi_square(
        table(spark, "x string, y string", *rows), ["x"], "y"
    )
    assert_rows_equal(
        result_df.select("chi2", "dof", "p_value"), [(chi2, dof, p_value)], 1e-6
    )


def test_crosstab_zero_fills_only_labels_observed_with_non_null_feature(
    spark, as_on_a_cluster
):
    df = table(spark, "x string, y string", ("a", "yes"), ("", "no"), (None, "maybe"))
    expected = [
        ("x", "a", "yes", 1),
        ("x", "a", "no", 0),
        ("x", "", "yes", 0),
        ("x", "", "no", 1),
    ]
    assert_rows_equal(association.crosstab(df, ["x"], "y"), expected)


def test_column_and_table_quality_metrics(spark):
    df = table(
        spark,
        "n int, t string, e string",
        (10, "", None),
        (10, "", None),
        (9, None, None),
        (9, None, None),
    )
    expected = [
        ("n", 4, 0, 2, "9", 2, 9, 10, 9.5, 3**-0.5),
        ("t", 2, 2, 1, "", 2, None, None, None, None),
        ("e", 0, 4, 0, None, 0, None, None, None, None),
    ]
    assert_rows_equal(quality.column_quality(df), expected)
    assert_rows_equal(quality.table_quality(df), [(4, 2, 6, 4, 1, 1)])


def test_per_column_summaries_use_broadcast_joins(spark, as_on_a_cluster):
    for summary_df in (
        compute_moments(value_counts(spark.range(9), ["id"])),
        profiling.describe(spark.range(9), ["id"]),
    ):
        plan = summary_df._jdf.queryExecution().executedPlan().toString()
        assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
