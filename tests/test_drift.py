import math
from datetime import date

import numpy as np
import pytest

from propense.operators import drift
from propense.operators.frequencies import value_counts
from propense.plans.monitoring import retraining_decisions
from tests import brute_force
from tests.helpers import assert_rows_equal, table

_RNG = np.random.default_rng(5)
BASELINE = [*_RNG.integers(-20, 20, 200).tolist(), *[0] * 100]
GROUPS = {
    "same": BASELINE,
    "shifted": _RNG.integers(-10, 40, 90).tolist(),
    "narrow": [1, 1, 2],
    "above": [2**31 - 1, 50],
    None: [-(2**31)],
    "blank": [],
}


@pytest.fixture
def current(spark):
    return table(
        spark,
        "g string, x int",
        *[(group, x) for group, values in GROUPS.items() for x in [*values, None]],
    )


def test_ks_and_wasserstein_with_shared_baseline(spark, current, as_on_a_cluster):
    counts = value_counts(table(spark, "x int", *zip(BASELINE)), ["x"]), value_counts(
        current, ["x"], ["g"]
    )
    expected_ks = [
        (group, "x", *brute_force.ks_test(BASELINE, values))
        for group, values in GROUPS.items()
    ]
    assert_rows_equal(drift.ks_test(*counts, ["g"]), expected_ks)
    expected_distances = [
        (group, "x", brute_force.wasserstein(BASELINE, values))
        for group, values in GROUPS.items()
        if values
    ]
    assert_rows_equal(drift.wasserstein_distances(*counts, ["g"]), expected_distances)


def test_ks_with_per_group_baselines(spark, current, as_on_a_cluster):
    baselines = {"shifted": BASELINE, None: [3, 4], "gone": [1]}
    baseline_df = table(
        spark,
        "g string, x int",
        *[(group, x) for group, values in baselines.items() for x in values],
    )
    actual_df = drift.ks_test(
        value_counts(baseline_df, ["x"], ["g"]),
        value_counts(current, ["x"], ["g"]),
        ["g"],
    )
    assert_rows_equal(
        actual_df,
        [
            (group, "x", *brute_force.ks_test(baselines.get(group, []), xs))
            for group, xs in GROUPS.items()
        ],
    )


def test_categorical_drift_p_values_and_distances(spark):
    samples = {
        "lacks one": ("aabc", "aabb"),
        "has a new one": ("abc", "abd"),
        "two": ("a" * 30 + "b" * 20, "a" * 20 + "b" * 30),
        "disjoint": ("a", "b"),
        "one": ("aa", "a"),
        "no baseline": ("", "a"),
    }
    datasets = [
        [(group, x) for group, pair in samples.items() for x in pair[side]]
        for side in (0, 1)
    ]
    counts = [
        value_counts(table(spark, "g string, x string", *rows), ["x"], ["g"])
        for rows in datasets
    ]
    results = {row.g: row for row in drift.compare_categories(*counts, ["g"]).collect()}
    assert {
        group: (row.categories, row.test_name, row.p_value)
        for group, row in results.items()
    } == {
        "lacks one": (3, "chi_square", pytest.approx(math.exp(-1))),
        "has a new one": (4, "chi_square", 0.0),
        "two": (2, "z", pytest.approx(math.erfc(math.sqrt(2)))),
        "disjoint": (2, "z", pytest.approx(math.erfc(1))),
        "one": (1, "z", 1.0),
        "no baseline": (1, "z", None),
    }
    distances = [
        results[group].jensen_shannon for group in ("disjoint", "one", "no baseline")
    ]
    assert distances == [pytest.approx(math.sqrt(math.log(2))), 0.0, None]


def test_drift_report_selects_measure_by_column_type_and_baseline_size(spark):
    columns = (
        "id < 1000 AS is_small",
        "id % 100 AS wide",
        "id % 5 AS narrow",
        "string(id % 2) AS flag",
        "1 AS constant",
    )
    baseline_df = spark.range(2_100).selectExpr(*columns)
    current_df = baseline_df.selectExpr(
        "is_small",
        "wide + 50 AS wide",
        "least(narrow, 1) AS narrow",
        "flag",
        "constant",
    )
    report_df = drift.drift_report(
        baseline_df, current_df, baseline_df.columns[1:], ["is_small"]
    ).drop("score")
    stat_tests = {"wide": "ks", "narrow": "chi_square", "flag": "z", "constant": "z"}
    distances = dict.fromkeys(stat_tests, "jensen_shannon") | {"wide": "wasserstein"}
    expected = [
        (is_small, name, measure, name in ("wide", "narrow"), True)
        for is_small, measures in ((True, stat_tests), (False, distances))
        for name, measure in measures.items()
    ]
    assert_rows_equal(report_df, expected)


def test_continuous_columns_are_detected_by_cardinality_across_both_samples(spark):
    baseline_df = spark.range(120).selectExpr(
        "id % 3 AS grows", "id % 6 AS shrinks", "id % 3 AS stays"
    )
    current_df = spark.range(120).selectExpr(
        "id % 3 + 3 AS grows", "id % 2 AS shrinks", "id % 5 AS stays"
    )
    report_df = drift.drift_report(
        baseline_df, current_df, baseline_df.columns, max_tested_baseline=0
    )
    expected = {
        "grows": "wasserstein",
        "shrinks": "wasserstein",
        "stays": "jensen_shannon",
    }
    assert_rows_equal(
        report_df.filter("score > 0").select("column_name", "measure"), expected.items()
    )


def test_retraining_triggers_on_over_thirty_percent_drifted_features_or_f1_drop(spark):
    days = [date(2025, 1, day) for day in range(1, 5)]
    drifted_rows = [
        (day, f"x{n}", 0.5, True)
        for day, count in zip(days, (3, 4, 4))
        for n in range(count)
    ]
    drift_df = table(
        spark,
        "report_date date, column_name string, statistic double, drifted boolean",
        *drifted_rows,
    )
    f1_df = table(
        spark,
        "report_date date, f1_score double",
        (days[0], 0.45),
        (days[2], 0.1),
        (days[3], 0.1),
    )
    decisions_df = retraining_decisions(
        drift_df, f1_df, feature_count=10, baseline_f1=0.5
    )
    assert_rows_equal(
        decisions_df.select("report_date", "reason"),
        zip(days, ["none", "drift", "both", "performance"]),
    )
