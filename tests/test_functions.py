import itertools
import random
from datetime import date, datetime

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from propense.functions import classification, numbers, periods
from propense.functions.p_values import chi_square_sf, ks_p_value
from tests import brute_force
from tests.helpers import assert_rows_equal, table, collect_tuples

NAN = float("nan")


def apply_column_function(spark, function, data_type: str, values) -> list:
    df = table(spark, f"x {data_type}", *[(value,) for value in values])
    return [result for (result,) in collect_tuples(df.select(function(F.col("x"))))]


@pytest.mark.parametrize("ansi", [True, False])
def test_truncated_integer_parses_decimals_and_returns_null_for_invalid_input(
    spark, setting, ansi
):
    setting("spark.sql.ansi.enabled", ansi)
    valid = {
        "1.5": 1,
        "-1.9": -1,
        ".5": 0,
        "-.5": 0,
        "7.": 7,
        "+07": 7,
        " \t12\r": 12,
        "-2147483648.9": -(2**31),
    }
    invalid = [
        None,
        "",
        ".",
        "-",
        "x",
        "1e3",
        "1.2.3",
        "1 2",
        "2147483648",
        "١٢",
        "12\x00",
        "\x0112",
        "12\u00a0",
    ]
    assert apply_column_function(
        spark, numbers.truncated_integer, "string", valid
    ) == list(valid.values())
    assert apply_column_function(
        spark, numbers.truncated_integer, "string", invalid
    ) == [None] * len(invalid)


def test_round_half_even_matches_python_round(spark):
    values = [n / 100_000 for n in range(5, 100_000, 10)] + [n / 32 for n in range(33)]
    values += [random.Random(n).random() for n in range(500)]
    assert apply_column_function(spark, numbers.round_half_even, "double", values) == [
        round(value, 4) for value in values
    ]


def test_offset_ratio_avoids_overflow_and_division_by_zero(spark):
    ratios = apply_column_function(
        spark,
        lambda x: numbers.offset_ratio(F.lit(2), x),
        "int",
        [2**31 - 1, -1, -3, None],
    )
    assert ratios == [2.0**-30, None, -1.0, None]


def test_mean_and_std_ignores_null_and_nan(spark):
    fold_scores_df = table(
        spark, "x array<double>", ([0.2, None, 0.4, NAN],), ([],), (None,), ([NAN],)
    )
    assert_rows_equal(
        fold_scores_df.select(*numbers.mean_and_std(F.col("x"))),
        [(0.3, 0.1), *[(None, None)] * 3],
    )


def test_confidence_tier_and_predicted_label_at_thresholds(spark):
    probabilities = [0.49996, 0.5, 0.69996, 0.7, None]
    tiers = apply_column_function(
        spark, classification.confidence_tier, "double", probabilities
    )
    assert tiers == ["Low", "Medium", "Medium", "High", None]
    assert apply_column_function(
        spark, classification.predicted_label, "double", probabilities
    ) == ["no", "no", "yes", "yes", None]


def test_acceptance_thresholds_are_inclusive_and_reject_null_and_nan(spark):
    metrics_df = table(
        spark,
        "f1 double, auc double",
        (0.3, 0.7),
        (0.29999, 0.9),
        (0.9, 0.69999),
        (NAN, 0.9),
        (0.9, None),
    )
    accepted_df = metrics_df.select(
        classification.is_accepted(F.col("f1"), F.col("auc"))
    )
    assert collect_tuples(accepted_df) == [(True,), *[(False,)] * 4]


def test_timestamp_truncation_ignores_session_time_zone(spark, setting):
    setting("spark.sql.session.timeZone", "America/New_York")
    dst_gap_df = table(spark, "at timestamp_ntz", (datetime(2025, 3, 9, 2, 30),))
    result_df = dst_gap_df.select(
        periods.truncate_to_hour("at"),
        periods.truncate_to_day("at"),
        periods.truncate_to_week("at"),
    )
    assert collect_tuples(result_df) == [
        (datetime(2025, 3, 9, 2), date(2025, 3, 9), date(2025, 3, 3))
    ]


def test_chi_square_sf_matches_reference_values(spark):
    df = table(
        spark,
        "x double, dof int",
        (3.841459, 1),
        (23.209251, 10),
        (0.0, 3),
        (0.0, 0),
        (90.0, 1),
        (None, 2),
    )
    p_values = [
        p_value
        for (p_value,) in collect_tuples(
            df.select(chi_square_sf(F.col("x"), F.col("dof")))
        )
    ]
    assert p_values == [pytest.approx(0.05), pytest.approx(0.01), 1.0, 1.0, 0.0, None]


@pytest.mark.parametrize("n, m", [(1, 1), (4, 4), (3, 7), (6, 5)])
def test_exact_ks_p_value_matches_permutation_test(n, m):
    pooled_sample = set(range(n + m))
    statistics = [
        brute_force.ecdf_differences(
            first_sample, list(pooled_sample - set(first_sample))
        )[1].max()
        for first_sample in itertools.combinations(pooled_sample, n)
    ]
    for statistic in set(statistics):
        expected = sum(other >= statistic - 1e-12 for other in statistics) / len(
            statistics
        )
        assert ks_p_value(statistic, n, m) == pytest.approx(expected)


@given(st.integers(1, 60), st.integers(1, 60), st.floats(0, 1))
def test_exact_ks_p_value_matches_lattice_path_count(n, m, fraction):
    statistic = round(fraction * n * m) / (n * m)
    assert ks_p_value(statistic, n, m) == pytest.approx(
        brute_force.exact_ks_p_value(statistic, n, m), rel=1e-9
    )


def test_exact_ks_p_value_preserves_precision_for_small_values():
    assert ks_p_value(0.0525, 10_000, 9_999) == pytest.approx(
        2.006605388130251e-12, rel=1e-8, abs=0
    )
    assert ks_p_value(0.2, 300, 10_000) == pytest.approx(
        brute_force.exact_ks_p_value(0.2, 300, 10_000), rel=1e-8, abs=0
    )


def test_ks_p_value_uses_asymptotic_distribution_for_large_samples():
    assert ks_p_value(0.01358099, 20_000, 20_000) == pytest.approx(0.05, rel=1e-5)
    assert (ks_p_value(0.0, 20_000, 5), ks_p_value(0.5, 20_000, 20_000)) == (1.0, 0.0)
