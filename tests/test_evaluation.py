from datetime import datetime

import pytest
from pyspark.sql import functions as F

from propense.operators import evaluation, performance
from tests.helpers import assert_rows_equal, table


def make_scores_df(spark, *rows: tuple):
    return table(spark, "probability double, target int", *rows)


def test_auc_and_best_threshold_with_tied_scores(spark, as_on_a_cluster):
    curve = evaluation.ThresholdCurve(
        make_scores_df(
            spark, (0.9, 1), (0.9, 0), (0.6, 1), (0.4, 0), (0.2, 1), (0.1, 0)
        )
    )
    assert curve.metrics().first().roc_auc == pytest.approx(0.611111)
    assert curve.pr_auc().first().pr_auc == pytest.approx(0.627778)
    assert_rows_equal(curve.best_f1(), [(0.2, 3, 2, 0, 0.75, 2 / 3)])


def test_roc_curve_drops_collinear_points(spark, as_on_a_cluster):
    separable_df = make_scores_df(spark, *[(n / 100, int(n >= 40)) for n in range(100)])
    roc_df = (
        evaluation.ThresholdCurve(separable_df)
        .roc_curve()
        .select("threshold", "fp", "tp")
    )
    assert_rows_equal(roc_df, [(None, 0, 0), (0.99, 0, 1), (0.4, 0, 60), (0.0, 40, 60)])


def test_single_class_has_null_auc_and_is_not_accepted(spark):
    curve = evaluation.ThresholdCurve(make_scores_df(spark, (0.5, 0)))
    assert_rows_equal(curve.metrics(), [(0, 0, 0, 1, 1.0, 0.0, 0.0, 0.0, None, False)])
    assert_rows_equal(
        curve.pr_curve(), [(None, 0, 0, 1.0, 0.0), (0.5, 1, 0, 0.0, None)]
    )


def test_metrics_are_computed_for_positive_class(spark):
    metrics_df = evaluation.with_metrics(
        table(spark, "tp long, fp long, fn long, tn long", (608, 369, 450, 7_616))
    )
    assert_rows_equal(
        metrics_df.select(*evaluation.THRESHOLD_METRICS),
        [(0.909433, 0.622313, 0.574669, 0.597543)],
        1e-6,
    )


def test_approx_roc_auc_is_accurate_for_scores_concentrated_near_zero(spark):
    skewed_df = spark.range(200_000).select(
        F.lit("model").alias("name"),
        F.when(F.col("id") % 3 == 0, 0.0)
        .otherwise((F.col("id") / 200_000) ** 40)
        .alias("probability"),
        (F.pmod(F.xxhash64("id"), F.lit(400_000)) < F.col("id"))
        .cast("int")
        .alias("target"),
    )
    exact_auc = evaluation.ThresholdCurve(skewed_df).metrics().first().roc_auc
    assert evaluation.approx_roc_auc(
        skewed_df, ["name"]
    ).first().roc_auc == pytest.approx(exact_auc, abs=0.0022)


def test_best_candidate_is_first_on_tie_and_null_without_true_positives(spark):
    scored_df = table(
        spark,
        "id int, probability double, target int",
        (1, 0.9, 1),
        (2, 0.9, 1),
        (3, 0.1, 1),
        (9, 0.9, 1),
    )
    candidates_df = table(
        spark,
        "id int, study string, trial int",
        (1, "a", 2),
        (2, "a", 1),
        (3, "b", 1),
        (4, "b", 2),
    )
    best_df = evaluation.select_best_candidates(
        scored_df, candidates_df, "id", ["study"], "trial"
    )
    assert_rows_equal(
        best_df.select("study", "candidate_count", "winner.id"),
        [("a", 2, 2), ("b", 2, None)],
    )


def test_attach_outcomes_uses_latest_valid_label_and_prefers_yes_on_tie(spark):
    early = datetime(2025, 1, 1)
    late = datetime(2025, 1, 2)
    prediction_rows = [
        (1, 0.9),
        (1, 0.9),
        (2, 0.1),
        (3, 0.1),
        (4, 0.1),
        (5, float("nan")),
        (6, 1.5),
    ]
    outcome_rows = [
        (1, early, "yes"),
        (1, late, "no"),
        (2, late, "no"),
        (2, late, "yes"),
        (3, early, "no"),
    ]
    outcome_rows += [
        (3, late, "YES"),
        (4, late, None),
        (5, late, "yes"),
        (7, late, "yes"),
    ]
    predictions_df = table(
        spark, "prediction_id int, probability double", *prediction_rows
    )
    outcomes_df = table(
        spark, "prediction_id int, reported_at timestamp_ntz, y string", *outcome_rows
    )
    assert_rows_equal(
        performance.attach_outcomes(predictions_df, outcomes_df),
        [(1, 0.9, 0), (2, 0.1, 1), (3, 0.1, 0), (4, 0.1, None)],
    )


def test_degradation_check_uses_floating_point_comparison(spark):
    scores_df = table(
        spark,
        "before double, now double",
        (0.55, 0.5),
        (0.5, 0.45),
        (0.0, 0.2),
        (None, 0.2),
    )
    actual_df = performance.add_degradation_metrics(
        scores_df, F.col("before"), F.col("now")
    ).select("drop_percentage", "degraded")
    assert_rows_equal(
        actual_df, [(100 / 11, True), (10.0, False), (None, False), (None, False)]
    )
