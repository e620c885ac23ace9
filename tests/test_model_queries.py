"""End-to-end tests of the training queries on the contact history, with full tree counts, folds and parameter grids."""

import json
import math
import re
import statistics

import pytest

from propense.models.spec import MODEL_DEFAULTS
from propense.operators.evaluation import ThresholdCurve
from propense.operators.resampling import SAMPLERS
from propense.queries import modelling


@pytest.fixture(scope="module")
def sizes(database) -> tuple[int, int, int]:
    """Return the total, positive-class and test-set row counts."""
    ((row_count, positive_count),) = database.sql(
        "SELECT count(*), count(*) FILTER (y = 'yes') FROM contact_history"
    ).fetchall()
    return row_count, positive_count, math.ceil(row_count / 5)


@pytest.mark.parametrize("model_name", MODEL_DEFAULTS)
def test_model_scores_all_contacts_and_meets_acceptance_thresholds(
    model_name, spark, data_dir, sizes
):
    scored_df = getattr(modelling, model_name)(spark, data_dir).checkpoint()
    assert dict(scored_df.groupBy("split").count().collect()) == {
        "train": sizes[0] - sizes[2],
        "test": sizes[2],
    }
    assert (
        scored_df.where(
            "prediction = int(probability > 0.5) AND probability BETWEEN 0 AND 1"
        ).count()
        == sizes[0]
    )
    metrics = ThresholdCurve(scored_df.where("split = 'test'")).metrics().first()
    assert metrics.f1_score >= 0.3 and metrics.roc_auc >= 0.7


def test_duration_is_the_most_important_feature(spark, data_dir):
    ranking = modelling.feature_importance(spark, data_dir).collect()
    assert (len(ranking), ranking[0].feature) == (16, "duration")
    assert sum(row.importance for row in ranking) == pytest.approx(1)


def test_production_boosting_model_reaches_leaf_limit_and_reduces_log_loss(
    spark, data_dir, sizes
):
    trees = (
        modelling.boosting_diagnostics(spark, data_dir)
        .toPandas()
        .sort_values("tree_no")
    )
    assert list(trees.tree_no) == list(range(1, 101)) and set(trees.train_rows) == {
        sizes[0] - sizes[2]
    }
    assert (
        trees.leaves.max() == trees.leaves.median() == 50
        and 6 < trees.depth.median() <= trees.depth.max() <= 15
    )
    base_rate = sizes[1] / sizes[0]
    assert trees.train_log_loss.is_monotonic_decreasing
    assert trees.test_log_loss.iloc[-1] < -base_rate * math.log(base_rate) - (
        1 - base_rate
    ) * math.log(1 - base_rate)


@pytest.mark.parametrize(
    "query", [modelling.cross_validate, modelling.cross_validate_resampled]
)
def test_cross_validation_scores_every_row_once(query, spark, data_dir, sizes):
    folds = query(spark, data_dir).collect()
    f1_scores = [2 * fold.tp / (2 * fold.tp + fold.fp + fold.fn) for fold in folds]
    assert (folds[0].total_rows, folds[0].total_positives) == sizes[:2]
    assert (folds[0].f1_mean, folds[0].f1_std) == pytest.approx(
        (statistics.fmean(f1_scores), statistics.pstdev(f1_scores))
    )
    assert folds[0].f1_mean >= 0.3


def test_compare_models_flags_best_sampler_model_pair(spark, data_dir, sizes):
    results = modelling.compare_models(spark, data_dir).collect()
    assert [row[:2] for row in results] == [
        (sampler, name) for sampler in SAMPLERS for name in MODEL_DEFAULTS
    ]
    (best,) = [row for row in results if row.is_best]
    assert best == max(results, key=lambda row: row.f1_score)
    assert best.test_rows == sizes[2] and best.f1_score >= 0.3 and best.roc_auc >= 0.7


def test_experiment_job_reports_best_model(spark, data_dir, sizes):
    summary = modelling.experiment_job(spark, data_dir).first()
    assert (*summary[:4], summary.top_feature) == (*sizes, 24, "duration")
    assert set(json.loads(summary.hyperparameters)) == set(
        MODEL_DEFAULTS[summary.model_name]
    )
    assert summary.f1_score >= 0.3 and summary.roc_auc >= 0.7


@pytest.mark.parametrize(
    "kind, count", [("forest", 48), ("subsampled", 24), ("leaf_capped", 24)]
)
def test_grid_search_evaluates_only_best_params_on_test_set(
    kind, count, spark, data_dir, sizes
):
    results = getattr(modelling, f"grid_search_{kind}")(spark, data_dir).collect()
    min_depth, next_depth = sorted({row.max_depth for row in results})[:2]
    f1_by_depth = [
        [row.cv_f1_mean for row in results if row.max_depth == depth]
        for depth in (min_depth, next_depth)
    ]
    assert f1_by_depth[0] != f1_by_depth[1]
    (best,) = [row for row in results if row.test_f1 is not None]
    assert (
        len(results) == count
        and best.is_best
        and best == max(results, key=lambda row: row.cv_f1_mean)
    )
    assert (
        best.train_rows == sizes[0] - sizes[2]
        and best.test_f1 >= 0.3
        and best.test_roc_auc >= 0.7
    )
