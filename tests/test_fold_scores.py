import pytest

from propense.models import selection
from propense.models.learners import BoostingLearner
from propense.models.selection import StratifiedFolds
from propense.models.spec import TrainingSpec


def make_noisy_examples(spark, num_rows: int):
    columns = (
        "string(id) AS row_id",
        "id % 9 AS a",
        "id % 7 AS b",
        "int(id % 9 + id % 7 + id % 5 > 9) AS target",
    )
    return spark.range(num_rows, numPartitions=2).selectExpr(*columns)


@pytest.fixture
def passes(monkeypatch):
    """Record the scored DataFrame passed to each `binary_metrics` call."""
    calls = []
    original_metrics = selection.binary_metrics
    monkeypatch.setattr(
        selection,
        "binary_metrics",
        lambda scored_df, *args: calls.append(scored_df)
        or original_metrics(scored_df, *args),
    )
    return calls


@pytest.mark.parametrize("rows", [2, 300])
def test_boosting_evaluates_all_folds_in_one_pass_including_empty_folds(
    spark, passes, rows
):
    folds = StratifiedFolds(make_noisy_examples(spark, rows), 3, ordered=False)
    learner = BoostingLearner(4, 2, 0.5)
    folds.boost_together([learner], folds.numbers)
    actual = folds.validate(learner)
    assert len(passes) == 1
    assert repr(actual) == repr(
        [folds.metrics(folds.fit(learner, fold), fold) for fold in folds.numbers]
    )


def test_boosting_grid_search_scores_in_one_pass_and_matches_individual_fits(
    spark, passes
):
    spec = TrainingSpec("boosting_subsampled")
    examples = make_noisy_examples(spark, 300)
    search = selection.grid_search(
        spec, {"n_estimators": [1, 6], "max_depth": [1, 3]}, examples, 2
    )
    assert (
        len(passes) == 1
        and len({candidate["cv_f1_mean"] for candidate in search.settings}) > 1
    )
    folds = StratifiedFolds(examples, 2)
    learners = [
        BoostingLearner(candidate["n_estimators"], candidate["max_depth"], 0.3, 0.8)
        for candidate in search.settings
    ]
    folds.boost_together(learners, folds.numbers)
    for candidate, learner in zip(search.settings, learners):
        fold_f1_scores = [
            folds.metrics(folds.fit(learner, fold), fold)["f1_score"]
            for fold in folds.numbers
        ]
        assert candidate["cv_f1_mean"] == sum(fold_f1_scores) / 2
