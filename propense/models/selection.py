"""Cross-validation, model comparison and grid search. Boosting fits share data scans; other fits run concurrently."""

import itertools
import logging
import statistics
from collections import ChainMap
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from propense.concurrency import map_concurrently
from propense.models.boosting import fit_boosted
from propense.models.classifier import Classifier
from propense.models.ensembles import predict_proba_by_fold
from propense.models.examples import arrange, get_feature_columns, point
from propense.models.learners import BoostingLearner, Learner
from propense.models.spec import TrainingSpec
from propense.operators.evaluation import ThresholdCurve, binary_metrics
from propense.operators.resampling import ORIGINAL, Resampler
from propense.operators.splitting import stratified_folds
from propense.sources.tables import collect_as_dicts
from propense.sources.workspace import checkpoint, store

logger = logging.getLogger(__name__)

CV_FOLDS = 5
TUNING_FOLDS = 3


class StratifiedFolds:
    """Stratified k-fold split, materialized once for all fits. Set ``ordered`` if a learner needs a fixed row order."""

    def __init__(
        self, examples: DataFrame, count: int = CV_FOLDS, ordered: bool = True
    ):
        self.numbers = range(1, count + 1)
        if ordered:
            self._rows = arrange(stratified_folds(examples, "row_id", count))
        else:
            self._rows = stratified_folds(store(examples, "examples"), "row_id", count)
        self._boosted = {}

    def boost_together(
        self, learners: Iterable[Learner], holdout_folds: Sequence[int | None]
    ) -> None:
        """Batch-fit the boosting ``learners`` for each holdout fold and cache the models for :meth:`fit`."""
        boosters = [
            learner for learner in learners if isinstance(learner, BoostingLearner)
        ]
        for bins in {booster.bins for booster in boosters}:
            batch = [
                (booster, fold)
                for booster in boosters
                if booster.bins == bins
                for fold in holdout_folds
            ]
            self._boosted |= zip(
                batch,
                fit_boosted(
                    self._rows, [booster.trial(fold) for booster, fold in batch]
                ),
            )

    def fit(self, learner: Learner, holdout_fold: int | None) -> Classifier:
        examples = self.without(holdout_fold)
        return Classifier(
            get_feature_columns(examples),
            self._boosted.get((learner, holdout_fold)) or learner.fit(examples),
        )

    def without(self, fold: int | None) -> DataFrame:
        """Return the examples outside ``fold``, or all examples if it is ``None``."""
        return self._rows.filter(~F.col("fold").eqNullSafe(fold)).drop("fold")

    def only(self, fold: int) -> DataFrame:
        return self._rows.filter(F.col("fold") == fold).drop("fold")

    def metrics(self, classifier: Classifier, fold: int) -> dict:
        """Compute a classifier's confusion matrix counts, accuracy, precision, recall and F1 on one fold."""
        return {"fold": fold} | binary_metrics(
            classifier.score(self.only(fold))
        ).first().asDict()

    def validate(self, learner: Learner) -> list[dict]:
        """Return :meth:`metrics` for each fold, using a model trained on the remaining folds."""
        if all((learner, fold) in self._boosted for fold in self.numbers):
            return self.validate_boosted({learner: [learner]})[learner]
        spark = self._rows.sparkSession
        return map_concurrently(
            spark,
            lambda fold: self.metrics(self.fit(learner, fold), fold),
            self.numbers,
        )

    def validate_boosted(
        self, families: Mapping[Learner, Sequence[Learner]]
    ) -> dict[Learner, list[dict]]:
        """Compute :meth:`validate` results in a single scan for learner families fitted by :meth:`boost_together`."""
        learners = list(itertools.chain(*families.values()))
        probabilities = predict_proba_by_fold(
            {
                fold: [
                    self._boosted[covering_learner, fold]
                    for covering_learner in families
                ]
                for fold in self.numbers
            },
            [[learner.limits for learner in family] for family in families.values()],
            point(get_feature_columns(self._rows.drop("fold"))),
            F.col("fold"),
        )
        scored_df = self._rows.select(
            "fold",
            "target",
            F.posexplode(probabilities).alias("variant", "probability"),
        )
        metrics_df = binary_metrics(scored_df, ["variant", "fold"])
        fold_metrics = {
            (learners[row.pop("variant")], row["fold"]): row
            for row in collect_as_dicts(metrics_df)
        }
        empty_fold_metrics = {
            name: 0.0 if dtype == "double" else 0
            for name, dtype in metrics_df.drop("variant").dtypes
        }
        return {
            learner: [
                fold_metrics.get((learner, fold), empty_fold_metrics | {"fold": fold})
                for fold in self.numbers
            ]
            for learner in learners
        }


def measure(classifier: Classifier, examples: DataFrame) -> dict:
    """Return the confusion matrix counts, all five evaluation metrics and the acceptance decision."""
    return ThresholdCurve(classifier.score(examples)).metrics().first().asDict()


def summarize_fold_f1(fold_metrics: Sequence[dict]) -> dict:
    """Return the per-fold F1 scores with their mean and population standard deviation (both ``None`` if no folds)."""
    scores = [fold["f1_score"] for fold in fold_metrics]
    return {
        "cv_f1_scores": scores,
        "cv_f1_mean": statistics.fmean(scores) if scores else None,
        "cv_f1_std": statistics.pstdev(scores) if scores else None,
    }


def cross_validate(
    spec: TrainingSpec, examples: DataFrame, folds: int = CV_FOLDS
) -> list[dict]:
    """Run stratified k-fold cross-validation and return the metrics for each fold.

    To prevent data leakage, only the training folds are resampled: synthetic rows are never used for validation or
    generated from validation rows.
    """
    cv = StratifiedFolds(examples, folds)
    if spec.sampler == ORIGINAL:
        cv.boost_together([spec.learner()], cv.numbers)

    def validate_fold(fold: int) -> dict:
        if spec.sampler == ORIGINAL:
            return cv.metrics(cv.fit(spec.learner(), fold), fold)
        train_df = cv.without(fold)
        resampler = Resampler(
            train_df.withColumnRenamed("row_id", "key"),
            "key",
            get_feature_columns(train_df),
        )
        resampled_df = arrange(
            resampler.training_set(spec.sampler, read_once=True),
            resampler.known_size(spec.sampler),
        )
        return cv.metrics(Classifier.fit(spec.learner(), resampled_df), fold)

    return map_concurrently(examples.sparkSession, validate_fold, cv.numbers)


def compare_models(
    training_sets: Mapping[str, DataFrame],
    test: DataFrame,
    models: Sequence[TrainingSpec],
    folds: int = CV_FOLDS,
) -> list[dict]:
    """Return test metrics and cross-validated F1 for every model on every sampler's training set.

    ``is_best`` marks the first result with the highest test F1. No result is marked if every F1 is 0.
    """
    sampler_results = map_concurrently(
        test.sparkSession,
        lambda examples: evaluate_models(examples, test, models, folds),
        training_sets.values(),
    )
    return mark_best_result(dict(zip(training_sets, sampler_results)))


def evaluate_models(
    examples: DataFrame,
    test: DataFrame,
    models: Sequence[TrainingSpec],
    folds: int = CV_FOLDS,
) -> list[dict]:
    """Return each model's name, test metrics and cross-validated F1 for one training set.

    A fitted model is released once its scores are checkpointed. ROC-AUC for all models uses one sort of those scores.
    """
    spark = test.sparkSession
    cv = StratifiedFolds(examples, folds)
    learners = [spec.learner() for spec in models]
    holdout_folds = [None, *cv.numbers]

    def fit_and_score(trial: tuple[int, int | None]) -> DataFrame | dict:
        index, fold = trial
        logger.info("Fitting %s, leaving out fold %s", models[index].model_name, fold)
        classifier = cv.fit(learners[index], fold)
        if fold is not None:
            return cv.metrics(classifier, fold)
        return checkpoint(
            classifier.score(test).select(
                F.lit(index).alias("model"), "target", "probability"
            )
        )

    def run_trials(boosted: bool) -> dict:
        indices = [
            index
            for index, learner in enumerate(learners)
            if isinstance(learner, BoostingLearner) == boosted
        ]
        cv.boost_together([learners[index] for index in indices], holdout_folds)
        trials = list(itertools.product(indices, holdout_folds))
        return dict(zip(trials, map_concurrently(spark, fit_and_score, trials)))

    results = ChainMap(*map_concurrently(spark, run_trials, [True, False]))
    scored_df = reduce(
        lambda acc, df: acc.union(df),
        [results[index, None] for index in range(len(models))],
    )
    test_metrics = {
        metrics.pop("model"): metrics
        for metrics in collect_as_dicts(ThresholdCurve(scored_df, ["model"]).metrics())
    }
    if not test_metrics:
        raise ValueError("There are no test rows to compare the models on")
    return [
        {"model_name": spec.model_name}
        | test_metrics[index]
        | summarize_fold_f1([results[index, fold] for fold in cv.numbers])
        for index, spec in enumerate(models)
    ]


def mark_best_result(tried: Mapping[str, Sequence[dict]]) -> list[dict]:
    """Flatten the per-sampler results of :func:`evaluate_models` into one list, adding ``sampler`` and ``is_best``."""
    results = [
        {"sampler": sampler} | result
        for sampler, sampler_results in tried.items()
        for result in sampler_results
    ]
    best = max(results, key=lambda result: result["f1_score"])
    return [
        result | {"is_best": result is best and best["f1_score"] > 0}
        for result in results
    ]


@dataclass(frozen=True)
class SearchResult:
    """Each parameter combination with its ``cv_f1_mean`` and ``is_best``, plus the best model refitted on all examples."""

    settings: list[dict]
    spec: TrainingSpec
    classifier: Classifier


def grid_search(
    spec: TrainingSpec,
    grid: Mapping[str, Sequence],
    examples: DataFrame,
    folds: int = TUNING_FOLDS,
) -> SearchResult:
    """Cross-validate every parameter combination on the same folds, and refit the first with the highest mean F1.

    Combinations that differ only in stopping criteria share one fit per fold: a 100-tree model is the first half of a
    200-tree model, and a shallow forest is obtained by pruning a deeper one.
    """
    param_sets = expand_param_grid(grid)
    learners = [spec.with_parameters(params).learner() for params in param_sets]
    families = group_by_covering_learner(learners)
    cv = StratifiedFolds(examples, folds, learners[0].needs_order)

    def validate_trial(trial: tuple[Learner, int]) -> list[tuple[Learner, float]]:
        covering_learner, fold = trial
        logger.info(
            "Fitting %s for %d settings, leaving out fold %d",
            covering_learner,
            len(families[covering_learner]),
            fold,
        )
        scored_df = score_variants(
            cv.fit(covering_learner, fold), families[covering_learner], cv.only(fold)
        )
        return [
            (families[covering_learner][row.variant], row.f1_score)
            for row in binary_metrics(scored_df, ["variant"]).collect()
        ]

    if isinstance(learners[0], BoostingLearner):
        cv.boost_together(families, cv.numbers)
        scores = {
            learner: [fold["f1_score"] for fold in metrics]
            for learner, metrics in cv.validate_boosted(families).items()
        }
    else:
        scores = {learner: [] for learner in learners}
        trials = itertools.product(families, cv.numbers)
        for learner, f1 in itertools.chain(
            *map_concurrently(examples.sparkSession, validate_trial, trials)
        ):
            scores[learner].append(f1)

    mean_scores = [sum(scores[learner]) / folds for learner in learners]
    best_index = mean_scores.index(max(mean_scores))
    return SearchResult(
        [
            params | {"cv_f1_mean": mean_scores[index], "is_best": index == best_index}
            for index, params in enumerate(param_sets)
        ],
        spec.with_parameters(param_sets[best_index]),
        cv.fit(learners[best_index], None),
    )


def score_variants(
    classifier: Classifier, family: Sequence[Learner], examples: DataFrame
) -> DataFrame:
    """Return (target, variant, probability) rows for each learner in a family, using the covering learner's model."""
    if len(family) == 1:
        return classifier.score(examples).select(
            "target", F.lit(0).alias("variant"), "probability"
        )
    probabilities = classifier.model.probabilities(
        point(classifier.features), [learner.limits for learner in family]
    )
    return examples.select(
        "target", F.posexplode(probabilities).alias("variant", "probability")
    )


def expand_param_grid(grid: Mapping[str, Sequence]) -> list[dict]:
    return [dict(zip(grid, values)) for values in itertools.product(*grid.values())]


def group_by_covering_learner(
    learners: Sequence[Learner],
) -> dict[Learner, list[Learner]]:
    """Deduplicate the learners and group them into families, each keyed by a covering learner that no other covers."""
    distinct = list(dict.fromkeys(learners))
    families = {
        learner: []
        for learner in distinct
        if not any(other != learner and other.covers(learner) for other in distinct)
    }
    for learner in distinct:
        families[
            next(candidate for candidate in families if candidate.covers(learner))
        ].append(learner)
    return families
