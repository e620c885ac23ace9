"""Queries that fit, validate, compare and tune classifiers on the training table.

Unless stated otherwise, a stratified 20% of the contacts is held out and the model is fitted on the rest.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from propense.functions.classification import CONFUSION_CELLS, predicts_positive
from propense.models import selection
from propense.models.classifier import Classifier
from propense.models.examples import arrange
from propense.models.spec import PRODUCTION_SPEC, TUNING_GRIDS, TrainingSpec
from propense.operators.joins import repartition_if_needed
from propense.operators.resampling import SMOTE
from propense.operators.splitting import TEST, TRAIN
from propense.plans import experiment
from propense.queries.inputs import load_encoded_history, load, create_project
from propense.sources.tables import create_local_df
from propense.sources.workspace import new_work_folder

_SQL_TYPES = {int: "int", float: "double", str: "string"}


def logistic_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every contact with L2-regularized logistic regression."""
    return _scored_by("logistic_regression", spark, data_dir)


def decision_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every contact with a decision tree of depth 10, using Gini impurity."""
    return _scored_by("decision_tree", spark, data_dir)


def random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every contact with a random forest of 100 fully grown trees."""
    return _scored_by("random_forest", spark, data_dir)


def gradient_boosting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every contact with 100 boosted trees of depth 3."""
    return _scored_by("gradient_boosting", spark, data_dir)


def boosting_subsampled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every contact with 100 boosted trees of depth 6, each fitted on 80% of the training rows."""
    return _scored_by("boosting_subsampled", spark, data_dir)


def boosting_leaf_capped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every contact with 100 boosted trees of at most 31 leaves, the model type used in production."""
    return _scored_by("boosting_leaf_capped", spark, data_dir)


def boosting_diagnostics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the production booster's leaf count, depth, and training and test log loss at each iteration."""
    history = load_encoded_history(spark, data_dir).split()
    train = history.examples(TRAIN)
    test = history.examples(TEST)
    return create_local_df(
        spark,
        Classifier.fit(PRODUCTION_SPEC.learner(), train).boosting_progress(
            train=train, test=test
        ),
        "tree_no int, leaves int, depth int, train_rows bigint, train_log_loss double, test_log_loss double",
    )


def logistic_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit logistic regression to convergence on all contacts, and return its weights and final objective value."""
    examples = arrange(load_encoded_history(spark, data_dir).examples())
    if examples.select("target").distinct().count() < 2:
        raise ValueError("The weights are only defined for a table with both targets")
    low_tolerance_spec = TrainingSpec("logistic_regression", parameters={"tol": 1e-12})
    return Classifier.fit(low_tolerance_spec.learner(), examples).weights(examples)


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank features by impurity-based importance in a random forest of 100 trees of depth 10."""
    forest_spec = TrainingSpec("random_forest", parameters={"max_depth": 10})
    train = arrange(load_encoded_history(spark, data_dir).split().examples(TRAIN))
    importances = Classifier.fit(forest_spec.learner(), train).importances()
    return create_local_df(
        spark, importances, "feature string, importance double, importance_rank int"
    )


def cross_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a decision tree's F1 on five stratified folds of all contacts, with its mean and standard deviation."""
    return _run_cross_validation(TrainingSpec("decision_tree"), spark, data_dir)


def cross_validate_resampled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute logistic regression's F1 on five folds of all contacts, applying SMOTE to the training folds only."""
    return _run_cross_validation(
        TrainingSpec("logistic_regression", SMOTE), spark, data_dir
    )


def grid_search_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three-fold F1 of 48 random forest configurations, with test metrics for the best one."""
    return _run_grid_search("random_forest", spark, data_dir)


def grid_search_leaf_capped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three-fold F1 of 24 leaf-capped boosting configurations, with test metrics for the best one."""
    return _run_grid_search("boosting_leaf_capped", spark, data_dir)


def grid_search_subsampled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three-fold F1 of 24 row-subsampled boosting configurations, with test metrics for the best one."""
    return _run_grid_search("boosting_subsampled", spark, data_dir)


def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the test metrics and cross-validated F1 of six model types on four rebalanced training sets."""
    history = load_encoded_history(spark, data_dir).split()
    training_sets = history.resampler(TRAIN).store_all(new_work_folder(spark, "sets"))
    results = selection.compare_models(
        training_sets, history.examples(TEST), experiment.ALL_MODELS
    )
    return create_local_df(
        spark,
        [
            result | {"test_rows": sum(result[cell] for cell in CONFUSION_CELLS)}
            for result in results
        ],
        """sampler string, model_name string, test_rows bigint, accuracy double, precision_score double,
        recall_score double, f1_score double, roc_auc double, cv_f1_mean double, cv_f1_std double, is_best boolean""",
    )


def experiment_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full experiment and return the best sampler and tuned model with its test metrics."""
    history = load(spark, data_dir, "contact_history")
    results = experiment.run_experiment(
        history, "contact_id", create_project(spark).experiment
    )
    return create_local_df(spark, [results["summary"]], experiment.SUMMARY_SCHEMA)


def _scored_by(model_name: str, spark: SparkSession, data_dir: str) -> DataFrame:
    history = load_encoded_history(spark, data_dir).split()
    learner = TrainingSpec(model_name).learner()
    train = history.examples(TRAIN)
    classifier = Classifier.fit(
        learner, arrange(train) if learner.needs_order else train
    )
    prediction = predicts_positive(F.col("probability")).cast("int").alias("prediction")
    return classifier.score(repartition_if_needed(history.rows)).select(
        "contact_id", "target", "split", "probability", prediction
    )


def _run_cross_validation(
    spec: TrainingSpec, spark: SparkSession, data_dir: str
) -> DataFrame:
    folds = selection.cross_validate(
        spec, load_encoded_history(spark, data_dir).examples()
    )
    summary = selection.summarize_fold_f1(folds)
    overall_metrics = {
        "f1_mean": summary["cv_f1_mean"],
        "f1_std": summary["cv_f1_std"],
        "total_rows": sum(fold[cell] for fold in folds for cell in CONFUSION_CELLS),
        "total_positives": sum(fold["tp"] + fold["fn"] for fold in folds),
    }
    return create_local_df(
        spark,
        [fold | overall_metrics for fold in folds],
        """fold int, tp bigint, fp bigint, fn bigint, tn bigint, f1_score double, f1_mean double, f1_std double,
        total_rows bigint, total_positives bigint""",
    )


def _run_grid_search(model_name: str, spark: SparkSession, data_dir: str) -> DataFrame:
    history = load_encoded_history(spark, data_dir).split()
    grid = TUNING_GRIDS[model_name]
    train = history.examples(TRAIN)
    test = history.examples(TEST)
    search, metrics = experiment.run_tuning(
        TrainingSpec(model_name), grid, train, test, create_project(spark).spec_path
    )
    row_counts = {"train_rows": train.count()}
    test_metrics = {"test_f1": metrics["f1_score"], "test_roc_auc": metrics["roc_auc"]}
    param_schema = ", ".join(
        f"{name} {_SQL_TYPES[type(values[0])]}" for name, values in grid.items()
    )
    return create_local_df(
        spark,
        [
            result | row_counts | (test_metrics if result["is_best"] else {})
            for result in search.settings
        ],
        f"{param_schema}, train_rows bigint, cv_f1_mean double, is_best boolean, test_f1 double, test_roc_auc double",
    )
