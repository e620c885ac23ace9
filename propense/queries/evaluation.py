"""Queries that evaluate the candidate models of past experiments on their holdout sets."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from propense.contacts import CONTACTS_LAYOUT
from propense.functions.classification import is_probability
from propense.operators import evaluation
from propense.operators.evaluation import ThresholdCurve, confusion_counts
from propense.plans.evaluation import run_evaluation
from propense.queries.inputs import load
from propense.sources.workspace import new_work_folder

_CANDIDATE_KEY = ["candidate_id"]


def evaluation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each candidate's metrics and check them against the acceptance thresholds."""
    return run_evaluation(
        _load_holdout_scores(spark, data_dir),
        new_work_folder(spark, "evaluation"),
        _CANDIDATE_KEY,
    )


def best_combination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each experiment's best sampler and model by test F1."""
    scores = _load_holdout_scores(spark, data_dir)
    candidates = load(spark, data_dir, "candidates")
    best = evaluation.select_best_candidates(
        scores, candidates, "candidate_id", ["experiment_id"], tried="trial_no"
    )
    winner_columns = [
        f"winner.{name}"
        for name in ("candidate_id", "sampler", "model_name", "f1_score")
    ]
    return best.select("experiment_id", "candidate_count", *winner_columns)


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each candidate's test rows by actual and predicted class."""
    return evaluation.confusion_matrix(
        confusion_counts(_load_holdout_scores(spark, data_dir), _CANDIDATE_KEY),
        _CANDIDATE_KEY,
    )


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each candidate's precision, recall, F1 and support per class, with their averages."""
    return evaluation.classification_report(
        confusion_counts(_load_holdout_scores(spark, data_dir), _CANDIDATE_KEY),
        _CANDIDATE_KEY,
    )


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each candidate's exact ROC curve, dropping redundant points."""
    return ThresholdCurve(
        _load_holdout_scores(spark, data_dir), _CANDIDATE_KEY
    ).roc_curve()


def pr_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each candidate's precision and recall at every distinct score."""
    return ThresholdCurve(
        _load_holdout_scores(spark, data_dir), _CANDIDATE_KEY
    ).pr_curve()


def pr_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the area under each candidate's precision-recall curve."""
    return ThresholdCurve(
        _load_holdout_scores(spark, data_dir), _CANDIDATE_KEY
    ).pr_auc()


def best_f1_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the threshold that maximizes each candidate's F1, along with its F1 at the default threshold."""
    return ThresholdCurve(
        _load_holdout_scores(spark, data_dir), _CANDIDATE_KEY
    ).best_f1()


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate each candidate's ROC-AUC with a known error bound, without sorting the scores."""
    return evaluation.approx_roc_auc(
        _load_holdout_scores(spark, data_dir), _CANDIDATE_KEY
    )


def _load_holdout_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    scores = load(spark, data_dir, "holdout_scores").filter(
        is_probability(F.col("probability"))
    )
    return scores.select("candidate_id", CONTACTS_LAYOUT.target(), "probability")
