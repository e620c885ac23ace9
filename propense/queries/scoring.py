"""Batch scoring of customers and downstream queries on the prediction log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from propense.functions.classification import confidence_tier
from propense.models.classifier import Classifier
from propense.models.examples import arrange
from propense.models.registry import ModelRegistry
from propense.models.selection import measure
from propense.models.spec import TrainingSpec
from propense.operators.performance import (
    attach_outcomes,
    build_call_list,
    deduplicate_predictions,
)
from propense.operators.splitting import TEST, TRAIN
from propense.plans.scoring import RECORD_KEY, run_batch_scoring, add_prediction_columns
from propense.plans.training import RUN_SCHEMA, new_record
from propense.queries.inputs import load_encoded_history, load, create_project
from propense.sources.tables import create_local_df
from propense.sources.workspace import new_work_folder


def batch_scoring_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model on the contact history and return each request record's prediction or rejection status."""
    requests = load(spark, data_dir, "score_requests")
    output_dir = new_work_folder(spark, "scores")
    results = run_batch_scoring(
        requests, create_registry_with_initial_model(spark, data_dir), output_dir
    )
    return results.select(*RECORD_KEY, "status", "prediction", "probability")


def confidence_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted label, confidence tier and call recommendation for each logged prediction."""
    predictions = add_prediction_columns(
        deduplicate_predictions(load(spark, data_dir, "prediction_log"))
    )
    return predictions.select(
        "prediction_id", "prediction", "probability", "confidence", "recommendation"
    )


def tier_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the observed conversion rate per served model and confidence tier."""
    prediction_log = load(spark, data_dir, "prediction_log")
    outcomes = load(spark, data_dir, "outcomes")
    return (
        attach_outcomes(prediction_log, outcomes, ["run_id"])
        .groupBy("run_id", confidence_tier(F.col("probability")).alias("confidence"))
        .agg(
            F.count("*").alias("predictions"),
            F.avg("probability").alias("mean_probability"),
            F.count("target").alias("answered"),
            F.count_if(F.col("target") == 1).alias("converted"),
        )
        .withColumn("conversion_rate", F.try_divide("converted", "answered"))
    )


def priority_call_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each branch's customers whose latest score is in the High tier by descending probability."""
    return build_call_list(load(spark, data_dir, "prediction_log"))


def create_registry_with_initial_model(
    spark: SparkSession, data_dir: str
) -> ModelRegistry:
    """Create a registry serving a logistic regression model trained on the contact history.

    The acceptance check is skipped because this is the only model.
    """
    spec = TrainingSpec("logistic_regression")
    history = load_encoded_history(spark, data_dir).split()
    classifier = Classifier.fit(spec.learner(), arrange(history.examples(TRAIN)))
    run_record = new_record(spec) | {
        "test_metrics": measure(classifier, history.examples(TEST))
    }
    registry = create_project(spark).registry
    registry.publish(
        create_local_df(spark, [run_record], RUN_SCHEMA), classifier, history.vocabulary
    )
    return registry
