"""Queries that run each streaming job until all available input is processed, then return its output."""

from pyspark.sql import DataFrame, SparkSession

from propense.plans.scoring import RECORD_KEY
from propense.queries.inputs import load, stream, load_table_rules
from propense.queries.scoring import create_registry_with_initial_model
from propense.sources.workspace import new_work_folder
from propense.streaming.batches import StreamFolder
from propense.streaming.ingest import start_ingest
from propense.streaming.monitoring import (
    start_daily_drift,
    start_performance,
    start_rule_violations,
    start_tier_counts,
)
from propense.streaming.scoring import start_scoring


def stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the contact files incrementally and return the cleaned table."""
    return start_ingest(
        stream(spark, data_dir, "contact_lines"), _create_stream_folder(spark)
    ).finish()


def stream_scoring_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model on the contact history and return each request record's prediction and tier or rejection status."""
    registry = create_registry_with_initial_model(spark, data_dir)
    results = start_scoring(
        stream(spark, data_dir, "score_requests"),
        registry,
        _create_stream_folder(spark),
    ).finish()
    return results.select(
        *RECORD_KEY, "status", "prediction", "probability", "confidence"
    )


def stream_rule_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls and rule violations per day and column."""
    contacts = stream(spark, data_dir, "recent_contacts")
    return start_rule_violations(
        contacts, load_table_rules(spark, data_dir), _create_stream_folder(spark)
    ).finish()


def stream_daily_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily drift against the historical baseline, along with the retraining signal."""
    contacts = stream(spark, data_dir, "recent_contacts")
    history = load(spark, data_dir, "contact_history")
    return (
        start_daily_drift(contacts, history, _create_stream_folder(spark))
        .finish()
        .drop("tested_features", "drift_percentage")
    )


def stream_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily classification metrics after applying all late-arriving outcomes and corrections."""
    prediction_log = stream(spark, data_dir, "prediction_log")
    outcomes = stream(spark, data_dir, "outcomes")
    return start_performance(
        prediction_log, outcomes, _create_stream_folder(spark)
    ).finish()


def stream_tier_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count predictions per hour by confidence tier and predicted class."""
    return start_tier_counts(
        stream(spark, data_dir, "prediction_log"), _create_stream_folder(spark)
    ).finish()


def _create_stream_folder(spark: SparkSession) -> StreamFolder:
    return StreamFolder(spark, new_work_folder(spark, "stream"))
