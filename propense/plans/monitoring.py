"""Monitoring: compute daily data drift and model performance, and decide whether to retrain."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from propense.concurrency import run_concurrently
from propense.contacts import CONTACTS_LAYOUT
from propense.functions.classification import CONFUSION_CELLS
from propense.functions.periods import truncate_to_day
from propense.layout import TableLayout
from propense.operators.drift import RETRAIN_THRESHOLD_PERCENT, drift_summary, ks_test
from propense.operators.evaluation import THRESHOLD_METRICS, binary_metrics
from propense.operators.frequencies import value_counts
from propense.operators.performance import (
    get_labelled_predictions,
    add_degradation_metrics,
)
from propense.sources.workspace import checkpoint

# Default F1 that the served model is expected to maintain. Callers can override it.
BASELINE_F1 = 0.50

DATE_KEY = ["report_date"]


def daily_value_counts(
    contacts: DataFrame, layout: TableLayout = CONTACTS_LAYOUT
) -> DataFrame:
    """Count the values of each numeric feature per ``observed_at`` date. Missing feature columns are skipped."""
    features = [name for name in layout.numeric if name in contacts.columns]
    return value_counts(
        contacts.withColumn("report_date", truncate_to_day("observed_at")),
        features,
        DATE_KEY,
    )


def get_dated_labelled_predictions(
    prediction_log: DataFrame,
    outcomes: DataFrame,
    layout: TableLayout = CONTACTS_LAYOUT,
) -> DataFrame:
    """Return the predictions that have a known outcome, with their scoring date as ``report_date``."""
    labels = outcomes.withColumnRenamed(layout.label, "y")
    report_date = truncate_to_day("scored_at").alias("report_date")
    return get_labelled_predictions(
        prediction_log, labels, [report_date], layout.positive, layout.negative
    )


def daily_performance(
    prediction_log: DataFrame,
    outcomes: DataFrame,
    layout: TableLayout = CONTACTS_LAYOUT,
) -> DataFrame:
    return binary_metrics(
        get_dated_labelled_predictions(prediction_log, outcomes, layout), DATE_KEY
    )


def retraining_decisions(
    drift_tests: DataFrame,
    performance: DataFrame,
    feature_count: int,
    baseline_f1: float,
) -> DataFrame:
    """Return ``should_retrain`` and its ``reason`` for each date that has drift tests or performance metrics."""
    drift = drift_summary(drift_tests, feature_count, DATE_KEY).withColumnRenamed(
        "should_retrain", "has_drifted"
    )
    no_drift_defaults = {
        "drifted_features": 0,
        "drifted_columns": "",
        "drift_percentage": 0.0,
        "has_drifted": False,
    }
    daily_metrics = add_degradation_metrics(
        drift.join(performance, DATE_KEY, "full").fillna(no_drift_defaults),
        F.lit(baseline_f1),
        F.col("f1_score"),
    )
    drifted = F.col("has_drifted")
    degraded = F.col("degraded")
    reason = (
        F.when(drifted & degraded, "both")
        .when(drifted, "drift")
        .when(degraded, "performance")
        .otherwise("none")
    )
    return daily_metrics.withColumns(
        {"should_retrain": drifted | degraded, "reason": reason}
    )


def run_monitoring(
    baseline: DataFrame,
    contacts: DataFrame,
    prediction_log: DataFrame,
    outcomes: DataFrame,
    output_dir: str,
    baseline_f1: float = BASELINE_F1,
    layout: TableLayout = CONTACTS_LAYOUT,
) -> DataFrame:
    """Make a retraining decision for each date in the contacts or prediction log, and write one JSON report per date.

    Partitions of ``output_dir`` for other dates are preserved. Returns the decisions with their supporting metrics.
    """
    logged_dates = prediction_log.select(
        truncate_to_day("scored_at").alias("report_date")
    ).distinct()
    drift_tests, performance = run_concurrently(
        prediction_log.sparkSession,
        lambda: checkpoint(
            ks_test(
                value_counts(baseline, layout.numeric),
                daily_value_counts(contacts, layout),
                DATE_KEY,
            )
        ),
        lambda: checkpoint(
            logged_dates.join(
                daily_performance(prediction_log, outcomes, layout), DATE_KEY, "left"
            )
        ),
    )
    decisions = checkpoint(
        retraining_decisions(drift_tests, performance, len(layout.numeric), baseline_f1)
    )

    test_result = F.struct(
        "column_name",
        "baseline_count",
        "current_count",
        "statistic",
        "p_value",
        "drifted",
    )
    feature_drift = drift_tests.groupBy(*DATE_KEY).agg(
        F.sort_array(F.collect_list(test_result)).alias("features")
    )
    drift_message = F.format_string(
        f"%.1f%% of the features drifted, over {RETRAIN_THRESHOLD_PERCENT}%%",
        "drift_percentage",
    )
    f1_message = F.format_string(f"F1 fell from {baseline_f1:.4f} to %.4f", "f1_score")
    reasons = F.array_compact(
        F.array(
            F.when(F.col("has_drifted"), drift_message),
            F.when(F.col("degraded"), f1_message),
        )
    )
    reports = decisions.join(feature_drift, DATE_KEY, "left").select(
        *DATE_KEY,
        F.struct(
            "drifted_features", "drifted_columns", "drift_percentage", "features"
        ).alias("drift"),
        F.struct(
            *CONFUSION_CELLS,
            *THRESHOLD_METRICS,
            F.lit(baseline_f1).alias("baseline_f1"),
            "f1_drop",
            "degraded",
        ).alias("performance"),
        F.struct("should_retrain", "reason", reasons.alias("reasons")).alias(
            "decision"
        ),
    )
    repartitioned = reports.repartition(
        prediction_log.sparkSession.sparkContext.defaultParallelism, *DATE_KEY
    )
    repartitioned.write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic"
    ).partitionBy(*DATE_KEY).json(output_dir)
    return decisions
