"""Data drift, data quality and model performance monitoring queries."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from propense.contacts import CONTACTS_LAYOUT
from propense.functions.classification import CONFUSION_CELLS
from propense.functions.numbers import nan_to_null
from propense.functions.p_values import SIGNIFICANCE_LEVEL
from propense.functions.periods import truncate_to_day, truncate_to_week
from propense.functions.reshaping import total
from propense.operators import drift, evaluation, quality
from propense.operators.frequencies import value_counts
from propense.operators.performance import (
    filter_valid_predictions,
    deduplicate_predictions,
    get_labelled_predictions,
    add_degradation_metrics,
)
from propense.plans.monitoring import DATE_KEY, daily_value_counts, run_monitoring
from propense.queries.inputs import load
from propense.sources.workspace import checkpoint, new_work_folder

_BRANCH, _WEEK = ["branch_id"], ["week_start"]


def monitoring_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the monitoring job and return daily drift, F1 score and the retraining decision."""
    history, recent = _load_history_and_recent(spark, data_dir)
    prediction_log = load(spark, data_dir, "prediction_log")
    outcomes = load(spark, data_dir, "outcomes")
    return run_monitoring(
        history, recent, prediction_log, outcomes, new_work_folder(spark, "monitoring")
    ).select(
        *DATE_KEY,
        "drifted_features",
        "drift_percentage",
        "f1_score",
        "degraded",
        "should_retrain",
        "reason",
    )


def table_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a Kolmogorov-Smirnov test per numeric feature, comparing all recent contacts with the historical baseline."""
    counts = [
        value_counts(df, CONTACTS_LAYOUT.numeric)
        for df in _load_history_and_recent(spark, data_dir)
    ]
    return drift.ks_test(*counts).withColumnRenamed("column_name", "feature")


def ks_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a Kolmogorov-Smirnov test per day and numeric feature against the historical baseline."""
    history, recent = _load_history_and_recent(spark, data_dir)
    ks_results = drift.ks_test(
        value_counts(history, CONTACTS_LAYOUT.numeric),
        daily_value_counts(recent),
        DATE_KEY,
    )
    return ks_results.withColumnRenamed("column_name", "feature")


def branch_drift_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise numeric feature drift per branch, using each branch's own history as the baseline."""
    counts = [
        value_counts(df, CONTACTS_LAYOUT.numeric, _BRANCH)
        for df in _load_contacts_with_branch(spark, data_dir)
    ]
    return drift.drift_summary(
        drift.ks_test(*counts, _BRANCH), len(CONTACTS_LAYOUT.numeric), _BRANCH
    ).drop("max_statistic")


def drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each field's weekly distance from the historical baseline, including categorical fields and the label."""
    history, recent = _load_history_and_recent(spark, data_dir)
    recent_with_week = recent.withColumn("week_start", truncate_to_week("observed_at"))
    report = drift.drift_report(
        history, recent_with_week, CONTACTS_LAYOUT.fields, _WEEK, max_tested_baseline=0
    )
    return report.withColumnRenamed("score", "distance")


def branch_category_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test each branch's categorical features and label for drift against that branch's own history."""
    columns = [*CONTACTS_LAYOUT.categorical, CONTACTS_LAYOUT.label]
    counts = [
        checkpoint(value_counts(df, columns, _BRANCH))
        for df in _load_contacts_with_branch(spark, data_dir)
    ]
    return (
        drift.compare_categories(*counts, _BRANCH)
        .filter((F.col("baseline_count") > 0) & (F.col("current_count") > 0))
        .select(*_BRANCH, "column_name", "categories", "test_name", "p_value")
        .withColumn("drifted", F.col("p_value") < SIGNIFICANCE_LEVEL)
    )


def branch_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report drift per branch and field, using statistical tests for small baselines and distances for large ones."""
    return drift.drift_report(
        *_load_contacts_with_branch(spark, data_dir), CONTACTS_LAYOUT.fields, _BRANCH
    )


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each field's null count, distinct count, mode and numeric range for historical and recent contacts."""
    history, recent = (
        df.select(*CONTACTS_LAYOUT.fields)
        for df in _load_history_and_recent(spark, data_dir)
    )
    return quality.union_reports(
        quality.column_quality, baseline=history, current=recent
    )


def quality_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate rows, nulls, and constant or empty columns in historical and recent contacts."""
    history, recent = (
        df.select(*CONTACTS_LAYOUT.fields)
        for df in _load_history_and_recent(spark, data_dir)
    )
    return quality.union_reports(
        quality.table_quality, baseline=history, current=recent
    )


def track_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute classification metrics for labelled production predictions by territory and week."""
    labelled_predictions = _load_labelled_predictions(
        spark, data_dir, "branch_id", truncate_to_week("scored_at").alias("week_start")
    )
    # Pre-aggregate to one row per branch and week so that high-volume branches do not skew the join.
    counts = (
        evaluation.confusion_counts(labelled_predictions, [*_BRANCH, *_WEEK])
        .join(load(spark, data_dir, "branches"), _BRANCH, "left")
        .groupBy("territory", *_WEEK)
        .agg(*[F.sum(cell).alias(cell) for cell in CONFUSION_CELLS])
    )
    return evaluation.with_metrics(counts)


def performance_degradation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each served model's daily F1 score with the test F1 score from its training run."""
    labelled_predictions = _load_labelled_predictions(
        spark, data_dir, "run_id", truncate_to_day("scored_at").alias("report_date")
    )
    daily_metrics = evaluation.binary_metrics(
        labelled_predictions, ["run_id", *DATE_KEY]
    )
    f1_comparison = daily_metrics.join(
        load(spark, data_dir, "training_runs"), "run_id", "left"
    ).select(
        "run_id",
        *DATE_KEY,
        total(map(F.col, CONFUSION_CELLS)).alias("pairs"),
        nan_to_null(F.col("test_metrics.f1_score")).alias("baseline_f1"),
        F.col("f1_score").alias("current_f1"),
    )
    return add_degradation_metrics(
        f1_comparison, F.col("baseline_f1"), F.col("current_f1")
    )


def live_acceptance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each served model still meets the acceptance thresholds on production outcomes."""
    metrics = evaluation.ThresholdCurve(
        _load_labelled_predictions(spark, data_dir, "run_id"), ["run_id"]
    ).metrics()
    positives = F.col("tp") + F.col("fn")
    negatives = F.col("fp") + F.col("tn")
    return metrics.select(
        "run_id",
        positives.alias("positives"),
        negatives.alias("negatives"),
        "f1_score",
        "roc_auc",
        "accepted",
    )


def prediction_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count positive and negative predictions per served model and day."""
    prediction_log = load(spark, data_dir, "prediction_log")
    predictions = deduplicate_predictions(
        prediction_log, ["run_id", truncate_to_day("scored_at").alias("report_date")]
    )
    return evaluation.prediction_distribution(predictions, ["run_id", *DATE_KEY])


def score_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a Kolmogorov-Smirnov test of each later week's probabilities against the first week's. Requires no labels."""
    first_week, later_weeks = _split_first_and_later_weeks(spark, data_dir)
    counts = value_counts(first_week, ["probability"]), value_counts(
        later_weeks, ["probability"], _WEEK
    )
    return drift.ks_test(*counts, _WEEK).drop("column_name")


def approx_score_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the KS statistic of each later day's probabilities against the first week's, using sketches."""
    return drift.approx_ks_statistics(
        *_split_first_and_later_weeks(spark, data_dir), "probability", DATE_KEY
    )


def _load_history_and_recent(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return load(spark, data_dir, "contact_history"), load(
        spark, data_dir, "recent_contacts"
    )


def _load_contacts_with_branch(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return [
        df.filter(F.col("branch_id").isNotNull())
        for df in _load_history_and_recent(spark, data_dir)
    ]


def _load_labelled_predictions(
    spark: SparkSession, data_dir: str, *passthrough_cols: str | Column
) -> DataFrame:
    return get_labelled_predictions(
        load(spark, data_dir, "prediction_log"),
        load(spark, data_dir, "outcomes"),
        passthrough_cols,
    )


def _split_first_and_later_weeks(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    prediction_log = load(spark, data_dir, "prediction_log")
    min_scored_at_df = filter_valid_predictions(prediction_log, ["scored_at"]).agg(
        F.min("scored_at").alias("scored_at")
    )
    second_week_start = min_scored_at_df.select(
        F.date_add(truncate_to_week("scored_at"), 7)
    ).first()[0]
    in_first_week = F.col("scored_at") < F.lit(second_week_start).cast("timestamp_ntz")
    period_cols = [
        truncate_to_week("scored_at").alias("week_start"),
        truncate_to_day("scored_at").alias("report_date"),
    ]
    return deduplicate_predictions(
        prediction_log.filter(in_first_week)
    ), deduplicate_predictions(prediction_log.filter(~in_first_week), period_cols)
