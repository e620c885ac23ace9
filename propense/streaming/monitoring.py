"""Streaming jobs that incrementally update daily and hourly monitoring metrics.

Late data always counts toward its event-time period, so these jobs set no watermark.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from propense.contacts import CONTACTS_LAYOUT
from propense.functions.classification import (
    confidence_tier,
    confusion_cells,
    is_probability,
    predicts_positive,
)
from propense.functions.periods import truncate_to_day, truncate_to_hour
from propense.layout import TableLayout
from propense.operators.drift import drift_summary, ks_test
from propense.operators.evaluation import with_metrics
from propense.operators.frequencies import value_counts
from propense.operators.performance import filter_valid_predictions
from propense.operators.validation import fails_if, violation_counts
from propense.plans.monitoring import DATE_KEY, daily_value_counts
from propense.rules import TableRules
from propense.sources.workspace import checkpoint
from propense.streaming.batches import StreamFolder, StreamJob, deduplicate_stream


def start_rule_violations(
    contacts_df: DataFrame,
    rules: TableRules,
    folder: StreamFolder,
    layout: TableLayout = CONTACTS_LAYOUT,
) -> StreamJob:
    """Maintain daily null and rule violation counts per column. The state is one row of counters per date."""
    dated_df = contacts_df.withColumn("report_date", truncate_to_day("observed_at"))
    violation_count = F.col("below_min") + F.col("above_max") + F.col("not_allowed")
    counts_df = violation_counts(
        dated_df, rules.for_columns(layout.fields), DATE_KEY
    ).select(
        *DATE_KEY,
        "column_name",
        "row_count",
        "null_count",
        violation_count.alias("violation_count"),
        fails_if(F.col("null_count") + violation_count > 0).alias("status"),
    )
    table = folder.summary("violations", [*DATE_KEY, "column_name"])
    return folder.start(counts_df, table.replace, table.current)


def start_daily_drift(
    contacts_df: DataFrame,
    baseline_df: DataFrame,
    folder: StreamFolder,
    layout: TableLayout = CONTACTS_LAYOUT,
) -> StreamJob:
    """Maintain a daily drift summary, computed over all rows received so far for each date.

    Only per-date frequency tables are stored, not raw rows. Each batch merges its counts into those of the affected
    dates and reruns their KS tests. A date's summary records the ID of the batch that wrote its latest counts.
    """
    baseline_counts_df = checkpoint(value_counts(baseline_df, layout.numeric))
    frequencies_path = f"{folder.root}/frequencies"
    summary_table = folder.summary("summaries", DATE_KEY)

    def merge_previous_counts(new_df: DataFrame, batch_id: int) -> DataFrame:
        affected_partitions = (
            summary_table.after(batch_id - 1)
            .join(new_df, DATE_KEY, "left_semi")
            .select("counted_in", *DATE_KEY)
            .collect()
        )
        paths = [
            f"{frequencies_path}/batch_id={last_batch_id}/date={day}"
            for last_batch_id, day in affected_partitions
        ]
        previous_df = folder.spark.read.schema(new_df.schema).parquet(*paths)
        return (
            new_df.union(previous_df)
            .groupBy(*DATE_KEY, "column_name", "value")
            .agg(F.sum("row_count").alias("row_count"))
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        counts_df = checkpoint(daily_value_counts(batch_df, layout))
        if batch_id > 0:
            counts_df = checkpoint(merge_previous_counts(counts_df, batch_id))
        rebalanced_df = counts_df.withColumn("date", F.col("report_date")).hint(
            "rebalance", "date"
        )
        rebalanced_df.write.mode("overwrite").partitionBy("date").parquet(
            f"{frequencies_path}/batch_id={batch_id}"
        )
        first_feature_df = counts_df.filter(F.col("column_name") == layout.numeric[0])
        row_counts_df = first_feature_df.groupBy(*DATE_KEY).agg(
            F.sum("row_count").alias("row_count")
        )
        summary_df = drift_summary(
            ks_test(baseline_counts_df, counts_df, DATE_KEY),
            len(layout.numeric),
            DATE_KEY,
        )
        summary_table.replace(
            row_counts_df.join(summary_df, DATE_KEY).withColumn(
                "counted_in", F.lit(batch_id)
            ),
            batch_id,
        )

    features_df = contacts_df.select("observed_at", *layout.numeric)
    return folder.start(
        features_df, process_batch, lambda: summary_table.current().drop("counted_in")
    )


def start_performance(
    log_df: DataFrame,
    outcomes_df: DataFrame,
    folder: StreamFolder,
    layout: TableLayout = CONTACTS_LAYOUT,
) -> StreamJob:
    """Maintain daily confusion counts and metrics as predictions, outcomes and corrections arrive in any order.

    For each prediction updated in a batch, the state provides its previous and current outcome. The previous outcome
    is retracted from the counts and the current one is added, so only the counts need to be reread.
    """
    counts_table = folder.summary("counts", DATE_KEY)
    current, previous = (
        confusion_cells(F.col(target_col), F.col("probability"))
        for target_col in ("target", "earlier_target")
    )
    deltas = [
        (_as_indicator(current[cell]) - _as_indicator(previous[cell])).alias(cell)
        for cell in current
    ]

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        counts_table.add(batch_df.select(*DATE_KEY, *deltas), batch_id)

    return folder.start(
        _get_outcome_updates(log_df, outcomes_df, layout),
        process_batch,
        lambda: with_metrics(counts_table.current()),
    )


def start_tier_counts(log_df: DataFrame, folder: StreamFolder) -> StreamJob:
    """Maintain hourly prediction counts by confidence tier and predicted class, ignoring duplicate predictions."""
    probability = F.when(is_probability(F.col("probability")), F.col("probability"))
    conditions = {
        "predictions": F.lit(True),
        "failed": probability.isNull(),
        "high_count": confidence_tier(probability) == "High",
        "medium_count": confidence_tier(probability) == "Medium",
        "low_count": confidence_tier(probability) == "Low",
        "predicted_yes": predicts_positive(probability),
    }
    table = folder.summary("tier_counts", ["hour_start"])

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        indicators = [
            _as_indicator(condition).alias(name)
            for name, condition in conditions.items()
        ]
        table.add(
            batch_df.select(
                truncate_to_hour("scored_at").alias("hour_start"), *indicators
            ),
            batch_id,
        )

    return folder.start(
        deduplicate_stream(log_df.select("prediction_id", "scored_at", "probability")),
        process_batch,
        table.current,
    )


def _get_outcome_updates(
    log_df: DataFrame, outcomes_df: DataFrame, layout: TableLayout
) -> DataFrame:
    """Return the labeled predictions updated in each batch, with their ``target`` and ``earlier_target``, if any.

    Every event is tagged with its batch timestamp, so an updated prediction's latest timestamp is the current batch's.
    """
    label = F.col(layout.label)
    batch_time = F.col("stamp")
    target = (label == layout.positive).cast("int").alias("target")
    valid_outcomes_df = outcomes_df.filter(label.isin(layout.positive, layout.negative))
    reports_df = valid_outcomes_df.select("prediction_id", "reported_at", target)
    predictions_df = filter_valid_predictions(
        log_df, [truncate_to_day("scored_at").alias("report_date")]
    )
    events_df = predictions_df.unionByName(
        reports_df, allowMissingColumns=True
    ).withColumn("stamp", F.current_timestamp())
    state_df = events_df.groupBy("prediction_id").agg(
        *[F.max(name).alias(name) for name in ("probability", "report_date", "stamp")],
        F.min(F.when(F.col("probability").isNotNull(), batch_time)).alias(
            "scored_stamp"
        ),
        F.collect_set(
            F.when(
                F.col("target").isNotNull(), F.struct("reported_at", "target", "stamp")
            )
        ).alias("reports"),
    )
    previous_reports = F.filter(
        "reports",
        lambda report: F.greatest(report["stamp"], "scored_stamp") < batch_time,
    )
    targets = {
        "target": F.array_max("reports")["target"],
        "earlier_target": F.array_max(previous_reports)["target"],
    }
    return (
        state_df.withColumns(targets)
        .dropna(subset=["probability", "target"])
        .select(*DATE_KEY, "probability", *targets)
    )


def _as_indicator(condition: Column) -> Column:
    return F.when(condition, 1).otherwise(0)
