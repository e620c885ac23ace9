"""Model performance monitoring: compare logged predictions with observed outcomes."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from propense.functions.classification import HIGH_PROPENSITY_THRESHOLD, is_probability
from propense.functions.numbers import percentage
from propense.functions.periods import truncate_to_day
from propense.operators.ordering import add_row_numbers

# A model is considered degraded when its F1 drops more than this below its baseline.
MAX_F1_DROP = 0.05


def filter_valid_predictions(
    log: DataFrame, extra_cols: Sequence[str | Column] = ()
) -> DataFrame:
    """Return (prediction_id, probability, ``extra_cols``) for log rows with a valid probability, keeping duplicates."""
    return log.filter(is_probability(F.col("probability"))).select(
        "prediction_id", "probability", *extra_cols
    )


def deduplicate_predictions(
    log: DataFrame, extra_cols: Sequence[str | Column] = ()
) -> DataFrame:
    """Deduplicate :func:`filter_valid_predictions`. Rows that share a ``prediction_id`` are assumed to be identical."""
    return filter_valid_predictions(log, extra_cols).distinct()


def attach_outcomes(
    log: DataFrame,
    outcomes: DataFrame,
    extra_cols: Sequence[str | Column] = (),
    positive: str = "yes",
    negative: str = "no",
) -> DataFrame:
    """Return one row per valid prediction, with its outcome as a 0/1 ``target``, or null if none has been reported.

    ``outcomes`` has prediction_id, reported_at and y. The latest report that exactly matches ``positive`` or
    ``negative`` is used, and ties resolve to positive. Deduplication, report selection and the join are a single
    aggregation over the union of both tables: it shuffles once, pre-aggregates hot keys before the shuffle, and runs
    unchanged on streams.
    """
    predictions = filter_valid_predictions(log, extra_cols)
    reports = outcomes.filter(F.col("y").isin(positive, negative)).select(
        "prediction_id",
        F.when(F.col("y") == positive, F.col("reported_at")).alias("positive_at"),
        F.when(F.col("y") == negative, F.col("reported_at")).alias("negative_at"),
    )
    events = predictions.unionByName(reports, allowMissingColumns=True)
    merged = events.groupBy("prediction_id").agg(
        *[F.max(name).alias(name) for name in events.columns[1:]]
    )
    last_reported_at = F.greatest("positive_at", "negative_at")
    target = F.when(F.col("positive_at") == last_reported_at, 1).when(
        last_reported_at.isNotNull(), 0
    )
    return merged.filter(F.col("probability").isNotNull()).select(
        *predictions.columns, target.alias("target")
    )


def get_labelled_predictions(
    log: DataFrame,
    outcomes: DataFrame,
    extra_cols: Sequence[str | Column] = (),
    positive: str = "yes",
    negative: str = "no",
) -> DataFrame:
    """Return the predictions from :func:`attach_outcomes` that have an outcome."""
    return attach_outcomes(log, outcomes, extra_cols, positive, negative).filter(
        F.col("target").isNotNull()
    )


def get_outcome_history(
    log: DataFrame, outcomes: DataFrame, positive: str = "yes", negative: str = "no"
) -> DataFrame:
    """Return (prediction_id, known_on, probability, target) for each day on which a prediction received a label.

    A label is known once the prediction is scored and its outcome is reported. A correction takes effect on the day it
    is reported and does not change earlier days.
    """
    reports = outcomes.filter(F.col("y").isin(positive, negative))
    report = F.struct(
        "reported_at", (F.col("y") == positive).cast("int").alias("target")
    )
    daily = reports.groupBy(
        "prediction_id", truncate_to_day("reported_at").alias("day")
    ).agg(F.max(report).alias("report"))
    return (
        daily.join(deduplicate_predictions(log, ["scored_at"]), "prediction_id")
        .groupBy(
            "prediction_id",
            F.greatest("day", truncate_to_day("scored_at")).alias("known_on"),
            "probability",
        )
        .agg(F.max("report")["target"].alias("target"))
    )


def add_degradation_metrics(
    df: DataFrame,
    baseline_f1: Column,
    current_f1: Column,
    max_drop: float = MAX_F1_DROP,
) -> DataFrame:
    """Add f1_drop, drop_percentage and a degraded flag, which is false when either F1 score is null."""
    f1_drop = baseline_f1 - current_f1
    return df.withColumns(
        {
            "f1_drop": f1_drop,
            "drop_percentage": percentage(f1_drop, baseline_f1),
            "degraded": F.coalesce(f1_drop > max_drop, F.lit(False)),
        }
    )


def build_call_list(
    log: DataFrame, min_probability: float = HIGH_PROPENSITY_THRESHOLD
) -> DataFrame:
    """Rank customers whose latest probability is at least ``min_probability`` by scoring branch, highest first."""
    valid_df = log.filter(
        F.col("customer_id").isNotNull() & is_probability(F.col("probability"))
    )
    latest_df = valid_df.groupBy("customer_id").agg(
        F.max(F.struct("scored_at", "prediction_id", "branch_id", "probability")).alias(
            "latest"
        )
    )
    eligible_df = (
        latest_df.select(
            "customer_id",
            "latest.prediction_id",
            "latest.branch_id",
            "latest.probability",
        )
        .filter(F.col("probability") >= min_probability)
        .withColumn("descending", -F.col("probability"))
    )
    return add_row_numbers(
        eligible_df, ["branch_id"], ["descending", "customer_id"], "call_rank"
    ).drop("descending")
