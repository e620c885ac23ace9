"""Prediction lineage: which model version made each logged prediction, and whether a newer one was published by then."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from propense.functions.periods import truncate_to_day
from propense.models.registry import NOT_PUSHED, run_is_accepted, version_name
from propense.operators.joins import broadcast_if_small
from propense.operators.ordering import add_row_numbers, add_running_totals
from propense.sources.tables import write_table


def run_lineage(prediction_log: DataFrame, runs: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at ``path`` with one row per prediction, and return it. Accepted runs count as published.

    ``status`` is the first match among ``unknown`` (the run is not listed), ``rejected``, ``early`` (scored before the
    run finished), ``current`` (the run was the latest published) and ``stale`` (``runs_behind`` newer runs existed).

    The latest run is found without a range join or a sort of the log: each prediction is joined by day to a calendar
    that holds that day's release times and the number of earlier releases.
    """
    accepted_runs = runs.filter(run_is_accepted()).select("run_id", "finished_at")
    published_runs = add_row_numbers(
        accepted_runs, [], ["finished_at", "run_id"], "release"
    )
    version = (
        F.when(run_is_accepted(), version_name())
        .otherwise(NOT_PUSHED)
        .alias("model_version")
    )
    models_df = runs.select(
        "run_id", "finished_at", "model_name", "hyperparameters", version
    )
    models_df = models_df.join(published_runs.drop("finished_at"), "run_id", "left")
    latest_runs = published_runs.select(
        F.col("release").alias("latest"), F.col("run_id").alias("latest_run_id")
    )

    same_day_release_count = F.size(
        F.filter("release_times", lambda released_at: released_at <= F.col("scored_at"))
    )
    runs_behind = F.col("latest") - F.col("release")
    status = (
        F.when(F.col("finished_at").isNull(), "unknown")
        .when(runs_behind.isNull(), "rejected")
        .when(runs_behind < 0, "early")
        .when(runs_behind == 0, "current")
        .otherwise("stale")
    )
    predictions_df = prediction_log.select(
        "prediction_id", "scored_at", "run_id"
    ).distinct()
    lineage_df = (
        predictions_df.join(
            broadcast_if_small(_build_release_calendar(prediction_log, accepted_runs)),
            truncate_to_day("scored_at") == F.col("day"),
            "left",
        )
        .withColumn("latest", F.col("releases_before") + same_day_release_count)
        .join(broadcast_if_small(latest_runs), "latest", "left")
        .join(broadcast_if_small(models_df), "run_id", "left")
        .withColumns(
            {"status": status, "runs_behind": F.when(runs_behind >= 0, runs_behind)}
        )
    )
    lineage_columns = [
        "model_name",
        "hyperparameters",
        "model_version",
        "latest_run_id",
        "status",
        "runs_behind",
    ]
    return write_table(
        lineage_df.select(*predictions_df.columns, *lineage_columns), path
    )


def _build_release_calendar(
    prediction_log: DataFrame, accepted_runs: DataFrame
) -> DataFrame:
    """Return (day, release_times, releases_before) for each day with a prediction or a published run."""
    releases_df = accepted_runs.select(
        truncate_to_day("finished_at").alias("day"), "finished_at"
    )
    events_df = (
        prediction_log.select(truncate_to_day("scored_at").alias("day"))
        .distinct()
        .unionByName(releases_df, allowMissingColumns=True)
    )
    daily_df = events_df.groupBy("day").agg(
        F.collect_list("finished_at").alias("release_times")
    )
    totals_df = add_running_totals(
        daily_df.withColumn("releases", F.size("release_times")),
        [],
        ["day"],
        ["releases"],
    )
    return totals_df.select("day", "release_times", "releases_before")
