"""Closed-loop monitoring: retrain on drift or degradation, publish the model if accepted, and continue monitoring."""

from collections.abc import Iterator
from dataclasses import dataclass
from datetime import date, datetime, time, timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from propense.concurrency import run_concurrently
from propense.contacts import CONTACTS_LAYOUT
from propense.functions.periods import truncate_to_day
from propense.functions.reshaping import named
from propense.layout import TableLayout
from propense.models.registry import PublishedModel
from propense.models.spec import TrainingSpec
from propense.operators.drift import ks_test
from propense.operators.encoding import Vocabulary
from propense.operators.evaluation import binary_metrics
from propense.operators.frequencies import value_counts
from propense.operators.performance import get_outcome_history
from propense.operators.validation import split_by_faults
from propense.plans.monitoring import (
    BASELINE_F1,
    DATE_KEY,
    daily_value_counts,
    retraining_decisions,
)
from propense.plans.project import Project
from propense.plans.retraining import TrainingRun
from propense.plans.training import load_trained
from propense.rules import TableRules
from propense.sources.tables import (
    collect_as_dicts,
    compute_fingerprint,
    create_local_df,
    write_table,
)
from propense.sources.workspace import checkpoint

WINDOW_DAYS = 7
COOLDOWN_DAYS = 7

_JOURNAL_SCHEMA = """
    report_date date, drifted_features int, f1_score double, expected_f1 double, reason string, action string,
    training_rows bigint, test_f1 double, test_roc_auc double, serving_version string
"""


@dataclass(frozen=True)
class RetrainingLoop:
    """Replays ``contacts`` (with a ``key``, observed_at and arrived_at) and reported outcomes day by day.

    Each day is evaluated only on data available by its end: drift on that day's contacts that had arrived, and F1 on
    the labels received. Until the loop publishes a model, F1 comes from the outcomes of logged predictions and is
    compared with ``baseline_f1``. After that, the new model scores each day's contacts and is compared with its own
    test F1, and its training table becomes the drift baseline, so issues already addressed stop triggering retraining.

    Retraining uses the valid contacts of the last ``window_days`` days and is skipped during a cooldown of
    ``rest_days`` after the previous attempt. Calling :meth:`run` again with more days trains only for the new days.
    """

    contacts: DataFrame
    log: DataFrame
    outcomes: DataFrame
    rules: TableRules
    spec: TrainingSpec
    project: Project
    key: str = "contact_id"
    layout: TableLayout = CONTACTS_LAYOUT
    baseline_f1: float = BASELINE_F1
    window_days: int = WINDOW_DAYS
    rest_days: int = COOLDOWN_DAYS

    def run(self, baseline: DataFrame) -> DataFrame:
        """Write and return the journal.

        Each day's ``action`` is ``none``, ``resting`` (in cooldown), ``invalid_data``, ``rejected`` or ``published``.
        """
        layout = self.layout
        on_time_df = self.contacts.filter(
            truncate_to_day("arrived_at") <= truncate_to_day("observed_at")
        )
        daily_counts_df = checkpoint(daily_value_counts(on_time_df, layout))
        last_date = daily_counts_df.agg(F.max("report_date")).first()[0]

        def filter_after(df: DataFrame, after: date | None) -> DataFrame:
            return df if after is None else df.filter(F.col("report_date") > after)

        def compute_drift(reference_df: DataFrame, after: date | None) -> DataFrame:
            return checkpoint(
                ks_test(
                    value_counts(reference_df, layout.numeric),
                    filter_after(daily_counts_df, after),
                    DATE_KEY,
                )
            )

        def collect_decisions(
            drift_df: DataFrame, metrics_df: DataFrame, expected_f1: float
        ) -> Iterator[dict]:
            decisions_df = retraining_decisions(
                drift_df, metrics_df, len(layout.numeric), expected_f1
            )
            return iter(
                collect_as_dicts(
                    decisions_df.withColumn("expected_f1", F.lit(expected_f1)).orderBy(
                        "report_date"
                    )
                )
            )

        def monitor_model(
            drift_df: DataFrame, scored_df: DataFrame, expected_f1: float, after: date
        ) -> Iterator[dict]:
            # Score days lazily as the loop reaches them, since the next model would have to score them again.
            for date_range in _doubling_date_ranges(
                after, last_date or after, self.rest_days
            ):
                in_range = F.col("report_date").between(*date_range)
                yield from collect_decisions(
                    drift_df.filter(in_range),
                    binary_metrics(scored_df.filter(in_range), DATE_KEY),
                    expected_f1,
                )

        outcomes_df = self.outcomes.withColumnRenamed(layout.label, "y")
        history_df = get_outcome_history(
            self.log, outcomes_df, layout.positive, layout.negative
        )
        logged_metrics_df = binary_metrics(
            history_df.withColumnRenamed("known_on", "report_date"), DATE_KEY
        )
        drift_and_metrics = run_concurrently(
            self.project.spark,
            partial(compute_drift, baseline, None),
            partial(checkpoint, logged_metrics_df),
        )
        pending_decisions = collect_decisions(*drift_and_metrics, self.baseline_f1)
        # Record the serving model on the first run, since reruns would find the loop's own models in the registry.
        initial_model = self.project.run("loop").once(
            "start", lambda: self.project.registry.latest() or {}
        )
        journal = []
        last_attempt_date = None
        serving_version = initial_model.get("model_version")
        while decision := next(pending_decisions, None):
            report_date = decision["report_date"]
            if not decision["should_retrain"]:
                decision["action"] = "none"
            elif (
                last_attempt_date
                and (report_date - last_attempt_date).days < self.rest_days
            ):
                decision["action"] = "resting"
            else:
                training_run = self._attempt(report_date)
                last_attempt_date = report_date
                # Drift against the new training table needs no model, so compute it concurrently with training.
                tasks = training_run.complete, partial(
                    compute_drift, training_run.table, report_date
                )
                summary, drift_df = run_concurrently(self.project.spark, *tasks)
                decision |= _summarize_retraining(summary)
                if summary["published"]:
                    serving_version = summary["model_version"]
                    pending_decisions = monitor_model(
                        drift_df,
                        self._scored_by(training_run, serving_version, on_time_df),
                        summary["f1_score"],
                        report_date,
                    )
            journal.append(decision | {"serving_version": serving_version})
        return write_table(
            create_local_df(self.project.spark, journal, _JOURNAL_SCHEMA),
            f"{self.project.root}/journal",
        )

    def _attempt(self, report_date: date) -> TrainingRun:
        in_window = truncate_to_day("observed_at").between(
            report_date - timedelta(days=self.window_days - 1), report_date
        )
        valid_df = self._sound_rows(
            self.contacts.filter(
                in_window & (truncate_to_day("arrived_at") <= report_date)
            ),
            by=[],
        )
        inputs = compute_fingerprint(valid_df), self.rules, self.spec.as_document()
        run_folder = self.project.run(f"triggered-{report_date}").on_inputs(*inputs)
        run_folder.once(
            "gather",
            lambda: {
                "row_count": write_table(valid_df, run_folder.clean_table).count()
            },
        )
        as_of = datetime.combine(report_date, time(23, 59)) + timedelta(
            seconds=run_folder.revision
        )
        clean_df = run_folder.spark.read.parquet(run_folder.clean_table)
        return TrainingRun(
            clean_df,
            self.key,
            self.rules,
            self.spec,
            run_folder,
            self.layout,
            as_of=as_of,
        )

    def _scored_by(
        self, training_run: TrainingRun, version: str, contacts: DataFrame
    ) -> DataFrame:
        """Score each day's valid, encodable contacts with the run's model, adding target and predicted probability."""
        run_folder = training_run.folder
        model = PublishedModel(
            version,
            load_trained(run_folder)[1],
            Vocabulary.load(run_folder.spark, run_folder.vocabulary),
        )
        daily_df = self._sound_rows(
            contacts.withColumn("report_date", truncate_to_day("observed_at")),
            by=DATE_KEY,
        )
        return model.classifier.score(
            model.encode(daily_df.select("*", self.layout.target())).dropna()
        )

    def _sound_rows(self, contacts: DataFrame, by: list[str]) -> DataFrame:
        """Deduplicate to the latest valid record for each contact within each ``by`` group."""
        valid_df, _ = split_by_faults(
            contacts, self.rules.for_columns(self.layout.fields)
        )
        latest_record = F.max(
            F.struct("arrived_at", *map(named, self.layout.fields))
        ).alias("latest")
        latest_df = valid_df.groupBy(*by, self.key).agg(latest_record)
        return latest_df.select(*by, self.key, "latest.*").drop("arrived_at").dropna()


def _doubling_date_ranges(
    after: date, last_date: date, days: int
) -> Iterator[tuple[date, date]]:
    """Yield inclusive (start, end) ranges up to ``last_date``, starting at length ``days`` and doubling each time."""
    while after < last_date:
        days = min(max(days, 1), (last_date - after).days)
        yield after + timedelta(days=1), (after := after + timedelta(days=days))
        days *= 2


def _summarize_retraining(summary: dict) -> dict:
    return {
        "action": (
            "published"
            if summary["published"]
            else "rejected" if summary["trained"] else "invalid_data"
        ),
        "training_rows": summary["input_rows"],
        "test_f1": summary.get("f1_score"),
        "test_roc_auc": summary.get("roc_auc"),
    }
