"""Command-line interface: ``python -m propense <job> --project <folder> ...`` runs a job and prints its result as JSON.

The exit code is 0 on success, 2 if an input is missing or invalid, and 3 if a quality gate failed (validation failed or
no model was accepted). Any other code indicates a crash, after which the job can be rerun.
"""

import argparse
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import UTC, date, datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from propense.contacts import METADATA_COLUMNS, CONTACTS_LAYOUT, STREAM_SCHEMAS
from propense.models.registry import NothingPublished
from propense.models.spec import TrainingSpec
from propense.operators.validation import FAIL
from propense.plans.challenge import run_challenge
from propense.plans.closed_loop import COOLDOWN_DAYS, WINDOW_DAYS, RetrainingLoop
from propense.plans.evaluation import evaluate_saved_model
from propense.plans.experiment import run_experiment
from propense.plans.ingest import run_ingest
from propense.plans.lineage import run_lineage
from propense.plans.monitoring import BASELINE_F1, run_monitoring
from propense.plans.project import Project, RunFolder, StaleStage
from propense.plans.publishing import publish_trained_model, registry_report
from propense.plans.retraining import DailyRetraining, TrainingRun
from propense.plans.scoring import run_batch_scoring
from propense.plans.training import run_training
from propense.plans.transformation import run_transformation
from propense.plans.validation import run_quarantine, run_validation
from propense.rules import TableRules
from propense.session import build_session
from propense.sources.documents import read_document
from propense.sources.tables import collect_as_dicts, read_table
from propense.sources.text import read_lines, scan_text
from propense.streaming.batches import (
    StreamFolder,
    StreamJob,
    read_stream,
    stream_reader,
)
from propense.streaming.ingest import start_ingest
from propense.streaming.monitoring import (
    start_daily_drift,
    start_performance,
    start_rule_violations,
    start_tier_counts,
)
from propense.streaming.scoring import start_scoring

BAD_INPUT, GATE_CLOSED = 2, 3

OPTIONS: dict[str, dict[str, Any]] = {
    "project": {
        "required": True,
        "help": "folder for the baseline, the registry, runs and reports",
    },
    "run": {
        "default": "current",
        "help": "name of the run whose stages hand files to each other",
    },
    "resume": {
        "help": "name of an interrupted run to finish, instead of starting a new one"
    },
    "lines": {
        "required": True,
        "help": "folder of delivered text files, or a Parquet table of their lines",
    },
    "lines_format": {"choices": ["text", "parquet"], "default": "text"},
    "table": {
        "help": "clean table of contacts; by default the one that the run ingested"
    },
    "key": {"default": "line_id", "help": "the table's unique id column"},
    "contacts": {"required": True, "help": "production contacts, with observed_at"},
    "baseline": {
        "help": "table to measure drift against; by default the project's baseline"
    },
    "format": {
        "choices": ["parquet", "csv"],
        "default": "parquet",
        "help": "format of the tables of contacts",
    },
    "single_line": {
        "action": "store_true",
        "help": "no CSV value holds a line break, so large files may be split",
    },
    "rules": {
        "required": True,
        "help": "column rules, as a Parquet table or a .json document",
    },
    "spec": {
        "help": "JSON training spec; by default the project's experiment's, or else the production default"
    },
    "strict": {
        "action": "store_true",
        "help": "let a validation WARNING stop the run too",
    },
    "date": {
        "type": date.fromisoformat,
        "help": "delivery date to run; by default every date, oldest first",
    },
    "requests": {
        "required": True,
        "help": "Parquet table of request_id and JSON payload",
    },
    "predictions": {"required": True, "help": "Parquet log of predictions"},
    "outcomes": {"required": True, "help": "Parquet table of reported outcomes"},
    "baseline_f1": {
        "type": float,
        "default": BASELINE_F1,
        "help": "the F1 that the served model should keep",
    },
    "window_days": {
        "type": int,
        "default": WINDOW_DAYS,
        "help": "how many days of contacts a retraining learns from",
    },
    "rest_days": {
        "type": int,
        "default": COOLDOWN_DAYS,
        "help": "the fewest days between two retrainings",
    },
    "runs": {
        "help": "Parquet table of training runs; by default the project's own records"
    },
    "files_per_batch": {
        "type": int,
        "help": "the most new files that one batch takes; by default all",
    },
    "interval": {
        "help": "keep running, with a batch this often, such as '1 minute'; by default stop when caught up"
    },
}


@dataclass(frozen=True)
class Call:
    """Builds job inputs from the parsed command-line options."""

    spark: SparkSession
    options: argparse.Namespace

    @property
    def project(self) -> Project:
        return Project(self.spark, self.options.project)

    @property
    def run(self) -> RunFolder:
        return self.project.run(self.options.run)

    def lines(self, delivery_date: date | None = None) -> DataFrame:
        if self.options.lines_format == "text":
            return read_lines(self.spark, self.options.lines, delivery_date)
        return read_table(self.spark, self.options.lines)

    def contacts(self, path: str) -> DataFrame:
        column_types = METADATA_COLUMNS | CONTACTS_LAYOUT.types
        multiline = not self.options.single_line
        return read_table(
            self.spark, path, self.options.format, column_types, multiline
        )

    def table(self) -> DataFrame:
        return (
            self.contacts(self.options.table)
            if self.options.table
            else read_table(self.spark, self.run.clean_table)
        )

    def baseline(self) -> DataFrame:
        return (
            self.contacts(self.options.baseline)
            if self.options.baseline
            else self.project.baseline.read()
        )

    def production(self) -> tuple[DataFrame, DataFrame, DataFrame]:
        predictions, outcomes = (
            read_table(self.spark, path)
            for path in (self.options.predictions, self.options.outcomes)
        )
        return self.contacts(self.options.contacts), predictions, outcomes

    def rules(self) -> TableRules:
        return TableRules.load(self.spark, self.options.rules)

    def spec(self) -> TrainingSpec:
        return (
            TrainingSpec.load(self.spark, self.options.spec)
            if self.options.spec
            else self.project.spec()
        )

    def stream(self, path: str, schema_name: str) -> DataFrame:
        return read_stream(
            self.spark, path, STREAM_SCHEMAS[schema_name], self.options.files_per_batch
        )

    def stream_folder(self) -> StreamFolder:
        return StreamFolder(
            self.spark, f"{self.project.root}/{self.options.job}", self.options.interval
        )


@dataclass(frozen=True)
class Job:
    work: Callable[[Call], Any]
    options: tuple[str, ...]
    passed: Callable[[Any], bool]


JOBS: dict[str, Job] = {}


def job(*options: str, passed: Callable[[Any], bool] = lambda result: True) -> Callable:
    """Register a function as a subcommand with the given options. ``passed`` checks its result to set the exit code."""

    def register(handler: Callable[[Call], Any]) -> Callable[[Call], Any]:
        JOBS[handler.__name__.replace("_", "-")] = Job(
            handler, ("project", *options), passed
        )
        return handler

    return register


_FORMAT_OPTIONS = "format", "single_line"
_TABLE_OPTIONS = "run", "table", *_FORMAT_OPTIONS, "key"
_STREAM_OPTIONS = "files_per_batch", "interval"
_PRODUCTION_OPTIONS = (
    "contacts",
    "baseline",
    *_FORMAT_OPTIONS,
    "predictions",
    "outcomes",
    "baseline_f1",
)


@job("run", "lines", "lines_format")
def ingest(call: Call) -> dict:
    """Parse and clean raw text files into a typed table."""
    return run_ingest(call.lines(), call.options.lines, call.run)


@job(*_TABLE_OPTIONS, "rules", passed=lambda report: report["overall_status"] != FAIL)
def validate(call: Call) -> dict:
    """Validate a table against its rules and the baseline."""
    ignored_cols = [*METADATA_COLUMNS, call.options.key]
    return run_validation(
        call.table(),
        call.rules(),
        call.project.baseline,
        call.run.validation,
        ignore=ignored_cols,
    )


@job("run", "table", *_FORMAT_OPTIONS, "rules")
def quarantine(call: Call) -> dict:
    """Separate rows that violate the rules from valid rows."""
    return {
        "folder": call.run.root,
        "faulty_rows": run_quarantine(
            call.table(), call.rules(), call.run.root
        ).count(),
    }


@job(*_TABLE_OPTIONS, "spec")
def transform(call: Call) -> dict:
    """Encode, split and rebalance a table into training and test files."""
    run_transformation(call.table(), call.options.key, call.spec(), call.run)
    return read_document(call.spark, call.run.preparation_report)


@job("run", "spec")
def train(call: Call) -> dict:
    """Fit, cross-validate and save a model on the run's prepared files."""
    return run_training(call.spec(), call.run)


@job("run", passed=lambda metrics: metrics["accepted"])
def evaluate(call: Call) -> dict:
    """Evaluate the run's saved model and accept or reject it."""
    return evaluate_saved_model(call.run)


@job("run", passed=lambda report: report["published"])
def publish(call: Call) -> dict:
    """Publish the run's model if it was accepted."""
    return publish_trained_model(call.run)


@job(
    *_TABLE_OPTIONS,
    "rules",
    "spec",
    "strict",
    "resume",
    passed=lambda summary: summary["published"],
)
def train_and_publish(call: Call) -> dict:
    """Validate, transform, train, evaluate and publish in a single run."""
    folder = call.project.run(
        call.options.resume or f"{datetime.now(UTC):%Y%m%d-%H%M%S-%f}"
    )
    logging.getLogger(__name__).info(
        "If this run is interrupted, finish it with --resume %s", folder.name
    )
    run = TrainingRun(
        call.table(),
        call.options.key,
        call.rules(),
        call.spec(),
        folder,
        strict=call.options.strict,
    )
    return run.complete()


@job(
    "lines",
    "lines_format",
    "rules",
    "spec",
    "strict",
    "date",
    passed=lambda days: days and days[-1]["published"],
)
def daily(call: Call) -> list[dict]:
    """Run the daily pipeline from ingestion to model publishing, resuming where an earlier attempt stopped."""
    options = call.options
    lines = call.lines(call.options.date)
    pipeline = DailyRetraining(
        lines,
        options.lines,
        call.rules(),
        call.spec(),
        call.project,
        strict=options.strict,
    )
    return [pipeline.run(options.date)] if options.date else pipeline.catch_up()


@job(*_TABLE_OPTIONS, passed=lambda summary: "model_name" in summary)
def experiment(call: Call) -> dict:
    """Compare samplers and models, tune the best candidate, and save it as the project's training spec."""
    return run_experiment(call.table(), call.options.key, call.project.experiment)[
        "summary"
    ]


@job(
    "run",
    "contacts",
    *_FORMAT_OPTIONS,
    "rules",
    "spec",
    passed=lambda report: report[-1]["serving"],
)
def challenge(call: Call) -> list[dict]:
    """Train a challenger on new contacts and promote it only if it beats the served model on the same holdout set."""
    return run_challenge(
        call.contacts(call.options.contacts),
        "contact_id",
        call.rules(),
        call.spec(),
        call.run,
    )


@job()
def versions(call: Call) -> list[dict]:
    """List each date's published model with its sizes, parameters and metrics."""
    return collect_as_dicts(registry_report(call.project.registry).orderBy("run_date"))


@job()
def model_info(call: Call) -> dict:
    """Show the registry entry of the version being served."""
    return call.project.registry.latest_entry()


@job("run", "requests")
def score(call: Call) -> dict:
    """Score JSON requests with the latest published model."""
    folder = f"{call.run.root}/scores"
    run_batch_scoring(
        read_table(call.spark, call.options.requests), call.project.registry, folder
    )
    return {"folder": folder} | read_document(call.spark, f"{folder}/summary.json")


@job(*_PRODUCTION_OPTIONS)
def monitor(call: Call) -> list[dict]:
    """Report each day's drift and performance and whether to retrain."""
    folder = f"{call.project.root}/monitoring"
    report = run_monitoring(
        call.baseline(), *call.production(), folder, call.options.baseline_f1
    )
    return collect_as_dicts(
        report.select("report_date", "drifted_columns", "f1_score", "reason").orderBy(
            "report_date"
        )
    )


@job("predictions", "runs")
def lineage(call: Call) -> dict:
    """Trace every logged prediction to its model version, and count predictions by model freshness status."""
    runs = (
        read_table(call.spark, call.options.runs)
        if call.options.runs
        else call.project.training_runs()
    )
    folder = f"{call.project.root}/lineage"
    lineage_df = run_lineage(
        read_table(call.spark, call.options.predictions), runs, folder
    )
    return {"folder": folder} | dict(lineage_df.groupBy("status").count().collect())


@job(*_PRODUCTION_OPTIONS, "rules", "spec", "window_days", "rest_days")
def retrain_on_drift(call: Call) -> list[dict]:
    """Monitor each day, and retrain and publish on data drift or performance degradation."""
    settings = {
        name: getattr(call.options, name)
        for name in ("baseline_f1", "window_days", "rest_days")
    }
    loop = RetrainingLoop(
        *call.production(), call.rules(), call.spec(), call.project, **settings
    )
    return collect_as_dicts(loop.run(call.baseline()).orderBy("report_date"))


@job("lines", "lines_format", *_STREAM_OPTIONS)
def stream_ingest(call: Call) -> StreamJob:
    """Parse and clean raw files as they arrive."""
    if call.options.lines_format == "text":
        reader = stream_reader(call.spark, call.options.files_per_batch)
        return start_ingest(scan_text(reader, call.options.lines), call.stream_folder())
    return start_ingest(
        call.stream(call.options.lines, "contact_lines"), call.stream_folder()
    )


@job("requests", *_STREAM_OPTIONS)
def stream_score(call: Call) -> StreamJob:
    """Score requests as they arrive."""
    requests = call.stream(call.options.requests, "score_requests")
    return start_scoring(requests, call.project.registry, call.stream_folder())


@job("contacts", "rules", *_STREAM_OPTIONS)
def stream_violations(call: Call) -> StreamJob:
    """Incrementally update rule violation counts per day and column."""
    contacts = call.stream(call.options.contacts, "recent_contacts")
    return start_rule_violations(contacts, call.rules(), call.stream_folder())


@job("contacts", "baseline", *_FORMAT_OPTIONS, *_STREAM_OPTIONS)
def stream_drift(call: Call) -> StreamJob:
    """Incrementally update the daily drift summary."""
    contacts = call.stream(call.options.contacts, "recent_contacts")
    return start_daily_drift(contacts, call.baseline(), call.stream_folder())


@job("predictions", "outcomes", *_STREAM_OPTIONS)
def stream_performance(call: Call) -> StreamJob:
    """Incrementally update daily model metrics."""
    predictions = call.stream(call.options.predictions, "prediction_log")
    return start_performance(
        predictions,
        call.stream(call.options.outcomes, "outcomes"),
        call.stream_folder(),
    )


@job("predictions", *_STREAM_OPTIONS)
def stream_tiers(call: Call) -> StreamJob:
    """Incrementally update hourly counts per confidence tier."""
    return start_tier_counts(
        call.stream(call.options.predictions, "prediction_log"), call.stream_folder()
    )


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="propense", description=__doc__)
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job_spec in JOBS.items():
        subparser = subparsers.add_parser(
            name, help=job_spec.work.__doc__, description=job_spec.work.__doc__
        )
        for option in job_spec.options:
            subparser.add_argument(f"--{option.replace('_', '-')}", **OPTIONS[option])
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    parser = build_parser()
    options = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("propense").setLevel(logging.INFO)
    job_spec = JOBS[options.job]
    call = Call(build_session(f"propense {options.job}"), options)
    try:
        result = job_spec.work(call)
    except (FileNotFoundError, NothingPublished, StaleStage, ValueError) as error:
        parser.exit(BAD_INPUT, f"{parser.prog} {options.job}: {error}\n")
    if isinstance(result, StreamJob):
        result.query.awaitTermination()
        result = {"folder": call.stream_folder().root}
    print(json.dumps(result, indent=2, default=str))
    return 0 if job_spec.passed(result) else GATE_CLOSED
