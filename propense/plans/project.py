"""Directory layout for project and run artifacts."""

import hashlib
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from propense.models.registry import ModelRegistry
from propense.models.spec import PRODUCTION_SPEC, TrainingSpec
from propense.sources.baseline import BaselineStore
from propense.sources.documents import exists, read_document, write_document


class StaleStage(RuntimeError):
    """Raised when a stage's output is stale because an upstream stage of the same run was rerun."""


@dataclass(frozen=True)
class Project:
    """Root directory for one model's experiment, drift baseline, registry, and per-run artifacts and records."""

    spark: SparkSession
    root: str

    @property
    def baseline(self) -> BaselineStore:
        return BaselineStore(self.spark, f"{self.root}/baseline")

    @property
    def registry(self) -> ModelRegistry:
        return ModelRegistry(self.spark, f"{self.root}/registry")

    @property
    def experiment(self) -> str:
        return f"{self.root}/experiment"

    @property
    def spec_path(self) -> str:
        return f"{self.experiment}/spec.json"

    def spec(self) -> TrainingSpec:
        """Load the spec saved by the project's experiment, falling back to the production default if there is none."""
        return (
            TrainingSpec.load(self.spark, self.spec_path)
            if exists(self.spark, self.spec_path)
            else PRODUCTION_SPEC
        )

    def run(self, name: str) -> "RunFolder":
        return RunFolder(self, name)

    def training_runs(self) -> DataFrame:
        """Return one record per trained model, whether or not it was published."""
        return self.spark.read.option("recursiveFileLookup", True).parquet(
            f"{self.root}/training_runs"
        )


class RunFolder:
    """Paths of the artifacts passed between the stages of one run."""

    def __init__(self, project: Project, name: str, revision: int = 0):
        self.project = project
        self.spark = project.spark
        self.name = name
        self.revision = revision
        self.root = f"{project.root}/runs/{name}"
        self.clean_table = f"{self.root}/ingest/clean"
        self.ingest_metadata = f"{self.root}/ingest/metadata.json"
        self.validation = f"{self.root}/validation"
        self.train_files = f"{self.root}/prepared/train"
        self.test_files = f"{self.root}/prepared/test"
        self.vocabulary = f"{self.root}/prepared/vocabulary"
        self.preparation_report = f"{self.root}/prepared/report.json"
        self.model = f"{self.root}/model"
        self.record = f"{project.root}/training_runs/{name}"
        self.evaluation = f"{self.root}/evaluation"
        self.decision = f"{self.evaluation}/decision.json"
        self.push_report = f"{self.root}/push_report"
        self.summary = f"{self.root}/summary.json"

    def on_inputs(self, *inputs: object) -> "RunFolder":
        """Return this run's revision for ``inputs``, hashed by ``repr``. Changed inputs invalidate all completed stages."""
        path = f"{self.root}/inputs.json"
        digest = hashlib.sha256(repr(inputs).encode()).hexdigest()
        state = (
            read_document(self.spark, path)
            if exists(self.spark, path)
            else {"digest": None, "revision": -1}
        )
        if state["digest"] != digest:
            write_document(
                self.spark,
                path,
                state := {"digest": digest, "revision": state["revision"] + 1},
            )
        return RunFolder(self.project, self.name, state["revision"])

    def once(self, stage: str, stage_fn: Callable[[], dict]) -> dict:
        """Run a stage unless it has already completed for this revision, and return its stored result."""
        marker_path = f"{self.root}/finished/{self.revision}/{stage}.json"
        if not exists(self.spark, marker_path):
            write_document(self.spark, marker_path, stage_fn())
        return read_document(self.spark, marker_path)
