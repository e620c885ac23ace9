"""Model registry: a table with one entry per version, the model artifacts, and a pointer to the latest version."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from propense.functions.classification import is_accepted
from propense.functions.numbers import mean_and_std, round_half_even
from propense.models.classifier import Classifier
from propense.operators.encoding import Vocabulary
from propense.sources.documents import exists, read_document, write_document

NOT_PUSHED = "not_pushed"


class NothingPublished(LookupError):
    """Raised when the registry has no published model available for scoring."""


@dataclass(frozen=True)
class PublishedModel:
    version: str
    classifier: Classifier
    vocabulary: Vocabulary

    @property
    def coded_features(self) -> list[str]:
        return [
            name
            for name in self.classifier.features
            if name in self.vocabulary.first_codes
        ]

    def encode(self, df: DataFrame) -> DataFrame:
        """Encode categorical features with this model's vocabulary. Unseen categories become null."""
        return self.vocabulary.encode(df, self.coded_features)


def run_is_accepted() -> Column:
    return is_accepted(F.col("test_metrics.f1_score"), F.col("test_metrics.roc_auc"))


def version_name() -> Column:
    """Build a run's version name from its finish time and test F1, e.g. ``v_20250102_013005_f1_0.5400``."""
    timestamp = F.translate(
        F.substring(F.col("finished_at").cast("string"), 1, 19), " -:", "_"
    )
    f1 = round_half_even(F.col("test_metrics.f1_score"), 4)
    return F.format_string("v_%s_f1_%.4f", timestamp, f1)


def push_report(runs: DataFrame) -> DataFrame:
    """Report whether each training run passes the quality gate, its version, and whether it is the latest to pass."""
    accepted = run_is_accepted()
    latest_accepted_run_id = (
        runs.filter(accepted).agg(F.max_by("run_id", _run_sort_key())).scalar()
    )
    mean, std = mean_and_std(F.col("cv_f1_scores"))
    return runs.select(
        "run_id",
        accepted.alias("published"),
        F.when(accepted, version_name()).otherwise(NOT_PUSHED).alias("model_version"),
        F.col("run_id").eqNullSafe(latest_accepted_run_id).alias("is_latest"),
        mean.alias("cv_f1_mean"),
        std.alias("cv_f1_std"),
    )


@dataclass(frozen=True)
class ModelRegistry:
    """File-based registry of published training runs. A run is a row with at least run_id, finished_at and test_metrics.

    Model artifacts are written first, then the entry, and the pointer last, so scoring never reads a partially written
    version. Every step is idempotent.
    """

    spark: SparkSession
    folder: str

    def register(self, runs: DataFrame) -> None:
        """Upsert one entry per version, keeping its latest run in ``runs``, and advance the latest-version pointer."""
        versioned_runs = runs.withColumn("model_version", version_name())
        latest_run = versioned_runs.agg(
            F.max(F.struct("finished_at", "run_id", "model_version"))
        ).first()[0]
        if latest_run is None:
            return
        (
            versioned_runs.groupBy("model_version")
            .agg(F.max_by(F.struct(*runs.columns), _run_sort_key()).alias("run"))
            .select("model_version", "run.*")
            .repartition(self.spark.sparkContext.defaultParallelism, "model_version")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("model_version")
            .parquet(f"{self.folder}/entries")
        )
        pointer = latest_run.asDict() | {
            "finished_at": latest_run.finished_at.isoformat(timespec="microseconds")
        }
        current = self.latest()
        if current is None or (current["finished_at"], current["run_id"]) < (
            pointer["finished_at"],
            pointer["run_id"],
        ):
            write_document(self.spark, self._pointer, pointer)

    def publish(
        self, run: DataFrame, classifier: Classifier, vocabulary: Vocabulary
    ) -> str:
        """Publish a run with its model and encoders, and return its version. The caller must apply the quality gate."""
        version, run_id = run.select(version_name(), "run_id").first()
        current = self.latest()
        if current is None or (current["model_version"], current["run_id"]) != (
            version,
            run_id,
        ):
            classifier.save(self.spark, f"{self._model_folder(version, run_id)}/model")
            vocabulary.save(f"{self._model_folder(version, run_id)}/vocabulary")
            self.register(run)
        return version

    def entries(self) -> DataFrame:
        return self.spark.read.option("mergeSchema", True).parquet(
            f"{self.folder}/entries"
        )

    def latest(self) -> dict | None:
        """Return the model_version, run_id and finished_at of the serving version, or ``None`` if there is none."""
        return (
            read_document(self.spark, self._pointer)
            if exists(self.spark, self._pointer)
            else None
        )

    def latest_entry(self) -> dict:
        """Return the metrics, parameters and shapes of the serving version."""
        version = self._serving()["model_version"]
        return (
            self.entries()
            .filter(F.col("model_version") == version)
            .first()
            .asDict(recursive=True)
        )

    def load_latest(self) -> PublishedModel:
        pointer = self._serving()
        folder = self._model_folder(pointer["model_version"], pointer["run_id"])
        if not exists(self.spark, folder):
            raise NothingPublished(
                f"Version {pointer['model_version']} was registered without a saved model"
            )
        vocabulary = Vocabulary.load(self.spark, f"{folder}/vocabulary")
        return PublishedModel(
            pointer["model_version"],
            Classifier.load(self.spark, f"{folder}/model"),
            vocabulary,
        )

    def _serving(self) -> dict:
        if (pointer := self.latest()) is None:
            raise NothingPublished(f"No model has been published to {self.folder}")
        return pointer

    @property
    def _pointer(self) -> str:
        return f"{self.folder}/latest.json"

    def _model_folder(self, version: str, run_id: int) -> str:
        # Runs can share a version, so include the run ID to avoid overwriting artifacts that are being served.
        return f"{self.folder}/models/{version}/{run_id}"


def _run_sort_key() -> Column:
    return F.struct("finished_at", "run_id")
