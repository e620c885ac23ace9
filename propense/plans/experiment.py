"""Experiment job: profile the training table, compare samplers and models, tune the best model and write its spec."""

import json
from collections.abc import Mapping, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame

from propense.concurrency import map_concurrently, run_concurrently
from propense.contacts import CONTACTS_LAYOUT
from propense.functions.reshaping import named
from propense.layout import TableLayout
from propense.models.classifier import Classifier
from propense.models.examples import arrange
from propense.models.selection import (
    SearchResult,
    grid_search,
    measure,
    evaluate_models,
    mark_best_result,
)
from propense.models.spec import MODEL_DEFAULTS, TUNING_GRIDS, TrainingSpec
from propense.operators import association, correlation, profiling
from propense.operators.encoding import MAX_INLINE_CATEGORIES
from propense.operators.evaluation import METRICS, ThresholdCurve, confusion_matrix
from propense.operators.quality import union_reports
from propense.operators.resampling import SAMPLERS
from propense.operators.splitting import TEST, TRAIN
from propense.plans.transformation import EncodedTable
from propense.sources.documents import write_document
from propense.sources.tables import collect_as_dicts, write_table

Grid = Mapping[str, Sequence]

ALL_MODELS = tuple(TrainingSpec(name) for name in MODEL_DEFAULTS)

SUMMARY_SCHEMA = """
    input_rows bigint, positive_rows bigint, test_rows bigint, pairs_compared int, sampler string, model_name string,
    hyperparameters string, f1_score double, roc_auc double, top_feature string
"""


def run_experiment(
    df: DataFrame,
    key: str,
    folder: str,
    layout: TableLayout = CONTACTS_LAYOUT,
    models: Sequence[TrainingSpec] = ALL_MODELS,
    grids: Mapping[str, Grid] = TUNING_GRIDS,
) -> dict:
    """Write everything found to ``folder/results.json`` and return it; its ``summary`` fits ``SUMMARY_SCHEMA``.

    The winner is tuned if ``grids`` has a grid for it, and its spec also goes to ``folder/spec.json`` for training. Its
    curves, which grow with the data, are tables beside them. If every F1 is 0 there is no winner and no spec.
    """
    encoded = EncodedTable.of(df, key, layout).split()
    spark = df.sparkSession
    resampler = encoded.resampler(TRAIN)
    test_df = encoded.examples(TEST)

    def evaluate_sampler(sampler: str) -> tuple[DataFrame, list[dict]]:
        train_df = resampler.store(sampler, f"{folder}/training_sets")
        return train_df, evaluate_models(train_df, test_df, models)

    # A sampler's models start training as soon as its rows are written, while others still search for neighbours.
    sampler_results, reports, split_counts, _ = run_concurrently(
        spark,
        lambda: dict(
            zip(SAMPLERS, map_concurrently(spark, evaluate_sampler, SAMPLERS))
        ),
        lambda: build_profile_reports(df, encoded, layout),
        encoded.rows.groupBy("split", "target").count().collect,
        lambda: encoded.vocabulary.save(f"{folder}/vocabulary"),
    )
    training_sets = {
        sampler: train_df for sampler, (train_df, _) in sampler_results.items()
    }
    comparison = mark_best_result(
        {sampler: metrics for sampler, (_, metrics) in sampler_results.items()}
    )
    results = {
        "summary": {
            "input_rows": sum(row["count"] for row in split_counts),
            "positive_rows": sum(
                row["count"] for row in split_counts if row.target == 1
            ),
            "test_rows": sum(row["count"] for row in split_counts if row.split == TEST),
            "pairs_compared": len(comparison),
        },
        "profile": reports,
        # Vocabularies too large to inline are referenced by their table path.
        "vocabularies": {
            name: (
                list(codes)
                if len(codes) <= MAX_INLINE_CATEGORIES
                else f"{folder}/vocabulary"
            )
            for name, codes in encoded.vocabulary.first_codes.items()
        },
        "class_counts": collect_as_dicts(
            resampled_class_counts(training_sets).orderBy("target")
        ),
        "comparison": comparison,
        "winner": None,
    }
    if best_result := next(
        (result for result in comparison if result["is_best"]), None
    ):
        base_spec = next(
            spec for spec in models if spec.model_name == best_result["model_name"]
        )
        spec = replace(
            base_spec,
            sampler=best_result["sampler"],
            categorical_columns=layout.categorical,
        )
        best_report = _tune_and_evaluate_best_model(
            spec,
            grids.get(spec.model_name),
            training_sets[spec.sampler],
            test_df,
            folder,
            layout,
        )
        results["winner"] = best_report
        results["summary"] |= {
            "sampler": spec.sampler,
            "model_name": spec.model_name,
            "hyperparameters": json.dumps(
                best_report["spec"]["parameters"], sort_keys=True
            ),
            "f1_score": best_report["test_metrics"]["f1_score"],
            "roc_auc": best_report["test_metrics"]["roc_auc"],
            "top_feature": next(
                (entry["feature"] for entry in best_report["feature_importances"]), None
            ),
        }
    write_document(spark, f"{folder}/results.json", results)
    return results


def run_tuning(
    spec: TrainingSpec,
    grid: Grid | None,
    train_df: DataFrame,
    test_df: DataFrame,
    spec_path: str,
) -> tuple[SearchResult, dict]:
    """Run a grid search if a grid is given, evaluate the refitted best model, and save its spec and test metrics."""
    if grid:
        search_result = grid_search(spec, grid, train_df)
    else:
        search_result = SearchResult(
            [], spec, Classifier.fit(spec.learner(), arrange(train_df))
        )
    evaluation = measure(search_result.classifier, test_df)
    metrics = {name: evaluation[name] for name in METRICS}
    search_result.spec.save(train_df.sparkSession, spec_path, test_metrics=metrics)
    return search_result, metrics


def build_profile_reports(
    df: DataFrame, encoded: EncodedTable, layout: TableLayout = CONTACTS_LAYOUT
) -> dict[str, list[dict]]:
    """Build the exploratory reports for a training table. Their sizes depend only on its columns."""
    builders = {
        "columns": lambda: profiling.table_profile(
            df.select(*map(named, layout.fields)), layout.label
        ),
        "class_balance": lambda: profiling.class_balance(encoded.rows, "target"),
        "correlations": lambda: correlation.correlation_matrix(
            encoded.rows, [*layout.features, "target"]
        ),
    }
    if layout.numeric:
        builders["numeric_features"] = lambda: profiling.describe(df, layout.numeric)
        builders["histograms"] = lambda: profiling.histogram(df, layout.numeric)
    if layout.categorical:
        builders["chi_square"] = lambda: association.chi_square(
            df, layout.categorical, layout.label
        )
    return dict(
        zip(
            builders,
            map_concurrently(
                df.sparkSession,
                lambda build: collect_as_dicts(build()),
                builders.values(),
            ),
        )
    )


def resampled_class_counts(training_sets: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per target, with a ``<sampler>_rows`` count for each training set."""
    counts_df = union_reports(lambda df: df.groupBy("target").count(), **training_sets)
    pivoted_df = (
        counts_df.groupBy("target")
        .pivot("side", list(training_sets))
        .sum("count")
        .fillna(0)
    )
    return pivoted_df.withColumnsRenamed(
        {sampler: f"{sampler}_rows" for sampler in training_sets}
    )


def _tune_and_evaluate_best_model(
    spec: TrainingSpec,
    grid: Grid | None,
    train_df: DataFrame,
    test_df: DataFrame,
    folder: str,
    layout: TableLayout,
) -> dict:
    search_result, metrics = run_tuning(
        spec, grid, train_df, test_df, f"{folder}/spec.json"
    )
    curve = ThresholdCurve(search_result.classifier.score(test_df))
    pr_auc, matrix, *_ = run_concurrently(
        test_df.sparkSession,
        lambda: curve.pr_auc().first().pr_auc,
        lambda: collect_as_dicts(
            confusion_matrix(curve.metrics(), [], layout.positive, layout.negative)
        ),
        lambda: write_table(curve.roc_curve(), f"{folder}/roc_curve"),
        lambda: write_table(curve.pr_curve(), f"{folder}/pr_curve"),
    )
    return {
        "spec": search_result.spec.as_document(),
        "tuning": search_result.settings,
        "test_metrics": metrics | {"pr_auc": pr_auc},
        "confusion_matrix": matrix,
        "roc_curve": f"{folder}/roc_curve",
        "pr_curve": f"{folder}/pr_curve",
        "feature_importances": search_result.classifier.importances(),
    }
