from dataclasses import replace
from datetime import date, datetime

import pytest

from propense.contacts import CONTACTS_LAYOUT, STREAM_SCHEMAS
from propense.models.spec import TrainingSpec
from propense.plans.closed_loop import RetrainingLoop
from propense.plans.experiment import run_experiment
from propense.sources.documents import exists, read_document
from propense.sources.tables import create_local_df
from tests.helpers import (
    CONTACT_SCHEMA,
    RULES,
    generate_contacts,
    table,
    collect_tuples,
)

FAST_TRAINING_SPEC = TrainingSpec("decision_tree", parameters={"max_depth": 2})


def test_drift_triggers_single_retraining_and_updates_baseline(spark, project):
    drift_overrides = {"campaign": 5, "pdays": 90, "previous": 3}

    def make_drifted_contacts(positive_job: str, day: int) -> list[dict]:
        return [
            row | {"y": "yes" if row["job"] == positive_job else "no"}
            for row in generate_contacts(150, 2, **drift_overrides)
        ]

    contacts_by_day = {
        1: generate_contacts(150),
        2: make_drifted_contacts("student", 2),
        3: make_drifted_contacts("student", 3),
    }
    contacts_by_day[4] = make_drifted_contacts("retired", 4)
    contacts_by_day[2] += [
        contacts_by_day[2][0],
        *generate_contacts(5, 4, y="maybe", **drift_overrides),
    ]
    rows = [
        contact
        | dict.fromkeys(["observed_at", "arrived_at"], datetime(2025, 3, day, 12))
        for day, contacts in contacts_by_day.items()
        for contact in contacts
    ]
    contacts_df = create_local_df(
        spark,
        rows,
        f"{CONTACT_SCHEMA}, observed_at timestamp_ntz, arrived_at timestamp_ntz",
    )
    # An incorrect prediction on day 1 whose outcome arrives late, after the last day of the run.
    predictions_df = table(
        spark, STREAM_SCHEMAS["prediction_log"], (1, 1, datetime(2025, 3, 1), 0.9)
    )
    outcomes_df = table(
        spark, STREAM_SCHEMAS["outcomes"], (1, datetime(2025, 3, 30), "no")
    )

    loop = RetrainingLoop(
        contacts_df,
        predictions_df,
        outcomes_df,
        RULES,
        FAST_TRAINING_SPEC,
        project,
        window_days=1,
    )
    run_log_df = loop.run(
        create_local_df(spark, generate_contacts(150), CONTACT_SCHEMA)
    ).orderBy("report_date")
    version = project.registry.load_latest().version
    decisions_df = run_log_df.select(
        "reason",
        "action",
        "training_rows",
        "serving_version",
        "f1_score",
        "expected_f1",
    )
    assert collect_tuples(decisions_df) == [
        ("none", "none", None, None, None, 0.5),
        ("drift", "published", 150, version, None, 0.5),
        ("none", "none", None, version, 1.0, 1.0),
        ("performance", "resting", None, version, 0.0, 1.0),
    ]


def test_experiment_writes_training_spec_and_results(spark, project):
    contacts = generate_contacts(400)
    specs = [
        TrainingSpec(
            "gradient_boosting", parameters={"n_estimators": 1, "max_depth": 0}
        ),
        FAST_TRAINING_SPEC,
    ]
    history_df = create_local_df(spark, contacts, CONTACT_SCHEMA)
    param_grids = {"decision_tree": {"max_depth": [0, 3]}}
    summary = run_experiment(
        history_df,
        "contact_id",
        project.experiment,
        CONTACTS_LAYOUT,
        specs,
        param_grids,
    )["summary"]

    counts = [
        summary[name]
        for name in ("input_rows", "positive_rows", "test_rows", "pairs_compared")
    ]
    assert counts == [400, sum(contact["y"] == "yes" for contact in contacts), 80, 8]
    assert (summary["model_name"], summary["top_feature"]) == (
        "decision_tree",
        "duration",
    )
    assert summary["f1_score"] > 0.7
    tuned_params = {"max_depth": "3", "max_bins": "128"}
    assert project.spec() == TrainingSpec(
        "decision_tree", summary["sampler"], tuned_params, CONTACTS_LAYOUT.categorical
    )

    results = read_document(spark, f"{project.experiment}/results.json")
    f1_scores = [pair["f1_score"] for pair in results["comparison"]]
    assert [pair["is_best"] for pair in results["comparison"]].index(
        True
    ) == f1_scores.index(max(f1_scores))
    assert results["vocabularies"]["job"] == ["retired", "services", "student"]
    assert (
        sum(cell["row_count"] for cell in results["winner"]["confusion_matrix"]) == 80
    )
    assert not spark.read.parquet(results["winner"]["pr_curve"]).isEmpty()
