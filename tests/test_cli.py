import json

import pandas as pd
import pytest

from propense import cli
from propense.contacts import STREAM_SCHEMAS
from propense.sources.tables import create_local_df
from tests.helpers import CUSTOMER, as_line, assert_rows_equal, generate_contacts


@pytest.fixture
def run(spark, project, capsys):
    """Provide a function that runs a CLI job on the test project and returns its exit code and parsed JSON output."""

    def run_job(job: str, **options) -> tuple[int, dict]:
        flags = [
            arg for name, value in options.items() for arg in (f"--{name}", str(value))
        ]
        exit_code = cli.main([job, "--project", project.root, *flags])
        return exit_code, json.loads(capsys.readouterr().out)

    return run_job


def test_pipeline_stages_run_end_to_end_from_ingest_to_scoring(
    spark, run, tmp_path, data_dir, capsys
):
    csv_path = tmp_path / "calls.csv"
    spec_path = tmp_path / "spec.json"
    requests_path = str(tmp_path / "requests")
    csv_path.write_text("\n".join(["header", *map(as_line, generate_contacts(1_000))]))
    spec_path.write_text(
        json.dumps(
            {
                "model_name": "decision_tree",
                "sampler": "smote",
                "parameters": {"max_depth": "2"},
            }
        )
    )
    records = [
        CUSTOMER,
        CUSTOMER | {"duration": 990},
        CUSTOMER | {"job": "pilot"},
        CUSTOMER | {"age": 5},
    ]
    request = {"request_id": 1, "payload": json.dumps(records)}
    create_local_df(spark, [request], STREAM_SCHEMAS["score_requests"]).write.parquet(
        requests_path
    )

    with pytest.raises(SystemExit):
        run("score", requests=requests_path)
    assert "No model has been published" in capsys.readouterr().err

    assert run("ingest", lines=csv_path)[1]["row_count"] == 1_000
    assert (
        run("validate", rules=f"{data_dir}/column_rules.parquet")[1]["overall_status"]
        == "PASS"
    )
    assert run("transform", spec=spec_path)[1]["test_shape"] == [200, 16]
    _, train_result = run("train", spec=spec_path)
    assert train_result["train_rows"] > 1_200 and len(train_result["cv_f1_scores"]) == 5
    assert run("evaluate") == (0, train_result["test_metrics"])
    _, publish_result = run("publish")
    assert run("model-info")[1]["model_version"] == publish_result["model_version"]

    _, summary = run("score", requests=requests_path)
    assert [summary[name] for name in ("records", "scored", "unseen", "invalid")] == [
        4,
        2,
        1,
        1,
    ]
    for output_dir in (
        summary["folder"],
        run("stream-score", requests=requests_path)[1]["folder"],
    ):
        predictions_df = spark.read.parquet(f"{output_dir}/predictions").select(
            "duration", "job", "prediction", "confidence"
        )
        assert_rows_equal(
            predictions_df,
            [(200, "services", "no", "Low"), (990, "services", "yes", "High")],
        )
        assert_rows_equal(
            spark.read.parquet(f"{output_dir}/quarantine").select("reasons"),
            [("job",), ("age:range",)],
        )


def test_failed_csv_validation_sets_exit_code(run, tmp_path, data_dir):
    pd.DataFrame(generate_contacts(10)).to_csv(tmp_path / "few.csv", index=False)
    options = {
        "table": tmp_path / "few.csv",
        "format": "csv",
        "rules": f"{data_dir}/column_rules.parquet",
    }
    exit_code, summary = run("train-and-publish", key="contact_id", **options)
    assert (exit_code, summary["validation_status"], summary["input_rows"]) == (
        cli.GATE_CLOSED,
        "FAIL",
        10,
    )
    assert run("quarantine", **options)[1]["faulty_rows"] == 0


def test_monitoring_writes_one_report_per_date(spark, run, project, data_dir):
    tables = {
        "baseline": "contact_history",
        "contacts": "recent_contacts",
        "predictions": "prediction_log",
    }
    paths = {
        option: f"{data_dir}/{name}.parquet"
        for option, name in (tables | {"outcomes": "outcomes"}).items()
    }
    _, daily_results = run("monitor", **paths, **{"baseline-f1": 0})
    reports_df = spark.read.json(f"{project.root}/monitoring")
    actual_df = reports_df.selectExpr(
        "string(report_date)",
        "decision.reason",
        "size(drift.features)",
        "performance.degraded",
    )
    assert_rows_equal(
        actual_df,
        [
            (result["report_date"], result["reason"], 7, False)
            for result in daily_results
        ],
    )
