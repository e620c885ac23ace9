"""Test the jobs on a non-contact schema with dotted column names, a floating-point feature and a different label."""

import json
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructType

from propense.layout import TableLayout
from propense.operators.cleaning import clean_lines
from propense.plans.experiment import build_profile_reports
from propense.plans.monitoring import run_monitoring
from propense.plans.transformation import EncodedTable
from propense.rules import ColumnRule
from tests.helpers import assert_rows_equal, table

MACHINES_LAYOUT = TableLayout(
    StructType()
    .add("temp.max", DoubleType())
    .add("site.name", StringType())
    .add("hours", LongType())
    .add("state", StringType()),
    label="state",
    required=("temp.max",),
    positive="broken",
    negative="fine",
)

COLUMN_RULES = tuple(
    map(ColumnRule, MACHINES_LAYOUT.fields, ["number", "string", "integer", "string"])
)


@pytest.fixture(scope="module")
def machines(spark):
    valid_lines = [
        f"{n / 4}|site {n % 3}|{n % 7}|{'broken' if n >= 160 else 'fine'}"
        for n in range(200)
    ]
    rows = [
        (line_no, "log", line_no, text)
        for line_no, text in enumerate(["header", "hot|x|1|fine", *valid_lines], 1)
    ]
    lines_df = table(
        spark, "machine_id int, file_name string, line_no int, line_text string", *rows
    )
    return clean_lines(
        lines_df, MACHINES_LAYOUT, ["machine_id"], separator="|"
    ).checkpoint()


def test_profiling_supports_custom_layout(machines):
    reports = build_profile_reports(
        machines,
        EncodedTable.of(machines, "machine_id", MACHINES_LAYOUT),
        MACHINES_LAYOUT,
    )
    assert {row["feature"]: row["median"] for row in reports["numeric_features"]} == {
        "temp.max": 24.875,
        "hours": 3,
    }
    assert [(row["feature"], row["significant"]) for row in reports["chi_square"]] == [
        ("site.name", False)
    ]


def test_monitoring_supports_custom_layout(spark, machines, tmp_path):
    noon = datetime(2025, 3, 3, 12)
    drifted_df = machines.filter("state = 'broken'").withColumn(
        "observed_at", F.lit(noon.date()).cast("timestamp_ntz")
    )
    predictions_df = table(
        spark,
        "prediction_id int, scored_at timestamp_ntz, probability double",
        (1, noon, 0.9),
    )
    outcomes_df = table(
        spark,
        "prediction_id int, reported_at timestamp_ntz, state string",
        (1, noon, "broken"),
    )
    daily_report_df = run_monitoring(
        machines,
        drifted_df,
        predictions_df,
        outcomes_df,
        str(tmp_path),
        layout=MACHINES_LAYOUT,
    )
    assert_rows_equal(
        daily_report_df.select("report_date", "drifted_columns", "f1_score"),
        [(date(2025, 3, 3), "temp.max", 1.0)],
    )
