"""Check queries that cannot be expressed in SQL against brute-force Python implementations on the same tables."""

import math

import numpy as np
import pandas as pd
import pytest

from propense.contacts import CONTACTS_LAYOUT
from propense.queries import (
    evaluation,
    evaluation_sql,
    features,
    monitoring,
    profiling,
    resampling,
    scoring,
    shared_sql,
    streams,
    streams_sql,
    validation,
    validation_sql,
)
from tests import brute_force
from tests.helpers import assert_rows_equal, collect_tuples


@pytest.fixture(scope="module")
def history(database) -> pd.DataFrame:
    return database.sql("FROM contact_history").df()


@pytest.fixture(scope="module")
def encoded(database) -> pd.DataFrame:
    return (
        database.sql(f"FROM {shared_sql.ENCODED_HISTORY}")
        .df()
        .set_index("contact_id")
        .sort_index()
    )


@pytest.fixture(scope="module")
def recent(database) -> pd.DataFrame:
    return database.sql("FROM recent_contacts").df()


@pytest.fixture(scope="module")
def predictions(database) -> pd.DataFrame:
    return database.sql(
        f"SELECT *, date_trunc('week', scored_at) AS week FROM {shared_sql.PREDICTIONS}"
    ).df()


@pytest.fixture(scope="module")
def daily_tests(history, recent) -> dict:
    return {
        day: run_ks_tests(history, day_df)
        for day, day_df in recent.groupby(recent.observed_at.dt.date)
    }


@pytest.fixture(scope="module")
def records(database, history) -> list[tuple]:
    """Return (request_id, branch_id, status, parsed record) for every record in the scoring requests."""
    known_categories = {
        CONTACTS_LAYOUT.features.index(name) + 1: set(history[name])
        for name in CONTACTS_LAYOUT.categorical
    }

    def get_status(record: tuple) -> str:
        if record[-1]:
            return "malformed" if record[-1] == "malformed" else "invalid"
        return (
            "scored"
            if all(
                record[index] in values for index, values in known_categories.items()
            )
            else "unseen"
        )

    requests = database.sql(
        "SELECT request_id, branch_id, payload FROM score_requests"
    ).fetchall()
    return [
        (*ids, get_status(record), record)
        for *ids, payload in requests
        for record in brute_force.parse_payload(payload)
    ]


def run_ks_tests(baseline: pd.DataFrame, current: pd.DataFrame) -> dict[str, tuple]:
    return {
        name: brute_force.ks_test(baseline[name], current[name].dropna().astype(int))
        for name in CONTACTS_LAYOUT.numeric
    }


def get_drifted_features(ks_results: dict[str, tuple]) -> list[str]:
    return sorted(name for name, result in ks_results.items() if result[-1])


def test_table_drift(spark, data_dir, history, recent):
    expected = [
        (name, *result) for name, result in run_ks_tests(history, recent).items()
    ]
    assert_rows_equal(monitoring.table_drift(spark, data_dir), expected)


def test_ks_drift(spark, data_dir, daily_tests):
    expected = [
        (day, name, *result)
        for day, ks_results in daily_tests.items()
        for name, result in ks_results.items()
    ]
    assert_rows_equal(monitoring.ks_drift(spark, data_dir), expected)


def test_stream_daily_drift(spark, data_dir, daily_tests, recent):
    row_counts = recent.observed_at.dt.date.value_counts()
    expected = []
    for day, ks_results in daily_tests.items():
        drifted = get_drifted_features(ks_results)
        max_statistic = max(result[2] or 0.0 for result in ks_results.values())
        expected.append(
            (
                day,
                int(row_counts[day]),
                max_statistic,
                len(drifted),
                ",".join(drifted),
                len(drifted) > 2,
            )
        )
    assert_rows_equal(streams.stream_daily_drift(spark, data_dir), expected)


def test_monitoring_job(spark, data_dir, daily_tests, database):
    f1_scores = dict(
        database.sql(
            f"SELECT report_date, f1_score FROM ({streams_sql.DAILY_PERFORMANCE})"
        ).fetchall()
    )
    logged_days = {
        day
        for (day,) in database.sql(
            "SELECT DISTINCT scored_at::DATE FROM prediction_log"
        ).fetchall()
    }
    expected = []
    for day in logged_days | set(daily_tests):
        num_drifted = len(get_drifted_features(daily_tests.get(day, {})))
        f1 = f1_scores.get(day)
        degraded = f1 is not None and 0.5 - f1 > 0.05
        reason = ["none", "drift", "performance", "both"][
            (num_drifted > 2) + 2 * degraded
        ]
        expected.append(
            (
                day,
                num_drifted,
                100 * num_drifted / 7,
                f1,
                degraded,
                reason != "none",
                reason,
            )
        )
    assert_rows_equal(monitoring.monitoring_job(spark, data_dir), expected)


def test_branch_drift_summary(spark, data_dir, history, recent):
    expected = []
    for branch, branch_df in recent.groupby("branch_id"):
        ks_results = run_ks_tests(history[history.branch_id == branch], branch_df)
        drifted = get_drifted_features(ks_results)
        num_tested = sum(result[2] is not None for result in ks_results.values())
        expected.append(
            (
                int(branch),
                num_tested,
                len(drifted),
                ",".join(drifted),
                100 * len(drifted) / 7,
                len(drifted) > 2,
            )
        )
    assert_rows_equal(monitoring.branch_drift_summary(spark, data_dir), expected)


def test_branch_drift_report(spark, data_dir, history, recent):
    report = monitoring.branch_drift_report(spark, data_dir).collect()
    assert len(report) == recent.branch_id.nunique() * len(CONTACTS_LAYOUT.fields)
    baseline_by_branch, current_by_branch = (
        dict(list(df.groupby("branch_id"))) for df in (history, recent)
    )
    for row in report:
        baseline = baseline_by_branch.get(row.branch_id, history[:0])[row.column_name]
        current = current_by_branch[row.branch_id][row.column_name].dropna()
        assert (row.measure in ("ks", "chi_square", "z")) == (0 < len(baseline) <= 1000)
        assert (row.score is None) == (baseline.empty or current.empty)
        if row.measure == "ks":
            assert row.score == pytest.approx(
                brute_force.ks_test(baseline, current.astype(int))[3]
            )
        elif row.measure == "wasserstein" and row.score is not None:
            distance = brute_force.wasserstein(baseline, current.astype(int))
            assert row.score == pytest.approx(
                distance / max(baseline.std(ddof=0), 0.001)
            )


def test_score_drift(spark, data_dir, predictions):
    (_, baseline), *later_weeks = predictions.groupby("week").probability
    expected = [
        (week.date(), *brute_force.ks_test(baseline, scores))
        for week, scores in later_weeks
    ]
    assert_rows_equal(monitoring.score_drift(spark, data_dir), expected)


def test_approx_score_drift(spark, data_dir, predictions):
    in_first_week = predictions.week == predictions.week.min()
    baseline = predictions.probability[in_first_week]
    later_df = predictions[~in_first_week]
    expected = [
        (
            day,
            len(baseline),
            len(scores),
            float(brute_force.ecdf_differences(baseline, scores)[1].max()),
        )
        for day, scores in later_df.groupby(later_df.scored_at.dt.date).probability
    ]
    assert_rows_equal(
        monitoring.approx_score_drift(spark, data_dir), expected, tolerance=0.0022
    )


def test_approx_roc_auc(spark, data_dir, database):
    exact = database.sql(
        f"SELECT candidate_id, tp + fn, fp + tn, roc_auc FROM ({evaluation_sql.CANDIDATE_METRICS})"
    )
    assert_rows_equal(
        evaluation.approx_roc_auc(spark, data_dir), exact.fetchall(), tolerance=0.0022
    )


def test_approx_quantiles(spark, data_dir, recent):
    estimates = collect_tuples(profiling.approx_quantiles(spark, data_dir))
    assert len(estimates) == 3 * recent[CONTACTS_LAYOUT.numeric].notna().any().sum()
    for feature, percentile, count, estimate in estimates:
        values = recent[feature].dropna()
        assert count == len(values) and (values == estimate).any()
        assert (values < estimate).sum() <= (percentile / 100 + 0.001) * count + 1
        assert (values <= estimate).sum() >= (percentile / 100 - 0.001) * count - 1


def test_validation_job(spark, data_dir, database, history, recent):
    schema = database.sql(validation_sql.SCHEMA_CHECK).df()
    ranges = database.sql(validation_sql.RANGE_CHECK).df()
    expected_findings = {
        "columns": (schema.expected_type.isna() | schema.actual_type.isna()).sum(),
        "types": ((schema.status == "FAIL") & schema.actual_type.notna()).sum(),
        "ranges": (ranges.below_min > 0).sum() + (ranges.above_max > 0).sum(),
        "categories": database.sql(validation_sql.INVALID_CATEGORIES)
        .df()
        .column_name.nunique(),
        "row_count": len(recent),
        "drift": len(get_drifted_features(run_ks_tests(history, recent))),
    }
    *checks, overall = collect_tuples(validation.validation_job(spark, data_dir))
    assert {name: finding for name, _, finding in checks} == expected_findings
    assert overall == (
        "overall",
        "FAIL",
        sum(status != "PASS" for _, status, _ in checks),
    )


def test_validate_requests(spark, data_dir, records):
    assert_rows_equal(
        validation.validate_requests(spark, data_dir),
        [(id_, *record) for id_, _, _, record in records],
    )


def test_request_rejection_rates(spark, data_dir, database, records):
    expected = []
    for branch, num_requests in database.sql(
        "SELECT branch_id, count(*) FROM score_requests GROUP BY ALL"
    ).fetchall():
        statuses = [
            status for _, record_branch, status, _ in records if record_branch == branch
        ]
        counts = [
            statuses.count(status)
            for status in ("malformed", "invalid", "unseen", "scored")
        ]
        rejection_rate = sum(counts[:3]) / len(statuses) if statuses else None
        expected.append((branch, num_requests, len(statuses), *counts, rejection_rate))
    assert_rows_equal(validation.request_rejection_rates(spark, data_dir), expected)


def test_batch_and_stream_scoring_match_each_other_and_reference_records(
    spark, data_dir, records
):
    batch_df = scoring.batch_scoring_job(spark, data_dir)
    statuses = [
        (id_, record[0], status.replace("malformed", "invalid"))
        for id_, _, status, record in records
    ]
    assert_rows_equal(batch_df.select("request_id", "record_no", "status"), statuses)
    assert_rows_equal(
        streams.stream_scoring_job(spark, data_dir).drop("confidence"),
        collect_tuples(batch_df),
    )

    probabilities = {
        (id_, record_no): probability
        for id_, record_no, _, _, probability in collect_tuples(batch_df)
    }
    duration_idx = CONTACTS_LAYOUT.features.index("duration") + 1
    scored = [
        (record[duration_idx], probabilities[id_, record[0]])
        for id_, _, status, record in records
        if status == "scored"
    ]
    short_call_scores, long_call_scores = np.array_split(
        [probability for _, probability in sorted(scored)], 2
    )
    assert len(scored) == sum(
        probability is not None for probability in probabilities.values()
    )
    assert long_call_scores.mean() > short_call_scores.mean()


def test_approx_neighbours(spark, data_dir, encoded):
    approx = (
        resampling.approx_neighbours(spark, data_dir)
        .toPandas()
        .sort_values(["contact_id", "neighbour_rank"])
    )
    points = encoded[CONTACTS_LAYOUT.features].astype(float)
    exact = pd.DataFrame(
        brute_force.nearest_neighbours(encoded.index, points, 5), columns=approx.columns
    )
    differences = (
        points.loc[approx.contact_id].to_numpy()
        - points.loc[approx.neighbour_id].to_numpy()
    )
    assert approx.contact_id.tolist() == exact.contact_id.tolist()
    assert not approx.duplicated(["contact_id", "neighbour_id"]).any()
    assert np.allclose(approx.distance, np.linalg.norm(differences, axis=1), rtol=1e-12)
    assert (
        approx.distance.to_numpy() * resampling.APPROXIMATE_REACH
        <= exact.distance.to_numpy()
    ).all()
    assert (
        approx.distance.to_numpy()
        <= exact.groupby("contact_id").distance.transform("max").to_numpy()
    ).mean() >= 0.9


def test_transformation_job(spark, data_dir, encoded):
    df = (
        features.transformation_job(spark, data_dir)
        .toPandas()
        .set_index("contact_id")
        .sort_index()
    )
    pd.testing.assert_frame_equal(df[encoded.columns], encoded)
    assert (df.split == "test").sum() == math.ceil(len(df) / 5)
    train = df[df.split == "train"]
    links = brute_force.tomek_links(
        train.index, train[CONTACTS_LAYOUT.features], train.target
    )
    assert set(df.index[df.removed]) == {
        id_ for id_ in links if train.target[id_] == train.target.mode()[0]
    }
