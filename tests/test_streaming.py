"""Run each streaming job on incremental loads, fail it before a batch commits, and restart it from its checkpoint."""

import json
from datetime import date, datetime

import pytest
from pyspark.errors import StreamingQueryException

from propense.contacts import STREAM_SCHEMAS
from propense.queries.scoring import create_registry_with_initial_model
from propense.sources.tables import create_local_df, write_table
from propense.sources.text import scan_text
from propense.streaming import batches, monitoring
from propense.streaming.batches import StreamFolder, read_stream
from propense.streaming.ingest import start_ingest
from propense.streaming.scoring import start_scoring
from tests.helpers import (
    CONTACT_SCHEMA,
    CUSTOMER,
    RULES,
    as_line,
    assert_rows_equal,
    generate_contacts,
    table,
)

MONDAY = date(2025, 3, 3)
TUESDAY = date(2025, 3, 4)


def at(day: date, hour: int = 12) -> datetime:
    return datetime(day.year, day.month, day.day, hour)


class FailBeforeCommit(StreamFolder):
    def start(self, stream, on_batch, result):
        def write_then_fail(batch_df, batch_id):
            on_batch(batch_df, batch_id)
            raise RuntimeError("made-up stop")

        return super().start(stream, write_then_fail, result)


class StreamFolders:
    """Manage the source directories and the working directory of a streaming job under test."""

    def __init__(self, spark, root):
        self.spark, self.root = spark, root

    def add(self, source_name: str, rows: list) -> None:
        schema = STREAM_SCHEMAS[source_name]
        df = (
            create_local_df(self.spark, rows, schema)
            if isinstance(rows[0], dict)
            else table(self.spark, schema, *rows)
        )
        df.write.mode("append").parquet(str(self.root / source_name))

    def stream(self, source_name: str):
        return read_stream(
            self.spark, str(self.root / source_name), STREAM_SCHEMAS[source_name]
        )

    def catch_up(self, start, after_a_stop: bool = False):
        if after_a_stop:
            with pytest.raises(StreamingQueryException, match="made-up stop"):
                start(FailBeforeCommit(self.spark, str(self.root / "job"))).finish()
        return start(StreamFolder(self.spark, str(self.root / "job"))).finish()


@pytest.fixture
def feed(spark, tmp_path, setting) -> StreamFolders:
    setting("spark.sql.shuffle.partitions", 2)
    return StreamFolders(spark, tmp_path)


def test_text_files_are_ingested_exactly_once(spark, feed, tmp_path):
    def start(folder):
        return start_ingest(
            scan_text(spark.readStream, str(tmp_path / "inbox")), folder
        )

    (tmp_path / "inbox").mkdir()
    (tmp_path / "inbox" / "b.csv").write_text(
        "\n".join(["header", *map(as_line, generate_contacts(2, age=20))])
    )
    assert feed.catch_up(start).count() == 2
    (tmp_path / "inbox" / "a.csv").write_text(
        "\n".join(["header", *map(as_line, generate_contacts(3, age=30))])
    )
    clean_df = feed.catch_up(start, after_a_stop=True)
    assert_rows_equal(clean_df.groupBy("age").count(), [(20, 2), (30, 3)])
    assert clean_df.select("line_id").distinct().count() == 5


def test_scoring_emits_each_record_exactly_once(spark, feed, data_dir):
    registry = create_registry_with_initial_model(spark, data_dir)

    def start(folder):
        return start_scoring(feed.stream("score_requests"), registry, folder)

    feed.add(
        "score_requests", [{"request_id": 1, "payload": json.dumps([CUSTOMER, {}])}]
    )
    feed.catch_up(start)
    feed.add(
        "score_requests",
        [{"request_id": 2, "payload": json.dumps(CUSTOMER)}, {"request_id": 3}],
    )
    results_df = feed.catch_up(start, after_a_stop=True).select(
        "request_id", "record_no", "status"
    )
    assert_rows_equal(
        results_df,
        [(1, 1, "scored"), (1, 2, "invalid"), (2, 1, "scored"), (3, 1, "invalid")],
    )


def test_late_contacts_update_violations_for_their_event_date(feed):
    def start(folder):
        return monitoring.start_rule_violations(
            feed.stream("recent_contacts"), RULES, folder
        )

    feed.add("recent_contacts", generate_contacts(2, observed_at=at(MONDAY)))
    feed.add("recent_contacts", generate_contacts(1, observed_at=at(TUESDAY)))
    assert feed.catch_up(start).filter("status = 'FAIL'").isEmpty()
    feed.add("recent_contacts", generate_contacts(1, observed_at=at(MONDAY), age=17))
    age_checks_df = feed.catch_up(start, after_a_stop=True).filter(
        "column_name = 'age'"
    )
    assert_rows_equal(
        age_checks_df,
        [(MONDAY, "age", 3, 0, 1, "FAIL"), (TUESDAY, "age", 1, 0, 0, "PASS")],
    )


def test_daily_drift_is_computed_across_batches(spark, feed):
    baseline_contacts = generate_contacts(60, observed_at=at(MONDAY))
    late_contacts = [
        contact | {"campaign": 9, "pdays": 9, "previous": 9}
        for contact in baseline_contacts
    ]

    def start(folder):
        baseline_df = create_local_df(spark, baseline_contacts, CONTACT_SCHEMA)
        return monitoring.start_daily_drift(
            feed.stream("recent_contacts"), baseline_df, folder
        )

    feed.add(
        "recent_contacts",
        baseline_contacts
        + [contact | {"observed_at": at(TUESDAY)} for contact in baseline_contacts],
    )
    feed.catch_up(start)
    feed.add("recent_contacts", late_contacts)
    drift_df = feed.catch_up(start, after_a_stop=True)
    actual_df = drift_df.select(
        "report_date", "row_count", "max_statistic", "drifted_columns"
    )
    assert_rows_equal(
        actual_df,
        [(MONDAY, 120, 0.5, "campaign,pdays,previous"), (TUESDAY, 60, 0.0, "")],
    )


def test_corrections_upsert_outcomes_and_stale_updates_are_ignored(feed):
    def start(folder):
        return monitoring.start_performance(
            feed.stream("prediction_log"), feed.stream("outcomes"), folder
        )

    def compute_confusion_counts(**options):
        return feed.catch_up(start, **options).select(
            "report_date", "tp", "fp", "fn", "tn"
        )

    feed.add(
        "prediction_log",
        [(1, 7, at(MONDAY), 0.9), (2, 7, at(MONDAY), 0.1), (4, 7, at(TUESDAY), 0.1)],
    )
    feed.add(
        "outcomes",
        [
            (1, at(TUESDAY, 1), "yes"),
            (3, at(TUESDAY, 1), "yes"),
            (4, at(TUESDAY, 20), "no"),
        ],
    )
    assert_rows_equal(
        compute_confusion_counts(), [(MONDAY, 1, 0, 0, 0), (TUESDAY, 0, 0, 0, 1)]
    )

    feed.add("prediction_log", [(1, 7, at(MONDAY), 0.9), (3, 7, at(MONDAY), 0.2)])
    feed.add("outcomes", [(1, at(TUESDAY, 5), "no"), (2, at(TUESDAY, 5), "no")])
    assert_rows_equal(
        compute_confusion_counts(after_a_stop=True),
        [(MONDAY, 0, 1, 1, 1), (TUESDAY, 0, 0, 0, 1)],
    )

    feed.add(
        "outcomes",
        [
            (1, at(TUESDAY, 3), "yes"),
            (2, at(TUESDAY, 5), "yes"),
            (3, at(TUESDAY, 9), "pending"),
        ],
    )
    assert_rows_equal(
        compute_confusion_counts(), [(MONDAY, 0, 1, 2, 0), (TUESDAY, 0, 0, 0, 1)]
    )

    feed.add("outcomes", [(99, at(TUESDAY), "yes")])
    assert_rows_equal(
        compute_confusion_counts(), [(MONDAY, 0, 1, 2, 0), (TUESDAY, 0, 0, 0, 1)]
    )


def test_predictions_are_deduplicated_regardless_of_lateness(feed):
    def start(folder):
        return monitoring.start_tier_counts(feed.stream("prediction_log"), folder)

    feed.add("prediction_log", [(1, 7, at(MONDAY), 0.7), (2, 7, at(TUESDAY), None)])
    feed.catch_up(start)
    feed.add("prediction_log", [(1, 7, at(MONDAY), 0.7), (3, 7, at(MONDAY), 0.5)])
    hourly_df = feed.catch_up(start, after_a_stop=True)
    assert_rows_equal(
        hourly_df, [(at(MONDAY), 2, 0, 1, 1, 0, 1), (at(TUESDAY), 1, 1, 0, 0, 0, 0)]
    )


def test_empty_source_returns_empty_result_and_later_data_is_processed(feed):
    def start(folder):
        return monitoring.start_tier_counts(feed.stream("prediction_log"), folder)

    (feed.root / "prediction_log").mkdir()
    assert feed.catch_up(start).select("hour_start", "predictions").count() == 0
    feed.add("prediction_log", [(1, 7, at(MONDAY), 0.7)])
    assert_rows_equal(
        feed.catch_up(start).select("hour_start", "predictions"), [(at(MONDAY), 1)]
    )


def test_files_read_per_batch_does_not_grow_with_batch_count(
    spark, tmp_path, monkeypatch
):
    files_read = []

    def spy_write_table(df, path):
        files_read.append(len(df.inputFiles()))
        return write_table(df, path)

    monkeypatch.setattr(batches, "write_table", spy_write_table)
    totals = StreamFolder(spark, str(tmp_path)).summary("totals", ["day"])
    for batch_id in range(20):
        totals.add(table(spark, "day int, rows bigint", (batch_id % 3, 1)), batch_id)
    assert files_read == [0] + [1] * 19
    assert_rows_equal(totals.current(), [(0, 7), (1, 7), (2, 6)])
