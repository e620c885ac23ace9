import pytest

from propense.contacts import CONTACTS_LAYOUT
from propense.operators import cleaning
from propense.plans.ingest import run_ingest
from propense.sources.documents import read_document
from tests.helpers import CUSTOMER, as_line, assert_rows_equal, table

HEADER = ";".join(CONTACTS_LAYOUT.fields)


def make_csv_line(**overrides) -> str:
    return as_line(CUSTOMER | {"y": "no"} | overrides)


@pytest.fixture
def lines(spark):
    # Synthetic, deliberately malformed files. File "b" has no leading header, so its first line is treated as one.
    files = {
        "a": [
            HEADER,
            make_csv_line(age='"41.9', job=' " a " ', y='""yes"""'),
            HEADER,
            make_csv_line().rsplit(";", 1)[0],
            make_csv_line(age=42) + ";extra",
            make_csv_line(age=43, balance="1e3", y=""),
            make_csv_line(age="forty"),
            "",
            make_csv_line(age=44, job='"semi;colon"'),
        ],
        "b": [
            make_csv_line(age=50),
            make_csv_line(age=51),
            make_csv_line(age=50),
            HEADER,
        ],
    }
    rows = [
        (name, line_no, text)
        for name, texts in files.items()
        for line_no, text in enumerate(texts, 1)
    ]
    rows_with_ids = [(line_id, *row) for line_id, row in enumerate(rows)]
    return table(
        spark,
        "line_id bigint, file_name string, line_no int, line_text string",
        *rows_with_ids
    )


def test_clean_lines_handles_malformed_input(lines, as_on_a_cluster):
    clean_df = cleaning.clean_lines(lines, CONTACTS_LAYOUT, ["line_id"]).select(
        "age", "job", "balance", "y"
    )
    expected = [
        (41, " a ", 100, "yes"),
        (42, "services", 100, "no"),
        (43, "services", None, ""),
    ]
    assert_rows_equal(
        clean_df,
        [*expected, (44, "semi", None, "unknown"), (51, "services", 100, "no")],
    )


def test_audit_accounts_for_every_line(lines):
    assert_rows_equal(
        cleaning.audit_lines(lines, CONTACTS_LAYOUT),
        [("a", 9, 2, 2, 1, 4, 2), ("b", 4, 2, 0, 1, 1, 0)],
    )


def test_counts_nulls_by_cause(lines):
    null_counts_df = cleaning.count_nulls_by_cause(lines, CONTACTS_LAYOUT).filter(
        "column_name IN ('age', 'job', 'y')"
    )
    assert_rows_equal(
        null_counts_df, [("age", 9, 0, 3, 3), ("job", 9, 1, 0, 1), ("y", 9, 2, 0, 2)]
    )


def test_ingest_records_counts_and_is_idempotent(spark, lines, project):
    run = project.run("one")
    for _ in range(2):
        run_ingest(lines, "deliveries", run)
    metadata = read_document(spark, run.ingest_metadata)
    assert [
        metadata[name]
        for name in ("lines_read", "header_lines", "dropped_rows", "row_count")
    ] == [13, 4, 4, 5]
    assert (metadata["null_counts"]["age"], metadata["columns"]["age"]) == (3, "int")
    assert spark.read.parquet(run.clean_table).count() == 5


def test_ingest_handles_empty_input(lines, project):
    assert (
        run_ingest(lines.filter("line_id < 0"), "deliveries", project.run("empty"))[
            "row_count"
        ]
        == 0
    )
