"""Ingestion queries that parse raw text into typed tables, and read and write table files."""

from pyspark.sql import DataFrame, SparkSession

from propense.contacts import CONTACTS_LAYOUT
from propense.operators import cleaning
from propense.plans.ingest import preview, run_ingest
from propense.queries.inputs import load, create_project, table_path
from propense.sources.tables import read_csv, read_table, write_csv
from propense.sources.workspace import new_work_folder


def ingest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the raw lines and return the resulting clean, typed table."""
    run = create_project(spark).run("ingest")
    run_ingest(
        load(spark, data_dir, "contact_lines"),
        table_path(data_dir, "contact_lines"),
        run,
    )
    return read_table(spark, run.clean_table)


def clean_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five rows that ingestion would keep, without writing anything."""
    return preview(
        cleaning.clean_lines(
            load(spark, data_dir, "contact_lines"), CONTACTS_LAYOUT, ["line_id"]
        )
    )


def ingest_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count header lines, short lines, lines with an unparsable age, and kept lines per source file."""
    # The label is the last field, so age is the only required field that can be null in a full-length line.
    audit = cleaning.audit_lines(
        load(spark, data_dir, "contact_lines"), CONTACTS_LAYOUT
    )
    return audit.withColumnRenamed("incomplete_lines", "bad_age_lines")


def ingest_null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each field's nulls by cause, after parsing and before any rows are dropped."""
    return cleaning.count_nulls_by_cause(
        load(spark, data_dir, "contact_lines"), CONTACTS_LAYOUT
    )


def csv_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write recent contacts, including free-text notes, to CSV and read them back as a downstream stage would."""
    contacts = load(spark, data_dir, "recent_contacts").select(
        "contact_id", *CONTACTS_LAYOUT.fields, "agent_note"
    )
    export_dir = new_work_folder(spark, "export")
    write_csv(contacts, export_dir)
    return read_csv(spark, export_dir, contacts.schema)


def baseline_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Submit the history and then the recent contacts as the drift baseline, and read it back. The first write wins."""
    baseline_store = create_project(spark).baseline
    for name in ("contact_history", "recent_contacts"):
        baseline_store.offer(
            load(spark, data_dir, name).select("contact_id", *CONTACTS_LAYOUT.fields)
        )
    return baseline_store.read()
