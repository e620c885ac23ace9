"""Data validation queries for production contacts and scoring requests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from propense.contacts import METADATA_COLUMNS, CONTACTS_LAYOUT
from propense.functions.periods import truncate_to_day
from propense.operators import validation
from propense.operators.encoding import Vocabulary
from propense.plans.scoring import rejection_rates, run_request_validation
from propense.plans.validation import CHECK_SCHEMA, run_quarantine, run_validation
from propense.queries.inputs import load, load_table_rules
from propense.sources.tables import create_local_df
from propense.sources.workspace import new_work_folder


def validation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all six checks on the recent contacts and return their results with the overall status.

    The contact history is used as the drift baseline.
    """
    report = run_validation(
        load(spark, data_dir, "recent_contacts"),
        load_table_rules(spark, data_dir),
        load(spark, data_dir, "contact_history"),
        new_work_folder(spark, "validation"),
    )
    return create_local_df(spark, report["checks"], CHECK_SCHEMA)


def check_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each column's expected type, actual type and null count."""
    return validation.check_schema(
        load(spark, data_dir, "recent_contacts"),
        load_table_rules(spark, data_dir),
        METADATA_COLUMNS,
    )


def check_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values below and above the allowed range of each numeric column."""
    range_results = validation.check_ranges(
        load(spark, data_dir, "recent_contacts"), load_table_rules(spark, data_dir)
    )
    return range_results.withColumns(
        {bound: F.col(bound).cast("int") for bound in ("min_value", "max_value")}
    )


def check_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each category that is not among its column's allowed values."""
    return validation.check_domains(
        load(spark, data_dir, "recent_contacts"), load_table_rules(spark, data_dir)
    )


def daily_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the value and row-count checks for each day of production data."""
    contacts = load(spark, data_dir, "recent_contacts").withColumn(
        "report_date", truncate_to_day("observed_at")
    )
    return validation.check_groups(
        contacts, load_table_rules(spark, data_dir), ["report_date"]
    )


def quarantine_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the recent contacts that fail validation and return them with all their rule violations."""
    contacts = load(spark, data_dir, "recent_contacts")
    output_dir = new_work_folder(spark, "contacts")
    quarantined_df = run_quarantine(
        contacts, load_table_rules(spark, data_dir), output_dir
    )
    return quarantined_df.select("contact_id", "arrived_at", "fault_count", "faults")


def validate_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse scoring requests into typed records and list each record's missing, mistyped and out-of-range fields."""
    return run_request_validation(
        load(spark, data_dir, "score_requests"), new_work_folder(spark, "requests")
    )


def request_rejection_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the rejection rate and rejection reasons for each branch's scoring requests."""
    vocabulary = Vocabulary.fit(
        load(spark, data_dir, "contact_history"), CONTACTS_LAYOUT.categorical
    )
    return rejection_rates(
        load(spark, data_dir, "score_requests"), vocabulary, ["branch_id"]
    )
