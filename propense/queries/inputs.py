"""Loaders for the campaign tables in a data directory. Each table is a Parquet file or directory named ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from propense.contacts import STREAM_SCHEMAS
from propense.models.spec import TrainingSpec
from propense.plans.project import Project
from propense.plans.transformation import EncodedTable
from propense.rules import TableRules
from propense.sources.tables import read_table
from propense.sources.workspace import new_work_folder
from propense.streaming.batches import read_stream


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, table_path(data_dir, name))


def stream(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_stream(spark, table_path(data_dir, name), STREAM_SCHEMAS[name])


def load_table_rules(spark: SparkSession, data_dir: str) -> TableRules:
    return TableRules.load(spark, table_path(data_dir, "column_rules"))


def load_encoded_history(spark: SparkSession, data_dir: str) -> EncodedTable:
    """Load the training table and encode its categorical columns."""
    return EncodedTable.of(load(spark, data_dir, "contact_history"), "contact_id")


def create_project(spark: SparkSession, spec: TrainingSpec | None = None) -> Project:
    """Create an empty project in the shared work directory, saving ``spec`` to it if given."""
    project = Project(spark, new_work_folder(spark, "project"))
    if spec:
        spec.save(spark, project.spec_path)
    return project
