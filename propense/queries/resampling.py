"""Nearest-neighbour search and neighbour-based class rebalancing queries for the training table."""

from pyspark.sql import DataFrame, SparkSession

from propense.operators.neighbours import nearest_neighbours
from propense.operators.resampling import (
    DEFAULT_K_NEIGHBOURS,
    SMOTE,
    SMOTE_TOMEK,
    TOMEK,
    get_retained_examples,
)
from propense.plans.experiment import resampled_class_counts
from propense.queries.inputs import load_encoded_history
from propense.sources.tables import write_table
from propense.sources.workspace import new_work_folder

# The approximate search only visits regions within this fraction of the current search radius.
APPROXIMATE_REACH = 0.6


def minority_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each minority row's five exact nearest neighbours within its class, used for SMOTE interpolation."""
    return load_encoded_history(spark, data_dir).resampler().minority_neighbours()


def approx_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find five approximate nearest neighbours for each training row, pruning distant regions from the search."""
    history = load_encoded_history(spark, data_dir)
    return nearest_neighbours(
        history.rows,
        history.key,
        history.features,
        DEFAULT_K_NEIGHBOURS,
        APPROXIMATE_REACH,
    )


def smote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Oversample the training table with synthetic minority rows until the classes are balanced."""
    return (
        load_encoded_history(spark, data_dir)
        .resampler()
        .rebalance(SMOTE)
        .drop("row_id", "linked_id", "removed")
    )


def tomek_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each contact's Tomek link, if any, and whether undersampling removes the contact."""
    return _resample_and_write(spark, data_dir, TOMEK).select(
        "contact_id", "target", "linked_id", "removed"
    )


def smote_tomek(spark: SparkSession, data_dir: str) -> DataFrame:
    """Oversample the training table with SMOTE, then flag both rows of every Tomek link as removed."""
    return _resample_and_write(spark, data_dir, SMOTE_TOMEK).drop("row_id", "linked_id")


def resample_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training table's class counts under each of the four samplers."""
    resampler = load_encoded_history(spark, data_dir).resampler()
    return resampled_class_counts(resampler.store_all(new_work_folder(spark, "sets")))


def _resample_and_write(spark: SparkSession, data_dir: str, sampler: str) -> DataFrame:
    """Resample the training table, write the retained rows, and return all rows with their ``removed`` flag."""
    history = load_encoded_history(spark, data_dir)
    resampled_df = history.resampler().rebalance(sampler)
    write_table(
        get_retained_examples(resampled_df, history.features),
        new_work_folder(spark, sampler),
    )
    return resampled_df
