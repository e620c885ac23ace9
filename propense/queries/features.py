"""Feature engineering queries that convert contacts into numeric model inputs."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from propense.contacts import CONTACTS_LAYOUT
from propense.functions.numbers import offset_ratio
from propense.models.spec import PRODUCTION_SPEC
from propense.operators import splitting
from propense.operators.encoding import Vocabulary
from propense.operators.scaling import ColumnMoments
from propense.plans.transformation import run_encoding, run_transformation
from propense.queries.inputs import load_encoded_history, load, create_project
from propense.sources.workspace import new_work_folder


def transformation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepare the training table with Tomek links, and return each contact's encoded features, split and removal flag."""
    project = create_project(
        spark, replace(PRODUCTION_SPEC, categorical_columns=CONTACTS_LAYOUT.categorical)
    )
    history = load(spark, data_dir, "contact_history")
    return run_transformation(
        history, "contact_id", project.spec(), project.run("transformation")
    )


def label_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the saved code for every category and label in the training table."""
    return _save_and_load_vocabulary(spark, data_dir).table


def encode_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the training table as a numeric feature array and a 0/1 target per contact."""
    encoded = load_encoded_history(spark, data_dir).rows
    return encoded.select(
        "contact_id", F.array(*CONTACTS_LAYOUT.features).alias("features"), "target"
    )


def apply_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode recent contacts with the training table's saved vocabularies, flagging columns with unseen values."""
    contacts = load(spark, data_dir, "recent_contacts").select(
        "contact_id", *CONTACTS_LAYOUT.categorical
    )
    vocabulary = _save_and_load_vocabulary(spark, data_dir)
    return run_encoding(
        contacts,
        vocabulary,
        CONTACTS_LAYOUT.categorical,
        new_work_folder(spark, "unseen"),
    )


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the training table 80/20 deterministically, with exact class proportions."""
    return splitting.stratified_split(_targets(spark, data_dir), "contact_id")


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign five deterministic cross-validation folds with equal class proportions."""
    return splitting.stratified_folds(_targets(spark, data_dir), "contact_id")


def standard_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize the recent contacts' numeric features to mean 0 and standard deviation 1."""
    numeric_features = _load_recent_numeric_features(spark, data_dir)
    return ColumnMoments.fit(numeric_features, CONTACTS_LAYOUT.numeric).standardize(
        numeric_features
    )


def mean_impute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute nulls in the recent contacts' numeric features with the column mean."""
    numeric_features = _load_recent_numeric_features(spark, data_dir)
    return ColumnMoments.fit(numeric_features, CONTACTS_LAYOUT.numeric).impute(
        numeric_features
    )


def ratio_feature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ``age / (balance + 1)`` for each recent contact."""
    ratio = offset_ratio(F.col("age"), F.col("balance")).alias("age_balance_ratio")
    return _load_recent_numeric_features(spark, data_dir).select(
        "contact_id", "age", "balance", ratio
    )


def _save_and_load_vocabulary(spark: SparkSession, data_dir: str) -> Vocabulary:
    path = new_work_folder(spark, "vocabulary")
    Vocabulary.fit(
        load(spark, data_dir, "contact_history"),
        [*CONTACTS_LAYOUT.categorical, CONTACTS_LAYOUT.label],
    ).save(path)
    return Vocabulary.load(spark, path)


def _targets(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "contact_history").select(
        "contact_id", CONTACTS_LAYOUT.target()
    )


def _load_recent_numeric_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "recent_contacts").select(
        "contact_id", *CONTACTS_LAYOUT.numeric
    )
