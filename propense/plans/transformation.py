"""Transformation: convert a validated table into encoded training and test files and their vocabularies."""

import uuid
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from propense.concurrency import run_concurrently
from propense.contacts import CONTACTS_LAYOUT
from propense.functions.reshaping import named
from propense.layout import TableLayout
from propense.models.spec import TrainingSpec
from propense.operators.encoding import Vocabulary
from propense.operators.resampling import Resampler, get_retained_examples
from propense.operators.splitting import TEST, TRAIN, stratified_split
from propense.plans.project import RunFolder
from propense.sources.documents import read_document, write_document
from propense.sources.tables import read_csv, write_csv, write_table
from propense.sources.workspace import store


@dataclass(frozen=True)
class EncodedTable:
    """A numerically encoded labelled table. ``rows`` has the ``key``, the ``features`` and a 0/1 ``target``."""

    rows: DataFrame
    key: str
    features: list[str]
    vocabulary: Vocabulary

    @classmethod
    def of(
        cls,
        df: DataFrame,
        key: str,
        layout: TableLayout = CONTACTS_LAYOUT,
        categorical: list[str] | None = None,
    ) -> "EncodedTable":
        """Fit vocabularies on the whole table and encode it. Feature codes ignore the label, so there is no target leakage."""
        categorical = layout.categorical if categorical is None else categorical
        if unencoded := [
            name for name in layout.categorical if name not in categorical
        ]:
            raise ValueError(
                f"The text features {', '.join(unencoded)} must be among the categorical columns"
            )
        cast_df = df.withColumns(
            {name: named(name).cast("string") for name in categorical}
        )
        vocabulary = Vocabulary.fit(cast_df, [*categorical, layout.label])
        rows = vocabulary.encode(
            cast_df.select(key, *map(named, layout.features), layout.target()),
            categorical,
        )
        return cls(rows, key, layout.features, vocabulary)

    def split(self) -> "EncodedTable":
        """Add a stratified ``split`` column and materialize the rows."""
        return replace(
            self,
            rows=store(
                stratified_split(self.rows, self.key).drop("test_quota"), "split"
            ),
        )

    def part(self, split: str | None) -> DataFrame:
        return self.rows if split is None else self.rows.filter(F.col("split") == split)

    def examples(self, split: str | None = None) -> DataFrame:
        """Return all rows, or one split, in the model input schema (row_id, features, target)."""
        row_id = F.col(self.key).cast("string").alias("row_id")
        return self.part(split).select(row_id, *map(named, self.features), "target")

    def resampler(self, split: str | None = None) -> Resampler:
        """Create a resampler for one split (already materialized) or for all rows (materialized here)."""
        return Resampler(
            self.part(split) if split else store(self.rows, "encoded"),
            self.key,
            self.features,
        )


def run_transformation(
    df: DataFrame,
    key: str,
    spec: TrainingSpec,
    run: RunFolder,
    layout: TableLayout = CONTACTS_LAYOUT,
) -> DataFrame:
    """Encode and split the table, rebalance the training set with the spec's sampler, and write both splits as CSV.

    Returns each input row's key, encoded features and target, its ``split``, and a ``removed`` flag.
    """
    encoded = EncodedTable.of(df, key, layout, spec.categorical_columns).split()
    rebalanced = encoded.resampler(TRAIN).rebalance(spec.sampler)
    train = get_retained_examples(rebalanced, layout.features)
    test = encoded.examples(TEST)
    train_count, test_count, *_ = run_concurrently(
        run.spark,
        train.count,
        test.count,
        lambda: write_csv(train, run.train_files),
        lambda: write_csv(test, run.test_files),
        lambda: encoded.vocabulary.save(run.vocabulary),
    )
    report = {
        "preparation_id": uuid.uuid4().hex,
        "sampler": spec.sampler,
        "feature_names": layout.features,
        "target_name": layout.label,
        "train_shape": [train_count, len(layout.features)],
        "test_shape": [test_count, len(layout.features)],
        "file_schema": ", ".join(
            f"`{name}` {data_type}" for name, data_type in test.dtypes
        ),
    }
    write_document(run.spark, run.preparation_report, report)

    test_split = encoded.part(TEST).withColumn("removed", F.lit(False))
    original_train = rebalanced.filter(F.col(key).isNotNull()).withColumn(
        "split", F.lit(TRAIN)
    )
    return original_train.select(*map(named, test_split.columns)).unionByName(
        test_split
    )


def run_encoding(
    df: DataFrame, vocabulary: Vocabulary, columns: list[str], quarantine_path: str
) -> DataFrame:
    """Encode new rows with a saved vocabulary, adding ``unseen_columns``.

    A null or unseen category does not fail the job: it is encoded as null, and the original row is copied to the
    quarantine table.
    """
    code_columns = {name: f"_code{index}" for index, name in enumerate(columns)}
    encoded = vocabulary.encode_checked(df, code_columns)
    write_table(
        encoded.filter(F.col("unseen_columns") != "").drop(*code_columns.values()),
        quarantine_path,
    )
    return encoded.select(
        *[named(code_columns.get(name, name)).alias(name) for name in df.columns],
        "unseen_columns",
    )


def read_train_test(run: RunFolder) -> tuple[DataFrame, DataFrame]:
    """Read the training and test examples written by :func:`run_transformation`."""
    schema = read_document(run.spark, run.preparation_report)["file_schema"]
    train, test = (
        read_csv(run.spark, path, schema, line_breaks=False)
        for path in (run.train_files, run.test_files)
    )
    return train, test
