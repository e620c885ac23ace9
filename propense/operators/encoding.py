"""Ordinal encoding of categorical columns."""

from collections.abc import Mapping, Sequence
from functools import cached_property
from itertools import groupby

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from propense.functions.reshaping import map_lookup, named
from propense.operators.frequencies import melt
from propense.operators.joins import broadcast_if_small
from propense.operators.ordering import add_row_numbers
from propense.sources.tables import create_local_df, write_table
from propense.sources.workspace import checkpoint

# Columns with at most this many categories are encoded with an inline map lookup; the rest use a join.
MAX_INLINE_CATEGORIES = 100

_VOCABULARY_SCHEMA = "column_name string, category string, code int"


class Vocabulary:
    """Maps the categories of string columns to the codes 0..k-1, in code point order.

    ``table`` has the columns column_name, category and code. Large vocabularies are indexed and applied on the
    executors, so cardinality is unlimited. Values are matched exactly, and null is not treated as a category.
    """

    def __init__(self, table: DataFrame):
        self.table = table

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> "Vocabulary":
        categories = (
            melt(df, columns).withColumnRenamed("value", "category").dropna().distinct()
        )
        collect_limit = MAX_INLINE_CATEGORIES * len(columns)
        collected_rows = categories.orderBy("column_name", "category").take(
            collect_limit + 1
        )
        if len(collected_rows) > collect_limit:
            indexed = add_row_numbers(categories, ["column_name"], ["category"], "code")
            return cls(
                checkpoint(indexed.withColumn("code", (F.col("code") - 1).cast("int")))
            )
        entries = [
            row.asDict() | {"code": code}
            for _, column_rows in groupby(
                collected_rows, key=lambda row: row.column_name
            )
            for code, row in enumerate(column_rows)
        ]
        return cls(create_local_df(df.sparkSession, entries, _VOCABULARY_SCHEMA))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Vocabulary":
        return cls(spark.read.schema(_VOCABULARY_SCHEMA).parquet(path))

    def save(self, path: str) -> None:
        write_table(self.table, path)

    def encode(
        self, df: DataFrame, columns: Sequence[str] | Mapping[str, str]
    ) -> DataFrame:
        """Replace categories with their codes. Null and unseen values are encoded as null.

        If ``columns`` maps input names to output names, the codes are added as new columns instead.
        """
        column_mapping = (
            columns
            if isinstance(columns, Mapping)
            else {name: name for name in columns}
        )
        code_exprs, encoded = {}, df
        for i, (input_col, output_col) in enumerate(column_mapping.items()):
            category = named(input_col).cast("string")
            category_codes = self.first_codes.get(input_col, {})
            if len(category_codes) <= MAX_INLINE_CATEGORIES:
                code_exprs[output_col] = (
                    map_lookup(category, category_codes)
                    if category_codes
                    else F.lit(None).cast("int")
                )
                continue
            lookup_df = self.table.filter(F.col("column_name") == input_col).select(
                F.col("category").alias(f"_category_{i}"),
                F.col("code").alias(f"_code_{i}"),
            )
            encoded = encoded.join(
                broadcast_if_small(lookup_df),
                category == F.col(f"_category_{i}"),
                "left",
            )
            code_exprs[output_col] = F.col(f"_code_{i}")
        return encoded.withColumns(code_exprs).drop(
            *(name for name in encoded.columns if name not in df.columns)
        )

    def encode_checked(
        self, df: DataFrame, column_mapping: Mapping[str, str]
    ) -> DataFrame:
        """Run :meth:`encode` and add ``unseen_columns``, a comma-separated list of the inputs encoded as null."""
        unseen = [
            F.when(named(output_col).isNull(), input_col)
            for input_col, output_col in column_mapping.items()
        ]
        return self.encode(df, column_mapping).withColumn(
            "unseen_columns", F.concat_ws(",", *unseen)
        )

    @cached_property
    def first_codes(self) -> dict[str, dict[str, int]]:
        """The first ``MAX_INLINE_CATEGORIES`` + 1 codes of each column, enough to detect that it exceeds the limit."""
        codes: dict[str, dict[str, int]] = {}
        for row in sorted(
            self.table.filter(F.col("code") <= MAX_INLINE_CATEGORIES).collect()
        ):
            codes.setdefault(row.column_name, {})[row.category] = row.code
        return codes
