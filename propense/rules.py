"""Data quality rules: each column's type, bounds or allowed values, and the table's expected row count range."""

from dataclasses import dataclass

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, IntegralType, NumericType, StringType

from propense.sources.documents import read_document
from propense.sources.tables import read_table

INTEGER = "integer"
NUMBER = "number"
STRING = "string"
OTHER = "other"

# There is one rule per column, so more rows than this means the wrong table was passed.
MAX_RULES = 10_000


def to_rule_type(data_type: DataType) -> str:
    """Map a Spark type to its rule type name. Integral types of any width map to ``integer``."""
    if isinstance(data_type, IntegralType):
        return INTEGER
    return STRING if isinstance(data_type, StringType) else OTHER


@dataclass(frozen=True)
class ColumnRule:
    """Constraints on a required, non-nullable column. Bounds are inclusive, and ``None`` means unconstrained.

    ``data_type`` is ``integer``, ``string``, or ``number`` for any numeric type.
    """

    name: str
    data_type: str
    min_value: int | None = None
    max_value: int | None = None
    allowed_values: tuple[str, ...] | None = None

    @classmethod
    def from_entry(cls, entry: dict) -> "ColumnRule":
        raw_values = entry.get("allowed_values")
        allowed = (
            None
            if raw_values is None
            else tuple(value for value in raw_values if value is not None)
        )
        return cls(
            entry["column_name"],
            entry["data_type"],
            entry.get("min_value"),
            entry.get("max_value"),
            allowed,
        )

    def accepts(self, data_type: DataType) -> bool:
        if self.data_type == NUMBER:
            return isinstance(data_type, NumericType)
        return self.data_type == to_rule_type(data_type)

    def too_low(self, value: Column) -> Column:
        return F.lit(False) if self.min_value is None else value < self.min_value

    def too_high(self, value: Column) -> Column:
        return F.lit(False) if self.max_value is None else value > self.max_value

    def out_of_range(self, value: Column) -> Column:
        return self.too_low(value) | self.too_high(value)

    def not_allowed(self, value: Column) -> Column:
        """Return a condition that is true for non-null values not in ``allowed_values``."""
        if self.allowed_values is None:
            return F.lit(False)
        return (
            value.isNotNull() & ~value.isin(*self.allowed_values)
            if self.allowed_values
            else value.isNotNull()
        )


@dataclass(frozen=True)
class TableRules:
    """Column rules in field order. A row count below ``min_rows`` fails; one above ``max_rows`` only warns."""

    columns: tuple[ColumnRule, ...]
    min_rows: int = 1_000
    max_rows: int = 50_000

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "TableRules":
        """Load rules from a Parquet table of (column_name, field_no, data_type, min_value, max_value, allowed_values).

        A path ending in ``.json`` is read as a JSON document instead. It lists the same entries in field order under
        ``columns`` and may set ``min_rows`` and ``max_rows``.
        """
        if path.endswith(".json"):
            config = read_document(spark, path)
        else:
            rows = (
                read_table(spark, path)
                .orderBy("field_no", "column_name")
                .take(MAX_RULES + 1)
            )
            if len(rows) > MAX_RULES:
                raise ValueError(
                    f"A rule table may describe at most {MAX_RULES} columns"
                )
            config = {"columns": [row.asDict() for row in rows]}
        return cls(
            **config | {"columns": tuple(map(ColumnRule.from_entry, config["columns"]))}
        )

    def for_columns(self, names: list[str]) -> list[ColumnRule]:
        """Return the rules for the given columns in the order of ``names``, skipping columns without a rule."""
        rules_by_name = {rule.name: rule for rule in self.columns}
        return [rules_by_name[name] for name in names if name in rules_by_name]
