"""DataFrame assertions and builders for small synthetic test datasets."""

import math
import random

import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from propense.contacts import CONTACTS_LAYOUT
from propense.rules import ColumnRule, TableRules
from propense.sources.tables import create_local_df

# Synthetic customer record that provides the default values for test rows.
CUSTOMER = {
    "age": 35,
    "job": "services",
    "marital": "single",
    "education": "primary",
    "in_default": "no",
    "balance": 100,
    "housing": "no",
    "loan": "no",
    "contact": "cellular",
    "contact_day": 5,
    "contact_month": "may",
    "duration": 200,
    "campaign": 1,
    "pdays": -1,
    "previous": 0,
    "poutcome": "unknown",
}

CONTACT_SCHEMA = f"contact_id bigint, {CONTACTS_LAYOUT.ddl}"

_COLUMN_CONSTRAINTS = {
    "age": {"min_value": 18, "max_value": 100},
    "y": {"allowed_values": ("yes", "no")},
}

RULES = TableRules(
    tuple(
        ColumnRule(
            name,
            "integer" if name in CONTACTS_LAYOUT.numeric else "string",
            **_COLUMN_CONSTRAINTS.get(name, {}),
        )
        for name in CONTACTS_LAYOUT.fields
    ),
    min_rows=100,
)


def table(spark: SparkSession, schema: str, *rows: tuple) -> DataFrame:
    column_names = StructType.fromDDL(schema).fieldNames()
    return create_local_df(
        spark, [dict(zip(column_names, row, strict=True)) for row in rows], schema
    )


def generate_contacts(
    count: int, seed: int = 0, learnable: bool = True, **overrides
) -> list[dict]:
    """Generate contacts with about 20% positive labels, driven by call duration if ``learnable``, otherwise random."""
    rng = random.Random(seed)
    contacts = []
    for i in range(count):
        duration = rng.randrange(1000)
        is_positive = (
            duration + rng.randrange(150) > 875 if learnable else rng.random() < 0.2
        )
        numeric_fields = {
            "age": rng.randint(18, 90),
            "balance": rng.randrange(3000),
            "duration": duration,
        }
        string_fields = {
            "job": rng.choice(["services", "student", "retired"]),
            "y": "yes" if is_positive else "no",
        }
        contacts.append(
            {"contact_id": seed * 100_000 + i}
            | CUSTOMER
            | numeric_fields
            | string_fields
            | overrides
        )
    return contacts


def as_line(contact: dict) -> str:
    return ";".join(str(contact[name]) for name in CONTACTS_LAYOUT.fields)


def collect_tuples(df: DataFrame) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in df.toArrow().columns)))


def assert_rows_equal(df: DataFrame, expected, tolerance: float = 1e-9) -> None:
    """Assert that the rows match in any order, comparing floats within an absolute or relative ``tolerance``."""
    actual = sorted(collect_tuples(df), key=_sort_key)
    expected = sorted(map(tuple, expected), key=_sort_key)
    assert len(actual) == len(expected)
    for row, expected_row in zip(actual, expected):
        if row != expected_row:
            approx_row = [
                (
                    pytest.approx(value, tolerance, tolerance)
                    if isinstance(value, float)
                    else value
                )
                for value in expected_row
            ]
            assert list(row) == approx_row


def _sort_key(row: tuple) -> tuple:
    floats = [
        value for value in row if isinstance(value, float) and not math.isnan(value)
    ]
    return [repr(value) for value in row if not isinstance(value, float)], [
        float(f"{value:.8g}") for value in floats
    ]
