"""Column expressions for quoting column names, looking up values and exploding rows."""

from collections.abc import Iterable, Mapping
from functools import reduce
from operator import add
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F


def named(name: str) -> Column:
    """Return the column with exactly this name, quoted so that dots are not parsed as nested field access."""
    return F.col("`" + name.replace("`", "``") + "`")


def explode_rows(rows: Iterable[Mapping[str, Any]]) -> Column:
    """Return an expression that explodes each input row into ``rows``, whose values are columns or literals."""
    return F.inline(
        F.array(
            *[
                F.struct(*[F.lit(value).alias(name) for name, value in row.items()])
                for row in rows
            ]
        )
    )


def map_lookup(key: Column, mapping: Mapping) -> Column:
    """Look up ``key`` in a small literal mapping, returning null if it is missing."""
    return F.try_element_at(
        F.create_map(*[F.lit(part) for entry in mapping.items() for part in entry]), key
    )


def non_null_array(values: Iterable[Column]) -> Column:
    """Return an array of the non-null values."""
    return F.array_compact(F.array(*values))


def total(terms: Iterable[Column]) -> Column:
    return reduce(add, terms, F.lit(0))


def count_true(conditions: Iterable[Column]) -> Column:
    """Count the conditions that are true in each row."""
    return total(F.when(condition, 1).otherwise(0) for condition in conditions)
