"""Parse raw delimited text with inconsistent quoting into typed rows.

The input is a table of lines with ``file_name``, ``line_no`` (1-based) and ``line_text``. Upstream sources quote
fields, whole lines or both, so quoting is ignored: each line is split on every separator and quotes are then removed.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StructField

from propense.functions.numbers import truncated_integer
from propense.functions.reshaping import explode_rows, count_true, named
from propense.layout import TableLayout
from propense.operators.joins import broadcast_if_small, repartition_if_needed

SEPARATOR = ";"


def mark_headers(lines: DataFrame, all_lines: DataFrame | None = None) -> DataFrame:
    """Add ``is_header``, which is true for any line identical to line 1 of its file, including repeated headers.

    If ``lines`` is a subset of a larger table, pass the full table as ``all_lines`` to look up the headers.
    """
    first_lines = (lines if all_lines is None else all_lines).filter(
        F.col("line_no") == 1
    )
    headers = first_lines.select(
        "file_name", "line_text", F.lit(True).alias("is_header")
    ).distinct()
    marked = repartition_if_needed(lines).join(
        broadcast_if_small(headers), ["file_name", "line_text"], "left"
    )
    return marked.withColumn("is_header", F.col("is_header").isNotNull())


def drop_headers(lines: DataFrame, all_lines: DataFrame | None = None) -> DataFrame:
    return mark_headers(lines, all_lines).filter(~F.col("is_header")).drop("is_header")


def parse_lines(
    lines: DataFrame,
    layout: TableLayout,
    keep_cols: Sequence[str | Column],
    separator: str = SEPARATOR,
) -> DataFrame:
    """Parse lines into (``keep_cols``, field_count, typed fields).

    Missing and unparsable fields become null, and extra fields are ignored. ``field_count`` is capped at the layout's
    field count plus one, which is enough to detect extra fields.
    """
    raw_fields = F.col("_pieces")
    # Exploding a single-element array blocks predicate pushdown, which would repeat the split for each later filter.
    split_expr = F.explode(
        F.array(F.split("line_text", re.escape(separator), len(layout.fields) + 1))
    )
    split_df = lines.withColumn("_pieces", split_expr)
    fields = [
        _cast_field(F.get(raw_fields, i), field)
        for i, field in enumerate(layout.schema)
    ]
    return split_df.select(*keep_cols, F.size(raw_fields).alias("field_count"), *fields)


def is_complete(layout: TableLayout) -> Column:
    """Return whether all required fields of a parsed row are non-null. An empty string counts as present."""
    return count_true(named(name).isNull() for name in layout.required) == 0


def clean_lines(
    lines: DataFrame,
    layout: TableLayout,
    keep_cols: Sequence[str | Column],
    separator: str = SEPARATOR,
) -> DataFrame:
    """Parse lines into (``keep_cols``, typed fields), dropping headers and rows with a null required field."""
    return (
        parse_lines(drop_headers(lines), layout, keep_cols, separator)
        .filter(is_complete(layout))
        .drop("field_count")
    )


def audit_lines(
    lines: DataFrame, layout: TableLayout, separator: str = SEPARATOR
) -> DataFrame:
    """Count each file's lines by status, using the first match of header, short, incomplete and kept."""
    parsed = parse_lines(
        mark_headers(lines), layout, ["file_name", "is_header"], separator
    )
    field_count = F.col("field_count")
    expected_count = len(layout.fields)
    line_status = (
        F.when(F.col("is_header"), "header")
        .when(field_count < expected_count, "short")
        .when(~is_complete(layout), "incomplete")
        .otherwise("kept")
    )
    return (
        parsed.select("file_name", "field_count", line_status.alias("fate"))
        .groupBy("file_name")
        .agg(
            F.count("*").alias("total_lines"),
            *[
                F.count_if(F.col("fate") == status).alias(f"{status}_lines")
                for status in ("header", "short", "incomplete", "kept")
            ],
            F.count_if(
                (F.col("fate") == "kept") & (field_count > expected_count)
            ).alias("extra_field_lines"),
        )
    )


def count_nulls_by_cause(
    lines: DataFrame, layout: TableLayout, separator: str = SEPARATOR
) -> DataFrame:
    """Count each field's nulls after parsing, by cause: ``missing`` from a short line or present but ``unparsable``."""
    parsed = parse_lines(drop_headers(lines), layout, [], separator)
    counts = parsed.agg(
        F.count("*").alias("line_count"),
        F.array(
            *[F.count_if(F.col("field_count") <= i) for i in range(len(layout.fields))]
        ).alias("missing"),
        F.array(*[F.count_if(named(name).isNull()) for name in layout.fields]).alias(
            "nulls"
        ),
    )
    missing_counts = F.col("missing")
    null_counts = F.col("nulls")
    return counts.select(
        explode_rows(
            {
                "column_name": name,
                "line_count": F.col("line_count"),
                "missing": missing_counts[i],
                "unparsable": null_counts[i] - missing_counts[i],
                "null_count": null_counts[i],
            }
            for i, name in enumerate(layout.fields)
        )
    )


def _cast_field(raw_value: Column, field: StructField) -> Column:
    # Trim before removing quotes to preserve spaces inside them.
    text = F.replace(F.trim(raw_value), F.lit('"'), F.lit(""))
    if isinstance(field.dataType, IntegralType):
        return (
            truncated_integer(text, field.dataType.simpleString())
            .cast(field.dataType)
            .alias(field.name)
        )
    return text.try_cast(field.dataType).alias(field.name)
