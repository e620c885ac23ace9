"""Ingestion job: parse raw lines into a typed Parquet table and write its metadata."""

import logging
from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from propense.contacts import CONTACTS_LAYOUT
from propense.functions.reshaping import named
from propense.layout import TableLayout
from propense.operators.cleaning import is_complete, mark_headers, parse_lines
from propense.plans.project import RunFolder
from propense.sources.documents import write_document
from propense.sources.tables import collect_as_dicts, write_table

logger = logging.getLogger(__name__)

PREVIEW_ROWS = 5


def run_ingest(
    lines: DataFrame,
    source_path: str,
    run: RunFolder,
    layout: TableLayout = CONTACTS_LAYOUT,
    whole_files: DataFrame | None = None,
    keep_columns: Sequence[str] = ("line_id",),
) -> dict:
    """Overwrite the run's clean table with the cleaned ``lines`` of ``source_path``; write and return its metadata.

    ``keep_columns`` precede the parsed fields. All counts are observed during the write, so they need no extra pass
    over the data.
    """
    is_data = ~F.col("is_header")
    observation = Observation()
    parsed_df = parse_lines(
        mark_headers(lines, whole_files), layout, [*keep_columns, "is_header"]
    ).observe(
        observation,
        F.count("*").alias("lines_read"),
        F.count_if("is_header").alias("header_lines"),
        F.count_if(is_data & ~is_complete(layout)).alias("dropped_rows"),
        *[
            F.count_if(is_data & named(name).isNull()).alias(f"nulls:{name}")
            for name in layout.fields
        ],
    )
    clean_df = write_table(
        parsed_df.filter(is_data & is_complete(layout)).drop(
            "is_header", "field_count"
        ),
        run.clean_table,
    )

    counts = observation.get
    metadata = {
        "ingested_at": datetime.now(UTC),
        "source_path": source_path,
        "table_path": run.clean_table,
        "lines_read": counts["lines_read"],
        "header_lines": counts["header_lines"],
        "dropped_rows": counts["dropped_rows"],
        "null_counts": {name: counts[f"nulls:{name}"] for name in layout.fields},
        "row_count": counts["lines_read"]
        - counts["header_lines"]
        - counts["dropped_rows"],
        "columns": dict(clean_df.dtypes),
    }
    write_document(run.spark, run.ingest_metadata, metadata)
    preview_text = "\n".join(map(str, collect_as_dicts(preview(clean_df))))
    logger.info(
        "Kept %d of %d lines, starting with:\n%s",
        metadata["row_count"],
        counts["lines_read"],
        preview_text,
    )
    return metadata


def preview(clean_df: DataFrame, num_rows: int = PREVIEW_ROWS) -> DataFrame:
    """Return the first ``num_rows`` clean rows, ordered by ``line_id``."""
    return clean_df.orderBy("line_id").limit(num_rows)
