"""Streaming ingestion and cleaning of delivered files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from propense.contacts import CONTACTS_LAYOUT
from propense.functions.periods import truncate_to_day
from propense.layout import TableLayout
from propense.operators.cleaning import clean_lines
from propense.sources.text import add_line_numbers
from propense.streaming.batches import StreamFolder, StreamJob

# Text file lines are numbered per batch, then offset by batch_id times this value to keep line IDs globally unique.
_IDS_PER_BATCH = 10**12


def start_ingest(
    lines_df: DataFrame, folder: StreamFolder, layout: TableLayout = CONTACTS_LAYOUT
) -> StreamJob:
    """Append the cleaned rows of each new file to the ``clean`` table exactly once.

    ``lines_df`` is a stream over a lines table, or over text files read by :func:`scan_text`. Each file must arrive in
    a single micro-batch, because its header is looked up within that batch.
    """
    clean_table = folder.table("clean")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if "line_id" not in batch_df.columns:
            batch_df = add_line_numbers(batch_df).withColumn(
                "line_id", F.col("line_id") + batch_id * _IDS_PER_BATCH
            )
        clean_table.write(
            clean_lines(
                batch_df,
                layout,
                ["line_id", truncate_to_day("delivered_at").alias("delivery_date")],
            ),
            batch_id,
        )

    return folder.start(
        lines_df, process_batch, lambda: clean_table.read().drop("batch_id")
    )
