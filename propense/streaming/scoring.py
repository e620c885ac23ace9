"""Streaming scoring of incoming requests."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from propense.contacts import CONTACTS_LAYOUT, REQUEST_RULES
from propense.layout import TableLayout
from propense.models.registry import ModelRegistry
from propense.plans.scoring import score_requests
from propense.rules import ColumnRule
from propense.streaming.batches import StreamFolder, StreamJob


def start_scoring(
    requests_df: DataFrame,
    registry: ModelRegistry,
    folder: StreamFolder,
    layout: TableLayout = CONTACTS_LAYOUT,
    rules: Sequence[ColumnRule] = REQUEST_RULES,
) -> StreamJob:
    """Append scored records to the ``predictions`` table, and invalid records with their errors to ``quarantine``.

    Uses the latest published model at job start. Predictions are identical to those from batch scoring.
    """
    model = registry.load_latest()
    predictions_table = folder.table("predictions")
    quarantine_table = folder.table("quarantine")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        scored_df, quarantined_df = score_requests(batch_df, model, layout, rules)
        predictions_table.write(scored_df, batch_id)
        quarantine_table.write(quarantined_df, batch_id)

    def read_all_records() -> DataFrame:
        return (
            predictions_table.read()
            .unionByName(quarantine_table.read(), allowMissingColumns=True)
            .drop("batch_id")
        )

    return folder.start(requests_df, process_batch, read_all_records)
