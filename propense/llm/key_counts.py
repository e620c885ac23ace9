"""Count 64-bit keys in a corpus, such as words or byte n-grams, and sum per-key values for each document.

The key table grows with the corpus and stays distributed. Only a bounded number of its most frequent entries are
broadcast, which keeps hot keys out of the join that handles the remaining keys.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from propense.llm.texts import to_list_array, iter_chunks, lengths_to_offsets
from propense.sources.workspace import store

MAX_FREQUENT_KEYS = 500_000

# Returns the concatenated keys of a batch of texts and the number of keys per text, which must be at least one.
KeyExtractor = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]

_COUNT_BUFFER_ROWS = 1_500_000


def count_keys(docs: DataFrame, extract_keys: KeyExtractor) -> DataFrame:
    """Return (key, total, learned): each key's count in all ``docs`` (text, learn) and in the training rows only."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            for chunk in iter_chunks(batch["text"]):
                train_mask = batch["learn"][chunk].to_numpy(zero_copy_only=False)
                for is_train in np.unique(train_mask):
                    keys, _ = extract_keys(
                        batch["text"][chunk].filter(train_mask == is_train)
                    )
                    unique_keys, counts = np.unique(keys, return_counts=True)
                    buffer.append((unique_keys, counts, counts * is_train))
                if (
                    sum(len(unique_keys) for unique_keys, _, _ in buffer)
                    > _COUNT_BUFFER_ROWS
                ):
                    yield _merge_counts(buffer)
                    buffer = []
        if buffer:
            yield _merge_counts(buffer)

    partial_counts = docs.select("text", "learn").mapInArrow(
        count_partition, "key bigint, total bigint, learned bigint"
    )
    return store(
        partial_counts.groupBy("key").agg(
            F.sum("total").alias("total"), F.sum("learned").alias("learned")
        ),
        "counts",
    )


@dataclass(frozen=True)
class KeyValueTable:
    """A materialized lookup ``table`` of every corpus ``key``, its ``total`` count and the double columns ``values``."""

    keys_of: KeyExtractor
    table: DataFrame
    values: Sequence[str]

    def most_frequent(self, limit: int) -> pa.Table:
        """Return at most ``limit`` of the most frequent entries, using a count histogram to avoid sorting the table."""
        bucket = F.floor(8 * F.log2("total"))
        histogram = sorted(self.table.groupBy(bucket).count().collect(), reverse=True)
        n_buckets = np.searchsorted(
            np.cumsum([size for _, size in histogram]), limit, "right"
        )
        is_frequent = (
            bucket >= histogram[n_buckets - 1][0] if n_buckets else F.lit(False)
        )
        return self.table.where(is_frequent).select("key", *self.values).toArrow()


def sum_lookup_values(
    docs: DataFrame,
    lookups: Sequence[KeyValueTable],
    max_frequent_keys: int = MAX_FREQUENT_KEYS,
) -> DataFrame:
    """Replace each row's ``text`` with every lookup's value columns, summed over the text's keys."""
    passthrough_schema = docs.drop("text").schema
    broadcast_entries = docs.sparkSession.sparkContext.broadcast(
        [lookup.most_frequent(max_frequent_keys) for lookup in lookups]
    )
    extractors = [lookup.keys_of for lookup in lookups]

    def sum_frequent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = [_FrequentKeyLookup(entries) for entries in broadcast_entries.value]
        for batch in batches:
            for chunk in iter_chunks(batch["text"]):
                columns = {
                    name: batch[name][chunk] for name in passthrough_schema.names
                }
                for i, (extract_keys, table) in enumerate(zip(extractors, tables)):
                    sums, rare_keys = table.sums(*extract_keys(batch["text"][chunk]))
                    columns |= sums | {f"rare_{i}": rare_keys}
                yield pa.record_batch(columns)

    fields = [
        f"{field.name} {field.dataType.simpleString()}" for field in passthrough_schema
    ]
    for i, lookup in enumerate(lookups):
        fields += [
            *(f"{name} double" for name in lookup.values),
            f"rare_{i} array<bigint>",
        ]
    with_row_ids = docs.mapInArrow(sum_frequent, ", ".join(fields)).withColumn(
        "row", F.monotonically_increasing_id()
    )
    result = partial_sums = store(with_row_ids, "partial-sums")
    for i, lookup in enumerate(lookups):
        rare_values = partial_sums.select(
            "row", F.explode(f"rare_{i}").alias("key")
        ).join(lookup.table, "key")
        rare_sums = rare_values.groupBy("row").agg(
            F.struct(*[F.sum(name).alias(name) for name in lookup.values]).alias("rest")
        )
        totals = {
            name: F.col(name) + F.coalesce(F.col("rest")[name], F.lit(0.0))
            for name in lookup.values
        }
        result = (
            result.join(rare_sums, "row", "left")
            .withColumns(totals)
            .drop("rest", f"rare_{i}")
        )
    return result.drop("row")


class _FrequentKeyLookup:
    def __init__(self, entries: pa.Table):
        self._index = pd.Index(entries["key"].to_numpy())
        # Missing keys get index -1, which selects the appended zero.
        self._values = {
            name: np.append(entries[name].to_numpy(), 0.0)
            for name in entries.column_names[1:]
        }

    def sums(
        self, keys: np.ndarray, lengths: np.ndarray
    ) -> tuple[dict[str, np.ndarray], pa.Array]:
        """Return each text's sums over the keys found in this lookup, and its unmatched keys."""
        indices = self._index.get_indexer(keys)
        offsets = lengths_to_offsets(lengths)
        unmatched = np.flatnonzero(indices < 0)
        sums = {
            name: np.add.reduceat(values[indices], offsets[:-1])
            for name, values in self._values.items()
        }
        return sums, to_list_array(
            keys[unmatched], np.diff(np.searchsorted(unmatched, offsets))
        )


def _merge_counts(partial_counts: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
    keys, total_counts, train_counts = map(np.concatenate, zip(*partial_counts))
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    group_starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    total_counts, train_counts = (
        np.add.reduceat(counts[order], group_starts)
        for counts in (total_counts, train_counts)
    )
    return pa.record_batch(
        {"key": keys[group_starts], "total": total_counts, "learned": train_counts}
    )
