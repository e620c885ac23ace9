"""File stream sources and idempotent sinks that apply each micro-batch exactly once.

On restart, Spark replays the incomplete batch with the same batch ID and input. Each sink derives its output path from
the batch ID and overwrites it on replay, so no data is lost or duplicated. A batch reads only the latest version of
the data it updates, so its cost does not grow with the number of previous batches.
"""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from propense.session import STATE_STORE_SETTINGS
from propense.sources.documents import exists, is_file, read_document, write_document
from propense.sources.tables import write_table

# Summary versions rotate through this many directories, giving readers time to finish before one is overwritten.
_RETAINED_VERSIONS = 16


def stream_reader(
    spark: SparkSession, files_per_batch: int | None = None
) -> DataStreamReader:
    return (
        spark.readStream.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else spark.readStream
    )


def read_stream(
    spark: SparkSession, path: str, schema: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a Parquet directory, or a single Parquet file, as a stream with an explicit schema."""
    if is_file(spark, path):
        # A file stream source must be a directory or a glob, so use a glob that matches only this file.
        path = f"{path[:-1]}[{path[-1]}]"
    return stream_reader(spark, files_per_batch).schema(schema).parquet(path)


def deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the first micro-batch that contains it.

    ``dropDuplicates`` would shuffle all duplicates of a row to one task; an aggregation combines them map-side first.
    It emits the row in every batch that contains it, so a row is new only if all occurrences share one batch time.
    """
    timestamped_df = stream_df.withColumn("batch_time", F.current_timestamp())
    is_new = (F.min("batch_time") == F.max("batch_time")).alias("is_new")
    return (
        timestamped_df.groupBy(*stream_df.columns)
        .agg(is_new)
        .filter("is_new")
        .drop("is_new")
    )


@dataclass(frozen=True)
class BatchTable:
    """An append-only Parquet table partitioned by ``batch_id``."""

    spark: SparkSession
    path: str

    def write(self, rows: DataFrame, batch_id: int) -> DataFrame:
        """Write a batch's partition, overwriting any previous attempt, and return a DataFrame that reads from it."""
        return write_table(rows, f"{self.path}/batch_id={batch_id}")

    def read(self) -> DataFrame:
        return self.spark.read.parquet(self.path)


@dataclass(frozen=True)
class SummaryTable:
    """A small table of per-period rows, unique by ``key``. Each batch rewrites it in full from the previous version."""

    spark: SparkSession
    path: str
    key: Sequence[str]

    def replace(self, rows: DataFrame, batch_id: int) -> None:
        """Upsert ``rows`` by key."""
        combined_df = self._with_earlier(
            rows.withColumn("is_new", F.lit(True)), batch_id
        ).fillna({"is_new": False})
        latest_values = [
            F.max_by(name, "is_new").alias(name)
            for name in rows.columns
            if name not in self.key
        ]
        self._write(combined_df.groupBy(*self.key).agg(*latest_values), batch_id)

    def add(self, deltas_df: DataFrame, batch_id: int) -> None:
        """Add the non-key columns of ``deltas_df`` to the running totals for each key."""
        sums = [
            F.sum(name).alias(name)
            for name in deltas_df.columns
            if name not in self.key
        ]
        self._write(
            self._with_earlier(deltas_df, batch_id).groupBy(*self.key).agg(*sums),
            batch_id,
        )

    def after(self, batch_id: int) -> DataFrame:
        """Read the table as of ``batch_id``, which must be recent enough for its version to be retained."""
        return self.spark.read.parquet(self._folder(batch_id))

    def current(self) -> DataFrame:
        return self.after(
            read_document(self.spark, f"{self.path}/latest.json")["batch_id"]
        )

    def _with_earlier(self, rows: DataFrame, batch_id: int) -> DataFrame:
        return (
            rows.unionByName(self.after(batch_id - 1), allowMissingColumns=True)
            if batch_id
            else rows
        )

    def _write(self, rows: DataFrame, batch_id: int) -> None:
        write_table(rows, self._folder(batch_id))
        write_document(
            self.spark,
            f"{self.path}/latest.json",
            {"batch_id": batch_id, "table": self._folder(batch_id)},
        )

    def _folder(self, batch_id: int) -> str:
        return f"{self.path}/version-{batch_id % _RETAINED_VERSIONS}"


@dataclass(frozen=True)
class StreamJob:
    """A started streaming query and a callable that reads its current output."""

    query: StreamingQuery
    result: Callable[[], DataFrame]

    def finish(self) -> DataFrame:
        """Wait for the query to terminate and return its result."""
        self.query.awaitTermination()
        return self.result()


@dataclass(frozen=True)
class StreamFolder:
    """The directory for a streaming job's tables and checkpoint. Starting a job on the same directory resumes it.

    With a trigger ``interval`` such as ``"1 minute"`` the job keeps running. Without one it processes all available
    data and stops.
    """

    spark: SparkSession
    root: str
    interval: str | None = None

    def table(self, name: str) -> BatchTable:
        return BatchTable(self.spark, f"{self.root}/{name}")

    def summary(self, name: str, key: Sequence[str]) -> SummaryTable:
        return SummaryTable(self.spark, f"{self.root}/{name}", key)

    def start(
        self,
        stream_df: DataFrame,
        on_batch: Callable[[DataFrame, int], object],
        read_result: Callable[[], DataFrame],
    ) -> StreamJob:
        """Start a query that passes each micro-batch's new or updated rows to ``on_batch``.

        The result is empty if the query terminates before its first batch.
        """
        marker_path = f"{self.root}/first-batch.json"

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            on_batch(batch_df, batch_id)
            if batch_id == 0:
                write_document(self.spark, marker_path, {})

        def get_current_result() -> DataFrame:
            if not query.isActive and not exists(self.spark, marker_path):
                # Initialize the tables with an empty batch. The real batch 0 overwrites it like any previous attempt.
                on_batch(self.spark.createDataFrame([], stream_df.schema), 0)
            return read_result()

        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = (
            stream_df.writeStream.outputMode("update")
            .foreachBatch(process_batch)
            .trigger(**trigger)
        )
        with _use_rocksdb_state_store(stream_df.sparkSession):
            query = writer.option(
                "checkpointLocation", f"{self.root}/checkpoint"
            ).start()
        return StreamJob(query, get_current_result)


@contextmanager
def _use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Use RocksDB instead of on-heap state for queries started in this context, unless the session sets a provider."""
    unset_keys = [
        name for name in STATE_STORE_SETTINGS if spark.conf.get(name, None) is None
    ]
    for name in unset_keys:
        spark.conf.set(name, STATE_STORE_SETTINGS[name])
    try:
        yield
    finally:
        for name in unset_keys:
            spark.conf.unset(name)
