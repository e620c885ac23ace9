"""Read delivered text files into a DataFrame of numbered lines."""

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import date
from threading import Lock

from pyspark.sql import DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from propense.functions.periods import truncate_to_day
from propense.operators.joins import broadcast_if_small
from propense.operators.ordering import add_running_totals
from propense.sources.documents import exists
from propense.sources.workspace import checkpoint

# Spark counts each file as at least 4 MB when packing files into partitions, so small files create too many tasks.
_OPEN_COST_SETTING = "spark.sql.files.openCostInBytes"
_OPEN_COST_BYTES = 32 * 1024
_setting_lock = Lock()


def read_lines(
    spark: SparkSession, path: str, delivered_on: date | None = None
) -> DataFrame:
    """Return (line_id, file_name, line_no, delivered_at, line_text) for every line of the files at ``path``.

    ``delivered_at`` is the file's modification time. If ``delivered_on`` is set, files from other dates are not opened.
    """
    if not exists(spark, path):
        raise FileNotFoundError(f"No files at {path}")
    raw_df = scan_text(spark.read, path)
    with _override_file_open_cost(spark):
        return add_line_numbers(
            raw_df.filter(truncate_to_day("delivered_at") == delivered_on)
            if delivered_on
            else raw_df
        )


@contextmanager
def _override_file_open_cost(spark: SparkSession) -> Iterator[None]:
    """Temporarily lower the file open cost so scans are partitioned by size, unless the session already sets it."""
    with _setting_lock:
        if is_default := spark.conf.get(_OPEN_COST_SETTING, None) is None:
            spark.conf.set(_OPEN_COST_SETTING, _OPEN_COST_BYTES)
        try:
            yield
        finally:
            if is_default:
                spark.conf.unset(_OPEN_COST_SETTING)


def scan_text(reader: DataFrameReader | DataStreamReader, path: str) -> DataFrame:
    """Read text files as one row per line, with the source file's path, block offset and modification time."""
    return reader.text(path).select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("block_start"),
        F.col("_metadata.file_modification_time")
        .cast("timestamp_ntz")
        .alias("delivered_at"),
        F.col("value").alias("line_text"),
    )


def add_line_numbers(raw_df: DataFrame) -> DataFrame:
    """Add a per-file ``line_no`` and a global ``line_id``, both 1-based, to the output of :func:`scan_text`.

    Large files stay split across tasks: only per-block line counts are shuffled to compute each block's offset.
    """
    lines_df = checkpoint(
        raw_df.withColumn("read_order", F.monotonically_increasing_id())
    )
    block_key = ["file_name", "block_start"]
    block_sizes_df = lines_df.groupBy(*block_key).agg(
        F.count("*").alias("lines"), F.min("read_order").alias("first_read")
    )
    offsets_df = add_running_totals(block_sizes_df, [], block_key, ["lines"]).select(
        *block_key,
        "first_read",
        "lines_before",
        F.min("lines_before")
        .over(Window.partitionBy("file_name"))
        .alias("lines_before_file"),
    )
    line_id = F.col("lines_before") + F.col("read_order") - F.col("first_read") + 1
    return lines_df.join(broadcast_if_small(offsets_df), block_key).select(
        line_id.alias("line_id"),
        "file_name",
        (line_id - F.col("lines_before_file")).alias("line_no"),
        "delivered_at",
        "line_text",
    )
