"""Join and partitioning helpers that adapt to a table's size at runtime."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, NumericType

from propense.functions.reshaping import named, total
from propense.sources.workspace import checkpoint

BROADCAST_BYTES_SETTING = "spark.propense.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024


def get_broadcast_threshold(spark: SparkSession) -> int:
    return int(spark.conf.get(BROADCAST_BYTES_SETTING, str(DEFAULT_BROADCAST_BYTES)))


def broadcast_if_small(lookup_df: DataFrame) -> DataFrame:
    """Materialize a lookup table and add a broadcast hint if its size is within the broadcast threshold.

    Spark estimates the size of a filtered or aggregated table from its source, and would shuffle the large side of the
    join before runtime statistics are available. A lookup above the threshold gets a sort-merge join hint, so adaptive
    query execution (AQE) can split skewed keys.
    """
    cached = checkpoint(lookup_df)
    varlen_cols = [
        field.name
        for field in cached.schema
        if not isinstance(field.dataType, (NumericType, BooleanType))
    ]
    byte_lengths = [
        F.coalesce(F.octet_length(named(name).cast("string")), F.lit(0))
        for name in varlen_cols
    ]
    size_bytes = (
        cached.agg(F.sum(total(byte_lengths) + 8 * (len(cached.columns) + 1))).first()[
            0
        ]
        or 0
    )
    return (
        F.broadcast(cached)
        if size_bytes <= get_broadcast_threshold(lookup_df.sparkSession)
        else cached.hint("merge")
    )


def broadcast_column_summary(summary_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Broadcast a summary with one row per ``by`` group and column if it is small, as it always is without ``by``."""
    return broadcast_if_small(summary_df) if by else F.broadcast(summary_df)


def null_safe_join(
    left: DataFrame, right: DataFrame, by: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner, left or anti join on the ``by`` columns, treating null keys as equal."""
    join_key = F.struct(*by).alias("_group")
    return (
        left.select("*", join_key)
        .join(right.select("*", join_key).drop(*by), "_group", how)
        .drop("_group")
    )


def repartition_if_needed(df: DataFrame) -> DataFrame:
    """Repartition a freshly read table to one partition per core if it has too few. Large inputs are unchanged."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(num_cores) if 2 * df.rdd.getNumPartitions() <= num_cores else df
    )
