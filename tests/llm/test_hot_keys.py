"""Data skew tests: a hot key with a third of all rows must be split across tasks, even without broadcast joins."""

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from propense.llm.components import _large_star, _small_star
from propense.llm.sharding import build_group_links

NUM_ROWS = 30_000


@pytest.fixture
def with_a_hub(spark, setting, as_on_a_cluster) -> DataFrame:
    """Return skewed (doc_id, key) rows: every third row has the same hot key, and all other keys have two rows."""
    setting("spark.sql.shuffle.partitions", 16)
    setting("spark.sql.adaptive.skewJoin.skewedPartitionFactor", 2)
    setting("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k")
    setting("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    key = F.when(F.col("id") % 3 == 0, -1).otherwise(F.floor(F.col("id") / 3))
    return spark.range(NUM_ROWS, numPartitions=8).select(
        F.xxhash64("id").alias("doc_id"), key.alias("key")
    )


def assert_no_skew(df: DataFrame) -> None:
    pdf = df.withColumn("task", F.spark_partition_id()).toPandas()
    assert len(pdf) == NUM_ROWS and pdf.task.value_counts().max() < NUM_ROWS / 8


def test_build_group_links_splits_hot_key_across_tasks(with_a_hub):
    assert_no_skew(build_group_links(with_a_hub, "key"))


def test_large_star_splits_hot_key_across_tasks(with_a_hub):
    assert_no_skew(_large_star(with_a_hub.toDF("high", "low")))


def test_small_star_splits_hot_key_across_tasks(with_a_hub):
    assert_no_skew(_small_star(with_a_hub.toDF("low", "high")))
